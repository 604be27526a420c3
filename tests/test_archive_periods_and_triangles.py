"""The badge table kept by day, designation periods and closed triangles, on hand-worked and random rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from kestrel.operators import attendance, graph
from kestrel.sources.badge_archive import COLUMNS, read_stored_swipes, store_days

DAYS = [dt.date(2026, 12, d) for d in (1, 2, 3)]
HOUR = 3_600_000


def _swipes(spark, rows):
    return spark.createDataFrame([(emp, None, kind, ts, "IN", day) for emp, kind, ts, day in rows], COLUMNS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loading_again_replaces_whole_days(spark, scratch):
    folder = f"{scratch}/archive"
    first = [("E1", "FT", 5, DAYS[0]), ("E1", "FT", 5, DAYS[0]), ("E2", "PT", 9, DAYS[1])]
    store_days(_swipes(spark, first), folder)
    store_days(_swipes(spark, first), folder)
    assert _rows(read_stored_swipes(spark, folder)) == _rows(_swipes(spark, first))
    fuller = [("E2", "PT", 9, DAYS[1]), ("E3", "PT", 7, DAYS[1]), ("E3", "PT", 8, DAYS[2])]
    store_days(_swipes(spark, fuller), folder)
    stored = read_stored_swipes(spark, folder)
    assert _rows(stored) == _rows(_swipes(spark, first[:2] + fuller))
    assert _rows(attendance.attendance_daily(stored)) == _rows(attendance.attendance_daily(_swipes(spark, first[:2] + fuller)))
    store_days(_swipes(spark, first).where("false"), folder)
    assert read_stored_swipes(spark, folder).count() == 5


def test_one_day_reads_only_its_files(spark, scratch):
    folder = f"{scratch}/archive"
    store_days(_swipes(spark, [("E1", "FT", n, day) for n, day in enumerate(DAYS)]), folder)
    one = read_stored_swipes(spark, folder, (DAYS[1], DAYS[1]))
    assert [r.ts_ms for r in one.collect()] == [1]
    scan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in scan
    assert one._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value() == 1


def test_periods_of_a_designation(spark):
    rows = [("E1", "FT", 9, DAYS[0]), ("E1", "PT", 7, DAYS[0]), ("E1", "FT", 1, DAYS[0]), ("E1", "FT", 5, DAYS[0])]
    assert _rows(attendance.designation_history(_swipes(spark, rows))) == [
        ("E1", "FT", 1, 5, 2), ("E1", "FT", 9, 9, 1), ("E1", "PT", 7, 7, 1)]


def test_periods_equal_a_walk_through_the_log(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["E1", "E1", "E1", "e1"]), rng.choice(["FT", "FT", "FT", "PT", "pt"]), rng.randrange(40) * HOUR // 4, DAYS[0])
            for _ in range(150)]
    want = []
    for emp, mine in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        for kind, run in itertools.groupby(mine, key=lambda r: r[1]):
            times = [r[2] for r in run]
            want.append((emp, kind, times[0], times[-1], len(times)))
    assert _rows(attendance.designation_history(_swipes(spark, rows))) == sorted(want, key=repr)


def _clustering(spark, lines):
    adjacency = spark.createDataFrame(lines, "node_id bigint, neighbors array<bigint>")
    names = spark.createDataFrame([(1, "ONE")], "node_id bigint, name string")
    return {r.node_id: tuple(r)[1:] for r in graph.hero_clustering(adjacency, names).collect()}


def test_triangles_of_a_small_graph(spark):
    assert _clustering(spark, [(1, [2, 3]), (2, [3]), (3, [4]), (5, [5]), (6, [])]) == {
        1: ("ONE", 2, 1, 1.0), 2: (None, 2, 1, 1.0), 3: (None, 3, 1, 1 / 3), 4: (None, 1, 0, None),
        5: (None, 0, 0, None), 6: (None, 0, 0, None)}


def test_triangles_equal_brute_force(spark):
    rng = random.Random(6)
    # Node 0 is a hub that all others list; lines, neighbours and self-links repeat.
    lines = [(n % 25, [0, *(rng.randrange(25) for _ in range(4))]) for n in range(40)]
    near = {n: set() for n in range(25)}
    for node, others in lines:
        for other in others:
            if node != other:
                near[node].add(other)
                near[other].add(node)
    got = _clustering(spark, lines)
    for node, others in near.items():
        closed = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        assert got[node][1:3] == (len(others), closed)
    assert sum(row[2] for row in got.values()) % 3 == 0 and len(got) == 25

"""Hand-worked cases and brute force for the jobs that keep tables current, sweep time, rank nodes or follow lines."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel import sources as src
from kestrel.operators import attendance, graph, hierarchy, ratings, reports, text
from kestrel.plans import attendance as attendance_plans

RATINGS = "user_id bigint, item_id bigint, rating double, ts_seconds bigint"


def _rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def _random_ratings(seed: int, n: int):
    rng = random.Random(seed)
    return [(rng.randrange(12), rng.randrange(9), float(rng.randrange(6)), rng.choice([None, 1, 2, 3])) for _ in range(n)]


@pytest.mark.parametrize("pairs_per_key", [2_000_000, 3])
def test_added_pairs_complete_the_saved_ones(spark, pairs_per_key):
    rows = spark.createDataFrame(_random_ratings(1, 150), RATINGS)
    is_new = F.col("ts_seconds") >= 3
    old = ratings.pair_sums(rows.where(~F.coalesce(is_new, F.lit(False))))
    added = ratings.added_pair_sums(rows, is_new, pairs_per_key)
    assert _rounded(ratings.joined_pair_sums(old, added)) == _rounded(ratings.pair_sums(rows))
    changed = {(r.item_a, r.item_b): (r.old_strength, r.strength) for r in ratings.changed_similarities(old, added).collect()}
    before = {(r.item_a, r.item_b): r.strength for r in old.collect()}
    after = {(r.item_a, r.item_b): r.strength for r in ratings.pair_sums(rows).collect()}
    assert changed == {k: (before.get(k, 0), v) for k, v in after.items() if v != before.get(k, 0)}


def test_no_new_ratings_add_nothing(spark):
    rows = spark.createDataFrame(_random_ratings(2, 40), RATINGS)
    assert ratings.added_pair_sums(rows, F.col("ts_seconds") > 99).count() == 0


def test_top_films_keep_small_and_unknown_audiences(spark):
    rows = spark.createDataFrame([(1, 7, 3.0, 0), (1, 7, 3.0, 0), (1, 5, 3.0, 0), (1, 6, 3.0, 0), (2, 5, 1.0, 0)], RATINGS)
    users = spark.createDataFrame([(1, 34, "writer")] * 2, "user_id bigint, age int, occupation string")
    films = spark.createDataFrame([(7, "Seven (1999)")], "item_id bigint, title string")
    got = ratings.top_films_by_audience(rows, users, films, 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(30, "writer", 1, 7, "Seven (1999)", 2), (30, "writer", 2, 5, None, 1), (None, None, 1, 5, None, 1)], key=str)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 2, Partial" in plan, "each task must cut its rows before the shuffle"


def _swipes(spark, rows):
    return spark.createDataFrame(rows, "emp_id string, day string, ts_ms bigint").withColumn("day", F.to_date("day"))


def test_peak_headcount_by_hand(spark):
    hour, day = 3_600_000, "2026-12-02"
    rows = [("a", day, 9 * hour), ("a", day, 12 * hour), ("b", day, 11 * hour), ("b", day, 13 * hour),
            ("c", day, 12 * hour), ("c", day, 14 * hour),
            ("a", "2026-12-03", 5), ("b", "2026-12-03", 7), ("b", "2026-12-03", 7)]
    got = attendance.peak_headcount_daily(_swipes(spark, rows)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 2, 11 * hour), (2, 0, None)]


def test_peak_headcount_by_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"e{rng.randrange(20)}", f"2026-12-0{rng.randrange(1, 4)}", rng.randrange(30) * 1_200_000) for _ in range(300)]
    want = []
    for day in sorted({d for _, d, _ in rows}):
        stays = []
        for emp in {e for e, d, _ in rows if d == day}:
            own = sorted(t for e, d, t in rows if (e, d) == (emp, day))
            stays += list(zip(own[::2], own[1::2], strict=False))
        inside = {t: sum(a <= t < b for a, b in stays) for a, b in stays for t in (a, b)}
        peak = max(inside.values())
        want.append((len({e for e, d, _ in rows if d == day}), peak, min(t for t, n in inside.items() if n == peak)))
    got = attendance.peak_headcount_daily(_swipes(spark, rows)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_one_day_reports_read_only_their_day(spark, small_dir):
    plan = attendance_plans.daily_span(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(day, [02/12/2026,2/12/2026])]" in plan


def test_day_texts_are_all_ways_to_write_a_day(spark):
    texts = src.readers.day_texts(dt.date(2026, 9, 9), dt.date(2026, 9, 10))
    assert texts == ["09/09/2026", "09/9/2026", "10/09/2026", "10/9/2026", "9/09/2026", "9/9/2026"]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(src.readers.parse_day(F.col("t")).alias("d")).distinct()
    assert days.count() == 2


def test_attendance_reports_set_bad_rows_aside(spark, odd_dir, scratch):
    folder = f"{scratch}/rejected"
    attendance_plans.attendance_reports_job(spark, odd_dir, folder).count()
    own = attendance_plans.badge_swipes_quarantine(spark, odd_dir)
    columns = ["emp_id", "name", "designation", "ts_ms", "status", "day", "reason"]
    got, want = spark.read.parquet(folder).select(columns), own.select(columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def _influence(lines):
    """The ranking by solving its equations at once."""
    nodes = sorted({n for a, b in lines for n in [a, *b]})
    at = {n: i for i, n in enumerate(nodes)}
    passes = np.zeros((len(nodes), len(nodes)))
    for a, listed in lines:
        for b in listed:
            passes[at[b], at[a]] += 1
    links = passes.sum(axis=0)
    passes = np.where(links > 0, passes / np.maximum(links, 1), 1 / len(nodes))
    solved = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passes, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, solved, strict=True))


@pytest.mark.parametrize("lines", [
    [(1, [2])], [(1, [])], [(i, [(i + 1) % 9]) for i in range(9)] + [(50, [0, 0, 50])], [(i, [i + 1]) for i in range(25)],
    [(i, [0]) for i in range(1, 80)] + [(0, [1, 2, 2])]], ids=["pair", "alone", "ring", "chain", "star"])
def test_influence_solves_its_equations(spark, lines):
    names = spark.createDataFrame([(1, "ONE")], "node_id bigint, name string")
    got = graph.hero_influence(spark.createDataFrame(lines, "node_id bigint, neighbors array<bigint>"), names).collect()
    want = _influence(lines)
    assert {r.node_id for r in got} == set(want) and {r.name for r in got if r.node_id != 1} <= {None}
    assert all(abs(r.influence / want[r.node_id] - 1) < 1e-3 for r in got)
    assert sum(r.influence for r in got) == pytest.approx(1)


def _headcounts(rows):
    known, above = {e for e, _ in rows}, {}
    for e, m in rows:
        if m not in (e, "NULL") and m in known:
            above.setdefault(e, set()).add(m)
    led = {}
    for e in above:
        seen, front = set(), above[e]
        while front:
            seen |= front
            front = {y for x in front for y in above.get(x, ())} - seen
        for m in seen - {e}:
            led.setdefault(m, set()).add(e)
    return sorted((m, sum(m in up for up in above.values()), len(found)) for m, found in led.items())


@pytest.mark.parametrize("several", [0, 8])
def test_headcounts_equal_brute_force(spark, several):
    rng = random.Random(several)
    rows = [(str(i), str(rng.choice([rng.randrange(50), rng.randrange(i + 1)]))) for i in range(50)]
    rows += [("60", "NULL"), ("61", "nobody"), ("62", "62"), ("0", rows[0][1])]
    rows += [(str(rng.randrange(50)), str(rng.randrange(50))) for _ in range(several)]
    got = hierarchy.org_headcount(spark.createDataFrame(rows, "empno string, manager string"))
    assert sorted(map(tuple, got.collect())) == _headcounts(rows)


def test_headcounts_around_a_loop(spark):
    staff = spark.createDataFrame([("A", "D"), ("B", "A"), ("C", "A"), ("D", "B")], "empno string, manager string")
    assert sorted(map(tuple, hierarchy.org_headcount(staff).collect())) == [("A", 2, 3), ("B", 1, 3), ("D", 1, 3)]
    assert hierarchy.org_headcount(staff.limit(0)).count() == 0


def test_word_associations_by_hand(spark):
    lines = spark.createDataFrame([("a b",), ("a b.",), ("c d",), ("a d",), ("",), ("alone",)], "value string")
    got = {(r.first_word, r.second_word): (r.n, round(r.lift, 9)) for r in text.word_associations(lines).collect()}
    assert got == {("a", "b"): (2, round(4 / 3, 9)), ("c", "d"): (1, 2.0)}


def test_spend_concentration_with_refunds(spark):
    def shares(totals):
        frame = spark.createDataFrame(list(enumerate(totals)), "customer_id bigint, total double")
        found = reports.spend_concentration(frame.withColumn("total", F.col("total").cast("decimal(28,2)"))).collect()
        return [(r["rank"], r.customer_id, r.running_share) for r in found]

    assert shares([30.0, 60.0, None, 10.0]) == [(1, 1, 0.6), (2, 0, 0.9), (3, 3, 1.0)]
    assert shares([-5.0, 10.0]) == [(1, 1, 2.0), (2, 0, 1.0)]
    assert shares([-5.0, 5.0]) == [(1, 1, None), (2, 0, None)]
    assert shares([None]) == []

"""Hand-built cases: ties, durations, tokens, parsing and split positions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from kestrel import sources as src
from kestrel.operators import approx, attendance, graph, ratings, reports, splits, text
from kestrel.plans import ratings as ratings_plans
from kestrel.session import keep_table_counted

DAY = dt.date(2026, 12, 2)


def _ms(hh: int, mm: int, ss: int = 0) -> int:
    base = dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc)
    return int((base + dt.timedelta(hours=hh, minutes=mm, seconds=ss)).timestamp() * 1000)


def _swipes(spark, rows):
    return spark.createDataFrame(
        [(e, n, d, ts, "IN", day) for e, n, d, ts, day in rows],
        "emp_id string, name string, designation string, ts_ms bigint, status string, day date")


def _attendance_rows(spark):
    rows = []
    plan = {
        "e1": [(9, 0), (12, 0), (12, 45), (17, 5)],
        "e2": [(9, 0), (17, 50)],
        "e3": [(9, 0), (17, 0, 59)],
        "e4": [(9, 0)],
        "e5": [(13, 0), (9, 0), (10, 0)],
    }
    for emp, times in plan.items():
        for t in times:
            rows.append((emp, emp.upper(), "FT", _ms(*t), DAY))
    return _swipes(spark, rows)


def test_attendance_daily_durations(spark):
    got = {r.emp_id: (r.swipes, r.span_minutes, r.inside_minutes, r.longest_break_minutes)
           for r in attendance.attendance_daily(_attendance_rows(spark)).collect()}
    assert got == {"e1": (4, 485, 440, 45), "e2": (2, 530, 530, 0), "e3": (2, 480, 480, 0),
                   "e4": (1, 0, 0, 0), "e5": (3, 240, 60, 180)}


def test_hm_and_short_days(spark):
    rows = attendance.daily_span(_attendance_rows(spark), DAY).collect()
    assert [(r.emp_id, r.minutes, r.hm) for r in rows] == [
        ("e1", 485, 8.5), ("e2", 530, 8.5), ("e3", 480, 8.0), ("e4", 0, 0.0), ("e5", 240, 4.0)]
    short = attendance.short_days(_attendance_rows(spark), DAY).collect()
    assert [r.emp_id for r in short] == ["e4", "e5", "e3"]


def test_mean_span_and_empty_day(spark):
    row = attendance.mean_span(_attendance_rows(spark), DAY).collect()[0]
    assert row.avg_minutes == 347.0 and abs(row.avg_hm - 5.8) < 1e-12
    empty = attendance.mean_span(_attendance_rows(spark), dt.date(2026, 12, 3)).collect()[0]
    assert empty.avg_minutes is None and empty.avg_hm is None


def test_calendar_order(spark):
    rows = [("e1", "A", "FT", _ms(9, 0), dt.date(2026, 12, 10)), ("e1", "A", "FT", _ms(9, 0), dt.date(2026, 12, 2))]
    days = attendance.span_calendar(_swipes(spark, rows)).collect()[0].days
    assert [d.day for d in days] == [dt.date(2026, 12, 2), dt.date(2026, 12, 10)]


def test_period_and_cohort_means(spark):
    one_day = _swipes(spark, [("e1", "A", "PT", _ms(9, 0), dt.date(2026, 12, 15)),
                              ("e1", "A", "PT", _ms(17, 5), dt.date(2026, 12, 15))])
    assert attendance.period_mean_span(one_day).collect()[0].avg_minutes == 485 / 31
    cohort = attendance.cohort_mean_span(one_day, dt.date(2026, 12, 15), dt.date(2026, 12, 20)).collect()
    assert cohort[0].avg_minutes == 485 / 6
    # A member with no swipe in range still gets a row of zeros.
    outside = _swipes(spark, [("e9", "B", "PT", _ms(9, 0), dt.date(2026, 12, 1))])
    row = attendance.cohort_mean_span(outside, dt.date(2026, 12, 15), dt.date(2026, 12, 20)).collect()[0]
    assert (row.emp_id, row.avg_minutes, row.avg_hm) == ("e9", 0.0, 0.0)


def test_mean_swipes_integer_division(spark):
    rows = [("a", "A", "FT", _ms(9, 0), DAY)] * 61 + [("b", "B", "FT", _ms(9, 0), DAY)] * 62
    got = {r.emp_id: r.avg_swipes for r in attendance.mean_swipes(_swipes(spark, rows), 31).collect()}
    assert got == {"a": 1, "b": 2}


def test_latest_name_wins_and_is_trimmed(spark):
    rows = [("e1", "Old Name", "FT", 1, DAY), ("e1", "  New Name ", "FT", 5, DAY), ("e1", None, "FT", 9, DAY),
            ("e2", None, "FT", 3, DAY)]
    got = {r.emp_id: r.name for r in attendance.employee_names(_swipes(spark, rows)).collect()}
    assert got == {"e1": "New Name", "e2": None}


def test_badge_reader_quarantines(spark):
    raw = spark.createDataFrame(
        [("e1", "A", "FT", 1, "IN", "2/12/2026"), ("e1", "A", "FT", None, "IN", "2/12/2026"),
         ("e1", "A", "FT", 2, "IN", "31/2/2026"), ("e1", "A", "FT", 3, "IN", "002/12/2026"),
         ("e1", "A", "FT", 4, None, "02/12/2026")],
        "emp_id string, name string, designation string, ts_ms bigint, status string, day string")
    loaded = src.validate_badge_swipes(raw)
    assert sorted(r.ts_ms for r in loaded.rows.collect()) == [1, 4]
    assert all(r.day == DAY for r in loaded.rows.collect())
    assert sorted(r.reason for r in loaded.quarantine.collect()) == ["missing ts_ms", "unparseable day",
                                                                     "unparseable day"]


RATING_ROWS = [(1, 10, 3.0), (1, 20, 4.0), (1, 30, 5.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 5.0),
               (4, 40, 0.0), (4, 50, 2.0)]


def _ratings(spark, rows=RATING_ROWS):
    return spark.createDataFrame([(u, i, r, 0) for u, i, r in rows],
                                 "user_id bigint, item_id bigint, rating double, ts_seconds bigint")


def _films(spark, ids):
    return spark.createDataFrame([(i, f"film {i}") for i in ids], "item_id bigint, title string")


def test_item_similarity_cases(spark):
    got = {(r.item_a, r.item_b): (round(r.score, 12), r.strength)
           for r in ratings.item_similarity(_ratings(spark)).collect()}
    assert got == {(10, 20): (0.96, 2), (10, 30): (1.0, 1), (20, 30): (1.0, 1), (40, 50): (0.0, 1)}


def test_similar_items_thresholds_and_missing_title(spark):
    r = _ratings(spark)
    films = _films(spark, [10])
    def ids(min_strength):
        return [(row.item_id, row.title) for row in
                ratings.similar_items(r, films, item_id=20, min_score=0.9, min_strength=min_strength).collect()]
    assert ids(0) == [(30, None), (10, "film 10")]
    assert ids(1) == [(10, "film 10")]
    assert ids(2) == []


def test_repeated_rows_multiply_pairs(spark):
    rows = [(1, 10, 3.0), (1, 10, 3.0), (1, 20, 4.0)]
    pairs = ratings.co_rating_pairs(_ratings(spark, rows)).collect()
    assert len(pairs) == 2
    salted = ratings.co_rating_pairs(_ratings(spark, rows), pairs_per_key=1).collect()
    assert sorted(salted) == sorted(pairs)
    sims = ratings.item_similarity(_ratings(spark, rows)).collect()
    assert [(s.item_a, s.item_b, s.strength) for s in sims] == [(10, 20, 2)]


def _brute_force_similarity(rows):
    """Cosine and strength over every pair of one user's rows on two films, by loops."""
    sums = {}
    for u1, a, x in rows:
        for u2, b, y in rows:
            if u1 == u2 and a < b:
                sxy, sxx, syy, n = sums.get((a, b), (0.0, 0.0, 0.0, 0))
                sums[(a, b)] = (sxy + x * y, sxx + x * x, syy + y * y, n + 1)
    out = {}
    for key, (sxy, sxx, syy, n) in sums.items():
        den = sxx ** 0.5 * syy ** 0.5
        out[key] = (round(0.0 if den == 0 else sxy / den, 12), n)
    return out


def test_item_similarity_equals_row_pairs_with_a_hot_user(spark):
    # User 1 holds most rows: repeated rows, the same film with different
    # ratings, and a zero rating; the other users are ordinary.
    rows = ([(1, 10, 4.0)] * 6 + [(1, 10, 2.0)] * 3 + [(1, 20, 5.0)] * 4 + [(1, 30, 0.0)] * 2
            + [(1, 40, 3.0), (1, 50, 1.0)]
            + [(2, 10, 5.0), (2, 20, 3.0), (2, 20, 3.0), (3, 30, 4.0), (3, 40, 2.0), (4, 50, 5.0)])
    got = {(r.item_a, r.item_b): (round(r.score, 12), r.strength)
           for r in ratings.item_similarity(_ratings(spark, rows)).collect()}
    assert got == _brute_force_similarity(rows)
    # Splitting the heavy user over several join keys changes nothing.
    for per_key in (1, 2, 3):
        salted = {(r.item_a, r.item_b): (round(r.score, 12), r.strength)
                  for r in ratings.item_similarity(_ratings(spark, rows), pairs_per_key=per_key).collect()}
        assert salted == got
    anchored = {r.item_id: (round(r.score, 12), r.strength)
                for r in ratings.anchored_similarity(_ratings(spark, rows), 20).collect()}
    assert anchored == {(b if a == 20 else a): v for (a, b), v in got.items() if 20 in (a, b)}


def test_genre_overlap_rule(spark):
    # Anchor 1 has five genres: candidates need two shared.  Anchor with three needs one.
    r = _ratings(spark, [(u, i, 4.0) for u in range(1, 4) for i in (1, 2, 3, 4)])
    films = _films(spark, [1, 2, 3, 4])
    fg = spark.createDataFrame([(1, [0, 1, 2, 3, 4]), (2, [0, 1]), (3, [0]), (4, [])],
                               "item_id bigint, genre_ids array<int>")
    genres = spark.createDataFrame([(f"g{g}", g) for g in range(19)], "name string, genre_id int")
    got = ratings.similar_items_by_genre(r, films, fg, genres, item_id=1, min_score=0.5, min_strength=0).collect()
    assert [(x.item_id, x.genres) for x in got] == [(2, ["g1", "g0"])]
    fg3 = spark.createDataFrame([(1, [0, 1, 2]), (2, [0, 1]), (3, [5]), (4, [])],
                                "item_id bigint, genre_ids array<int>")
    got3 = ratings.similar_items_by_genre(r, films, fg3, genres, item_id=1, min_score=0.5, min_strength=0).collect()
    assert [x.item_id for x in got3] == [2]
    fg1 = spark.createDataFrame([(1, [7]), (2, [0])], "item_id bigint, genre_ids array<int>")
    got1 = ratings.similar_items_by_genre(r, films, fg1, genres, item_id=1, min_score=0.5, min_strength=0).collect()
    assert [x.item_id for x in got1] == [2, 3, 4]


def test_genre_flags(spark):
    raw = spark.createDataFrame(
        [(1, "t", None, None, "u") + tuple(1 if g == 1 else 0 for g in range(19)),
         (2, "t", None, None, "u") + tuple(2 if g == 3 else 0 for g in range(19))],
        src.readers.schemas.FILMS)
    got = {r.item_id: r.genre_ids for r in src.film_genres(src.resolve_films(raw)).collect()}
    assert got == {1: [1], 2: []}


def test_film_reader_keeps_greatest_title(spark):
    raw = spark.createDataFrame(
        [(5, "'Quoted (1990)", None, None, "a") + (0,) * 19, (5, "Zed � (1990) ", None, None, "b") + (0,) * 19,
         (6,) + (None,) * 23],
        src.readers.schemas.FILMS)
    got = [(r.item_id, r.title) for r in src.resolve_films(raw).collect()]
    assert got == [(5, "Zed � (1990) ")]


def _staff(spark, sals):
    return spark.createDataFrame([(str(i), f"N{i}", "CLERK", "NULL", "1/1/2000", s, 10, "IT", "Desktop")
                                  for i, s in enumerate(sals)], src.readers.schemas.STAFF)


def test_nth_highest_salary_by_rows(spark):
    assert sorted(r.sal for r in reports.nth_highest_salary(_staff(spark, [900, 900, 500])).collect()) == [900, 900]
    assert sorted(r.sal for r in reports.nth_highest_salary(_staff(spark, [900, 500, 500])).collect()) == [500, 500]
    assert reports.nth_highest_salary(_staff(spark, [900])).collect() == []


def test_like_pattern_is_case_sensitive(spark):
    staff = spark.createDataFrame([(str(i), n, "CLERK", "NULL", "1/1/2000", 100, 10, "IT", "Desktop")
                                   for i, n in enumerate(["AS", "AMOS", "amos", "AMY", "A.S", "A\\S"])],
                                  src.readers.schemas.STAFF)
    assert sorted(r.ename for r in reports.staff_by_name(staff).collect()) == ["A.S", "AMOS", "AS", "A\\S"]
    assert [r.ename for r in reports.staff_by_name(staff, "A.S").collect()] == ["A.S"]
    assert sorted(r.ename for r in reports.staff_by_name(staff, "A_S").collect()) == ["A.S", "A\\S"]


def test_repeated_header_dropped(spark):
    raw = spark.createDataFrame([("empno", "ename", "designation", "manager", "hire_date", None, None, "dept",
                                  "machine"), ("7", "X", "CLERK", "NULL", "1/1/2000", 5, 1, "IT", None)],
                                src.readers.schemas.STAFF)
    rows = src.readers.drop_repeated_headers(raw).collect()
    assert [(r.empno, r.manager) for r in rows] == [("7", "NULL")]


def test_age_range_inclusive(spark):
    people = spark.createDataFrame([(i, "p", a, 1) for i, a in enumerate([12, 13, 19, 20, None])],
                                   src.readers.schemas.PEOPLE)
    assert sorted(r.age for r in reports.people_in_age_range(people).collect()) == [13, 19]
    assert sorted(r.age for r in reports.people_in_age_range_sql(spark, people, view="people_case").collect()) == [13, 19]


def test_exact_money(spark):
    orders = spark.createDataFrame(
        [(1, 1, decimal.Decimal("16777216.00")), (1, 2, decimal.Decimal("1.00")), (2, 1, None),
         (3, 1, decimal.Decimal("-2.50"))], src.readers.schemas.CUSTOMER_ORDERS)
    got = [(r.customer_id, r.total) for r in reports.customer_spend(orders).collect()]
    assert got == [(2, None), (3, decimal.Decimal("-2.50")), (1, decimal.Decimal("16777217.00"))]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_tokens(spark):
    lines = _lines(spark, ["a b.", '"a b', "", "...", "A"])
    got = {r.word: r.n for r in text.word_counts(lines).collect()}
    assert got == {"a": 2, "b": 2, "": 2, "A": 1}
    assert text.mean_word_frequency(lines).collect()[0].avg_n == 1
    assert "" not in {r.word for r in text.word_counts(lines, keep_empty=False).collect()}
    accents = {r.word for r in text.word_counts(_lines(spark, ["café don't", "   "])).collect()}
    assert accents == {"caf", "don", "t"}


def test_graph_degree_and_tie(spark):
    adjacency = src.parse_adjacency(_lines(spark, ["1 2 3", "1 3", "2 1 4 5", "6", "", "7 x", "  8\t9  "]))
    got = {r.node_id: r.degree for r in graph.node_degree(adjacency).collect()}
    assert got == {1: 3, 2: 3, 6: 0, 8: 1}
    names = src.parse_hero_names(_lines(spark, ['1 "ONE"', '2 "TWO', "3 THREE", '2 "ANOTHER"']))
    top = graph.most_connected(adjacency, names).collect()[0]
    assert (top.node_id, top.name, top.degree) == (2, "TWO", 3)


def test_name_lines(spark):
    names = src.parse_hero_names(_lines(spark, ['7 "Some Name" trailing', 'x "Bad"', "8 no quote", ' 9  "A/B"  ']))
    assert sorted((r.node_id, r.name) for r in names.collect()) == [(7, "Some Name"), (9, "A/B")]


def test_kfold_positions(spark):
    df = spark.createDataFrame([(1, i, 1.0, i) for i in range(1, 11)],
                               "user_id bigint, item_id bigint, rating double, ts_seconds bigint")
    tests = sorted(r.ts_seconds for r in splits.kfold_split(df, 5).filter("fold = 2 AND split = 'test'").collect())
    assert tests == [3, 4]


def test_user_holdout_cap(spark):
    df = spark.createDataFrame([(1 + (i % 2), 100 + i, 1.0, i) for i in range(1, 11)],
                               "user_id bigint, item_id bigint, rating double, ts_seconds bigint")
    capped = sorted(r.ts_seconds for r in splits.user_holdout(df, 2, 3, 3).filter("split = 'test'").collect())
    assert capped == [3, 4, 5]
    free = sorted(r.ts_seconds for r in splits.user_holdout(df, 2, 3, 0).filter("split = 'test'").collect())
    assert free == [3, 4, 5, 6]


def test_global_positions_split_long_ties(spark):
    df = spark.range(5000).select(F.lit(1).alias("k"), F.col("id"))
    got = splits.global_positions(df.repartition(7), [F.col("k")])
    rows = got.select("pos", "n_total").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert {r.n_total for r in rows} == {5000}


def test_keep_table_counts_rows_during_the_write(spark):
    df = spark.range(10).select(F.col("id"), (F.col("id") % 3 == 0).alias("flag"))
    kept, n = keep_table_counted(df, "count-test")
    assert n == 10 and kept.count() == 10
    _, flagged = keep_table_counted(df, "count-test", flag="flag")
    assert flagged == 4
    _, empty = keep_table_counted(df.filter("id < 0"), "count-test")
    assert empty == 0


def test_rating_trend_ignores_the_session_time_zone(spark):
    # One rating a second before and one at midnight UTC on 1 March 2026.
    midnight = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = spark.createDataFrame([(1, 10, 4.0, midnight - 1), (2, 10, 2.0, midnight), (3, 10, 5.0, None)],
                                 "user_id bigint, item_id bigint, rating double, ts_seconds bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([(r.month, r.n_ratings) for r in ratings.rating_trend(rows).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == [(dt.date(2026, 2, 1), 1), (dt.date(2026, 3, 1), 1)]
    assert results[1] == results[0] and results[2] == results[0]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_films_are_summed_where_they_are_made(spark):
    """Pairs far outnumber the ratings, so nothing is shuffled by both films of a pair."""
    plan = _plan(ratings.item_similarity(_ratings(spark), pairs_per_key=1))
    keys = [found.split(", ")[:-1] for found in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]
    assert keys and all(len(found) == 1 for found in keys), keys


@pytest.mark.parametrize("popular_rows", [0, 2, 50_000])
def test_pair_sums_with_unusual_ids_and_ratings(spark, popular_rows):
    """Ids of any size and ratings that are no whole numbers, repeated ones too, keep their exact sums."""
    ids = [-70_000, -1, 0, 65_535, 65_536, 2**40 + 5]
    rows = [(u, i, float(u) + n / 8 - 40_000 * (n == 3)) for u in (1, 2, 3) for n, i in enumerate(ids)] + [(1, 0, 2.5)]
    want = {}
    for u, i, r in rows:
        for v, j, s in rows:
            if u == v and i < j:
                old = want.get((i, j), (0.0, 0.0, 0.0, 0))
                want[i, j] = (old[0] + r * s, old[1] + r * r, old[2] + s * s, old[3] + 1)
    frame = _ratings(spark, rows)
    got = ratings.joined_films(ratings.user_item_sums(frame), ratings.popular_films(frame, popular_rows), pairs_per_key=7)
    assert {(r.item_a, r.item_b): (r.sxy, r.sxx, r.syy, r.strength) for r in got.collect()} == want


def test_ratings_are_dealt_out_before_they_are_grouped(spark):
    """Groups are nearly as many as rows, so a task that reads must not hold them: aggregates stand above the shuffle."""
    for frame in (approx.approx_distinct_raters(_ratings(spark)), ratings.user_rating_stats(_ratings(spark))):
        plan = _plan(frame)
        assert "Exchange" in plan and plan.rindex("Exchange") > plan.rindex("Aggregate"), plan


def test_ranks_in_few_groups_join_without_a_shuffle(spark):
    """A join by group would bring all rows of a group to one task."""
    rows = spark.createDataFrame([("x", n) for n in range(9)] + [("y", n) for n in range(4)], "name string, n int")
    ranked = splits.rank_within_groups(rows, ["name"], [F.col("n").desc()], few_groups=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(ranked)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {(r.name, r.n): r.rn for r in ranked.collect()} == (
        {("x", n): 9 - n for n in range(9)} | {("y", n): 4 - n for n in range(4)})


def test_added_pairs_are_sorted_with_the_shuffle_that_sums_them(spark):
    sums = ratings.pair_sums(_ratings(spark))
    saved, added = keep_table_counted(sums, "saved")[0], keep_table_counted(sums, "added")[0]
    assert _plan(ratings.joined_pair_sums(saved, added).orderBy("item_a", "item_b")).count("Exchange") == 1


def test_similarities_are_kept_before_they_are_sorted(spark, small_dir, monkeypatch):
    """A sort reads its input twice, which would make all pairs twice."""
    seen = []
    write = src.write_similarities
    monkeypatch.setattr(src, "write_similarities", lambda sims, *rest: (seen.append(_plan(sims)), write(sims, *rest)))
    assert ratings_plans.write_similarities(spark, small_dir).count() > 0
    assert len(seen) == 1 and "Aggregate" not in seen[0]


def test_both_films_of_a_pair_come_from_one_reading(spark):
    sims = spark.createDataFrame([(1, 2, 0.99, 60), (1, 3, 0.5, 60)], "item_a bigint, item_b bigint, score double, strength bigint")
    both = ratings.both_ways(sims, 0.97, 50)
    assert "Union" not in _plan(both)
    assert sorted(map(tuple, both.collect())) == [(1, 2, 0.99, 60), (2, 1, 0.99, 60)]

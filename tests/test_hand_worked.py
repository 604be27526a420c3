"""Results worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from kestrel.functions.text import like_regex
from kestrel.operators import attendance, graph, ratings, text
from kestrel.operators.components import connected_components
from kestrel.operators.running import hash_bucket, running_sum
from kestrel.plans import ratings as ratings_plans
from kestrel.plans import text as text_plans
from kestrel.sources import readers
from kestrel.streaming import jobs

DAY = dt.date(2026, 12, 2)
MIDNIGHT = 1_796_169_600_000


def _swipes(spark, rows):
    return spark.createDataFrame([(e, "Ann", "FT", MIDNIGHT + ms, "IN", DAY) for e, ms in rows],
                                 "emp_id string, name string, designation string, ts_ms bigint, status string, day date")


def test_late_arrivals(spark):
    nine = 9 * 3_600_000
    swipes = _swipes(spark, [("A", nine), ("A", nine + 10), ("B", nine + 30_000), ("C", nine + 75 * 60_000),
                             ("C", nine + 75 * 60_000), ("C", nine + 80 * 60_000), ("D", 24 * 3_600_000 + 30 * 60_000)])
    got = {r.emp_id: r.delay_minutes for r in attendance.late_arrivals(swipes).collect()}
    assert got == {"B": 0, "C": 75, "D": 930}


def test_similar_items_for_user_history(spark):
    rows = [(1, 10, 5.0), (1, 11, 4.0), (1, 12, 2.0), (2, 10, 5.0)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "user_id bigint, item_id bigint, rating double, ts_seconds bigint")
    films = spark.createDataFrame([(20, "Twenty (2001)")], "item_id bigint, title string")
    sims = spark.createDataFrame([(10, 20, 0.99, 60), (11, 20, 0.995, 70), (10, 21, 0.99, 50), (12, 22, 1.0, 99),
                                  (10, 12, 1.0, 99), (5, 11, 0.98, 51)],
                                 "item_a bigint, item_b bigint, score double, strength bigint")
    got = [tuple(r) for r in ratings.similar_items_for_user_history(table, films, sims).collect()]
    assert got == [(20, "Twenty (2001)", 0.995, 70, 11, 2), (5, None, 0.98, 51, 11, 1)]


def test_current_ratings(spark):
    table = spark.createDataFrame([(1, 1, 3.0, 200), (1, 1, 5.0, 100), (1, 1, 4.0, 200), (1, 1, 2.0, None)],
                                  "user_id bigint, item_id bigint, rating double, ts_seconds bigint")
    assert [tuple(r) for r in ratings.current_ratings(table).collect()] == [(1, 1, 4.0, 200)]


def test_long_path_needs_few_rounds(spark, monkeypatch):
    from kestrel.operators import components
    rounds = []
    keep = components._keep_round
    monkeypatch.setattr(components, "_keep_round", lambda links: rounds.append(1) or keep(links))
    path = spark.range(1, 1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in connected_components(path).collect()} == {1}
    assert len(rounds) < 30


def test_running_sum_crosses_buckets(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("h"), F.lit(1).alias("v"))
    got = running_sum(rows.withColumn("b", hash_bucket(F.col("h"))), ["g"], "b", ["h"], "v", "n")
    assert sorted(r.n for r in got.where("g = 0").collect()) == list(range(1, 2501))


def test_line_breaks_do_not_match(spark):
    row = spark.createDataFrame([("AMOS",), ("AMOS\n",)], "x string").select(F.col("x").rlike(like_regex("A%S")))
    assert [r[0] for r in row.collect()] == [True, False]
    lines = spark.createDataFrame([("1 2 3\r",), ("1 2 3",)], "value string")
    assert readers.parse_adjacency(lines).count() == 1


def test_null_employee_number_stays(spark):
    staff = spark.createDataFrame([(None,), ("empno",), ("7",)], "empno string")
    assert sorted(str(r.empno) for r in readers.drop_repeated_headers(staff).collect()) == ["7", "None"]


def test_rejected_ratings_are_written_aside(spark, odd_dir, scratch):
    aside = os.path.join(scratch, "rejected")
    accepted = ratings_plans.read_ratings(spark, odd_dir, aside).count()
    assert accepted + spark.read.parquet(aside).count() == spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
    assert "reason" in spark.read.parquet(aside).columns


def test_streaming_reads_a_table_of_several_files(spark, small_dir, scratch):
    folder = os.path.join(scratch, "book_lines.parquet")
    spark.read.parquet(f"{small_dir}/book_lines.parquet").repartition(3).write.parquet(folder)
    got = compare.spark_rows(jobs.streaming_word_counts(spark, scratch))
    assert sorted(map(str, got)) == sorted(map(str, compare.spark_rows(text_plans.word_counts(spark, small_dir))))


def test_frequent_words_among_many(spark):
    lines = spark.range(30_000).select(F.concat_ws(" ", F.concat(F.lit("w"), F.col("id")), F.lit("often"),
                                                   F.when(F.col("id") % 2 == 0, "half")).alias("value"))
    got = {r.word: r.n_est for r in text.approx_top_words(lines, 2).collect()}
    assert abs(got["often"] - 30_000) <= 75 and abs(got["half"] - 15_000) <= 75


def test_components_of_the_graph(spark):
    adjacency = spark.createDataFrame([(5, [4, 5]), (3, [4]), (9, []), (7, [8])], "node_id bigint, neighbors array<bigint>")
    got = {r.node_id: r.component for r in graph.hero_components(adjacency).collect()}
    assert got == {5: 3, 4: 3, 3: 3, 9: 9, 7: 7, 8: 7}

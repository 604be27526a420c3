"""Physical plans: no Python rows, no Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from kestrel.plans import attendance, graph, ratings, reports, text

PLAN_QUERIES = [
    ratings.rating_histogram, ratings.item_popularity, ratings.item_similarity, ratings.similar_items,
    ratings.similar_items_by_genre, ratings.item_genre_labels, ratings.item_rating_stats,
    ratings.genre_rating_stats, ratings.top_k_similar_per_item, ratings.approx_similar_items,
    attendance.attendance_daily, attendance.longest_break, attendance.cohort_mean_span, attendance.span_calendar,
    attendance.monthly_attendance_summary, reports.nth_highest_salary, reports.customer_spend,
    reports.staff_by_name, text.word_counts, text.top_words, graph.node_degree, graph.most_connected,
    graph.top_connected_nodes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_no_python_and_no_cartesian(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_anchor_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(ratings.similar_items(spark, small_dir))
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id,50)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.mean_salary(spark, small_dir))
    assert "ReadSchema: struct<empno:string,sal:int>" in plan


def test_windows_are_partitioned(spark, small_dir):
    for df in (attendance.attendance_daily(spark, small_dir), ratings.top_k_similar_per_item(spark, small_dir)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                # Partition expressions come first in a window spec; an
                # unpartitioned window starts with its ordering instead.
                first = line.split("windowspecdefinition(")[1].split(",")[0]
                assert not first.startswith("specifiedwindowframe"), line
                assert "ASC" not in first and "DESC" not in first, line
        assert "SinglePartition" not in _plan(df)


def test_film_catalogue_is_dealt_out_before_whole_rows_are_sorted(spark, small_dir):
    steps = _plan(ratings.read_film_genres(spark, small_dir)).splitlines()
    dealt = next(n for n, step in enumerate(steps) if "Exchange hashpartitioning(item_id" in step)
    sorts = [n for n, step in enumerate(steps) if "Sort [item_id" in step]
    assert sorts and max(sorts) < dealt

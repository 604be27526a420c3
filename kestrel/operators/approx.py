"""Sketch-based variants of the ratings queries.

The sketches are Spark's built-in mergeable aggregates (HyperLogLog++).  A
sketch takes far more room than a film's few ratings, so the ratings are dealt
out by film first: each film then has one sketch, not one in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the per-film distinct-rater sketch.
RATERS_RSD = 0.01


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """``item_id, n_users_est``: sketched number of distinct raters per film."""
    return ratings.repartition("item_id").groupBy("item_id").agg(
        F.approx_count_distinct("user_id", RATERS_RSD).cast("bigint").alias("n_users_est"))

"""A badge log kept by day, so that reports on some days read only these days' files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "emp_id string, name string, designation string, ts_ms bigint, status string, day date"


def store_days(swipes: DataFrame, folder: str) -> None:
    """Replace every day that ``swipes`` holds, as a whole, in the table at ``folder``; its other days stay.

    So loading a log again changes nothing, and a fuller log of a day adds its late swipes.  Days are
    written once all tasks are done; a day too big for one task is split over several files.
    """
    (swipes.select("emp_id", "name", "designation", "ts_ms", "status", "day").hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def read_stored_swipes(spark: SparkSession, folder: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The stored swipes, of all days or from the first to the last of ``days``, as :func:`read_badge_swipes` gives them."""
    stored = spark.read.schema(COLUMNS).parquet(folder)
    return stored if days is None else stored.where(F.col("day").between(*days))

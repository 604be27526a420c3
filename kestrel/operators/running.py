"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def hash_bucket(key: Column) -> Column:
    """The top bits of a 64-bit hash: 4096 buckets that follow the hash's unsigned order."""
    return F.shiftrightunsigned(key, 64 - BUCKET_BITS).cast("int")


def running_sum(rows: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, out: str,
                stats: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group up to and including this one.

    Rows are ordered by ``bucket``, then by ``order``.  Only a bucket's rows are sorted in one
    task; what lies before the bucket comes from the buckets' totals, of which a group has as
    many as it has buckets.  ``stats`` may be a cheaper frame with the same groups, buckets
    and values.  Null groups are groups of their own.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = ((rows if stats is None else stats).groupBy(*keys).agg(F.sum(value).alias("_total"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys],
                      F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (rows.withColumn(out, F.sum(value).over(within)).join(totals, same)
            .withColumn(out, F.col(out) + F.col("_before")).drop("_before", *[f"_{k}" for k in keys]))

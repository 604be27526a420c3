"""Writers for tables that are saved for later lookups.

Sorted outputs are written through a range-partitioned sort, so each task
writes one contiguous key range and the part files, read in name order,
hold the rows in key order.  No single task sees the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SIMILARITY_SCHEMA = StructType([
    StructField("item_a", LongType()),
    StructField("item_b", LongType()),
    StructField("score", DoubleType()),
    StructField("strength", LongType()),
])


# Ratings that one task writes to its sets.
ROWS_PER_TASK = 1_000_000
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_similarities(sims: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save an item similarity table ordered by ``item_a, item_b``.

    ``fmt="parquet"`` (default) keeps the types; ``fmt="text"`` writes one
    tab-separated line per pair.
    """
    ordered = sims.select(*SIMILARITY_SCHEMA.fieldNames()).orderBy("item_a", "item_b")
    if fmt == "parquet":
        ordered.write.mode("errorifexists").parquet(path)
    elif fmt == "text":
        (ordered.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in SIMILARITY_SCHEMA.fieldNames()])
                        .alias("value"))
         .write.mode("errorifexists").text(path))
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'text'")


def read_similarities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a folder written by :func:`write_similarities`."""
    if fmt == "parquet":
        return spark.read.schema(SIMILARITY_SCHEMA).parquet(path)
    if fmt == "text":
        return (spark.read.schema(SIMILARITY_SCHEMA).option("sep", "\t").option("quote", "")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'text'")


def write_sets(rows: DataFrame, path: str, columns: list[str], sets: Column, set_cols: list[str], sort_cols: list[str],
               rows_per_task: int = ROWS_PER_TASK) -> None:
    """Write train/test sets as folders ``set_col=value/...``, each sorted by ``sort_cols``.

    ``sets`` is an array with the ``set_cols`` of every set that a row belongs to.  Rows are dealt out by ranges of
    ``sort_cols`` and sorted once; their task then writes them to the files of all their sets side by side, which
    keeps the order.
    """
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task))
    ordered = rows.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols).select(*columns, F.inline(sets))
    # With fewer open files than sets, Spark would sort all rows again by set.
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "1000")
    try:
        ordered.write.mode("errorifexists").partitionBy(*set_cols).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def read_sets(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a folder written by :func:`write_sets`, partition columns as text."""
    return (spark.read.option("basePath", path)
            .option("recursiveFileLookup", "false")
            .parquet(path).select(*columns))

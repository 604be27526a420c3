"""Incremental versions of the counting and attendance queries.

Every job reads its raw table as a file stream, validates rows with the
same rules as the batch readers, and keeps an :class:`UpdatableTable`
current.  Counts and sums are Spark streaming aggregations in ``update``
mode: their running state lives in Spark's state store inside the
checkpoint folder, so a restart resumes without losing or double-counting
rows.

The daily attendance table needs each day's swipes in time order, which
no running aggregate can keep exactly when swipes arrive late.  Each
micro-batch therefore appends its valid swipes to a swipe store
(partitioned by day), and recomputes the daily rows of just the
(employee, day) keys it touched from that store, with the batch operator.

Each job takes ``(spark, data_dir)`` plus optional output and checkpoint
folders (by default fresh folders under the shared checkpoint folder),
runs until the available input is consumed and returns the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from kestrel.operators import attendance, text
from kestrel.plans.tables import table_path
from kestrel.session import new_scratch_dir, path_status
from kestrel.sources import schemas, validate_badge_swipes, validate_ratings
from kestrel.streaming.tables import UpdatableTable, run_available, stream_parquet

DAILY_SCHEMA = StructType([
    StructField("emp_id", StringType()), StructField("day", DateType()), StructField("swipes", LongType()),
    StructField("span_minutes", LongType()), StructField("inside_minutes", LongType()),
    StructField("longest_break_minutes", LongType()),
])
HOURLY_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("swipes", LongType())])
HISTOGRAM_SCHEMA = StructType([StructField("rating", DoubleType()), StructField("n", LongType())])
POPULARITY_SCHEMA = StructType([StructField("item_id", LongType()), StructField("n", LongType())])
WORDS_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
SPEND_SCHEMA = StructType([StructField("customer_id", LongType()), StructField("total", DecimalType(28, 2))])

STORE_SCHEMA = StructType([
    StructField("emp_id", StringType()), StructField("ts_ms", LongType()),
    StructField("batch", LongType()), StructField("day", DateType()),
])


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = None if (out_dir and checkpoint) else new_scratch_dir(spark, name)
    return out_dir or f"{root}/table", checkpoint or f"{root}/checkpoint"


def _run_update(aggregated: DataFrame, table: UpdatableTable, checkpoint: str) -> None:
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(table.write_batch)
             .trigger(availableNow=True)
             .start())
    run_available(query)


def _source_folder(spark: SparkSession, data_dir: str, table: str, source_dir: str | None) -> tuple[str, str]:
    """What to stream: ``source_dir``, the table's own folder, or the one file that is the table."""
    own = table_path(data_dir, table)
    if source_dir or path_status(spark, own) == "folder":
        return source_dir or own, "*.parquet"
    return data_dir, f"{table}.parquet"


def streaming_rating_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None, source_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per rating value, kept current as ratings stream in."""
    folder, glob = _source_folder(spark, data_dir, "ratings", source_dir)
    out, ckpt = _folders(spark, "stream-histogram", out_dir, checkpoint)
    rows = validate_ratings(stream_parquet(spark, folder, schemas.RATINGS, glob, max_files_per_trigger)).rows
    table = UpdatableTable(out, ("rating",), HISTOGRAM_SCHEMA)
    _run_update(rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n")), table, ckpt)
    return table.current(spark)


def streaming_item_popularity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None, source_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per film, kept current as ratings stream in."""
    folder, glob = _source_folder(spark, data_dir, "ratings", source_dir)
    out, ckpt = _folders(spark, "stream-popularity", out_dir, checkpoint)
    rows = validate_ratings(stream_parquet(spark, folder, schemas.RATINGS, glob, max_files_per_trigger)).rows
    table = UpdatableTable(out, ("item_id",), POPULARITY_SCHEMA)
    _run_update(rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), table, ckpt)
    return table.current(spark)


def streaming_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, source_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrences of every token, kept current as lines stream in."""
    folder, glob = _source_folder(spark, data_dir, "book_lines", source_dir)
    out, ckpt = _folders(spark, "stream-words", out_dir, checkpoint)
    lines = stream_parquet(spark, folder, schemas.LINES, glob, max_files_per_trigger)
    table = UpdatableTable(out, ("word",), WORDS_SCHEMA)
    _run_update(text.word_counts(lines, keep_empty=True), table, ckpt)
    return table.current(spark)


def streaming_customer_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None, source_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's exact total, kept current as orders stream in."""
    folder, glob = _source_folder(spark, data_dir, "customer_orders", source_dir)
    out, ckpt = _folders(spark, "stream-spend", out_dir, checkpoint)
    orders = stream_parquet(spark, folder, schemas.CUSTOMER_ORDERS, glob, max_files_per_trigger)
    table = UpdatableTable(out, ("customer_id",), SPEND_SCHEMA)
    totals = orders.groupBy("customer_id").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
    _run_update(totals, table, ckpt)
    return table.current(spark)


def streaming_hourly_swipes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None, source_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid swipes per UTC hour of event time; a late swipe counts in its own hour.

    There is no watermark on purpose: a swipe however late must still be
    counted, and the state is one row per hour.
    """
    folder, glob = _source_folder(spark, data_dir, "badge_swipes", source_dir)
    out, ckpt = _folders(spark, "stream-hourly", out_dir, checkpoint)
    raw = stream_parquet(spark, folder, schemas.BADGE_SWIPES, glob, max_files_per_trigger)
    rows = validate_badge_swipes(raw).rows
    hourly = (rows.groupBy(F.window(F.timestamp_millis("ts_ms"), "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("swipes"))
              .select(F.col("w.start").alias("window_start"), "swipes"))
    table = UpdatableTable(out, ("window_start",), HOURLY_SCHEMA)
    _run_update(hourly, table, ckpt)
    return table.current(spark)


class _AttendanceBatch:
    """Per-micro-batch step of :func:`streaming_attendance_daily`."""

    def __init__(self, store: str, quarantine: str, table: UpdatableTable):
        self.store = store
        self.quarantine = quarantine
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two writes read the batch: keep it for their duration instead of
        # reading and validating the new files twice.  A lost cached block is
        # recomputed from the same files.
        batch.persist()
        try:
            loaded = validate_badge_swipes(batch)
            loaded.quarantine.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
            (loaded.rows.select("emp_id", "ts_ms", "day")
             .write.mode("overwrite").partitionBy("day").parquet(f"{self.store}/batch={batch_id}"))
        finally:
            batch.unpersist()
        stored = spark.read.schema(STORE_SCHEMA).option("basePath", self.store).parquet(self.store)
        touched = stored.filter(F.col("batch") == F.lit(batch_id)).select("emp_id", "day").distinct()
        affected = stored.filter(F.col("batch") <= F.lit(batch_id)).join(touched, ["emp_id", "day"], "left_semi")
        self.table.write_batch(attendance.attendance_daily(affected), batch_id)


def streaming_attendance_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None, source_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily attendance table, kept current as swipes stream in, late ones included.

    Rows without a time or a parseable day go to ``<out>/quarantine``.
    """
    folder, glob = _source_folder(spark, data_dir, "badge_swipes", source_dir)
    out, ckpt = _folders(spark, "stream-attendance", out_dir, checkpoint)
    raw = stream_parquet(spark, folder, schemas.BADGE_SWIPES, glob, max_files_per_trigger)
    table = UpdatableTable(f"{out}/daily", ("emp_id", "day"), DAILY_SCHEMA)
    step = _AttendanceBatch(f"{out}/swipes", f"{out}/quarantine", table)
    query = (raw.writeStream.option("checkpointLocation", ckpt)
             .foreachBatch(step).trigger(availableNow=True).start())
    run_available(query)
    return table.current(spark)

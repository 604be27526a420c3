"""Streaming sources and an updatable keyed output table.

Sources are Spark file streams over a folder of Parquet files; progress is
kept in a checkpoint folder, so a stopped query resumes where it left off.

:class:`UpdatableTable` is the output: each micro-batch writes the rows it
changed to its own folder ``batch=<id>``, overwriting that folder if the
batch is replayed after a failure, so a replay never double-counts.  The
current table is, for every key, the row of the latest batch that touched
it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.session import path_status

BATCH_COLUMN = "batch"


def stream_parquet(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``).

    Files are taken in the order the source lists them; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@dataclass(frozen=True)
class UpdatableTable:
    """A keyed table kept current by per-batch update folders under ``path``."""

    path: str
    keys: tuple[str, ...]
    schema: StructType

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows one batch changed; replaying the batch overwrites them."""
        (changed.select(*self.schema.fieldNames())
         .write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}"))

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest version of every key's row (empty before the first batch)."""
        stored = StructType(list(self.schema.fields) + [StructField(BATCH_COLUMN, LongType())])
        if path_status(spark, self.path) is None:
            return spark.createDataFrame([], self.schema)
        versions = spark.read.schema(stored).option("basePath", self.path).parquet(self.path)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_v.{c}").alias(c)
                               for c in self.schema.fieldNames()])


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")

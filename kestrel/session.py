"""Session settings and shared scratch storage.

Jobs that must cut lineage (iterative graph searches, global row
positions) or write intermediate folders use the checkpoint folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session that has
none gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Timestamps are interpreted in UTC and adaptive execution is on, so
    shuffle partitions are coalesced and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under :func:`scratch_root` (not created)."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result twice and must see
    identical rows both times, and to keep iterative plans short.  A lost
    executor then re-reads the checkpoint instead of recomputing.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame, label: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under :func:`scratch_root` and read it back.

    Like :func:`materialize` this cuts the lineage, but the kept copy is a
    columnar table: later lookups read only the columns they use and skip
    row groups by their min/max statistics, which ``sort_within`` (a sort
    inside each task, no extra shuffle) makes selective for those columns.
    """
    return keep_table_counted(df, label, sort_within)[0]


def keep_table_counted(df: DataFrame, label: str, sort_within: list[str] | None = None,
                       flag: str | None = None) -> tuple[DataFrame, int]:
    """:func:`keep_table`, also returning how many rows were written.

    The count is observed during the write itself (no second job).  With
    ``flag`` (a boolean column) it counts only the rows where it is true.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    counted = F.count(F.lit(1)) if flag is None else F.count_if(F.col(flag))
    observation = Observation(label)
    out = df.observe(observation, counted.alias("rows"))
    out = out.sortWithinPartitions(*sort_within) if sort_within else out
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(observation.get["rows"] or 0)


def keep_table_observed(df: DataFrame, label: str, **measures: Column) -> tuple[DataFrame, dict]:
    """:func:`keep_table`, also returning aggregates of the rows, measured during the write itself."""
    path = new_scratch_dir(df.sparkSession, label)
    observation = Observation(label)
    df.observe(observation, *[c.alias(name) for name, c in measures.items()]).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"`` or, for a path that does not exist, None; in any file system Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(location):
        return None
    return "folder" if system.getFileStatus(location).isDirectory() else "file"


class KeptTable:
    """A Parquet table in the shared folder that its maker may remove when it is no longer read."""

    def __init__(self, df: DataFrame, label: str):
        self._spark, self._schema = df.sparkSession, df.schema
        self._path = new_scratch_dir(self._spark, label)
        df.write.mode("errorifexists").parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def remove(self) -> None:
        """Delete this table's own folder, through the file system that holds it."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a path pattern whose write was committed, in name order; in any file system Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    return sorted(status.getPath().getParent().toString() for status in found or [])

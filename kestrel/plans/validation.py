"""The check of a data folder's raw tables before a run, and the same counts in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import sources as src
from kestrel.plans import tables
from kestrel.session import new_scratch_dir


def validate_inputs_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``source, n_rows, n_accepted, n_rejected`` per raw table, with the bad rows set aside.

    Each table's rejected rows go to a folder of its name in ``quarantine_dir`` (by default a new one
    under the shared checkpoint folder), with the reason for each.
    """
    target = (quarantine_dir or new_scratch_dir(spark, "quarantine")).rstrip("/")
    counts = []
    for name, (schema, fault) in src.CHECKS.items():
        rows, faulty = src.set_aside(spark.read.schema(schema).parquet(tables.table_path(data_dir, name)), fault(),
                                     f"{target}/{name}")
        counts.append((name, rows, rows - faulty, faulty))
    return spark.createDataFrame(counts, "source string, n_rows bigint, n_accepted bigint, n_rejected bigint")


# ---------------------------------------------------------------- reference SQL

_ACCEPTED = {
    "ratings": "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL",
    "films": "title IS NOT NULL",
    "genres": "name <> '' AND genre_id IS NOT NULL",
    "badge_swipes": "ts_ms IS NOT NULL AND regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')"
                    " AND try_strptime(day, '%d/%m/%Y') IS NOT NULL",
    "staff": "empno <> 'empno'",
    "hero_names": r"""regexp_matches(value, '^\s*[+-]?[0-9]+\s*"')""",
    "hero_graph": r"regexp_full_match(value, '[ \t]*[+-]?[0-9]+([ \t]+[+-]?[0-9]+)*[ \t]*')",
}
VALIDATE_INPUTS_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, count(*) AS n_rows, count(*) FILTER (WHERE {good}) AS n_accepted,"
    f" count(*) FILTER (WHERE NOT coalesce({good}, false)) AS n_rejected FROM {name}" for name, good in _ACCEPTED.items())

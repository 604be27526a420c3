"""Checks of the raw inputs before a run.

Each check tells why a row of a table can't be used, by the rules that the
readers apply when they skip such rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions import strip_space
from kestrel.sources import schemas
from kestrel.sources.readers import ADJACENCY_TOKEN, WHOLE_NUMBER, parse_day, rating_fault, swipe_fault


def _number(text: Column) -> Column:
    """A whole number, or null for any other text."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def _genre_fault() -> Column:
    return (F.when(F.coalesce(F.length("name"), F.lit(0)) == 0, "missing name")
            .when(F.col("genre_id").isNull(), "missing genre_id"))


def _name_line_fault() -> Column:
    line = F.coalesce("value", F.lit(""))
    node = _number(strip_space(F.get(F.split(line, '"', 2), 0)))
    return F.when(~line.contains('"'), "no quoted name").when(node.isNull(), "no whole number before the name")


def _adjacency_line_fault() -> Column:
    ids = F.regexp_extract_all(F.coalesce("value", F.lit("")), F.lit(ADJACENCY_TOKEN), 0)
    return F.when(F.size(ids) == 0, "blank line").when(F.exists(ids, lambda t: _number(t).isNull()), "not a whole number")


#: Per table its fixed schema and a function that makes the column with a row's fault, null for good rows.
CHECKS: dict[str, tuple[StructType, Callable[[], Column]]] = {
    "ratings": (schemas.RATINGS, rating_fault),
    "films": (schemas.FILMS, lambda: F.when(F.col("title").isNull(), "missing title")),
    "genres": (schemas.GENRES, _genre_fault),
    "badge_swipes": (schemas.BADGE_SWIPES, lambda: swipe_fault(parse_day(F.col("day")))),
    "staff": (schemas.STAFF, lambda: F.when(F.col("empno") == "empno", "repeated header")),
    "hero_names": (schemas.LINES, _name_line_fault),
    "hero_graph": (schemas.LINES, _adjacency_line_fault),
}


def set_aside(table: DataFrame, fault: Column, path: str) -> tuple[int, int]:
    """Write the faulty rows to ``path``, as stored and with their ``reason``; count all rows and the faulty ones.

    Rows are counted on their way to the writer, so the table is read once.
    """
    seen = Observation("checked-rows")
    faulty = F.col("reason").isNotNull()
    (table.withColumn("reason", fault).observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(faulty).alias("faulty"))
     .where(faulty).write.mode("errorifexists").parquet(path))
    return seen.get["rows"], seen.get["faulty"]

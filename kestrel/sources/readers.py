"""Distributed readers for the raw inputs.

Every reader takes a path and a format.  ``"parquet"`` reads a Parquet
table with the fixed schema (no footer-based inference, so columns are
bound by name and pruned at the scan); ``"text"`` reads the original
delimited text layout, binding fields by position with quoting turned
off, so quotes are ordinary characters and a bad number becomes null.

Readers that validate rows come in two forms: ``load_x`` returns a
:class:`Loaded` pair of the accepted rows and a quarantine frame of the
rejected ones with a ``reason`` column; ``read_x`` returns the accepted
rows only.  The validation steps are exposed as ``validate_x`` so that the
streaming jobs apply exactly the same rules to each micro-batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.sources import schemas

# Field separators of the delimited text layouts.
TEXT_SEPARATORS = {
    "ratings": "\t",
    "films": "|",
    "genres": "|",
    "badge_swipes": ",",
    "staff": ",",
    "people": ",",
    "customer_orders": ",",
}

# The day field of the badge log: day and month unpadded (one or two
# digits), four-digit year.
DAY_PATTERN = "d/M/yyyy"
DAY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Maximal runs of characters other than spaces and tabs.
ADJACENCY_TOKEN = r"[^ \t]+"


@dataclass(frozen=True)
class Loaded:
    """Rows a reader accepted, and the rows it set aside with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               sep: str = ",", header: bool = False) -> DataFrame:
    """Read one raw input with a fixed schema, as Parquet or delimited text."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "text":
        return (spark.read.schema(schema)
                .option("sep", sep)
                .option("quote", "")
                .option("header", str(header).lower())
                .option("mode", "PERMISSIVE")
                .option("encoding", "UTF-8")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'text'")


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per line (column ``value``), blank lines included."""
    if fmt == "parquet":
        return spark.read.schema(schemas.LINES).parquet(path)
    if fmt == "text":
        return spark.read.text(path)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'text'")


def _split(df: DataFrame, reason: Column) -> Loaded:
    """Rows where ``reason`` is null are accepted; the others are quarantined."""
    tagged = df.withColumn("_reason", reason)
    rows = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return Loaded(rows, bad)


# ---------------------------------------------------------------- ratings

def rating_fault() -> Column:
    """Why a raw ratings row is rejected; null if it isn't."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
            .when(F.col("item_id").isNull(), F.lit("missing item_id"))
            .when(F.col("rating").isNull(), F.lit("missing rating")))


def validate_ratings(raw: DataFrame) -> Loaded:
    """Accept rows with user, item and rating present; ``ts_seconds`` may be null.

    Nothing is deduplicated and out-of-range ratings are kept as given.
    """
    return _split(raw.select(*schemas.RATINGS.fieldNames()), rating_fault())


def load_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> Loaded:
    return validate_ratings(read_table(spark, path, schemas.RATINGS, fmt, TEXT_SEPARATORS["ratings"]))


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ratings ``user_id, item_id, rating, ts_seconds``, the input of every ratings job."""
    return load_ratings(spark, path, fmt).rows


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Profiles of the people who rate, as stored: implausible ages and repeated rows included."""
    return read_table(spark, path, schemas.USERS, fmt, "|")


# ---------------------------------------------------------------- films

FILM_COLUMNS = ["item_id", "title", "release_date", "video_release_date", "url"]
FLAG_COLUMNS = [f"flag_{g:02d}" for g in range(schemas.N_GENRE_FLAGS)]


def resolve_films(raw: DataFrame) -> DataFrame:
    """One catalogue row per ``item_id``, with its genre flags.

    A line with a single field (null title) is skipped.  When an id repeats,
    the row with the greatest title wins, then the greatest url; all of the
    winning row's columns come with it.  ``max`` over a struct sorts the whole
    rows, and few ids repeat, so the catalogue is dealt out by id first: however
    few files it has, a task then sorts only its share.

    The winner's title is simply the greatest title (the struct compares the
    title first), so it is its own aggregate: a query that only needs
    ``item_id`` and ``title`` keeps just that aggregate after column pruning
    and reads two columns of the catalogue, not all of them.
    """
    rest = [c for c in FILM_COLUMNS + FLAG_COLUMNS if c not in ("item_id", "title", "url")]
    best = F.max(F.struct("title", "url", *rest)).alias("best")
    return (raw.filter(F.col("title").isNotNull()).repartition("item_id")
            .groupBy("item_id").agg(F.max("title").alias("title"), best)
            .select("item_id", "title",
                    *[F.col(f"best.{c}").alias(c) for c in FILM_COLUMNS[1:] + FLAG_COLUMNS if c != "title"]))


def read_films_with_flags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return resolve_films(read_table(spark, path, schemas.FILMS, fmt, TEXT_SEPARATORS["films"]))


def read_films(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The film catalogue, one row per ``item_id``; dates stay text."""
    return read_films_with_flags(spark, path, fmt).select(*FILM_COLUMNS)


def genre_ids(flags_prefix: str = "") -> Column:
    """Ascending ids ``g`` whose flag column ``flag_gg`` equals exactly 1."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"{flags_prefix}{c}") == 1, F.lit(g)) for g, c in enumerate(FLAG_COLUMNS)
    ]))


def film_genres(films_with_flags: DataFrame) -> DataFrame:
    """``item_id, genre_ids`` from resolved catalogue rows."""
    return films_with_flags.select("item_id", genre_ids().alias("genre_ids"))


def read_film_genres(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Each film's list of genre ids, from the row :func:`read_films` chooses."""
    return film_genres(read_films_with_flags(spark, path, fmt))


# ---------------------------------------------------------------- genres

def clean_genres(raw: DataFrame) -> DataFrame:
    """Genre rows with a non-empty name and an id; the blank line is skipped."""
    return raw.filter((F.length("name") > 0) & F.col("genre_id").isNotNull()).select("name", "genre_id")


def read_genres(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return clean_genres(read_table(spark, path, schemas.GENRES, fmt, TEXT_SEPARATORS["genres"]))


# ---------------------------------------------------------------- badge log

def parse_day(day: Column) -> Column:
    """A ``d/M/yyyy`` text day as a date; null when it does not have that shape."""
    return F.when(day.rlike(DAY_SHAPE),
                  F.try_to_timestamp(day, F.lit(DAY_PATTERN)).cast("date"))


def day_texts(first: dt.date, last: dt.date) -> list[str]:
    """Every text that :func:`parse_day` reads as a day from ``first`` to ``last``."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return sorted({f"{d}/{m}/{day.year:04d}" for day in days
                   for d in (str(day.day), f"{day.day:02d}") for m in (str(day.month), f"{day.month:02d}")})


def swipe_fault(day: Column) -> Column:
    """Why a raw badge row is rejected, given its parsed day; null if it isn't."""
    return F.when(F.col("ts_ms").isNull(), F.lit("missing ts_ms")).when(day.isNull(), F.lit("unparseable day"))


def tag_badge_swipes(raw: DataFrame) -> DataFrame:
    """All raw badge rows with ``day`` as a date, the stored ``day_text`` and a ``fault`` (null for good rows)."""
    parsed = raw.select("emp_id", "name", "designation", "ts_ms", "status",
                        F.col("day").alias("day_text"), parse_day(F.col("day")).alias("day"))
    return parsed.withColumn("fault", swipe_fault(F.col("day")))


def validate_badge_swipes(raw: DataFrame) -> Loaded:
    """Accept swipes with a time and a parseable day; the day becomes a date.

    Identifiers, names and status are kept exactly as stored; repeated rows
    stay separate swipes.  The day comes from its own field, never from
    ``ts_ms``, so a night-shift swipe after midnight keeps its shift's day.
    """
    loaded = _split(tag_badge_swipes(raw), F.col("fault"))
    return Loaded(loaded.rows.drop("day_text", "fault"),
                  loaded.quarantine.drop("day", "fault").withColumnRenamed("day_text", "day"))


def load_badge_swipes(spark: SparkSession, path: str, fmt: str = "parquet") -> Loaded:
    raw = read_table(spark, path, schemas.BADGE_SWIPES, fmt, TEXT_SEPARATORS["badge_swipes"])
    return validate_badge_swipes(raw)


def read_badge_swipes(spark: SparkSession, path: str, fmt: str = "parquet",
                      days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Badge swipes ``emp_id, name, designation, ts_ms, status, day`` (day a date).

    ``days`` (first and last) reads only these.  They are looked up as the texts the log stores,
    which the scan itself can compare, so it skips whatever part of a log holds none of them.
    """
    raw = read_table(spark, path, schemas.BADGE_SWIPES, fmt, TEXT_SEPARATORS["badge_swipes"])
    return validate_badge_swipes(raw if days is None else raw.where(F.col("day").isin(day_texts(*days)))).rows


# ---------------------------------------------------------------- staff, people, orders

def drop_repeated_headers(raw: DataFrame) -> DataFrame:
    """Drop header lines repeated inside the data (``empno`` equal to ``'empno'``)."""
    return raw.filter(~F.col("empno").eqNullSafe("empno"))


def read_staff(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The staff table bound by position; ``manager`` may be the text ``'NULL'``."""
    raw = read_table(spark, path, schemas.STAFF, fmt, TEXT_SEPARATORS["staff"], header=(fmt == "text"))
    return drop_repeated_headers(raw)


def read_people(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """People ``id, name, age, num_friends`` as stored, implausible ages included."""
    return read_table(spark, path, schemas.PEOPLE, fmt, TEXT_SEPARATORS["people"])


def read_customer_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Order lines with an exact ``decimal(18,2)`` amount; refunds and nulls kept."""
    return read_table(spark, path, schemas.CUSTOMER_ORDERS, fmt, TEXT_SEPARATORS["customer_orders"])


# ---------------------------------------------------------------- text and graph

def read_book_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The book text, one row per line, nothing trimmed or deduplicated."""
    return read_lines(spark, path, fmt)


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_hero_names(lines: DataFrame) -> DataFrame:
    """``node_id, name`` from lines ``ID "NAME"``; one name per id.

    Lines without a double quote, or whose text before the first quote is not
    a whole number, are skipped.  The name runs to the second quote or the
    end of the line.  An id named twice keeps the greatest name.
    """
    parts = F.split(F.col("value"), '"', 3)
    id_text = _strip_space(F.get(parts, 0))
    parsed = (lines.filter(F.col("value").contains('"'))
              .select(F.when(id_text.rlike(WHOLE_NUMBER), id_text.try_cast("bigint")).alias("node_id"),
                      F.get(parts, 1).alias("name"))
              .filter(F.col("node_id").isNotNull()))
    return parsed.groupBy("node_id").agg(F.max("name").alias("name"))


def read_hero_names(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return parse_hero_names(read_lines(spark, path, fmt))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """``node_id, neighbors`` per adjacency line, in line order.

    Tokens are runs of characters other than spaces and tabs, so doubled or
    trailing white space adds no neighbour.  Lines with no token, or with a
    token that is not a whole number, are skipped.  Repeats and self-links
    are kept; a node may have several lines.
    """
    tokens = F.regexp_extract_all(F.col("value"), F.lit(ADJACENCY_TOKEN), 0)
    ids = F.transform(tokens, lambda t: F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint")))
    parsed = lines.select(ids.alias("ids"))
    return (parsed.filter((F.size("ids") > 0) & F.forall("ids", lambda x: x.isNotNull()))
            .select(F.get("ids", 0).alias("node_id"),
                    F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))).alias("neighbors")))


def read_hero_graph(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return parse_adjacency(read_lines(spark, path, fmt))

"""Locations of the raw tables inside a data folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``
(``ratings``, ``films``, ``genres``, ``badge_swipes``, ``staff``, ``people``,
``customer_orders``, ``book_lines``, ``hero_names``, ``hero_graph``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kestrel import sources as src
from kestrel.session import new_scratch_dir


def write_quarantine(loaded: src.Loaded, folder: str | None = None) -> DataFrame:
    """Write the rows that a reader set aside, with their reason, and return the accepted ones.

    They go to ``folder``, or to a new folder named quarantine under the shared checkpoint folder.
    """
    target = folder or new_scratch_dir(loaded.rows.sparkSession, "quarantine")
    loaded.quarantine.write.mode("errorifexists").parquet(target)
    return loaded.rows


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ratings(spark: SparkSession, data_dir: str):
    return src.read_ratings(spark, table_path(data_dir, "ratings"))


def users(spark: SparkSession, data_dir: str):
    return src.read_users(spark, table_path(data_dir, "users"))


def films(spark: SparkSession, data_dir: str):
    return src.read_films(spark, table_path(data_dir, "films"))


def films_with_flags(spark: SparkSession, data_dir: str):
    return src.read_films_with_flags(spark, table_path(data_dir, "films"))


def film_genres(spark: SparkSession, data_dir: str):
    return src.read_film_genres(spark, table_path(data_dir, "films"))


def genres(spark: SparkSession, data_dir: str):
    return src.read_genres(spark, table_path(data_dir, "genres"))


def badge_swipes(spark: SparkSession, data_dir: str, days: tuple[dt.date, dt.date] | None = None):
    return src.read_badge_swipes(spark, table_path(data_dir, "badge_swipes"), days=days)


def staff(spark: SparkSession, data_dir: str):
    return src.read_staff(spark, table_path(data_dir, "staff"))


def people(spark: SparkSession, data_dir: str):
    return src.read_people(spark, table_path(data_dir, "people"))


def customer_orders(spark: SparkSession, data_dir: str):
    return src.read_customer_orders(spark, table_path(data_dir, "customer_orders"))


def book_lines(spark: SparkSession, data_dir: str):
    return src.read_book_lines(spark, table_path(data_dir, "book_lines"))


def hero_names(spark: SparkSession, data_dir: str):
    return src.read_hero_names(spark, table_path(data_dir, "hero_names"))


def hero_graph(spark: SparkSession, data_dir: str):
    return src.read_hero_graph(spark, table_path(data_dir, "hero_graph"))

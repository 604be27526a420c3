"""Word-frequency queries over a data folder's book text.

Each query takes ``(spark, data_dir)``; ``*_SQL`` constants give the same
results in plain SQL over the raw ``book_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as ops
from kestrel.plans import tables


def read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.book_lines(spark, data_dir)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(tables.book_lines(spark, data_dir))


def mean_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_word_frequency(tables.book_lines(spark, data_dir))


def word_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line, blank ones included, and report the mean word frequency."""
    return mean_word_frequency(spark, data_dir)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words(tables.book_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_top_words(tables.book_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_words(tables.book_lines(spark, data_dir))


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that stand side by side more often than chance would have it."""
    return ops.word_associations(tables.book_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

# One row per token occurrence, with the tokenisation of the library.
TOKENS_CTE = r"""tok AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
                END) AS word
  FROM book_lines)"""

READ_BOOK_LINES_SQL = "SELECT value FROM book_lines"
WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM tok GROUP BY word"
MEAN_WORD_FREQUENCY_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(sum(n) // count(*) AS BIGINT) AS avg_n FROM (SELECT word, count(*) AS n FROM tok GROUP BY word)"""
WORD_FREQUENCY_JOB_SQL = MEAN_WORD_FREQUENCY_SQL
TOP_WORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tok WHERE word <> '' GROUP BY word)
ORDER BY n DESC, word LIMIT 20"""
WORD_ASSOCIATIONS_SQL = r"""WITH w AS (
  SELECT list_filter(string_split_regex(value, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS words FROM book_lines),
p AS (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM w WHERE len(words) > 1),
c AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY 1, 2),
l AS (SELECT first_word, second_word, n, n * sum(n) OVER () AS met,
             sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word) AS expected FROM c)
SELECT first_word, second_word, n, CAST(met AS DOUBLE) / CAST(expected AS DOUBLE) AS lift FROM l WHERE met > expected"""

"""Word frequencies of a text, one row per line.

Tokens follow :func:`kestrel.functions.tokens`: case-sensitive, split on
runs of non-ASCII-word characters, one empty token for a blank line.
Counting is a grouped count, combined map-side, so frequent words cost one
partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import tokens
from kestrel.session import keep_table_observed

TOP_WORDS = 20
# Words that the sketch of the most frequent ones keeps track of.
TRACKED_WORDS = 16384
# Relative standard deviation of the distinct-token sketch.
DISTINCT_RSD = 0.005


def token_rows(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token occurrence (column ``word``)."""
    return lines.select(F.explode(tokens(F.col("value"), keep_empty)).alias("word"))


def word_counts(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``word, n``: occurrences of every distinct token."""
    return token_rows(lines, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def mean_word_frequency(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``avg_n``: total tokens integer-divided by distinct tokens."""
    counts = word_counts(lines, keep_empty)
    return counts.agg(F.floor(F.sum("n") / F.count(F.lit(1))).cast("bigint").alias("avg_n"))


def top_words(lines: DataFrame, k: int = TOP_WORDS, keep_empty: bool = False) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent tokens, ties by word."""
    top = word_counts(lines, keep_empty).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # ``top`` has at most k rows, so numbering it in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("int"), "word", "n").orderBy("rank")


def approx_top_words(lines: DataFrame, k: int = TOP_WORDS, keep_empty: bool = False) -> DataFrame:
    """``word, n_est``: estimated ``k`` most frequent tokens.

    Spark's frequent-items sketch tracks up to ``TRACKED_WORDS`` words per task and merges
    the sketches.  With N tokens, an estimate is off by a few times N / ``TRACKED_WORDS`` at
    most, and the vocabulary itself is never shuffled.
    """
    top = token_rows(lines, keep_empty).agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("n_est"))


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """``n_tokens, distinct_est``: exact token total, sketched distinct count.

    One pass with a HyperLogLog++ sketch per task, merged at the end; the
    token column is never shuffled.
    """
    return token_rows(lines, True).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", DISTINCT_RSD).alias("distinct_est"))


def word_associations(lines: DataFrame) -> DataFrame:
    """``first_word, second_word, n, lift`` of the pairs of neighbouring words that chance doesn't explain.

    Pairs are consecutive non-empty tokens of one line.  ``lift`` is how many times more often the
    pair occurs than if its words met at random, given how often they begin and end a pair; only
    pairs with a lift above 1 are returned.  The pairs are counted once, and both words'
    counts are sums over that much smaller table.
    """
    words = lines.select(tokens(F.col("value"), keep_empty=False).alias("words")).where(F.size("words") > 1)
    pair = F.explode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first_word"),
                                  F.slice("words", 2, F.size("words") - 1).alias("second_word")))
    counted = words.select(pair.alias("pair")).groupBy("pair.first_word", "pair.second_word").agg(F.count(F.lit(1)).alias("n"))
    pairs, seen = keep_table_observed(counted, "word-pairs", total=F.sum("n"))
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("f"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("s"))
    # Whole numbers decide, so that a lift of exactly 1 is never rounded up.
    met, expected = (F.col("n").cast("decimal(18,0)") * F.lit(seen["total"] or 0).cast("decimal(18,0)"),
                     F.col("f").cast("decimal(18,0)") * F.col("s").cast("decimal(18,0)"))
    return (pairs.join(firsts, "first_word").join(seconds, "second_word").where(met > expected)
            .select("first_word", "second_word", "n", (met.cast("double") / expected.cast("double")).alias("lift")))

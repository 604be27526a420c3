"""Mixing of sources to target weights by weighted fair queueing.

A source's documents are shuffled and queue up.  Each copy of a document has
a virtual finish time: the words its source has sent by the end of it,
divided by the source's target.  All sources' queues merged by finish time
give a mix that keeps the target shares at every point; it ends where the
total budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.running import hash_bucket, running_sum
from kestrel.session import KeptTable

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
TIME_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target`` in words.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code-point
    order, null last, take the weights in turn.  The budget, a share of all
    words, is split by weight; a source never gets more than ``max_repeats``
    times its own words, and what it leaves is split among the others.
    """
    everything = Window.orderBy("_full_at", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Windows over one row per source, not over documents.
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_rank", F.row_number().over(by_name) - 1)
               .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   F.col("_rank") % len(weights) + 1))
               .withColumn("_limit", F.col("source_size") * float(max_repeats))
               .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
               .withColumn("_budget", F.sum("source_size").over(whole) * float(budget_share)))
    # In the order in which sources fill up, each sees what is left per unit of weight; the first
    # that this does not fill sets the level for itself and all after it.
    left = F.col("_budget") - F.coalesce(F.sum("_limit").over(everything), F.lit(0.0))
    weight_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(everything), F.lit(0.0))
    return (sources.withColumn("_level", left / weight_left)
            .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_full_at"),
                                               F.struct("_full_at", "_rank", "_level"))).over(whole)["_level"])
            .select("source", "source_size",
                    F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), "_limit")).alias("target")))


def queue_positions(documents: DataFrame, sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``_sent``: words of the source sent by the end of the document.

    ``documents`` has ``source``, ``size`` and ``_shuffle``, a hash that puts each source in
    random order; ``sizes`` is a cheap frame with the same three columns.
    """
    bucket = hash_bucket(F.xxhash64(F.lit(seed), "_shuffle"))
    queued = running_sum(documents.withColumn("_bucket", bucket), ["source"], "_bucket",
                         ["_shuffle"], "size", "_sent", stats=sizes.withColumn("_bucket", bucket))
    named = targets.withColumnRenamed("source", "_source")
    return (queued.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_bucket"))


def finish_times(max_repeats: int) -> Column:
    """The virtual finish time of each copy of a document, as an array; words of no target never finish."""
    return F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                       lambda copy: (copy * F.col("source_size") + F.col("_sent")) / F.nullif("target", F.lit(0.0)))


def closing_time(queued: DataFrame, budget: float, max_repeats: int = MAX_REPEATS) -> float:
    """The finish time of the last copy within the budget, all sources' copies in order of finish time.

    The copies are totalled by slice of virtual time first, and
    only a slice's copies are summed in order in one task.
    """
    copies = (queued.select("size", F.explode(finish_times(max_repeats)).alias("finish"))
              .where("size > 0 and finish is not null")
              # Copies that finish together count together.
              .groupBy("finish").agg(F.sum("size").alias("size"))
              .withColumn("_slice", F.floor(F.col("finish") * TIME_BUCKETS)))
    return (running_sum(copies, [], "_slice", ["finish"], "size", "_spent")
            .where(F.col("_spent") <= budget).agg(F.max("finish")).first()[0] or 0.0)


def mix_documents(documents: DataFrame, sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                  budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the finish times of the copies that the mix takes.

    ``documents`` carries ``source``, ``size`` (:func:`word_count`) and ``_shuffle`` (a
    hash of the row) besides any other columns; ``sizes`` is a written table with
    these three.  Every document stays, one that the mix leaves out with an empty
    list.  Documents without words are taken as often as finish times say.
    Equal rows have equal hashes and queue one behind the other; the same input gives the same mix.
    """
    # One row per source; two numbers follow from it and the sizes.
    targets = KeptTable(source_targets(sizes, weights, budget_share, max_repeats), "source-targets").read()
    budget = (targets.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    closing = closing_time(queue_positions(sizes, sizes, targets), budget, max_repeats)
    return (queue_positions(documents, sizes, targets)
            .withColumn("copies", F.filter(finish_times(max_repeats), lambda at: at <= F.lit(closing)))
            .drop("_sent"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, in order of finish time, without the columns added for mixing."""
    return (mixed.withColumn("_finish", F.explode("copies")).orderBy("_finish", "_shuffle")
            .drop("_finish", "_shuffle", "copies", "size", "source_size", "target"))

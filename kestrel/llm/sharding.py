"""Stable placement of records on weighted shards by rendezvous hashing.

Every shard draws a number for a record's key and the highest draw wins.  A
record's shard therefore depends on its key and the shards' weights alone,
and a further shard takes records only for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.running import hash_bucket, running_sum


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard, 0 to ``len(weights) - 1``, for a key of any type; a null key is a key like any other.

    A shard's draw is ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from a
    hash of key and shard number, so it wins a share of keys in proportion
    to its weight.  A weight must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, each with a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / F.lit(float(1 << 53))
        # Ties (practically only of equal keys with themselves) go to the lower shard.
        draws.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("draw"), F.lit(-shard).alias("shard")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["shard"]).cast("int")


def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``: each shard's records are numbered from 0 without gaps.

    Slots follow a hash of the key, so neither numbering nor writing a shard
    needs one task for all of it.  Repeated rows each get a slot; columns of
    the input named ``shard`` or ``slot`` are replaced.
    """
    placed = (records.drop("shard", "slot")
              .withColumn("shard", rendezvous_shard(F.col(key), weights))
              .withColumn("_order", F.xxhash64(key)).withColumn("_one", F.lit(1).cast("bigint"))
              .withColumn("_bucket", hash_bucket(F.col("_order"))))
    numbered = running_sum(placed, ["shard"], "_bucket", ["_order", key], "_one", "slot",
                           stats=placed.select("shard", "_bucket", "_one"))
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_order", "_one", "_bucket")

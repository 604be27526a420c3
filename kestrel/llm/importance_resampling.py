"""Drawing documents so that their words resemble those of target texts.

Documents and targets are compared by how often words, pairs and triples of words fall into each of a fixed
number of hash buckets.  A document weighs the more, the more its own features are typical of
the targets.  With a fixed random term of the right shape added to its log weight, the highest scores are a sample
drawn without replacement in proportion to the weights.

A batch's texts are joined by a sentinel and one search finds the words of all of them.  The CRC32 of a longer
feature follows from those of its words, so features are never put together as text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.splits import global_positions
from kestrel.session import keep_table

BUCKETS = 10_000
#: Longest run of words that makes a feature.
MOST_WORDS = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes of text joined for one search; a longer text is searched by itself.
JOINED_BYTES = 2 << 20

#: No UTF-8 text holds this byte, so it can stand between two texts.
SENTINEL = b"\xff"
WORD_OR_SENTINEL = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
SENTINEL_CRC = crc32(SENTINEL)
_CRC_POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=4096)
def _after_zeros(length: int) -> np.ndarray:
    """Tables, one per byte of a CRC, of what ``length`` further zero bytes make of it."""
    if length == 1:
        bits = []
        for bit in range(32):
            value = 1 << bit
            for _ in range(8):
                value = value >> 1 ^ (_CRC_POLYNOMIAL if value & 1 else 0)
            bits.append(value)
    else:
        half = _after_zeros(length // 2)
        ones = _shifted(_shifted(1 << np.arange(32, dtype=np.uint32), half), half)
        bits = _shifted(ones, _after_zeros(1)) if length % 2 else ones
    tables = np.zeros((4, 256), np.uint32)
    for bit, value in enumerate(bits):
        values = np.arange(256)
        tables[bit // 8] ^= np.where(values >> bit % 8 & 1, np.uint32(value), np.uint32(0))
    return tables


def _shifted(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def joined_crc(crcs: np.ndarray, following: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC32 of two strings joined, from both CRC32s and the byte length of the second one."""
    different, kind = np.unique(lengths, return_inverse=True)
    tables = np.array([_after_zeros(int(n)) for n in different]).reshape(-1, 4, 256)
    return (tables[kind, 0, crcs & 255] ^ tables[kind, 1, crcs >> 8 & 255] ^ tables[kind, 2, crcs >> 16 & 255]
            ^ tables[kind, 3, crcs >> 24]) ^ following


def joined_batches(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Cut texts into runs of bounded size, with the index of the first one; letters A to Z are lowered, null is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower()
        if held and size + len(data) > JOINED_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and for every feature of all texts its text and its bucket."""
    found = WORD_OR_SENTINEL.findall(SENTINEL.join(texts))
    crcs = np.fromiter(map(crc32, found), np.uint32, len(found))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    between = (lengths == 1) & (crcs == SENTINEL_CRC)
    offsets = np.flatnonzero(between) - np.arange(len(texts) - 1)
    crcs, lengths = crcs[~between], lengths[~between]
    text = np.searchsorted(offsets, np.arange(len(crcs)), "right")
    # A word with the space before it, as it continues a feature.
    spaced = joined_crc(np.full(len(crcs), crc32(b" "), np.uint32), crcs, lengths) if len(crcs) else crcs
    features, owners, run = [crcs], [text], crcs
    for more in range(1, MOST_WORDS):
        run = joined_crc(run[:-1], spaced[more:], lengths[more:] + 1) if len(run) > 1 else run[:0]
        inside = text[:len(run)] == text[more:]
        features.append(run[inside])
        owners.append(text[:len(run)][inside])
    return np.bincount(text, minlength=len(texts)), np.concatenate(owners), np.concatenate(features) % np.uint32(buckets)


def bucket_counts(documents: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task adds up its own and sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in joined_batches(batch.column(0)):
                total += np.bincount(feature_buckets(texts, buckets)[2], minlength=buckets)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    counted = (documents.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
               .toArrow())
    out = np.zeros(buckets, np.int64)
    out[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the log of how much likelier it is in the target than in the corpus, rounded down."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def random_term(key: Column, seed: int) -> Column:
    """A fixed draw from the Gumbel distribution for each key, in thousandths; a null key counts as an empty one."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def resample(documents: DataFrame, target: DataFrame, key: str, share: float, text: str = "text", seed: int = 42,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``key, n_words, n_features, weight, score, rank`` of every document; those with a ``rank`` are drawn.

    Of the documents with at least ``least_words`` words, the given percentage with the highest scores is drawn,
    rounded down; a tie goes to the smaller ``key``.  Texts are null or have no words: then ``weight`` is 0.
    Repeated rows are documents of their own with the same score.  Other columns of ``documents`` are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in joined_batches(batch.column(1)):
                words, owners, places = feature_buckets(texts, buckets)
                # Sums of whole numbers far below 2^53 are exact.
                weight = np.bincount(owners, shared.value[places], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:first + len(texts)], pa.array(words.astype(np.int64)),
                     pa.array(np.bincount(owners, minlength=len(texts)).astype(np.int64)), pa.array(weight.astype(np.int64))],
                    names=["key", "n_words", "n_features", "weight"])

    kind = documents.schema[key].dataType.simpleString()
    scored = keep_table(documents.select(key, text).mapInArrow(weigh, f"key {kind}, n_words bigint, n_features bigint, weight bigint")
                        .withColumn("score", F.col("weight") + random_term(F.col("key"), seed)), "document-weights")
    enough = F.col("n_words") >= least_words
    placed = global_positions(scored.where(enough), [F.col("score").desc(), F.col("key").asc()], "place", "candidates")
    drawn = F.when(F.col("place") <= F.floor(F.col("candidates") * F.lit(share) / 100), F.col("place"))
    return (placed.withColumn("rank", drawn).drop("place", "candidates")
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))).withColumnRenamed("key", key))

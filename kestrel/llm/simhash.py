"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree in most blocks of bits, so they
meet under some choice of blocks.  Among those that meet, a table of each
one's distances to fixed reference fingerprints rules pairs out: two
fingerprints within d bits of each other are within d at every reference.
The pairs left are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import NOT_SPACE, text_slices
from kestrel.operators.components import connected_components
from kestrel.session import KeptTable

HASH_SEED = 42
#: Fingerprints that are compared at once; two such parts meet in a task.
TILE = 1024
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    for part in text_slices(texts, NOT_SPACE):
        spaced, starts, ends = part.spaced()
        at = part.runs(shingle_words)
        # A text of fewer words is one shingle.
        words = np.diff(part.first)
        short = np.flatnonzero((words > 0) & (words < shingle_words))
        low = np.concatenate([starts[at], starts[part.first[short]]])
        high = np.concatenate([ends[at + shingle_words - 1], ends[part.first[short + 1] - 1]])
        owner = np.concatenate([part.text_of_word[at], short])
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(spaced[a:b], HASH_SEED) for a, b in zip(low.tolist(), high.tolist(), strict=True)),
                             np.uint64, len(low))
        counts = np.bincount(owner, minlength=len(words))
        order = np.argsort(owner, kind="stable") if len(short) else slice(None)
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        bits = np.unpackbits(hashes[order].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int64)
        majority = ones * 2 > counts[full, None]
        out[part.rows.start + full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def simhash(documents: DataFrame, keys: list[str], shingle_words: int, text: str = "text") -> DataFrame:
    """``keys`` of every document and its ``fingerprint``, 64 bits as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, repeats included.  Words are separated by ASCII white space and compared
    with A-Z in lower case.  The fingerprint of a text without words, or a null text, is zero.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _fingerprints(batch.column("_text"), shingle_words)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(prints.view(np.int64))],
                                             names=[*keys, "fingerprint"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(keys).schema)
    return documents.select(*keys, F.col(text).alias("_text")).mapInArrow(scan, f"{kinds}, fingerprint bigint")


def block_masks(most_bits: int) -> list[int]:
    """Choices of equal blocks, one of which holds for any two fingerprints within ``most_bits``.

    With three blocks more than bits may differ, three blocks always agree.
    """
    edges = np.linspace(0, 64, most_bits + 4).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tile_links(left: np.ndarray, right: np.ndarray | None, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect what is connected within a tile: each member and the centre of its group."""
    members = left if right is None else np.concatenate([left, right])
    table = np.bitwise_count(members[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    near = np.ones((len(members), len(members)), bool)
    for distances in table.T:
        near &= np.abs(distances[:, None] - distances[None, :]) <= most_bits
    a, b = np.nonzero(near)
    far = np.bitwise_count(members[a] ^ members[b]) > most_bits
    near[a[far], b[far]] = False
    centre = np.full(len(members), -1)
    for i in range(len(members)):
        if centre[i] >= 0:
            continue
        centre[i], front = i, np.array([i])
        while len(front):
            reached = near[front].any(axis=0) & (centre < 0)
            front = np.flatnonzero(reached)
            centre[front] = i
    linked = np.flatnonzero(centre != np.arange(len(members)))
    return members[linked], members[centre[linked]]


def fingerprint_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """``src, dst``: links that connect exactly the fingerprints connected by steps of at most ``most_bits``.

    ``prints`` has distinct fingerprints.  Those that agree in some choice of blocks are
    compared in tiles of bounded size, however many they are; a tile returns no more
    links than it has members.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed"))
        for i, m in enumerate(block_masks(most_bits))])).alias("key")).select("fingerprint", "key.*")
    meeting = (keyed.groupBy("choice", "agreed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .withColumn("parts", F.ceil(F.col("n") / TILE).cast("int")))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    tiles = (keyed.join(meeting, ["choice", "agreed"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("choice", "agreed", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("members")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            offsets = column.offsets.to_numpy()
            found = [_tile_links(values[a:b], None, most_bits) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch({name: np.concatenate([x[i] for x in found]).view(np.int64) if found
                                   else np.zeros(0, np.int64) for i, name in enumerate(("src", "dst"))})

    return tiles.select("members").mapInArrow(link, "src bigint, dst bigint")


def near_duplicates(documents: DataFrame, keys: list[str], shingle_words: int, most_bits: int,
                    text: str = "text") -> DataFrame:
    """``keys`` of every document, its ``fingerprint`` and the ``group`` of near duplicates it is in.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits, and a
    group is what links connect; it is named by its least fingerprint.  Texts without words link like any other.
    """
    prints = KeptTable(simhash(documents, keys, shingle_words, text), "fingerprints").read()
    distinct = KeptTable(prints.select("fingerprint").distinct(), "distinct-fingerprints").read()
    groups = connected_components(fingerprint_links(distinct, most_bits))
    return (prints.join(groups, prints["fingerprint"] == groups["node"], "left")
            .select(*keys, "fingerprint", F.coalesce("component", "fingerprint").alias("group")))

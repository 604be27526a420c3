"""Scoring documents by the difference of two language models' cross-entropies.

A model of the target texts and one of all others, matched in vocabulary, order
and smoothing, each give every word a loss.  The mean difference per word is
low for documents that read like the target.  Every word and word pair of the corpus is
counted, and all that recur are in the models.

Texts are kept in chunks.  A chunk's n-grams travel to be counted as one packed block per range of
hashes, and the counts come back in the order of the block, so neither way takes a row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import ALPHANUMERIC, TextSlice, run_hash, text_slices
from kestrel.session import KeptTable, keep_table_observed

#: Weight of the word model against the pair counts, in words of the background.
PRIOR = 1000.0
#: Text of a chunk, but for the text that passes this size.
CHUNK_BYTES = 4 << 20
#: Text whose n-grams are counted in one range of hashes.
RANGE_BYTES = 16 << 20
WHOLE = 1 << 62


@dataclass(frozen=True)
class NgramCounts:
    """How often n-grams occur in the target and in other texts; those that occur once count as unseen.

    ``blocks`` has per ``chunk`` and ``range`` of hashes the packed counts of the chunk's n-grams, by ascending hash;
    ``words`` are the words of either side and ``vocabulary`` the number of different ones, with one for the unknown.
    """

    blocks: DataFrame
    words: np.ndarray
    vocabulary: int


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers; bytes of equal weight stand together, as the high ones are mostly zero."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(packed: pa.Scalar, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` compressed."""
    weights = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(weights.T).view(np.uint64)[:, 0]


def _ngrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and then of all pairs, and the index of each pair's second word.

    Hashes of words are odd and those of pairs are even.
    """
    hashes = part.hashes()
    before = part.runs(2)
    pairs = run_hash(hashes, before, 2) & ~np.uint64(1)
    return np.concatenate([hashes | np.uint64(1), pairs]), before + 1


def text_chunks(documents: DataFrame) -> tuple[DataFrame, int]:
    """The rows of ``documents``, which has ``_text``, as written lists with a ``_chunk`` number; and the bytes of all texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("_text")), 0).to_numpy(zero_copy_only=False)
            ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
            if len(sizes):
                bounds = pa.array([0, *ends, len(sizes)], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, column) for column in batch.columns]
                yield pa.RecordBatch.from_arrays(lists, names=batch.schema.names)

    kinds = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in documents.schema)
    size = F.aggregate("_text", F.lit(0).cast("bigint"), lambda n, text: n + F.coalesce(F.octet_length(text), F.lit(0)))
    chunks, seen = keep_table_observed(documents.mapInArrow(cut, kinds).withColumn("_chunk", F.monotonically_increasing_id()),
                                       "text-chunks", size=F.sum(size))
    return chunks, seen["size"] or 0


def count_ngrams(chunks: DataFrame, size: int) -> NgramCounts:
    """Count the words and pairs of chunks of ``_text``, apart for texts where ``_target`` is true and for others."""
    ranges = 1 + size // RANGE_BYTES

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts, target in zip(*(batch.column(k) for k in ("_chunk", "_text", "_target")), strict=True):
                wanted = target.values.to_numpy(zero_copy_only=False)
                for part in text_slices(texts.values, ALPHANUMERIC, WHOLE):
                    found, second = _ngrams(part)
                    of_target = wanted[part.text_of_word]
                    ngrams, place = np.unique(found, return_inverse=True)
                    hits = np.bincount(place[np.concatenate([of_target, of_target[second]])], minlength=len(ngrams))
                    times = np.bincount(place, minlength=len(ngrams))
                    ends = np.searchsorted((ngrams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
                    for k in np.flatnonzero(np.diff(ends)):
                        block = slice(ends[k], ends[k + 1])
                        yield pa.record_batch({
                            "chunk": [chunk.as_py()], "range": [k], "n": [block.stop - block.start],
                            "ngrams": [pack(np.diff(ngrams[block], prepend=np.uint64(0)))],
                            "target": [pack(hits[block])], "all": [pack(times[block])]})

    def add_up(blocks: pa.Table) -> pa.Table:
        sizes = blocks["n"].to_numpy()
        ngrams = np.concatenate([np.cumsum(unpack(x, n)) for x, n in zip(blocks["ngrams"], sizes, strict=True)])
        ngrams, place = np.unique(ngrams, return_inverse=True)
        target, times = (np.bincount(place, np.concatenate([unpack(x, n) for x, n in zip(blocks[k], sizes, strict=True)]))
                         .astype(np.int64) for k in ("target", "all"))
        recurs = times > 1
        sides = {"target": target * recurs, "other": (times - target) * recurs}
        word = ngrams & np.uint64(1) == 1
        once = np.zeros(len(sizes), np.int64)
        once[0] = 1
        ends = np.cumsum(sizes)[:-1]
        return pa.table({"chunk": blocks["chunk"], "range": blocks["range"], "n": blocks["n"],
                         **{k: pa.array([pack(x) for x in np.split(n[place], ends)], pa.binary()) for k, n in sides.items()},
                         **{f"{k}_words": once * n[word].sum() for k, n in sides.items()},
                         "vocabulary": once * np.count_nonzero(recurs & word)})

    place = "chunk bigint, range bigint, n bigint"
    counted = KeptTable(
        chunks.select("_chunk", "_text", "_target").mapInArrow(collect, f"{place}, ngrams binary, target binary, all binary")
        .groupBy("range").applyInArrow(add_up, f"{place}, target binary, other binary, target_words bigint, other_words bigint, "
                                               "vocabulary bigint"), "ngram-counts").read()
    total = counted.agg(*(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in ("target_words", "other_words", "vocabulary"))).first()
    return NgramCounts(counted.select("chunk", "range", "n", "target", "other"), np.array(total[:2]), total["vocabulary"] + 1)


def chunk_counts(blocks: pa.Table) -> np.ndarray:
    """The counts of a chunk's n-grams, by ascending hash, in the target (row 0) and in other texts (row 1)."""
    blocks = blocks.sort_by("range")
    return np.array([np.concatenate([np.zeros(0), *(unpack(x, n.as_py()) for x, n in zip(blocks[k], blocks["n"], strict=True))])
                     for k in ("target", "other")])


def _losses(part: TextSlice, wanted: np.ndarray, counts: np.ndarray, sizes: np.ndarray, vocabulary: int) -> np.ndarray:
    """Per word the loss under the target model and under that of the others, the word's own text not counted."""
    found, second = _ngrams(part)
    text = part.text_of_word
    ngrams, place = np.unique(found, return_inverse=True)
    _, run, times = np.unique(np.concatenate([text, text[second]]) * len(ngrams) + place, return_inverse=True, return_counts=True)
    n = len(text)
    own_words, own_pairs = np.split(times[run], [n])
    of_words, of_pairs = np.split(counts[:, place], [n], axis=1)
    length = np.diff(part.first)[text]
    out = np.zeros((2, n))
    # Smoothing in proportion to a model's size: what neither model knows gets the same loss from both.
    smoothing = np.maximum(sizes, 1) / max(1, sizes[1])
    for k, counted in enumerate((wanted[text], ~wanted[text])):
        prior = PRIOR * smoothing[k]
        seen = np.maximum(of_words[k] - own_words * counted, 0)
        size = np.maximum(sizes[k] - length * counted, 0)
        chance = (seen + smoothing[k]) / (size + smoothing[k] * vocabulary)
        both = np.maximum(of_pairs[k] - own_pairs * counted[second], 0)
        chance[second] = (both + prior * chance[second]) / (np.maximum(seen[second - 1], both) + prior)
        out[k] = -np.log(chance)
    return out


def score_documents(documents: DataFrame, keys: list[str], target: Column, text: str = "text") -> DataFrame:
    """``keys`` of every document, its ``n_words``, both mean losses per word, and ``score``, their difference.

    The lower the score, the more a document is like the target texts.  Its own words are taken
    out of the counts first, so texts of the target get no credit for having been counted.  Losses and
    score are null for a text without words.
    """
    chunks, size = text_chunks(documents.select(*keys, F.coalesce(target, F.lit(False)).alias("_target"), F.col(text).alias("_text")))
    model = count_ngrams(chunks, size)
    sizes, vocabulary = model.words, model.vocabulary

    def score(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        rows = {k: chunk[k].combine_chunks().flatten() for k in (*keys, "_target", "_text")}
        wanted = rows["_target"].to_numpy(zero_copy_only=False)
        part = next(text_slices(rows["_text"], ALPHANUMERIC, WHOLE))
        n = np.diff(part.first)
        filled = np.flatnonzero(n)
        means = np.zeros((2, len(n)))
        if len(filled):
            losses = _losses(part, wanted, chunk_counts(blocks), sizes, vocabulary)
            means[:, filled] = np.add.reduceat(losses, part.first[filled], axis=1) / n[filled]
        return pa.table([*(rows[k] for k in keys), pa.array(n, pa.int64()), *(pa.array(m, mask=n == 0) for m in means)],
                        names=[*keys, "n_words", "target_loss", "general_loss"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(keys).schema)
    return (chunks.groupBy("_chunk").cogroup(model.blocks.groupBy("chunk"))
            .applyInArrow(score, f"{kinds}, n_words bigint, target_loss double, general_loss double")
            .withColumn("score", F.col("target_loss") - F.col("general_loss")))

"""Finding passages of benchmark items in documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document can only hold
a window if it holds every shingle of it, so looking up one of them is enough: the
one that is rarest in the corpus.  Where it occurs, position and length
say whether the window fits there, and its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import ALPHANUMERIC, run_hash, text_slices
from kestrel.session import KeptTable

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the set that is sent to every task to skip shingles of no item; its size is fixed.
FILTER_BITS = 1 << 24


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per window of an item: ``item, words, length, shingles``.

    An item with fewer than ten words, but not none, is one window; its
    shingles may be shorter than usual too.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), ALPHANUMERIC):
                ids = batch.column("item")[part.rows]
                spaced, starts, ends = part.spaced()
                hashes = part.hashes()
                rows = []
                for i, (low, high) in enumerate(zip(part.first[:-1], part.first[1:], strict=True)):
                    length = min(WINDOW_WORDS, high - low)
                    size = min(SHINGLE_WORDS, length)
                    for at in range(low, high - length + 1) if length else ():
                        shingles = run_hash(hashes, np.arange(at, at + length - size + 1), size)
                        rows.append((ids[i].as_py(), spaced[starts[at]:ends[at + length - 1]].decode(),
                                     length, shingles.view(np.int64).tolist()))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("item", "words", "length", "shingles"), row, strict=True)) for row in rows],
                    schema=pa.schema([("item", pa.string()), ("words", pa.string()), ("length", pa.int32()),
                                      ("shingles", pa.list_(pa.int64()))]))

    return (items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(cut, "item string, words string, length int, shingles array<bigint>"))


def _filter_bits(hashes: DataFrame) -> np.ndarray:
    """A fixed-size bit set of the column ``shingle``; Spark builds it in blocks of 4 KB."""
    # The bitmap functions count from 1.
    bit = F.col("shingle").bitwiseAND(FILTER_BITS - 1) + 1
    blocks = (hashes.groupBy(F.bitmap_bucket_number(bit).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks:
        out[(row["block"] - 1) * 4096:row["block"] * 4096] |= np.frombuffer(row["bits"], np.uint8)
    return out


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def shingle_frequencies(documents: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """``shingle, n``: how often the items' shingles (and few others) occur in all documents."""
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()]
    bits = documents.sparkSession.sparkContext.broadcast(
        _filter_bits(windows.select(F.explode("shingles").alias("shingle"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), ALPHANUMERIC):
                hashes = part.hashes()
                for size in sizes:
                    found = run_hash(hashes, part.runs(size), size)
                    values, counts = np.unique(found[_in_filter(bits.value, found)], return_counts=True)
                    yield pa.record_batch({"shingle": values.view(np.int64), "n": counts.astype(np.int64)})

    return (documents.select(text).mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def rarest_shingles(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """One row per distinct window: its rarest ``shingle``, that one's ``offset`` in words, and its ``items``."""
    distinct = windows.groupBy("words").agg(F.first("length").alias("length"), F.first("shingles").alias("shingles"),
                                            F.collect_set("item").alias("items"))
    ranked = (distinct.select("words", F.posexplode("shingles").alias("offset", "shingle"))
              .join(frequencies, "shingle", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("least")))
    return distinct.drop("shingles").join(ranked, "words").select(
        "words", "length", "items", F.col("least.shingle").alias("shingle"), F.col("least.offset").alias("offset"))


def _places(documents: DataFrame, keys: list[str], prefixes: DataFrame, text: str) -> DataFrame:
    """Per document its number of words, and the places of possible prefix shingles with the words around them."""
    sizes = [r[0] for r in prefixes.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()]
    bits = documents.sparkSession.sparkContext.broadcast(_filter_bits(prefixes))
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("since", pa.int64()), ("around", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("_text"), ALPHANUMERIC):
                hashes, text_of_word = part.hashes(), part.text_of_word
                found: list[list[dict]] = [[] for _ in part.first[1:]]
                for size in sizes:
                    at = part.runs(size)
                    shingles = run_hash(hashes, at, size)
                    hit = _in_filter(bits.value, shingles)
                    for word, shingle in zip(at[hit].tolist(), shingles[hit].view(np.int64).tolist(), strict=True):
                        i = text_of_word[word]
                        low = max(part.first[i], word - WINDOW_WORDS + 1)
                        high = min(part.first[i + 1], word + WINDOW_WORDS)
                        around = b" ".join([part.data[a:b].tobytes() for a, b in
                                            zip(part.starts[low:high], part.ends[low:high], strict=True)])
                        found[i].append({"shingle": shingle, "at": word - part.first[i], "since": low - part.first[i],
                                         "around": around.decode()})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[part.rows] for k in keys), pa.array(np.diff(part.first), pa.int64()),
                     pa.array(found, pa.list_(place))], names=[*keys, "n_words", "places"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(keys).schema)
    return documents.select(*keys, F.col(text).alias("_text")).mapInArrow(
        scan, f"{kinds}, n_words bigint, places array<struct<shingle: bigint, at: bigint, since: bigint, around: string>>")


def find_items(documents: DataFrame, items: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of every document with ``n_words``, ``n_hit`` and the sorted list ``items``.

    ``n_hit`` counts the words inside any occurrence of an item's window, and ``items``
    holds the ids, as strings, of the items with such windows.  Words are runs of ASCII
    letters, digits and characters beyond ASCII, in lower case.  A null text has no
    words, an item without words or id is never listed, and every input row has its own
    row in the result, repeated ones and those with null keys too.
    """
    windows = KeptTable(item_windows(items), "item-windows").read()
    prefixes = KeptTable(rarest_shingles(windows, shingle_frequencies(documents, windows, text)),
                         "item-prefixes").read()
    # Written once, so that a row keeps its number.
    scanned = KeptTable(_places(documents, keys, prefixes, text).withColumn("_row", F.monotonically_increasing_id()),
                        "possible-places").read()
    begin = F.col("at") - F.col("offset")
    inside = F.slice(F.split("around", " "), (begin - F.col("since") + 1).cast("int"), F.col("length"))
    hits = (scanned.select("_row", "n_words", F.inline("places")).join(prefixes, "shingle")
            .where((begin >= F.col("since")) & (begin + F.col("length") <= F.col("n_words")))
            .where(F.array_join(inside, " ") == F.col("words"))
            .select("_row", F.sequence(begin, begin + F.col("length") - 1).alias("hit"), "items")
            .groupBy("_row").agg(F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("bigint").alias("n_hit"),
                                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (scanned.drop("places").join(hits, "_row", "left").drop("_row")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))

"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their key and laid end to end;
every ``SEQUENCE`` ids make one row of a fixed-size list.  All record batches of a
file but the last have the same number of rows, so the place of any id follows by
division, and a memory-mapped file serves it without copying.  Beside the ids
stand two masks: which ids are real, and which end a document.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.session import KeptTable, new_scratch_dir

SEQUENCE = 1024
BATCH_ROWS = 512
CACHE_WORDS = 400_000
ENCODE_BYTES = 4 << 20
#: ASCII punctuation that never joins the letters before it in one token.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds:
    """The ids of words, as bytes; a word's stem is encoded when it first occurs.

    For tokenizers that drop white space, ignore case and split letters from
    punctuation, so that a word's stem in lower case and the marks after it can
    be encoded apart.  ASCII letters need no normalising and go straight to the model.
    Words are encoded whole if they hold an added token, which is matched before case is ignored,
    or if their stem ends in another letter, which normalising may turn into a letter and a mark.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._stems: dict[str, bytes] = {}
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or r"(?!)", re.I)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __getitem__(self, word: str) -> bytes:
        if self._added.search(word):
            return self._encode(word, plain=False)
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and stem[-1:].isascii() and stem[-1:].isalpha():
            return self._encode(stem, stem.isascii()) + self._encode(word[len(stem):], plain=True)
        return self._encode(word, word.isascii())

    def _encode(self, stem: str, plain: bool) -> bytes:
        """The ids of a part that stands alone; ``plain`` if it is ASCII without an added token."""
        if plain:
            stem = stem.lower()
        ids = self._stems.get(stem)
        if ids is None:
            if plain and stem.isalpha():
                numbers = [token.id for token in self._model.tokenize(stem)]
            else:
                numbers = self._tokenizer.encode(stem, add_special_tokens=False).ids
            if len(self._stems) >= CACHE_WORDS:
                self._stems.clear()
            ids = self._stems[stem] = np.array(numbers, self.dtype).tobytes()
        return ids


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(Tokenizer.from_str(definition))


def encode_texts(texts: pa.Array, words: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and how many each text has; a null text has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    known = [words[w] if w else b"" for w in coded.dictionary.to_pylist()]
    ids = np.frombuffer(b"".join(known), words.dtype)
    lengths = np.fromiter(map(len, known), np.int64, len(known)) // words.dtype.itemsize
    begins = np.cumsum(lengths) - lengths
    order = coded.indices.to_numpy()
    taken = lengths[order]
    until = np.cumsum(taken)
    out = ids[np.repeat(begins[order] - until + taken, taken) + np.arange(until[-1] if len(until) else 0)]
    bounds = np.concatenate([[0], until])[np.asarray(split.offsets) - split.offsets[0].as_py()]
    return out, np.diff(bounds)


class SequenceWriter:
    """Appends ids to one Arrow file, in whole sequences."""

    def __init__(self, folder: str, dtype: np.dtype):
        self._fs, path = fs.FileSystem.from_uri(folder)
        self._fs.create_dir(path, recursive=True)
        # A name of its own for every attempt: what a lost task left is never listed, hence never read.
        self.name = f"{uuid.uuid4().hex}.arrow"
        kinds = (pa.from_numpy_dtype(dtype), pa.bool_(), pa.bool_())
        self._schema = pa.schema([(n, pa.list_(k, SEQUENCE)) for n, k in zip(("ids", "real", "ends"), kinds, strict=True)])
        self._sink = self._fs.open_output_stream(f"{path}/{self.name}")
        self._file = pa.ipc.new_file(self._sink, self._schema)
        self._waiting = [np.zeros(0, dtype), np.zeros(0, bool)]

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self._waiting = [np.concatenate(x) for x in zip(self._waiting, (ids, ends), strict=True)]
        size = SEQUENCE * BATCH_ROWS
        whole = len(self._waiting[0]) // size * size
        for at in range(0, whole, size):
            self._write(*(x[at:at + size] for x in self._waiting))
        self._waiting = [x[whole:] for x in self._waiting]

    def _write(self, ids: np.ndarray, ends: np.ndarray) -> None:
        pad = -len(ids) % SEQUENCE
        columns = (np.pad(ids, (0, pad)), np.pad(np.ones(len(ids), bool), (0, pad)), np.pad(ends, (0, pad)))
        self._file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in columns], schema=self._schema))

    def close(self) -> None:
        if len(self._waiting[0]):
            self._write(*self._waiting)
        self._file.close()
        self._sink.close()


class SequenceFile:
    """Random access to a file's ids and masks by position."""

    def __init__(self, folder: str, name: str):
        self._fs, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/{name}"
        local = isinstance(self._fs, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(path) if local else self._fs.open_input_file(path))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One sequence: its ids, a view into the file, and its two masks."""
        batch = self._file.get_batch(number // BATCH_ROWS)
        ids, real, ends = (c[number % BATCH_ROWS].values for c in batch.columns)
        return ids.to_numpy(), real.to_numpy(zero_copy_only=False), ends.to_numpy(zero_copy_only=False)

    def read(self, at: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``n`` ids from position ``at`` on, and the marks of document ends."""
        size, found = SEQUENCE * BATCH_ROWS, []
        for number in range(at // size, -(-(at + n) // size)):
            batch = self._file.get_batch(number)
            low, high = max(at - number * size, 0), min(at + n - number * size, size)
            found.append([batch.column(k).flatten()[low:high].to_numpy(zero_copy_only=False) for k in ("ids", "ends")])
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def write_token_files(documents: DataFrame, key: str, tokenizer: str, end_id: int, folder: str,
                      text: str = "text", order: Column | None = None) -> DataFrame:
    """Write all documents to ``folder``, in ascending order of ``order`` (of ``key`` without it), and return the written index.

    ``tokenizer`` is the path of a tokenizer definition as :class:`WordIds` takes them.
    The index has ``key``, ``part`` and ``file``, numbered in that order, and the document's ``at``
    and ``n_tokens`` there, the end id included.  A null or empty text is an end id alone; nulls come
    first in the order and repeated rows are written as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = documents.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        writer, at, part = None, 0, TaskContext.get().partitionId()
        for batch in batches:
            size = max(1, ENCODE_BYTES * batch.num_rows // max(1, batch.column("_text").nbytes))
            for row in range(0, batch.num_rows, size):
                rows = batch.slice(row, size)
                writer = writer or SequenceWriter(folder, words.dtype)
                ids, counts = encode_texts(rows.column("_text"), words)
                last = np.cumsum(counts + 1) - 1
                ends = np.zeros(len(ids) + len(counts), bool)
                ends[last] = True
                joined = np.full(len(ends), end_id, words.dtype)
                joined[~ends] = ids
                writer.add(joined, ends)
                n = rows.num_rows
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_key"), pa.array(np.full(n, part, np.int32)), pa.array([writer.name] * n, pa.string()),
                     pa.array(at + last - counts), pa.array(counts + 1)], names=[key, "part", "file", "at", "n_tokens"])
                at += len(ends)
        if writer:
            writer.close()

    kind = documents.schema[key].dataType.simpleString()
    ordered = (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), (F.col(key) if order is None else order).alias("_order"))
               .repartitionByRange("_order").sortWithinPartitions("_order").select("_key", "_text"))
    return KeptTable(ordered.mapInArrow(
        write, f"`{key}` {kind}, part int, file string, at bigint, n_tokens bigint"), "token-index").read()


def read_documents(index: DataFrame, key: str, folder: str) -> DataFrame:
    """Read every document's ids back from the files.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` as the marks of
    document ends give it, and ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, at, counts = batch.column("file"), batch.column("at").to_numpy(), batch.column("n_tokens").to_numpy()
            lengths, sums = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for name in files.unique().to_pylist():
                source = SequenceFile(folder, name)
                for i in np.flatnonzero(pc.equal(files, name).to_numpy(zero_copy_only=False)):
                    ids, ends = source.read(int(at[i]), int(counts[i]))
                    lengths[i] = np.flatnonzero(ends)[0] + 1
                    sums[i] = zlib.crc32(ids[:lengths[i]].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("part"), batch.column("at"), pa.array(lengths), pa.array(sums)],
                names=[key, "part", "at", "n_tokens", "ids_crc32"])

    kind = index.schema[key].dataType.simpleString()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (index.mapInArrow(check, f"`{key}` {kind}, part int, at bigint, n_tokens bigint, ids_crc32 bigint")
            .join(parts, "part").select(key, (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def token_folder(documents: DataFrame) -> str:
    """A new folder for token files in the shared storage of the session."""
    return new_scratch_dir(documents.sparkSession, "token-files")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Works on Arrow batches inside Spark tasks.  A text's words are runs of the
bytes that a table marks, so classes of words may differ in ASCII
characters only; all other characters are either all word characters or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: ASCII letters and everything beyond ASCII.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextSlice:
    """The words of consecutive texts of a batch.

    ``data`` holds the texts' bytes in lower case, ``starts`` and ``ends`` the
    words in it, and the words of text ``i`` are ``first[i]`` to ``first[i + 1]``;
    its bytes are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray | None = None

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        powers, inverses = _powers(max(SLICE_BYTES, 1 << int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def strings(self) -> pa.StringArray:
        """The words themselves."""
        begins_ends = np.zeros(len(self.data) + 1, np.int8)
        begins_ends[self.starts] += 1
        begins_ends[self.ends] -= 1
        inside = np.cumsum(begins_ends[:-1], dtype=np.int8).view(bool)
        offsets = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(self.data[inside]))

    def runs(self, length: int) -> np.ndarray:
        """Indexes of the words at which ``length`` words of one text begin."""
        if len(self.starts) < length:
            return np.zeros(0, np.int64)
        text = self.text_of_word
        return np.flatnonzero(text[:len(text) - length + 1] == text[length - 1:])

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words with one space between them, and where they start and end there."""
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
        inside = np.arange(int(lengths.sum()))
        shift = np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[inside - shift + np.repeat(starts, lengths)] = self.data[inside - shift + np.repeat(self.starts, lengths)]
        return out.tobytes(), starts, ends


def run_hash(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each index in ``at`` on."""
    h = np.full(len(at), length, np.uint64)
    for k in range(length):
        h = mix(h * np.uint64(0xFF51AFD7ED558CCD) + words[at + k])
    return h


def text_slices(texts: pa.Array, word_bytes: np.ndarray, most_bytes: int = SLICE_BYTES,
                fold: np.ndarray = LOWER) -> Iterator[TextSlice]:
    """Cut a batch into slices of bounded size (a longer text is a slice of its own); a null text has no words.

    ``fold`` maps each byte to the one that is kept.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        until = min(until, len(texts))
        bounds = offsets[row:until + 1] - offsets[row]
        yield _slice(slice(row, until), fold[data[offsets[row]:offsets[until]]], bounds, word_bytes)
        row = until


def _slice(rows: slice, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> TextSlice:
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    stops[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts = np.flatnonzero(begins)
    return TextSlice(rows, data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds), bounds)

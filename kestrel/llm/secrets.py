"""Finding passwords, tokens and keys in texts.

Three fixed patterns find secrets of a known form.  A linear-chain conditional random field finds others: it tags
each token as the begin of a secret, inside one or outside, by the token's shape, its neighbours and the file it is
in.  The patterns' findings in a bounded sample of texts teach it; in training, findings are also
shown in other alphabets, and groups of features are hidden at random, so that a strange shape or a telling
neighbour can do without the rest.

Nearly all tokens are so clearly outside that no neighbour could change their tag.  They cut a text into
short pieces, each of which has the same best tags as in the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import ALPHANUMERIC, LOWER, TextSlice, text_slices

#: The fixed patterns in order, over bytes with A to Z lowered for the first.  The last number is the least
#: length of the group named before it.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
PATTERNS = {"assign": (ASSIGNED, 1, 12), "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile(rb"[0-9a-f]{16,}"), 0, 16)}

#: Texts read for training at most about this many, and windows of tokens taken from them.
SAMPLE_TEXTS = 10_000
SAMPLE_WINDOWS = 3_000
WINDOW = 24
EPOCHS = 40
HIDDEN = 0.3

OUTSIDE, BEGIN, INSIDE = range(3)
#: Bytes of a token.
TOKEN = ALPHANUMERIC.copy()
TOKEN[[*range(0x41, 0x5B), *b"+/_-"]] = True
LETTERS_AND_DIGITS = np.array([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)], np.uint8)
UPPER = np.arange(256, dtype=np.uint8)
UPPER[0x61:0x7B] -= 32
NO_FOLD = np.arange(256, dtype=np.uint8)

#: Features of a token by kind, and how many values each has.
SIZES = {"shape": 1024, "mixing": 128, "letters": 64, "before": 1024, "second_before": 1024, "after": 1024,
         "touching": 1024, "file": 64}
#: What is hidden together in training: the exact shape, the rough shape, the neighbours, the file.
GROUPS = ((0,), (1, 2), (3, 4, 5, 6), (7,))
STARTS = np.cumsum([1, *SIZES.values()])


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for kind, values in enumerate((range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), range(0x80, 0x100)), start=1):
        kinds[list(values)] = kind
    return kinds


KINDS = _byte_kinds()
HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def token_features(part: TextSlice) -> np.ndarray:
    """One row per token with the number of each of its features; 0 is never used."""
    n = len(part.starts)
    length = part.ends - part.starts
    kinds = KINDS[part.data]

    def within(marked: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(marked) + 1, np.int32)
        np.cumsum(marked, out=sums[1:])
        return sums[part.ends] - sums[part.starts]

    def share(count: np.ndarray) -> np.ndarray:
        """0 for none, 7 for all, and 1 to 6 between."""
        return np.where(count == 0, 0, np.where(count == length, 7, 1 + count * 6 // np.maximum(length, 1))).astype(np.int64)

    changes = np.zeros(len(kinds), bool)
    # Accented letters stand in words of any case.
    changes[1:] = (kinds[1:] != kinds[:-1]) & (kinds[1:] != 4) & (kinds[:-1] != 4)
    switches = within(changes) - changes[part.starts]
    size = np.minimum(15, np.digitize(length, [2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 24, 32, 40, 64, 128]))
    digits, upper, strange = share(within(kinds == 3)), share(within(kinds == 2)), share(within(kinds == 4))
    hexed = (within(HEX[part.data]) == length).astype(np.int64)

    words = (replace(part, data=LOWER[part.data]).hashes() % np.uint64(1023)).astype(np.int64) + 1
    text = part.text_of_word
    beside = {}
    for name, step in (("before", 1), ("second_before", 2), ("after", -1)):
        other = np.zeros(n, np.int64)
        if abs(step) < n:
            here, there = (slice(step, None), slice(None, -step)) if step > 0 else (slice(None, step), slice(-step, None))
            other[here] = np.where(text[here] == text[there], words[there], 0)
        beside[name] = other
    around = np.concatenate([[0x20], part.data, [0x20]]).astype(np.int64)
    touching = around[part.starts] % 32 * 32 + around[part.ends + 1] % 32

    bounds = part.bounds
    plain = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum((kinds == 1) | (part.data == 0x20), out=plain[1:])
    file_size = np.maximum(np.diff(bounds), 1)
    file = np.minimum(7, np.log2(file_size).astype(np.int64) // 2) * 8 + np.minimum(7, np.diff(plain[bounds]) * 8 // file_size)
    # How often the kind of character changes tells random text from words and numbers.
    mixing = np.minimum(7, switches * 12 // np.maximum(length, 1))
    columns = [size * 64 + digits * 8 + upper, size * 8 + mixing, hexed * 32 + (strange > 0) * 16 + (upper > 0) * 8 + digits,
               beside["before"], beside["second_before"], beside["after"], touching, file[text]]
    return np.column_stack([c + start for c, start in zip(columns, STARTS, strict=False)]).astype(np.int16)


def base_spans(data: bytes) -> list[tuple[int, str, int, int]]:
    """``start, kind, end`` and the begin of the secret itself, in bytes, of what the fixed patterns find."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(data.lower() if pattern is ASSIGNED else data):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end(), m.start(group)))
    return [(start, kind, end, secret) for start, _, kind, end, secret in sorted(found)]


@dataclass(frozen=True)
class SecretTagger:
    """Weights of each feature for the three tags, and of each tag after each other one."""

    weights: np.ndarray
    follows: np.ndarray

    def secrets(self, part: TextSlice) -> np.ndarray:
        """``(first token, last token)`` of every secret."""
        if not len(part.starts):
            return np.zeros((0, 2), np.int64)
        scores = self.weights[token_features(part)].sum(axis=1)
        # Any other tag than outside can gain no more than this from both of its neighbours.
        most = 2 * (self.follows.max() - self.follows.min())
        open_tokens = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= most)
        text = part.text_of_word[open_tokens]
        cuts = np.flatnonzero((np.diff(open_tokens) > 1) | (np.diff(text) > 0)) + 1
        found = []
        for tokens in np.split(open_tokens, cuts):
            tags = self._best_tags(scores[tokens]) if len(tokens) else []
            for token, tag in zip(tokens.tolist(), tags, strict=True):
                if tag == INSIDE and found and found[-1][1] == token - 1 and token > tokens[0]:
                    found[-1][1] = token
                elif tag != OUTSIDE:
                    found.append([token, token])
        return np.array(found, np.int64).reshape(-1, 2)

    def _best_tags(self, scores: np.ndarray) -> list[int]:
        """The best path through the tokens (Viterbi), coming from outside and going there again."""
        best, back = scores[0] + self.follows[OUTSIDE], []
        for score in scores[1:]:
            ways = best[:, None] + self.follows
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int((best + self.follows[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of runs of tokens: around each finding of the patterns, and one from the middle of each text.

    Each finding is taken twice, the second time with random letters and digits in its place, so that secrets
    are not only learned in the patterns' own alphabets.  Plain text is taken in capitals too, which are rare but harmless.
    """
    rng = np.random.default_rng(0)
    for part in text_slices(texts, TOKEN, fold=NO_FOLD):
        tags, recast, middles = np.zeros(len(part.starts), np.int8), part.data.copy(), []
        for _, _, end, secret in base_spans(part.data.tobytes()):
            first, last = np.searchsorted(part.ends, secret, "right"), np.searchsorted(part.starts, end)
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
            middles.append(first)
            letters = np.flatnonzero(TOKEN[part.data[secret:end]]) + secret
            recast[letters] = rng.choice(LETTERS_AND_DIGITS, len(letters))
        plain = ((part.first[1:] + part.first[:-1]) // 2)[np.diff(part.first) >= WINDOW].tolist()
        for data, around in ((part.data, middles + plain), (recast, middles), (UPPER[part.data], plain)):
            features = token_features(replace(part, data=data)) if around else None
            for begin in (m - WINDOW // 2 for m in around):
                if begin >= 0 and begin + WINDOW <= len(tags):
                    yield features[begin:begin + WINDOW], tags[begin:begin + WINDOW]


def sample_windows(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Training windows from a fixed random sample of the texts, at most ``SAMPLE_WINDOWS``; those with secrets come first."""
    n = documents.count()
    draw = F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(1 << 53))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_windows(batch.column(0)))
            yield pa.record_batch({"plain": pa.array([not t.any() for _, t in found], pa.bool_()),
                                   "features": pa.array([f.tobytes() for f, _ in found], pa.binary()),
                                   "tags": pa.array([t.tobytes() for _, t in found], pa.binary())})

    rows = (documents.where(F.col(text).isNotNull() & (draw * n <= SAMPLE_TEXTS)).select(text)
            .mapInArrow(cut, "plain boolean, features binary, tags binary")
            .orderBy("plain", F.xxhash64("features"), "features").limit(SAMPLE_WINDOWS).collect())
    features = np.frombuffer(b"".join(r.features for r in rows), np.int16).reshape(-1, WINDOW, len(SIZES))
    return features, np.frombuffer(b"".join(r.tags for r in rows), np.int8).reshape(-1, WINDOW)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def train_tagger(features: np.ndarray, tags: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> SecretTagger | None:
    """Fit the field to tagged windows by their likelihood; without any secret among them there is nothing to learn."""
    if not tags.any():
        return None
    rng = np.random.default_rng(seed)
    n, length, _ = features.shape
    weights, follows = np.zeros((STARTS[-1], 3)), np.zeros((3, 3))
    squares, squares_of_follows = np.full_like(weights, 1e-6), np.full_like(follows, 1e-6)
    wanted = np.eye(3)[tags]
    steps = np.zeros((3, 3))
    np.add.at(steps, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    for _ in range(epochs):
        shown = features.copy()
        for columns in GROUPS:
            hidden = rng.random(n) < HIDDEN
            shown[np.ix_(hidden, np.arange(length), columns)] = 0
        scores = weights[shown].sum(axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, length):
            ahead[:, i] = _log_sum(ahead[:, i - 1, :, None] + follows, 1) + scores[:, i]
        for i in range(length - 2, -1, -1):
            behind[:, i] = _log_sum(follows + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + follows + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None])
        error = (wanted - expected).reshape(-1, 3)
        slope = np.column_stack([np.bincount(shown.ravel(), np.repeat(error[:, tag], len(SIZES)), len(weights)) for tag in range(3)])
        slope = slope / n - 1e-5 * weights
        slope[0] = 0
        slope_of_follows = (steps - pairs.sum(axis=(0, 1))) / n - 1e-5 * follows
        squares += slope ** 2
        squares_of_follows += slope_of_follows ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        follows += 0.1 * slope_of_follows / np.sqrt(squares_of_follows)
    return SecretTagger(weights, follows)


def find_secrets(documents: DataFrame, keys: list[str], tagger: SecretTagger | None, text: str = "text") -> DataFrame:
    """``keys`` and ``spans`` of every document: ``kind, start, end`` in code points, in order, of all secrets found.

    Kinds are ``assign``, ``access`` and ``hex`` for the fixed patterns, whose findings of different kinds may overlap, and
    ``tagged`` for what only the tagger found.  A null text is an empty one.  Repeated rows are searched each by itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("_text"), TOKEN, fold=NO_FOLD):
                found = _slice_spans(part, shared.value)
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[part.rows] for k in keys), pa.array(found, SPANS)],
                                                 names=[*keys, "spans"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(keys).schema)
    return documents.select(*keys, F.col(text).alias("_text")).mapInArrow(
        search, f"{kinds}, spans array<struct<kind: string, start: bigint, end: bigint>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _slice_spans(part: TextSlice, tagger: SecretTagger | None) -> list[list[dict]]:
    bounds = part.bounds
    tagged = np.zeros((0, 2), np.int64) if tagger is None else tagger.secrets(part)
    starts, ends = part.starts[tagged[:, 0]], part.ends[tagged[:, 1]]
    out = []
    for i, (begin, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        data = part.data[begin:stop]
        known = [(start, kind, end) for start, kind, end, _ in base_spans(data.tobytes())]
        own = [(int(starts[k] - begin), "tagged", int(ends[k] - begin)) for k in range(*np.searchsorted(starts, [begin, stop]))]
        spans = known + [s for s in own if all(s[2] <= a or b <= s[0] for a, _, b in known)]
        if spans:
            # Bytes that continue a character don't count as one.
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            order = [*PATTERNS, "tagged"]
            spans = sorted((int(characters[a]), order.index(kind), kind, int(characters[b])) for a, kind, b in spans)
        out.append([{"kind": s[2], "start": s[0], "end": s[3]} for s in spans])
    return out

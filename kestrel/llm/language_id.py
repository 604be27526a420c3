"""Language identification by averaged subword embeddings with a linear softmax.

A text is the mean of the embeddings of its hashed three- and four-byte
subwords, and a linear layer turns it into one score per language.  Both are
trained by stochastic gradient descent in numpy on a bounded sample.  For
prediction the two layers are multiplied into one table of scores per subword.

Scores only tell the learned languages apart.  What gives away a text in another one is how many of its
subwords are unfamiliar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import SLICE_BYTES, TextSlice, text_slices

SLOT_BITS = 17
DIMENSIONS = 16
EPOCHS = 4
#: The sample a model learns from: texts of each language, and characters of each text.
SAMPLE_TEXTS = 500
SAMPLE_CHARACTERS = 20_000
#: Standard errors by which wrong predictions must outnumber right ones to call their scores doubtful.
DOUBT_ERRORS = 2.0
#: The sample is worked through in small pieces, as the driver does that.
SAMPLE_SLICE_BYTES = 128 << 10
#: Share of a language's texts that must have a subword for it to be familiar: chance brings nearly any into some text.
FAMILIAR = 0.02
#: Standard errors by which a text's share of unfamiliar subwords must pass the limit to be rejected.
STRANGE_ERRORS = 3.0
UNKNOWN = "und"

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row per subword slot: a score for each language, and 1 if the slot is unfamiliar."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float
    most_unfamiliar: float = 1.0


def _subwords(part: TextSlice) -> list[tuple[np.ndarray, np.ndarray]]:
    """For either subword length the table slots in text order, and each text's range of them."""
    spaced, starts, ends = part.spaced()
    data = np.frombuffer(b" " + spaced.rstrip(b" ") + b"    ", np.uint8).astype(np.uint32)
    # Texts begin at the space before their first word.
    bounds = np.append(starts, len(data))[part.first]
    found = []
    for length in (3, 4):
        codes = data[:len(data) - 3].copy()
        within = np.ones(len(codes), bool)
        for k in range(1, length):
            codes |= data[k:len(data) - 3 + k] << np.uint32(8 * k)
            if k < length - 1:
                within &= data[k:len(data) - 3 + k] != 32
        at = np.flatnonzero(within)
        slots = (codes[at] * np.uint32(2654435761 + 2 * length)) >> np.uint32(32 - SLOT_BITS)
        found.append((slots.astype(np.int64), np.searchsorted(at, bounds)))
    return found


def _logits(texts: pa.Array, model: LanguageModel, slice_bytes: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's score per language, its share of unfamiliar subwords and its number of subwords."""
    sums, counts = np.zeros((len(texts), len(model.languages) + 1)), np.zeros(len(texts))
    for part in text_slices(texts, LETTERS, slice_bytes):
        for slots, bounds in _subwords(part):
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                own = np.arange(part.rows.start, part.rows.stop)[filled]
                sums[own] += np.add.reduceat(model.scores[slots[:bounds[-1]]], bounds[filled], axis=0, dtype=np.float64)
                counts[own] += np.diff(bounds)[filled]
    means = sums / np.maximum(counts, 1)[:, None]
    return model.bias + means[:, :-1], means[:, -1], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sample_texts(documents: DataFrame, key: str, label: str, text: str = "text",
                 per_language: int = SAMPLE_TEXTS) -> list[tuple[str, str]]:
    """A fixed random sample of labelled texts, no more than ``per_language`` of each language.

    Each language is thinned out by a hash of the key as its texts are read, so what is ranked is small.
    """
    labelled = documents.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    # One row per language.
    sizes = F.broadcast(labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_of")))
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
    order = Window.partitionBy(label).orderBy("_draw", key)
    # A long text gives a stretch from anywhere in it.
    spare = F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(0))
    begin = (F.pmod(F.xxhash64(F.lit(1), key), spare + 1) + 1).cast("int")
    rows = (labelled.withColumn("_draw", draw).join(sizes, label)
            .where(F.col("_draw") * F.col("_of") <= 2 * per_language)
            .select(label, key, "_draw", F.substr(F.col(text), begin, F.lit(SAMPLE_CHARACTERS)).alias("_stretch"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
            .select(label, "_stretch").collect())
    return sorted((r[0], r[1]) for r in rows)


def train_model(sample: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit the embeddings and the softmax, then calibrate them on a fifth of the texts set apart.

    Calibration finds the temperature at which scores are probabilities, the score
    under which predictions for whole texts are wrong more often than right, and a share of
    unfamiliar subwords between that of known texts and that of texts whose language is left out.
    Without a sample no language is known.

    Besides each whole text, random stretches of one to 20 of its words are learned,
    so that short texts are known too.
    """
    if not sample:
        return LanguageModel((UNKNOWN,), np.zeros((1 << SLOT_BITS, 2), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({language for language, _ in sample}))
    label_of = {language: i for i, language in enumerate(languages)}
    texts, labels, apart, whole = [], [], [], []
    for language, text in sample:
        words, held = text.split(), bool(rng.random() < 0.2)
        stretches = [text]
        for _ in range(3 if words else 0):
            n, at = int(rng.integers(1, 21)), int(rng.integers(len(words)))
            stretches.append(" ".join(words[at:at + n]))
        texts += stretches
        labels += [label_of[language]] * len(stretches)
        apart += [held] * len(stretches)
        whole += [True] + [False] * (len(stretches) - 1)
    bags: list = []
    for part in text_slices(pa.array(texts, pa.string()), LETTERS, SAMPLE_SLICE_BYTES):
        kinds = _subwords(part)
        for i in range(len(part.first) - 1):
            slots, counts = np.unique(np.concatenate([s[b[i]:b[i + 1]] for s, b in kinds]), return_counts=True)
            bags.append((slots.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    learned = np.flatnonzero([not held and len(bag[0]) > 0 for held, bag in zip(apart, bags, strict=True)])
    steps, done = EPOCHS * max(1, len(learned)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(learned):
            rate, done = np.float32(0.5 * (1 - done / steps)), done + 1
            slots, shares = bags[i]
            mean = shares @ vectors[slots]
            error = _softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            # Each subword's vector moves in proportion to its share, on a scale that does not shrink with length.
            vectors[slots] -= rate * np.outer(shares / max(shares.max(), 1e-9), layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    seen, texts_of = np.zeros((len(languages), 1 << SLOT_BITS), np.int32), np.zeros((len(languages), 1))
    for i in learned[np.array(whole)[learned]]:
        seen[labels[i], bags[i][0]] += 1
        texts_of[labels[i]] += 1
    familiar = seen > FAMILIAR * texts_of
    strange_slots = ~familiar.any(axis=0)[:, None]
    model = LanguageModel(languages, np.hstack([vectors @ layer, strange_slots.astype(np.float32)]), bias, 1.0, 0.0)
    judged = np.flatnonzero(apart)
    if not len(judged):
        return model
    logits, strange, counts = _logits(pa.array([texts[i] for i in judged], pa.string()), model, SAMPLE_SLICE_BYTES)
    truth = np.array(labels)[judged]

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chances = _softmax(logits / temperature)
    documents = np.flatnonzero(np.array(whole)[judged])
    order = documents[np.argsort(chances[documents].max(axis=1))]
    wrong = np.cumsum(chances.argmax(axis=1)[order] != truth[order])
    # A narrow majority of a few texts proves nothing, and a score above one half is never doubtful.
    below = np.arange(1, len(order) + 1)
    doubtful = np.flatnonzero(wrong * 2 - below > DOUBT_ERRORS * np.sqrt(below))
    least = min(0.5, float(chances.max(axis=1)[order][doubtful[-1]])) if len(doubtful) else 0.0
    # What an unknown language looks like: each text as if its own had been left out of training.
    foreign = []
    for i in judged[documents]:
        slots, shares = bags[i]
        foreign.append(shares[~np.delete(familiar, labels[i], axis=0).any(axis=0)[slots]].sum())
    # Short texts vary by chance, so those of some length tell what is usual.  The limit lies midway, in proportion.
    long = counts[documents] >= np.median(counts[documents])
    usual, strangers = max(1e-4, float(np.quantile(strange[documents][long], 0.99))), float(np.quantile(np.array(foreign)[long], 0.05))
    return LanguageModel(languages, model.scores, bias, temperature, least, min(1.0, max(usual, (usual * strangers) ** 0.5)))


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    The whole text counts.  A null text, or one without a letter, is ``und`` with score 0.
    Such texts are rejected, and so are those whose score is so low that the
    language is more likely wrong than right, and those with clearly more unfamiliar subwords than known texts have:
    they are in a language that wasn't learned.  If none was, every text is ``und`` with score 0, and only those without a letter are rejected.  Columns of the input with these names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages, pa.string())
        for batch in batches:
            logits, strange, counts = _logits(batch.column(text), shared.value)
            chances = _softmax(logits / shared.value.temperature)
            usual = shared.value.most_unfamiliar
            chance = STRANGE_ERRORS * np.sqrt(usual * (1 - usual) / np.maximum(counts, 1))
            doubtful = (chances.max(axis=1) < shared.value.least_score) | (strange > usual + chance + 1 / np.maximum(counts, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(chances.argmax(axis=1))), pa.array(chances.max(axis=1)), pa.array(doubtful)],
                names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    known = has_letters(F.col(text))
    return (documents.mapInArrow(predict, f"{kinds}, lang_pred string, score double, rejected boolean")
            .withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
                          "score": F.when(known & (F.col("lang_pred") != UNKNOWN), F.col("score")).otherwise(0.0),
                          "rejected": ~known | F.col("rejected")}))

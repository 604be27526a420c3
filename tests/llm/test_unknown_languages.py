"""Texts in a language that wasn't learned are rejected, those in learned ones stay."""

from __future__ import annotations

import random

from kestrel.llm import language_id

#: Syllables of made-up languages with much the same letters.
SYLLABLES = {"aa": "ka ro mi sun tel vor pa nes", "bb": "ost rik lam fed gur win tos bel", "cc": "sti mno prel dja ksu vlo zra tch"}


def _speak(language: str, seed: int, n: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[language].split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_unknown_language_is_rejected(documents):
    sample = [(k, _speak(k, i, 80)) for k in ("aa", "bb") for i in range(80)]
    model = language_id.train_model(sample)
    kinds = ["aa", "bb", "cc"]
    rows = [(i, _speak(kinds[i % 3], 1000 + i, 60)) for i in range(300)]
    got = {r.doc_id: r.rejected for r in language_id.identify(documents(rows), model).collect()}
    rejected = [sum(got[i] for i in range(300) if i % 3 == k) for k in range(3)]
    assert rejected[0] + rejected[1] <= 4 and rejected[2] >= 90


def test_nothing_learned(documents):
    model = language_id.train_model([])
    got = {r.doc_id: (r.lang_pred, r.score, r.rejected) for r in language_id.identify(documents([(1, "tora mika"), (2, "12"), (3, None)]), model).collect()}
    assert got == {1: ("und", 0.0, False), 2: ("und", 0.0, True), 3: ("und", 0.0, True)}

"""The pipeline on made-up documents: what each stage drops, and the order of the token files."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Two made-up languages.
WORDS = {"aa": "tora mika lesu dano piro kelu sami rota nemi vulo hare basi".split(),
         "bb": "schwund kraftig blenzt dorfsch zwarl pfund strunk glimpf knarz fleucht trosch mank".split()}
ITEM = "tora lesu piro sami nemi hare mika dano kelu rota vulo basi tora piro"


def _text(seed: int, n: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ta", "lo"]) for _ in range(n))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _text(i, 60, "ab"[i % 2] * 2), "ab"[i % 2] * 2, f"s{i % 3}", 1) for i in range(240)]
    rows += [(1000 + i, _text(3, 60, "bb"), "bb", "s0", 1) for i in range(5)]
    rows += [(2000, f"{_text(7, 20)} {ITEM} {_text(8, 20)}", "aa", "s1", 1), (2001, "12 34 !!", None, None, None), (2002, None, "aa", "s1", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _written(spark, frame, folder):
    frame.write.parquet(folder)
    return spark.read.parquet(folder)


def test_stages(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, _written(spark, stage(spark, docs, data_dir), f"{scratch}/{name}")
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "token files" or docs.columns == before.columns
        if name == "mixing":
            # Whatever part of the mix is read, each source has its share.
            files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
            order = [r for f in files for r in spark.read.parquet(f"{scratch}/{name}/{f}").select("doc_id", "source").collect()]
    known = set(range(240)) | {1000, 1001, 1002, 1003, 1004, 2000}
    assert set(left["language"]) == known
    # Five documents repeat number 3.
    assert sorted(left["near duplicates"]) == sorted(known - set(range(1000, 1005)))
    assert set(left["near duplicates"]) - set(left["decontamination"]) == {2000}
    whole, half = (Counter(r.source for r in part) for part in (order, order[:len(order) // 2]))
    assert all(abs(half[s] / sum(half.values()) - n / len(order)) < 0.05 for s, n in whole.items())
    assert [r.doc_id for r in docs.orderBy("start").collect()] == [r.doc_id for r in order]


def test_whole_run_keeps_only_its_result(spark, data_dir):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, data_dir).count() > 100
    new = {f.rsplit("-", 1)[0] for f in set(os.listdir(root)) - before}
    assert "token-files" in new and not new & {"language", "near-duplicates", "decontamination", "mixing"}


def test_empty_documents(spark, data_dir, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/empty/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{scratch}/empty/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0

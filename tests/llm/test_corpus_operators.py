"""Corpus operators against brute force, exact round trips and held-out texts, on made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import (decontamination, html_extraction, language_id, lm_scoring, mixing, preference, sharding,
                         simhash, token_files, vector_dedup)

WORDS = "the of and to in was river stone over under light house seven north café bridge walked again never".split()


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (None, "no id here"), (904, "...!!!")]


def test_find_items_equals_brute_force(spark, documents):
    items = [("a", _text(1, 25)), ("b", _text(2, 10)), ("c", "Light House"), ("d", None), ("e", ""), ("f", _text(2, 10))]
    rows = [(i, _text(100 + i, 60)) for i in range(30)] + ODD
    rows += [(50, _text(3, 20) + " " + items[0][1].upper().replace("É", "é") + " end"), (51, items[1][1].replace(" ", ", ")),
             (52, " ".join(items[0][1].split()[:9]))]
    found = decontamination.find_items(documents(rows), spark.createDataFrame(items, "item_id string, text string"), ["doc_id"])
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = []
    for doc_id, text in rows:
        words, hit, names = word.findall(_lower(text or "")), set(), set()
        for name, item in items:
            parts = word.findall(_lower(item or ""))
            size = min(10, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        want.append((str(doc_id), len(words), len(hit), sorted(names)))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(want)


def test_find_items_in_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in decontamination.find_items(documents([(1, "a b")]), nothing, ["doc_id"]).collect()] == [0]
    assert decontamination.find_items(documents([]), nothing, ["doc_id"]).count() == 0


def test_simhash_equals_brute_force(documents):
    rows = [(i, _text(i // 3, 80) + (" x" * (i % 3))) for i in range(60)] + ODD
    got = simhash.near_duplicates(documents(rows), ["doc_id"], 3, 3).collect()
    prints = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", _lower(text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0)
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64)) for r in got) == sorted(
        (str(d), p) for (d, _), p in zip(rows, prints, strict=True))
    group = {r.fingerprint % (1 << 64): r.group for r in got}
    for a in prints:
        reach, front = {a}, {a}
        while front:
            front = {b for b in prints if b not in reach and any((b ^ c).bit_count() <= 3 for c in front)}
            reach |= front
        assert {b for b in group if group[b] == group[a]} == reach


def test_tiles_of_a_large_group_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    chain = [sum(1 << b for b in range(n)) for n in range(0, 40, 3)]
    ball = [chain[0] ^ (1 << a) ^ (1 << b) for a in range(40, 50) for b in range(a)]
    prints = spark.createDataFrame([(x,) for x in {*chain, *ball}], "fingerprint bigint")
    links = simhash.fingerprint_links(prints, 3)
    assert {r.component for r in simhash.connected_components(links).collect()} == {0}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 12))
    vectors = [(i, (base[i % 40] + rng.normal(size=12) * 0.05 * (i >= 40)).tolist(), i % 2) for i in range(160)]
    odd = [(200, None, 0), (201, [0.0] * 12, 0), (202, [float("nan")] * 12, 0), (203, base[0].tolist(), None),
           (204, [1.0, 2.0], 0), (205, [2.0, 4.0], 0), (206, [None, 1.0], 0), (207, [], 0)]
    table = spark.createDataFrame(vectors + odd, "id bigint, v array<double>, label int")
    got = {r.id: (r.n_links, r.component) for r in vector_dedup.near_vectors(table, "id", "v", "label", 0.98).collect()}
    x = np.array([v for _, v, _ in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(160)[:, None] % 2 == np.arange(160) % 2)
    for i in range(160):
        reach, front = {i}, {i}
        while front:
            front = {int(j) for k in front for j in np.flatnonzero(near[k])} - reach
            reach |= front
        assert got[i] == (near[i].sum() - 1, min(reach))
    assert {k: got[k] for k, *_ in odd} == {**{k: (0, k) for k, *_ in odd}, 204: (1, 204), 205: (1, 204)}


# A made-up page with everything that does not belong to its text.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body class="home"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie-notice">We use</div><!-- <p>old</p> -->
<article><h1>Big&nbsp;news</h1><p>One <b>bold</b>
 word &amp; more<br>here<p>Second %s<script>var t="</p>";</script><div class="ad">Buy</div><form>Mail</form></article>
<div id="comments"><p>First!</p></div><aside>Related</aside><footer>&copy; x</footer></body></html>"""


def test_page_text(spark):
    pages = [(i, f"http://{'ab'[i % 2]}.example/{i}", PAGE % i) for i in range(6)]
    pages += [(10, None, None), (11, "http://c.example/", ""), (12, "x", "plain 1 < 2 text"), (13, "http://a.example/", "<p>cut <b"),
              (14, "http://d.example", "<script>never closed <p>x")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == f"Big news\nOne bold word & more here\nSecond {i}"
    assert [got[i] for i in range(10, 15)] == ["", "", "plain 1 < 2 text", "cut", ""]


def test_page_text_keeps_all_but_the_template(spark):
    # Made-up hosts: a heading outside the content, two sections, and paragraphs beside a large table.
    # All pages of the first repeat a notice inside the article.
    kinds = {"a": ("<article><h1>Title {0}</h1><div class='content'><p>Long text of page {0}</p><p>Ask us for more</p></div></article>",
                   "Title {0}\nLong text of page {0}"),
             "b": ("<section class='one'><p>The first and longer part {0}</p></section><section class='two'><p>The second {0}</p></section>",
                   "The first and longer part {0}\nThe second {0}"),
             "c": ("<div><p>Before {0}</p><table><tr><td>Many cells of numbers {0}</td></tr></table><p>After {0}</p></div>",
                   "Before {0}\nMany cells of numbers {0}\nAfter {0}")}
    pages = [(f"{k}{i}", f"http://{k}.example/{i}", html.format(i)) for k, (html, _) in kinds.items() for i in range(12)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(
        spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
    assert got == {f"{k}{i}": text.format(i) for k, (_, text) in kinds.items() for i in range(12)}


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.default_tokenizer()


def test_token_files_round_trip(documents, tokenizer):
    from tokenizers import Tokenizer
    rows = [(i, _text(i, i * 40)) for i in range(40)] + [(60, "Ü'S it's İstanbul ΣΑΣ éa (x) don't!? 12a “q”& 日本 a b")] + ODD
    # Made-up texts with the tokenizer's own markers in them, and letters that normalising turns into two characters.
    rows += [(61, "a <|endoftext|> b x<|endoftext|>."), (62, "<|ENDOFTEXT|>y <|endoftext|>"), (63, "Aİ, bİ. שׁ, é, Don't, x-É'S.")]
    table, plain = documents(rows), Tokenizer.from_file(tokenizer)
    folder = token_files.token_folder(table)
    written = token_files.write_token_files(table, "doc_id", tokenizer, 1, folder)
    index = written.collect()
    files, stored = {r.file: token_files.SequenceFile(folder, r.file) for r in index}, []
    for r in index:
        ids, ends = files[r.file].read(r["at"], r.n_tokens)
        assert ends.tolist() == [False] * (r.n_tokens - 1) + [True]
        stored.append((str(r.doc_id), ids.tolist()))
    assert sorted(stored) == sorted((str(d), plain.encode(t or "", add_special_tokens=False).ids + [1]) for d, t in rows)
    ids, real, _ = files[index[0].file].sequence(0)
    assert len(ids) == len(real) == token_files.SEQUENCE
    back = token_files.read_documents(written, "doc_id", folder).collect()
    starts = sorted((r.start, r.n_tokens) for r in back)
    assert starts[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(starts[:-1], starts[1:], strict=True))


def test_language_of_held_out_texts(documents):
    # Two made-up languages that share letters but not subwords.
    def speak(syllables: str, seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables.split(), k=2)) for _ in range(n))
    kinds = {"xx": "ka lo mi tur", "yy": "esh und ave ril"}
    model = language_id.train_model([(k, speak(s, i, 30)) for k, s in kinds.items() for i in range(60)])
    rows = [(i, speak(kinds["xx" if i % 2 else "yy"], 1000 + i, 12)) for i in range(100)]
    got = {str(r.doc_id): r for r in language_id.identify(documents(rows + [(900, None), (901, ""), (902, "12 ?!")]), model).collect()}
    assert sum(got[str(i)].lang_pred == ("xx" if i % 2 else "yy") for i in range(100)) >= 98
    assert {(got[str(i)].lang_pred, got[str(i)].score, got[str(i)].rejected) for i in (900, 901, 902)} == {("und", 0.0, True)}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_target_texts_score_lower(documents):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:8] if i % 2 else WORDS[8:], k=50))) for i in range(60)]
    table = documents(rows + [(900, None), (901, "")])
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(
        table, ["doc_id"], (F.col("doc_id") % 4 == 1) & (F.col("doc_id") < 60)).collect()}
    assert max(got[i] for i in range(1, 60, 2)) < min(got[i] for i in range(0, 60, 2))
    assert got[900] is None and got[901] is None


def test_language_models_count_every_word_and_pair(documents, monkeypatch):
    texts = ["a b a b c", "a b C", "c", "", None, "once " + "b a " * 30_000]
    rows = [*enumerate(texts), (6, "a b a b c")]
    table = documents(rows)
    words, pairs = Counter(), Counter()
    for _, text in rows:
        split = (text or "").lower().split()
        words.update(split)
        pairs.update(zip(split, split[1:], strict=False))
    recurring = [n for n in [*words.values(), *pairs.values()] if n > 1]
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 20_000)
    chunks, size = lm_scoring.text_chunks(table.select((F.col("doc_id") == 0).alias("_target"), F.col("text").alias("_text")).coalesce(1))
    assert size == sum(len(text or "") for _, text in rows)
    model = lm_scoring.count_ngrams(chunks, size)
    blocks = model.blocks.toArrow()
    assert len(blocks) > 1 and set(blocks["chunk"].to_pylist()) == {r._chunk for r in chunks.collect()} and chunks.count() == 1
    counts = lm_scoring.chunk_counts(blocks)
    assert sorted(n for n in counts.sum(axis=0) if n) == sorted(recurring) and counts.shape[1] == len(words) + len(pairs)
    assert model.words.tolist() == [5, sum(n for n in words.values() if n > 1) - 5] and model.vocabulary == 4
    empty = lm_scoring.score_documents(table.where("false"), ["doc_id"], F.lit(True))
    assert empty.count() == 0


def test_rare_pairs_count_in_a_large_corpus(documents):
    # So many other words that a pair seen a few times is a tiny share of all.
    rows = [(1, "a b c a b"), (2, "a b d c"), (3, "c a b e"), (4, "e d c a"), (5, "x " * 4_300_000)]
    good, split = {1, 4}, {i: text.split() for i, text in rows}
    counts = {side: Counter() for side in (True, False)}
    for i, words in split.items():
        counts[i in good].update([*words, *zip(words, words[1:], strict=False)])
    recurring = {n for n in counts[True] | counts[False] if counts[True][n] + counts[False][n] > 1}
    vocabulary = 1 + sum(isinstance(n, str) for n in recurring)
    size = {side: sum(c for n, c in counts[side].items() if n in recurring and isinstance(n, str)) for side in counts}

    def loss(i: int, side: bool) -> float:
        words, smoothing, total = split[i], size[side] / size[False], 0.0
        own = Counter([*words, *zip(words, words[1:], strict=False)]) if (i in good) == side else Counter()
        seen = {n: counts[side][n] - own[n] if n in recurring else 0 for n in {*words, *zip(words, words[1:], strict=False)}}
        length = len(words) if own else 0
        for k, word in enumerate(words):
            chance = (seen[word] + smoothing) / (max(size[side] - length, 0) + smoothing * vocabulary)
            if k:
                both, prior = seen[words[k - 1], word], lm_scoring.PRIOR * smoothing
                chance = (both + prior * chance) / (max(seen[words[k - 1]], both) + prior)
            total -= np.log(chance)
        return total / len(words)

    got = {r.doc_id: r for r in lm_scoring.score_documents(documents(rows), ["doc_id"], F.col("doc_id").isin(*good)).collect()}
    for i in range(1, 5):
        assert (got[i].target_loss, got[i].general_loss) == pytest.approx((loss(i, True), loss(i, False)))


def test_preferences_share_one_prompt(spark):
    kind = "array<struct<role: string, text: string>>"
    user, good, bad = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "No")
    rows = [(1, [user, good], [user, bad]), (2, [user], [user]), (3, None, [bad]), (4, [user, good], [user])]
    got = {r.id: r for r in preference.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}")).collect()}
    assert got[1].prompt == got[2].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(p) for p in got[1].chosen] == [("<|assistant|>\n", False), ("Yes<|end|>\n", True)]
    assert [tuple(p) for p in got[1].rejected] == [("<|assistant|>\n", False), ("No<|end|>\n", True)]
    assert got[2].chosen == got[2].rejected == got[3].chosen == got[4].rejected == [] and got[3].prompt == ""


def test_mix_keeps_targets_and_limits(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", 10 + i % 7) for i in range(3000)] + [(9000, None, 40), (9001, "zero", 0)]
    sizes = (spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
             .withColumn("_shuffle", F.xxhash64("doc_id")))
    mixed = mixing.mix_documents(sizes, sizes.select("source", "size", "_shuffle")).collect()
    assert len(mixed) == len(rows) and all(len(r.copies) <= 2 for r in mixed)
    taken, target = {}, {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + len(r.copies or []) * r["size"]
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)


def test_source_targets_by_hand(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(2 * got[None]) == pytest.approx(2995 / 3 * 2)


def test_one_more_shard_only_takes(spark):
    table = spark.range(4000).select(F.col("id").alias("key"), F.lit("x").alias("slot"))
    got = sharding.shard_records(table, "key", [1.0] * 6 + [2.0])
    grown = got.select("shard", "slot", sharding.rendezvous_shard(F.col("key"), [1.0] * 6 + [2.0, 1.0]).alias("then")).collect()
    assert all(r.then in (r.shard, 7) for r in grown)
    for shard in range(7):
        slots = sorted(r.slot for r in grown if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert len(slots) == pytest.approx(4000 / 8 * (2 if shard == 6 else 1), rel=0.2)


def test_word_ids_of_slices(tokenizer):
    words = token_files._word_ids(open(tokenizer, encoding="utf-8").read())
    ids, counts = token_files.encode_texts(pa.array([None, "a b", ""]).slice(1), words)
    assert counts.tolist() == [2, 0] and len(ids) == 2

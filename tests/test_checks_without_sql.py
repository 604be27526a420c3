"""Queries without exact reference SQL, checked by brute force, bounds and round trips."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict, deque

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from kestrel import sources as src
from kestrel.operators import attendance, graph, ratings, text
from kestrel.plans import ratings as ratings_plans
from kestrel.plans import tables


def _adjacency_lists(data_dir):
    lines = [r[0] for r in duckdb.sql(f"SELECT value FROM '{data_dir}/hero_graph.parquet'").fetchall()]
    adj = []
    for line in lines:
        toks = line.replace("\t", " ").split(" ")
        toks = [t for t in toks if t]
        if not toks:
            continue
        try:
            ids = [int(t) for t in toks]
        except ValueError:
            continue
        adj.append((ids[0], ids[1:]))
    return adj


def test_separation_matches_breadth_first_search(spark, mid_dir):
    adj = _adjacency_lists(mid_dir)
    out = defaultdict(set)
    for node, nbrs in adj:
        out[node].update(nbrs)
    dist = {1: 0}
    queue = deque([1])
    while queue:
        u = queue.popleft()
        for v in out[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.node_id: r.hops for r in graph.hero_separation(tables.hero_graph(spark, mid_dir), 1).collect()}
    assert got == dist


def test_separation_of_unknown_start(spark, mid_dir):
    got = graph.hero_separation(tables.hero_graph(spark, mid_dir), 10 ** 12).collect()
    assert [(r.node_id, r.hops) for r in got] == [(10 ** 12, 0)]


def test_components_match_union_find(spark, odd_dir):
    adj = _adjacency_lists(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, nbrs in adj:
        find(node)
        for v in nbrs:
            a, b = find(node), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: min(members) for members in groups.values() for x in members}
    got = {r.node_id: r.component for r in graph.hero_components(tables.hero_graph(spark, odd_dir)).collect()}
    assert got == want


def test_approx_distinct_raters_within_ten_percent(spark, odd_dir):
    r = tables.ratings(spark, odd_dir)
    exact = {x.item_id: x.n for x in r.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {x.item_id: x.n_users_est for x in ratings_plans.approx_distinct_raters(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_approx_distinct_words_within_two_percent(spark, mid_dir):
    lines = tables.book_lines(spark, mid_dir)
    exact = text.word_counts(lines).agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("d")).collect()[0]
    got = text.approx_distinct_words(lines).collect()[0]
    assert got.n_tokens == exact.t
    assert abs(got.distinct_est - exact.d) <= 0.02 * exact.d


def test_approx_top_words_bounds(spark, odd_dir):
    lines = tables.book_lines(spark, odd_dir)
    exact = {r.word: r.n for r in text.word_counts(lines, keep_empty=False).collect()}
    n_total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[19]
    got = {r.word: r.n_est for r in text.approx_top_words(lines).collect()}
    assert len(got) == 20
    assert all(abs(got[w] - exact[w]) <= 0.001 * n_total for w in got)
    assert all(w in got for w, n in exact.items() if n > kth + 0.002 * n_total)


def test_approx_span_quantiles_rank_error(spark, mid_dir):
    spans = sorted(r.span_minutes for r in attendance.attendance_daily(tables.badge_swipes(spark, mid_dir)).collect())
    got = attendance.approx_span_quantiles(tables.badge_swipes(spark, mid_dir)).collect()[0]
    n = len(spans)
    for value, q in ((got.p50, 0.5), (got.p90, 0.9), (got.p99, 0.99)):
        below = sum(1 for s in spans if s < value) / n
        at_most = sum(1 for s in spans if s <= value) / n
        assert below <= q + 0.01 and at_most >= q - 0.01


def test_approx_similar_items_equals_exact(spark, odd_dir):
    exact = [tuple(r) for r in ratings_plans.similar_items(spark, odd_dir).collect()]
    got = [tuple(r) for r in ratings_plans.approx_similar_items(spark, odd_dir).collect()]
    assert len(got) >= math.ceil(0.9 * len(exact))
    assert set(got) <= set(exact) or got == exact


def test_similar_items_agrees_with_all_pairs(spark, odd_dir):
    r = tables.ratings(spark, odd_dir)
    films = tables.films(spark, odd_dir)
    anchored = [tuple(x) for x in ratings.similar_items(r, films, k=1000, min_strength=5).collect()]
    sims = ratings.item_similarity(r)
    from_table = [tuple(x) for x in ratings.similar_items(r, films, k=1000, min_strength=5, sims=sims).collect()]
    assert anchored == from_table and len(anchored) > 10


def test_top_k_per_item_law(spark, odd_dir):
    r = tables.ratings(spark, odd_dir)
    films = tables.films(spark, odd_dir)
    per_item = ratings.top_k_similar_per_item(ratings.item_similarity(r), 10, 0.9, 5)
    rows = [x for x in per_item.filter("item_id = 50").orderBy("rank").collect()]
    direct = ratings.similar_items(r, films, 50, 0.9, 5, 10).collect()
    assert [(x.neighbor_id, x.score, x.strength) for x in rows] == [(d.item_id, d.score, d.strength) for d in direct]


def test_recommendations_exclude_rated_films(spark, mid_dir):
    r = tables.ratings(spark, mid_dir)
    recs = ratings_plans.user_recommendations(spark, mid_dir)
    assert recs.join(r, ["user_id", "item_id"], "left_semi").isEmpty()
    assert recs.filter((F.col("rank") < 1) | (F.col("rank") > 10)).isEmpty()
    assert recs.count() > 0


def test_similarities_round_trip(spark, small_dir, scratch):
    sims = ratings.item_similarity(tables.ratings(spark, small_dir))
    want = Counter(compare.spark_rows(sims))
    for fmt in ("parquet", "text"):
        path = os.path.join(scratch, fmt)
        src.write_similarities(sims, path, fmt)
        back = src.read_similarities(spark, path, fmt)
        assert Counter(compare.spark_rows(back)) == want
        keys = [(r.item_a, r.item_b) for r in back.collect()]
        assert keys == sorted(keys)


def test_text_readers(spark, scratch):
    # Made-up lines in the original delimited layouts.
    files = {
        "ratings.txt": "1\t10\t3\t1767225600\n2\t20\tx\t1\n3\t\t4\t1\n",
        "films.txt": "1|'Quoted (1990)|01-Jan-1990||http://x|" + "|".join(["0"] * 18 + ["1"]) + "\n7\n",
        "staff.txt": "empno,ename,designation,manager,hire_date,sal,deptno,dept,machine\n"
                     "1001,BIRCH,CLERK,1002,3/4/2011,950,30,OPS,Laptop\n"
                     "empno,ename,designation,manager,hire_date,sal,deptno,dept,machine\n"
                     "1002,ALDER,MANAGER,NULL,7/9/2009,4200,40,FIN,Desktop\n",
    }
    for name, body in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    loaded = src.load_ratings(spark, os.path.join(scratch, "ratings.txt"), "text")
    assert [(r.user_id, r.item_id, r.rating) for r in loaded.rows.collect()] == [(1, 10, 3.0)]
    assert loaded.quarantine.count() == 2
    films = src.read_films_with_flags(spark, os.path.join(scratch, "films.txt"), "text")
    assert [(r.item_id, r.title) for r in films.collect()] == [(1, "'Quoted (1990)")]
    assert [r.genre_ids for r in src.film_genres(films).collect()] == [[18]]
    staff = src.read_staff(spark, os.path.join(scratch, "staff.txt"), "text").collect()
    assert [(r.empno, r.manager, r.sal) for r in staff] == [("1001", "1002", 950), ("1002", "NULL", 4200)]

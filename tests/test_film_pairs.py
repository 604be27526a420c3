"""Film pairs and recommendations against plain loops over small made-up ratings."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pyarrow as pa

from kestrel.operators import ratings

RATING_SCHEMA = "user_id long, item_id long, rating double, ts_seconds long"


def _made_up(spark, items, values, users=40, seed=5):
    """Ratings made up for the test, some of them repeated."""
    pick = random.Random(seed)
    rows = [(u, pick.choice(items), pick.choice(values), n) for u in range(users) for n in range(pick.randint(1, 9))]
    return rows, spark.createDataFrame(rows, RATING_SCHEMA)


def _pair_sums(rows):
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for _, own in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        for a, b in itertools.permutations(list(own), 2):
            if a[1] < b[1]:
                for i, x in enumerate((a[2] * b[2], a[2] * a[2], b[2] * b[2], 1)):
                    sums[a[1], b[1]][i] += x
    return {pair: tuple(x) for pair, x in sums.items()}


def test_pair_sums_of_unusual_ids_and_ratings(spark):
    rows, df = _made_up(spark, [-7, 3, 65535, 65536, 2 ** 24, 2 ** 62], [0.0, 0.5, -1.0, 3.0, 4.0, 254.0, 255.0, 1e6])
    got = {(r.item_a, r.item_b): (r.sxy, r.sxx, r.syy, r.strength) for r in ratings.pair_sums(df, pairs_per_key=20).collect()}
    assert got == _pair_sums(rows)


def test_recommendations_are_made_without_a_shuffle_of_votes(spark):
    rows, df = _made_up(spark, list(range(1, 16)), [1.0, 2.0, 4.0])
    films = spark.createDataFrame([(1, "One")], "item_id long, title string")
    found = ratings.user_recommendations(df, films, ratings.item_similarity(df), n=3, min_score=0.8, min_strength=2,
                                         ratings_per_block=1)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().toString()
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.user_id, r.rank)):
        got[r.user_id].append((r.item_id, round(r.score, 9), r.support))
        assert r["rank"] == len(got[r.user_id]) and r.title == ("One" if r.item_id == 1 else None)

    near = defaultdict(dict)
    for r in ratings.item_similarity(df).where("score > 0.8 and strength > 2").collect():
        near[r.item_a][r.item_b] = near[r.item_b][r.item_a] = r.score
    given = defaultdict(lambda: defaultdict(list))
    for user, item, rating, _ in rows:
        given[user][item].append(rating)
    for user, own in given.items():
        votes = defaultdict(list)
        for item, values in own.items():
            for other, score in near[item].items():
                if other not in own:
                    votes[other].append((score, sum(values) / len(values)))
        means = {i: (round(sum(s * r for s, r in v) / sum(s for s, _ in v), 9), len(v)) for i, v in votes.items()}
        assert len(got[user]) == min(3, len(means))
        assert all(means[item] == (score, support) for item, score, support in got[user])
        assert [s for _, s, _ in got[user]] == sorted((s for s, _ in means.values()), reverse=True)[:3]


def test_anchored_search_holds_no_group_per_user_and_film(spark):
    rows, df = _made_up(spark, [1, 2, 3, 4, 5], [0.5, 2.0, 4.0])
    found = ratings.anchored_neighbours(df, 3)
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert grouped and not any("user_id" in line.split("]")[0] and "item_id" in line.split("]")[0] for line in grouped)
    sums = {(a if b == 3 else b): x for (a, b), x in _pair_sums(rows).items() if 3 in (a, b)}
    got = {r.item_id: (round(r.score, 9), r.strength) for r in found.collect()}
    assert got == {i: (round(xy / (xx ** 0.5 * yy ** 0.5), 9), n) for i, (xy, xx, yy, n) in sums.items()}


def test_co_rating_pairs_are_made_in_more_tasks_on_larger_tables(spark):
    rows, df = _made_up(spark, [1, 2, 3, 4, 5], [0.5, 2.0, 4.0])
    found = ratings.co_rating_pairs(df, pairs_per_key=7, rows_per_task=5)
    assert found._jdf.queryExecution().executedPlan().toString().count(f", {-(-len(rows) // 5)}), REPARTITION_BY_NUM") == 2
    assert found.count() == sum(n for *_, n in _pair_sums(rows).values())


def test_films_of_users_are_summed_up_in_more_tasks_on_larger_tables(spark, monkeypatch):
    rows, df = _made_up(spark, [1, 2, 3, 4, 5], [0.5, 2.0, 4.0])
    seen, joined = [], ratings.joined_films
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(ratings, "joined_films", lambda sums, *args, **named: seen.append(sums) or joined(sums, *args, **named))
    ratings.pair_sums(df)
    assert f", {-(-len(rows) // 5)}), REPARTITION_BY_NUM" in seen[0]._jdf.queryExecution().executedPlan().toString()

"""Train/test splits and their evaluation against plain loops over small made-up ratings."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel import sources as src
from kestrel.operators import ratings as rating_ops, splits

SCHEMA = "user_id long, item_id long, rating double, ts_seconds long"


@pytest.fixture(scope="module")
def rated(spark):
    """Ratings made up for the test: few days, missing times and repeated rows."""
    pick = random.Random(3)
    rows = [(pick.randint(1, 12), pick.randint(1, 6), float(pick.randint(1, 5)), pick.choice([None, 5, 86399, 86400, 90000, 200000]))
            for _ in range(150)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _order(row):
    user, item, rating, ts = row
    return (ts is not None, ts or 0), user, item, rating


def _plan(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("k", [1, 4, 5, 200])
def test_folds_follow_the_order_of_all_rows(rated, k):
    rows, df = rated
    want = Counter((*row, p * k // len(rows) + 1) for p, row in enumerate(sorted(rows, key=_order)))
    assert Counter(map(tuple, splits.fold_blocks(df, k).collect())) == want


@pytest.mark.parametrize("max_test", [0, 1, 17, 40, 1000])
def test_holdout_sets_share_one_numbering_and_stop_at_the_cap(rated, max_test):
    rows, df = rated
    own = defaultdict(list)
    for row in sorted(rows, key=_order):
        own[row[0]].append(row)
    want = Counter()
    for name, (start, stop) in {"a": (1, 3), "b": (4, 9)}.items():
        test = sorted((row for mine in own.values() for row in mine[start - 1:stop]), key=_order)
        test = Counter(test[:max_test] if max_test else test)
        want += Counter({(*row, "test", name): n for row, n in test.items()})
        want += Counter({(*row, "base", name): n for row, n in (Counter(rows) - test).items()})
    got = splits.holdout_sets(df, {"a": (1, 3), "b": (4, 9)}, max_test)
    assert Counter(map(tuple, got.collect())) == want
    # Users are gathered once, and what follows reads the numbered rows.
    assert "Join" not in _plan(got)


def test_ratings_are_not_repeated_for_each_fold_of_an_evaluation(rated):
    rows, df = rated
    found = splits.fold_rating_model_eval(df, 3)
    assert "explode" not in _plan(found) and _plan(found).count("Generate inline(groups") == _plan(found).count("Generate inline(")
    blocks = [tuple(r) for r in splits.fold_blocks(df, 3).collect()]
    for r in found.collect():
        base, test = [b for b in blocks if b[4] != r.fold], [b for b in blocks if b[4] == r.fold]
        mean = sum(b[2] for b in base) / len(base)

        def damped(at, residuals, damping):
            sums = defaultdict(lambda: [0.0, damping])
            for b, residual in zip(base, residuals, strict=True):
                sums[b[at]][0] += residual
                sums[b[at]][1] += 1
            return defaultdict(float, {key: total / n for key, (total, n) in sums.items()})

        film = damped(1, [b[2] - mean for b in base], splits.ITEM_DAMPING)
        user = damped(0, [b[2] - mean - film[b[1]] for b in base], splits.USER_DAMPING)
        errors = [b[2] - min(max(mean + film[b[1]] + user[b[0]], 1.0), 5.0) for b in test]
        assert r.n_test == len(test)
        assert r.rmse == pytest.approx((sum(e * e for e in errors) / len(test)) ** 0.5)
        assert r.baseline_rmse == pytest.approx((sum((b[2] - mean) ** 2 for b in test) / len(test)) ** 0.5)


def test_sets_are_written_in_order_from_one_sort(spark, rated, tmp_path):
    rows, df = rated
    sets = F.array(*[F.struct(F.lit(name).alias("name")) for name in ("x", "y")])
    src.write_sets(df, str(tmp_path / "sets"), splits.RATING_COLUMNS, sets, ["name"], ["user_id", "item_id"], rows_per_task=15)
    for name in ("x", "y"):
        files = sorted(glob.glob(os.path.join(tmp_path, "sets", f"name={name}", "*.parquet")))
        kept = [tuple(r.values()) for f in files for r in pq.ParquetFile(f).read().to_pylist()]
        assert len(files) > 1 and Counter(kept) == Counter(rows)
        assert [r[:2] for r in kept] == sorted(r[:2] for r in rows)


def test_large_tables_are_dealt_out_to_more_tasks(spark, rated):
    rows, df = rated
    films = spark.createDataFrame([(1, "One")], "item_id long, title string")
    users = spark.createDataFrame([(u, 20 + u % 3 * 10, "cook") for u in range(1, 10)], "user_id long, age int, occupation string")
    few, many = (rating_ops.top_films_by_audience(df, users, films, k=2, rows_per_task=n) for n in (1000, 2))
    assert "RepartitionByExpression [user_id" in _plan(many) and "RepartitionByExpression [user_id" not in _plan(few)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
    few, many = (rating_ops.anchored_neighbours(df, 3, rows_per_task=n) for n in (1000, 2))
    assert "RepartitionByExpression [user_id" in _plan(many) and "RepartitionByExpression [user_id" not in _plan(few)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))

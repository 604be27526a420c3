"""Reproducible train/test splits of the ratings, and their evaluation.

Both splits number rows in a fixed order ``O``: ``ts_seconds`` (nulls
first), ``user_id``, ``item_id``, ``rating``, all ascending; rows equal in
all four are interchangeable.  No random numbers decide a row's split.

Global row positions are computed without a single-partition window (see
:func:`global_positions`): a range-partitioned sort, a count per sorted
partition, and a running total of those few counts added back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import keep_table, materialize

K_FOLDS = 5
# Per-user holdout sets: rows start..stop of each user, capped globally.
HOLDOUT_SETS = {"ua": (1, 10), "ub": (11, 20)}
HOLDOUT_MAX_TEST = 100000

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts_seconds"]

# Low 33 bits of monotonically_increasing_id(): the row's index within its partition.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
# Seed of the tie-breaker that lets a range sort split runs of equal keys.
_TIE_SEED = 17


def rating_order() -> list[Column]:
    """The order ``O`` of the splits."""
    return [F.col("ts_seconds").asc_nulls_first(), F.col("user_id").asc(), F.col("item_id").asc(),
            F.col("rating").asc()]


def global_positions(df: DataFrame, order: list[Column], pos: str = "pos", total: str = "n_total") -> DataFrame:
    """Add ``pos`` (1 to n in ``order``) and ``n_total`` (n) to every row.

    The rows are range-partitioned and sorted with a random tie-breaker, so a
    run of equal keys, however long, can span partitions; rows equal in
    ``order`` are numbered in an arbitrary order.  The sorted, id-tagged rows
    are checkpointed, so both uses below read the same numbering even after
    an executor is lost.  The per-partition counts (one row per partition)
    get a running total and are broadcast back; that table is bounded by the
    partition count, not the data.
    """
    tagged = materialize(df.withColumn("_tie", F.rand(_TIE_SEED))
                         .orderBy(*order, F.col("_tie"))
                         .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over all of them is tiny.
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(every).alias(total))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part", "inner")
            .withColumn(pos, F.col("_offset") + (F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))) + 1)
            .drop("_part", "_offset", "_mid", "_tie"))


def _day() -> Column:
    """A number that never falls in the order ``O``: the day of a row, and for rows without a time one before all days."""
    return F.coalesce(F.floor(F.col("ts_seconds") / 86400).cast("long"), F.lit(-2 ** 62))


def fold_blocks(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Every row once with its ``block`` 1 to ``k``: contiguous in order ``O``, sizes at most one apart.

    Rows are counted per day.  Nearly all days lie in one block as a whole, so only the
    rows of the few days in which a block begins are sorted and numbered.
    """
    rows = ratings.select(*RATING_COLUMNS)
    # One row per day: a window over all of them is tiny.
    days = rows.groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("n"))
    ends = days.select("day", "n", F.sum("n").over(Window.orderBy("day")).alias("end"),
                       F.sum("n").over(Window.partitionBy()).alias("total"))
    block = F.col("block")
    begin = F.ceil((block - 1) * F.col("total") / k)
    begins = (ends.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(k))))
              .where((begin < F.col("end")) & (begin >= F.col("end") - F.col("n")))
              .select("day", "block", (F.col("end") - F.col("n")).alias("before"), "total", begin.alias("begin")).collect())
    cut = {r.day: r.before for r in begins if r.begin > r.before}
    whole = sum((F.when(_day() >= r.day, 1).otherwise(0) for r in begins), F.lit(0)).cast("int")
    if not cut:
        return rows.withColumn("block", whole)
    in_cut = _day().isin(list(cut))
    before = F.element_at(F.create_map(*[F.lit(x) for pair in cut.items() for x in pair]), F.col("day"))
    placed = rank_within_groups(rows.where(in_cut).withColumn("day", _day()), ["day"], rating_order(), few_groups=True)
    numbered = placed.select(*RATING_COLUMNS, (F.floor((before + F.col("rn") - 1) * k / begins[0].total) + 1).cast("int").alias("block"))
    return rows.where(~in_cut).withColumn("block", whole).unionByName(numbered)


def fold_split(fold: int) -> Column:
    """``test`` or ``base`` for a row of :func:`fold_blocks` in one fold."""
    return F.when(F.col("block") == fold, F.lit("test")).otherwise(F.lit("base"))


def kfold_split(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Every row once per fold: the input columns, ``fold`` and ``split``.

    Positions ``p = 1..n`` in order ``O`` fall in block
    ``(p - 1) * k div n + 1``; fold ``f`` tests on block ``f`` and trains on
    the rest.  Test blocks are contiguous, disjoint, cover the input and
    differ in size by at most one.
    """
    folds = F.array(*[F.struct(F.lit(fold).alias("fold"), fold_split(fold).alias("split")) for fold in range(1, k + 1)])
    return fold_blocks(ratings, k).select(*RATING_COLUMNS, F.inline(folds))


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], rank: str = "rn",
                       few_groups: bool = False) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``, skew-safely.

    Positions in the order (group, order) are global; a row's rank is its
    position minus its group's first position.  The first positions are a
    grouped ``min`` (combined map-side), so no task ever holds a whole group,
    however large.  With ``few_groups`` (a handful) the first positions are broadcast,
    since a join by group would gather each group's rows.  Keeps the global position as ``_gpos``.
    """
    positioned = global_positions(df, [F.col(g).asc() for g in group] + order, pos="_gpos", total="_gtotal")
    firsts = positioned.groupBy(*group).agg(F.min("_gpos").alias("_first"))
    return (positioned.join(F.broadcast(firsts) if few_groups else firsts, group, "inner")
            .withColumn(rank, F.col("_gpos") - F.col("_first") + 1)
            .drop("_first", "_gtotal"))


def user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = HOLDOUT_MAX_TEST) -> DataFrame:
    """Every row once with ``split``: each user's rows ``start..stop`` test, up to a cap.

    Each user's rows are numbered in order ``O``; those numbered ``start`` to
    ``stop`` are eligible, and the first ``max_test`` eligible rows in ``O``
    go to test (``max_test <= 0`` lifts the cap).  Everything else is base.
    """
    return holdout_sets(ratings, {"holdout": (start, stop)}, max_test).drop("set_name")


def held_out(ratings: DataFrame, sets: dict[str, tuple[int, int]] | None = None,
             max_test: int = HOLDOUT_MAX_TEST) -> DataFrame:
    """Every row once, with a boolean column for each set that tells whether the row is held out for testing.

    One numbering of each user's rows serves all sets.  Under a cap, the eligible rows are
    counted per day, and only those of the day in which the cap is reached are ranked, to find each
    set's last test row; every row is then compared with that one.
    """
    sets = sets or HOLDOUT_SETS
    own = Window.partitionBy("user_id").orderBy(*[c for i, c in enumerate(rating_order()) if i != 1])
    rows = ratings.select(*RATING_COLUMNS, F.row_number().over(own).alias("_rn"))
    eligible = {name: F.col("_rn").between(start, stop) for name, (start, stop) in sets.items()}
    if max_test > 0:
        rows = keep_table(rows, "numbered-ratings")
        for name, last in _last_test_rows(rows, eligible, max_test).items():
            eligible[name] &= _place() <= last
    return rows.select(*RATING_COLUMNS, *[test.alias(name) for name, test in eligible.items()])


def _place() -> Column:
    """A row's place in ``O``.  Structs compare field by field, nulls first; the number among the user's rows tells equal rows apart."""
    return F.struct("ts_seconds", "user_id", "item_id", "rating", "_rn")


def _last_test_rows(rows: DataFrame, eligible: dict[str, Column], max_test: int) -> dict[str, Column]:
    """The place of the ``max_test``-th eligible row of each set that has so many."""
    # One row per day: a window over all of them is tiny.
    days = rows.groupBy(_day().alias("day")).agg(*[F.count_if(test).alias(name) for name, test in eligible.items()])
    ends = days.select("day", *[F.struct(F.col(name).alias("n"), F.sum(name).over(Window.orderBy("day")).alias("end")).alias(name)
                                for name in eligible])
    full = {}
    for name in eligible:
        n, end = F.col(f"{name}.n"), F.col(f"{name}.end")
        for r in ends.where((end >= max_test) & (end - n < max_test)).select("day", (max_test - end + n).alias("wanted")).collect():
            full[name] = r
    if not full:
        return {}
    marks = {name: eligible[name] & (_day() == r.day) for name, r in full.items()}
    marked = rows.where(reduce(Column.__or__, marks.values())).select(_place().alias("place"), F.explode(F.array_compact(
        F.array(*[F.when(mark, F.lit(name)) for name, mark in marks.items()]))).alias("set_name"))
    ranked = rank_within_groups(marked, ["set_name"], [F.col("place").asc()], few_groups=True)
    wanted = reduce(Column.__or__, [(F.col("set_name") == name) & (F.col("rn") == r.wanted) for name, r in full.items()])
    kinds = dict(rows.dtypes)
    return {r.set_name: F.struct(*[F.lit(value).cast(kinds[name]).alias(name) for name, value in r.place.asDict().items()])
            for r in ranked.where(wanted).select("set_name", "place").collect()}


def holdout_splits(names: Iterable[str] = tuple(HOLDOUT_SETS)) -> Column:
    """``split, set_name`` of a row of :func:`held_out` in each set, as an array."""
    return F.array(*[F.struct(F.when(F.col(name), F.lit("test")).otherwise(F.lit("base")).alias("split"), F.lit(name).alias("set_name"))
                     for name in names])


def holdout_sets(ratings: DataFrame, sets: dict[str, tuple[int, int]] | None = None,
                 max_test: int = HOLDOUT_MAX_TEST) -> DataFrame:
    """The holdout sets (``ua``: rows 1-10 of each user, ``ub``: 11-20): every row once per set, with ``split`` and ``set_name``."""
    return held_out(ratings, sets, max_test).select(*RATING_COLUMNS, F.inline(holdout_splits(sets or HOLDOUT_SETS)))


# Damping of the item and user biases: a film or user with few base rows is
# pulled toward the mean.
ITEM_DAMPING = 10.0
USER_DAMPING = 10.0


def evaluate_bias_model(rows: DataFrame, group: str, tests: dict[object, Column]) -> DataFrame:
    """``group, n_test, rmse, baseline_rmse`` of a damped bias predictor per group.

    ``rows`` has every rating once, and ``tests`` tells for each group (a fold or a holdout
    set) which of them are test rows; the others are its base.  The predictor is fitted on the
    base rows: the mean rating, plus a damped mean residual per film,
    plus a damped mean residual per user; predictions are clipped to the
    range of base ratings and missing biases count 0.  The baseline predicts
    the base mean for every test row.  All groups are fitted side by side, so
    ratings are not repeated for each group.
    """
    rating, each = F.col("rating"), list(enumerate(tests.values()))
    found = rows.agg(*[measure(F.when(~test, rating)).alias(f"{name}{i}") for i, test in each
                       for name, measure in (("mu", F.avg), ("lo", F.min), ("hi", F.max))]).first()
    known = {name: F.lit(value).cast("double") for name, value in found.asDict().items()}

    def damped(test: Column, residual: Column, damping: float, over: Callable[[Column], Column] = lambda total: total) -> Column:
        total, n = over(F.sum(F.when(~test, residual))), over(F.count(F.when(~test, 1)))
        return F.coalesce(total / (n + F.lit(damping)), F.lit(0.0))

    films = rows.groupBy("item_id").agg(*[damped(test, rating - known[f"mu{i}"], ITEM_DAMPING).alias(f"film{i}") for i, test in each])
    own = Window.partitionBy("user_id")
    biased = rows.join(films, "item_id").select("*", *[
        damped(test, rating - known[f"mu{i}"] - F.col(f"film{i}"), USER_DAMPING, lambda total: total.over(own)).alias(f"user{i}")
        for i, test in each])

    def errors(i: int, name: object, test: Column) -> Column:
        raw = known[f"mu{i}"] + F.col(f"film{i}") + F.col(f"user{i}")
        predicted = F.least(F.greatest(raw, known[f"lo{i}"]), known[f"hi{i}"])
        return F.struct(F.lit(name).alias(group), F.count(F.when(test, 1)).alias("n_test"), *[
            F.sqrt(F.avg(F.when(test, (rating - value) ** 2))).alias(label)
            for label, value in (("rmse", predicted), ("baseline_rmse", known[f"mu{i}"]))])

    every = biased.agg(F.array(*[errors(i, name, test) for i, (name, test) in enumerate(tests.items())]).alias("groups"))
    # A group without base or without test rows has no error.
    return every.select(F.inline("groups")).where("baseline_rmse IS NOT NULL").orderBy(group)


def fold_rating_model_eval(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """``fold, n_test, rmse, baseline_rmse``: k-fold cross-validation of the bias predictor."""
    rows = fold_blocks(ratings, k).select("user_id", "item_id", "rating", "block")
    return evaluate_bias_model(rows, "fold", {fold: F.col("block") == fold for fold in range(1, k + 1)})


def holdout_model_eval(ratings: DataFrame, max_test: int = HOLDOUT_MAX_TEST) -> DataFrame:
    """``set_name, n_test, rmse, baseline_rmse`` on the per-user holdout sets."""
    rows = held_out(ratings, max_test=max_test).drop("ts_seconds")
    return evaluate_bias_model(rows, "set_name", {name: F.col(name) for name in HOLDOUT_SETS})

"""Rating statistics and item-to-item recommendations.

Inputs are the frames of :mod:`kestrel.sources`: ``ratings`` (``user_id,
item_id, rating, ts_seconds``), ``films`` (one row per ``item_id`` with a
``title``), ``film_genres`` (``item_id, genre_ids``) and ``genres``
(``name, genre_id``).

Similarity is the cosine of two films' rating vectors over the users who
rated both ("co-raters"); norms cover co-raters only and ratings are not
centred.  A user who rated a film twice contributes both rows, so pairs
multiply.  ``strength`` is the number of co-rating row pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import cosine_score
from kestrel.operators import best_films, film_pairs
from kestrel.session import keep_table

# Default parameters of the similar-items search: anchor film, the two
# thresholds (both strict) and the number of neighbours returned.
ANCHOR_ITEM = 50
MIN_SCORE = 0.97
LIKED_RATING = 4.0
MIN_STRENGTH = 50
TOP_K = 10
TOP_K_BY_GENRE = 5
# Genre ids are 0 to 18.
MAX_GENRE_ID = 18

# Pair rows one join key should produce at most.  A user whose rows make
# more pairs than this is split over several join keys.
PAIRS_PER_KEY = 2_000_000
# Films with more rows than this meet the other films in the tasks of those.
POPULAR_FILM_ROWS = 50_000
# Ratings that one task joins with their users at most.
ROWS_PER_TASK = 1_000_000


def dealt_out(rows: DataFrame, *keys: str, n_rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt out by ``keys`` to a task for every ``rows_per_task``, so that tasks need no more memory on larger tables.

    If the session's own number of shuffle partitions is enough for that, dealing out is left to Spark.
    """
    tasks = math.ceil(n_rows / rows_per_task)
    return rows.repartition(tasks, *keys) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n``: rows per rating value, ascending by value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


def _titles_for(keys: DataFrame, films: DataFrame, key: str = "item_id") -> DataFrame:
    """The catalogue rows of the ids in ``keys`` only.

    Keeps the title lookup proportional to the result instead of the
    catalogue: the semi-join lets the scan side shrink before the final
    outer join, which adaptive execution can then broadcast.
    """
    return films.select("item_id", "title").join(
        keys.select(F.col(key).alias("item_id")).distinct(), "item_id", "left_semi")


def item_popularity(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """``item_id, title, n``: rows per rated film, least rated first.

    Counts are combined map-side, so a film holding a large share of all
    rows costs one partial count per task.  Unrated films are absent; a film
    missing from the catalogue keeps its row with a null title.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(films.select("item_id", "title"), "item_id", "left")
            .select("item_id", "title", "n")
            .orderBy("n", "item_id"))


def co_rating_pairs(ratings: DataFrame, pairs_per_key: int = PAIRS_PER_KEY, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``user_id, item_a, item_b, rating_a, rating_b`` for item_a < item_b.

    One row per pair of one user's rows on two different films.  This is an
    equi-join on ``user_id`` with the inequality in the join condition, as a
    shuffled sort-merge join, never a broadcast.  A user with many rows is
    split over several join keys, see :func:`heavy_users`.  On larger tables the rows are
    dealt out to more tasks, so that no task sorts more than it can hold.
    """
    a, b = _salted_sides(ratings.select("user_id", "item_id", F.col("rating").alias("r")), ["r"],
                         heavy_users(ratings, pairs_per_key))
    n_rows = ratings.count()
    a = dealt_out(a, "user_id", "salt", n_rows=n_rows, rows_per_task=rows_per_task)
    b = dealt_out(b, "user_b", "salt_b", n_rows=n_rows, rows_per_task=rows_per_task)
    on = ((F.col("user_id") == F.col("user_b")) & (F.col("salt") == F.col("salt_b"))
          & (F.col("item_a") < F.col("item_b")))
    return (a.join(b.hint("merge"), on, "inner")
            .select("user_id", "item_a", "item_b", F.col("r_a").alias("rating_a"), F.col("r_b").alias("rating_b")))


def user_item_sums(ratings: DataFrame, tasks: int | None = None) -> DataFrame:
    """``user_id, item_id, c, s, q``: row count, rating sum and sum of squares per user and film.

    The pair sums of two films over one user's rows factor into these
    per-film sums: over the ``c_a * c_b`` row pairs, the sum of
    ``r_a * r_b`` is ``s_a * s_b``, the sum of ``r_a ** 2`` is
    ``q_a * c_b`` and the sum of ``r_b ** 2`` is ``c_a * q_b``.  Collapsing
    repeated rows first bounds one user's pair work by the number of
    distinct films they rated, however many times a row is repeated.
    Few rows repeat, so they are dealt out by user before they are grouped: each
    task then holds the groups of its own share only, and what follows per user
    needs no further shuffle.  Without ``tasks`` Spark chooses their number.
    """
    dealt = ratings.repartition(tasks, "user_id") if tasks else ratings.repartition("user_id")
    return dealt.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("q"))


def scored(sums: DataFrame, *keys: str, part: str = "") -> DataFrame:
    """``keys``, ``score`` and ``strength`` from the pair sums whose names end in ``part``."""
    return sums.select(*keys, cosine_score(*[F.col(f"{c}{part}") for c in ("sxy", "sxx", "syy")]).alias("score"),
                       F.col(f"strength{part}").cast("long").alias("strength"))


def heavy_users(ratings: DataFrame, pairs_per_key: int) -> DataFrame:
    """``user_id, n_salts`` of the users whose rows make more than ``pairs_per_key`` pairs.

    Such users have thousands of rows each, so the list is short beside the
    ratings.  It is written first, and its size tells the planner how to join it.
    """
    n = F.col("n")
    salts = F.least(n, F.ceil(n * (n - 1) / 2 / pairs_per_key)).cast("int")
    return keep_table(ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                      .select("user_id", salts.alias("n_salts")).where("n_salts > 1"), "heavy-users")


def _salted_sides(rows: DataFrame, values: list[str], heavy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of a per-user self-join of ``rows``, with a ``salt`` that splits heavy users.

    ``rows`` has ``user_id``, ``item_id`` and ``values``.  Each of a heavy user's rows on
    side ``a`` takes one of the user's salts from a hash of the film, and
    each row on side ``b`` is repeated once per salt, so every pair of the
    user's rows still meets exactly once, under the salt of its ``a`` row,
    and the pairs are spread over that many join keys.  Other users have one
    salt and are not repeated.
    """
    salted = rows.join(heavy, "user_id", "left").withColumn("n_salts", F.coalesce("n_salts", F.lit(1)))
    a = salted.select("user_id", F.pmod(F.xxhash64("item_id"), F.col("n_salts")).cast("int").alias("salt"),
                      F.col("item_id").alias("item_a"), *[F.col(c).alias(f"{c}_a") for c in values])
    b = (salted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - F.lit(1))))
         .select(F.col("user_id").alias("user_b"), F.col("salt").alias("salt_b"), F.col("item_id").alias("item_b"),
                 *[F.col(c).alias(f"{c}_b") for c in values]))
    return a, b


def popular_films(ratings: DataFrame, rows: int = POPULAR_FILM_ROWS) -> DataFrame:
    """``item_id, n_rows`` of the films with more than ``rows`` ratings, a short list beside the ratings."""
    return keep_table(ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > rows),
                      "popular-films")


def pair_sums(ratings: DataFrame, pairs_per_key: int = PAIRS_PER_KEY) -> DataFrame:
    """``item_a, item_b, sxy, sxx, syy, strength`` for every co-rated pair of films.

    Ratings are first reduced to one row per user and film (:func:`user_item_sums`), in a
    task for about every ``ROWS_PER_TASK`` of them.
    """
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / ROWS_PER_TASK))
    return joined_films(user_item_sums(ratings, tasks), popular_films(ratings), pairs_per_key=pairs_per_key)


def joined_films(sums: DataFrame, popular: DataFrame, parts: tuple[str, ...] = ("",),
                 pairs_per_key: int = PAIRS_PER_KEY) -> DataFrame:
    """The pair sums of all films with a common user, from one row per user and film.

    Each user's films are put in one order, the ``popular`` ones first.  Every film then
    gets, from each of its raters, the list of the films before it, and its task
    makes the pairs and sums them up.  So the pairs themselves are never shuffled, only these
    lists, and no film has a long list from very many raters.  There is a task for about every
    ``pairs_per_key`` pairs, and its rows are in the order of pairs.  With several ``parts``, each
    ending the names of its own ``c``, ``s`` and ``q``, the films meet once for all of them.
    """
    kinds = {"c": "long", "s": "double", "q": "double"}
    rows = keep_table(sums.select("user_id", "item_id", *[F.col(f"{c}{part}").cast(kind).alias(f"{c}{part}")
                                                         for part in parts for c, kind in kinds.items()]), "films-by-user")
    n = F.col("n").cast("double")
    pairs = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * (n - 1) / 2)).first()[0]
    # Small tables are spread over all cores too.
    cores = sums.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil((pairs or 0) / pairs_per_key))
    ordered = (rows.join(popular, "item_id", "left").withColumn("place", -F.coalesce("n_rows", F.lit(0)))
               .repartition(max(cores, math.ceil(tasks / 4)), "user_id").sortWithinPartitions("user_id", "place", "item_id"))
    lists = ordered.select(*rows.columns).mapInArrow(film_pairs.films_before(parts, tasks), film_pairs.list_schema(parts))
    return lists.repartitionById(tasks, "task").mapInArrow(film_pairs.summed_pairs(parts), film_pairs.sum_schema(parts))


def item_similarity(ratings: DataFrame, pairs_per_key: int = PAIRS_PER_KEY) -> DataFrame:
    """``item_a, item_b, score, strength`` for every co-rated pair of films, from their :func:`pair_sums`."""
    return scored(pair_sums(ratings, pairs_per_key), "item_a", "item_b")


def added_pair_sums(ratings: DataFrame, is_new: Column, pairs_per_key: int = PAIRS_PER_KEY) -> DataFrame:
    """What the rows where ``is_new`` is true add to the :func:`pair_sums` of the other rows.

    Has a row only for pairs that gain strength.  Only the users of new rows take part, and of
    each of them only the films of new rows meet the others, so the work follows the new rows
    and not the history.  A new row of film ``x`` meets all rows of films above ``x`` but only
    the old rows of films below: two new rows meet once.
    """
    flagged = ratings.select("user_id", "item_id", "rating", F.coalesce(is_new, F.lit(False)).alias("is_new"))
    touched = flagged.where("is_new").select("user_id").distinct()
    rows = flagged.join(touched, "user_id", "left_semi")
    one, rating, square = F.lit(1), F.col("rating"), F.col("rating") * F.col("rating")
    sums = rows.groupBy("user_id", "item_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("is_new") == flag, value)), F.lit(0)).alias(f"{name}{side}")
        for side, flag in (("new", True), ("old", False)) for name, value in (("c", one), ("s", rating), ("q", square))])
    a, b = _salted_sides(sums, ["cnew", "snew", "qnew", "cold", "sold", "qold"], heavy_users(rows, pairs_per_key))
    up = F.col("item_a") < F.col("item_b")

    def met(name: str) -> Column:
        return F.col(f"{name}old_b") + F.when(up, F.col(f"{name}new_b")).otherwise(F.lit(0))

    on = ((F.col("user_id") == F.col("user_b")) & (F.col("salt") == F.col("salt_b"))
          & (F.col("item_a") != F.col("item_b")))
    pairs = a.where("cnew_a > 0").join(b.hint("merge"), on, "inner").select(
        F.least("item_a", "item_b").alias("low"), F.greatest("item_a", "item_b").alias("high"),
        (F.col("snew_a") * met("s")).alias("xy"), (F.col("qnew_a") * met("c")).alias("q_a"),
        (F.col("cnew_a") * met("q")).alias("q_b"), (F.col("cnew_a") * met("c")).alias("n"), up.alias("up"))
    return (pairs.where("n > 0").groupBy(F.col("low").alias("item_a"), F.col("high").alias("item_b"))
            .agg(F.sum("xy").alias("sxy"), F.sum(F.when(F.col("up"), F.col("q_a")).otherwise(F.col("q_b"))).alias("sxx"),
                 F.sum(F.when(F.col("up"), F.col("q_b")).otherwise(F.col("q_a"))).alias("syy"), F.sum("n").alias("strength")))


def joined_pair_sums(saved: DataFrame, added: DataFrame) -> DataFrame:
    """The :func:`pair_sums` of two disjoint sets of co-rating row pairs together.

    Rows are dealt out by ranges of ``item_a``, which also serves a later sort by pair.
    """
    sums = ["sxy", "sxx", "syy", "strength"]
    both = saved.select("item_a", "item_b", *sums).unionByName(added.select("item_a", "item_b", *sums))
    return both.repartitionByRange("item_a").groupBy("item_a", "item_b").agg(*[F.sum(c).alias(c) for c in sums])


def changed_similarities(saved: DataFrame, added: DataFrame) -> DataFrame:
    """``item_a, item_b, old_score, old_strength, score, strength`` of every pair in ``added``.

    Old values come from the ``saved`` pair sums: null and 0 for a pair that is not there.
    """
    old = saved.select("item_a", "item_b", *[F.col(c).alias(f"_{c}") for c in ("sxy", "sxx", "syy", "strength")])
    total = {c: F.coalesce(f"_{c}", F.lit(0)) + F.col(c) for c in ("sxy", "sxx", "syy", "strength")}
    return added.join(old, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", cosine_score(F.col("_sxy"), F.col("_sxx"), F.col("_syy")).alias("old_score"),
        F.coalesce("_strength", F.lit(0)).cast("long").alias("old_strength"),
        cosine_score(total["sxy"], total["sxx"], total["syy"]).alias("score"),
        total["strength"].cast("long").alias("strength"))


def _rank_order(score: str = "score", strength: str = "strength", neighbour: str = "item_id") -> list[Column]:
    return [F.col(score).desc(), F.col(strength).desc(), F.col(neighbour).asc()]


def anchored_neighbours(ratings: DataFrame, item_id: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``anchor, item_id, score, strength`` of every film co-rated with one anchor film.

    Scores only the pairs that contain the anchor.  Its ratings are summed up per rater, and every
    other row of a rater adds to the sums of its film at once, so no task holds groups of users and films.  Scores equal
    :func:`item_similarity`'s: the sums over row pairs are the same and the
    cosine is symmetric.  ``anchor`` carries the anchor id as data, for
    lookups keyed by it.
    """
    rating = F.col("rating")
    anchor = (ratings.filter(F.col("item_id") == F.lit(item_id)).groupBy("user_id")
              .agg(F.max("item_id").alias("anchor"), F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"),
                   F.sum(rating * rating).alias("q")))
    others = ratings.filter(F.col("item_id") != F.lit(item_id)).select("user_id", "item_id", "rating")
    n_rows = ratings.count()
    # Both sides, or Spark may keep to the fewer tasks of one.
    others, anchor = (dealt_out(side, "user_id", n_rows=n_rows, rows_per_task=rows_per_task) for side in (others, anchor))
    totals = others.join(anchor, "user_id").groupBy("anchor", "item_id").agg(
        F.sum(F.col("s") * rating).alias("sxy"), F.sum("q").alias("sxx"), F.sum(F.col("c") * rating * rating).alias("syy"),
        F.sum("c").alias("strength"))
    return scored(totals, "anchor", "item_id")


def anchored_similarity(ratings: DataFrame, item_id: int) -> DataFrame:
    """``item_id, score, strength`` of every film co-rated with one anchor film."""
    return anchored_neighbours(ratings, item_id).select("item_id", "score", "strength")


def neighbours_from_table(sims: DataFrame, item_id: int) -> DataFrame:
    """``anchor, item_id, score, strength`` of the anchor's pairs in a saved similarity table."""
    a = sims.filter(F.col("item_a") == F.lit(item_id)).select(
        F.col("item_a").alias("anchor"), F.col("item_b").alias("item_id"), "score", "strength")
    b = sims.filter(F.col("item_b") == F.lit(item_id)).select(
        F.col("item_b").alias("anchor"), F.col("item_a").alias("item_id"), "score", "strength")
    return a.unionByName(b)


def _passing(neighbours: DataFrame, min_score: float, min_strength: int) -> DataFrame:
    return neighbours.filter((F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength)))


def similar_items(ratings: DataFrame, films: DataFrame, item_id: int = ANCHOR_ITEM,
                  min_score: float = MIN_SCORE, min_strength: int = MIN_STRENGTH, k: int = TOP_K,
                  sims: DataFrame | None = None) -> DataFrame:
    """``item_id, title, score, strength``: the anchor's top ``k`` neighbours.

    Keeps neighbours strictly above both thresholds and ranks them by score,
    strength (both descending) and id, on the unrounded score.  With
    ``sims`` (a saved :func:`item_similarity` table) the anchor's pairs are
    looked up; otherwise only the anchor's pairs are scored.
    """
    neighbours = (neighbours_from_table(sims, item_id) if sims is not None
                  else anchored_neighbours(ratings, item_id))
    top = _passing(neighbours, min_score, min_strength).orderBy(*_rank_order()).limit(k).drop("anchor")
    return (top.join(_titles_for(top, films), "item_id", "left")
            .select("item_id", "title", "score", "strength")
            .orderBy(*_rank_order()))


def bounded_genres(genres: DataFrame) -> DataFrame:
    """Genre names keyed by id, one row per id in 0..18 (at most 19 rows).

    The bound makes the table safe to broadcast whatever the input holds.
    """
    return (genres.filter(F.col("genre_id").between(0, MAX_GENRE_ID))
            .groupBy("genre_id").agg(F.max("name").alias("name")))


def item_genre_labels(films: DataFrame, film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """``item_id, title, genres``: genre names in descending genre-id order.

    A film with no genre gets an empty list.
    """
    exploded = film_genres.select("item_id", F.explode("genre_ids").alias("genre_id"))
    named = (exploded.join(F.broadcast(bounded_genres(genres)), "genre_id", "inner")
             .groupBy("item_id")
             .agg(F.sort_array(F.collect_list(F.struct("genre_id", "name")), asc=False).alias("g")))
    return (films.select("item_id", "title").join(named, "item_id", "left")
            .select("item_id", "title",
                    F.coalesce(F.transform("g", lambda s: s["name"]), F.array().cast("array<string>"))
                    .alias("genres")))


def similar_items_by_genre(ratings: DataFrame, films: DataFrame, film_genres: DataFrame, genres: DataFrame,
                           item_id: int = ANCHOR_ITEM, min_score: float = MIN_SCORE,
                           min_strength: int = MIN_STRENGTH, k: int = TOP_K_BY_GENRE,
                           sims: DataFrame | None = None) -> DataFrame:
    """``item_id, title, score, strength, genres``: neighbours sharing enough genres.

    A candidate passes :func:`similar_items`' thresholds and shares at least
    ``floor(|A| / 2)`` genre ids with the anchor's set ``A`` (so an anchor
    with at most one genre admits every candidate).  The genre filter runs
    before the ranking and the limit.
    """
    neighbours = (neighbours_from_table(sims, item_id) if sims is not None
                  else anchored_neighbours(ratings, item_id))
    candidates = _passing(neighbours, min_score, min_strength)
    # At most one row (the catalogue has one row per film): broadcast, keyed by the anchor id.
    anchor_genres = (film_genres.filter(F.col("item_id") == F.lit(item_id))
                     .select(F.col("item_id").alias("anchor"), F.col("genre_ids").alias("anchor_ids")))
    cand_genres = film_genres.join(candidates.select("item_id"), "item_id", "left_semi")
    empty = F.array().cast("array<int>")
    a_ids = F.coalesce(F.col("anchor_ids"), empty)
    c_ids = F.coalesce(F.col("genre_ids"), empty)
    kept = (candidates.join(cand_genres, "item_id", "left")
            .join(F.broadcast(anchor_genres), "anchor", "left")
            .filter(F.size(F.array_intersect(c_ids, a_ids)) >= F.floor(F.size(a_ids) / 2))
            .select("item_id", "score", "strength"))
    top = kept.orderBy(*_rank_order()).limit(k)
    titles = _titles_for(top, films)
    labels = item_genre_labels(titles, film_genres.join(top.select("item_id"), "item_id", "left_semi"), genres)
    return (top.join(labels, "item_id", "left")
            .select("item_id", "title", "score", "strength",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
            .orderBy(*_rank_order()))


def top_k_similar_per_item(sims: DataFrame, k: int = TOP_K, min_score: float = MIN_SCORE,
                           min_strength: int = MIN_STRENGTH) -> DataFrame:
    """``item_id, rank, neighbor_id, score, strength`` for every film.

    Each passing pair counts for both of its films.  The per-film ranking
    window holds at most one row per other film in the catalogue, so its
    size is bounded by the catalogue, not by the ratings.
    """
    both = both_ways(sims, min_score, min_strength)
    w = Window.partitionBy("item_id").orderBy(*_rank_order(neighbour="neighbor_id"))
    return (both.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(k))
            .select("item_id", F.col("rank").cast("int"), "neighbor_id", "score", "strength"))


def item_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """``item_id, title, n_ratings, n_users, mean_rating`` per rated film."""
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
    return (stats.join(films.select("item_id", "title"), "item_id", "left")
            .select("item_id", "title", "n_ratings", "n_users", "mean_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_items, mean_rating`` per user.

    ``n_items`` counts distinct films, so it is below ``n_ratings`` for a
    user with repeated rows.  Rows are summed up per user and film first.
    """
    return user_item_sums(ratings).groupBy("user_id").agg(
        F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_items"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"))


def rating_trend(ratings: DataFrame) -> DataFrame:
    """``month, n_ratings, n_users, mean_rating`` per UTC calendar month, oldest first.

    The month comes from ``ts_seconds`` by whole-day arithmetic, so it does
    not depend on the session time zone; rows without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_seconds") / F.lit(86400)).cast("int"))
    dated = ratings.filter(F.col("ts_seconds").isNotNull()).withColumn("month", F.trunc(day, "month"))
    return (dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
        .orderBy("month"))


def genre_rating_stats(ratings: DataFrame, film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre_id, name, n_items, n_ratings, mean_rating`` per genre.

    Ratings are first reduced to one row per film (count and sum), so the
    join with the genre lists sees films, not rating rows, and a film with a
    large share of all ratings costs nothing extra.
    """
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    exploded = film_genres.select("item_id", F.explode("genre_ids").alias("genre_id"))
    joined = per_item.join(exploded, "item_id", "inner")
    by_genre = joined.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
    return (by_genre.join(F.broadcast(bounded_genres(genres)), "genre_id", "inner")
            .select(F.col("genre_id").cast("int"), "name", "n_items", "n_ratings",
                    (F.col("s") / F.col("n_ratings")).alias("mean_rating"))
            .orderBy("genre_id"))


def both_ways(sims: DataFrame, min_score: float, min_strength: int) -> DataFrame:
    """``item_id, neighbor_id, score, strength``: every pair above the thresholds, once from either film."""
    def row(item: str, neighbour: str) -> Column:
        return F.struct(F.col(item).alias("item_id"), F.col(neighbour).alias("neighbor_id"), "score", "strength")

    return _passing(sims, min_score, min_strength).select(F.inline(F.array(row("item_a", "item_b"), row("item_b", "item_a"))))


def similar_items_for_user_history(ratings: DataFrame, films: DataFrame, sims: DataFrame, user_id: int | None = None,
                                   min_rating: float = LIKED_RATING, min_score: float = MIN_SCORE,
                                   min_strength: int = MIN_STRENGTH) -> DataFrame:
    """``item_id, title, score, strength, because_of, n_liked``: films like those one user liked.

    A candidate carries its best pair with a liked film and the number of liked
    films it is similar to; films the user has rated at all are left out.
    Without ``user_id`` the user with most ratings is served, the smallest id on a tie.
    """
    if user_id is None:
        user = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), "user_id").limit(1).select("user_id"))
        own = ratings.join(F.broadcast(user), "user_id", "left_semi")
    else:
        own = ratings.filter(F.col("user_id") == F.lit(user_id))
    liked = own.filter(F.col("rating") >= F.lit(min_rating)).select("item_id").distinct()
    best = F.max(F.struct("score", "strength", (-F.col("item_id")).alias("liked"))).alias("best")
    found = (both_ways(sims, min_score, min_strength).join(liked, "item_id", "left_semi")
             .groupBy("neighbor_id").agg(best, F.count(F.lit(1)).alias("n_liked"))
             .withColumnRenamed("neighbor_id", "item_id").join(own.select("item_id").distinct(), "item_id", "left_anti"))
    return (found.join(films.select("item_id", "title"), "item_id", "left")
            .select("item_id", "title", "best.score", "best.strength", (-F.col("best.liked")).alias("because_of"), "n_liked")
            .orderBy(*_rank_order()))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, ts_seconds`` of each pair's latest row.

    A row without a time is older than any other; of equally late rows the highest rating wins.
    """
    latest = F.max(F.struct("ts_seconds", "rating")).alias("latest")
    return (ratings.groupBy("user_id", "item_id").agg(latest)
            .select("user_id", "item_id", "latest.rating", "latest.ts_seconds"))


def audiences(users: DataFrame) -> DataFrame:
    """``user_id, age_band, occupation``, one row per profile; an age band covers ten years."""
    return (users.groupBy("user_id").agg(F.max(F.struct("age", "occupation")).alias("p"))
            .select("user_id", (F.floor(F.col("p.age") / 10) * 10).cast("int").alias("age_band"), "p.occupation"))


def audience_rating_report(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``age_band, occupation, n_users, n_ratings, mean_rating`` per ten years of age and occupation.

    Users without a profile, or with nulls in it, form groups of their own.  Ratings are
    summed up per user before profiles are joined.
    """
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return (per_user.join(audiences(users), "user_id", "left").groupBy("age_band", "occupation")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
            .select("age_band", "occupation", "n_users", "n_ratings",
                    (F.col("total") / F.col("n_ratings")).alias("mean_rating")))


def top_films_by_audience(ratings: DataFrame, users: DataFrame, films: DataFrame, k: int = TOP_K,
                          rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``age_band, occupation, rank, item_id, title, n_ratings``: each audience's ``k`` most rated films.

    Audiences are those of :func:`audience_rating_report`; the smaller ``item_id`` wins a tie.
    Ranking for at most ``k`` lets every task drop what can't be among the first ``k`` before
    the shuffle, so the largest audience reaches its task as a few rows from each other task.
    """
    audience = ["age_band", "occupation"]
    size = {"n_rows": ratings.count(), "rows_per_task": rows_per_task}
    # Both sides, or Spark may keep to the fewer tasks of one.
    own, profiles = (dealt_out(side, "user_id", **size) for side in (ratings.select("user_id", "item_id"), audiences(users)))
    rated = own.join(profiles, "user_id", "left")
    counts = dealt_out(rated, *audience, "item_id", **size).groupBy(*audience, "item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    order = Window.partitionBy(*audience).orderBy(F.col("n_ratings").desc(), "item_id")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (top.join(films.select("item_id", "title"), "item_id", "left")
            .select(*audience, F.col("rank").cast("int"), "item_id", "title", "n_ratings"))


# Films recommended per user.
REC_PER_USER = 10
# Ratings of the users who are served together in one task.
RATINGS_PER_BLOCK = 2_000_000


def user_recommendations(ratings: DataFrame, films: DataFrame, sims: DataFrame, n: int = REC_PER_USER,
                         min_score: float = MIN_SCORE, min_strength: int = MIN_STRENGTH,
                         ratings_per_block: int = RATINGS_PER_BLOCK) -> DataFrame:
    """``user_id, rank, item_id, title, score, support`` for every user.

    Item-based collaborative filtering: each film a user rated votes for all
    films similar to it above the thresholds, weighted by
    similarity; a candidate's score is the similarity-weighted mean of the
    user's ratings of the films that voted for it, and ``support`` counts
    those votes.  Films the user already rated are excluded and the top
    ``n`` per user are kept.

    Votes are far more than ratings, so they are never shuffled: users are dealt out in blocks
    of about ``ratings_per_block`` ratings, and each block gets the short list of similar films.
    """
    # Both are read more than once below.
    near = keep_table(both_ways(sims, min_score, min_strength).select("item_id", "neighbor_id", "score"), "near-films")
    rated = keep_table(ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("r")), "mean-ratings")
    blocks = max(4 * ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(rated.count() / ratings_per_block))
    users = rated.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"))
    copies = near.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    top = (users.repartition(blocks, "block").groupBy("block").cogroup(copies.repartition(blocks, "block").groupBy("block"))
           .applyInArrow(best_films.best_unrated(n), best_films.BEST_SCHEMA))
    return (top.join(films.select("item_id", "title"), "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "score", "support"))

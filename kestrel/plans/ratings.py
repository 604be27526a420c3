"""Ratings and recommendation queries over a data folder.

Each query takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw
tables (registered as views under their table names); the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import sources as src
from kestrel.operators import approx, ratings as ops
from kestrel.plans import tables
from kestrel.session import keep_table, new_scratch_dir


def read_ratings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid ratings rows (user, item and rating present); the others are written aside with a reason."""
    loaded = src.load_ratings(spark, tables.table_path(data_dir, "ratings"))
    return tables.write_quarantine(loaded, quarantine_dir)


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue, one row per id."""
    return tables.films(spark, data_dir)


def read_film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue film's genre ids."""
    return tables.film_genres(spark, data_dir)


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names with their ids."""
    return tables.genres(spark, data_dir)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rating_histogram(tables.ratings(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_popularity(tables.ratings(spark, data_dir), tables.films(spark, data_dir))


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.co_rating_pairs(tables.ratings(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_similarity(tables.ratings(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 neighbours of film 50 (score > 0.97, strength > 50), scoring only its pairs."""
    return ops.similar_items(tables.ratings(spark, data_dir), tables.films(spark, data_dir))


def item_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_genre_labels(tables.films(spark, data_dir), tables.film_genres(spark, data_dir),
                                 tables.genres(spark, data_dir))


def similar_items_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.similar_items_by_genre(tables.ratings(spark, data_dir), tables.films(spark, data_dir),
                                      tables.film_genres(spark, data_dir), tables.genres(spark, data_dir))


def top_k_similar_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_k_similar_per_item(ops.item_similarity(tables.ratings(spark, data_dir)))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_rating_stats(tables.ratings(spark, data_dir), tables.films(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating rows, distinct films and mean rating."""
    return ops.user_rating_stats(tables.ratings(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: rating rows, distinct raters and mean rating, oldest first."""
    return ops.rating_trend(tables.ratings(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_rating_stats(tables.ratings(spark, data_dir), tables.film_genres(spark, data_dir),
                                  tables.genres(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated films per user, from the all-pairs similarity table."""
    ratings = tables.ratings(spark, data_dir)
    sims = _kept_similarities(spark, ratings)
    return ops.user_recommendations(ratings, tables.films(spark, data_dir), sims)


def write_similarities(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Write the all-pairs similarity table (sorted by pair) and return what was written.

    Without ``out_dir`` the table goes to a fresh folder under the shared
    checkpoint folder.
    """
    target = out_dir or new_scratch_dir(spark, "similarities")
    # Written before it is sorted: a sort reads its input twice.
    sims = keep_table(ops.item_similarity(tables.ratings(spark, data_dir)), "unsorted-similarities")
    src.write_similarities(sims, target, fmt)
    return src.read_similarities(spark, target, fmt)


def _kept_similarities(spark: SparkSession, ratings: DataFrame, table_dir: str | None = None) -> DataFrame:
    """The all-pairs table of exactly these ratings: the one saved in ``table_dir``, else a new one, saved there.

    Without ``table_dir`` it is kept in the shared checkpoint folder.  Its rows come
    sorted by pair in each file, so a lookup of one film's pairs reads few row groups.
    """
    if not table_dir:
        return keep_table(ops.item_similarity(ratings), "similarities")
    store, mark = src.SimilarityStore(spark, table_dir), src.ratings_marks(ratings, every=F.lit(True))["every"]
    return store.get(mark, lambda: keep_table(ops.pair_sums(ratings), "pair-sums"))


#: Ratings from this moment on are the newest ones, which the refresh adds to the saved table.
REFRESH_SINCE = dt.datetime(2026, 12, 1, tzinfo=dt.UTC)


def similarity_refresh_job(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           since: dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Add the ratings from ``since`` on to the saved pair table and report the pairs they changed.

    The table of the older ratings is read from ``table_dir`` (made there if it is missing), the
    new rows' pairs are added to its sums, and the table of all ratings is left beside it for the
    other similarity jobs, which find it by the ratings they read.  A repeated run reuses both.
    ``since`` must name its time zone.
    """
    ratings = tables.ratings(spark, data_dir)
    is_new = F.coalesce(F.col("ts_seconds") >= F.lit(int(since.timestamp())), F.lit(False))
    store = src.SimilarityStore(spark, table_dir or new_scratch_dir(spark, "similarities"))
    marks = src.ratings_marks(ratings, old=~is_new, every=F.lit(True))
    saved = store.get(marks["old"], lambda: keep_table(ops.pair_sums(ratings.where(~is_new)), "pair-sums"))
    added = keep_table(ops.added_pair_sums(ratings, is_new), "added-pairs")
    store.get(marks["every"], lambda: ops.joined_pair_sums(saved, added))
    return ops.changed_similarities(saved, added)


def similar_items_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """End-to-end run: read ratings and films, keep the all-pairs table, report film 50.

    A later run with the same ``table_dir`` reads the table instead of scoring pairs again.
    """
    ratings = tables.ratings(spark, data_dir)
    sims = _kept_similarities(spark, ratings, table_dir)
    return ops.similar_items(ratings, tables.films(spark, data_dir), sims=sims)


def similar_items_by_genre_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """End-to-end genre-aware run for film 50 (top 5), from the kept all-pairs table in ``table_dir``."""
    ratings = tables.ratings(spark, data_dir)
    sims = _kept_similarities(spark, ratings, table_dir)
    return ops.similar_items_by_genre(ratings, tables.films(spark, data_dir), tables.film_genres(spark, data_dir),
                                      tables.genres(spark, data_dir), sims=sims)


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(spark, data_dir)


def item_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_popularity(spark, data_dir)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters(tables.ratings(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor's neighbours without scoring every pair; scoring only its own pairs is exact and costs least."""
    return similar_items(spark, data_dir)


def similar_items_for_user_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Films like those that the most active user rated highly."""
    ratings = tables.ratings(spark, data_dir)
    return ops.similar_items_for_user_history(ratings, tables.films(spark, data_dir),
                                              _kept_similarities(spark, ratings, table_dir))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each film."""
    return ops.current_ratings(tables.ratings(spark, data_dir))


def audience_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, ratings and mean rating per age band and occupation."""
    return ops.audience_rating_report(tables.ratings(spark, data_dir), tables.users(spark, data_dir))


def top_films_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated films of every age band and occupation."""
    return ops.top_films_by_audience(tables.ratings(spark, data_dir), tables.users(spark, data_dir),
                                     tables.films(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

RATINGS_CTE = """r AS (
  SELECT user_id, item_id, rating, ts_seconds FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)"""

FILMS_CTE = """f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id
      ORDER BY title DESC, url DESC NULLS LAST, release_date DESC NULLS LAST,
               video_release_date DESC NULLS LAST) AS rn
    FROM films WHERE title IS NOT NULL) WHERE rn = 1)"""

# The 19 genre flags as a list of ids whose flag is exactly 1.
GENRE_IDS_EXPR = "list_filter([" + ", ".join(
    f"CASE WHEN flag_{g:02d} = 1 THEN {g} END" for g in range(19)) + "], lambda x: x IS NOT NULL)"

FILM_GENRES_CTE = f"fg AS (SELECT item_id, {GENRE_IDS_EXPR} AS genre_ids FROM f)"

CURRENT_RATINGS_SQL = f"""WITH {RATINGS_CTE}
SELECT user_id, item_id, rating, ts_seconds FROM r
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts_seconds DESC NULLS LAST, rating DESC) = 1"""

AUDIENCE_RATING_REPORT_SQL = f"""WITH {RATINGS_CTE}, u AS (SELECT DISTINCT user_id, age, occupation FROM users)
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, occupation, count(DISTINCT r.user_id) AS n_users,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM r LEFT JOIN u ON u.user_id = r.user_id GROUP BY 1, 2"""

TOP_FILMS_BY_AUDIENCE_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}, u AS (SELECT DISTINCT user_id, age, occupation FROM users),
c AS (SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, occupation, r.item_id, count(*) AS n_ratings
      FROM r LEFT JOIN u ON u.user_id = r.user_id GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY age_band, occupation ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank
      FROM c)
SELECT age_band, occupation, rank, item_id, f.title, n_ratings FROM k LEFT JOIN f USING (item_id) WHERE rank <= 10"""

GENRE_NAMES_CTE = """gn AS (
  SELECT genre_id, max(name) AS name FROM genres
  WHERE length(name) > 0 AND genre_id IS NOT NULL AND genre_id BETWEEN 0 AND 18 GROUP BY genre_id)"""

LABELS_CTE = """lab AS (
  SELECT f.item_id, f.title, coalesce(l.genres, []::VARCHAR[]) AS genres FROM f LEFT JOIN (
    SELECT e.item_id, list(gn.name ORDER BY gn.genre_id DESC) AS genres
    FROM (SELECT item_id, unnest(genre_ids) AS genre_id FROM fg) e JOIN gn USING (genre_id)
    GROUP BY e.item_id) l USING (item_id))"""

SIMILARITY_CTE = """sims AS (
  SELECT item_a, item_b,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
         strength
  FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.rating * b.rating) AS sxy,
               sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy, count(*) AS strength
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
        GROUP BY 1, 2))"""

# Pairs with film 50 only, passing both thresholds, as (neighbour, score, strength).
ANCHOR_NEIGHBOURS_CTE = """nb AS (
  SELECT item_id, CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
         strength
  FROM (SELECT b.item_id, sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
               sum(b.rating * b.rating) AS syy, count(*) AS strength
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id = 50 AND b.item_id <> 50
        GROUP BY 1)
  WHERE score > 0.97 AND strength > 50)"""

READ_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM r"

READ_FILMS_SQL = f"WITH {FILMS_CTE} SELECT item_id, title, release_date, video_release_date, url FROM f"

READ_FILM_GENRES_SQL = f"WITH {FILMS_CTE}, {FILM_GENRES_CTE} SELECT item_id, genre_ids FROM fg"

READ_GENRES_SQL = "SELECT name, genre_id FROM genres WHERE length(name) > 0 AND genre_id IS NOT NULL"

RATING_HISTOGRAM_SQL = f"WITH {RATINGS_CTE} SELECT rating, count(*) AS n FROM r GROUP BY rating ORDER BY rating"

ITEM_POPULARITY_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}
SELECT c.item_id, f.title, c.n FROM (SELECT item_id, count(*) AS n FROM r GROUP BY item_id) c
LEFT JOIN f USING (item_id) ORDER BY c.n, c.item_id"""

CO_RATING_PAIRS_SQL = f"""WITH {RATINGS_CTE}
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id"""

ITEM_SIMILARITY_SQL = f"WITH {RATINGS_CTE}, {SIMILARITY_CTE} SELECT * FROM sims"

SIMILAR_ITEMS_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}, {ANCHOR_NEIGHBOURS_CTE}
SELECT nb.item_id, f.title, nb.score, nb.strength FROM nb LEFT JOIN f USING (item_id)
ORDER BY nb.score DESC, nb.strength DESC, nb.item_id LIMIT 10"""

ITEM_GENRE_LABELS_SQL = f"""WITH {FILMS_CTE}, {FILM_GENRES_CTE}, {GENRE_NAMES_CTE}, {LABELS_CTE}
SELECT item_id, title, genres FROM lab"""

SIMILAR_ITEMS_BY_GENRE_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}, {FILM_GENRES_CTE}, {GENRE_NAMES_CTE},
{LABELS_CTE}, {ANCHOR_NEIGHBOURS_CTE},
anchor AS (SELECT coalesce((SELECT genre_ids FROM fg WHERE item_id = 50), []::INTEGER[]) AS ids),
kept AS (
  SELECT nb.* FROM nb LEFT JOIN fg USING (item_id), anchor
  WHERE len(list_intersect(coalesce(fg.genre_ids, []::INTEGER[]), anchor.ids)) >= len(anchor.ids) // 2
  ORDER BY nb.score DESC, nb.strength DESC, nb.item_id LIMIT 5)
SELECT kept.item_id, lab.title, kept.score, kept.strength, coalesce(lab.genres, []::VARCHAR[]) AS genres
FROM kept LEFT JOIN lab USING (item_id)
ORDER BY kept.score DESC, kept.strength DESC, kept.item_id"""

TOP_K_SIMILAR_PER_ITEM_SQL = f"""WITH {RATINGS_CTE}, {SIMILARITY_CTE},
both_ways AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, score, strength FROM sims WHERE score > 0.97 AND strength > 50
  UNION ALL
  SELECT item_b, item_a, score, strength FROM sims WHERE score > 0.97 AND strength > 50)
SELECT * FROM (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
           ORDER BY score DESC, strength DESC, neighbor_id) AS INTEGER) AS rank, neighbor_id, score, strength
  FROM both_ways) WHERE rank <= 10"""

ITEM_RATING_STATS_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}
SELECT s.item_id, f.title, s.n_ratings, s.n_users, s.mean_rating FROM (
  SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
  FROM r GROUP BY item_id) s LEFT JOIN f USING (item_id)"""

GENRE_RATING_STATS_SQL = f"""WITH {RATINGS_CTE}, {FILMS_CTE}, {FILM_GENRES_CTE}, {GENRE_NAMES_CTE}
SELECT CAST(e.genre_id AS INTEGER) AS genre_id, gn.name, count(DISTINCT r.item_id) AS n_items,
       count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM r JOIN (SELECT item_id, unnest(genre_ids) AS genre_id FROM fg) e USING (item_id)
JOIN gn ON gn.genre_id = e.genre_id
GROUP BY e.genre_id, gn.name ORDER BY genre_id"""

USER_RATING_STATS_SQL = f"""WITH {RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM r GROUP BY user_id"""

RATING_TREND_SQL = f"""WITH {RATINGS_CTE}
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts_seconds / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM r WHERE ts_seconds IS NOT NULL GROUP BY 1 ORDER BY 1"""

SIMILARITY_REFRESH_JOB_SQL = f"""WITH {RATINGS_CTE}, {SIMILARITY_CTE},
old AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS old_strength,
               CASE WHEN sum(a.rating * a.rating) * sum(b.rating * b.rating) = 0 THEN 0.0
                    ELSE sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) END AS old_score
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
        WHERE coalesce(greatest(a.ts_seconds, b.ts_seconds), 0) < epoch(TIMESTAMP '2026-12-01') GROUP BY 1, 2)
SELECT item_a, item_b, old_score, coalesce(old_strength, 0) AS old_strength, score, strength
FROM sims LEFT JOIN old USING (item_a, item_b) WHERE strength <> coalesce(old_strength, 0)"""

WRITE_SIMILARITIES_SQL = ITEM_SIMILARITY_SQL + " ORDER BY item_a, item_b"

SIMILAR_ITEMS_JOB_SQL = SIMILAR_ITEMS_SQL
SIMILAR_ITEMS_BY_GENRE_JOB_SQL = SIMILAR_ITEMS_BY_GENRE_SQL
RATING_HISTOGRAM_JOB_SQL = RATING_HISTOGRAM_SQL
ITEM_POPULARITY_JOB_SQL = ITEM_POPULARITY_SQL

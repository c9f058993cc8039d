"""Scoring jobs: recommendations for stored histories and rating histories,
the steps of the scoring plan, and the stored user state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.config import LIMIT, MIN_COMMON, MIN_RATERS, TOP_K
from reelsim.operators import recommend as R
from reelsim.operators import stats
from reelsim.plans.lineage import written
from reelsim.plans.store_location import store_for
from reelsim.plans import training
from reelsim.plans.training import train_neighbors
from reelsim.sources import tables
from reelsim.sources.model_tables import load_model_at

USER_STATE_TABLE = "user_state"


def empty_ids():
    """An empty id list (typed, never null)."""
    return F.array().cast("array<bigint>")


def _model(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    model: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The stored model version at ``model``, or one trained now.  A trained one
    is written first, so that joins with a hot movie can be split."""
    if model is not None:
        return load_model_at(store_for(spark, tables_dir), model, top_k)
    ratings = tables.movie_ratings(spark, tables_dir)
    neighbors = train_neighbors(ratings, min_raters, min_common, top_k)
    item_stats = stats.item_average_rating(ratings, tables.movies(spark, tables_dir))
    return written(neighbors), written(item_stats)


def _stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.explode_history(tables.user_lists(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    neighbors, item_stats = _model(spark, tables_dir)
    history = _stored_history(spark, tables_dir)
    candidates = R.distinct_candidates(R.candidate_lookup(history, neighbors))
    return R.enrich_candidates(candidates, item_stats), history


def explode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered user and distinct movie of the stored history."""
    return _stored_history(spark, tables_dir)


def candidate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every stored history movie, once per source movie."""
    neighbors = written(train_neighbors(tables.movie_ratings(spark, tables_dir)))
    return R.candidate_lookup(_stored_history(spark, tables_dir), neighbors)


def distinct_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's candidate set."""
    return R.distinct_candidates(candidate_lookup(spark, tables_dir))


def enrich_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates with average rating and title; those without an average row
    are dropped."""
    return _enriched(spark, tables_dir)[0]


def exclude_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched candidates minus the movies each user already watched."""
    enriched, history = _enriched(spark, tables_dir)
    return R.exclude_seen(enriched, history)


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched candidates, seen ones included, ranked by average rating."""
    return R.rank_candidates(_enriched(spark, tables_dir)[0])


def top_n_recommendations(spark: SparkSession, tables_dir: str, limit: int = LIMIT) -> DataFrame:
    """Each user's first ``limit`` unseen candidates as ``(movie_id, title)``."""
    enriched, history = _enriched(spark, tables_dir)
    return R.top_n_recommendations(enriched, history, limit)


def recommendation_ids(spark: SparkSession, tables_dir: str, limit: int = LIMIT) -> DataFrame:
    """The recommendation lists as stored: ids only, in order."""
    return R.recommendation_ids(top_n_recommendations(spark, tables_dir, limit))


def batch_recommend_registered(
    spark: SparkSession, tables_dir: str, limit: int = LIMIT, model: str | None = None
) -> DataFrame:
    """Long-form recommendations for every registered user's stored history,
    from the stored model version at ``model`` or else a model trained now."""
    neighbors, item_stats = _model(spark, tables_dir, model=model)
    return R.recommend(_stored_history(spark, tables_dir), neighbors, item_stats, limit)


def recommend_from_rating_history(
    spark: SparkSession, tables_dir: str, limit: int = LIMIT, model: str | None = None
) -> DataFrame:
    """Long-form recommendations taking every movie a user rated as history,
    from the stored model version at ``model`` or else a model trained now."""
    neighbors, item_stats = _model(spark, tables_dir, model=model)
    history = stats.rated_pairs(tables.movie_ratings(spark, tables_dir))
    return R.recommend(history, neighbors, item_stats, limit)


def explain_recommendations(
    spark: SparkSession, tables_dir: str, limit: int = LIMIT, model: str | None = None
) -> DataFrame:
    """Every recommendation to a registered user with the most similar movie
    that the user has watched, and how many watched movies led to it."""
    neighbors, item_stats = _model(spark, tables_dir, model=model)
    return R.explain(_stored_history(spark, tables_dir), neighbors, item_stats, tables.movies(spark, tables_dir), limit)


def history_state(ratings: DataFrame) -> DataFrame:
    """User state from a rating history: every rated movie as watched."""
    return (
        stats.rated_pairs(ratings)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_list"))
        .select("user_id", "movie_list", empty_ids().alias("recommend_list"))
    )


def seed_state(user_lists: DataFrame) -> DataFrame:
    """User state reset: each registered user with two empty lists."""
    return user_lists.select("user_id").distinct().select(
        "user_id", empty_ids().alias("movie_list"), empty_ids().alias("recommend_list")
    )


def history_from_ratings(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Build the user state from the rating history and store it."""
    state = history_state(tables.movie_ratings(spark, tables_dir))
    path = store_for(spark, tables_dir, store_root).write(USER_STATE_TABLE, state)
    return spark.read.schema(schemas.USER_LISTS).parquet(path)


def seed_user_state(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Reset the stored user state: every registered user, empty lists."""
    state = seed_state(tables.user_lists(spark, tables_dir))
    path = store_for(spark, tables_dir, store_root).write(USER_STATE_TABLE, state)
    return spark.read.schema(schemas.USER_LISTS).parquet(path)


# ---------------------------------------------------------------- DuckDB statements of the results

MODEL_CTES = f"""{training.NEIGHBORS_CTES},
avgs AS (SELECT movie_id, avg(rating) AS rating_avg FROM movie_ratings GROUP BY movie_id),
stats AS (SELECT a.movie_id, a.rating_avg, m.title FROM avgs a JOIN movies m USING (movie_id))"""
STORED_HISTORY_CTE = """hist AS (
    SELECT DISTINCT user_id, movie_id FROM (
        SELECT user_id, unnest(movie_list) AS movie_id FROM user_lists))"""
RATED_HISTORY_CTE = "hist AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings)"
SCORING_CTES = """lookup AS (
    SELECT h.user_id, h.movie_id AS source_id, t.neighbor_id AS movie_id
    FROM hist h JOIN topk t ON t.movie_id = h.movie_id),
cands AS (SELECT DISTINCT user_id, movie_id FROM lookup),
enriched AS (
    SELECT c.user_id, c.movie_id, s.rating_avg, s.title FROM cands c JOIN stats s USING (movie_id)),
unseen AS (
    SELECT * FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = e.user_id AND h.movie_id = e.movie_id)),
best AS (
    SELECT user_id, movie_id, rating_avg, title,
           row_number() OVER (PARTITION BY user_id ORDER BY rating_avg DESC NULLS LAST, movie_id) AS rank
    FROM unseen QUALIFY rank <= 3),
lists AS (
    SELECT u.user_id,
           coalesce(b.recs, []::STRUCT(movie_id BIGINT, title VARCHAR)[]) AS recs
    FROM (SELECT DISTINCT user_id FROM enriched) u
    LEFT JOIN (SELECT user_id, list({'movie_id': movie_id, 'title': title} ORDER BY rank) AS recs
               FROM best GROUP BY user_id) b USING (user_id))"""
_STORED = f"WITH {MODEL_CTES}, {STORED_HISTORY_CTE}, {SCORING_CTES}"

EXPLODE_HISTORY_SQL = f"WITH {STORED_HISTORY_CTE} SELECT user_id, movie_id FROM hist"
CANDIDATE_LOOKUP_SQL = f"{_STORED} SELECT user_id, source_id, movie_id FROM lookup"
DISTINCT_CANDIDATES_SQL = f"{_STORED} SELECT user_id, movie_id FROM cands"
ENRICH_CANDIDATES_SQL = f"{_STORED} SELECT user_id, movie_id, rating_avg, title FROM enriched"
EXCLUDE_SEEN_SQL = f"{_STORED} SELECT user_id, movie_id, rating_avg, title FROM unseen"
RANK_CANDIDATES_SQL = f"""{_STORED}
SELECT user_id, movie_id, rating_avg, title,
       row_number() OVER (PARTITION BY user_id ORDER BY rating_avg DESC NULLS LAST, movie_id) AS rank
FROM enriched"""
TOP_N_RECOMMENDATIONS_SQL = f"{_STORED} SELECT user_id, recs FROM lists"
RECOMMENDATION_IDS_SQL = f"""{_STORED}
SELECT user_id, list_transform(recs, lambda r: r.movie_id) AS recommended FROM lists"""
BATCH_RECOMMEND_REGISTERED_SQL = f"""{_STORED}
SELECT user_id, rank, movie_id, rating_avg, title FROM best"""
RECOMMEND_FROM_RATING_HISTORY_SQL = f"""WITH {MODEL_CTES}, {RATED_HISTORY_CTE}, {SCORING_CTES}
SELECT user_id, rank, movie_id, rating_avg, title FROM best"""
HISTORY_FROM_RATINGS_SQL = """SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_list,
       []::BIGINT[] AS recommend_list
FROM movie_ratings GROUP BY user_id"""
SEED_USER_STATE_SQL = """SELECT DISTINCT user_id, []::BIGINT[] AS movie_list, []::BIGINT[] AS recommend_list
FROM user_lists"""
EXPLAIN_RECOMMENDATIONS_SQL = f"""{_STORED}
SELECT b.user_id, b.rank, b.movie_id, b.title, w.because_id, m.title AS because_title, w.jaccard, w.n_reasons
FROM best b JOIN (
    SELECT h.user_id, t.neighbor_id AS movie_id, max(t.jaccard) AS jaccard, count(*) AS n_reasons,
           first(h.movie_id ORDER BY t.jaccard DESC, h.movie_id) AS because_id
    FROM hist h JOIN topk t USING (movie_id) GROUP BY ALL) w USING (user_id, movie_id)
LEFT JOIN movies m ON m.movie_id = w.because_id"""

"""Reports over the rating history and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsim.operators import stats
from reelsim.plans.store_location import store_for
from reelsim.sources import tables

RATING_QUARANTINE_TABLE = "rating_row_quarantine"


def project_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User, movie and rating of every rating row."""
    return stats.project_interactions(tables.movie_ratings(spark, tables_dir))


def join_ratings_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows of catalogued movies with their titles."""
    return stats.join_ratings_catalog(
        tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir)
    )


def item_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and title of every rated, catalogued movie."""
    return stats.item_average_rating(
        tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir)
    )


def most_rated_movies(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` movies with most distinct raters, with title and average."""
    ratings = tables.movie_ratings(spark, tables_dir)
    raters = stats.item_raters(stats.rated_pairs(ratings))
    return stats.most_rated_movies(raters, ratings, tables.movies(spark, tables_dir), k)


def uncatalogued_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies that the catalog lacks."""
    return stats.uncatalogued_rated_movies(
        tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir)
    )


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles held by several movie ids."""
    return stats.duplicate_titles(tables.movies(spark, tables_dir))


def ratings_latest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest rating of each movie."""
    return stats.ratings_latest_per_pair(tables.movie_ratings(spark, tables_dir))


def invalid_rating_rows(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Flag rating rows the scale does not allow, store them in the quarantine
    table, and return the stored rows."""
    flagged = stats.invalid_rating_rows(tables.movie_ratings(spark, tables_dir))
    path = store_for(spark, tables_dir, store_root).write(RATING_QUARANTINE_TABLE, flagged)
    return spark.read.schema(flagged.schema).parquet(path)


# ---------------------------------------------------------------- DuckDB statements of the results

PROJECT_INTERACTIONS_SQL = "SELECT user_id, movie_id, rating FROM movie_ratings"
JOIN_RATINGS_CATALOG_SQL = """SELECT r.movie_id, r.rating, m.title
FROM movie_ratings r JOIN movies m USING (movie_id)"""
ITEM_AVERAGE_RATING_SQL = """SELECT r.movie_id, avg(r.rating) AS rating_avg, any_value(m.title) AS title
FROM movie_ratings r JOIN movies m USING (movie_id) GROUP BY r.movie_id"""
MOST_RATED_MOVIES_SQL = f"""WITH n AS (
    SELECT movie_id, count(DISTINCT user_id) AS n_raters FROM movie_ratings GROUP BY movie_id),
top AS (
    SELECT movie_id, n_raters, row_number() OVER (ORDER BY n_raters DESC, movie_id) AS rank
    FROM n QUALIFY rank <= 100),
avgs AS ({ITEM_AVERAGE_RATING_SQL})
SELECT top.rank, top.movie_id, top.n_raters, avgs.title, avgs.rating_avg
FROM top LEFT JOIN avgs USING (movie_id)"""
UNCATALOGUED_RATED_MOVIES_SQL = """SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""
DUPLICATE_TITLES_SQL = """WITH t AS (
    SELECT trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS title, movie_id
    FROM movies WHERE title IS NOT NULL)
SELECT title, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM t GROUP BY title HAVING count(DISTINCT movie_id) >= 2"""
RATINGS_LATEST_PER_PAIR_SQL = """SELECT user_id, movie_id, rating, ts FROM movie_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1"""
INVALID_RATING_ROWS_SQL = """SELECT * FROM (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN rating IS NULL THEN 'null_rating'
                WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                    THEN 'rating_out_of_scale'
                WHEN ts IS NULL OR ts <= 0 THEN 'bad_ts' END AS reason
    FROM movie_ratings) WHERE reason IS NOT NULL"""

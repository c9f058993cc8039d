"""Per-movie and per-user statistics over the rating history.

Every count of raters is a count of *distinct* users: repeated rows and
re-ratings by one user count once.  Averages, on the other hand, use every
rating row as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def project_interactions(ratings: DataFrame) -> DataFrame:
    """User, movie and rating of every row; the timestamp is dropped."""
    return ratings.select("user_id", "movie_id", "rating")


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` pairs: who rated what, whatever the
    rating.  The shuffle hashes both columns, so a user or a movie with a
    third of all rows still spreads over every task."""
    return ratings.select("user_id", "movie_id").distinct()


def item_raters(pairs: DataFrame) -> DataFrame:
    """``n_raters`` of every rated movie from distinct rated pairs.

    A partial count runs before the shuffle, so a hot movie adds one row per
    map task, not one per rating."""
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_raters"))


def popular_items(raters: DataFrame, min_raters: int) -> DataFrame:
    """Movies with at least ``min_raters`` distinct raters (inclusive)."""
    return raters.where(F.col("n_raters") >= F.lit(min_raters))


def attach_rater_counts(pairs: DataFrame, raters: DataFrame) -> DataFrame:
    """Every distinct rated pair with the movie's ``n_raters``.

    ``raters`` has one row per movie; adaptive execution broadcasts it when its
    runtime size is under the broadcast threshold and shuffles otherwise."""
    return pairs.join(raters, "movie_id").select("user_id", "movie_id", "n_raters")


def user_baskets(pairs_with_counts: DataFrame) -> DataFrame:
    """One row per user: the array of ``(movie_id, n_raters)`` sorted by movie
    id, and its size.  This is an export format; training never builds it."""
    basket = F.array_sort(F.collect_list(F.struct("movie_id", "n_raters")))
    return (
        pairs_with_counts.groupBy("user_id")
        .agg(basket.alias("basket"))
        .select("user_id", "basket", F.size("basket").cast("bigint").alias("size"))
    )


def join_ratings_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of rating rows with the catalog: ``(movie_id, rating, title)``
    for every rating row of a catalogued movie, repeats kept."""
    return ratings.select("movie_id", "rating").join(
        movies.select("movie_id", "title"), "movie_id", "inner"
    )


def item_average_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean of all non-null rating rows of every movie that is both rated and
    catalogued, with its title.

    The mean is computed per movie before the catalog join, so the join sees
    one row per movie instead of one per rating."""
    averages = ratings.groupBy("movie_id").agg(F.avg("rating").alias("rating_avg"))
    return averages.join(movies.select("movie_id", "title"), "movie_id", "inner").select(
        "movie_id", "rating_avg", "title"
    )


def ratings_latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's latest row for each movie: greatest ``ts`` (null lowest),
    then greatest rating (null lowest).  A partial ``max`` runs map-side."""
    latest = F.max(
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            F.col("ts"),
            F.col("rating").isNotNull().alias("has_rating"),
            F.col("rating"),
        )
    ).alias("latest")
    return ratings.groupBy("user_id", "movie_id").agg(latest).select(
        "user_id", "movie_id", "latest.rating", "latest.ts"
    )


def invalid_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rows whose values the rating scale does not allow, with the first
    failing check as ``reason``; valid rows are dropped."""
    scale = F.array(*[F.lit(v) for v in VALID_RATINGS])
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.array_contains(scale, F.col("rating")), F.lit("rating_out_of_scale"))
        .when(F.col("ts").isNull() | (F.col("ts") <= 0), F.lit("bad_ts"))
    )
    return ratings.select("user_id", "movie_id", "rating", "ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def uncatalogued_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies missing from the catalog, with their row and rater counts."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_raters")
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles, trimmed of surrounding white space, that several movie ids share."""
    trimmed = F.btrim(F.col("title"), F.lit(" \t\n\r\f\u000b"))
    return (
        movies.where(F.col("title").isNotNull())
        .select(trimmed.alias("title"), "movie_id")
        .groupBy("title")
        .agg(
            F.count_distinct("movie_id").alias("n_movies"),
            F.array_sort(F.collect_set("movie_id")).alias("movie_ids"),
        )
        .where(F.col("n_movies") >= 2)
    )


def most_rated_movies(
    raters: DataFrame, ratings: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """The ``k`` movies with most distinct raters (ties by lower id), ranked
    1..k, with catalog title and average rating.

    The cut is a global top-k (each task keeps its best ``k`` before one merge),
    and averages are computed only for the ``k`` winners."""
    top = raters.orderBy(F.desc("n_raters"), F.asc("movie_id")).limit(k)
    winners = ratings.join(top.select("movie_id"), "movie_id", "left_semi")
    averages = item_average_rating(winners, movies).select("movie_id", "rating_avg", "title")
    order = Window.orderBy(F.desc("n_raters"), F.asc("movie_id"))
    return top.join(averages, "movie_id", "left").select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "movie_id",
        "n_raters",
        "title",
        "rating_avg",
    )

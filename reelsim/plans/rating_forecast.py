"""Predicting how many stars a user will give a movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.plans.evaluation import CUTOFF
from reelsim.plans.lineage import written
from reelsim.sources import tables

# An offset counts as if so many more ratings without any offset stood beside its own.
DAMPING = 5


def _offsets(rows: DataFrame, key: str, damping: float) -> DataFrame:
    """``offset``, the damped mean of ``rest`` for every ``key``."""
    mean = F.sum("rest") / (F.count("rest") + F.lit(float(damping)))
    return written(rows.where(F.col(key).isNotNull()).groupBy(key).agg(mean.alias("offset")))


def rating_offsets(ratings: DataFrame, damping: float = DAMPING) -> tuple[float, DataFrame, DataFrame]:
    """The mean rating, how far each movie lies from it, and how far each user
    lies from the movies that they rated."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rest = ratings.withColumn("rest", F.col("rating") - mean)
    movies = _offsets(rest, "movie_id", damping)
    users = rest.join(movies, "movie_id", "left").withColumn(
        "rest", F.col("rest") - F.coalesce("offset", F.lit(0.0)))
    return mean, movies, _offsets(users, "user_id", damping)


def predict(pairs: DataFrame, ratings: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``pairs`` with ``predicted``, the stars expected from ``ratings``.  A user or
    movie without ratings has no offset, so every pair gets a prediction."""
    mean, movies, users = rating_offsets(ratings, damping)
    return (
        pairs.join(movies.withColumnRenamed("offset", "of_movie"), "movie_id", "left")
        .join(users.withColumnRenamed("offset", "of_user"), "user_id", "left")
        .select("user_id", "movie_id", (
            F.lit(mean) + F.coalesce("of_movie", F.lit(0.0)) + F.coalesce("of_user", F.lit(0.0))
        ).alias("predicted"))
    )


def predict_later_ratings(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Learn from the ratings before ``cutoff`` and predict those from then on, one
    row for each user and movie.  Rows without a rating or a time are left out."""
    rated = tables.movie_ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    later = written(rated.where(F.col("ts") >= cutoff).select("user_id", "movie_id").distinct())
    return predict(later, rated.where(F.col("ts") < cutoff))

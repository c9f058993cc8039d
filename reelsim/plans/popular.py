"""Recommendation lists that are filled up with the most-rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.config import LIMIT
from reelsim.operators import recommend as R
from reelsim.operators import stats
from reelsim.plans.lineage import written
from reelsim.plans.scoring import MODEL_CTES, SCORING_CTES, STORED_HISTORY_CTE, batch_recommend_registered
from reelsim.sources import tables


def popular_unseen(
    users: DataFrame, taken: DataFrame, raters: DataFrame, movies: DataFrame, limit: int
) -> DataFrame:
    """Each user's most-rated catalogued movies outside ``taken``.

    ``users`` holds ``(user_id, n_listed)``, the movies that the user's list of
    ``limit`` has already; ``taken`` holds distinct ``(user_id, movie_id)``.
    Returns ``(user_id, rank, movie_id, title)`` with ranks after ``n_listed``.

    A user who has taken ``t`` movies finds enough others among the first
    ``t + limit``, so only the places of taken movies are gathered per user,
    and the ranking ends where the longest history needs no more of it."""
    most = taken.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    by_raters = [F.desc("n_raters"), F.asc("movie_id")]
    first = raters.join(movies.select("movie_id", "title"), "movie_id").orderBy(*by_raters).limit(most + limit)
    popular = written(
        first.select(F.row_number().over(Window.orderBy(*by_raters)).alias("place"), "movie_id", "title")
    )
    places = taken.join(popular, "movie_id").groupBy("user_id").agg(F.collect_list("place").alias("places"))
    short = users.where(F.col("n_listed") < limit).join(places, "user_id", "left").withColumn(
        "places", F.coalesce("places", F.array().cast("array<int>"))
    )
    free = F.array_except(F.sequence(F.lit(1), F.size("places") + limit), F.col("places"))
    missing = (F.lit(limit) - F.col("n_listed")).cast("int")
    return (
        short.select("user_id", "n_listed", F.posexplode(F.slice(free, F.lit(1), missing)).alias("pos", "place"))
        .join(popular, "place")
        .select("user_id", (F.col("n_listed") + F.col("pos") + 1).cast("bigint").alias("rank"), "movie_id", "title")
    )


def full_recommendation_lists(spark: SparkSession, tables_dir: str, limit: int = LIMIT) -> DataFrame:
    """``limit`` movies for every registered user: the recommended ones first
    (source ``similar``), then the most-rated ones that the user hasn't watched
    (source ``popular``).  A list is shorter only when no such movie is left."""
    similar = written(batch_recommend_registered(spark, tables_dir, limit))
    users = tables.user_lists(spark, tables_dir)
    listed = users.select("user_id").join(
        similar.groupBy("user_id").agg(F.count("*").alias("n_listed")), "user_id", "left"
    ).fillna(0, "n_listed")
    taken = written(R.explode_history(users).unionByName(similar.select("user_id", "movie_id")))
    raters = stats.item_raters(stats.rated_pairs(tables.movie_ratings(spark, tables_dir)))
    popular = popular_unseen(listed, taken, raters, tables.movies(spark, tables_dir), limit)
    columns = ["user_id", "rank", "movie_id", "title", "source"]
    return similar.withColumn("source", F.lit("similar")).select(columns).unionByName(
        popular.withColumn("source", F.lit("popular")).select(columns)
    )


FULL_RECOMMENDATION_LISTS_SQL = f"""WITH {MODEL_CTES}, {STORED_HISTORY_CTE}, {SCORING_CTES},
choices AS (
    SELECT user_id, movie_id, title, 0 AS later, rank AS place FROM best
    UNION ALL
    SELECT u.user_id, n.movie_id, m.title, 1, row_number() OVER (
        PARTITION BY u.user_id ORDER BY n.n_raters DESC, n.movie_id)
    FROM user_lists u CROSS JOIN n JOIN movies m USING (movie_id)
    WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = u.user_id AND h.movie_id = n.movie_id)
      AND NOT EXISTS (SELECT 1 FROM best b WHERE b.user_id = u.user_id AND b.movie_id = n.movie_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY later, place) AS rank, movie_id, title,
       CASE later WHEN 0 THEN 'similar' ELSE 'popular' END AS source
FROM choices QUALIFY rank <= 3"""

"""Scoring: from watch histories and the model to ranked recommendations.

A history is a long table ``(user_id, movie_id)`` of distinct watched movies.
Candidates are the neighbours of every history movie, taken as a set; only
candidates with an average-rating row survive, seen movies are removed, and
the rest are ordered by average rating (null last, ties by lower id).
Similarity only selects candidates, it never orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_history(user_lists: DataFrame, column: str = "movie_list") -> DataFrame:
    """One row per user and distinct movie of the stored list; null and empty
    lists give none."""
    return user_lists.select(
        "user_id", F.explode(F.array_distinct(F.col(column))).alias("movie_id")
    )


def history_from_pairs(pairs: DataFrame) -> DataFrame:
    """A history table from distinct rated pairs (already one row per pair)."""
    return pairs.select("user_id", "movie_id")


def candidate_lookup(history: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``(user_id, source_id, movie_id)``: every neighbour of every history
    movie, once per source movie."""
    links = neighbors.select(
        F.col("movie_id").alias("source_id"), F.col("neighbor_id").alias("movie_id")
    )
    return history.select("user_id", F.col("movie_id").alias("source_id")).join(
        links, "source_id"
    ).select("user_id", "source_id", "movie_id")


def distinct_candidates(candidates: DataFrame) -> DataFrame:
    """Each user's candidate set; a movie reached several times counts once."""
    return candidates.select("user_id", "movie_id").distinct()


def enrich_candidates(candidates: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Add average and title; candidates without an average row are dropped."""
    return candidates.join(
        item_stats.select("movie_id", "rating_avg", "title"), "movie_id", "inner"
    ).select("user_id", "movie_id", "rating_avg", "title")


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Remove the movies each user has already watched."""
    return candidates.join(
        history.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"
    )


def _by_average() -> Window:
    return Window.partitionBy("user_id").orderBy(
        F.desc_nulls_last("rating_avg"), F.asc("movie_id")
    )


def rank_candidates(enriched: DataFrame) -> DataFrame:
    """Number each user's candidates 1.. by average rating, best first."""
    return enriched.withColumn("rank", F.row_number().over(_by_average()).cast("bigint"))


def best_unseen(enriched: DataFrame, history: DataFrame, limit: int) -> DataFrame:
    """Long form of the recommendations: each user's first ``limit`` unseen
    candidates as ``(user_id, rank, movie_id, rating_avg, title)``.  The
    ``rank <= limit`` filter plans as a window group limit."""
    ranked = rank_candidates(exclude_seen(enriched, history))
    return ranked.where(F.col("rank") <= F.lit(limit)).select(
        "user_id", "rank", "movie_id", "rating_avg", "title"
    )


def top_n_recommendations(enriched: DataFrame, history: DataFrame, limit: int) -> DataFrame:
    """``(user_id, recs)``, recs an ordered array of ``(movie_id, title)``.

    Every user with at least one enriched candidate gets a row; if all of
    them are seen, the list is empty.  A user's array holds at most ``limit``
    entries, so collecting it never gathers an unbounded group."""
    best = best_unseen(enriched, history, limit)
    lists = best.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id", "title"))).alias("ranked")
    )
    recs = F.transform(
        F.col("ranked"), lambda r: F.struct(r["movie_id"].alias("movie_id"), r["title"].alias("title"))
    )
    empty = F.array().cast("array<struct<movie_id:bigint,title:string>>")
    users = enriched.select("user_id").distinct()
    return users.join(lists, "user_id", "left").select(
        "user_id", F.coalesce(recs, empty).alias("recs")
    )


def recommendation_ids(recs: DataFrame) -> DataFrame:
    """Strip titles from each list, keeping the order; ``[]`` stays ``[]``."""
    return recs.select(
        "user_id", F.transform(F.col("recs"), lambda r: r["movie_id"]).alias("recommended")
    )


def recommend(
    history: DataFrame, neighbors: DataFrame, item_stats: DataFrame, limit: int
) -> DataFrame:
    """The whole scoring plan as one lazy query: long-form recommendations."""
    enriched = enrich_candidates(
        distinct_candidates(candidate_lookup(history, neighbors)), item_stats
    )
    return best_unseen(enriched, history, limit)


def explain(
    history: DataFrame, neighbors: DataFrame, item_stats: DataFrame, movies: DataFrame, limit: int
) -> DataFrame:
    """The recommendations with their reasons: the watched movies that have the
    recommended one as a neighbour.

    ``because_id`` is the most similar of them (of equals the lowest id),
    ``jaccard`` its similarity and ``n_reasons`` their number.  Reasons are joined
    to the few recommended movies, not to all candidates."""
    best = recommend(history, neighbors, item_stats, limit)
    watched = history.select("user_id", F.col("movie_id").alias("because_id"))
    links = neighbors.select(F.col("movie_id").alias("because_id"), F.col("neighbor_id").alias("movie_id"), "jaccard")
    closest = F.min(F.struct((-F.col("jaccard")).alias("order"), "because_id"))
    reasons = best.join(links, "movie_id").join(watched, ["user_id", "because_id"]).groupBy("user_id", "movie_id").agg(
        closest.alias("closest"), F.count("*").alias("n_reasons"))
    titles = movies.select(F.col("movie_id").alias("because_id"), F.col("title").alias("because_title"))
    explained = best.join(reasons, ["user_id", "movie_id"]).withColumn("because_id", F.col("closest.because_id"))
    return explained.join(titles, "because_id", "left").select(
        "user_id", "rank", "movie_id", "title", "because_id", "because_title",
        (-F.col("closest.order")).alias("jaccard"), "n_reasons")


def recommend_lists(
    history: DataFrame, neighbors: DataFrame, item_stats: DataFrame, limit: int
) -> DataFrame:
    """``(user_id, recs)`` for every user whose history reaches at least one
    candidate with an average row (possibly an empty list)."""
    enriched = enrich_candidates(
        distinct_candidates(candidate_lookup(history, neighbors)), item_stats
    )
    return top_n_recommendations(enriched, history, limit)

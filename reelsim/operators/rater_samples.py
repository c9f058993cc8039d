"""Approximate neighbours from samples of each movie's raters.

Counting co-rated pairs costs the square of every user's history.  Here each
movie keeps the rater with the least hash value in each of ``BINS`` bins, at
most ``BINS`` raters however many it has.  Two movies keep the same rater of a
bin about as often as their raters overlap.  With the known numbers of raters,
the raters kept by both give the Jaccard similarity.

Every rater that two movies both keep did rate both, so a pair with enough of
them is known to have enough common raters; nothing has to be counted again.

Some raters are kept by very many movies, such as an account that rates the
whole catalog.  These would pair up all of their movies.  They are left out of
the join, and counted for the pairs that other raters bring together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 2048
# A rater that more movies keep doesn't bring pairs together.
WIDE = 512
# Rounds in which the similarity and the size of the union settle.
SETTLING = 6


def rater_samples(pairs: DataFrame, bins: int = BINS) -> DataFrame:
    """``(movie_id, rater)``: the least hash in each bin over a movie's raters.
    The minimum is taken before the shuffle too, so a movie sends at most
    ``bins`` rows per task."""
    rater = F.xxhash64("user_id")
    return pairs.groupBy("movie_id", F.pmod(rater, F.lit(bins)).alias("bin")).agg(
        F.min(rater).alias("rater")).select("movie_id", "rater")


def estimated_jaccard(kept_by_both: Column, n_a: Column, n_b: Column, bins: int = BINS) -> Column:
    """Similarity from the number of common samples.

    That number is the similarity times the number of bins that the union of both
    rater sets reaches, which in turn follows from the similarity."""
    jaccard = F.lit(0.0)
    for _ in range(SETTLING):
        union = (n_a + n_b) / (1 + jaccard)
        jaccard = F.least(F.lit(1.0), kept_by_both / (bins * (1 - F.exp(-union / bins))))
    return jaccard


def sampled_neighbors(
    pairs: DataFrame, raters: DataFrame, min_raters: int, min_common: int, top_k: int,
    bins: int = BINS, wide: int = WIDE,
) -> DataFrame:
    """``(movie_id, neighbor_id, jaccard, rank)``: each popular movie's
    ``top_k`` most similar ones with higher ids, by estimated similarity.

    ``pairs`` are distinct (user, movie) pairs and ``raters`` their count by
    movie.  Popularity is exact, and every returned pair has at least
    ``min_common`` common raters."""
    samples = rater_samples(pairs.join(raters.where(F.col("n_raters") >= min_common), "movie_id", "left_semi"), bins)
    spread = samples.groupBy("rater").agg(F.count("*").alias("movies"))
    counted = samples.join(spread.where("movies > 1"), "rater")
    narrow = counted.where(F.col("movies") <= wide).join(raters, "movie_id")
    anchors = narrow.where(F.col("n_raters") >= min_raters).select("rater", "movie_id", F.col("n_raters").alias("n_a"))
    partners = narrow.select("rater", F.col("movie_id").alias("neighbor_id"), F.col("n_raters").alias("n_b"))
    met = anchors.join(partners, "rater").where("movie_id < neighbor_id").groupBy(
        "movie_id", "neighbor_id", "n_a", "n_b").agg(F.count("*").alias("met"))
    # Few raters are this wide: at most one for every ``wide`` samples.
    wide_ones = counted.where(F.col("movies") > wide).groupBy("movie_id").agg(F.collect_list("rater").alias("wide_a"))
    of_neighbor = wide_ones.select(F.col("movie_id").alias("neighbor_id"), F.col("wide_a").alias("wide_b"))
    wide_both = F.when(F.col("wide_a").isNull() | F.col("wide_b").isNull(), 0).otherwise(F.size(F.array_intersect("wide_a", "wide_b")))
    scored = (
        met.join(wide_ones, "movie_id", "left").join(of_neighbor, "neighbor_id", "left")
        .withColumn("kept_by_both", F.col("met") + wide_both)
        .where(F.col("kept_by_both") >= min_common)
        .select("movie_id", "neighbor_id", estimated_jaccard(F.col("kept_by_both"), F.col("n_a"), F.col("n_b"), bins).alias("jaccard"))
    )
    order = Window.partitionBy("movie_id").orderBy(F.desc("jaccard"), F.asc("neighbor_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top_k)

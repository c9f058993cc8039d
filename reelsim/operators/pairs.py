"""Co-rated movie pairs, their co-rater counts, Jaccard scores and top-k cuts.

The expensive step of training is the self-join of rated pairs on the user:
a user with ``d`` distinct movies yields ``d(d-1)/2`` pairs.  The join input of
a heavy user is small (``d`` rows) while its output is quadratic, so adaptive
skew handling, which looks at input bytes, never sees it.  ``user_blocks``
therefore splits every user with more than ``block`` movies into ``s`` hash
blocks of its movies and the join runs per ``(user, block_a, block_b)``: each
side is replicated ``s`` times (``d * s`` rows), each key yields at most about
``block ** 2`` pairs, and every pair of the user still meets exactly once, at
the key of its two blocks.  Users below the limit keep one key and no copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsim.config import PAIR_BLOCK
from reelsim.functions.scores import jaccard
from reelsim.operators.pair_counts import COUNTED, GROUP, MERGED, merge_counts, pair_counter

PAIR_COLUMNS = ["movie_id", "neighbor_id", "n_common", "n_a", "n_b"]
# Pairs of one user and two movies that a task counts, and that a task merges.
PAIRS_COUNTED = 16_000_000
PAIRS_MERGED = 4_000_000
# Rated pairs of one movie that are joined with its rater count in one place.
RATERS_TOGETHER = 100_000


def user_blocks(pairs: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``(user_id, n_blocks)`` for users with more than ``block`` distinct
    movies; all other users have a single block.  The degree count is a
    partial aggregate, and the result holds only heavy users, at most
    ``rows / block`` of them."""
    degree = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    return degree.where(F.col("degree") > F.lit(block)).select(
        "user_id", F.ceil(F.col("degree") / F.lit(block)).cast("int").alias("n_blocks")
    )


def with_blocks(items: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``n_blocks`` and the movie's ``blk`` within its user to ``items``.

    ``blocks`` holds only heavy users, at most one for each ``block`` rows, so it
    is broadcast, and the far larger ``items`` are neither shuffled nor sorted."""
    n_blocks = F.coalesce(F.col("n_blocks"), F.lit(1))
    return (
        items.join(F.broadcast(blocks), "user_id", "left")
        .withColumn("n_blocks", n_blocks)
        .withColumn("blk", F.pmod(F.xxhash64("movie_id"), F.col("n_blocks")).cast("int"))
    )


def with_raters(pairs: DataFrame, raters: DataFrame) -> DataFrame:
    """Add the movie's ``n_raters`` to rated pairs.

    Each movie has one share for every ``RATERS_TOGETHER`` raters, and its pairs
    are dealt over them, so that no task gets all pairs of a movie that a large
    part of the users rated.  Few movies have several shares."""
    last = F.floor((F.col("n_raters") - 1) / F.lit(RATERS_TOGETHER))
    shared = raters.withColumn("last", last)
    many = shared.where(F.col("last") > 0).select("movie_id", "last")
    share = F.pmod(F.xxhash64("user_id"), F.coalesce("last", F.lit(0)) + 1)
    return (
        pairs.join(F.broadcast(many), "movie_id", "left").withColumn("share", share).drop("last")
        .join(shared.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last"),
              ["movie_id", "share"])
        .drop("share")
    )


def blocked_items(
    pairs: DataFrame, raters: DataFrame | None = None, block: int = PAIR_BLOCK
) -> DataFrame:
    """Rated pairs ready for the pair join: ``(user_id, movie_id, n_blocks,
    blk)``, plus ``n_raters`` when ``raters`` is given.  Every pair query of a
    job derives from this one table, so a job can compute it once."""
    items = pairs if raters is None else with_raters(pairs, raters)
    return with_blocks(items, user_blocks(pairs, block))


def _replicate(side: DataFrame, own: str, other: str) -> DataFrame:
    """Name this side's block ``own`` and copy each row once per block of the
    other side (one copy for single-block users)."""
    copies = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return side.withColumnRenamed("blk", own).withColumn(other, copies).drop("n_blocks")


def co_rated(left: DataFrame, right: DataFrame, condition: str = "lower") -> DataFrame:
    """Self-join of blocked rated pairs on the user, block by block.

    ``left`` and ``right`` come from ``blocked_items`` (possibly filtered or
    with extra columns, suffixed ``_a`` and ``_b`` by the caller).  The result
    has ``user_id``, ``movie_id`` (from the left), ``neighbor_id`` (from the
    right) and the extra columns.  ``condition`` is ``"lower"`` for
    ``movie_id < neighbor_id`` or ``"different"`` for ``movie_id != neighbor_id``.
    """
    lhs = _replicate(left, "blk_a", "blk_b")
    rhs = _replicate(right.withColumnRenamed("movie_id", "neighbor_id"), "blk_b", "blk_a")
    keys = ["user_id", "blk_a", "blk_b"]
    if condition == "lower":
        residual: Column = F.col("l.movie_id") < F.col("r.neighbor_id")
    elif condition == "different":
        residual = F.col("l.movie_id") != F.col("r.neighbor_id")
    else:
        raise ValueError(f"unknown pair condition {condition!r}")
    on = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [residual]
    joined = lhs.alias("l").join(rhs.alias("r"), on, "inner")
    extra_l = [c for c in lhs.columns if c not in (*keys, "movie_id")]
    extra_r = [c for c in rhs.columns if c not in (*keys, "neighbor_id")]
    return joined.select(
        F.col("l.user_id").alias("user_id"),
        F.col("l.movie_id").alias("movie_id"),
        F.col("r.neighbor_id").alias("neighbor_id"),
        *[F.col(f"l.{c}") for c in extra_l],
        *[F.col(f"r.{c}") for c in extra_r],
    )


def corated_pairs(items: DataFrame) -> DataFrame:
    """Every ``(user_id, movie_id < neighbor_id)`` both rated by the user,
    from ``blocked_items`` without rater counts."""
    side = items.select("user_id", "movie_id", "n_blocks", "blk")
    return co_rated(side, side, "lower")


def popular_anchor_pairs(items: DataFrame, min_raters: int) -> DataFrame:
    """Co-rated pairs whose lower id is popular, from ``blocked_items`` with
    rater counts.  The filter applies to the left input of the pair join, so
    unpopular anchors never pair up."""
    anchors = items.where(F.col("n_raters") >= F.lit(min_raters)).select(
        "user_id", "movie_id", "n_blocks", "blk"
    )
    partners = items.select("user_id", "movie_id", "n_blocks", "blk")
    return co_rated(anchors, partners, "lower")


def pair_cooccurrence(
    items: DataFrame,
    min_raters: int,
    min_partner_raters: int = 1,
    condition: str = "lower",
    min_common: int = 1,
) -> DataFrame:
    """Co-rater count of every anchored pair, with both movies' rater counts,
    from ``blocked_items`` with rater counts.

    Anchors have ``n_raters >= min_raters``.  Partners with fewer than
    ``min_partner_raters`` raters are left out; a caller that later keeps only
    ``n_common >= m`` may pass ``m`` here, since a pair never has more common
    raters than either movie has raters.  Pairs with fewer than ``min_common``
    common raters are dropped where they are counted.

    The pairs far outnumber the rated rows, so the number of tasks follows from
    the pairs and not from the size of the input.  Each task counts its own
    pairs before they are shuffled.  ``items`` is read twice.
    """
    if condition not in ("lower", "different"):
        raise ValueError(f"unknown pair condition {condition!r}")
    items = items.where(
        F.col("user_id").isNotNull() & (F.col("n_raters") >= F.lit(min(min_raters, min_partner_raters)))
    )
    degree = F.col("degree").cast("double")
    n_pairs = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")).agg(
        F.sum(degree * (degree - 1) / 2)).first()[0] or 0
    least = items.sparkSession.sparkContext.defaultParallelism
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    counted = (
        items.withColumn("other", other)
        .select(
            "user_id", F.least("blk", "other").cast("bigint").alias("low"),
            F.greatest("blk", "other").cast("bigint").alias("high"),
            "movie_id", F.col("blk").cast("bigint").alias("blk"), "n_raters",
        )
        .repartition(max(least, math.ceil(n_pairs / PAIRS_COUNTED)), *GROUP)
        .sortWithinPartitions(*GROUP, "movie_id")
        .mapInArrow(pair_counter(min_raters, min_partner_raters, condition == "different"), COUNTED)
    )
    merging = max(least, math.ceil(n_pairs / PAIRS_MERGED))
    counts = counted.repartition(merging, "movie_id", "part").mapInArrow(
        lambda batches: merge_counts(batches, min_common), MERGED)
    if condition == "different":
        turned = F.struct(
            F.col("neighbor_id").alias("movie_id"), F.col("movie_id").alias("neighbor_id"), "n_common",
            F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))
        counts = counts.select(F.inline(F.array(F.struct(*PAIR_COLUMNS), turned))).where(
            (F.col("n_a") >= min_raters) & (F.col("n_b") >= min_partner_raters))
    return counts


def min_support_pairs(pair_counts: DataFrame, min_common: int) -> DataFrame:
    """Pairs with at least ``min_common`` common raters (inclusive)."""
    return pair_counts.where(F.col("n_common") >= F.lit(min_common))


def jaccard_scores(pair_counts: DataFrame) -> DataFrame:
    """Add ``jaccard = n_common / (n_a + n_b - n_common)`` to every pair."""
    return pair_counts.withColumn(
        "jaccard", jaccard(F.col("n_common"), F.col("n_a"), F.col("n_b"))
    )


def top_k_neighbors(scored: DataFrame, top_k: int) -> DataFrame:
    """Each anchor's ``top_k`` pairs by Jaccard descending, ties by lower
    neighbour id, numbered ``rank`` 1..k.

    ``row_number`` with a ``rank <= k`` filter plans as a window group limit:
    every task keeps only its best ``k`` rows per anchor before the shuffle, so
    a movie co-rated with the whole catalog still sends ``k`` rows per task."""
    order = Window.partitionBy("movie_id").orderBy(F.desc("jaccard"), F.asc("neighbor_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(
        F.col("rank") <= F.lit(top_k)
    )


def row_counts(ratings: DataFrame) -> DataFrame:
    """``k``, the rating rows of each user and movie."""
    return ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("k"))


def movie_rows(multiplicity: DataFrame) -> DataFrame:
    """``n_rows``, all rating rows of each movie."""
    return multiplicity.groupBy("movie_id").agg(F.sum("k").alias("n_rows"))


def row_count_pairs(ratings: DataFrame, min_raters: int, block: int = PAIR_BLOCK) -> DataFrame:
    """Pair counts that count rating rows instead of users."""
    multiplicity = row_counts(ratings)
    return counted_row_pairs(multiplicity, movie_rows(multiplicity), min_raters, block)


def counted_row_pairs(
    multiplicity: DataFrame, rows: DataFrame, min_raters: int, block: int = PAIR_BLOCK
) -> DataFrame:
    """Pair counts from the rows of each user and movie, which a job can write
    first, so that a movie with many rows can be split.

    ``multiplicity`` has ``k(u, m)``, the rows of user ``u`` for movie ``m``, and
    ``rows`` has ``n_rows``, all rows of each movie: ``c(a, b) = sum_u k(u,a) *
    k(u,b)`` for ``a < b`` and the self-pair ``c(a, a) = sum_u k(u,a) * (k(u,a) -
    1) / 2``.  Anchors have ``n(a) >= min_raters``.
    """
    counted = multiplicity.join(rows, "movie_id")
    anchors = counted.where(F.col("n_rows") >= F.lit(min_raters)).select(
        "user_id", "movie_id", F.col("k").alias("k_a"), F.col("n_rows").alias("n_a")
    )
    partners = counted.select(
        "user_id", "movie_id", F.col("k").alias("k_b"), F.col("n_rows").alias("n_b")
    )
    blocks = user_blocks(multiplicity, block)
    cross = (
        co_rated(with_blocks(anchors, blocks), with_blocks(partners, blocks), "lower")
        .groupBy("movie_id", "neighbor_id", "n_a", "n_b")
        .agg(F.sum(F.col("k_a") * F.col("k_b")).alias("n_common"))
    )
    own = (
        anchors.where(F.col("k_a") >= 2)
        .groupBy("movie_id", "n_a")
        .agg(F.sum(F.col("k_a") * (F.col("k_a") - 1) / 2).cast("bigint").alias("n_common"))
        .select(
            "movie_id",
            F.col("movie_id").alias("neighbor_id"),
            "n_a",
            F.col("n_a").alias("n_b"),
            "n_common",
        )
    )
    return cross.select(*PAIR_COLUMNS).unionByName(own.select(*PAIR_COLUMNS))


def short_neighbor_lists(
    popular: DataFrame, neighbors: DataFrame, top_k: int
) -> DataFrame:
    """Popular movies with fewer than ``top_k`` neighbour rows, none included."""
    counts = neighbors.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_neighbors"))
    return (
        popular.join(counts, "movie_id", "left")
        .select(
            "movie_id",
            "n_raters",
            F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("bigint").alias("n_neighbors"),
        )
        .where(F.col("n_neighbors") < F.lit(top_k))
    )

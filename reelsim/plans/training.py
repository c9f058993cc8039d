"""Training jobs: the neighbour model and each of its intermediate steps.

Model definition.  Over all rating rows, ``n(m)`` is the number of distinct
users with any row for movie ``m``, whatever the rating.  A movie is popular
when ``n(m) >= min_raters``.  For movie ids ``a < b``, ``c`` is the number of
distinct users who rated both and ``jaccard = c / (n(a) + n(b) - c)``.  Each
popular anchor keeps the ``top_k`` pairs with ``c >= min_common`` by Jaccard
descending, ties by lower neighbour id.  Rating values and times never affect
the neighbours; the average-rating table is trained alongside.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.config import MIN_COMMON, MIN_RATERS, PAIR_BLOCK, TOP_K
from reelsim.operators import pairs as P
from reelsim.operators import minhash, rater_samples, reshape
from reelsim.operators import stats
from reelsim.plans.lineage import cut_lineage, written
from reelsim.plans.store_location import store_for
from reelsim.sources import tables, uploads
from reelsim.sources.model_tables import NEIGHBOR_COLUMNS, save_model

NEIGHBORS_TABLE = "neighbors"
COMBINED_NEIGHBORS_TABLE = "combined_neighbors"
# Rating rows that one task makes distinct.
ROWS_PER_TASK = 1_000_000


# ---------------------------------------------------------------- DataFrame level


def rated_items(ratings: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Distinct rated pairs with rater counts and pair-join blocks, computed
    once: ``(user_id, movie_id, n_raters, n_blocks, blk)``.

    The history is read once, for its users and movies.  The number of tasks
    follows from its rows, so that what a task holds doesn't grow with them."""
    rows = written(ratings.select("user_id", "movie_id"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    pairs = cut_lineage(stats.rated_pairs(rows.repartition(tasks, "user_id", "movie_id")))
    return cut_lineage(P.blocked_items(pairs, written(stats.item_raters(pairs)), block))


def raters_of(items: DataFrame) -> DataFrame:
    """``(movie_id, n_raters)`` from ``rated_items``."""
    return items.groupBy("movie_id").agg(F.max("n_raters").alias("n_raters"))


def train_neighbors(
    ratings: DataFrame,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    symmetric: bool = False,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """Neighbour rows ``(movie_id, neighbor_id, n_common, jaccard, rank)``.

    ``symmetric=True`` lets an anchor list lower ids as well.  Partners with
    fewer than ``min_common`` raters are left out before the pair join, since
    such a pair can never reach ``min_common`` common raters.
    """
    counts = P.pair_cooccurrence(
        rated_items(ratings, block),
        min_raters,
        min_partner_raters=min_common,
        min_common=min_common,
        condition="different" if symmetric else "lower",
    )
    scored = P.jaccard_scores(P.min_support_pairs(counts, min_common))
    return P.top_k_neighbors(scored, top_k).select(*NEIGHBOR_COLUMNS)


def train_model(
    ratings: DataFrame,
    movies: DataFrame,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> tuple[DataFrame, DataFrame]:
    """Both model tables from one snapshot of the inputs:
    ``(neighbors, item_stats)``."""
    neighbors = train_neighbors(ratings, min_raters, min_common, top_k)
    item_stats = stats.item_average_rating(ratings, movies)
    return neighbors, item_stats


# ---------------------------------------------------------------- jobs over a table folder


def offline_model_training(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    store_root: str | None = None,
) -> DataFrame:
    """Train the model from the whole rating history and catalog, store the
    average-rating table and the neighbour table as new versions, and return
    the stored neighbour rows.  Both tables derive from the same two input
    frames, whose file listings are fixed when they are created."""
    ratings = tables.movie_ratings(spark, tables_dir)
    movies = tables.movies(spark, tables_dir)
    neighbors, item_stats = train_model(ratings, movies, min_raters, min_common, top_k)
    return save_model(store_for(spark, tables_dir, store_root), neighbors, item_stats, top_k)


def train_from_csv_files(
    spark: SparkSession,
    path: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    store_root: str | None = None,
) -> DataFrame:
    """Train the neighbour model from the rating CSV files below ``path``, store
    it as the newest neighbour table and return it."""
    neighbors = train_neighbors(uploads.ratings_from_files(spark, path), min_raters, min_common, top_k)
    stored = store_for(spark, path, store_root).write(NEIGHBORS_TABLE, neighbors)
    return spark.read.schema(neighbors.schema).parquet(stored)


def item_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raters of every rated movie, catalogued or not."""
    return stats.item_raters(stats.rated_pairs(tables.movie_ratings(spark, tables_dir)))


def popular_items(spark: SparkSession, tables_dir: str, min_raters: int = MIN_RATERS) -> DataFrame:
    """Movies with at least ``min_raters`` distinct raters."""
    return stats.popular_items(item_raters(spark, tables_dir), min_raters)


def attach_rater_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (user, movie) pair with the movie's distinct-rater count."""
    pairs = written(stats.rated_pairs(tables.movie_ratings(spark, tables_dir)))
    return stats.attach_rater_counts(pairs, written(stats.item_raters(pairs)))


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rated movies with rater counts, sorted by movie id."""
    return stats.user_baskets(attach_rater_counts(spark, tables_dir))


def corated_pairs(spark: SparkSession, tables_dir: str, block: int = PAIR_BLOCK) -> DataFrame:
    """Every pair of distinct movies one user rated, lower id first."""
    pairs = stats.rated_pairs(tables.movie_ratings(spark, tables_dir))
    return P.corated_pairs(cut_lineage(P.blocked_items(pairs, block=block)))


def popular_anchor_pairs(
    spark: SparkSession, tables_dir: str, min_raters: int = MIN_RATERS, block: int = PAIR_BLOCK
) -> DataFrame:
    """Co-rated pairs whose lower id is popular."""
    items = rated_items(tables.movie_ratings(spark, tables_dir), block)
    return P.popular_anchor_pairs(items, min_raters)


def pair_cooccurrence(
    spark: SparkSession, tables_dir: str, min_raters: int = MIN_RATERS, block: int = PAIR_BLOCK
) -> DataFrame:
    """Common raters of every anchored pair with both rater counts."""
    items = rated_items(tables.movie_ratings(spark, tables_dir), block)
    return P.pair_cooccurrence(items, min_raters)


def min_support_pairs(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """Anchored pairs with at least ``min_common`` common raters."""
    items = rated_items(tables.movie_ratings(spark, tables_dir), block)
    counts = P.pair_cooccurrence(items, min_raters, min_partner_raters=min_common, min_common=min_common)
    return P.min_support_pairs(counts, min_common)


def jaccard_scores(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Supported pairs with their Jaccard similarity."""
    return P.jaccard_scores(min_support_pairs(spark, tables_dir, min_raters, min_common))


def top_k_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Each anchor's ``top_k`` neighbours: ``(movie_id, neighbor_id, jaccard, rank)``."""
    ratings = tables.movie_ratings(spark, tables_dir)
    return train_neighbors(ratings, min_raters, min_common, top_k).select(
        "movie_id", "neighbor_id", "jaccard", "rank"
    )


def symmetric_item_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Neighbours in both directions: partners may have lower or higher ids."""
    ratings = tables.movie_ratings(spark, tables_dir)
    return train_neighbors(ratings, min_raters, min_common, top_k, symmetric=True)


def row_count_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Neighbours that count rating rows rather than users, self-pairs
    included; equal to the user-counting model on data without repeats."""
    multiplicity = written(P.row_counts(tables.movie_ratings(spark, tables_dir)))
    counts = P.counted_row_pairs(multiplicity, written(P.movie_rows(multiplicity)), min_raters)
    scored = P.jaccard_scores(P.min_support_pairs(counts, min_common))
    return P.top_k_neighbors(scored, top_k).select(*NEIGHBOR_COLUMNS)


def short_neighbor_lists(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Popular movies with fewer than ``top_k`` neighbours, and how many."""
    items = rated_items(tables.movie_ratings(spark, tables_dir))
    popular = stats.popular_items(raters_of(items), min_raters)
    counts = P.pair_cooccurrence(items, min_raters, min_partner_raters=min_common, min_common=min_common)
    scored = P.jaccard_scores(P.min_support_pairs(counts, min_common))
    neighbors = P.top_k_neighbors(scored, top_k)
    return P.short_neighbor_lists(popular, neighbors, top_k)


def neighbors_wide(spark: SparkSession, tables_dir: str, top_k: int = TOP_K) -> DataFrame:
    """The neighbour table pivoted into slots ``item_1..item_k``."""
    neighbors = train_neighbors(tables.movie_ratings(spark, tables_dir), top_k=top_k)
    return reshape.neighbors_wide(neighbors, top_k)


def neighbors_unpivot(spark: SparkSession, tables_dir: str, top_k: int = TOP_K) -> DataFrame:
    """Wide neighbour rows turned back into one row per anchor and neighbour."""
    return reshape.neighbors_unpivot(neighbors_wide(spark, tables_dir, top_k))



# ---------------------------------------------------------------- DuckDB statements of the results
# Each constant states a job's result in plain SQL over the raw tables, for
# checking the Spark plans against an independent engine.

RATED_PAIRS_CTE = "up AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings)"
RATERS_CTE = "n AS (SELECT movie_id, count(*) AS n_raters FROM up GROUP BY movie_id)"
COOCCURRENCE_CTE = """pc AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common
    FROM up a JOIN up b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM n WHERE n_raters >= 200)
    GROUP BY a.movie_id, b.movie_id),
cooc AS (
    SELECT pc.movie_id, pc.neighbor_id, pc.n_common, na.n_raters AS n_a, nb.n_raters AS n_b
    FROM pc JOIN n na ON na.movie_id = pc.movie_id JOIN n nb ON nb.movie_id = pc.neighbor_id)"""
SCORED_CTE = """scored AS (
    SELECT *, CASE WHEN n_a + n_b - n_common = 0 THEN 0.0
                   ELSE n_common::DOUBLE / (n_a + n_b - n_common) END AS jaccard
    FROM cooc WHERE n_common >= 3)"""
TOP_K_CTE = """topk AS (
    SELECT movie_id, neighbor_id, n_common, jaccard,
           row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, neighbor_id) AS rank
    FROM scored QUALIFY rank <= 3)"""
NEIGHBORS_CTES = ",\n".join([RATED_PAIRS_CTE, RATERS_CTE, COOCCURRENCE_CTE, SCORED_CTE, TOP_K_CTE])

ITEM_RATERS_SQL = f"WITH {RATED_PAIRS_CTE}, {RATERS_CTE} SELECT movie_id, n_raters FROM n"
POPULAR_ITEMS_SQL = f"{ITEM_RATERS_SQL} WHERE n_raters >= 200"
ATTACH_RATER_COUNTS_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE}
SELECT up.user_id, up.movie_id, n.n_raters FROM up JOIN n USING (movie_id)"""
USER_BASKETS_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE}
SELECT up.user_id,
       list({{'movie_id': up.movie_id, 'n_raters': n.n_raters}} ORDER BY up.movie_id) AS basket,
       count(*) AS size
FROM up JOIN n USING (movie_id) GROUP BY up.user_id"""
CORATED_PAIRS_SQL = f"""WITH {RATED_PAIRS_CTE}
SELECT a.user_id, a.movie_id, b.movie_id AS neighbor_id
FROM up a JOIN up b ON a.user_id = b.user_id AND a.movie_id < b.movie_id"""
POPULAR_ANCHOR_PAIRS_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE}
SELECT a.user_id, a.movie_id, b.movie_id AS neighbor_id
FROM up a JOIN up b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.movie_id IN (SELECT movie_id FROM n WHERE n_raters >= 200)"""
PAIR_COOCCURRENCE_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE}, {COOCCURRENCE_CTE}
SELECT movie_id, neighbor_id, n_common, n_a, n_b FROM cooc"""
MIN_SUPPORT_PAIRS_SQL = f"{PAIR_COOCCURRENCE_SQL} WHERE n_common >= 3"
JACCARD_SCORES_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE}, {COOCCURRENCE_CTE}, {SCORED_CTE}
SELECT movie_id, neighbor_id, n_common, n_a, n_b, jaccard FROM scored"""
TOP_K_NEIGHBORS_SQL = f"""WITH {NEIGHBORS_CTES}
SELECT movie_id, neighbor_id, jaccard, rank FROM topk"""
OFFLINE_MODEL_TRAINING_SQL = f"""WITH {NEIGHBORS_CTES}
SELECT movie_id, neighbor_id, n_common, jaccard, rank FROM topk"""
SYMMETRIC_ITEM_NEIGHBORS_SQL = f"""WITH {RATED_PAIRS_CTE}, {RATERS_CTE},
pc AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common
    FROM up a JOIN up b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM n WHERE n_raters >= 200)
    GROUP BY a.movie_id, b.movie_id),
cooc AS (
    SELECT pc.movie_id, pc.neighbor_id, pc.n_common, na.n_raters AS n_a, nb.n_raters AS n_b
    FROM pc JOIN n na ON na.movie_id = pc.movie_id JOIN n nb ON nb.movie_id = pc.neighbor_id),
{SCORED_CTE}, {TOP_K_CTE}
SELECT movie_id, neighbor_id, n_common, jaccard, rank FROM topk"""
ROW_COUNT_NEIGHBORS_SQL = f"""WITH k AS (
    SELECT user_id, movie_id, count(*) AS k FROM movie_ratings GROUP BY user_id, movie_id),
n AS (SELECT movie_id, sum(k) AS n_raters FROM k GROUP BY movie_id),
pc AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.k * b.k) AS n_common
    FROM k a JOIN k b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM n WHERE n_raters >= 200)
    GROUP BY a.movie_id, b.movie_id
    UNION ALL
    SELECT movie_id, movie_id, sum(k * (k - 1) // 2) FROM k
    WHERE movie_id IN (SELECT movie_id FROM n WHERE n_raters >= 200) GROUP BY movie_id),
cooc AS (
    SELECT pc.movie_id, pc.neighbor_id, pc.n_common, na.n_raters AS n_a, nb.n_raters AS n_b
    FROM pc JOIN n na ON na.movie_id = pc.movie_id JOIN n nb ON nb.movie_id = pc.neighbor_id),
{SCORED_CTE}, {TOP_K_CTE}
SELECT movie_id, neighbor_id, n_common, jaccard, rank FROM topk"""
SHORT_NEIGHBOR_LISTS_SQL = f"""WITH {NEIGHBORS_CTES}
SELECT n.movie_id, n.n_raters, count(topk.neighbor_id) AS n_neighbors
FROM n LEFT JOIN topk USING (movie_id)
WHERE n.n_raters >= 200
GROUP BY n.movie_id, n.n_raters HAVING count(topk.neighbor_id) < 3"""
NEIGHBORS_WIDE_SQL = f"""WITH {NEIGHBORS_CTES}
SELECT movie_id AS popular_id,
       any_value({{'_1': neighbor_id, '_2': jaccard}}) FILTER (WHERE rank = 1) AS item_1,
       any_value({{'_1': neighbor_id, '_2': jaccard}}) FILTER (WHERE rank = 2) AS item_2,
       any_value({{'_1': neighbor_id, '_2': jaccard}}) FILTER (WHERE rank = 3) AS item_3
FROM topk GROUP BY movie_id"""
NEIGHBORS_UNPIVOT_SQL = TOP_K_NEIGHBORS_SQL


def minhash_item_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Approximate neighbour lists from MinHash signatures, without the
    exact pair join over every co-rating user."""
    pairs = cut_lineage(stats.rated_pairs(tables.movie_ratings(spark, tables_dir)))
    raters = stats.item_raters(pairs)
    return minhash.minhash_neighbors(pairs, raters, min_raters, min_common, top_k)


def partner_item_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
) -> DataFrame:
    """Approximate neighbour lists from the partner service's ratings, whose
    movies have too many raters to count every co-rated pair."""
    pairs = written(stats.rated_pairs(tables.partner_ratings(spark, tables_dir)))
    raters = written(stats.item_raters(pairs))
    return rater_samples.sampled_neighbors(pairs, raters, min_raters, min_common, top_k)


def complete_lists(own: DataFrame, partner: DataFrame, top_k: int) -> DataFrame:
    """``own`` neighbour lists, continued with those of ``partner`` up to ``top_k``.

    ``rank`` numbers each list anew, and ``source`` is ``own`` or ``partner``.  A
    neighbour in both lists counts as an own one."""
    columns = ["movie_id", "neighbor_id", "jaccard", "rank"]
    added = partner.select(*columns).join(own, ["movie_id", "neighbor_id"], "left_anti")
    rows = own.select(*columns, F.lit("own").alias("source")).unionByName(
        added.withColumn("source", F.lit("partner")))
    order = Window.partitionBy("movie_id").orderBy("source", "rank")
    return rows.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top_k).select(
        "movie_id", "rank", "neighbor_id", "jaccard", "source")


def partner_backed_neighbors(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    store_root: str | None = None,
) -> DataFrame:
    """Neighbour lists that the partner service's ratings complete where too few
    own users rated a movie.  Each service's users are counted by themselves.
    The combined table is stored as its newest version."""
    own, partner = (
        written(train_neighbors(ratings, min_raters, min_common, top_k))
        for ratings in (tables.movie_ratings(spark, tables_dir), tables.partner_ratings(spark, tables_dir))
    )
    lists = complete_lists(own, partner, top_k)
    path = store_for(spark, tables_dir, store_root).write(COMBINED_NEIGHBORS_TABLE, lists)
    return spark.read.schema(lists.schema).parquet(path)


_PARTNER_CTES = NEIGHBORS_CTES.replace("FROM movie_ratings", "FROM partner_ratings")
PARTNER_BACKED_NEIGHBORS_SQL = f"""WITH own AS (WITH {NEIGHBORS_CTES} SELECT * FROM topk),
partner AS (WITH {_PARTNER_CTES} SELECT * FROM topk),
lists AS (
    SELECT *, 'own' AS source FROM own
    UNION ALL SELECT *, 'partner' FROM partner
    WHERE (movie_id, neighbor_id) NOT IN (SELECT (movie_id, neighbor_id) FROM own))
SELECT movie_id, place AS rank, neighbor_id, jaccard, source
FROM (SELECT * EXCLUDE rank, row_number() OVER (PARTITION BY movie_id ORDER BY source, rank) AS place FROM lists)
WHERE place <= 3"""

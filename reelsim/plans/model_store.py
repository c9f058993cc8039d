"""Jobs that store the model tables and load them back for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.config import TOP_K
from reelsim.operators import reshape, stats
from reelsim.plans.lineage import written
from reelsim.plans.store_location import store_for
from reelsim.plans import reports, scoring, training
from reelsim.plans.training import train_model
from reelsim.sources import tables
from reelsim.sources.model_tables import (
    ITEM_STATS_TABLE,
    NEIGHBORS_WIDE_TABLE,
    load_sink_tables,
)

MODEL_DOCUMENTS_TABLE = "model_documents"


def sink_item_stats(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Store the average-rating table as its new version, in the given Spark
    format, and read it back."""
    item_stats = stats.item_average_rating(
        tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir)
    )
    store = store_for(spark, tables_dir, store_root, fmt, options)
    store.write(ITEM_STATS_TABLE, item_stats)
    return store.read(ITEM_STATS_TABLE, schemas.ITEM_STATS)


def sink_neighbors_wide(
    spark: SparkSession,
    tables_dir: str,
    top_k: int = TOP_K,
    store_root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Store the neighbour table in wide form, in the given Spark format, and
    read it back."""
    neighbors, _ = train_model(
        tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir), top_k=top_k
    )
    store = store_for(spark, tables_dir, store_root, fmt, options)
    store.write(NEIGHBORS_WIDE_TABLE, reshape.neighbors_wide(neighbors, top_k))
    return store.read(NEIGHBORS_WIDE_TABLE, schemas.neighbors_wide(top_k))


def model_documents(neighbors: DataFrame, item_stats: DataFrame) -> DataFrame:
    """One document per movie with an average: its title, its average and its
    neighbours by rank.  Neighbours without an average are left out."""
    titled = neighbors.join(
        item_stats.select(F.col("movie_id").alias("neighbor_id"), "title"), "neighbor_id"
    )
    ranked = titled.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "title", "jaccard"))).alias("ranked")
    )
    similar = F.transform("ranked", lambda n: F.struct(
        n["neighbor_id"].alias("movie_id"), n["title"].alias("title"), n["jaccard"].alias("jaccard")
    ))
    return item_stats.join(ranked, "movie_id", "left").select(
        "movie_id", "title", "rating_avg", F.coalesce(similar, F.array().cast(schemas.SIMILAR_MOVIES)).alias("neighbors")
    )


def export_model_documents(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Train the model, publish it as documents in the given Spark format, and
    read the newest export back."""
    neighbors, item_stats = train_model(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    store = store_for(spark, tables_dir, store_root, fmt, options)
    store.write(MODEL_DOCUMENTS_TABLE, model_documents(neighbors, written(item_stats)))
    return store.read(MODEL_DOCUMENTS_TABLE, schemas.MODEL_DOCUMENTS)


def scan_model(
    spark: SparkSession,
    tables_dir: str,
    top_k: int = TOP_K,
    store_root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Store both sink tables, then load them back with declared schemas for
    scoring and return the neighbours in long form."""
    sink_item_stats(spark, tables_dir, store_root, fmt, options)
    sink_neighbors_wide(spark, tables_dir, top_k, store_root, fmt, options)
    loaded, _ = load_sink_tables(store_for(spark, tables_dir, store_root, fmt, options), top_k)
    return loaded


# ---------------------------------------------------------------- DuckDB statements of the results

SINK_ITEM_STATS_SQL = reports.ITEM_AVERAGE_RATING_SQL
SINK_NEIGHBORS_WIDE_SQL = training.NEIGHBORS_WIDE_SQL
SCAN_MODEL_SQL = training.TOP_K_NEIGHBORS_SQL
EXPORT_MODEL_DOCUMENTS_SQL = f"""WITH {scoring.MODEL_CTES}
SELECT s.movie_id, s.title, s.rating_avg, coalesce(
    list({{'movie_id': t.neighbor_id, 'title': o.title, 'jaccard': t.jaccard}} ORDER BY t.rank)
        FILTER (WHERE o.movie_id IS NOT NULL), []) AS neighbors
FROM stats s LEFT JOIN topk t USING (movie_id) LEFT JOIN stats o ON o.movie_id = t.neighbor_id
GROUP BY s.movie_id, s.title, s.rating_avg"""

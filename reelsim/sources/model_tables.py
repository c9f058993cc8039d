"""The stored model: average ratings and neighbours, committed together.

One model version holds three parts written from one training run:
``item_stats`` (movie_id, rating_avg, title), ``neighbors`` in long form (one
row per anchor and neighbour, with ``n_common`` and ``rank``) and
``neighbors_wide``, the form scoring reads (one row per anchor with ranked
slots).  The parts become visible with a single commit, so a reader, such as
a running stream, always sees averages and neighbours of the same snapshot.

The separate sink tables, ``item_stats`` and ``neighbors_wide``, hold one
table each for consumers that read them on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelsim import schemas
from reelsim.config import TOP_K
from reelsim.operators import reshape
from reelsim.sources.store import TableStore

MODEL_TABLE = "model"
ITEM_STATS_TABLE = "item_stats"
NEIGHBORS_WIDE_TABLE = "neighbors_wide"

NEIGHBOR_COLUMNS = ["movie_id", "neighbor_id", "n_common", "jaccard", "rank"]


def save_model(
    store: TableStore, neighbors: DataFrame, item_stats: DataFrame, top_k: int = TOP_K
) -> DataFrame:
    """Store a model version and return its long neighbour rows.

    The wide part is pivoted from the stored long part, so training runs
    once."""
    spark = store.spark
    version, path = store.begin(MODEL_TABLE)
    neighbors.select(*NEIGHBOR_COLUMNS).write.mode("errorifexists").parquet(f"{path}/neighbors")
    stored = spark.read.parquet(f"{path}/neighbors").select(*NEIGHBOR_COLUMNS)
    reshape.neighbors_wide(stored, top_k).write.mode("errorifexists").parquet(
        f"{path}/neighbors_wide"
    )
    item_stats.select("movie_id", "rating_avg", "title").write.mode("errorifexists").parquet(
        f"{path}/item_stats"
    )
    store.commit(MODEL_TABLE, version, path)
    return stored


def model_path(store: TableStore) -> str | None:
    """Folder of the newest model version, or None."""
    return store.latest_path(MODEL_TABLE)


def load_model_at(store: TableStore, path: str | None, top_k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The model version at ``path`` as ``(neighbors in long form, item_stats)``;
    empty typed frames when there is none."""
    spark = store.spark
    if path is None:
        wide = spark.createDataFrame([], schemas.neighbors_wide(top_k))
        item_stats = spark.createDataFrame([], schemas.ITEM_STATS)
    else:
        wide = spark.read.schema(schemas.neighbors_wide(top_k)).parquet(f"{path}/neighbors_wide")
        item_stats = spark.read.schema(schemas.ITEM_STATS).parquet(f"{path}/item_stats")
    return reshape.neighbors_unpivot(wide), item_stats


def load_model(store: TableStore, top_k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The newest stored model as ``(neighbors in long form, item_stats)``."""
    return load_model_at(store, model_path(store), top_k)


def load_sink_tables(store: TableStore, top_k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The separately stored sink tables as ``(neighbors in long form,
    item_stats)``, read with declared schemas."""
    wide = store.read(NEIGHBORS_WIDE_TABLE, schemas.neighbors_wide(top_k))
    item_stats = store.read(ITEM_STATS_TABLE, schemas.ITEM_STATS)
    return reshape.neighbors_unpivot(wide), item_stats

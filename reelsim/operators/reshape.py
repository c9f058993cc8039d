"""Long and wide layouts of the neighbour table.

The long layout has one row per anchor and neighbour with its ``rank``.  The
wide layout is the stored form: one row per anchor, ``popular_id``, and slots
``item_1..item_k``, each a struct ``(_1 neighbour id, _2 jaccard)``; a slot is
null when the anchor has fewer neighbours.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT = re.compile(r"^item_(\d+)$")


def neighbors_wide(neighbors: DataFrame, top_k: int) -> DataFrame:
    """Pivot ranked neighbours into slots with one conditional aggregate per
    slot; an anchor's rows are at most ``top_k``."""
    slot = F.struct(F.col("neighbor_id").alias("_1"), F.col("jaccard").alias("_2"))
    slots = [
        F.max(F.when(F.col("rank") == F.lit(r), slot)).alias(f"item_{r}")
        for r in range(1, top_k + 1)
    ]
    return (
        neighbors.groupBy("movie_id")
        .agg(*slots)
        .withColumnRenamed("movie_id", "popular_id")
    )


def slot_columns(wide: DataFrame) -> list[tuple[int, str]]:
    """``(rank, column)`` of every slot column, in rank order.  Other columns,
    such as an id a document store adds, are ignored."""
    found = [(int(m.group(1)), c) for c in wide.columns if (m := _SLOT.match(c))]
    return sorted(found)


def neighbors_unpivot(wide: DataFrame) -> DataFrame:
    """One row per non-null slot: ``(movie_id, neighbor_id, jaccard, rank)``."""
    entries = F.array(
        *[
            F.struct(F.lit(rank).cast("bigint").alias("rank"), F.col(name).alias("slot"))
            for rank, name in slot_columns(wide)
        ]
    )
    return (
        wide.select("popular_id", F.inline(entries))
        .where(F.col("slot").isNotNull())
        .select(
            F.col("popular_id").alias("movie_id"),
            F.col("slot._1").alias("neighbor_id"),
            F.col("slot._2").alias("jaccard"),
            "rank",
        )
    )

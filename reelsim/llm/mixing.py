"""Mixing sources to target weights along a training run.

Each source has a schedule: its weight in every phase of the run.  The
integral of the schedule sets how many words the source gives in all; its
running integral says how many it must have given by any moment.  Inverting
that curve turns a document's place in its source into a training position,
and sorting by position gives the order of training.

Everything is DataFrame functions.  A source's running word count is built from
hashed blocks, so a source that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
# Words that the mix takes, as a multiple of all words.
TOTAL = 1.5
# A document is used at most so many times.
MOST_USES = 2
# Sources, ordered by name with null last, take these schedules in turn.
SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))
BLOCKS = 1024


def _schedule_of(rank: Column, schedules: tuple[tuple[float, ...], ...]) -> Column:
    table = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    return F.element_at(table, (rank % len(schedules)).cast("int") + 1)


def source_targets(
    sizes: DataFrame,
    schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
    total: float = TOTAL,
    most_uses: int = MOST_USES,
) -> DataFrame:
    """One row per source: its size, schedule, weight and target in words.

    Targets are proportional to the weights, but none exceeds ``most_uses``
    times its source; what a full source can't take goes to the others by
    weight.  Sources fill up in the order of size over weight, so the common
    level of the others follows from running sums over the sources."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (
        sources.withColumn("schedule", _schedule_of(F.row_number().over(by_name) - 1, schedules))
        .withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w) / F.size("schedule"))
        .withColumn("most", F.lit(float(most_uses)) * F.col("source_size"))
    )
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (
        F.lit(float(total)) * F.sum("source_size").over(everyone)
        - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    # The level is right from the first source that doesn't fill up onwards.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.first(open_level, ignorenulls=True).over(
            by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "schedule", "target")
    )


def _position(share: Column, schedule: Column) -> Column:
    """The moment (0 to 1) by which ``share`` of the source's words are due."""
    whole = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    start = F.struct(F.lit(0.0).alias("moment"), (share * whole).alias("due"))

    def phase(state: Column, weight: Column) -> Column:
        part = F.when(weight > 0, F.least(F.lit(1.0), state["due"] / weight)).otherwise(
            F.when(state["due"] > 0, 1.0).otherwise(0.0)
        )
        return F.struct(
            (state["moment"] + part).alias("moment"),
            F.greatest(F.lit(0.0), state["due"] - weight).alias("due"),
        )

    return F.aggregate(schedule, start, phase, lambda s: s["moment"] / F.size(schedule))


def curriculum(
    docs: DataFrame,
    schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
    total: float = TOTAL,
    most_uses: int = MOST_USES,
) -> DataFrame:
    """Every document with the words the mix takes of it, sorted by position.

    Columns: doc_id, size, source_size, target, taken, positions (one training
    position for each use of the document).  A source is read in a fixed
    hashed order, again from its start if its target exceeds it; the use at
    which the target is reached takes only the words still due, so a source's
    ``taken`` adds up to its target, rounded.  Documents without words, and
    null texts, have size 0 and no position.  A null source is a source of
    its own.  Rows that share an id are separate documents."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    mixed = F.xxhash64(F.col("doc_id"))
    sizes = stored(
        docs.select(
            F.col("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"),
            F.pmod(mixed, F.lit(BLOCKS)).alias("block"), mixed.alias("place"),
        ),
        "document-sizes",
    )
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select(
        F.col("source").alias("of"), F.col("block").alias("at"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"),
    )
    inside = (
        Window.partitionBy("source", "block").orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    targets = source_targets(sizes, schedules, total, most_uses).withColumnRenamed("source", "name")
    placed = (
        sizes.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
    )
    due = F.round("target").cast("bigint")
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(most_uses - 1)),
        lambda k: F.struct(
            (F.col("base") + F.col("within") + k * F.col("source_size")).alias("start"),
            F.greatest(F.lit(0), F.least(
                F.col("size"), due - F.col("base") - F.col("within") - k * F.col("source_size")
            )).cast("bigint").alias("words"),
        ),
    )
    used = placed.withColumn("uses", F.filter(uses, lambda u: u["words"] > 0))
    return used.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("bigint"), lambda a, u: a + u["words"]).alias("taken"),
        F.transform("uses", lambda u: _position(u["start"] / F.col("target"), F.col("schedule")))
        .alias("positions"),
    ).orderBy(F.array_min("positions").asc_nulls_last(), "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return curriculum(documents(spark, tables_dir))

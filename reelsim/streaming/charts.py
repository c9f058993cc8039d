"""Daily charts of the most-watched movies, kept up to date by a stream.

A micro-batch adds who watched what on which day to a table that is partitioned
by day, and counts only the days again that it touches.  The table is read as a
set, so repeated events and replayed batches change nothing, and a late event
corrects the chart of its own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsim.config import TRIGGER_INTERVAL
from reelsim.sources.messages import rating_rows

CHART_LENGTH = 10
# The last second of the year 9999.
LATEST = 253_402_300_799
VIEWS = "movie_id bigint, user_id bigint, day date"
CHARTS = "batch_id bigint, day date, rank bigint, movie_id bigint, n_users bigint"


def views(messages: DataFrame) -> DataFrame:
    """``(day, movie_id, user_id)`` of every message with a valid time; the day is
    the time's UTC date in any session time zone."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int"))
    return rating_rows(messages).where(F.col("ts").between(0, LATEST)).select(
        "movie_id", "user_id", day.alias("day"))


def charts_of(seen: DataFrame, k: int) -> DataFrame:
    """Each day's ``k`` movies with most distinct users, ties by lower id."""
    counts = seen.select("day", "movie_id", "user_id").distinct().groupBy("day", "movie_id").agg(
        F.count(F.lit(1)).alias("n_users"))
    order = Window.partitionBy("day").orderBy(F.desc("n_users"), "movie_id")
    return counts.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k).select(
        "day", "rank", "movie_id", "n_users")


def start_daily_charts(
    message_stream: DataFrame, root: str, k: int = CHART_LENGTH, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the charts below ``root``, with the query's checkpoint; starting again
    with the same ``root`` goes on where the stream stopped."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The hint splits the rows of a busy day over several files.
        batch.distinct().hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{root}/views")
        seen = spark.read.schema(VIEWS).parquet(f"{root}/views")
        touched = charts_of(seen.join(batch.select("day").distinct(), "day", "left_semi"), k)
        touched.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").write.mode("append").parquet(
            f"{root}/charts")

    return (
        views(message_stream).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
        .start()
    )


def daily_charts(spark: SparkSession, root: str, movies: DataFrame) -> DataFrame:
    """The newest chart of every day with the catalog's titles."""
    charts = spark.read.schema(CHARTS).parquet(f"{root}/charts").distinct()
    newest = charts.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return charts.join(newest, ["day", "batch_id"]).join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "day", "rank", "movie_id", "title", "n_users")

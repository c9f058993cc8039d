"""Rating messages: parsing into events, quarantine, and the stream source.

A message value is ``user_id,movie_id,rating,timestamp``.  Only the first two
fields matter: a message is an event when its value splits on commas into at
least two fields whose first two, trimmed of spaces, tabs, carriage returns
and newlines, are an optional sign plus ASCII digits within 64-bit range.  The
rest of the value, the key and the broker time are ignored, so a bad rating or
timestamp never loses an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.config import RATING_TOPIC
from reelsim.functions.text import as_decimal, as_long, strip_chars

_SPACE = " \t\r\n"


def _event_ids(value: Column) -> tuple[Column, Column]:
    parts = F.split(value, ",", -1)
    user = as_long(strip_chars(F.get(parts, 0), _SPACE))
    movie = as_long(strip_chars(F.get(parts, 1), _SPACE))
    return user, movie


def parse_rating_messages(messages: DataFrame) -> DataFrame:
    """``(partition, offset, user_id, movie_id)`` of every message that parses,
    repeats kept.  Works on batch and streaming frames alike."""
    user, movie = _event_ids(F.col("value"))
    return (
        messages.select("partition", "offset", user.alias("user_id"), movie.alias("movie_id"))
        .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    )


def rating_rows(messages: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, ts)`` of every message that parses.  A third
    or fourth field that is missing or not a number is null."""
    user, movie = _event_ids(F.col("value"))
    parts = F.split("value", ",", -1)
    rating, ts = (strip_chars(F.get(parts, i), _SPACE) for i in (2, 3))
    return messages.select(
        user.alias("user_id"), movie.alias("movie_id"), as_decimal(rating).alias("rating"), as_long(ts).alias("ts")
    ).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with partition, offset, broker time and value
    unchanged.  With ``parse_rating_messages`` this splits every message."""
    user, movie = _event_ids(F.col("value"))
    return messages.where(F.coalesce(user.isNull() | movie.isNull(), F.lit(True))).select(
        "partition", "offset", "ts", "value"
    )


def registered_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events of users present in ``users``; others are dropped because the
    user state is never inserted into.  On a stream this is a stream-static
    semi-join."""
    return events.join(users.select("user_id"), "user_id", "left_semi").select(
        *events.columns
    )


def unregistered_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per unknown user: event rows (repeats counted) and distinct movies."""
    return (
        events.join(users.select("user_id"), "user_id", "left_anti")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )


def rating_stream(
    spark: SparkSession,
    source: str,
    path: str | None = None,
    topic: str = RATING_TOPIC,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to rating messages as a stream of
    ``(topic, partition, offset, ts, key, value)``; only ``topic`` is read.

    ``source="kafka"`` subscribes to the topic (``kafka.bootstrap.servers``
    and other settings go in ``options``; the Kafka connector must be on the
    classpath).  ``source="parquet"`` or ``"json"`` reads message files as
    they land in ``path``, with the declared message schema; a file may hold
    several topics.  Offsets are tracked by the query's checkpoint, so a
    restarted query resumes after the last processed batch.
    """
    opts = dict(options or {})
    if source == "kafka":
        raw = (
            spark.readStream.format("kafka").option("subscribe", topic).options(**opts).load()
        )
        return raw.select(
            "topic",
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            F.col("timestamp").alias("ts"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError(f"a {source} message source needs a path")
    raw = (
        spark.readStream.schema(schemas.RATING_MESSAGES)
        .options(**opts)
        .format(source)
        .load(path)
    )
    return raw.where(F.col("topic") == F.lit(topic))

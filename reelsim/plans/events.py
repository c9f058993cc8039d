"""Jobs over the rating messages as a table: parsing, quarantine and the
events the stream keeps or ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.plans.store_location import store_for
from reelsim.sources import messages, tables

MESSAGE_QUARANTINE_TABLE = "message_quarantine"


def parse_rating_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating messages that parse, as ``(partition, offset, user_id, movie_id)``."""
    return messages.parse_rating_messages(tables.rating_messages(spark, tables_dir))


def message_quarantine(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Messages that do not parse, stored in the quarantine table."""
    rejected = messages.message_quarantine(tables.rating_messages(spark, tables_dir))
    path = store_for(spark, tables_dir, store_root).write(MESSAGE_QUARANTINE_TABLE, rejected)
    return spark.read.schema(rejected.schema).parquet(path)


def registered_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of registered users only."""
    return messages.registered_events(
        parse_rating_messages(spark, tables_dir), tables.user_lists(spark, tables_dir)
    )


def unregistered_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unregistered user: event rows and distinct movies."""
    return messages.unregistered_user_events(
        parse_rating_messages(spark, tables_dir), tables.user_lists(spark, tables_dir)
    )


def active_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history of every registered user with at least one event: the
    stored list together with all event movies, as an ascending set."""
    users = tables.user_lists(spark, tables_dir)
    events = messages.registered_events(parse_rating_messages(spark, tables_dir), users)
    seen = events.groupBy("user_id").agg(F.collect_set("movie_id").alias("event_movies"))
    stored = F.coalesce(F.col("movie_list"), F.array().cast("array<bigint>"))
    return seen.join(users.select("user_id", "movie_list"), "user_id").select(
        "user_id",
        F.array_sort(F.array_union(stored, F.col("event_movies"))).alias("history"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

EVENTS_CTE = """parts AS (
    SELECT "partition", "offset", "ts", "value", string_split("value", ',') AS f
    FROM rating_messages),
ids AS (
    SELECT "partition", "offset", "ts", "value", len(f) AS nf,
           trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
           trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS m
    FROM parts),
flagged AS (
    SELECT *, nf >= 2
              AND coalesce(regexp_full_match(u, '[+-]?[0-9]+'), false)
              AND coalesce(regexp_full_match(m, '[+-]?[0-9]+'), false)
              AND try_cast(u AS BIGINT) IS NOT NULL AND try_cast(m AS BIGINT) IS NOT NULL AS ok
    FROM ids),
events AS (
    SELECT "partition", "offset", CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id
    FROM flagged WHERE ok)"""
PARSE_RATING_MESSAGES_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"
MESSAGE_QUARANTINE_SQL = f"""WITH {EVENTS_CTE}
SELECT "partition", "offset", "ts", "value" FROM flagged WHERE NOT ok"""
REGISTERED_USER_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT * FROM events WHERE user_id IN (SELECT user_id FROM user_lists)"""
UNREGISTERED_USER_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, count(*) AS n_events, count(DISTINCT movie_id) AS n_movies
FROM events WHERE user_id NOT IN (SELECT user_id FROM user_lists) GROUP BY user_id"""
ACTIVE_USER_HISTORY_SQL = f"""WITH {EVENTS_CTE},
seen AS (SELECT user_id, list(movie_id) AS movies FROM events GROUP BY user_id)
SELECT s.user_id,
       list_sort(list_distinct(list_concat(coalesce(u.movie_list, []::BIGINT[]), s.movies))) AS history
FROM seen s JOIN user_lists u USING (user_id)"""

"""Watch histories as keyed stream state that starts from stored lists.

Every movie of a history is an entry of its own.  An event adds one entry and
never rewrites the history.  The stored lists are read once, before the first
micro-batch, and from then on the state holds what each user has watched.

Each call of the state is a round trip between the Python worker and Spark, so
the calls are few: events of other users are dropped before they get there, and
known movies are read at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from reelsim.sources.messages import registered_events

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HISTORY = "user_id bigint, stream_movies array<bigint>"


class WatchedMovies(StatefulProcessor):
    """One user's set of watched movies.

    Every batch returns the whole history of each user that it has events of;
    repeats change nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.movies = handle.getMapState("movies", "movie_id bigint", "from_stream boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        for movie_id in set(initialState.movie_list or ()) - {None}:
            self.movies.updateValue((movie_id,), (False,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = {entry[0] for entry in self.movies.keys()}
        new = {row.movie_id for row in rows} - known - {None}
        for movie_id in new:
            self.movies.updateValue((movie_id,), (True,))
        yield Row(user_id=key[0], stream_movies=[*known, *new])

    def close(self) -> None:
        pass


def continued_history(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per micro-batch ``(user_id, stream_movies)`` of every user in ``users``
    with events: the stored ``movie_list`` and the movies of all events so far.

    A null list counts as empty.  The query has to start within
    ``keyed_state``."""
    start = users.where(F.col("user_id").isNotNull()).select("user_id", "movie_list").groupBy("user_id")
    registered = registered_events(events, users).select("user_id", "movie_id")
    return registered.groupBy("user_id").transformWithState(
        statefulProcessor=WatchedMovies(), outputStructType=HISTORY, outputMode="Update", timeMode="None",
        initialState=start)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start a query with the state store that keyed state needs.  A query
    keeps the settings that it started with; the session gets its own back."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)

"""Scoring and the recommendation stream on the small hand-checked model."""

from __future__ import annotations

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.operators import recommend as R
from reelsim.operators import stats
from reelsim.plans.training import train_neighbors
from reelsim.sources.model_tables import load_model, save_model
from reelsim.sources.store import TableStore
from reelsim.streaming.history import WatchedMovies
from tests.fixtures import golden_catalog, golden_ratings, small_catalog, small_ratings

# Made-up rating events for the stream: (user, movie) pairs.
BATCH_1 = [(1, 10), (1, 10), (2, 40), (3, 20), (4, 30), (99, 10)]
BATCH_2 = [(1, 20), (3, 30)]


def small_model(spark, root):
    store = TableStore(spark, root)
    ratings = small_ratings(spark)
    neighbors = train_neighbors(ratings, min_raters=3, min_common=2, top_k=3)
    save_model(store, neighbors, stats.item_average_rating(ratings, small_catalog(spark)))
    return store


def registry(spark, ids=range(20)):
    return spark.createDataFrame([(u, None, None) for u in ids], schemas.USER_LISTS)


def land(spark, folder, events, start_offset):
    rows = [
        ("ratings", 0, start_offset + i, None, str(u), f"{u},{m},4.0,1764548241")
        for i, (u, m) in enumerate(events)
    ]
    rows.append(("other", 0, start_offset + len(events), None, None, "1,60,5,1"))
    spark.createDataFrame(rows, schemas.RATING_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def as_lists(state):
    return {r.user_id: (list(r.movie_list), None if r.recommend_list is None else list(r.recommend_list))
            for r in state.collect()}


def test_golden_recommendation_orders_by_average(spark, scratch):
    ratings = golden_ratings(spark)
    neighbors = train_neighbors(ratings)
    item_stats = stats.item_average_rating(ratings, golden_catalog(spark))
    history = spark.createDataFrame([(503, 1210)], "user_id bigint, movie_id bigint")
    recs = R.recommend(history, neighbors, item_stats, 3).orderBy("rank").collect()
    assert [r.movie_id for r in recs] == [1291, 1270, 1580]
    assert [r.rating_avg for r in recs] == [590.5 / 147, 907.5 / 226, 696 / 190]


def test_lists_cover_all_seen_and_no_candidate_users(spark, scratch):
    store = small_model(spark, scratch)
    neighbors, item_stats = load_model(store)
    history = spark.createDataFrame(
        [(1, 10), (2, 40), (3, 20), (3, 30), (4, 30)], "user_id bigint, movie_id bigint"
    )
    got = {r.user_id: [x.movie_id for x in r.recs] for r in R.recommend_lists(history, neighbors, item_stats, 3).collect()}
    assert got == {1: [40, 20], 3: []}


def test_watched_movies_need_few_state_calls():
    """Every call is a round trip to Spark; a known movie needs none of its own."""
    entries, calls = {}, []

    class Movies:
        def keys(self):
            calls.append("keys")
            return iter([*entries])

        def updateValue(self, key, value):
            calls.append("update")
            entries[key] = value

    class Handle:
        def getMapState(self, *schema):
            return Movies()

    watched = WatchedMovies()
    watched.init(Handle())
    watched.handleInitialState((1,), Row(user_id=1, movie_list=[10, 20, 20, None]), None)
    assert calls == ["update"] * 2
    calls.clear()
    rows = [Row(user_id=1, movie_id=m) for m in (10, 20, 30, 30)]
    (found,) = watched.handleInputRows((1,), iter(rows), None)
    assert calls == ["keys", "update"]
    assert sorted(found.stream_movies) == [10, 20, 30]
    assert entries == {(10,): (False,), (20,): (False,), (30,): (True,)}


def test_store_versions_never_overwrite(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write("t", spark.range(3))
    second = store.write("t", spark.range(5))
    assert first != second
    assert store.latest_path("t") == second
    assert spark.read.parquet(first).count() == 3
    assert store.read("t", "id bigint").count() == 5
    assert store.read("never_written", "id bigint").count() == 0
    assert store.committed_paths("t") == [first, second]


def test_seen_movies_are_never_recommended(spark, scratch):
    store = small_model(spark, scratch)
    neighbors, item_stats = load_model(store)
    history = stats.rated_pairs(small_ratings(spark))
    recs = R.recommend(history, neighbors, item_stats, 3)
    overlap = recs.join(history, ["user_id", "movie_id"], "inner")
    assert overlap.count() == 0
    assert recs.where(F.col("movie_id") == 50).count() == 0

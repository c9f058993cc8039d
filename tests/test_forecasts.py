"""Catalog files of many splits, completed neighbour lists, tried thresholds,
predicted ratings and daily charts."""

from __future__ import annotations

import os
import random

import pytest

from reelsim import schemas
from reelsim.plans import rating_forecast, training
from reelsim.streaming import charts
from tests.fixtures import small_catalog

NEIGHBORS = "movie_id bigint, neighbor_id bigint, jaccard double, rank bigint"


def test_partner_neighbours_only_complete_a_list(spark):
    own = spark.createDataFrame([(1, 5, 0.5, 1), (1, 6, 0.4, 2), (2, 5, 0.5, 1), (2, 6, 0.4, 2), (2, 7, 0.3, 3)], NEIGHBORS)
    partner = spark.createDataFrame([(1, 6, 0.9, 1), (1, 8, 0.8, 2), (1, 9, 0.7, 3), (2, 9, 0.9, 1), (3, 4, 0.1, 1)], NEIGHBORS)
    rows = training.complete_lists(own, partner, 3).collect()
    assert sorted((r["movie_id"], r["rank"], r["neighbor_id"], r["jaccard"], r["source"]) for r in rows) == [
        (1, 1, 5, 0.5, "own"), (1, 2, 6, 0.4, "own"), (1, 3, 8, 0.8, "partner"),
        (2, 1, 5, 0.5, "own"), (2, 2, 6, 0.4, "own"), (2, 3, 7, 0.3, "own"), (3, 1, 4, 0.1, "partner"),
    ]


def test_predictions_add_the_offsets_of_movie_and_user(spark):
    ratings = spark.createDataFrame([(1, 10, 5.0, 1), (1, 20, 3.0, 1), (2, 10, 4.0, 1), (None, 20, 2.0, 1)], schemas.MOVIE_RATINGS)
    pairs = spark.createDataFrame([(1, 10), (2, 20), (3, 10), (3, 30), (None, None)], "user_id bigint, movie_id bigint")
    got = {tuple(r)[:2]: r["predicted"] for r in rating_forecast.predict(pairs, ratings, damping=0).collect()}
    # The mean is 3.5, movie 10 lies 1 above it and movie 20 lies 1 below; user 1 gives half a star more.
    assert got == {(1, 10): 5.0, (2, 20): 2.0, (3, 10): 4.5, (3, 30): 3.5, (None, None): 3.5}
    assert {r["predicted"] for r in rating_forecast.predict(pairs, ratings.limit(0)).collect()} == {0.0}


def test_late_events_correct_the_chart_of_their_day(spark, scratch):
    day = 86_400
    # Made-up messages: the second file brings late, repeated and unusable ones.
    batches = [
        [f"1,10,5,{day}", f"2,10,5,{day + 5}", f"1,20,5,{day}", f"1,10,5,{day}", f"3,30,4,{2 * day - 1}"],
        [f"2,20,5,{day}", f"3,20,5, {day} ", f"2,10,5,{day}", "9,30,4,-1", "9,30,4,", "9,30,4", "x,30,4,5", "4,50,,0"],
        ["4,60,1,0"],
    ]
    for n, values in enumerate(batches):
        rows = [("ratings", 0, n * 100 + k, None, None, v) for k, v in enumerate(values)]
        spark.createDataFrame(rows, schemas.RATING_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        messages = spark.readStream.schema(schemas.RATING_MESSAGES).parquet(f"{scratch}/in")
        charts.start_daily_charts(messages, f"{scratch}/out", 2, {"availableNow": True}).awaitTermination()
    rows = charts.daily_charts(spark, f"{scratch}/out", small_catalog(spark)).collect()
    assert sorted((str(r["day"]), r["rank"], r["movie_id"], r["title"], r["n_users"]) for r in rows) == [
        ("1970-01-01", 1, 50, None, 1), ("1970-01-01", 2, 60, "F", 1),
        ("1970-01-02", 1, 20, "B", 3), ("1970-01-02", 2, 10, "A", 2),
    ]

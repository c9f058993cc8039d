"""Filled-up lists, hold-out evaluation, model documents, CSV folders, and the
compaction of a stream's user state, on rows checked by hand."""

from __future__ import annotations

import os

from reelsim import schemas
from reelsim.plans import model_store, popular, training
from reelsim.sources.store import TableStore
from tests.fixtures import small_catalog, small_ratings

UPDATES = "user_id bigint, movie_list array<bigint>, recommend_list array<bigint>, recs array<struct<movie_id:bigint,title:string>>"


def test_lists_go_on_with_the_most_rated_unseen_movies(spark):
    users = spark.createDataFrame([(1, 0), (2, 2), (3, 3), (4, 0)], "user_id bigint, n_listed bigint")
    taken = spark.createDataFrame([(1, 10), (1, 30), (2, 20), (4, 10), (4, 20), (4, 30), (4, 40)], "user_id bigint, movie_id bigint")
    # Movie 50 has most raters but no catalog entry; 20 and 30 are tied.
    raters = spark.createDataFrame([(50, 9), (10, 4), (30, 3), (20, 3), (40, 2)], "movie_id bigint, n_raters bigint")
    rows = popular.popular_unseen(users, taken, raters, small_catalog(spark), 3).collect()
    assert sorted((r["user_id"], r["rank"], r["movie_id"], r["title"]) for r in rows) == [
        (1, 1, 20, "B"), (1, 2, 40, "D"), (2, 3, 10, "A")
    ]


def test_documents_are_equal_in_every_format(spark, scratch):
    neighbors, item_stats = training.train_model(small_ratings(spark), small_catalog(spark), 2, 1, 3)
    documents = model_store.model_documents(neighbors, item_stats)
    found = []
    for fmt in ("json", "orc"):
        store = TableStore(spark, f"{scratch}/{fmt}", fmt)
        for _ in range(2):
            store.write("documents", documents)
        found.append(sorted(store.read("documents", schemas.MODEL_DOCUMENTS).collect()))
    assert found[0] == found[1]
    by_id = {r["movie_id"]: r for r in found[0]}
    assert by_id[40]["neighbors"] == []
    # Movie 50 is a neighbour of 30 without an average row.
    assert all(n["movie_id"] != 50 for r in found[0] for n in r["neighbors"])

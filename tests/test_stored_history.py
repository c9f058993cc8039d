"""Uploads that arrive one after another, and counts kept between them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelsim.functions.text import csv_fields
from reelsim.operators import pairs as P
from reelsim.operators import stats
from reelsim.plans import ingest
from reelsim.plans.lineage import written
from reelsim.plans.store_location import store_for

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
LINES = "file_name string, line_no bigint, line string"


def tables_with(spark, folder, uploads, catalog=()):
    """A table folder with two users' ratings of movies 1 to 3, made up here."""
    history = [(u, m, 4.0, 100) for u in (1, 2) for m in (1, 2, 3)]
    spark.createDataFrame(history, RATINGS).write.parquet(f"{folder}/movie_ratings.parquet")
    spark.createDataFrame([(1, "One", "Drama")], "movie_id bigint, title string, genres string").write.parquet(
        f"{folder}/movies.parquet")
    for name, lines in (("rating_uploads", uploads), ("catalog_uploads", catalog)):
        rows = [("f.csv", k, line) for k, line in enumerate(["header", *lines], start=1)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_second_ingest_keeps_the_first(spark, scratch):
    store = f"{scratch}/store"
    first = tables_with(spark, f"{scratch}/a", ["9,777,5,200"], ["50,Fifty,Comedy"])
    second = tables_with(spark, f"{scratch}/b", ["9,888,3,200"], ["1,One (fixed),Drama"])
    ingest.rating_file_ingest(spark, first, store)
    merged = ingest.rating_file_ingest(spark, second, store).collect()
    assert {r["movie_id"] for r in merged} == {1, 2, 3, 777, 888}
    assert len(merged) == 8
    assert sorted(ingest.rating_file_ingest(spark, second, store).collect()) == sorted(merged)
    ingest.catalog_file_ingest(spark, first, store)
    catalog = ingest.catalog_file_ingest(spark, second, store).collect()
    assert {(r["movie_id"], r["title"]) for r in catalog} == {(1, "One (fixed)"), (50, "Fifty")}


@pytest.mark.parametrize("thresholds", [(2, 3), (3, 2), (2, 2)])
def test_stored_counts_follow_the_threshold(spark, scratch, thresholds):
    store = f"{scratch}/store"
    folder = tables_with(spark, f"{scratch}/a", ["3,2,5,200", "3,3,5,200"])
    ingest.incremental_cooccurrence_update(spark, folder, thresholds[0], store)
    got = ingest.incremental_cooccurrence_update(spark, folder, thresholds[1], store)
    # Movie 1 has raters 1 and 2; movies 2 and 3 also have rater 3.
    want = {(2, 3, 3, 3, 3)}
    if thresholds[1] == 2:
        want |= {(1, 2, 2, 2, 3), (1, 3, 2, 2, 3)}
    assert {tuple(r[c] for c in P.PAIR_COLUMNS) for r in got.collect()} == {
        tuple(dict(zip(["movie_id", "neighbor_id", "n_common", "n_a", "n_b"], w))[c] for c in P.PAIR_COLUMNS)
        for w in want
    }


def test_fields_of_any_length(spark):
    long = "x" * 100_000
    row = spark.createDataFrame([(f'1,{long},"a,b"',)], "line string").select(csv_fields(F.col("line"))).first()
    assert row[0] == ["1", long, '"a,b"']


def test_hot_movie_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(200_000, numPartitions=8)
        pairs = written(ids.select(F.col("id").alias("user_id"), F.when(F.col("id") % 3 < 2, 1).otherwise(
            F.col("id") % 500).cast("bigint").alias("movie_id")))
        joined = stats.attach_rater_counts(pairs, written(stats.item_raters(pairs)))
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_tables_in_another_format(spark, scratch):
    store = store_for(spark, "any", scratch, "orc")
    rows = spark.createDataFrame([(1, None), (2, " padded ")], "movie_id bigint, title string")
    store.write("titles", rows)
    assert Counter(store.read("titles", rows.schema).collect()) == Counter(rows.collect())

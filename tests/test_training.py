"""Neighbour training: hand-checked values, golden values, edge cases and
properties of the blocked pair join."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.operators import pair_counts
from reelsim.operators import pairs as P
from reelsim.operators import reshape, stats
from reelsim.plans import training
from reelsim.plans.training import train_neighbors
from tests.fixtures import golden_ratings, small_ratings


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_small_neighbours_by_hand(spark):
    got = rows(
        train_neighbors(small_ratings(spark), min_raters=3, min_common=2, top_k=3),
        "movie_id", "neighbor_id", "n_common", "jaccard", "rank",
    )
    assert got == [
        (10, 20, 3, 0.6, 1),
        (10, 40, 2, 0.5, 2),
        (10, 50, 2, 0.5, 3),
        (20, 30, 3, 0.75, 1),
        (20, 50, 2, 0.5, 2),
        (30, 50, 2, 2 / 3, 1),
    ]


@pytest.mark.parametrize("block", [1, 2, 3])
def test_blocked_pair_join_is_exact(spark, block):
    """Tiny blocks split every user into several blocks; the pairs found must
    be exactly the unsplit ones."""
    ratings = small_ratings(spark)
    pairs = stats.rated_pairs(ratings)
    want = rows(P.corated_pairs(P.blocked_items(pairs)), "user_id", "movie_id", "neighbor_id")
    got = rows(
        P.corated_pairs(P.blocked_items(pairs, block=block)), "user_id", "movie_id", "neighbor_id"
    )
    assert got == want
    assert len(want) == sum(d * (d - 1) // 2 for d in [4, 4, 3, 2, 2])
    blocked = train_neighbors(ratings, 3, 2, 3, block=block)
    assert rows(blocked, "movie_id", "neighbor_id", "jaccard") == rows(
        train_neighbors(ratings, 3, 2, 3), "movie_id", "neighbor_id", "jaccard"
    )


def test_tasks_follow_from_the_rating_rows(spark, monkeypatch):
    """However many ratings there are, one task gets a fixed number of them, and
    of a movie's raters as well."""
    ratings = small_ratings(spark)
    columns = ["user_id", "movie_id", "n_raters", "n_blocks", "blk"]
    want = rows(training.rated_items(ratings), *columns)
    monkeypatch.setattr(training, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(P, "RATERS_TOGETHER", 1)
    items = training.rated_items(ratings)
    assert items.rdd.getNumPartitions() == ratings.count()
    assert rows(items, *columns) == want


def test_golden_neighbours(spark):
    got = rows(train_neighbors(golden_ratings(spark)), "movie_id", "neighbor_id", "jaccard", "rank")
    anchor = [r for r in got if r[0] == 1210]
    assert anchor == [
        (1210, 1270, 138 / 305, 2),
        (1210, 1291, 112 / 252, 3),
        (1210, 1580, 127 / 280, 1),
    ]
    assert sorted(r[1] for r in got if r[0] == 1270) == [1291, 1580]


def test_symmetric_lists_lower_ids(spark):
    got = rows(
        train_neighbors(small_ratings(spark), 3, 2, 3, symmetric=True), "movie_id", "neighbor_id"
    )
    assert (20, 10) in got and (30, 20) in got


def _multi(spark, counts):
    rows_ = [(1, m, 3.0, 1) for m, k in counts.items() for _ in range(k)]
    return spark.createDataFrame(rows_, schemas.MOVIE_RATINGS)


def test_row_counting_reproduces_repeated_row_scores(spark):
    scored = P.jaccard_scores(P.row_count_pairs(_multi(spark, {10: 2, 20: 2}), 1))
    got = {(r.movie_id, r.neighbor_id): r.jaccard for r in scored.collect()}
    assert got[(10, 20)] == 0.0
    assert got[(10, 10)] == pytest.approx(1 / 3)
    assert got[(20, 20)] == pytest.approx(1 / 3)
    scored = P.jaccard_scores(P.row_count_pairs(_multi(spark, {10: 3, 20: 2}), 1))
    got = {(r.movie_id, r.neighbor_id): r.jaccard for r in scored.collect()}
    assert got[(10, 20)] == -6.0


def test_distinct_counting_collapses_repeats(spark):
    got = rows(train_neighbors(_multi(spark, {10: 3, 20: 2}), 1, 1, 3), "movie_id", "neighbor_id", "jaccard")
    assert got == [(10, 20, 1.0)]


def test_rating_values_do_not_change_neighbours(spark):
    ratings = small_ratings(spark)
    flipped = ratings.withColumn("rating", 6.0 - F.col("rating")).withColumn("ts", F.lit(None).cast("bigint"))
    assert rows(train_neighbors(flipped, 3, 2, 3), "movie_id", "neighbor_id", "jaccard") == rows(
        train_neighbors(ratings, 3, 2, 3), "movie_id", "neighbor_id", "jaccard"
    )


def test_partition_count_does_not_change_neighbours(spark):
    ratings = golden_ratings(spark)
    base = rows(train_neighbors(ratings), "movie_id", "neighbor_id", "jaccard", "rank")
    spread = rows(train_neighbors(ratings.repartition(7)), "movie_id", "neighbor_id", "jaccard", "rank")
    assert base == spread


def test_empty_history_gives_typed_empty_model(spark):
    empty = spark.createDataFrame([], schemas.MOVIE_RATINGS)
    out = train_neighbors(empty)
    assert out.count() == 0
    assert out.columns == ["movie_id", "neighbor_id", "n_common", "jaccard", "rank"]


def test_wide_round_trip_keeps_short_lists(spark):
    neighbors = train_neighbors(small_ratings(spark), 3, 2, 3)
    wide = reshape.neighbors_wide(neighbors, 3)
    by_anchor = {r.popular_id: r for r in wide.collect()}
    assert by_anchor[30].item_2 is None and by_anchor[30].item_1._1 == 50
    back = rows(reshape.neighbors_unpivot(wide), "movie_id", "neighbor_id", "jaccard", "rank")
    assert back == rows(neighbors, "movie_id", "neighbor_id", "jaccard", "rank")


def test_training_plan_has_no_python_or_cartesian_step(spark):
    plan = train_neighbors(golden_ratings(spark))._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_minhash_meets_its_accuracy_bounds(spark, tables_root):
    """Against brute-force exact scores: every row is a real supported pair,
    estimates are close, and clearly better pairs are found."""
    import os
    from collections import defaultdict

    from reelsim.plans import training

    folder = os.path.join(tables_root, "sf0.01")
    approx = {(r.movie_id, r.neighbor_id): r.jaccard for r in training.minhash_item_neighbors(spark, folder).collect()}
    exact = {(r.movie_id, r.neighbor_id): r.jaccard for r in training.jaccard_scores(spark, folder).collect()}
    per_anchor = defaultdict(list)
    for (a, _), j in exact.items():
        per_anchor[a].append(j)
    kth = {a: (sorted(v, reverse=True)[2] if len(v) >= 3 else 0.0) for a, v in per_anchor.items()}
    assert approx and all(k in exact for k in approx)
    assert sum(abs(j - exact[k]) <= 0.05 for k, j in approx.items()) >= 0.99 * len(approx)
    clear = [k for k, j in exact.items() if j > kth[k[0]] + 0.1]
    assert sum(k in approx for k in clear) >= 0.95 * len(clear)
    assert sum(exact[k] >= kth[k[0]] - 0.1 for k in approx) >= 0.95 * len(approx)
    counts = defaultdict(int)
    for a, _ in approx:
        counts[a] += 1
    assert max(counts.values()) <= 3


def test_hot_movie_is_split_when_counts_are_attached(spark, scratch):
    """A movie that a third of all rows name doesn't stay in one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # several tasks read the pairs
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    ratings = spark.range(60_000).selectExpr(
        "id user_id", "if(id % 3 = 0, 1, id % 997) movie_id", "4.0D rating", "id ts")
    ratings.repartition(8).write.parquet(f"{scratch}/movie_ratings.parquet")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        counted = training.attach_rater_counts(spark, scratch)
        assert len(counted.collect()) == 60_000
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("condition", ["lower", "different"])
def test_pair_counts_take_more_tasks_for_more_pairs(spark, monkeypatch, condition):
    """The tasks follow from the pairs, however small the rows are, and the
    counts stay the same, also when users and movies are split."""
    pairs = spark.range(40).selectExpr("id AS user_id", "explode(sequence(1 + id % 3, 60L)) AS movie_id")
    raters = stats.item_raters(pairs)
    monkeypatch.setattr(P, "PAIRS_COUNTED", 10_000)
    monkeypatch.setattr(P, "PAIRS_MERGED", 2_000)
    counts = P.pair_cooccurrence(P.blocked_items(pairs, raters, 7), 20, condition=condition)
    assert counts.rdd.getNumPartitions() >= 40 * 57 * 58 / 2 / 2_000
    seen = {u: set(range(1 + u % 3, 61)) for u in range(40)}
    n = {m: sum(m in s for s in seen.values()) for m in range(1, 61)}
    want = sorted(
        (a, b, sum(a in s and b in s for s in seen.values()), n[a], n[b])
        for a in n for b in n if n[a] >= 20 and (a < b or (condition == "different" and a != b)))
    assert rows(counts, *P.PAIR_COLUMNS) == want


def test_a_movie_with_many_raters_is_counted_in_parts():
    """Each neighbour is always in one part, and the parts together have all pairs."""
    many = 3 * pair_counts.RATERS_PER_PART
    of = {"user_id": [u for u in (1, 2) for _ in range(50)], "low": [0] * 100, "high": [0] * 100,
          "movie_id": [*range(50)] * 2, "blk": [0] * 100, "n_raters": [many] * 100}
    batches = pa.table(of).to_batches(max_chunksize=7)
    counted = pa.Table.from_batches(pair_counts.pair_counter(1, 1, False)(batches))
    found = []
    for part in range(4):
        some = counted.filter(pc.equal(counted["part"], part))
        assert 0 in some["movie_id"].to_pylist()
        for batch in pair_counts.merge_counts(some.to_batches(), 2):
            found += [tuple(row.values()) for row in batch.to_pylist()]
    assert sorted(found) == [(a, b, 2, many, many) for a in range(50) for b in range(a + 1, 50)]

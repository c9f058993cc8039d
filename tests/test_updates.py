"""Stored figures and lists after new ratings, and neighbours from samples."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelsim.operators import rater_samples, stats
from reelsim.plans import movie_stats, training

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def test_replaced_ratings_leave_the_sums(spark):
    covered = spark.createDataFrame([(1, 10, 4.0, 5), (2, 10, 1.0, 5), (3, 10, None, 5), (4, 20, 2.0, 5)], RATINGS)
    incoming = spark.createDataFrame(
        [(1, 10, 2.0, 6), (2, 10, 5.0, 4), (3, 10, 3.0, 9), (4, 20, None, 8), (5, 20, 1.0, None), (5, 20, 1.0, None)], RATINGS)
    new, replaced = movie_stats.changed_rows(covered, incoming)
    assert {tuple(r) for r in new.collect()} == {(1, 10, 2.0, 6), (3, 10, 3.0, 9), (4, 20, None, 8), (5, 20, 1.0, None)}
    assert {tuple(r) for r in replaced.collect()} == {(1, 10, 4.0, 5), (3, 10, None, 5), (4, 20, 2.0, 5)}
    again = movie_stats.changed_rows(covered.unionByName(new), incoming)
    assert again[0].count() == again[1].count() == 0


def test_loading_the_same_files_again_changes_nothing(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    runs = [sorted(movie_stats.update_movie_stats(spark, folder, scratch).collect()) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]


EXACT_SCORES_SQL = """WITH p AS (SELECT DISTINCT user_id, movie_id FROM partner_ratings),
n AS (SELECT movie_id, count(*) AS n FROM p GROUP BY movie_id),
c AS (SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS c
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_id, neighbor_id, c / (x.n + y.n - c) AS jaccard
FROM c JOIN n x USING (movie_id) JOIN n y ON y.movie_id = neighbor_id WHERE c >= 3 AND x.n >= 200"""


@pytest.mark.parametrize("wide", [rater_samples.WIDE, 40])
def test_sampled_neighbours_are_close(spark, tables_root, wide):
    folder = os.path.join(tables_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW partner_ratings AS SELECT * FROM '{folder}/partner_ratings.parquet'")
    exact = {(a, b): j for a, b, j in con.execute(EXACT_SCORES_SQL).fetchall()}
    by_anchor = {}
    for (a, _), j in exact.items():
        by_anchor.setdefault(a, []).append(j)
    third = {a: sorted(js)[-3] if len(js) > 2 else 0 for a, js in by_anchor.items()}
    if wide == rater_samples.WIDE:
        rows = training.partner_item_neighbors(spark, folder).collect()
    else:
        pairs = stats.rated_pairs(spark.read.parquet(f"{folder}/partner_ratings.parquet"))
        rows = rater_samples.sampled_neighbors(pairs, stats.item_raters(pairs), 200, 3, 3, wide=wide).collect()
    found = {(r["movie_id"], r["neighbor_id"]): r["jaccard"] for r in rows}
    assert len(found) == len(rows) and set(found) <= set(exact)
    assert sum(abs(j - exact[k]) <= 0.05 for k, j in found.items()) >= 0.99 * len(found)
    assert sum(exact[k] >= third[k[0]] - 0.1 for k in found) >= 0.95 * len(found)
    strong = [k for k, j in exact.items() if j > third[k[0]] + 0.1]
    assert sum(k in found for k in strong) >= 0.95 * len(strong)
    full = [a for a, j in third.items() if j >= 0.2]
    assert full and sum(sum(k[0] == a for k in found) == 3 for a in full) >= 0.95 * len(full)

"""Sketches of word-pair sets and the near duplicates found with them.

All texts here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from reelsim.llm import sketches
from tests.llm.test_corpus import DOCS, docs, edited, linked, no_docs, prose, texts  # fixtures among them


def test_near_duplicates_equal_brute_force(docs, no_docs, texts):
    want = {k: (size, root, root == k) for k, (size, root) in linked(texts, 2, 80).items()}
    assert {r[0]: tuple(r[1:]) for r in sketches.near_duplicates(docs).collect()} == want
    assert sketches.near_duplicates(no_docs).count() == 0


def test_split_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BUCKET_SETS", 8)
    texts = {k: edited(prose(k % 2, 80), k, k % 7) for k in range(120)}
    docs = spark.createDataFrame([(k, t, "en", "s", "f", "p") for k, t in texts.items()], DOCS)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in sketches.near_duplicates(docs).collect()}
    assert got == linked(texts, 2, 80)


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 0.95])
def test_likely_similarity(similarity):
    rng, pairs, n = np.random.default_rng(1), 200, 300
    common = round(2 * n * similarity / (1 + similarity))
    grams = rng.integers(0, 1 << 63, (pairs, 2 * n - common), dtype=np.uint64)
    row, size = np.repeat(np.arange(pairs), n), np.full(pairs, n)
    a = sketches.sketch_sets(row, grams[:, :n].ravel(), pairs)
    b = sketches.sketch_sets(row, grams[:, -n:].ravel(), pairs)
    found = sketches.likely_similarity(a, b, size, size)
    assert abs(found.mean() - similarity) < 0.01 and found.std() < 0.05


def test_sketch_of_a_union_is_the_maximum():
    grams = np.random.default_rng(2).integers(0, 1 << 63, 500, dtype=np.uint64)
    whole, left, right = (
        sketches.sketch_sets(np.zeros(len(g), np.int64), g, 1) for g in (grams, grams[:300], grams[200:]))
    assert (whole == np.maximum(left, right)).all()

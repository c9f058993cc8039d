"""Finding benchmark passages in training documents by spaced seeds.

A mask picks some of the words of a short window and skips the others.  Two
windows whose picked words agree get the same hash, whatever the skipped words
are, so a changed word hides a passage from some windows and masks but not from
all.  Where a document and a benchmark item share a hash, their words are
compared along the same alignment in both directions, and a long enough
stretch of mostly equal words is a leak.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm.tables import documents
from reelsim.llm.words import BASE, Words, combine, hash_words, slices

# Positions that each mask compares: five words each.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7))
# A leak has at least so many equal words, or all of a shorter item ...
LEAK_WORDS = 12
# ... which are at least this share of the aligned stretch.
SIMILARITY = Fraction(4, 5)
# Benchmark words that are searched for in one pass over the documents.
PASS_WORDS = 1 << 22
# Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
FILTER_BITS = 22

Seeds = tuple[np.ndarray, np.ndarray]

LEAKS = "doc_id bigint, item_id bigint, n_equal bigint, similarity double"
LEAKS_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_equal", pa.int64()), ("similarity", pa.float64()),
])


@dataclass
class SeedIndex:
    """Hashes of all windows of the benchmark items, sorted per mask."""

    item_ids: list[int | None]
    words: Words
    # For each mask the hashes and places of all windows, the same of those that
    # don't repeat the window before them, and a filter of the hashes.
    seeds: list[tuple[Seeds, Seeds, np.ndarray]]


def _windows(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window that lies in one text."""
    hashes = combine(words.hashes, mask)
    places = np.flatnonzero(words.rows[:len(hashes)] == words.rows[max(mask):])
    return hashes[places], places


def _repeated(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a window equals the one that starts a word earlier."""
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (places[1:] == places[:-1] + 1)
    return again


def build_index(item_ids: list[int | None], texts: list[str | None]) -> SeedIndex:
    words, seeds = hash_words(pa.array(texts, pa.string()), SEPARATORS), []
    for mask in MASKS:
        hashes, places = _windows(words, mask)
        again = _repeated(hashes, places)
        order = np.argsort(hashes, kind="stable")
        new = order[~again[order]]
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - FILTER_BITS)] = True
        seeds.append(((hashes[order], places[order]), (hashes[new], places[new]), present))
    return SeedIndex(item_ids, words, seeds)


def _alignments(index: SeedIndex, words: Words) -> np.ndarray:
    """(row, item, shift) under which a document's and an item's windows have
    the same hash; some repeat.

    Where both windows repeat the ones before them, those have the same shift.
    A run of one word thus meets another run once for each shift, not once for
    each pair of places."""
    found = [np.zeros((0, 3), np.int64)]
    for mask, (every, new, present) in zip(MASKS, index.seeds):
        own, at = _windows(words, mask)
        maybe = present[own >> np.uint64(64 - FILTER_BITS)]
        again = _repeated(own, at)
        for (hashes, places), chosen in ((every, maybe & ~again), (new, maybe & again)):
            low = np.searchsorted(hashes, own[chosen], side="left")
            n = np.searchsorted(hashes, own[chosen], side="right") - low
            place = np.repeat(at[chosen], n)
            other = places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            found.append(np.stack([words.rows[place], index.words.rows[other], place - other], axis=1))
    return np.concatenate(found)


def _overlaps(index: SeedIndex, words: Words) -> np.ndarray:
    """(row, item, shift, low, high) of the alignments, with the item's words that
    lie beside the document; longest first.

    Of alignments that put the same words beside an item's, one is enough."""
    row, item, shift = _alignments(index, words).T
    low = np.maximum(index.words.first[item], words.first[row] - shift)
    high = np.minimum(index.words.first[item + 1], words.first[row + 1] - shift)
    n = len(words.hashes)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:n])])
    stretch = (sums[high + shift] - sums[low + shift]) * powers[n - low - shift]
    order = np.lexsort((stretch, low, low - high, item, row))
    keys = np.stack([row, item, low, high, stretch.view(np.int64)])[:, order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.stack([row, item, shift, low, high], axis=1)[order[new]]


def _best_stretch(equal: np.ndarray) -> tuple[int, float]:
    """Among all stretches of which equal words make up ``SIMILARITY``, the one
    with most equal words: their number and share."""
    part, whole = SIMILARITY.as_integer_ratio()
    places = np.flatnonzero(equal)
    if not len(places):
        return 0, 0.0
    # A stretch has the share if this balance is no lower behind it than before it.
    balance = np.concatenate([[0], np.cumsum(np.where(equal, whole - part, -part))])
    lowest = np.minimum.accumulate(balance[places])
    ends = places + 1
    # The earliest equal word from which the stretch up to each end has the share.
    first = np.searchsorted(-lowest, -balance[ends])
    n = np.arange(1, len(places) + 1) - first
    share = n / (ends - places[first])
    best = np.lexsort((share, n))[-1]
    return int(n[best]), float(share[best])


def search(index: SeedIndex, column: pa.Array) -> Iterator[tuple[int, int, int, float]]:
    """(row, item, equal words, similarity) of every leak in a text column; of
    several alignments with one item the one with most equal words."""
    words, best = hash_words(column, SEPARATORS), {}
    for row, item, shift, low, high in _overlaps(index, words).tolist():
        size = int(index.words.first[item + 1] - index.words.first[item])
        needed = min(LEAK_WORDS, ceil(SIMILARITY * size))
        if high - low < needed or (high - low, 1.0) <= best.get((row, item), (0, 0.0)):
            continue  # even equal words throughout wouldn't change the result
        equal = index.words.hashes[low:high] == words.hashes[low + shift:high + shift]
        n, similarity = _best_stretch(equal)
        if n >= needed and (n, similarity) > best.get((row, item), (0, 0.0)):
            best[row, item] = n, similarity
    for (row, item), (n, similarity) in sorted(best.items()):
        yield row, item, n, similarity


def benchmark_passes(benchmark: DataFrame, words: int = PASS_WORDS) -> Iterator[SeedIndex]:
    """The benchmark in parts of bounded size, each an index to search for."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2 + 1
        if size >= words:
            yield build_index(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield build_index(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it quotes.

    Case and punctuation don't count.  Null and empty texts hold no leak, nor
    do items of fewer than five words match anything.  Rows that share an id
    are searched each by itself."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    leaks = spark.createDataFrame([], LEAKS)
    for index in benchmark_passes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def scan(batches, shared=shared):
            for batch in batches:
                for part in slices(batch, 1):
                    ids = part[0].to_pylist()
                    found = [
                        {"doc_id": ids[row], "item_id": shared.value.item_ids[item],
                         "n_equal": n, "similarity": similarity}
                        for row, item, n, similarity in search(shared.value, part[1])
                    ]
                    if found:
                        yield pa.RecordBatch.from_pylist(found, LEAKS_ARROW)

        leaks = leaks.unionByName(rows.mapInArrow(scan, LEAKS))
    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, all columns unchanged."""
    text = docs.columns.index("text")
    for index in benchmark_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches, shared=shared):
            for batch in batches:
                for part in slices(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, *_ in search(shared.value, part[text])]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )

"""Counting pairs of movies within sorted rows of users.

A join would make one row per user and pair of movies, and there are many times
more of these than ratings.  Here a task lays out the pairs of some thousand
rows at a time as an array, sorts it, and counts equal pairs.

The counts of a movie's neighbours travel together, as one binary value.  Those
of a movie with many raters are dealt over several parts, each neighbour always
to the same one, so that no task has to merge all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Rated rows that are laid out together, and the pairs counted at a time.
ROWS_TOGETHER = 200_000
PAIRS_AT_ONCE = 4_000_000
ROWS_PER_BATCH = 100_000
# A movie has one part for each of this many raters.
RATERS_PER_PART = 20_000

GROUP = ["user_id", "low", "high"]
COUNTED = "movie_id bigint, part bigint, n_a bigint, neighbors binary"
MERGED = "movie_id bigint, neighbor_id bigint, n_common bigint, n_a bigint, n_b bigint"


def pair_counter(min_raters: int, min_partner_raters: int, either: bool):
    """A function for ``mapInArrow``.  Its rows ``(user_id, low, high, movie_id,
    blk, n_raters)`` are sorted by the first four columns.

    Every pair is counted once, under its lower id.  That movie has to be the
    anchor, unless ``either`` of the two may be.

    The rows of one user and two of its blocks, ``low`` and ``high``, are a
    group.  Each movie of one block is paired with those of the other, or if
    both are the same block, with the others in it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            if sum(part.shape[1] for part in held) < ROWS_TOGETHER:
                continue
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
            whole = last[-1] + 1 if len(last) else 0  # the last group may go on
            yield from counted(rows[:, :whole])
            held = [rows[:, whole:]]
        if held:
            yield from counted(np.concatenate(held, axis=1))

    def counted(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = rows.shape[1]
        if not size:
            return
        _, low, high, movie, blk, n_raters = rows
        new = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
        bounds = np.concatenate([[0], new, [size]])
        anchor, partner = n_raters >= min_raters, n_raters >= min_partner_raters
        # Each row is paired with the later ones of its group.
        later = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size) - 1
        if not either:
            later[~anchor] = 0
        before = np.concatenate([[0], np.cumsum(later)])
        ids, code = np.unique(movie, return_inverse=True)
        raters = np.empty(len(ids), np.int64)
        raters[code] = n_raters
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)
        at = 0
        while at < size:
            end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
            left = np.repeat(np.arange(at, end), later[at:end])
            right = np.arange(before[at], before[end]) - before[left] + left + 1
            if high[at:end].any():
                apart = (low[left] == high[left]) | (blk[left] != blk[right])
                left, right = left[apart], right[apart]
            listed = anchor[left] & partner[right]
            if either:
                listed |= anchor[right] & partner[left]
            keys = code[left[listed]] * len(ids) + code[right[listed]]
            at = end
            if not len(keys):
                continue
            keys.sort()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            a, b = np.divmod(keys[first], len(ids))
            neighbors = np.stack([ids[b], raters[b], np.diff(first, append=len(keys))], axis=1)
            part = spread[b] % (raters[a] // RATERS_PER_PART + 1)
            yield from packed(ids[a], part, raters[a], neighbors)

    return count


def packed(movie: np.ndarray, part: np.ndarray, n_a: np.ndarray, neighbors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each movie and part, from rows sorted by movie."""
    order = np.lexsort([part, movie]) if part.any() else slice(None)
    movie, part, n_a, neighbors = movie[order], part[order], n_a[order], np.ascontiguousarray(neighbors[order])
    first = np.flatnonzero(np.concatenate([[True], (movie[1:] != movie[:-1]) | (part[1:] != part[:-1])]))
    offsets = np.append(first, len(movie)).astype(np.int32) * neighbors.strides[0]
    values = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(neighbors)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(movie[first]), pa.array(part[first]), pa.array(n_a[first]), values],
        names=["movie_id", "part", "n_a", "neighbors"],
    )


def merge_counts(batches: Iterable[pa.RecordBatch], min_common: int) -> Iterator[pa.RecordBatch]:
    """The summed counts of the pairs that reach ``min_common``, from the rows of
    ``pair_counter``.  All rows of a movie and part are in one task."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    values = rows["neighbors"].to_pylist()
    neighbor, n_b, n = np.frombuffer(b"".join(values), np.int64).reshape(-1, 3).T
    of_row = np.repeat(np.arange(len(values)), [len(value) // 24 for value in values])
    movies, code = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    raters = np.empty(len(movies), np.int64)
    raters[code] = rows["n_a"].to_numpy()
    ids, neighbor_code = np.unique(neighbor, return_inverse=True)
    neighbor_raters = np.empty(len(ids), np.int64)
    neighbor_raters[neighbor_code] = n_b
    keys = code[of_row] * len(ids) + neighbor_code
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    n_common = np.add.reduceat(n[order], first)
    enough = n_common >= min_common
    first, n_common = first[enough], n_common[enough]
    a, b = np.divmod(keys[first], len(ids))
    for start in range(0, len(first), ROWS_PER_BATCH):
        some = slice(start, start + ROWS_PER_BATCH)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (
                movies[a[some]], ids[b[some]], n_common[some], raters[a[some]], neighbor_raters[b[some]])],
            names=["movie_id", "neighbor_id", "n_common", "n_a", "n_b"],
        )

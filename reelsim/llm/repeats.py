"""Removing long byte strings that an earlier document already has.

Suffixes are compared where they can match.  A rule that looks at nothing but
the 50 bytes of a window picks one of its 16-byte grams, so equal windows pick
equal grams.  Grams that two different texts pick lead their surroundings to
the same task.  There the surroundings of many grams form one enhanced suffix
array.  A scan with a stack over the common prefixes of neighbouring suffixes
gives its intervals: all places that share a prefix.  An interval whose places
have different bytes on their left can't be extended and is a maximal repeat.
Each place of a repeat that also lies in an earlier document loses its bytes.

Copies of a whole text are settled by a hash of the text beforehand, and equal
surroundings where they are read, so a passage that very many documents share
reaches its task only about once from each part of the corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm.tables import documents, stored, texts
from reelsim.llm.words import BASE, _powers, mix, slices, text_buffer

LENGTH = 50
GRAM = 16
# Bytes of surroundings that one suffix array holds.
ARRAY_BYTES = 1 << 21
SLICE = 1 << 18
# Bytes of surroundings among which equal ones are merged before the shuffle.
MERGE_BYTES = 1 << 24

BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
BLOCKS = "gram bigint, doc_id bigint, start int, size int, bytes binary"
BLOCK_NAMES = ["gram", "doc_id", "start", "size", "bytes"]
SPANS = "doc_id bigint, start int, size int"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """Divide the windows of all rows into blocks that pick the same gram.

    Returns, for each block: its row, where its first window starts, where its
    last window ends, and the hash of its gram."""
    n = len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    up, down = _powers(1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[gram:] - sums[:-gram]) * down[:n - gram + 1])
    # Ties go to the leftmost gram, whose place is in the low bits.
    bits = np.uint64(n.bit_length())
    keyed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    picked = (_least(keyed, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(picked)), side="right") - 1
    inside = np.arange(len(picked)) + length <= offsets[row + 1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (picked[1:] != picked[:-1]) | (row[1:] != row[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (picked[1:] != picked[:-1]) | (row[1:] != row[:-1])
    start, end = np.flatnonzero(first), np.flatnonzero(last) + length
    return row[start], start, end, hashes[picked[start]]


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For every place the rank of the ``length`` bytes from there.

    Ranks of neighbouring strings side by side give the rank of a longer one:
    of three if they fit into 64 bits, else of two."""
    ranks, reach = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64), 1
    while reach < 8 and 2 * reach <= length:
        ranks = ranks[:-reach] << np.uint64(8 * reach) | ranks[reach:]
        reach *= 2
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    while reach < length:
        bits = int(ranks.max()).bit_length()
        several = 3 if 3 * bits <= 64 else 2
        ahead = min(several * reach, length) - reach
        n, joined = len(ranks) - ahead, ranks[:len(ranks) - ahead]
        for step in sorted({min(reach, ahead), ahead}):
            joined = joined << np.uint64(bits) | ranks[step:step + n]
        ranks = np.unique(joined, return_inverse=True)[1].astype(np.uint64)
        reach += ahead
    return ranks[:len(data)].astype(np.int64)


def _by_rest(data: np.ndarray, ends: np.ndarray, at: np.ndarray, run: np.ndarray, reach: int) -> np.ndarray:
    """Suffix order of the places ``at``.  ``run`` numbers their first ``reach``
    bytes in order, by the first index of each run.  The end of a text comes
    before any byte."""
    rank, open_ = run.copy(), np.arange(len(at))
    while len(open_):
        code = np.zeros(len(open_), np.int64)
        for step in range(reach, reach + 6):
            place = at[open_] + step
            inside = place < ends[at[open_]]
            code = code << 9 | np.where(inside, data[np.where(inside, place, 0)].astype(np.int64) + 1, 0)
        order = np.lexsort((code, rank[open_]))
        open_, code = open_[order], code[order]
        old = rank[open_]
        new_run = np.concatenate([[True], old[1:] != old[:-1]])
        new = new_run | np.concatenate([[True], code[1:] != code[:-1]])
        index = np.arange(len(open_))
        first = np.maximum.accumulate(np.where(new, index, 0))
        rank[open_] = old + first - np.maximum.accumulate(np.where(new_run, index, 0))
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone & (code & 511 > 0)]
        reach += 6
    return np.argsort(rank, kind="stable")


def _common(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray, known: int) -> np.ndarray:
    """How many bytes the texts share from ``a`` and ``b`` on; ``known`` are equal."""
    size, room = np.full(len(a), known), np.minimum(ends[a] - a, ends[b] - b)
    going = np.arange(len(a))
    while len(going):
        going = going[size[going] < room[going]]
        going = going[data[a[going] + size[going]] == data[b[going] + size[going]]]
        size[going] += 1
    return size


def _intervals(common: np.ndarray) -> np.ndarray:
    """Rows (size, first, end) of all common-prefix intervals; ``common`` holds what
    each suffix shares with the next one."""
    found, stack = [], []
    for end, shared in enumerate([*common.tolist(), 0], 1):
        first = end - 1
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            found.append((size, first, end))
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All strings of at least ``length`` bytes that occur several times and can't
    be extended without losing an occurrence.

    ``ends`` holds, for each place, where its text ends; repeats stay within a
    text.  Returns places in suffix order, and a row (size, first, end) for each
    repeat: it occurs at the places from index ``first`` up to ``end``."""
    at = np.flatnonzero(np.arange(len(data)) + length <= ends)
    ranks = _ranks(data, length)[at]
    order = np.argsort(ranks, kind="stable")
    at, ranks = at[order], ranks[order]
    first = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]])[:len(at)])
    if not len(first):
        return at, np.zeros((0, 3), np.int64)
    opens = np.ones(len(data), bool)
    opens[1:] = ends[1:] != ends[:-1]
    before = np.where(opens[at], 256 + at, data[np.maximum(at, 1) - 1])
    # Where all places of an interval follow the same byte, so do those of the intervals inside.
    diverse = np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first)
    sizes = np.diff(np.append(first, len(at)))
    kept = np.repeat(diverse, sizes)
    at, before, sizes = at[kept], before[kept], sizes[diverse]
    run = np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = _by_rest(data, ends, at, run, length)
    at, before = at[order], before[order]
    common = np.zeros(max(len(at) - 1, 0), np.int64)
    inner = np.flatnonzero(run[1:] == run[:-1])
    common[inner] = _common(data, ends, at[inner], at[inner + 1], length)
    groups = _intervals(common)
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    return at, groups[changes[groups[:, 2] - 1] > changes[groups[:, 1]]]


def earlier_elsewhere(data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int = LENGTH):
    """Which bytes of the texts lie in a repeat that a smaller owner's text has."""
    text = np.repeat(np.arange(len(owners)), np.diff(offsets))
    at, groups = maximal_repeats(data, offsets[1:][text], length)
    if not len(groups):
        return np.zeros(len(data), bool)
    size, first, end = groups.T
    own = owners[text[at]]
    least = np.minimum.reduceat(np.append(own, own[-1]), groups[:, 1:].ravel())[::2]
    n = end - first
    member = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    later = own[member] > np.repeat(least, n)
    longest = np.zeros(len(at), np.int64)
    np.maximum.at(longest, member[later], np.repeat(size, n)[later])
    edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + longest, minlength=len(data) + 1)
    return np.cumsum(edges[:-1]) > 0


def _hash_each(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each text in a buffer."""
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    sizes = np.diff(offsets).astype(np.uint64)
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]] + sizes)


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy the pieces of a buffer behind one another."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def picked_grams(docs: DataFrame) -> DataFrame:
    """(gram, text_key) for every gram that a text picks."""

    def pick(batches):
        for batch in batches:
            for rows in slices(batch, 1, SLICE):
                row, _, _, grams = blocks(*text_buffer(rows[1]))
                keys = rows[0].to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(keys)], names=["gram", "text_key"])

    return docs.select("text_key", "text").mapInArrow(pick, "gram bigint, text_key bigint")


def shared_grams(grams: DataFrame) -> DataFrame:
    """The rows whose gram at least two different texts pick."""

    def keep(batches):
        rows = [(b[0].to_numpy(), b[1].to_numpy()) for b in batches if b.num_rows]
        if not rows:
            return
        gram, key = (np.concatenate(column) for column in zip(*rows))
        order = np.lexsort((key, gram))
        gram, key = gram[order], key[order]
        same_gram = gram[1:] == gram[:-1]
        repeated = np.concatenate([[False], same_gram & (key[1:] == key[:-1])])
        first = np.flatnonzero(np.concatenate([[True], ~same_gram]))
        several = np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first)
        kept = np.repeat(several, np.diff(np.append(first, len(gram)))) & ~repeated
        yield pa.RecordBatch.from_arrays([pa.array(gram[kept]), pa.array(key[kept])], names=["gram", "text_key"])

    return grams.repartition("gram").mapInArrow(keep, "gram bigint, text_key bigint")


def _equal_blocks(gram: np.ndarray, key: np.ndarray, doc: np.ndarray):
    """Sort blocks so that equal ones are together, the earliest document first.

    Returns the order, where each set of equal blocks starts in it, and which of
    its rows belong to a later document than the set's earliest."""
    order = np.lexsort((doc, key, gram))
    new = np.ones(len(order), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (gram[order][1:] != gram[order][:-1])
    first = np.flatnonzero(new)
    return order, first, doc[order] > doc[order][first][np.cumsum(new) - 1]


def _listed_blocks(batches):
    """The blocks of each text whose gram is in its list: gram, document, start,
    size, hash and bytes, in arrays for some texts at a time."""
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch[2]), 0))
        for rows in slices(batch, 1, SLICE):
            data, offsets = text_buffer(rows[1])
            row, start, end, grams = blocks(data, offsets)
            listed = rows[2]
            of = np.repeat(np.arange(rows.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            listed = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            salt = np.uint64(BASE)
            kept = np.isin(grams + row.astype(np.uint64) * salt, listed + of.astype(np.uint64) * salt)
            row, start, end, grams = row[kept], start[kept], end[kept], grams[kept]
            text, cuts = _pieces(data, start, end)
            yield (grams.view(np.int64), rows[0].to_numpy()[row], start - offsets[row], end - start,
                   _hash_each(text, cuts), text)


def _surroundings(batches):
    """The listed blocks of all texts.  A block that an earlier document of the
    same part of the corpus has is removed as a whole; it goes on without gram
    and bytes."""

    def merged(parts):
        gram, doc, start, size, key, data = (np.concatenate(column) for column in zip(*parts))
        order, _, later = _equal_blocks(gram, key, doc)
        ends = np.cumsum(size)
        left = np.sort(order[~later])
        text, cuts = _pieces(data, ends[left] - size[left], ends[left])
        yield pa.RecordBatch.from_arrays([
            pa.array(gram[left]), pa.array(doc[left]), pa.array(start[left].astype(np.int32)),
            pa.array(size[left].astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(left), [
                None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)]),
        ], names=BLOCK_NAMES)
        gone = order[later]
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(gone), pa.int64()), pa.array(doc[gone]), pa.array(start[gone].astype(np.int32)),
            pa.array(size[gone].astype(np.int32)), pa.nulls(len(gone), pa.binary()),
        ], names=BLOCK_NAMES)

    parts, size = [], 0
    for part in _listed_blocks(batches):
        parts.append(part)
        size += len(part[-1])
        if size >= MERGE_BYTES:
            yield from merged(parts)
            parts, size = [], 0
    if parts:
        yield from merged(parts)


def _spans(doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))],
        names=["doc_id", "start", "size"])


def _compare(batches):
    """Spans to remove, from all surroundings of a partition's grams."""
    rows = []
    for batch in batches:
        settled = batch.filter(pc.is_null(batch[0]))
        yield pa.RecordBatch.from_arrays(settled.columns[1:4], names=["doc_id", "start", "size"])
        if settled.num_rows < batch.num_rows:
            rows.append(batch.filter(pc.is_valid(batch[0])))
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    gram, doc, start, size = (table[c].to_numpy() for c in range(4))
    column = table[4].combine_chunks() if isinstance(table[4], pa.ChunkedArray) else table[4]
    data, offsets = text_buffer(column)
    # Equal blocks: all but the earliest document lose the whole block.
    key = np.concatenate([_hash_each(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                          for a, b in _runs(offsets)])
    order, first, later = _equal_blocks(gram, key, doc)
    yield _spans(doc[order[later]], start[order[later]], size[order[later]])
    # Different blocks around one gram may still share strings.  One of each set of equal
    # blocks is compared, for all places that its earliest document has it at.
    places = np.add.reduceat(~later, first, dtype=np.int64)
    same = gram[order[first]][1:] == gram[order[first]][:-1]
    several = np.append(same, False) | np.concatenate([[False], same])
    first, places = first[several], places[several]
    left = order[first]
    if not len(left):
        return
    bounds = np.flatnonzero(np.concatenate([[True], gram[left][1:] != gram[left][:-1], [True]]))
    total = np.concatenate([[0], np.cumsum(size[left], dtype=np.int64)])
    a = 0
    while a < len(bounds) - 1:
        b = int(np.searchsorted(total[bounds], total[bounds[a]] + ARRAY_BYTES, side="right")) - 1
        b = min(max(b, a + 1), len(bounds) - 1)
        part = slice(bounds[a], bounds[b])
        text, cuts = _pieces(data, offsets[left[part]], offsets[left[part] + 1])
        found = np.flatnonzero(earlier_elsewhere(text, cuts, doc[left[part]]))
        of = np.searchsorted(cuts, found, side="right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1])
        opens = np.flatnonzero(new)
        sizes = np.diff(np.append(opens, len(found)))
        of, inside = of[opens], found[opens] - cuts[of[opens]]
        n = places[part][of]
        row = order[np.repeat(first[part][of] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        yield _spans(doc[row], start[row] + np.repeat(inside, n), np.repeat(sizes, n))
        a = b


def _runs(offsets: np.ndarray):
    """Ranges of texts of about ``ARRAY_BYTES`` together."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = int(np.searchsorted(offsets, offsets[a] + ARRAY_BYTES, side="right")) - 1
        b = min(max(b, a + 1), n)
        yield a, b
        a = b


def _cut(batches):
    """Apply the spans and describe what is left of each text."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            data = row["text"].encode()
            n = len(data)
            removed = np.zeros(n + 1, np.int32)
            spans = [(0, n)] if row["copy"] and n >= LENGTH else [(s["start"], s["size"]) for s in row["spans"] or ()]
            if spans:
                at, size = np.array(spans).T
                np.add.at(removed, at, 1)
                np.add.at(removed, at + size, -1)
            gone = np.cumsum(removed[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            n_spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
            out.append((row["doc_id"], n, n - len(kept), n_spans, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Removed is every byte that lies in a string of 50 bytes which also starts
    in a document with a smaller id.  Null and empty texts have no bytes; a
    repeat within one document stays.  Ids are taken as unique."""
    keyed = texts(docs).withColumn("text_key", F.xxhash64("text"))
    same = ["text_key", "check", "chars"]
    hashed = keyed.select("doc_id", "text_key", F.hash("text").alias("check"), F.length("text").alias("chars"))
    firsts = stored(hashed.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first-copies")
    shared = stored(
        shared_grams(picked_grams(keyed)).groupBy("text_key").agg(F.collect_list("gram").alias("grams"))
        .join(firsts, "text_key").select(F.col("first_id").alias("doc_id"), "grams"), "shared-grams")
    # Both joins keep every text, so they read one shuffle of the texts.
    near = texts(docs).join(shared, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("grams", F.array().cast("array<bigint>")).alias("grams")
    ).mapInArrow(_surroundings, BLOCKS)
    spans = near.repartition(F.coalesce("gram", "doc_id")).mapInArrow(_compare, SPANS)
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    first = firsts.select(F.col("first_id").alias("doc_id"), F.lit(False).alias("copy"))
    return (
        texts(docs).join(by_doc, "doc_id", "left").join(first, "doc_id", "left")
        .select("doc_id", "text", "spans", F.coalesce("copy", F.lit(True)).alias("copy"))
        .mapInArrow(_cut, RESULT)
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated strings."""
    return without_repeats(documents(spark, tables_dir))

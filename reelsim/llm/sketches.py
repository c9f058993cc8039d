"""Near duplicates by sketches of word-pair sets.

1. Every document's set of shingles gets a sketch.  Each shingle draws random
   values, the smaller the rarer, and a register remembers the least one it
   meets, rounded down to a power of ``BASE``.  The sketch of a union is the
   register-wise maximum, and two sets agree in a register about as often as
   they share shingles.
2. Registers are taken in bands.  Sets that agree in a whole band form a bucket.
3. Within a bucket, the sketches of two sets and their known sizes give the most
   likely similarity.  Sets that may be similar form a family.
4. Links inside a family are confirmed on the full sets.

A pair right at 80 percent similarity shares no band, and is missed, about once
in 20,000 times; more similar pairs are missed less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm.components import components
from reelsim.llm.ngram_join import BLOCK_SETS, links_within, ngram_sets, set_keys
from reelsim.llm.tables import documents, stored, texts
from reelsim.llm.words import hash_words, mix, slices

NGRAM = 2
# Similarity in percent.
SIMILAR = 80
# A prime number of registers, so that every step through them meets all.
REGISTERS = 127
BAND = 5
BANDS = REGISTERS // BAND
# Register values are exponents of this base; values are drawn at this rate.
BASE, RATE = 1.001, 20.0
# Sets this similar to a leader, by their sketches, need no leader of their own.
LED = 0.6
# Sets similar to one that a leader stands for are this similar to the leader at
# least: distances (1 - similarity) add up to 0.4 + 0.2; the rest is for errors.
CONNECTED = 0.3
# Sets of a bucket that one task compares; larger buckets are split.
BUCKET_SETS = 4096
# N-grams of a family that one block holds, about.
BLOCK_GRAMS = 1 << 20
COMPARED_AT_ONCE = 1 << 14

SKETCHES = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, sketch binary"
EDGES = "a bigint, b bigint, bucket bigint"


def _bounds() -> np.ndarray:
    """A shingle's k-th value lies between the bounds k and k + 1."""
    k = np.arange(REGISTERS)
    return np.append(np.log1p(k / (REGISTERS - k)) / RATE, np.inf)


def sketch_sets(row: np.ndarray, gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Registers of the sets given as (row, hash), one row for each set.

    A shingle gives every register one value, in ascending order.  Once all
    registers of a set are below the next bound, no further value can matter."""
    bounds, least = _bounds(), np.full(n_rows * REGISTERS, np.inf)
    start = (mix(gram ^ np.uint64(0x51)) % np.uint64(REGISTERS)).astype(np.int64)
    step = (mix(gram ^ np.uint64(0x52)) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    for k in range(REGISTERS):
        uniform = (mix(gram + np.uint64(k + 1)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        share = -np.expm1(-RATE * (bounds[k + 1] - bounds[k]))
        value = bounds[k] - np.log1p(-uniform * share) / RATE
        np.minimum.at(least, row * REGISTERS + (start + k * step) % REGISTERS, value)
        open_rows = least.reshape(-1, REGISTERS).max(axis=1) > bounds[k + 1]
        going = open_rows[row]
        if not going.any():
            break
        row, gram, start, step = row[going], gram[going], start[going], step[going]
    with np.errstate(divide="ignore"):
        exponents = np.floor(1 - np.log(least) / np.log(BASE))
    return np.clip(exponents, 0, 65535).astype("<u2").reshape(-1, REGISTERS)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The similarity that makes the observed numbers of larger, smaller and
    equal registers most likely, for each pair of sketches."""
    more, fewer = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    highest = np.minimum(u / (1 - u), (1 - u) / u)
    tried = highest * np.linspace(0, 1, 65)

    def chance(share):
        return -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    larger, smaller = chance(u - (1 - u) * tried), chance(1 - u - u * tried)
    likelihood = sum(count * np.log(np.maximum(p, 1e-12)) for count, p in (
        (more, larger), (fewer, smaller), (a.shape[1] - more - fewer, 1 - larger - smaller)))
    return np.take_along_axis(tried, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _similarities(registers: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    found = [np.zeros(0)]
    for at in range(0, len(one), COMPARED_AT_ONCE):
        a, b = one[at:at + COMPARED_AT_ONCE], other[at:at + COMPARED_AT_ONCE]
        found.append(likely_similarity(registers[a], registers[b], sizes[a], sizes[b]))
    return np.concatenate(found)


def lead(registers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Connect the sets of a bucket.  Returns the first set that each one is
    connected with, directly or through others, and all leaders.

    Each set that no leader is similar to becomes one.  A set is connected with
    every leader that stands for something similar to it, so similar sets are
    always connected, without comparing all pairs."""
    free, every = np.arange(len(sizes)), np.arange(len(sizes))
    group, leaders = every.copy(), []
    while len(free):
        first = free[0]
        found = _similarities(registers, sizes, np.full(len(sizes), first), every)
        joined = np.unique(group[found >= CONNECTED])
        group[np.isin(group, joined)] = min(joined[0], group[first])
        leaders.append(int(first))
        free = free[1:][found[free[1:]] < LED]
    return group, leaders


def sketched_documents(docs: DataFrame, n: int = NGRAM) -> DataFrame:
    """One row per document: the size of its n-gram set, a key that equal sets
    share, and the set's sketch."""

    def build(batches):
        for batch in batches:
            for rows in slices(batch, 1):
                row, gram = ngram_sets(hash_words(rows[1]), n)
                registers = sketch_sets(row, gram, rows.num_rows)
                keys = [set_keys(row, gram ^ np.uint64(salt), rows.num_rows) for salt in (0, 0x5555)]
                yield pa.RecordBatch.from_arrays([
                    rows[0], pa.array(np.bincount(row, minlength=rows.num_rows), pa.int64()),
                    *(pa.array(k) for k in keys), pa.array([r.tobytes() for r in registers], pa.binary()),
                ], names=["doc_id", "n_shingles", "key_a", "key_b", "sketch"])

    return texts(docs).mapInArrow(build, SKETCHES)


def _whole_buckets(batches, rows_at_once: int = 1 << 16) -> Iterator[pa.Table]:
    """Sorted rows in tables that don't cut a bucket's part."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= rows_at_once:
            bucket, part = held["bucket"].to_numpy(), held["part"].to_numpy()
            last = np.flatnonzero((bucket != bucket[-1]) | (part != part[-1]))
            if len(last):
                yield held.slice(0, last[-1] + 1)
                held = held.slice(last[-1] + 1)
    if held is not None and held.num_rows:
        yield held


def _registers(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), "<u2").reshape(-1, REGISTERS)


def _edges(a: np.ndarray, b: np.ndarray, bucket: pa.Array | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.nulls(len(a), pa.int64()) if bucket is None else bucket],
        names=["a", "b", "bucket"])


def _connect(batches):
    """Edges of all buckets.  A leader of a split bucket also comes as an edge
    to itself with its bucket."""
    for table in _whole_buckets(batches):
        bucket, part, parts, ids, sizes = (table[c].to_numpy() for c in ("bucket", "part", "parts", "class_id", "size"))
        registers = _registers(table)
        new = np.ones(len(ids), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        leader = first[np.cumsum(new) - 1]
        # Most buckets have one leader, which all of them meet at once.
        found = _similarities(registers, sizes, leader, np.arange(len(ids)))
        simple = np.minimum.reduceat(found, first) >= LED
        ends, leaders = np.append(first[1:], len(ids)), [first[simple]]
        for k in np.flatnonzero(~simple):
            group, of = lead(registers[first[k]:ends[k]], sizes[first[k]:ends[k]])
            leader[first[k]:ends[k]] = group + first[k]
            leaders.append(np.array(of) + first[k])
        pairs = np.unique(np.stack([ids[leader], ids], axis=1), axis=0)
        yield _edges(*pairs[pairs[:, 0] != pairs[:, 1]].T)
        of = np.concatenate(leaders)
        of = of[parts[of] > 1]
        yield _edges(ids[of], ids[of], pa.array(bucket[of]))


def _connect_parts(group: pa.Table) -> pa.Table:
    """Edges between one part of a split bucket and the leaders of all parts."""
    ids, sizes, registers = group["class_id"].to_numpy(), group["size"].to_numpy(), _registers(group)
    leads = group["leads"].to_numpy()
    members, edges = np.flatnonzero(~leads), []
    for leader in np.flatnonzero(leads):
        found = _similarities(registers, sizes, np.full(len(members), leader), members)
        near = members[found >= CONNECTED]
        edges.append(_edges(np.full(len(near), ids[leader]), ids[near]))
    return pa.Table.from_batches(edges or [_edges(ids[:0], ids[:0])])


def families(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets that may be similar to another.

    ``classes`` has distinct sets: class_id, size, sketch.  Buckets with equal members count
    once.  A bucket that many sets share is split; its parts meet only the
    leaders of the others."""
    bands = F.array(*(
        F.xxhash64(F.lit(b), F.substring("sketch", 2 * BAND * b + 1, 2 * BAND)) for b in range(BANDS)))
    dealt = classes.select("class_id", F.explode(bands).alias("bucket"))
    shared = dealt.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("class_id")).alias("who")
    ).where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket"))
    buckets = stored(shared.select("bucket", F.ceil(F.col("members") / BUCKET_SETS).alias("parts")), "buckets")
    part = F.pmod(F.xxhash64("class_id"), F.col("parts")).alias("part")
    rows = dealt.join(buckets, "bucket").select("bucket", part, "parts", "class_id").join(classes, "class_id")
    edges = stored(
        rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(_connect, EDGES).distinct(), "edges")
    split = buckets.where("parts > 1")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    leaders = edges.join(split, "bucket").select("bucket", every, F.col("a").alias("class_id"), F.lit(True).alias("leads"))
    members = dealt.join(split, "bucket").select("bucket", part, "class_id", F.lit(False).alias("leads"))
    across = leaders.unionByName(members).join(classes, "class_id").groupBy("bucket", "part").applyInArrow(_connect_parts, EDGES)
    return components(edges.unionByName(across).select("a", "b"))


def near_duplicates(docs: DataFrame, n: int = NGRAM, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that links of similar documents reach,
    and ``kept`` marks that document.  Null texts and texts without words have
    no n-grams and no links; a text with fewer words than ``n`` has its whole
    sequence as one.  Rows that share an id count as one node with several
    sets.  No rows give no rows; other columns are ignored."""
    sets = stored(sketched_documents(docs, n), "sketches")
    classes = stored(
        sets.where("n_shingles > 0").groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "sketch-classes")
    found = stored(families(classes.select("class_id", "size", "sketch")).join(
        classes.select(F.col("class_id").alias("node"), "size"), "node"), "sketch-families")
    blocks = found.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_GRAMS, F.count("*") / BLOCK_SETS)).alias("blocks"))
    members = found.join(blocks, "component").select(
        F.col("node").alias("class_id"), F.col("component").alias("family"), "blocks").distinct()
    linked = stored(components(links_within(docs, members, n, similar)), "components")
    classed = sets.drop("sketch").join(classes.select("key_a", "key_b", "class_id"), ["key_a", "key_b"], "left")
    classed = classed.withColumn("class_id", F.when(F.col("n_shingles") > 0, F.col("class_id")))
    component = F.coalesce("component", "class_id", "doc_id")
    return classed.join(linked, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(documents(spark, tables_dir))

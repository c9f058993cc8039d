"""Linking documents whose word n-gram sets have a high Jaccard similarity.

1. Equal sets are merged, so copies cost nothing further.
2. Two similar sets differ in few n-grams.  If the n-grams are dealt by hash
   into more parts than that, the sets agree in at least one whole part.  Sets
   that share a part form a family; sets that only share a frequent passage
   don't.
3. Inside a family the sets, with their n-grams in one global order, make up a
   prefix tree.  Walking it, sets with a common prefix share the overlaps
   counted so far, and a branch is left as soon as the n-grams that remain
   can't reach the threshold.
4. Links become connected components.

At a similarity of 0.9 and more no similar pair is lost.  Below that, parts that
small would join unrelated texts; larger parts, dealt several times, then miss a
pair right at the threshold once in 3,000 times at most and others less.  A large
family is dealt into blocks, and each pair of
blocks is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm.components import components
from reelsim.llm.tables import documents, stored, texts
from reelsim.llm.words import Words, combine, hash_words, mix, slices

NGRAM = 3
# Similarity in percent.
SIMILAR = 90
# N-grams of a part, about, and how often a pair at the threshold may be missed.
PART_GRAMS = 9
MISSED = 1 / 3000
# Sets of a family that one block holds.
BLOCK_SETS = 4096
# Part hashes that a task compares among themselves before it sends them on.
LOCAL_PARTS = 1 << 21

SETS = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint"
PAIRS = "a bigint, b bigint"


def ngram_sets(words: Words, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams as (row, hash), sorted.  A row of fewer words has its
    whole sequence as one n-gram; a row without words has none."""
    counts, rows, grams = np.diff(words.first), [], []
    for size in range(1, n + 1):
        hashes = combine(words.hashes, tuple(range(size)))
        at = np.flatnonzero(words.rows[:len(hashes)] == words.rows[size - 1:])
        of = words.rows[at]
        if size < n:
            short = counts[of] == size
            at, of = at[short], of[short]
        rows.append(of)
        grams.append(mix(hashes[at] + np.uint64(size)))
    row, gram = np.concatenate(rows), np.concatenate(grams)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return row[new], gram[new]


def _deals_once(similar: int) -> bool:
    return 2 * PART_GRAMS * (100 - similar) <= 100 + similar


def _deals(largest: np.ndarray, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts, and how many times, to deal sets of a size class.

    Similar sets of up to ``largest`` n-grams differ in a known number of them
    at most, and one part more makes sure that a part agrees.  If those parts
    would be so small that unrelated texts agree in one, the parts are larger
    and the sets are dealt until a pair right at the threshold is missed with a
    probability of ``MISSED`` at most.  Sets that fit in one such part are
    still dealt into one part more than they differ in."""
    differing = np.floor(2 * largest * (100 - similar) / (100 + similar) + 1e-6)
    if _deals_once(similar):
        return differing.astype(np.int64) + 1, np.ones(len(largest), np.int64)
    parts = np.where(largest > PART_GRAMS, np.ceil(largest / PART_GRAMS), differing + 1)
    # The smallest set of the class shares at least so many with a similar one.
    common = np.ceil(largest * (similar / 100) * (similar / 100 - 0.01))
    # A part agrees if it has some of the common n-grams and none of the others.
    # Parts fail together less often than if each failed by itself.
    others = 1 - 1 / parts
    agrees = others ** differing * (1 - others ** common)
    with np.errstate(divide="ignore"):
        times = np.ceil(np.log(MISSED) / (parts * np.log1p(-agrees)))
    return parts.astype(np.int64), np.maximum(times, 1).astype(np.int64)


def part_hashes(row: np.ndarray, gram: np.ndarray, sizes: np.ndarray, similar: int = SIMILAR):
    """(row, hash) of all parts of all sets.

    Parts depend on the size, and similar sets may differ in size, but by less
    than one size class.  Each set is dealt for its own class and the next."""
    ratio = 1 / (similar / 100 - 0.01)
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(ratio)).astype(np.int64)
    rows, hashes = [], []
    for step in (0, 1):
        parts, times = _deals(np.floor(ratio ** (own + step + 1.0) + 1e-6), similar)
        times[sizes == 0] = 0
        for deal in range(times.max(initial=0)):
            dealt = np.where(times > deal, parts, 0)
            first = np.concatenate([[0], np.cumsum(dealt)])
            taking = dealt[row] > 0
            of, mixed = row[taking], mix(gram[taking] + np.uint64(deal))
            slot = first[of] + (mixed % dealt[of].astype(np.uint64)).astype(np.int64)
            sums = np.zeros(first[-1], np.uint64)
            np.add.at(sums, slot, mix(mixed))
            of = np.repeat(np.arange(len(sizes)), dealt)
            place = np.arange(first[-1]) - first[of]
            tag = mix((((own + step)[of] << 40) + (deal << 32) + place).astype(np.uint64))
            # An empty part says little, and only exact dealing may depend on it.
            told = (sums != 0) | _deals_once(similar)
            rows.append(of[told])
            hashes.append(mix(sums + tag)[told])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def set_keys(row: np.ndarray, gram: np.ndarray, n_rows: int) -> np.ndarray:
    """A number that rows with equal sets share."""
    keys = np.zeros(n_rows, np.uint64)
    np.add.at(keys, row, mix(gram))
    return keys.view(np.int64)


def document_sets(docs: DataFrame, n: int = NGRAM) -> DataFrame:
    """One row per document: the size of its n-gram set and a key that equal
    sets share."""

    def build(batches):
        for batch in batches:
            for rows in slices(batch, 1):
                row, gram = ngram_sets(hash_words(rows[1]), n)
                keys = [set_keys(row, gram ^ np.uint64(salt), rows.num_rows) for salt in (0, 0x5555)]
                yield pa.RecordBatch.from_arrays([
                    rows[0], pa.array(np.bincount(row, minlength=rows.num_rows), pa.int64()),
                    *(pa.array(k) for k in keys),
                ], names=["doc_id", "n_shingles", "key_a", "key_b"])

    return texts(docs).mapInArrow(build, SETS)


def _chains(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash; return the first id of each hash, and where rows repeat a
    hash the pair (first id, id)."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    pairs = np.stack([ids[first], ids], axis=1)[~new]
    return np.flatnonzero(new), order, np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def sharing_a_part(docs: DataFrame, n: int = NGRAM, similar: int = SIMILAR) -> DataFrame:
    """Pairs (a, b) of set keys that connect all sets that share a part's hash.

    Each task first connects its own sets and sends on one of them for each
    hash, so that a part that a third of all sets share doesn't pile up.  A
    pair that a task found goes on as a hash of its own with two rows."""

    def local(batches):
        hashes, ids, held = [], [], 0

        def flush():
            part, of = np.concatenate(hashes), np.concatenate(ids)
            new, order, pairs = _chains(part, of)
            link = mix(mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64)).view(np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([part[order][new], link, link])),
                pa.array(np.concatenate([of[order][new], pairs[:, 0], pairs[:, 1]])),
            ], names=["part", "set_key"])

        for batch in batches:
            for rows in slices(batch, 1):
                row, gram = ngram_sets(hash_words(rows[1]), n)
                of, found = part_hashes(row, gram, np.bincount(row, minlength=rows.num_rows), similar)
                hashes.append(found.view(np.int64))
                ids.append(set_keys(row, gram, rows.num_rows)[of])
                held += len(of)
                if held >= LOCAL_PARTS:
                    yield flush()
                    hashes, ids, held = [], [], 0
        if ids:
            yield flush()

    def connect(batches):
        rows = [(b[0].to_numpy(), b[1].to_numpy()) for b in batches if b.num_rows]
        if rows:
            pairs = _chains(*(np.concatenate(column) for column in zip(*rows)))[2]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    sent = texts(docs).mapInArrow(local, "part bigint, set_key bigint")
    return sent.repartition("part").mapInArrow(connect, PAIRS)


def similar_sets(ids: np.ndarray, sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect exactly those sets that chains of similar pairs
    connect.  A pair that is connected already isn't compared again."""
    grams, local = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(local)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    sizes = np.array([len(s) for s in sets])
    paths = [np.sort(p) for p in np.split(rank[local], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda k: paths[k].astype(">i4").tobytes())
    paths, sizes, ids = [paths[k] for k in order], sizes[order], ids[order]
    owners = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(paths)
    by_gram = np.argsort(flat, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(flat, minlength=len(grams)))])
    holders = owners[by_gram]

    group, links = np.arange(len(sets)), []
    branches = [(0, np.zeros(len(sets), np.int32))]  # depth and overlaps on the current path
    previous = None
    for k, path in enumerate(paths):
        shared = 0 if previous is None else _common_prefix(paths[previous], path)
        rest = group != group[k]
        rest &= (100 * np.minimum(sizes, sizes[k]) >= similar * np.maximum(sizes, sizes[k]))
        if not rest.any():
            continue
        needed = -(-similar * (sizes + sizes[k]) // (100 + similar))
        while branches[-1][0] > shared:
            branches.pop()
        depth, overlap = branches[-1]
        overlap = overlap.copy()
        following = _common_prefix(path, paths[k + 1]) if k + 1 < len(paths) else 0
        for at in range(depth, len(path)):
            if at == following and at > branches[-1][0]:
                branches.append((at, overlap.copy()))
            if at % 16 == 0 and not (rest & (overlap + len(path) - at >= needed)).any():
                break
            overlap[holders[first[path[at]]:first[path[at] + 1]]] += 1
        else:
            for other in np.flatnonzero(rest & (overlap >= needed)):
                if group[other] != group[k]:
                    links.append((int(ids[k]), int(ids[other])))
                    group[group == group[other]] = group[k]
        previous = k
    return links


def _common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def links_within(docs: DataFrame, members: DataFrame, n: int, similar: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family, compared in full.

    ``members`` names the documents to compare: class_id, family, and into how
    many ``blocks`` the family is dealt.  Every two blocks are a task."""
    # One way to join at every size; the families of a large corpus can't be broadcast.
    grouped = texts(docs).hint("merge").join(
        members.withColumnRenamed("class_id", "doc_id"), "doc_id")

    def collect_grams(batches):
        for batch in batches:
            for rows in slices(batch, 1):
                row, gram = ngram_sets(hash_words(rows[1]), n)
                cut = np.searchsorted(row, np.arange(1, rows.num_rows))
                yield pa.RecordBatch.from_arrays([
                    rows[0], rows[2], rows[3],
                    pa.array([g.tobytes() for g in np.split(gram, cut)], pa.binary()),
                ], names=["doc_id", "family", "blocks", "grams"])

    filled = grouped.select("doc_id", "text", "family", "blocks").mapInArrow(
        collect_grams, "doc_id bigint, family bigint, blocks bigint, grams binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: b != own))
    dealt = filled.withColumn("other", F.explode(others)).select(
        "doc_id", "family", "grams", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = similar_sets(ids, [np.frombuffer(g, np.uint64) for g in group["grams"].to_pylist()], similar)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("family", "low", "high").applyInArrow(link, PAIRS)


def similar_documents(docs: DataFrame, n: int = NGRAM, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that links of similar documents reach.
    Null texts and texts without words have no n-grams and no links.  Rows
    that share an id count as one node with several sets."""
    sets = stored(document_sets(docs, n), "ngram-sets")
    filled = sets.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class_id")), "ngram-classes"
    )
    families = components(sharing_a_part(docs, n, similar)).join(
        classes.select(F.col("key_a").alias("node"), "class_id"), "node"
    ).select("component", "class_id").distinct()
    families = stored(families, "families")
    sized = families.join(
        families.groupBy("component").agg(F.count("*").alias("members")).where("members > 1"), "component")
    members = sized.select("class_id", F.col("component").alias("family"), F.ceil(F.col("members") / BLOCK_SETS).alias("blocks"))
    links = links_within(docs, members, n, similar)
    linked = stored(components(links), "components")
    classed = sets.select("doc_id", "n_shingles", "key_a", "key_b").join(classes, ["key_a", "key_b"], "left")
    classed = classed.withColumn("class_id", F.when(F.col("n_shingles") > 0, F.col("class_id")))
    return classed.join(linked, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(documents(spark, tables_dir))

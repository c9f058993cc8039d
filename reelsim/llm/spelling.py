"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word that is much rarer than a near one is taken for a variant
of it.

Near words have almost the same letters.  Each word becomes a vector of letter
counts, and the product of two blocks of such vectors gives the squared distances
of all their words: 1 for a letter more, 2 for a replaced one.  Only pairs within
that distance are compared letter by letter.  Blocks hold words of one length
with equally many letters of two kinds.  A changed letter moves a word to an
adjacent block at most, so all other pairs of blocks are skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsim.llm.tables import stored, texts

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
# A variant is at least so many times rarer than its form.
RARER = 10
# Kinds of letters, each about a fifth of running text; all others are the fifth kind.
KINDS = ("ea", "inou", "rst", "lhdcm")
# Words on both sides of one matrix product; more are split.
LEFT_WORDS, RIGHT_WORDS = 1024, 8192
COMPARED_AT_ONCE = 1 << 16

NEAR = "word string, n bigint, other string, other_n bigint"


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the whole texts, A-Z
    as a-z.  Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return texts(docs).select("doc_id", F.explode(runs).alias("word"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """One row of ``width`` letters for each word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, width)


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts: a to z, then the letters from À on."""
    place = np.where(letters < 0xC0, letters.astype(np.int64) - ord("a"), letters.astype(np.int64) - 0xC0 + 26)
    flat = np.arange(len(letters))[:, None] * 90 + place
    return np.bincount(flat.ravel(), minlength=90 * len(letters)).reshape(-1, 90).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` are one edit from those of ``b``, which are as long or
    one letter longer."""
    width = a.shape[1]
    if b.shape[1] == width:
        return (a != b).sum(axis=1) == 1
    head = a != b[:, :-1]
    same = np.where(head.any(axis=1), head.argmax(axis=1), width)  # equal letters from the start
    tail = (a != b[:, 1:])[:, ::-1]
    return same + np.where(tail.any(axis=1), tail.argmax(axis=1), width) >= width


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the near words in two blocks.  All words of a block have one
    length, those on the right the same or one letter more."""
    a, b = _letters(left, len(left[0])), _letters(right, len(right[0]))
    u, v = _counts(a), _counts(b)
    used = u.any(axis=0)
    distance = (u * u).sum(axis=1)[:, None] + (v * v).sum(axis=1) - 2 * (u[:, used] @ v[:, used].T)
    i, j = np.nonzero(distance <= 2)
    at_once = max(1, (COMPARED_AT_ONCE * 16) // a.shape[1])
    near = [_one_edit(a[i[k:k + at_once]], b[j[k:k + at_once]]) for k in range(0, len(i), at_once)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def _steps() -> list[tuple[int, ...]]:
    """The ways from a block to itself and its adjacent ones, as differences in
    length and in letters of each kind.  Of two opposite ways only one is listed."""
    one = [tuple(int(i == k) for i in range(len(KINDS))) for k in range(len(KINDS) + 1)]
    replaced = [tuple(x - y for x, y in zip(a, b)) for k, a in enumerate(one) for b in one[k + 1:]]
    return [(0, *way) for way in [one[-1], *replaced]] + [(1, *way) for way in one]


def _parts(words: str, size: int) -> Column:
    return F.ceil(F.col(words) / size)


def near_words(counted: DataFrame) -> DataFrame:
    """Every word with each of its near words; ``counted`` has distinct words
    and their counts ``n``.

    The words of a block meet those of all adjacent blocks in one task.  Where
    either side is large, both are dealt into parts, and every two parts meet."""
    cell = ["letters", *(f"kind{k}" for k in range(len(KINDS)))]
    kinds = [(F.length("word") - F.length(F.translate("word", kind, ""))).alias(c) for c, kind in zip(cell[1:], KINDS)]
    placed = counted.select("word", "n", F.length("word").alias("letters"), *kinds)
    ways = F.explode(F.array(*(F.struct(*(F.lit(s).alias(c) for c, s in zip(cell, way))) for way in _steps())))

    def from_behind(rows: DataFrame) -> DataFrame:
        """Each row once for every block that it is adjacent to."""
        own = F.forall(F.array(*(F.col(f"way.{c}") for c in cell)), lambda step: step == 0)
        others = [c for c in rows.columns if c not in cell]
        return rows.withColumn("way", ways).select(
            *((F.col(c) - F.col(f"way.{c}")).alias(c) for c in cell), *others, own.alias("own"))

    sizes = stored(placed.groupBy(*cell).agg(F.count("*").alias("words")), "word-blocks")
    tasks = sizes.select(*cell, _parts("words", LEFT_WORDS).alias("left_parts")).join(
        from_behind(sizes).groupBy(*cell).agg(F.sum("words").alias("around"))
        .select(*cell, _parts("around", RIGHT_WORDS).alias("right_parts")), cell)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each word in its part of one side, for every part of the other."""
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1))
        part = F.pmod(F.xxhash64("word"), F.col(f"{own}_parts"))
        return rows.join(tasks, cell).select(
            *cell, part.alias(f"{own}_part"), every.alias(f"{other}_part"), "word", "n", "own")

    left = dealt(placed.withColumn("own", F.lit(None).cast("boolean")), "left", "right")
    members = left.unionByName(dealt(from_behind(placed), "right", "left"))

    def compare(group: pa.Table) -> pa.Table:
        own = group["own"].to_pandas().to_numpy()
        words, n = group["word"].to_pandas().to_numpy(), group["n"].to_numpy()
        sizes = np.array([len(w) for w in words])
        left, found = np.flatnonzero(group["own"].is_null()), []
        right = np.flatnonzero(group["own"].is_valid())
        for more in (0, 1):
            longer = right[sizes[right] == sizes[left[0]] + more] if len(left) else left
            if len(longer):
                i, j = near_pairs(list(words[left]), list(words[longer]))
                found.append((left[i], longer[j]))
        i, j = (np.concatenate(side) for side in zip(*found)) if found else (left[:0], left[:0])
        # A block meets itself with every pair twice.
        once = np.array([not own[y] or words[x] < words[y] for x, y in zip(i, j)], bool)
        a, b = np.concatenate([i[once], j[once]]), np.concatenate([j[once], i[once]])
        return pa.table({"word": pa.array(words[a], pa.string()), "n": pa.array(n[a]),
                         "other": pa.array(words[b], pa.string()), "other_n": pa.array(n[b])})

    return members.groupBy(*cell, "left_part", "right_part").applyInArrow(compare, NEAR)


def spelling_variants(words: DataFrame) -> DataFrame:
    """Distinct words of at least ``MIN_LETTERS`` letters that occur at least
    ``MIN_COUNT`` times, with the form that each is a variant of.

    ``words`` has one row for each occurrence in a column ``word``.  ``n`` counts
    a word, ``n_near`` its near words.  ``form`` is the most frequent near word (of
    equals the first by code points) if it is at least ``RARER`` times as
    frequent, with its count ``form_n``; otherwise both are null.  ``root`` follows
    forms to the last one and is the word itself without a form.  Null
    words don't count.  No words give no rows."""
    counted = stored(
        words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_COUNT), "words")
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    is_form = -F.col("best.order") >= RARER * F.col("n")
    formed = stored(counted.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n"),
    ), "forms")
    # Counts grow at each step, which bounds the steps; every round doubles those taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(most, RARER)) + 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(words_of(docs))

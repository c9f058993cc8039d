"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of a language's labelled text.
Walking it along an unseen text finds the longest stretch that occurs in the
labelled text, then the next one, and so on.  A text needs few such phrases in
its own language and many in others, so the language with the fewest phrases,
each weighed by the bits that point into its labelled text, wins.

Only letters count.  Texts are read as the half-bytes of their UTF-8 form, 16
codes that spell every script.  The walk advances all texts of a batch and all languages together, one
code a step.  Texts are cut into pieces of ``PIECE`` codes that are parsed side
by side; their phrases add up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import documents

# Labelled text per language: at most so many documents and characters.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARS = 40_000
PIECE = 2048
CODES = 16
UNKNOWN = "und"
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")
PREDICTIONS = "doc_id bigint, held_out boolean, lang_pred string, score double"


@dataclass
class LanguageModel:
    """One automaton per language."""

    languages: list[str]
    steps: np.ndarray  # next state by state and code, -1 for none
    roots: np.ndarray  # start state of each language
    bits: np.ndarray  # bits of a phrase: a place in the language's text, and the code behind it


def suffix_automaton(text: list[int], n_codes: int = CODES) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``text``."""
    steps = np.full((2 * len(text) + 2, n_codes), -1, np.int32)
    link, longest, last, size = [-1], [0], 0, 1
    for code in text:
        state, size = size, size + 1
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and steps[at, code] < 0:
            steps[at, code] = state
            at = link[at]
        if at >= 0:
            target = int(steps[at, code])
            if longest[at] + 1 == longest[target]:
                link[state] = target
            else:
                copy, size = size, size + 1
                steps[copy] = steps[target]
                link.append(link[target])
                longest.append(longest[at] + 1)
                while at >= 0 and steps[at, code] == target:
                    steps[at, code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return steps[:size]


def _codes(text: str) -> np.ndarray:
    """The text's letters, with one space for everything between them."""
    data = np.frombuffer(_BETWEEN_WORDS.sub(" ", text.lower()).encode("utf-8", "replace"), np.uint8)
    return np.stack([data >> 4, data & 15], axis=1).ravel()


def train(samples: dict[str, str]) -> LanguageModel:
    """Build the automata from one labelled text per language."""
    languages = sorted(samples)
    codes = [_codes(samples[name]) for name in languages]
    parts, roots, base = [np.zeros((0, CODES), np.int32)], [], 0
    for text in codes:
        steps = suffix_automaton(text.tolist())
        parts.append(np.where(steps >= 0, steps + base, -1).astype(np.int32))
        roots.append(base)
        base += len(steps)
    bits = np.log2([max(2, len(text)) for text in codes]) + np.log2(CODES)
    return LanguageModel(languages, np.concatenate(parts), np.array(roots, np.int64), bits)


def phrases(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases of every text (row) in every language (column)."""
    pieces, owners = [], []
    for k, text in enumerate(texts):
        codes = _codes(text)
        for at in range(0, len(codes), PIECE):
            pieces.append(codes[at:at + PIECE])
            owners.append(k)
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    if not pieces or not model.languages:
        return counts
    order = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
    lengths = np.array([len(pieces[i]) for i in order])
    grid = np.zeros((lengths[0], len(pieces)), np.uint8)
    for column, i in enumerate(order):
        grid[:len(pieces[i]), column] = pieces[i]
    flat, width = model.steps.ravel(), model.steps.shape[1]
    roots = np.repeat(model.roots[:, None], len(pieces), axis=1)
    restart = flat[roots[:, :1] * width + np.arange(width)]  # from the root, by character
    state, found = roots.copy(), np.zeros(roots.shape, np.int64)
    live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for step in range(lengths[0]):
        n = live[step]
        code = grid[step, :n]
        ahead = flat[state[:, :n] * width + code]
        stuck = ahead < 0
        found[:, :n] += stuck
        again = restart[:, code]
        ahead = np.where(stuck, np.where(again < 0, roots[:, :n], again), ahead)
        state[:, :n] = ahead
    np.add.at(counts, np.array(owners)[order], found.T + 1)
    return counts


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of every text.  The score is the share of bits that
    the best language saves over the runner-up, 0 for a tie; ties go to the
    first language by name.  Null texts and texts without a letter are
    ``und`` with score 0, and so is everything if no text was labelled."""
    known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    cost = phrases(model, [t if k else "" for t, k in zip(texts, known)]) * model.bits
    best = cost.argmin(axis=1)
    if cost.shape[1] > 1:
        two = np.partition(cost, 1, axis=1)
        score = np.where(known, 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9), 0.0)
    else:
        score = known.astype(float)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score


def labelled_sample(
    docs: DataFrame, documents_per_language: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS
) -> dict[str, str]:
    """Labelled text of each language: documents in a fixed hashed order until
    either limit is reached, each giving at most its share of the characters
    twice over, so that one long document doesn't fill the sample."""
    labelled = docs.where("lang is not null and text is not null and length(text) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents_per_language)
    )
    ids = [r["doc_id"] for r in chosen.select("doc_id").collect()]
    share = 2 * chars // documents_per_language
    rows = (
        labelled.where(F.col("doc_id").isin(ids))
        .select("lang", "doc_id", F.substring("text", 1, share).alias("text")).collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts)[:chars] for lang, texts in samples.items()}


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and score of every whole text.  Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                names, scores = predict(shared.value, rows[2].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows[0], rows[1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text"
    )
    return rows.mapInArrow(score, PREDICTIONS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents with automata built from labelled
    documents outside the held-out third."""
    docs = documents(spark, tables_dir)
    return identify_languages(docs, train(labelled_sample(docs.where(~held_out(F.col("doc_id"))))))

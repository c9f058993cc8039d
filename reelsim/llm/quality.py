"""A quality classifier trained on two views of a document.

One classifier sees what the text says (hashed runs of three bytes), the other
only what kind of page it is (length, layout, language and source).  Few
documents are labelled.  In each round both classifiers go through all other
documents and label those that they are surest of, and each then learns from the
other's labels too.
At the end each view's scores are calibrated on labelled documents that it
didn't learn from, and the two are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import documents
from reelsim.llm.words import hash_words, slices, text_buffer

# Labelled documents of each class to learn from, at most.
LABELLED = 1500
ROUNDS = 3
# Margin from which a view is sure.
SURE = 1.0
# Unlabelled documents that each view labels in a round, for each class.
EXCHANGED = 200
CONTENT = 1024
SOURCES = 32
LAYOUT = 10
KEEP_FROM = 0.5
SLICE = 1 << 19

SURE_ONES = "doc_id bigint, view int, label int, margin double"
SCORES = "doc_id bigint, quality double, content_score double, page_score double"


def _shares(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))


def features(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a batch with the columns text, lang and source."""
    data, offsets = text_buffer(rows["text"])
    n, sizes = rows.num_rows, np.diff(offsets)
    content = np.zeros((n, CONTENT), np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        runs = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(22)
        row = np.repeat(np.arange(n), sizes)[:-2]
        counts = np.bincount(row * CONTENT + runs, minlength=n * CONTENT).reshape(n, CONTENT)
        content = np.sqrt(counts, dtype=np.float32)
        content /= np.maximum(1e-6, np.linalg.norm(content, axis=1, keepdims=True))
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    symbol = (data < 128) & ~upper & ~digit & ~space & ~((data >= 97) & (data <= 122))
    words = hash_words(rows["text"])
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    page = np.zeros((n, LAYOUT + SOURCES), np.float32)
    page[:, 0] = np.log1p(sizes) / 10
    for k, flags in enumerate((upper, digit, symbol, space, data == 10), start=1):
        page[:, k] = np.sqrt(_shares(flags, offsets))
    page[:, 6] = _shares(again, words.first)
    page[:, 7] = np.log1p(sizes / np.maximum(1, np.diff(words.first))) / 3
    page[:, 8] = sizes == 0
    kinds = [f"{a}|{b}" for a, b in zip(rows["lang"].to_pylist(), rows["source"].to_pylist())]
    kinds = hash_words(pa.array([k.replace(" ", "_") for k in kinds], pa.string())).hashes
    page[np.arange(n), LAYOUT + (kinds % np.uint64(SOURCES)).astype(int)] = 0.3
    return content, page


@dataclass
class View:
    """A logistic model; ``scale`` and ``shift`` calibrate its margin."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.scale * (x @ self.weights + self.bias) + self.shift


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-5) -> View:
    """Logistic regression with both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    mean = weight @ x / weight.sum()
    spread = np.sqrt(weight @ (x - mean) ** 2 / weight.sum()) + 0.01
    z = ((x - mean) / spread).astype(np.float32)
    w, bias, dw, db = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    rate = 4 / (1 + (z * z).sum(axis=1).mean())
    for _ in range(steps):
        error = weight * (_sigmoid(z @ w + bias) - y)
        dw = 0.9 * dw - rate * (error @ z + decay * w)
        db = 0.9 * db - rate * error.sum()
        w, bias = w + dw, bias + db
    return View(w / spread, float(bias - mean @ (w / spread)))


def calibrate(view: View, x: np.ndarray, y: np.ndarray) -> View:
    """Fit scale and shift to labelled rows that the view didn't learn from."""
    fitted = fit(view.margin(x)[:, None], y, steps=400)
    return View(view.weights, view.bias, max(1e-3, float(fitted.weights[0])), fitted.bias)


def features_of(docs: DataFrame, ids: list[int]) -> tuple[list[int], tuple[np.ndarray, np.ndarray]]:
    """The documents with these ids and their features in both views, by id."""

    def extract(batches):
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                content, page = features(part)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()),
                    pa.array([r.astype(np.float16).tobytes() for r in content], pa.binary()),
                    pa.array([r.tobytes() for r in page], pa.binary()),
                ], names=["doc_id", "content", "page"])

    rows = docs.select("doc_id", "text", "lang", "source").where(F.col("doc_id").isin(ids))
    found = rows.mapInArrow(extract, "doc_id bigint, content binary, page binary").collect()
    found.sort(key=lambda r: (r["doc_id"], bytes(r["content"])))
    content = np.array([np.frombuffer(r["content"], np.float16) for r in found], np.float32).reshape(-1, CONTENT)
    page = np.array([np.frombuffer(r["page"], np.float32) for r in found]).reshape(-1, LAYOUT + SOURCES)
    return [r["doc_id"] for r in found], (content, page)


def labelled_ids(labels: DataFrame, labelled: int = LABELLED) -> dict[int, int]:
    """Labels of up to ``labelled`` documents of each class, in a fixed hashed order."""
    found = {}
    for label in (0, 1):
        of = labels.where(F.col("quality") == label).select("doc_id").distinct()
        found |= {r["doc_id"]: label for r in of.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).collect()}
    return found


def surest(docs: DataFrame, models: list[View], known: list[set[int]], most: int = EXCHANGED) -> dict[tuple[int, int], int]:
    """Up to ``most`` documents of each class that each view is surest of and that
    the other view doesn't know yet: label by (view, doc_id).

    All documents are scored.  Copies have equal margins and count once."""
    shared = docs.sparkSession.sparkContext.broadcast((models, [np.array(sorted(ids)) for ids in known]))

    def label(batches):
        views, taken = shared.value
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                ids = part["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
                usable = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)
                for k, (view, x) in enumerate(zip(views, features(part))):
                    margin = np.round(view.margin(x).astype(np.float64), 3)
                    at = np.flatnonzero((np.abs(margin) > SURE) & usable & ~np.isin(ids, taken[1 - k]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[at]), pa.array(np.full(len(at), k, np.int32)),
                        pa.array((margin[at] > 0).astype(np.int32)), pa.array(np.abs(margin[at])),
                    ], names=["doc_id", "view", "label", "margin"])

    sure = docs.select("doc_id", "text", "lang", "source").mapInArrow(label, SURE_ONES)
    once = sure.groupBy("view", "label", "margin").agg(F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("view", "label").orderBy(F.desc("margin")))
    rows = once.withColumn("place", place).where(F.col("place") <= most).collect()
    return {(r["view"], r["doc_id"]): r["label"] for r in rows}


def train(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> tuple[View, View]:
    """Train both views.  Every fourth labelled document is kept for calibration.

    Without labelled documents of both classes nothing can be learned: all
    documents then score 0.5, which accepts them."""
    label = labelled_ids(labels)
    ids, views = features_of(docs, list(label)) if label else ([], None)
    y = np.array([label[k] for k in ids])
    kept = np.arange(len(y)) % 4 == 3
    if len(set(y[~kept])) < 2:
        return View(np.zeros(CONTENT), 0.0), View(np.zeros(LAYOUT + SOURCES), 0.0)
    rows = [(x[~kept], y[~kept]) for x in views]
    known = [set(label), set(label)]
    models = [fit(*of) for of in rows]
    for _ in range(rounds):
        chosen = surest(docs, models, known)
        found, new = features_of(docs, sorted({doc_id for _, doc_id in chosen}))
        for k in (0, 1):
            at = [i for i, doc_id in enumerate(found) if (1 - k, doc_id) in chosen]
            x, told = rows[k]
            rows[k] = np.concatenate([x, new[k][at]]), np.concatenate([told, [chosen[1 - k, found[i]] for i in at]])
            known[k] |= {found[i] for i in at}
        models = [fit(*of) for of in rows]
    if not kept.any():
        return tuple(models)
    return tuple(calibrate(model, x[kept], y[kept]) for model, x in zip(models, views))


def score_documents(docs: DataFrame, models: tuple[View, View]) -> DataFrame:
    """The probability that a document is good, from both views together and
    from each, for every whole text.  Null texts count as empty, rows that
    share an id are scored one by one, and no rows give no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                a, b = (m.margin(x) for m, x in zip(shared.value, features(part)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), *(pa.array(_sigmoid(z).astype(float)) for z in (a + b, a, b))],
                    names=["doc_id", "quality", "content_score", "page_score"])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(score, SCORES)


def good_documents(docs: DataFrame, models: tuple[View, View], keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that the classifier accepts, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            for part in slices(batch, text, SLICE):
                a, b = (m.margin(x) for m, x in zip(shared.value, features(part)))
                yield part.filter(pa.array(_sigmoid(a + b) >= keep_from))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a classifier trained on the labelled ones."""
    docs = documents(spark, tables_dir)
    return score_documents(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))

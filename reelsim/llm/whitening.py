"""Whitening embeddings by spectral divide and conquer.

Whitening turns vectors along the principal components of all of them and gives
every component the variance 1, so that no direction dominates a comparison.

Vectors have whole-number entries (embeddings in fixed-point form).  Sums and
products of such entries are exact, so the covariance doesn't depend on how the
rows are dealt out or on tasks that run twice.  Spark adds up means and
products; the covariance itself is one small matrix.  The polar factor of
the covariance minus a shift maps eigenvectors above the shift to themselves and
those below it to their negatives.  That gives a projector on either side, which
splits the matrix into two smaller ones, down to single components.  The
components are then sent to all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Rows that one matrix product takes, and the largest distance from the mean.
# Their product sums stay below 2**53, so that they are exact as doubles.
PRODUCT_ROWS = 1 << 11
LARGEST = 1 << 21
# Tasks that add up what the scanning tasks found.
ADDERS = 8

WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
            "explained double, identity_error double")


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the dynamically weighted
    Halley iteration: steps by QR while the matrix may be badly conditioned, and
    by Cholesky after that."""
    n = len(a)
    scale = np.linalg.norm(a)
    if scale == 0:
        return np.eye(n)
    x, low, eye = a / scale, 1e-16, np.eye(n)
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            both = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
            step = both[:n] @ both[n:].T / np.sqrt(r)
        else:
            lower = np.linalg.cholesky(eye + r * x.T @ x)
            step = np.linalg.solve(lower.T, np.linalg.solve(lower, x.T)).T
        new = q / r * x + (p - q / r) * step
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if 1 - low < 1e-15 and np.linalg.norm(new - x) < 1e-10 * np.sqrt(n):
            return new
        x = new


def _split(a: np.ndarray, shift: float, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first k vectors span the eigenvectors above
    ``shift``, and k."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    k = int(round(np.trace(projector)))
    basis = np.linalg.qr(projector @ rng.standard_normal((n, n)))[0]
    for _ in range(2):  # the first k columns, cleaned of what lies below the shift
        basis[:, :k] = projector @ basis[:, :k]
        basis = np.linalg.qr(basis)[0]
    return basis, k


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as
    columns."""
    rng = np.random.default_rng(1)
    size, values, vectors = np.linalg.norm(a), [], []
    left = [(a, np.eye(len(a)))]
    while left:
        part, basis = left.pop()
        n = len(part)
        mean = np.trace(part) / max(1, n)
        if n <= 1 or np.linalg.norm(part - mean * np.eye(n)) <= 4e-16 * size:
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        # The median balances both sides; the mean always has something on each.
        for shift in (float(np.median(np.diag(part))), mean):
            turn, k = _split(part, shift, rng)
            if 0 < k < n:
                break
        else:
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        for side in (turn[:, :k], turn[:, k:]):
            inner = side.T @ part @ side
            left.append(((inner + inner.T) / 2, basis @ side))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(-1, len(a))[order].T


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~F.coalesce(bad, F.lit(True)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def _added_up(vectors: DataFrame, measure, kind: type) -> np.ndarray | None:
    """The sum of ``measure(rows)`` over all record batches.  Every task sends
    one array; a few tasks add these up, and the last few arrays come back."""

    def scan(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, PRODUCT_ROWS):
                found = measure(batch.slice(at, PRODUCT_ROWS))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def add(batches):
        total = None
        for batch in batches:
            for sums in batch[0].to_pylist():
                found = np.frombuffer(sums, kind)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = vectors.mapInArrow(scan, "sums binary").repartition(ADDERS).mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(row["sums"], kind) for row in sums) if sums else None


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling
    variance: ``whitened`` is the vector's place on it.

    ``vectors`` has ``vec_id`` and arrays of whole numbers.  ``n`` counts the
    vectors.  ``deviation`` is the squared distance from the mean times n
    squared, exact, or null beyond a long.  ``explained`` is the component's share of
    the variance.  ``identity_error`` says how far the covariance of the result is
    from the identity.

    Rows that ``usable`` drops are left out, as are vectors of another length
    than the most frequent one (the longer of two).  Repeated rows and ids
    count each time.  Directions without variance are no components, so a single
    vector, equal vectors and an empty table give no rows.  Equal variances keep
    any order, the same for all rows.  Other columns are ignored."""
    rows = usable(vectors, column).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col(column).cast("array<bigint>").alias("x"))
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    d, n = lengths["d"], lengths["count"]
    rows = rows.where(F.size("x") == d)
    sums = _added_up(rows, lambda r: _matrix(r["x"], d).sum(axis=0), np.int64)
    middle = np.array([(2 * int(s) + n) // (2 * n) for s in sums])

    def products(batch):
        centred = _matrix(batch["x"], d) - middle
        if np.abs(centred).max(initial=0) > LARGEST:
            raise ValueError(f"an entry is further than {LARGEST} from the mean; use a coarser fixed-point form")
        centred = centred.astype(np.float64)
        return (centred.T @ centred).astype(np.int64)

    # Whole numbers until the division: n * sum of products - product of sums.
    shift = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], object)
    gram = _added_up(rows, products, np.int64).reshape(d, d).astype(object)
    covariance = ((n * gram - np.outer(shift, shift)) / (n * n)).astype(np.float64)
    values, axes = principal_components(covariance)
    total = float(np.trace(covariance))
    kept = min(components, int((values > d * 1e-15 * total).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    turn = vectors.sparkSession.sparkContext.broadcast(axes[:, :kept] / np.sqrt(values[:kept]))

    def distances(x: np.ndarray) -> np.ndarray:
        """n * x - sums."""
        return n * (x - middle) - shift.astype(np.int64)

    def spread(batch):
        placed = distances(_matrix(batch["x"], d)) / n @ turn.value
        return np.vstack([placed.T @ placed, placed.sum(axis=0)])

    found = _added_up(rows, spread, np.float64).reshape(kept + 1, kept) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max())
    explained = values[:kept] / total

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PRODUCT_ROWS):
                part = batch.slice(at, PRODUCT_ROWS)
                away = distances(_matrix(part["x"], d))
                if float(np.abs(away).max(initial=0)) ** 2 * d < 2**62:
                    deviation = pa.array((away * away).sum(axis=1))
                else:
                    exact = [sum(int(v) ** 2 for v in row) for row in away]
                    deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
                size = part.num_rows
                each = pa.array(np.repeat(np.arange(size), kept))
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, n)), deviation.take(each),
                    pa.array((away / n @ turn.value).ravel()), pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * kept, error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, WHITENED)

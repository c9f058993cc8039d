"""Similarity scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(n_common: Column, n_a: Column, n_b: Column) -> Column:
    """Jaccard index ``c / (n_a + n_b - c)`` of two sets from their sizes and
    the size of their intersection, in double precision; ``0.0`` when the
    union is empty (``try_divide`` never raises on a zero denominator)."""
    union = n_a.cast("double") + n_b.cast("double") - n_common.cast("double")
    return F.coalesce(F.try_divide(n_common.cast("double"), union), F.lit(0.0))

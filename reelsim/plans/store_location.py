"""Where a job keeps the tables it writes.

Each input folder gets its own store below the shared folder named by
``spark.checkpoint.dir``, so models trained on different datasets never mix.
A caller may pass an explicit store root instead.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from reelsim.config import shared_root
from reelsim.sources.store import TableStore


def dataset_key(tables_dir: str) -> str:
    """A readable, collision-safe folder name for an input folder."""
    clean = tables_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "tables"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def store_for(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> TableStore:
    """The table store of ``tables_dir``: ``root`` if given, else a folder below
    the session's shared checkpoint folder.  ``fmt`` and ``options`` are those
    of Spark's readers and writers."""
    if root is None:
        root = f"{shared_root(spark)}/reelsim/{dataset_key(tables_dir)}"
    return TableStore(spark, root, fmt, options)

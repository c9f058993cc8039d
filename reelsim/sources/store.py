"""A versioned Parquet table store on a shared folder.

Writing a table never deletes anything.  Each write lands in a fresh version
folder, ``<root>/<table>/versions/<version>``, and only after that folder is
complete is one row appended to the table's commit log,
``<root>/<table>/log``.  Readers resolve the newest logged version, so a
reader never sees a half-written table, a running stream can swap to a newly
trained model between micro-batches, and "replace the previous version" is a
new commit rather than a destructive overwrite.  Old versions stay until an
operator removes them, unless a job asks for those that it wrote itself to be
deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_ms", T.LongType(), False),
    ]
)


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named, versioned tables below ``root``.

    ``fmt`` and ``options`` name the Spark format of the tables that ``write``
    and ``read`` handle; the commit log is always Parquet."""

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict[str, str] | None = None
    ):
        self.spark = spark
        self.format = fmt
        self.options = options or {}
        self.root = root.rstrip("/")
        self._begun: set[str] = set()

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self, name: str) -> str:
        return f"{self.table_root(name)}/log"

    def write(self, name: str, df: DataFrame) -> str:
        """Store ``df`` as the newest version of ``name``; return its path."""
        version, path = self.begin(name)
        df.write.format(self.format).options(**self.options).mode("errorifexists").save(path)
        return self.commit(name, version, path)

    def begin(self, name: str) -> tuple[str, str]:
        """Reserve a new, not yet visible version of ``name``: ``(version, path)``."""
        version = new_version()
        path = f"{self.table_root(name)}/versions/{version}"
        self._begun.add(path)
        return version, path

    def commit(self, name: str, version: str, path: str) -> str:
        """Make a completely written version the newest one."""
        entry = self.spark.createDataFrame(
            [(version, path, int(time.time() * 1000))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._log_path(name))
        return path

    def write_parts(self, name: str, parts: dict[str, DataFrame]) -> str:
        """Store several frames as one version of ``name`` (one subfolder per
        part) behind a single commit, so readers see all parts or none."""
        version, path = self.begin(name)
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}")
        return self.commit(name, version, path)

    def committed_paths(self, name: str, after: str = "") -> list[str]:
        """Paths of every version committed after version ``after``, oldest
        first.  The log holds one small row per commit, so this is metadata,
        not table data."""
        rows = self.log(name).where(F.col("version") > after).orderBy("version").select("path").collect()
        return [r["path"] for r in rows]

    def log(self, name: str) -> DataFrame:
        """The commit log of ``name``; empty when it was never written."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path(name))
        except Exception as exc:  # a table that was never written has no log folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def latest_path(self, name: str) -> str | None:
        """Path of the newest committed version, or None."""
        row = self.log(name).agg(F.max_by("path", "version").alias("path")).first()
        return None if row is None else row["path"]

    def delete_own(self, name: str, keep_newest: bool = True) -> list[str]:
        """Delete the versions of ``name`` that this object wrote, by default all
        but the newest.

        Returns the paths of older versions from other runs.  They stay, and it
        is up to an operator to remove them.  The commit log keeps its rows, so
        this isn't for tables whose readers need every version."""
        newest, others = self.latest_path(name), []
        for path in self.committed_paths(name):
            if path == newest and keep_newest:
                continue
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if path in self._begun:
                files.delete(folder, True)
            elif files.exists(folder):
                others.append(path)
        return others

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The newest version of ``name`` with a declared schema; an empty
        typed frame when the table was never written."""
        path = self.latest_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.format).options(**self.options).schema(schema).load(path)

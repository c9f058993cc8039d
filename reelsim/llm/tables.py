"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.config import shared_root


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new folder name below the shared folder of ``spark.checkpoint.dir``."""
    return f"{shared_root(spark)}/corpus/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Compute ``df`` once, keep it as a table in the shared folder and read
    that table.  A lost executor does not lose it, and plans built on it start
    from the files."""
    folder = fresh_folder(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def texts(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id`` and ``text`` of a documents table, null text as empty, and
    the columns ``others``."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        *(name for name in others if name not in ("doc_id", "text")),
    )

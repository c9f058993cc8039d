"""Computing a shared intermediate once per job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelsim.config import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Used for an intermediate that several branches of one plan read, such as
    the rated pairs of the history: without it each branch would scan and
    shuffle the whole input again, because pushed-down filters make the
    branches differ and exchange reuse does not apply.  The checkpoint is
    reliable storage, so a lost executor does not lose it, and the result
    keeps its partitioning.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def written(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` now, write it to the shared folder and read it back, in the
    session ``reader`` if one is given.

    Unlike a checkpoint, a scan has no partitioning of its own.  A join with it
    shuffles both sides, and adaptive execution can then split a hot key."""
    spark = reader or df.sparkSession
    path = f"{shared_root(spark)}/reelsim-steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

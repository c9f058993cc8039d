"""Document lengths from flat token files without an index.

A flat file is nothing but token ids, each document ended by a separator id.
It is read in blocks of equal size, each by itself: a vectorised search finds
the separators of a block.  A document may begin many blocks before its
separator, so each block also needs the last separator before it.  That is a
prefix scan over one small row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import stored

# Bytes of a block.
BLOCK_BYTES = 8 << 20
ENDS = "path string, block bigint, n_ids bigint, ends array<bigint>"


def block_ends(files: DataFrame, separator: int, id_bytes: int, block_bytes: int) -> DataFrame:
    """One row per block of the listed files (``path``, ``length`` in bytes):
    how many ids it holds and where documents end, as id positions in the
    file just behind each separator."""
    step = block_bytes // id_bytes * id_bytes
    last = F.greatest(F.lit(0), F.floor((F.col("length") - 1) / step))
    blocks = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block")
    )

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    data = file.read_at(step, row["block"] * step)
                ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
                ends = np.flatnonzero(ids == separator) + row["block"] * step // id_bytes + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["path"]]), pa.array([row["block"]], pa.int64()),
                    pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64())),
                ], names=["path", "block", "n_ids", "ends"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return blocks.repartition(tasks, "path", "block").mapInArrow(scan, ENDS)


def document_lengths(
    files: DataFrame, separator: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document of the listed flat token files.

    Columns: path, position (0 for a file's first document), start (ids of the
    file before it), n_tokens (with its separator) and closed.  Ids behind a
    file's last separator are one more document, with ``closed`` false.  Empty
    files have no documents; two separators in a row enclose a document of one
    token.  Bytes at the end that make no whole id are ignored."""
    ends = stored(block_ends(files, separator, id_bytes, block_bytes), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "path", "block", "n_ids",
        F.size("ends").alias("n"),
        F.try_element_at("ends", F.lit(-1)).alias("last"),
    ).select(
        "path", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(0)).alias("open_since"),
    )
    closed = (
        ends.select("path", "block", "ends").where(F.size("ends") > 0).join(carried, ["path", "block"])
        .withColumn("starts", F.concat(F.array("open_since"), F.slice("ends", 1, F.size("ends") - 1)))
        .select("path", "documents_before", F.posexplode(F.arrays_zip("starts", "ends")))
        .select(
            "path", (F.col("documents_before") + F.col("pos")).alias("position"),
            F.col("col.starts").alias("start"),
            (F.col("col.ends") - F.col("col.starts")).alias("n_tokens"), F.lit(True).alias("closed"),
        )
    )
    rest = (
        ends.groupBy("path").agg(
            F.sum(F.size("ends")).alias("position"), F.sum("n_ids").alias("ids"),
            F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(0)).alias("start"),
        )
        .where(F.col("ids") > F.col("start"))
        .select("path", "position", "start", (F.col("ids") - F.col("start")).alias("n_tokens"),
                F.lit(False).alias("closed"))
    )
    return closed.unionByName(rest)

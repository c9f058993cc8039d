"""Model parameters and session-level settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A movie anchors a neighbour list once this many distinct users rated it.
MIN_RATERS = 200
# A pair of movies needs at least this many distinct common raters.
MIN_COMMON = 3
# Neighbours kept per anchor.
TOP_K = 3
# Recommendations kept per user.
LIMIT = 3
# Users shown per micro-batch by the preview sink.
PREVIEW_ROWS = 20
# Micro-batches after which the stream's user state is rolled into a new base.
COMPACT_EVERY = 500
# Micro-batch interval of the recommendation stream.
TRIGGER_INTERVAL = "5 seconds"
# Topic that carries rating messages.
RATING_TOPIC = "ratings"

# Users with more distinct movies than this have their co-rated pairs split
# over several tasks (see ``reelsim.operators.pairs``).  A block pair of a
# heavy user yields at most ``PAIR_BLOCK ** 2`` candidate pairs.
PAIR_BLOCK = 1024


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so
    every executor sees the same files.  The setting is read from the session;
    a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running reelsim jobs"
        )
    return root.rstrip("/")

"""Each movie's average rating and rater count, kept up to date with uploads.

Stored are sums per movie and the rating rows that they cover.  An upload is
compared with the stored rows of its own users and movies only.  Where a newer
rating replaces one, the old one is taken out of the sums and the new one
added.  The rows of an update are stored beside the earlier ones, so nothing is
rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.operators import stats
from reelsim.plans.ingest import MERGED_HISTORY_CTE, RATING_COLUMNS
from reelsim.plans.lineage import written
from reelsim.plans.store_location import store_for
from reelsim.sources import tables, uploads

SUMS_TABLE = "movie_sums"
SUMS = "movie_id bigint, n_raters bigint, n_rated bigint, rating_sum double"


def rating_sums(rows: DataFrame, sign: Column | None = None) -> DataFrame:
    """Raters, ratings and their sum by movie; each row counts ``sign`` times."""
    sign = F.lit(1) if sign is None else sign
    return rows.groupBy("movie_id").agg(
        F.sum(sign).cast("bigint").alias("n_raters"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), sign)), F.lit(0)).cast("bigint").alias("n_rated"),
        F.coalesce(F.sum(F.col("rating") * sign), F.lit(0.0)).alias("rating_sum"),
    )


def changed_rows(covered: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``incoming`` ratings change: the new rows, and the rows that they
    replace.  Both sides may hold several rows for a user and movie; the latest
    counts.  Ratings that are older than the covered one change nothing."""
    latest = stats.ratings_latest_per_pair(incoming)
    known = stats.ratings_latest_per_pair(covered.join(latest, ["user_id", "movie_id"], "left_semi"))
    current = stats.ratings_latest_per_pair(known.unionByName(latest))
    new = written(current.subtract(known))
    return new, known.join(new, ["user_id", "movie_id"], "left_semi")


def update_movie_stats(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the uploaded ratings to the stored figures, and return those of all
    catalogued movies: ``(movie_id, title, n_raters, n_rated, rating_avg)``.

    Without stored figures, the rating history is summed up first.  Loading the
    same files again changes nothing."""
    store = store_for(spark, tables_dir, store_root)
    if not store.exists(SUMS_TABLE):
        history = written(stats.ratings_latest_per_pair(tables.movie_ratings(spark, tables_dir)))
        store.write_parts(SUMS_TABLE, {"rows": history, "sums": rating_sums(history)})
    commits = store.committed_paths(SUMS_TABLE)
    covered = spark.read.schema(schemas.MOVIE_RATINGS).parquet(*(f"{path}/rows" for path in commits))
    sums = spark.read.schema(SUMS).parquet(f"{commits[-1]}/sums")
    uploaded = uploads.scan_ratings_csv(tables.rating_uploads(spark, tables_dir)).select(*RATING_COLUMNS)
    new, replaced = changed_rows(covered, uploaded)
    signed = new.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    updated = sums.unionByName(rating_sums(signed, F.col("sign"))).groupBy("movie_id").agg(
        *(F.sum(c).alias(c) for c in ("n_raters", "n_rated", "rating_sum")))
    path = store.write_parts(SUMS_TABLE, {"rows": new, "sums": updated})
    average = F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated"))
    return spark.read.schema(SUMS).parquet(f"{path}/sums").join(tables.movies(spark, tables_dir), "movie_id").select(
        "movie_id", "title", "n_raters", "n_rated", average.alias("rating_avg"))


UPDATE_MOVIE_STATS_SQL = f"""WITH {MERGED_HISTORY_CTE}
SELECT movie_id, any_value(title) AS title, count(*) AS n_raters, count(rating) AS n_rated, avg(rating) AS rating_avg
FROM merged JOIN movies USING (movie_id) GROUP BY movie_id"""

"""Ingest jobs: uploaded rating and catalog files into the stored tables.

Uploads arrive as text lines (see ``reelsim.sources.uploads``).  Valid lines
are merged into the history or the catalog; invalid lines go to a quarantine
table with file name, line number and reason.  Every merge is a pure function
of its inputs, so ingesting the same files again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim import schemas
from reelsim.config import MIN_COMMON, MIN_RATERS, PAIR_BLOCK, TOP_K
from reelsim.operators import pairs as P
from reelsim.operators import stats
from reelsim.plans.lineage import written
from reelsim.plans.store_location import store_for
from reelsim.plans import training
from reelsim.plans.training import train_neighbors
from reelsim.sources.model_tables import save_model
from reelsim.sources import tables, uploads
from reelsim.sources.store import TableStore

HISTORY_TABLE = "movie_ratings"
CATALOG_TABLE = "movies"
RATING_LINE_QUARANTINE = "rating_line_quarantine"
CATALOG_LINE_QUARANTINE = "catalog_line_quarantine"
COOCCURRENCE_TABLE = "pair_cooccurrence"

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


# ---------------------------------------------------------------- DataFrame level


def merge_rating_uploads(history: DataFrame, lines: DataFrame) -> DataFrame:
    """The history with every valid upload row added, one row per user and
    movie: the greatest ``ts`` wins (null lowest), then the greater rating."""
    valid = uploads.scan_ratings_csv(lines).select(*RATING_COLUMNS)
    return stats.ratings_latest_per_pair(history.select(*RATING_COLUMNS).unionByName(valid))


def catalog_updates(lines: DataFrame) -> DataFrame:
    """Per movie id, its last valid upload line by file name, then line number."""
    valid = uploads.scan_catalog_csv(lines)
    latest = F.max_by(F.struct("title", "genres"), F.struct("file_name", "line_no"))
    return valid.groupBy("movie_id").agg(latest.alias("entry")).select(
        "movie_id", "entry.title", "entry.genres"
    )


def merge_catalog_uploads(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """The catalog with new movies added and corrected movies replaced."""
    updates = catalog_updates(lines)
    kept = movies.select("movie_id", "title", "genres").join(
        updates.select("movie_id"), "movie_id", "left_anti"
    )
    return kept.unionByName(updates)


def _blocked_pairs(
    left: DataFrame, right: DataFrame, blocks: DataFrame
) -> DataFrame:
    return P.co_rated(
        P.with_blocks(left, blocks), P.with_blocks(right, blocks), "lower"
    ).select("movie_id", "neighbor_id")


def update_cooccurrence(
    covered: DataFrame,
    counts: DataFrame,
    incoming: DataFrame,
    min_raters: int = MIN_RATERS,
    block: int = PAIR_BLOCK,
    counted_from: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Bring stored pair counts up to date with new rated pairs.

    ``covered`` holds the distinct ``(user_id, movie_id)`` the stored
    ``counts`` ``(movie_id, neighbor_id, n_common)`` were built from;
    ``incoming`` holds rated pairs, old or new.  ``counted_from`` is the
    ``min_raters`` of the stored counts, if it was another one.  Returns ``(delta, updated)``:
    the pairs not covered before, and counts equal to a full recount over
    ``covered + delta``, with ``n_a`` and ``n_b`` from the merged set.

    Work is proportional to the new pairs times their users' degrees: only
    pairs with at least one new side are enumerated for anchors that were
    already popular; anchors that become popular are counted from scratch.
    """
    delta = written(incoming.select("user_id", "movie_id").distinct().join(
        covered, ["user_id", "movie_id"], "left_anti"
    ))
    merged = covered.unionByName(delta)
    old_popular = written(
        stats.popular_items(stats.item_raters(covered), counted_from or min_raters).select("movie_id")
    )
    raters = written(stats.item_raters(merged))
    new_popular = stats.popular_items(raters, min_raters).select("movie_id")
    fresh = new_popular.join(old_popular, "movie_id", "left_anti")

    touched = delta.select("user_id").distinct()
    merged_touched = merged.join(touched, "user_id", "left_semi")
    covered_touched = covered.join(touched, "user_id", "left_semi")
    blocks = P.user_blocks(merged_touched, block)
    new_first = _blocked_pairs(
        delta.join(old_popular, "movie_id", "left_semi"), merged_touched, blocks
    )
    old_first = _blocked_pairs(
        covered_touched.join(old_popular, "movie_id", "left_semi"), delta, blocks
    )
    increments = new_first.unionByName(old_first).groupBy("movie_id", "neighbor_id").agg(
        F.count(F.lit(1)).alias("n_delta")
    )
    carried = (
        counts.select("movie_id", "neighbor_id", "n_common")
        .join(increments, ["movie_id", "neighbor_id"], "full_outer")
        .select(
            "movie_id",
            "neighbor_id",
            (F.coalesce(F.col("n_common"), F.lit(0)) + F.coalesce(F.col("n_delta"), F.lit(0)))
            .alias("n_common"),
        )
    )
    kept = carried.join(new_popular, "movie_id", "left_semi")
    if not fresh.isEmpty():
        recounted = _blocked_pairs(
            merged.join(fresh, "movie_id", "left_semi"), merged, P.user_blocks(merged, block)
        ).groupBy("movie_id", "neighbor_id").agg(F.count(F.lit(1)).alias("n_common"))
        kept = kept.unionByName(recounted)
    updated = (
        kept
        .join(raters.withColumnRenamed("n_raters", "n_a"), "movie_id")
        .join(
            raters.select(F.col("movie_id").alias("neighbor_id"), F.col("n_raters").alias("n_b")),
            "neighbor_id",
        )
        .select(*P.PAIR_COLUMNS)
    )
    return delta, updated


# ---------------------------------------------------------------- jobs over a table folder


def _store_rows(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    path = store.write(name, df)
    return store.spark.read.schema(df.schema).parquet(path)


def scan_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid uploaded rating lines as typed rows."""
    return uploads.scan_ratings_csv(tables.rating_uploads(spark, tables_dir))


def malformed_rating_lines(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Rejected rating lines with reasons, stored in the quarantine table."""
    rejected = uploads.malformed_rating_lines(tables.rating_uploads(spark, tables_dir))
    return _store_rows(store_for(spark, tables_dir, store_root), RATING_LINE_QUARANTINE, rejected)


def upload_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded rating file: considered, accepted and rejected lines."""
    return uploads.upload_file_report(tables.rating_uploads(spark, tables_dir))


def scan_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid uploaded catalog lines as typed movie rows."""
    return uploads.scan_catalog_csv(tables.catalog_uploads(spark, tables_dir))


def malformed_catalog_lines(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Rejected catalog lines, stored in the quarantine table."""
    rejected = uploads.malformed_catalog_lines(tables.catalog_uploads(spark, tables_dir))
    return _store_rows(
        store_for(spark, tables_dir, store_root), CATALOG_LINE_QUARANTINE, rejected
    )


def rating_file_ingest(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Quarantine bad upload lines, merge the valid ones into the history,
    store the merged history as its new version and return it.

    The history is the rating table together with what earlier ingests stored;
    the same rule picks the row of a user and movie whatever the order."""
    lines = tables.rating_uploads(spark, tables_dir)
    store = store_for(spark, tables_dir, store_root)
    store.write(RATING_LINE_QUARANTINE, uploads.malformed_rating_lines(lines))
    history = tables.movie_ratings(spark, tables_dir).select(*RATING_COLUMNS)
    earlier = store.read(HISTORY_TABLE, history.schema)
    merged = merge_rating_uploads(history.unionByName(earlier), lines)
    return _store_rows(store, HISTORY_TABLE, merged).select(*RATING_COLUMNS)


def streamed_rating_ingest(
    spark: SparkSession, tables_dir: str, archive: str, store_root: str | None = None
) -> DataFrame:
    """Merge the ratings that a stream has archived into the history, by the
    same rule as uploads, and store and return the merged history."""
    store = store_for(spark, tables_dir, store_root)
    history = tables.movie_ratings(spark, tables_dir).select(*RATING_COLUMNS)
    streamed = spark.read.schema(history.schema).parquet(archive)
    rows = history.unionByName(store.read(HISTORY_TABLE, history.schema)).unionByName(streamed)
    return _store_rows(store, HISTORY_TABLE, stats.ratings_latest_per_pair(rows)).select(*RATING_COLUMNS)


def current_catalog(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """The catalog as earlier ingests stored it, with any movies that the
    catalog table has gained since."""
    movies = tables.movies(spark, tables_dir).select("movie_id", "title", "genres")
    earlier = store.read(CATALOG_TABLE, movies.schema)
    return earlier.unionByName(movies.join(earlier.select("movie_id"), "movie_id", "left_anti"))


def catalog_file_ingest(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Quarantine bad catalog lines, upsert new and corrected movies, store
    the merged catalog as its new version and return it."""
    lines = tables.catalog_uploads(spark, tables_dir)
    store = store_for(spark, tables_dir, store_root)
    store.write(CATALOG_LINE_QUARANTINE, uploads.malformed_catalog_lines(lines))
    merged = merge_catalog_uploads(current_catalog(spark, tables_dir, store), lines)
    return _store_rows(store, CATALOG_TABLE, merged)


def catalog_from_csv_file(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Load the catalog from CSV files given by path, of any size, and return it.

    Of several valid lines for one movie the last counts; ``line_no`` says which
    it was.  Rejected lines go to the quarantine table with their line numbers.
    The loaded catalog replaces the one that the store had."""
    lines = uploads.read_upload_files(spark, path)
    store = store_for(spark, path, store_root)
    store.write(CATALOG_LINE_QUARANTINE, uploads.malformed_catalog_lines(lines))
    last = F.max_by(F.struct("title", "genres", "line_no"), F.struct("file_name", "line_no"))
    catalog = uploads.scan_catalog_csv(lines).groupBy("movie_id").agg(last.alias("entry"))
    return _store_rows(store, CATALOG_TABLE, catalog.select("movie_id", "entry.*"))


def retrain_after_ingest(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    min_common: int = MIN_COMMON,
    top_k: int = TOP_K,
    store_root: str | None = None,
) -> DataFrame:
    """Ingest the rating uploads, then retrain on the stored merged history
    and commit a new model version (neighbours and averages), which a
    running stream picks up at its next micro-batch."""
    merged = rating_file_ingest(spark, tables_dir, store_root)
    neighbors = train_neighbors(merged, min_raters, min_common, top_k)
    store = store_for(spark, tables_dir, store_root)
    item_stats = stats.item_average_rating(merged, current_catalog(spark, tables_dir, store))
    return save_model(store, neighbors, item_stats, top_k)


def incremental_cooccurrence_update(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int = MIN_RATERS,
    store_root: str | None = None,
) -> DataFrame:
    """Update the stored pair counts with the uploaded ratings.

    The stored state is one commit per update holding the new counts and the
    rated pairs added by that update; the pairs covered by the counts are the
    union of every commit's additions.  Without stored state, the first commit
    counts the rating history in full.  Running the update again on the same
    files adds no pair and leaves the counts unchanged.
    """
    store = store_for(spark, tables_dir, store_root)
    pair_schema = "user_id bigint, movie_id bigint"
    threshold = spark.createDataFrame([(min_raters,)], "min_raters bigint")
    if not store.exists(COOCCURRENCE_TABLE):
        base = stats.rated_pairs(tables.movie_ratings(spark, tables_dir))
        counts = P.pair_cooccurrence(training.rated_items(base), min_raters)
        store.write_parts(
            COOCCURRENCE_TABLE, {"counts": counts, "added": base, "threshold": threshold}
        )
    commits = store.committed_paths(COOCCURRENCE_TABLE)
    covered = spark.read.schema(pair_schema).parquet(*[f"{p}/added" for p in commits])
    counts = spark.read.schema(schemas.PAIR_COUNTS).parquet(f"{commits[-1]}/counts")
    incoming = uploads.scan_ratings_csv(tables.rating_uploads(spark, tables_dir))
    incoming = incoming.select("user_id", "movie_id").unionByName(
        tables.movie_ratings(spark, tables_dir).select("user_id", "movie_id")
    )
    counted_from = spark.read.parquet(f"{commits[-1]}/threshold").first()["min_raters"]
    delta, updated = update_cooccurrence(
        covered, counts, incoming, min_raters, counted_from=counted_from
    )
    path = store.write_parts(
        COOCCURRENCE_TABLE, {"counts": updated, "added": delta, "threshold": threshold}
    )
    return spark.read.schema(schemas.PAIR_COUNTS).parquet(f"{path}/counts")


# ---------------------------------------------------------------- DuckDB statements of the results

_SPACE_TAB = "' ' || chr(9)"
RATING_LINE_CHECKS_CTE = f"""considered AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
    FROM rating_uploads WHERE line_no <> 1),
split AS (
    SELECT file_name, line_no, line,
           (length(text) - length(replace(text, '"', ''))) % 2 = 0 AS balanced,
           list_transform(regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"])*),', 1),
               lambda f: trim(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                   THEN replace(f[2:-2], '""', '"') ELSE f END, {_SPACE_TAB})) AS fields
    FROM considered WHERE text <> ''),
checked AS (
    SELECT file_name, line_no, line, fields,
           CASE WHEN NOT balanced OR len(fields) <> 4 THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[1], '[+-]?[0-9]+')
                          AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
                  OR NOT (regexp_full_match(fields[2], '[+-]?[0-9]+')
                          AND try_cast(fields[2] AS BIGINT) IS NOT NULL) THEN 'bad_id'
                WHEN fields[3] <> '' AND NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\\.[0-9]+)?')
                    THEN 'bad_rating'
                WHEN fields[4] <> '' AND NOT (regexp_full_match(fields[4], '[+-]?[0-9]+')
                          AND try_cast(fields[4] AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
           END AS reason
    FROM split),
valid AS (
    SELECT file_name, line_no, CAST(fields[1] AS BIGINT) AS user_id,
           CAST(fields[2] AS BIGINT) AS movie_id,
           CAST(nullif(fields[3], '') AS DOUBLE) AS rating,
           CAST(nullif(fields[4], '') AS BIGINT) AS ts
    FROM checked WHERE reason IS NULL)"""
SCAN_RATINGS_CSV_SQL = f"WITH {RATING_LINE_CHECKS_CTE} SELECT * FROM valid"
MALFORMED_RATING_LINES_SQL = f"""WITH {RATING_LINE_CHECKS_CTE}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""
UPLOAD_FILE_REPORT_SQL = f"""WITH {RATING_LINE_CHECKS_CTE}
SELECT f.file_name, coalesce(count(c.line_no), 0) AS n_lines,
       coalesce(count(c.line_no) FILTER (WHERE c.reason IS NULL), 0) AS n_valid,
       coalesce(count(c.line_no) FILTER (WHERE c.reason IS NOT NULL), 0) AS n_invalid
FROM (SELECT DISTINCT file_name FROM rating_uploads) f
LEFT JOIN checked c USING (file_name) GROUP BY f.file_name"""
MERGED_HISTORY_CTE = f"""{RATING_LINE_CHECKS_CTE},
merged AS (
    SELECT user_id, movie_id, rating, ts FROM (
        SELECT user_id, movie_id, rating, ts FROM movie_ratings
        UNION ALL SELECT user_id, movie_id, rating, ts FROM valid)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1)"""
RATING_FILE_INGEST_SQL = f"WITH {MERGED_HISTORY_CTE} SELECT * FROM merged"
CATALOG_LINE_CHECKS_CTE = """split AS (
    SELECT file_name, line_no, line,
           (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS balanced,
           list_transform(regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                              THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM catalog_uploads WHERE line_no <> 1 AND line <> ''),
checked AS (
    SELECT *, balanced AND len(fields) = 3
              AND regexp_full_match(trim(fields[1], ' '), '[+-]?[0-9]+')
              AND try_cast(trim(fields[1], ' ') AS BIGINT) IS NOT NULL AS valid
    FROM split)"""
SCAN_CATALOG_CSV_SQL = f"""WITH {CATALOG_LINE_CHECKS_CTE}
SELECT file_name, line_no, CAST(trim(fields[1], ' ') AS BIGINT) AS movie_id,
       fields[2] AS title, fields[3] AS genres
FROM checked WHERE valid"""
MALFORMED_CATALOG_LINES_SQL = f"""WITH {CATALOG_LINE_CHECKS_CTE}
SELECT file_name, line_no, line FROM checked WHERE NOT valid"""
CATALOG_FILE_INGEST_SQL = f"""WITH updates AS (
    SELECT movie_id, title, genres FROM ({SCAN_CATALOG_CSV_SQL})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM updates)
UNION ALL SELECT movie_id, title, genres FROM updates"""
RETRAIN_AFTER_INGEST_SQL = f"""WITH {MERGED_HISTORY_CTE},
{training.NEIGHBORS_CTES.replace("FROM movie_ratings", "FROM merged")}
SELECT movie_id, neighbor_id, n_common, jaccard, rank FROM topk"""
INCREMENTAL_COOCCURRENCE_UPDATE_SQL = f"""WITH {RATING_LINE_CHECKS_CTE},
up AS (SELECT user_id, movie_id FROM movie_ratings UNION SELECT user_id, movie_id FROM valid),
{training.RATERS_CTE}, {training.COOCCURRENCE_CTE}
SELECT movie_id, neighbor_id, n_common, n_a, n_b FROM cooc"""

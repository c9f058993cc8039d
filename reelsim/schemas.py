"""Declared schemas of every table the jobs read or write.

Schemas are declared rather than inferred, so empty inputs still produce typed
results and a bad value can never widen a column.
"""

from pyspark.sql import types as T

ID = T.LongType()
ID_LIST = T.ArrayType(T.LongType(), True)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", ID, True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", ID, True),
        T.StructField("movie_id", ID, True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("ts", T.LongType(), True),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RATING_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

USER_LISTS = T.StructType(
    [
        T.StructField("user_id", ID, True),
        T.StructField("movie_list", ID_LIST, True),
        T.StructField("recommend_list", ID_LIST, True),
    ]
)

ITEM_STATS = T.StructType(
    [
        T.StructField("movie_id", ID, True),
        T.StructField("rating_avg", T.DoubleType(), True),
        T.StructField("title", T.StringType(), True),
    ]
)

NEIGHBOR_SLOT = T.StructType(
    [T.StructField("_1", ID, True), T.StructField("_2", T.DoubleType(), True)]
)

NEIGHBORS_LONG = T.StructType(
    [
        T.StructField("movie_id", ID, True),
        T.StructField("neighbor_id", ID, True),
        T.StructField("jaccard", T.DoubleType(), True),
        T.StructField("rank", T.LongType(), True),
    ]
)

PAIR_COUNTS = T.StructType(
    [
        T.StructField("movie_id", ID, True),
        T.StructField("neighbor_id", ID, True),
        T.StructField("n_common", T.LongType(), True),
        T.StructField("n_a", T.LongType(), True),
        T.StructField("n_b", T.LongType(), True),
    ]
)


def neighbors_wide(top_k: int) -> T.StructType:
    """Wide neighbour layout: ``popular_id`` and slots ``item_1..item_k``."""
    fields = [T.StructField("popular_id", ID, True)]
    fields += [T.StructField(f"item_{r}", NEIGHBOR_SLOT, True) for r in range(1, top_k + 1)]
    return T.StructType(fields)


TABLES = {
    "movies": MOVIES,
    "movie_ratings": MOVIE_RATINGS,
    "partner_ratings": MOVIE_RATINGS,
    "rating_uploads": UPLOAD_LINES,
    "catalog_uploads": UPLOAD_LINES,
    "rating_messages": RATING_MESSAGES,
    "user_lists": USER_LISTS,
}

SIMILAR_MOVIES = "array<struct<movie_id:bigint,title:string,jaccard:double>>"
MODEL_DOCUMENTS = f"movie_id bigint, title string, rating_avg double, neighbors {SIMILAR_MOVIES}"

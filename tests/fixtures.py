"""Small hand-checkable inputs built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsim import schemas

# Five users; item 50 is rated but not catalogued, item 60 the reverse.
SMALL_RATINGS = {
    1: {10: 5.0, 20: 4.0, 30: 3.0, 50: 2.0},
    2: {10: 4.0, 20: 4.0, 30: 5.0, 50: 3.0},
    3: {10: 3.0, 20: 4.0, 40: 5.0},
    4: {10: 4.0, 40: 4.0},
    5: {20: 2.0, 30: 1.0},
}
SMALL_CATALOG = [(10, "A", "Drama"), (20, "B", "Drama"), (30, "C", "Comedy"), (40, "D", "War"), (60, "F", "War")]


def small_ratings(spark: SparkSession) -> DataFrame:
    rows = [
        (u, m, r, 1_000 + i)
        for i, (u, items) in enumerate(SMALL_RATINGS.items())
        for m, r in items.items()
    ]
    return spark.createDataFrame(rows, schemas.MOVIE_RATINGS)


def small_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SMALL_CATALOG, schemas.MOVIES)


def golden_ratings(spark: SparkSession) -> DataFrame:
    """Counts chosen so that item 1210's neighbours and their averages have
    known values: 1210 by users 1-217 at 4.0; 1580 by 1-127 and 1001-1063
    (4.0 for users 1-62, else 3.5); 1270 by 1-138 and 2001-2088 (4.5 for
    users 1-7, else 4.0); 1291 by 1-112 and 3001-3035 (4.5 for users 1-5,
    else 4.0)."""
    rows = [(u, 1210, 4.0, 1) for u in range(1, 218)]
    rows += [(u, 1580, 4.0 if u <= 62 else 3.5, 1) for u in [*range(1, 128), *range(1001, 1064)]]
    rows += [(u, 1270, 4.5 if u <= 7 else 4.0, 1) for u in [*range(1, 139), *range(2001, 2089)]]
    rows += [(u, 1291, 4.5 if u <= 5 else 4.0, 1) for u in [*range(1, 113), *range(3001, 3036)]]
    return spark.createDataFrame(rows, schemas.MOVIE_RATINGS)


def golden_catalog(spark: SparkSession) -> DataFrame:
    rows = [
        (1210, "Star Wars: Episode VI - Return of the Jedi (1983)", "Action"),
        (1580, "Men in Black (a.k.a. MIB) (1997)", "Action"),
        (1270, "Back to the Future (1985)", "Comedy"),
        (1291, "Indiana Jones and the Last Crusade (1989)", "Action"),
    ]
    return spark.createDataFrame(rows, schemas.MOVIES)

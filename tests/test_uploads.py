"""Parsing of uploaded CSV lines and rating messages."""

from __future__ import annotations

from reelsim import schemas
from reelsim.sources import messages

RATING_FILE = [
    "﻿userId,movieId,rating,timestamp\r",
    '"4454","1115",5.0,1761955498\r',
    " 9167, 1661 ,4.0 ,1761967638",
    "43612,7323,,1761971544",
    "2,10,3.0",
    "3,10,2.0,100,extra",
    "2,x,3.0,100",
    "534,1759,four,1761995020",
    "35635,5292,3.5,1761984604.5",
    ",,,",
    "",
    "NaN,1,2,3",
    '1,"2,3,4',
    "\r",
    "7,8,+4.5,-12",
]


def lines_df(spark, lines, name="landing/a.csv"):
    rows = [(name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.UPLOAD_LINES)


def test_messages_read_only_the_first_two_fields(spark):
    # Made-up message values covering the accepted and rejected shapes.
    values = ["1,10", " 1 ,10,junk", "5", "a,b", "1,7.0", "", "1;7;4;9", "１,２", "2,3\r", '{"u": 1}']
    rows = [("ratings", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.RATING_MESSAGES)
    events = sorted((r.offset, r.user_id, r.movie_id) for r in messages.parse_rating_messages(df).collect())
    assert events == [(0, 1, 10), (1, 1, 10), (8, 2, 3)]
    rejected = sorted(r.offset for r in messages.message_quarantine(df).collect())
    assert rejected == [2, 3, 4, 5, 6, 7, 9]

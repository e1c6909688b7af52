"""Relaxed readers of time, duration and date text, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from onair import jobs
from onair.functions.relaxed import relaxed_seconds, relaxed_timestamp
from tests.conftest import folder

DURATIONS = [
    ("00:03:35", 215), ("3:35", 3 * 3600 + 35 * 60), ("3:05:07", 3 * 3600 + 5 * 60 + 7),
    ("100:00:00", 360000), ("1 02:00", 86400 + 7200), ("1 02:00:03", 86400 + 7203),
    ("45", 45), ("335", 215), ("10203", 3600 + 2 * 60 + 3), ("00:03:35.75", 216),
    ("00:03:35.49", 215), ("1 10", 86400 + 36000), ("-01:00:00", -3600), ("00:03:35\n", None),
    (" 00:01:00 ", 60), ("00:61:00", None), ("00:00:60", None), ("abc", None), ("", None),
    ("199", None), (None, None),
]

TIMESTAMPS = [
    ("2023-07-01 10:20:30", dt.datetime(2023, 7, 1, 10, 20, 30)),
    ("2023-07-01 10:20", dt.datetime(2023, 7, 1, 10, 20)),
    ("2023/7/1 9:5:3", dt.datetime(2023, 7, 1, 9, 5, 3)),
    ("2023-07-01T10:20:30", dt.datetime(2023, 7, 1, 10, 20, 30)),
    ("23-07-01 10:20:30", dt.datetime(2023, 7, 1, 10, 20, 30)),
    ("99-12-31", dt.datetime(1999, 12, 31)),
    ("2023-07-01", dt.datetime(2023, 7, 1)),
    ("20230701102030", dt.datetime(2023, 7, 1, 10, 20, 30)),
    ("20230701", dt.datetime(2023, 7, 1)),
    ("2023-07-01 10:20:30.999", dt.datetime(2023, 7, 1, 10, 20, 31)),
    ("2012^12^31 11+30+45", dt.datetime(2012, 12, 31, 11, 30, 45)),
    ("230701", dt.datetime(2023, 7, 1)), ("230701102030", dt.datetime(2023, 7, 1, 10, 20, 30)),
    ("2023-02-30 10:00:00", None), ("2023-07-01 25:00:00", None), ("yesterday", None), (None, None),
]


@pytest.fixture
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def test_relaxed_durations(utc):
    df = utc.createDataFrame(DURATIONS, "text string, want int")
    for text, want, got in df.select("text", "want", relaxed_seconds("text").alias("got")).collect():
        assert got == want, text


def test_time_of_day_stays_below_a_day(utc):
    df = utc.createDataFrame([("23:59:59",), ("24:00:00",), ("1 00:00",), ("-00:00:01",)], "text string")
    got = [r[0] for r in df.select(relaxed_seconds("text", time_of_day=True)).collect()]
    assert got == [86399, None, None, None]


def test_relaxed_timestamps(utc):
    df = utc.createDataFrame([(t,) for t, _ in TIMESTAMPS], "text string")
    got = [r[0] for r in df.select(relaxed_timestamp("text")).collect()]
    assert got == [w for _, w in TIMESTAMPS]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_relaxed_reading_extends_strict_reading(spark, where):
    from pyspark.sql import functions as F

    from onair import jobs
    from tests.conftest import folder
    df = jobs.relaxed_time_reading(spark, folder(where))
    disagree = df.where(F.col("strict_reading").isNotNull()
                        & ~F.col("strict_reading").eqNullSafe(F.col("relaxed_reading")))
    assert disagree.count() == 0
    assert df.where(F.col("value").isNull()).count() == 0


def test_values_beyond_what_the_source_stores_are_unreadable(spark):
    row = spark.createDataFrame([("838:59:59", "839:00:00", "-839:00", "2038-01-19 03:14:07", "2038-01-19 03:14:08", "1969-12-31 10:00")], "a string, b string, c string, d string, e string, f string")
    found = row.select(*[relaxed_seconds(c) for c in "abc"], *[relaxed_timestamp(c) for c in "def"]).first()
    assert found[0] == 3020399 and found[3] is not None and [found[i] for i in (1, 2, 4, 5)] == [None] * 4


def test_the_whole_query_compiles(spark):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        jobs.relaxed_time_reading(spark, folder("sf0.001")).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")

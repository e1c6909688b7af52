"""Two-level gap search against a brute-force scan, for several bucket widths."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from onair.plans.airplay import song_rotation_gaps
from onair.sources.schemas import RAW

BASE = dt.datetime(2023, 7, 1)


def _rows():
    rng = random.Random(7)
    rows, pid = [], 0
    for song in [1, 2, 3, None]:
        for _ in range({1: 60, 2: 1, 3: 12, None: 5}[song]):
            pid += 1
            start = BASE + dt.timedelta(seconds=rng.randrange(0, 20000))
            text = start.strftime("%Y-%m-%d %H:%M:%S")
            rows.append((pid, song, text, None, 1, 10, BASE))
    pid += 1
    rows.append((pid, 3, rows[-6][2], None, 1, 10, BASE))              # same start as another play: gap 0
    rows.append((1, 1, "2023-07-09 00:00:00", None, 1, 10, BASE - dt.timedelta(days=1)))  # older delivery
    return rows


def _brute(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[6] > latest[r[0]][6]:
            latest[r[0]] = r
    starts: dict[int, list[dt.datetime]] = {}
    for r in latest.values():
        if r[1] is not None:
            starts.setdefault(r[1], []).append(dt.datetime.strptime(r[2], "%Y-%m-%d %H:%M:%S"))
    out = {}
    for song, ts in starts.items():
        ts.sort()
        gaps = [(int((b - a).total_seconds()), a) for a, b in zip(ts, ts[1:])]
        best = max(gaps, key=lambda g: (g[0], -g[1].timestamp())) if gaps else (None, None)
        out[song] = (len(ts), ts[0], ts[-1], best[0], best[1])
    return out


@pytest.mark.parametrize("bucket", [7, 600, 3600, 86400])
def test_gaps_match_brute_force(spark, bucket):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _rows()
    df = spark.createDataFrame(rows, RAW["dailysongs"])
    got = {r.song_id: (r.plays, r.first_play, r.last_play, r.longest_gap_seconds, r.gap_start)
           for r in song_rotation_gaps(df, bucket_seconds=bucket).collect()}
    assert got == _brute(rows)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_hourly_shares_sum_to_one(spark, where):
    from pyspark.sql import functions as F

    from onair import jobs
    from tests.conftest import folder
    shares = jobs.listener_share_by_hour(spark, folder(where))
    days = (shares.groupBy("show_id", "play_date")
                  .agg(F.sum("share").alias("total"), F.max("day_listeners").alias("day")))
    off = days.where((F.col("day") > 0) & (F.abs(F.col("total") - 1.0) > 1e-9)).count()
    empty = days.where((F.col("day") == 0) & F.col("total").isNotNull()).count()
    assert off == 0 and empty == 0
    assert shares.where((F.col("hour") < 0) | (F.col("hour") > 23)).count() == 0

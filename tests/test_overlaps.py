"""Levelled interval join for overlapping plays against a brute-force pair scan."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from onair.plans.airplay import overlapping_plays
from onair.sources.schemas import RAW

BASE = dt.datetime(2023, 7, 1)


def _fmt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _rows():
    rng = random.Random(11)
    rows = []
    for pid in range(1, 160):
        start = BASE + dt.timedelta(seconds=rng.randrange(0, 40000))
        length = rng.choice([30, 179, 180, 181, 400, 3600, 90000, 400000])
        rows.append((pid, 1, _fmt(start), _fmt(start + dt.timedelta(seconds=length)), rng.choice([1, 2]), 5, BASE))
    # touching ends, identical spans, a nested play, and plays that never qualify
    rows += [(500, 1, "2023-07-02 10:00:00", "2023-07-02 10:03:00", 3, 5, BASE),
             (501, 1, "2023-07-02 10:03:00", "2023-07-02 10:06:00", 3, 5, BASE),
             (502, 1, "2023-07-02 10:03:00", "2023-07-02 10:06:00", 3, 5, BASE),
             (503, 1, "2023-07-02 09:00:00", "2023-07-05 09:00:00", 3, 5, BASE),
             (504, 1, "2023-07-02 10:04:00", "2023-07-02 10:04:00", 3, 5, BASE),
             (505, 1, "2023-07-02 10:04:00", None, 3, 5, BASE),
             (506, 1, "2023-07-02 10:04:00", "2023-07-02 10:05:00", None, 5, BASE)]
    return rows


def _brute(rows):
    plays = []
    for pid, _, s, e, show, _, _ in rows:
        if show is None or s is None or e is None:
            continue
        s, e = dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e)
        if s < e:
            plays.append((pid, show, s, e))
    out = set()
    for i, (p, sp, s1, e1) in enumerate(plays):
        for q, sq, s2, e2 in plays[i + 1:]:
            if sp == sq and s1 < e2 and s2 < e1:
                out.add((sp, min(p, q), max(p, q), int((min(e1, e2) - max(s1, s2)).total_seconds())))
    return out


@pytest.mark.parametrize("bucket", [60, 180, 7200])
def test_overlaps_match_brute_force(spark, bucket):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _rows()
    got = [tuple(r) for r in overlapping_plays(spark.createDataFrame(rows, RAW["dailysongs"]),
                                               bucket_seconds=bucket).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute(rows)

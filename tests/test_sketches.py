"""Sketch estimates against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from onair import jobs
from tests.conftest import duck, folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("where", FOLDERS)
def test_distinct_songs_within_five_percent(spark, where):
    path = folder(where)
    got = {r.show_id: r.distinct_songs for r in jobs.approx_distinct_songs_per_show(spark, path).collect()}
    exact = dict(duck(path).sql(
        "SELECT show_id, count(DISTINCT song_id) FROM dailysongs "
        "WHERE show_id IS NOT NULL AND song_id IS NOT NULL GROUP BY show_id").fetchall())
    assert set(got) == set(exact)
    for show, n in exact.items():
        assert abs(got[show] - n) <= 0.05 * n, (show, got[show], n)


@pytest.mark.parametrize("where", FOLDERS)
def test_listener_quantiles_within_rank_bound(spark, where):
    path = folder(where)
    got = {r.show_id: r for r in jobs.approx_listener_quantiles(spark, path).collect()}
    con = duck(path)
    kept = con.sql("""
        SELECT show_id, num_of_listeners FROM (
            SELECT *, row_number() OVER (PARTITION BY daily_song_id
                ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id NULLS FIRST,
                         show_id NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST) AS rn FROM dailysongs)
        WHERE rn = 1 AND show_id IS NOT NULL AND num_of_listeners IS NOT NULL""").fetchall()
    groups: dict[int, list[int]] = {}
    for show, v in kept:
        groups.setdefault(show, []).append(v)
    assert set(got) == set(groups)
    for show, values in groups.items():
        values.sort()
        n = len(values)
        row = got[show]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in [(0.5, row.p50), (0.9, row.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (show, q, est)
            assert min(abs(r - target) for r in ranks) <= slack, (show, q, est, target)


def test_heavy_hitters_exact_on_built_rows(spark):
    # one song holds a third of the rows, one just above and one exactly at one percent;
    # NULLs are not counted
    rows = [(1,)] * 134 + [(2,)] * 5 + [(3,)] * 4 + [(None,)] * 50 + [(i,) for i in range(10, 267)]
    df = spark.createDataFrame(rows, "song_id bigint")
    from onair.operators.sketches import heavy_hitters
    got = {r.song_id: r.share for r in heavy_hitters(df, "song_id", 0.01).collect()}
    assert got == {1: pytest.approx(134 / 400), 2: pytest.approx(5 / 400)}

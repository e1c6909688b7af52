"""Learned jobs against the baselines they must beat, on held-out rows."""

from __future__ import annotations

import math

import pytest

from onair import jobs
from tests.conftest import duck, folder

KEPT = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id NULLS FIRST,
                         show_id NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST) AS rn FROM dailysongs)
    WHERE rn = 1 AND num_of_listeners > 0
      AND try_strptime(start_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NOT NULL
"""


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_listener_forecast_beats_show_median(spark, where):
    path = folder(where)
    con = duck(path)
    con.execute(f"CREATE VIEW kept AS SELECT *, try_strptime(start_time, "
                f"['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS ts FROM ({KEPT})")
    test = dict(con.sql("SELECT daily_song_id, num_of_listeners FROM kept "
                        "WHERE ts >= TIMESTAMP '2023-07-01'").fetchall())
    baseline = dict(con.sql("""
        WITH train AS (SELECT * FROM kept WHERE ts < TIMESTAMP '2023-07-01'),
             per_show AS (SELECT show_id, quantile_disc(num_of_listeners, 0.5) AS m FROM train GROUP BY show_id),
             overall AS (SELECT quantile_disc(num_of_listeners, 0.5) AS m FROM train)
        SELECT k.daily_song_id, coalesce(p.m, o.m) FROM kept k CROSS JOIN overall o
        LEFT JOIN per_show p ON k.show_id = p.show_id WHERE k.ts >= TIMESTAMP '2023-07-01'""").fetchall())
    got = {r.daily_song_id: r.predicted for r in jobs.listener_forecast(spark, path).collect()}
    assert set(got) == set(test)
    if not test:
        return
    assert all(p > 0 for p in got.values())
    err = sum(abs(math.log(got[k]) - math.log(v)) for k, v in test.items()) / len(test)
    base = sum(abs(math.log(baseline[k]) - math.log(v)) for k, v in test.items()) / len(test)
    assert err <= base + 1e-9, (err, base)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_genre_suggestions_beat_majority_genre(spark, where):
    path = folder(where)
    con = duck(path)
    con.execute("""CREATE VIEW tags AS SELECT DISTINCT gs.song_id, gs.genre_id FROM genre_song gs
                   JOIN (SELECT DISTINCT genre_id FROM genres) g ON gs.genre_id = g.genre_id""")
    wanted = {r[0] for r in con.sql("""
        SELECT DISTINCT song_id FROM songs
        WHERE song_id NOT IN (SELECT song_id FROM tags) OR song_id % 10 = 0 AND song_id IN (SELECT song_id FROM tags)
        """).fetchall()}
    got = {r.song_id: r.genre_id for r in jobs.untagged_song_genres(spark, path).collect()}
    assert set(got) == wanted
    genres = {r[0] for r in con.sql("SELECT genre_id FROM genres").fetchall()}
    assert set(got.values()) <= genres
    held = {}
    for song, genre in con.sql("SELECT song_id, genre_id FROM tags WHERE song_id % 10 = 0").fetchall():
        held.setdefault(song, set()).add(genre)
    if not held:
        return
    top = con.sql("""SELECT genre_id FROM tags WHERE song_id % 10 <> 0 GROUP BY genre_id
                     ORDER BY count(DISTINCT song_id) DESC, genre_id LIMIT 1""").fetchall()
    majority = top[0][0] if top else None
    hits = sum(got[s] in g for s, g in held.items())
    base = sum(majority in g for g in held.values())
    assert hits >= base, (hits, base, len(held))


def test_song_tables_are_not_broadcast(spark, capsys):
    jobs.untagged_song_genres(spark, folder("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [song_id" in plan and "BroadcastHashJoin [song_id" not in plan

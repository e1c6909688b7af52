"""Song variety, songs played together and song pull against plain computations on whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from onair import jobs
from onair.functions import read_play_time
from onair.operators.dedupe import latest_delivery
from onair.plans import rotation
from onair.session import kept_together
from onair.sources.schemas import RAW
from onair.sources.tables import read_raw
from tests.conftest import folder


def timed(plays):
    return plays.withColumn("at", read_play_time("start_time")).where("song_id is not null and show_id is not null and at is not null").collect()


def play(n, song, show, start, listeners=100):
    return n, song, start, None, show, listeners, dt.datetime(2023, 5, 1)


def plays_table(spark, rows):
    names = ["daily_song_id", "song_id", "start_time", "end_time", "show_id", "num_of_listeners", "received_at"]
    types = {f.name: f.dataType.simpleString() for f in RAW["dailysongs"]}
    return spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names))


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_variety_is_near_the_true_number(spark, where):
    songs = defaultdict(set)
    for r in timed(read_raw(spark, folder(where), "dailysongs")):
        songs[r.show_id, r.at.date()].add(r.song_id)
    got = {(r.show_id, r.play_date): r.distinct_songs for r in jobs.show_song_variety(spark, folder(where)).collect()}
    assert got.keys() == songs.keys()
    for (show, date), found in got.items():
        true = set().union(*(songs.get((show, date - dt.timedelta(d)), set()) for d in range(28)))
        assert abs(found - len(true)) <= 0.05 * len(true)


def test_variety_of_any_period_comes_from_the_daily_sketches(spark):
    rows = [play(n, n % 5000, 1, f"2023-05-{1 + n % 9:02d} 10:00") for n in range(20000)]
    summaries = rotation.daily_songs(plays_table(spark, rows))
    assert summaries.count() == 9
    got = rotation.songs_in_period(summaries, dt.date(2023, 5, 2), dt.date(2023, 5, 4)).collect()
    true = len({n % 5000 for n in range(20000) if 1 <= n % 9 <= 3})
    assert [r.show_id for r in got] == [1] and abs(got[0].distinct_songs - true) <= 0.05 * true


def together(plays, min_days):
    days = defaultdict(set)
    for r in timed(latest_delivery(plays)):
        days[r.show_id, r.at.date()].add(r.song_id)
    counts, size = {}, 1
    level = {(s,) for day in days.values() for s in day}
    while level:
        found = {c: n for c in level if (n := sum(day.issuperset(c) for day in days.values())) >= min_days}
        counts |= found
        items, size = sorted({s for c in found for s in c}), size + 1
        level = {c for c in combinations(items, size) if all(p in found for p in combinations(c, size - 1))} if len(items) < 60 else {
            (*c, s) for c in found for s in items if s > c[-1] and all(p in found for p in combinations((*c, s), size - 1))}
    return {c: (n, n / (len(days) * math.prod(counts[s,] / len(days) for s in c))) for c, n in counts.items() if len(c) > 1}


def test_sets_of_songs(spark):
    rng = np.random.default_rng(3)
    rows, n = [], 0
    for day in range(28):
        for show in (1, 2):
            for song in set(rng.choice(9, 6)) | ({20, 21, 22} if day % 2 else set()):
                n += 1
                rows.append(play(n, int(song), show, f"2023-05-{day + 1:02d} 10:00:00"))
    rows += rows[:50] + [play(n + 1, None, 1, "2023-05-01 10:00"), play(n + 2, 3, None, "2023-05-01 10:00"), play(n + 3, 3, 1, "n/a")]
    plays = plays_table(spark, rows)
    want = together(plays, 12)
    got = {tuple(r.songs): (r.show_days, r.lift) for r in rotation.songs_played_together(plays, 12).collect()}
    assert (20, 21, 22) in want and got == {c: (k, pytest.approx(lift)) for c, (k, lift) in want.items()}
    assert rotation.songs_played_together(plays.limit(0)).collect() == []


def test_a_playlist_repeated_for_days_gives_all_its_sets(spark):
    rows = [play(100 * day + song, song, 1, f"2023-05-{day + 1:02d} 10:00") for day in range(6) for song in range(8 if day < 4 else 3)]
    plays = plays_table(spark, rows)
    got = rotation.songs_played_together(plays, 4)
    assert {tuple(r.songs): r.show_days for r in got.collect()} == {c: 6 if max(c) < 3 else 4 for n in range(2, 9) for c in combinations(range(8), n)}


def test_pairs_of_songs_on_a_whole_table(spark):
    plays = read_raw(spark, folder("sf0.01"), "dailysongs")
    days = defaultdict(set)
    for r in timed(latest_delivery(plays)):
        days[r.show_id, r.at.date()].add(r.song_id)
    pairs = defaultdict(int)
    for day in days.values():
        for pair in combinations(sorted(day), 2):
            pairs[pair] += 1
    got = {tuple(r.songs): r.show_days for r in jobs.songs_played_together(spark, folder("sf0.01")).collect()}
    assert {c: n for c, n in got.items() if len(c) == 2} == {c: n for c, n in pairs.items() if n >= 20}


def pulls(plays) -> dict:
    """Song effects by one dense least-squares problem."""
    rows = [r for r in timed(latest_delivery(plays)) if (r.num_of_listeners or 0) > 0]
    songs, shows = sorted({r.song_id for r in rows}), sorted({r.show_id for r in rows})
    at = {s: i for i, s in enumerate(songs)}, {s: len(songs) + i for i, s in enumerate(shows)}
    size = len(songs) + len(shows) + 24
    table, right = np.zeros((size, size)), np.zeros(size)
    table[range(len(songs)), range(len(songs))] = 1
    for r in rows:
        where = [at[0][r.song_id], at[1][r.show_id], size - 24 + r.at.hour]
        table[np.ix_(where, where)] += 1
        right[where] += math.log(r.num_of_listeners)
    effects = np.linalg.lstsq(table, right, rcond=None)[0]
    return {s: math.exp(effects[i]) for s, i in at[0].items()}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_pull_solves_the_least_squares_problem(spark, where):
    want = pulls(read_raw(spark, folder(where), "dailysongs"))
    got = jobs.song_pull(spark, folder(where)).collect()
    assert {r.song_id: r.pull for r in got} == {s: pytest.approx(p, rel=1e-4) for s, p in want.items()}
    assert sum(math.log(r.pull) for r in got) == pytest.approx(0, abs=1e-3 * len(got))


def test_pull_when_shows_keep_their_own_hours(spark):
    rng = np.random.default_rng(4)
    rows = [play(n, int(rng.integers(12)), n % 4, f"2023-05-01 {3 * (n % 4) + int(rng.integers(4)):02d}:00", int(rng.integers(10, 5000))) for n in range(300)]
    plays = plays_table(spark, rows + [play(301, 1, 1, "2023-05-01 10:00", 0), play(302, 1, 1, "2023-05-01 10:00", None)])
    got = rotation.song_pull(plays)
    assert {r.song_id: r.pull for r in got.collect()} == {s: pytest.approx(p, rel=1e-4) for s, p in pulls(plays).items()}
    assert got.agg(F.sum("plays")).first()[0] == 300
    assert rotation.song_pull(plays.limit(0)).collect() == []


def test_rows_kept_together_are_not_moved_again(spark):
    rows = kept_together(spark.range(1000).selectExpr("id % 7 AS song_id", "id"), "song_id")
    sums = rows.groupBy("song_id").agg(F.sum("id").alias("total"))
    assert "Exchange" not in sums._jdf.queryExecution().toString()
    assert {r.song_id: r.total for r in sums.collect()} == {k: sum(range(k, 1000, 7)) for k in range(7)}

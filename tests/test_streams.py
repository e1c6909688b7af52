"""Play ingest as a stream, on play files the test builds and adds between runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from onair.session import scratch_path
from onair.sources.schemas import RAW
from onair.streaming.ingest import ingest_plays

T0 = dt.datetime(2023, 7, 1, 10, 0, 0)


def _plays(spark, rows):
    return spark.createDataFrame(rows, RAW["dailysongs"])


def test_ingest_accepts_quarantines_and_resumes(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    songs = spark.createDataFrame([(1,), (2,)], "song_id bigint")
    shows = spark.createDataFrame([(7,)], "show_id bigint")
    source = scratch_path(spark, "plays-in")
    root = scratch_path(spark, "plays-store")
    first = [
        (1, 1, "2023-07-01 10:00:00", "2023-07-01 10:03:00", 7, 100, T0),
        (1, 1, "2023-07-01 10:00:00", "2023-07-01 10:03:00", 7, 120, T0 + dt.timedelta(minutes=5)),
        (2, 9, "2023-07-01 10:05:00", "2023-07-01 10:08:00", 7, 50, T0),       # unknown song
        (3, 2, "2023-07-01 10:09:00", "2023-07-01 10:08:00", 7, 50, T0),       # ends before it starts
        (4, 2, "not a time", None, None, None, T0),                            # unreadable start
        (5, None, None, None, None, None, T0),                                 # all optional values missing
    ]
    _plays(spark, first).write.mode("append").parquet(source)
    store = ingest_plays(spark, source, root, songs, shows)
    stored = {r.daily_song_id: r.num_of_listeners for r in store.read("dailysongs").collect()}
    assert stored == {1: 100, 5: None}
    rules = {(r.daily_song_id, tuple(r.rules)) for r in store.read("dailysongs_quarantine").collect()}
    assert rules == {(1, ("primary_key",)), (2, ("foreign_key",)), (3, ("play_interval",)), (4, ("type_fit",))}
    audit = sorted((r.dailysongs_audit_id, r.daily_song_id) for r in store.read("dailysongs_audit").collect())
    assert audit == [(1, 5), (2, 1)]

    # a rerun with nothing new changes nothing
    ingest_plays(spark, source, root, songs, shows)
    assert store.read("dailysongs").count() == 2

    # late rows: a repeat of an accepted play and a new play arriving long after
    late = [(1, 1, "2023-07-01 10:00:00", "2023-07-01 10:03:00", 7, 90, T0 - dt.timedelta(days=1)),
            (6, 2, "2023-06-01 09:00", "2023-06-01 09:04", 7, 10, T0 + dt.timedelta(days=30))]
    _plays(spark, late).write.mode("append").parquet(source)
    ingest_plays(spark, source, root, songs, shows)
    stored = {r.daily_song_id: r.num_of_listeners for r in store.read("dailysongs").collect()}
    assert stored == {1: 100, 5: None, 6: 10}
    quarantined = store.read("dailysongs_quarantine").where(F.col("daily_song_id") == 1)
    assert quarantined.count() == 2
    audit = sorted((r.dailysongs_audit_id, r.daily_song_id) for r in store.read("dailysongs_audit").collect())
    assert audit == [(1, 5), (2, 1), (3, 6)]


def test_hourly_listeners_across_batches_and_restarts(spark):
    from onair.streaming.hourly import hourly_listeners
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    source = scratch_path(spark, "hourly-in")
    root = scratch_path(spark, "hourly-store")
    first = [
        (1, 1, "2023-07-01 10:05:00", None, 7, 100, T0),
        (2, 1, "2023-07-01 11:10", None, 7, 50, T0),
        (2, 1, "2023-07-01 11:10", None, 7, 60, T0 + dt.timedelta(minutes=1)),   # re-delivery
    ]
    _plays(spark, first).write.mode("append").parquet(source)
    hourly_listeners(spark, source, root)
    later = [
        (1, 1, "2023-07-01 10:05:00", None, 7, 500, T0 + dt.timedelta(hours=2)),  # re-delivery, later batch
        (3, 1, "2023-06-30 09:30:00", None, 7, 7, T0 + dt.timedelta(hours=2)),    # a day late
        (4, 1, "2023-07-01 10:59:59", None, 7, None, T0 + dt.timedelta(hours=2)),
        (5, 1, "soon", None, 7, 9, T0 + dt.timedelta(hours=2)),                   # unreadable start
    ]
    _plays(spark, later).write.mode("append").parquet(source)
    hourly_listeners(spark, source, root)
    got = hourly_listeners(spark, source, root)   # a restart with nothing new
    rows = sorted((r.hour_start, r.plays, r.listeners) for r in got.collect())
    assert rows == [(dt.datetime(2023, 6, 30, 9), 1, 7), (dt.datetime(2023, 7, 1, 10), 2, 100),
                    (dt.datetime(2023, 7, 1, 11), 1, 50)]


def test_country_stream_does_not_depend_on_batches(spark):
    from onair.sources.tables import RawTables
    from onair.streaming.airplay import airplay_by_country_stream
    from tests.conftest import folder
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = RawTables(spark, folder("sf0.01"))
    plays = t.dailysongs
    mid = plays.select(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).first()[0]
    early = plays.where(F.unix_timestamp("received_at") <= mid)
    late = plays.where(F.unix_timestamp("received_at") > mid)

    split_source, whole_source = scratch_path(spark, "country-split"), scratch_path(spark, "country-whole")
    split_root, whole_root = scratch_path(spark, "country-split-store"), scratch_path(spark, "country-whole-store")
    early.write.mode("append").parquet(split_source)
    airplay_by_country_stream(spark, split_source, split_root, t.songs, t.artist_song, t.artists)
    late.write.mode("append").parquet(split_source)
    split = airplay_by_country_stream(spark, split_source, split_root, t.songs, t.artist_song, t.artists)
    plays.write.mode("append").parquet(whole_source)
    whole = airplay_by_country_stream(spark, whole_source, whole_root, t.songs, t.artist_song, t.artists)
    assert [tuple(r) for r in split.collect()] == [tuple(r) for r in whole.collect()]


def _forget_last_commit(root):
    """As if the run had died after its last micro-batch was written but before the stream noted so."""
    commits = Path(root.removeprefix("file:")) / "_checkpoint" / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_replayed_micro_batches_change_nothing(spark):
    from onair.streaming.hourly import hourly_listeners
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    songs, shows = spark.createDataFrame([(1,)], "song_id bigint"), spark.createDataFrame([(7,)], "show_id bigint")
    source, root, hours = (scratch_path(spark, f"replay-{n}") for n in ("in", "store", "hours"))
    play = lambda i, n, minute: (i, 1, f"2023-07-01 10:{minute:02}", None, 7, n, T0 + dt.timedelta(minutes=minute))
    look = lambda store: [sorted(map(repr, store.read(t).drop("when").collect())) for t in ("dailysongs", "dailysongs_audit", "dailysongs_quarantine")]
    for batch in ([play(i, 10 + i, i) for i in range(9)], [play(3, 99, 50), play(20, 5, 51), play(20, 6, 52)]):
        _plays(spark, batch).write.mode("append").parquet(source)
        before = look(ingest_plays(spark, source, root, songs, shows))
        counted = hourly_listeners(spark, source, hours).collect()
        for folder in (root, hours):
            _forget_last_commit(folder)
        assert look(ingest_plays(spark, source, root, songs, shows)) == before
        assert hourly_listeners(spark, source, hours).collect() == counted
    assert len(before[0]) == 10 and len(before[2]) == 2 and counted[0].listeners == sum(range(10, 19)) + 5

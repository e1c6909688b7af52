"""Row-by-row loading: rejection spreads to child rows, and nothing sound is held back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from onair.plans.loads import PARENTS
from onair.plans.quarantine import load_sound_catalogue
from onair.session import ensure_utc, scratch_path
from onair.sources.schemas import KEY, LOAD_ORDER, RAW
from onair.sources.store import Store
from onair.sources.tables import RawTables
from tests.conftest import folder

DAY = dt.date(2000, 1, 1)
AT = dt.datetime(2023, 7, 1, 10)


def test_rejection_follows_references_and_reasons_are_kept(spark):
    ensure_utc(spark)
    rows = {
        "artists": [(1, "Ann", "UK", 0, 9), (2, None, "UK", 0, None), (3, "Bo", None, 1, 2), (3, "Bo", None, 1, 2),
                    (4, "Cy", None, 0, 1), (5, "CÝ", None, 0, None)],
        "albums": [(10, "Good", DAY, 1, "00:40:00", 9), (11, "No artist left", DAY, 2, "00:40:00", 9), (12, "Short", DAY, 2, "00:01:00", 9)],
        "songs": [(20, "One", "00:03:00", 10, DAY, None, None), (21, "Two", "00:03:00", 11, DAY, None, None), (22, "Three", "3:00", None, DAY, None, None)],
        "artist_song": [(20, 1), (20, 1), (20, 2), (21, 3)],
        "shows": [(7, "Dawn", "06:00:00", "08:00:00"), (8, "Back", "08:00:00", "06:00:00")],
        "dailysongs": [(30, 20, "2023-07-01 06:00", "2023-07-01 06:03", 7, 100, AT), (30, 21, "2023-07-01 06:00", "2023-07-01 06:03", 7, 90, AT),
                       (31, 21, "2023-07-01 06:05", "2023-07-01 06:08", 8, 100, AT), (32, 21, "2023-07-01 06:09", "2023-07-01 06:08", 7, 100, AT)],
    }
    tables = {n: spark.createDataFrame(rows.get(n, []), RAW[n]) for n in LOAD_ORDER}
    store = Store(spark, scratch_path(spark, "sound-rows"))
    found = {r.table_name: (r.batch_rows, r.repeats, r.broken, r.orphaned, r.stored_rows) for r in load_sound_catalogue(store, tables)}
    assert {n: c for n, c in found.items() if c[0]} == {
        "artists": (6, 1, 3, 0, 2), "shows": (2, 0, 1, 0, 1), "albums": (3, 0, 1, 1, 1), "songs": (3, 0, 1, 1, 1),
        "artist_song": (4, 1, 0, 2, 1), "dailysongs": (4, 1, 1, 1, 1)}
    held = lambda table, key: {r[key]: r.rules for r in store.read(f"{table}_quarantine").collect()}
    assert held("albums", "album_id") == {11: ["foreign_key: artist_id"], 12: ["foreign_key: artist_id", "time_range: total_duration"]}
    assert held("dailysongs", "daily_song_id") == {31: ["foreign_key: show_id", "foreign_key: song_id"], 32: ["foreign_key: song_id", "play_interval"]}
    assert {r.artist_id: r.favorit_artist for r in store.read("artists").collect()} == {1: None, 3: None}
    assert [r.daily_song_id for r in store.read("dailysongs_audit").collect()] == [30]


def test_stored_rows_are_whole_and_each_held_row_has_a_true_reason(spark):
    tables = RawTables(spark, folder("odd"))
    store = Store(spark, scratch_path(spark, "odd-rows"))
    results = load_sound_catalogue(store, {n: tables[n] for n in LOAD_ORDER})
    for r in results:
        assert r.batch_rows == r.repeats + r.broken + r.orphaned + r.stored_rows
        assert r.stored_rows == store.read(r.table_name).count()
        held = store.read(f"{r.table_name}_quarantine")
        assert held.count() == r.broken + r.orphaned and not held.where("rules is null or size(rules) = 0").count()
        for parent in PARENTS[r.table_name]:
            child = "presenter_id" if r.table_name == "presenters" else KEY[parent]
            known = store.read(parent).select(F.col(KEY[parent]).alias("known")).distinct()
            missing = lambda rows: rows.where(F.col(child).isNotNull()).join(known, F.col(child) == F.col("known"), "left_anti")
            assert missing(store.read(r.table_name)).count() == 0
            named = held.where(F.array_contains("rules", f"foreign_key: {child}"))
            assert missing(named).count() == named.count() == missing(held).count()

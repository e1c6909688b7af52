"""Loads that are accepted, repeated, rejected and corrected, and play logs kept as part files."""

from __future__ import annotations

import pytest

from onair import jobs, session
from onair.functions.timecodes import read_hms, read_money
from onair.plans import loads
from onair.session import scratch_path
from onair.sources.schemas import RAW
from onair.sources.store import Store
from tests.conftest import folder


def _songs(spark, *names):
    rows = [(i, name, "00:03:00", None, None, None, None) for i, name in enumerate(names, 1)]
    return spark.createDataFrame(rows, RAW["songs"])


def test_accepted_load_is_stored_audited_and_repeatable(spark):
    store = Store(spark, scratch_path(spark, "retry"))
    for _ in range(2):
        assert loads.load_batch(store, "songs", _songs(spark, "A", "B"), load_id=1).stored
        assert sorted(r.song_id for r in store.read("songs").collect()) == [1, 2]
        assert sorted((r.songs_audit_id, r.song_id) for r in store.read("songs_audit").collect()) == [(1, 1), (2, 2)]


def test_rejected_load_writes_nothing_and_its_correction_is_stored(spark):
    store = Store(spark, scratch_path(spark, "reject"))
    with pytest.raises(loads.BatchRejected):
        loads.load_batch(store, "songs", _songs(spark, "A", None), load_id=1)
    assert store.read("songs").isEmpty() and store.read("songs_audit").isEmpty()
    assert loads.load_batch(store, "songs", _songs(spark, "A", "B"), load_id=1).stored
    assert store.read("songs").count() == 2


def test_streams_read_a_play_log_of_part_files(spark):
    whole, parts = folder("sf0.001"), scratch_path(spark, "parts")
    for name in ("songs", "shows", "dailysongs"):
        rows = spark.read.schema(RAW[name]).parquet(f"{whole}/{name}.parquet")
        rows.repartition(3 if name == "dailysongs" else 1).write.parquet(f"{parts}/{name}.parquet")
    one, many = (jobs.hourly_listeners_stream(spark, path) for path in (whole, parts))
    assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_text_with_a_line_break_is_not_a_time_or_money(spark):
    row = spark.createDataFrame([("00:03:35\n", "12.50\n")], "t string, m string").select(read_hms("t"), read_money("m")).first()
    assert tuple(row) == (None, None)


def test_loads_without_key_or_optional_columns_number_their_rows(spark):
    store = Store(spark, scratch_path(spark, "keyless"))
    for load_id, names in enumerate([["C", "A", "B"], ["E", "D"]], 1):
        batch = spark.createDataFrame([("00:03:00", n) for n in names], "duration string, song_name string").coalesce(1)
        assert loads.load_batch(store, "songs", batch, load_id=load_id).stored
    stored = store.read("songs").orderBy("song_id").collect()
    assert [(r.song_id, r.song_name, r.duration, r.album_id) for r in stored] == [
        (i, n, 180, None) for i, n in enumerate("CABED", 1)]
    audit = store.read("songs_audit").orderBy("songs_audit_id").collect()
    assert [(r.songs_audit_id, r.song_id) for r in audit] == [(i, i) for i in range(1, 6)]


def test_batches_are_checked_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "SMALL_TASKS", {"spark.sql.files.maxPartitionBytes": 20_000}, raising=False)
    path, before = scratch_path(spark, "genres"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.range(200_000).selectExpr("id genre_id", "string(null) genre_name").coalesce(1).write.parquet(path)
    result = loads.load_batch(Store(spark, scratch_path(spark, "small")), "genres", spark.read.parquet(path), load_id=1, raise_on_reject=False)
    assert result.counts == {"not_null": 200_000}
    assert result.violations.rdd.getNumPartitions() > 20
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before

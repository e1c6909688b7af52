"""Audit trails, all-or-nothing catalogue loads and appends by column name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onair import jobs
from onair.operators.append import align_by_name, append_by_name
from onair.plans import audit, loads
from tests.conftest import duck, folder

AUDIT_JOBS = {"dailysongs": ("audit_plays", "daily_song_id", "dailysongs_audit_id"),
              "songs": ("audit_songs", "song_id", "songs_audit_id"),
              "employees": ("audit_employees", "employee_id", "employees_audit_id"),
              "shows": ("audit_shows", "show_id", "shows_audit_id")}


@pytest.mark.parametrize("table", sorted(AUDIT_JOBS))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_audit_rows_dense_in_insertion_order(spark, table, where):
    name, key, id_col = AUDIT_JOBS[table]
    path = folder(where)
    got = [(r[id_col], r[key], r.who, r.when) for r in jobs.__dict__[name](spark, path).orderBy(id_col).collect()]
    order = "received_at, daily_song_id, num_of_listeners" if table == "dailysongs" else key
    order = ", ".join(f"{c} NULLS FIRST" for c in order.split(", "))
    want = [r[0] for r in duck(path).sql(f"SELECT {key} FROM {table} ORDER BY {order}").fetchall()]
    assert [g[0] for g in got] == list(range(1, len(want) + 1))
    assert sorted(map(repr, (g[1] for g in got))) == sorted(map(repr, want))
    if table != "dailysongs":
        assert [g[1] for g in got] == want
    assert len({(g[2], g[3]) for g in got}) <= 1


def test_audit_rows_use_given_user_and_time(spark):
    at = dt.datetime(2023, 8, 1, 12, 0, 0)
    rows = spark.createDataFrame([(3,), (1,), (1,), (None,)], "song_id bigint")
    got = audit.audit_rows(rows, "song_id", "songs_audit_id", who="loader", at=at, start=10).collect()
    assert [(r.songs_audit_id, r.song_id, r.who, r.when) for r in got] == [
        (11, None, "loader", at), (12, 1, "loader", at), (13, 1, "loader", at), (14, 3, "loader", at)]


def test_reconcile_flags_missing_extra_and_orphan(spark):
    stored = spark.createDataFrame([(1,), (2,), (2,), (3,)], "song_id bigint")
    trail = spark.createDataFrame([(1,), (2,), (3,), (3,), (9,)], "song_id bigint")
    got = {(r.song_id, r.status) for r in audit.reconcile(stored, trail, "song_id").collect()}
    assert got == {(2, "missing_audit"), (3, "extra_audit"), (9, "orphan_audit")}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_catalogue_load_matches_single_table_loads(spark, where):
    path = folder(where)
    report = {r.table_name: r for r in jobs.load_station_catalogue(spark, path).collect()}
    assert list(report) == list(loads.LOAD_ORDER) or set(report) == set(loads.LOAD_ORDER)
    counts = dict(duck(path).sql(" UNION ALL ".join(
        f"SELECT '{t}', count(*) FROM {t}" for t in loads.LOAD_ORDER)).fetchall())
    for table, r in report.items():
        assert r.batch_rows == counts[table]
        assert r.stored == (r.violations == 0)
        assert r.stored_rows == (r.batch_rows if r.stored else 0)
        if all(report[p].stored for p in loads.PARENTS[table]):
            single = getattr(jobs, f"load_{table}")(spark, path)
            assert single.count() == r.violations, table


def test_append_by_name_fills_omitted_columns(spark):
    stored = spark.createDataFrame([(1, "A", "00:03:00")], "song_id bigint, song_name string, duration string")
    batch = spark.createDataFrame([("00:01:00", 2)], "DURATION string, song_id bigint")
    got = append_by_name(stored, batch).orderBy("song_id").collect()
    assert [tuple(r) for r in got] == [(1, "A", "00:03:00"), (2, None, "00:01:00")]


def test_append_by_name_rejects_unknown_and_required_columns(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("song_id", T.LongType(), False),
                           T.StructField("song_name", T.StringType(), True)])
    with pytest.raises(ValueError):
        align_by_name(spark.createDataFrame([(1, "x")], "song_id bigint, mood string"), schema)
    with pytest.raises(ValueError):
        align_by_name(spark.createDataFrame([("x",)], "song_name string"), schema)
    out = align_by_name(spark.createDataFrame([(5,)], "SONG_ID int"), schema)
    assert out.schema.names == ["song_id", "song_name"] and out.where(F.col("song_name").isNull()).count() == 1

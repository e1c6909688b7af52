"""Keyed updates on rows the test builds, including date updates that depend on earlier ones."""

from __future__ import annotations

import datetime as dt

from onair.plans import conform, updates
from onair.sources.schemas import RAW

D = dt.date
T0 = dt.datetime(2023, 3, 1, 12, 0, 0)


def _build(spark):
    artists = spark.createDataFrame([(1, "ALPHA", "Chile", 1, None), (2, "BETA", None, 0, 1)],
                                    RAW["artists"])
    employees = spark.createDataFrame(
        [(1, "ANA", "ROSA", "DJ", D(1990, 1, 1), "S", "F", D(2015, 1, 1), "1000.00")], RAW["employees"])
    return conform.artists(artists), conform.employees(employees)


def _updates(spark, rows):
    return spark.createDataFrame(
        [(i + 1, t, k, c, v, T0 + dt.timedelta(minutes=i)) for i, (t, k, c, v) in enumerate(rows)],
        RAW["row_updates"])


def test_date_updates_recheck_against_current_dates(spark):
    artists, employees = _build(spark)
    rows = [
        ("employees", 1, "hiredate", "1989-01-01"),    # before the birth date: refused
        ("employees", 1, "birth_date", "1980-01-01"),  # applied
        ("employees", 1, "hiredate", "1985-01-01"),    # now after the new birth date: applied
        ("employees", 1, "birth_date", "1986-01-01"),  # after the new hire date: refused
        ("employees", 1, "birth_date", None),          # NULL passes
        ("employees", 1, "hiredate", "1970-01-01"),    # no birth date left to compare: applied
    ]
    statuses, _, new_employees = updates.apply_updates(_updates(spark, rows), artists, employees)
    got = [r.status for r in statuses.orderBy("update_id").collect()]
    assert got == ["hire_date", "applied", "applied", "hire_date", "applied", "applied"]
    row = new_employees.collect()[0]
    assert (row.birth_date, row.hiredate) == (None, D(1970, 1, 1))


def test_update_statuses_in_rule_order(spark):
    artists, employees = _build(spark)
    rows = [
        ("staff", 1, "monthly_salary", "10"),          # unknown table
        ("artists", 1, "salary", "10"),                # unknown column
        ("artists", 1, "artist_id", "5"),              # key column
        ("artists", 9, "country", "Peru"),             # no such row
        ("artists", 1, "is_band", "yes"),              # not a flag
        ("artists", 1, "artist_name", None),           # required
        ("artists", 2, "favorit_artist", "7"),         # names no artist
        ("artists", 2, "favorit_artist", "2"),         # its own key passes
        ("employees", 1, "Monthly_Salary", "-5"),      # not above 0
        ("employees", 1, "gender", "X"),               # not an allowed code
        ("employees", 1, "monthly_salary", "2500.50"),
        ("artists", 1, "country", None),
    ]
    statuses, new_artists, new_employees = updates.apply_updates(_updates(spark, rows), artists, employees)
    got = [r.status for r in statuses.orderBy("update_id").collect()]
    assert got == ["unknown_table", "unknown_column", "key_column", "no_row", "type_fit", "not_null",
                   "foreign_key", "applied", "numeric_range", "allowed_values", "applied", "applied"]
    a = {r.artist_id: r for r in new_artists.collect()}
    assert a[1].country is None and a[1].is_band is True and a[1].artist_name == "ALPHA"
    assert a[2].favorit_artist == 2
    e = new_employees.collect()[0]
    assert str(e.monthly_salary) == "2500.50" and e.gender == "F"

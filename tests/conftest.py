"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = Path(os.environ["TEST_DATA_DIR"])
SQL_ROOT = Path(__file__).resolve().parent.parent / "onair"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("onair-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="onair-test-"))
    yield session


def folder(name: str) -> str:
    return str(DATA / name)


def reference_sql(name: str) -> str:
    matches = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"reference SQL for {name}: {matches}"
    return matches[0].read_text()


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(path).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", round(float(v), 6))
    if v is None:
        return ("null",)
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")

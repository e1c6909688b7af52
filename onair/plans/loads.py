"""Load jobs: validate a raw batch against its table's rules, store all or nothing, audit.

Each table's rules are listed once in :data:`RULES`.  Row rules of a table run
in one projection; key and reference rules aggregate or anti-join first.  A
load counts violations per rule with one action (at most one row per rule
reaches the driver) and raises :class:`BatchRejected` before any write when
a rule is broken.  Inserted rows of audited tables get one audit row each,
numbered densely after the largest stored audit id.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onair.functions import fold, read_hms, read_play_time, read_salary, too_long, upper_name
from onair.functions.timecodes import read_money
from onair.operators.append import align_by_name
from onair.operators.numbering import dense_number
from onair.operators.rules import (
    RowRule, count_by_rule, missing_references, row_violations, rows_with_repeated_key, tag,
)
from onair.plans import conform
from onair.plans.audit import audit_rows
from onair.session import cut_lineage, small_tasks
from onair.sources.schemas import AUDITED, KEY, LOAD_ORDER, RAW, STORED, VIOLATION
from onair.sources.store import Store

# Release dates must lie strictly between these (both excluded).
RELEASE_LOW, RELEASE_HIGH = "1950-01-01", "2023-08-10"
# Open ranges in seconds: album length, song length, show hours.
ALBUM_SECONDS = (600, 7200)
SONG_SECONDS = (60, 600)
SHOW_SECONDS = (0, 86399)
# Inclusive ranges: track count per album and schedule weekday.
TRACKS = (2, 20)
WEEKDAYS = (1, 7)
# Allowed codes (compared ignoring case and accents).
MARITAL_CODES = ("S", "M")
GENDER_CODES = ("F", "M")


class BatchRejected(Exception):
    """A batch broke at least one rule; nothing of it was written."""

    def __init__(self, table: str, counts: Mapping[str, int]):
        self.table = table
        self.counts = dict(counts)
        listed = ", ".join(f"{r}: {n}" for r, n in sorted(self.counts.items()))
        super().__init__(f"batch for {table} rejected ({listed})")


def _c(name: str) -> Column:
    return F.col(name)


def _unreadable(raw: str, read: Column) -> Column:
    return _c(raw).isNotNull() & read.isNull()


def _outside_open(v: Column, lo, hi) -> Column:
    return ~((v > F.lit(lo)) & (v < F.lit(hi)))


def _release_outside(col: str) -> Column:
    d = _c(col)
    return ~((d > F.lit(RELEASE_LOW).cast("date")) & (d < F.lit(RELEASE_HIGH).cast("date")))


def _pk(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    rows = rows_with_repeated_key(batch.select(key), [key], stored.select(key))
    return tag(rows, _c(key), None, key, "primary_key")


def _fk(batch: DataFrame, column: str, parent: DataFrame, parent_key: str, row_key: str,
        row_key2: str | None = None) -> DataFrame:
    rows = missing_references(batch, column, parent, parent_key)
    return tag(rows, _c(row_key), _c(row_key2) if row_key2 else None, column, "foreign_key")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ per-table rules
# Each takes the raw batch and a mapping of stored tables (own table included).

def artists_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    named = batch.withColumn("artist_name", upper_name("artist_name"))
    rows = row_violations(named, [
        RowRule("artist_name", "not_null", _c("artist_name").isNull()),
        RowRule("artist_name", "type_fit", too_long("artist_name", 50)),
        RowRule("country", "type_fit", too_long("country", 50)),
        RowRule("is_band", "type_fit", ~_c("is_band").isin(0, 1)),
    ], _c("artist_id"))
    own = stored["artists"]
    # unique names: fold exact spellings first (small), then find clashing groups
    spellings = (named.select("artist_name").unionAll(own.select("artist_name"))
                      .where(_c("artist_name").isNotNull())
                      .groupBy("artist_name").agg(F.count(F.lit(1)).alias("_n")))
    clashes = (spellings.groupBy(fold("artist_name").alias("_k")).agg(F.sum("_n").alias("_n"))
                        .where(_c("_n") > 1).select("_k"))
    unique = named.join(clashes, fold("artist_name") == _c("_k"), "left_semi")
    known = own.select("artist_id").unionAll(named.select("artist_id"))
    return _union([
        rows,
        _pk(named, own, "artist_id"),
        tag(unique, _c("artist_id"), None, "artist_name", "unique"),
        _fk(named, "favorit_artist", known, "artist_id", "artist_id"),
    ])


def genres_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    rows = row_violations(batch, [
        RowRule("genre_name", "not_null", _c("genre_name").isNull()),
        RowRule("genre_name", "type_fit", too_long("genre_name", 50)),
    ], _c("genre_id"))
    return _union([rows, _pk(batch, stored["genres"], "genre_id")])


def albums_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    secs = read_hms("total_duration")
    rows = row_violations(batch, [
        RowRule("album_name", "not_null", _c("album_name").isNull()),
        RowRule("album_name", "type_fit", too_long("album_name", 50)),
        RowRule("total_duration", "type_fit", _unreadable("total_duration", secs)),
        RowRule("release_date", "date_range", _release_outside("release_date")),
        RowRule("total_duration", "time_range", _outside_open(secs, *ALBUM_SECONDS)),
        RowRule("num_of_songs", "numeric_range", ~_c("num_of_songs").between(*TRACKS)),
    ], _c("album_id"))
    return _union([rows, _pk(batch, stored["albums"], "album_id"),
                   _fk(batch, "artist_id", stored["artists"], "artist_id", "album_id")])


def songs_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    secs = read_hms("duration")
    rows = row_violations(batch, [
        RowRule("song_name", "not_null", _c("song_name").isNull()),
        RowRule("song_name", "type_fit", too_long("song_name", 50)),
        RowRule("languag", "type_fit", too_long("languag", 50)),
        RowRule("lyrics", "type_fit", too_long("lyrics", 200)),
        RowRule("duration", "type_fit", _unreadable("duration", secs)),
        RowRule("release_date", "date_range", _release_outside("release_date")),
        RowRule("duration", "time_range", _outside_open(secs, *SONG_SECONDS)),
    ], _c("song_id"))
    return _union([rows, _pk(batch, stored["songs"], "song_id"),
                   _fk(batch, "album_id", stored["albums"], "album_id", "song_id")])


def code_not_allowed(col: str, codes: tuple[str, str]) -> Column:
    """True for a non-NULL code other than ``codes``, ignoring case and accents; blanks count."""
    return ~fold(col).isin(*codes)


def employees_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    salary = read_salary("monthly_salary")
    rules = [RowRule("first_name", "not_null", _c("first_name").isNull())]
    rules += [RowRule(c, "type_fit", too_long(c, 50)) for c in ("first_name", "last_name", "job_title")]
    rules += [RowRule(c, "type_fit", too_long(c, 1)) for c in ("marital_status", "gender")]
    rules += [
        RowRule("monthly_salary", "type_fit", _unreadable("monthly_salary", salary)),
        RowRule("marital_status", "allowed_values", code_not_allowed("marital_status", MARITAL_CODES)),
        RowRule("gender", "allowed_values", code_not_allowed("gender", GENDER_CODES)),
        RowRule("monthly_salary", "numeric_range", read_money("monthly_salary") <= 0),
        RowRule(None, "hire_date", _c("birth_date") >= _c("hiredate")),
    ]
    rows = row_violations(batch, rules, _c("employee_id"))
    return _union([rows, _pk(batch, stored["employees"], "employee_id")])


def _pair_violations(batch: DataFrame, stored: Mapping[str, DataFrame], table: str, other: str,
                     parent: str) -> DataFrame:
    rows = row_violations(batch, [
        RowRule("song_id", "not_null", _c("song_id").isNull()),
        RowRule(other, "not_null", _c(other).isNull()),
    ], _c("song_id"), _c(other))
    pairs = rows_with_repeated_key(batch, ["song_id", other], stored[table])
    return _union([
        rows,
        tag(pairs, _c("song_id"), _c(other), None, "composite_key"),
        _fk(batch, "song_id", stored["songs"], "song_id", "song_id", other),
        _fk(batch, other, stored[parent], other, "song_id", other),
    ])


def artist_song_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    return _pair_violations(batch, stored, "artist_song", "artist_id", "artists")


def genre_song_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    return _pair_violations(batch, stored, "genre_song", "genre_id", "genres")


def presenters_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    rows = row_violations(batch, [RowRule("description", "type_fit", too_long("description", 200))],
                          _c("presenter_id"))
    staff = stored["employees"].select(_c("employee_id"))
    return _union([rows, _pk(batch, stored["presenters"], "presenter_id"),
                   _fk(batch, "presenter_id", staff, "employee_id", "presenter_id")])


def shows_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    start = read_hms("start_hour", time_of_day=True)
    end = read_hms("end_hour", time_of_day=True)
    rows = row_violations(batch, [
        RowRule("show_name", "not_null", _c("show_name").isNull()),
        RowRule("show_name", "type_fit", too_long("show_name", 50)),
        RowRule("start_hour", "type_fit", _unreadable("start_hour", start)),
        RowRule("end_hour", "type_fit", _unreadable("end_hour", end)),
        RowRule("start_hour", "time_range", _outside_open(start, *SHOW_SECONDS)),
        RowRule("end_hour", "time_range", _outside_open(end, *SHOW_SECONDS)),
        RowRule(None, "show_hours", start >= end),
    ], _c("show_id"))
    return _union([rows, _pk(batch, stored["shows"], "show_id")])


def show_presenter_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    rows = row_violations(batch, [
        RowRule("show_id", "not_null", _c("show_id").isNull()),
        RowRule("presenter_id", "not_null", _c("presenter_id").isNull()),
        RowRule("week_day", "numeric_range", ~_c("week_day").between(*WEEKDAYS)),
    ], _c("show_presenter_id"))
    return _union([
        rows,
        _pk(batch, stored["show_presenter"], "show_presenter_id"),
        _fk(batch, "show_id", stored["shows"], "show_id", "show_presenter_id"),
        _fk(batch, "presenter_id", stored["presenters"], "presenter_id", "show_presenter_id"),
    ])


def dailysongs_violations(batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    timed = batch.select("daily_song_id", "start_time", "end_time", "num_of_listeners",
                         read_play_time("start_time").alias("_start"), read_play_time("end_time").alias("_end"))
    start, end = _c("_start"), _c("_end")
    rows = row_violations(timed, [
        RowRule("start_time", "type_fit", _unreadable("start_time", start)),
        RowRule("end_time", "type_fit", _unreadable("end_time", end)),
        RowRule("num_of_listeners", "numeric_range", _c("num_of_listeners") <= 0),
        RowRule(None, "play_interval", start >= end),
    ], _c("daily_song_id"))
    return _union([
        rows,
        _pk(batch, stored["dailysongs"], "daily_song_id"),
        _fk(batch, "song_id", stored["songs"], "song_id", "daily_song_id"),
        _fk(batch, "show_id", stored["shows"], "show_id", "daily_song_id"),
    ])


RULES: dict[str, Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]] = {
    "artists": artists_violations, "genres": genres_violations, "albums": albums_violations,
    "songs": songs_violations, "employees": employees_violations,
    "artist_song": artist_song_violations, "genre_song": genre_song_violations,
    "presenters": presenters_violations, "shows": shows_violations,
    "show_presenter": show_presenter_violations, "dailysongs": dailysongs_violations,
}
PARENTS = {
    "artists": [], "genres": [], "employees": [], "shows": [], "albums": ["artists"],
    "presenters": ["employees"], "songs": ["albums"], "show_presenter": ["shows", "presenters"],
    "artist_song": ["songs", "artists"], "genre_song": ["songs", "genres"],
    "dailysongs": ["songs", "shows"],
}
# Order in which the rows of a batch are inserted (and so audited).
INSERT_ORDER = {"dailysongs": ["received_at", "daily_song_id", "num_of_listeners"]}


# Tables whose first column names a row of another table, so it is never numbered here.
KEY_GIVEN = {"artist_song", "genre_song", "presenters"}

log = logging.getLogger(__name__)


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], STORED[table])


def violations(table: str, batch: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """The violation rows of a raw ``batch`` of ``table`` against ``stored`` tables."""
    return RULES[table](batch, stored).select(*[F.col(f.name).cast(f.dataType) for f in VIOLATION])


@dataclass
class LoadResult:
    table: str
    batch_rows: int
    counts: dict[str, int]
    violations: DataFrame

    @property
    def stored(self) -> bool:
        return not self.counts

    @property
    def violation_rows(self) -> int:
        return sum(self.counts.values())


def completed(table: str, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """``batch`` with all columns of ``table``, matched by name; omitted columns are NULL.

    An omitted key is numbered in the order of the batch, from the largest
    ``stored`` key on.
    """
    full, key = align_by_name(batch, RAW[table]), KEY[table]
    if table in KEY_GIVEN or key in map(str.lower, batch.columns):
        return full
    last = stored.agg(F.max(key)).first()[0] or 0
    placed = full.drop(key).withColumn("_place", F.monotonically_increasing_id())
    return cut_lineage(dense_number(placed, ["_place"], key, start=last).select(*full.columns))


def load_batch(store: Store, table: str, batch: DataFrame, load_id: int, who: str | None = None,
               at: _dt.datetime | None = None, parents: Mapping[str, DataFrame] | None = None,
               raise_on_reject: bool = True) -> LoadResult:
    """Validate ``batch`` against the store (and ``parents`` if given); write it all or not at all.

    The stored own table and parents are read before the write; rejection
    raises :class:`BatchRejected` naming each broken rule with its count and
    leaves the store as it was.  A repeated load id replaces that load: its own
    earlier rows do not count as stored.  The batch may omit columns, see
    :func:`completed`.
    """
    spark = batch.sparkSession
    stored = {table: store.read_others(table, load_id)}
    batch = completed(table, batch, stored[table])
    for p in PARENTS[table]:
        stored[p] = parents[p] if parents and p in parents else store.read(p)
    with small_tasks(spark):
        found = cut_lineage(violations(table, batch, stored))
    counts = count_by_rule(found)
    batch_rows = batch.count()
    if counts:
        rejected = BatchRejected(table, counts)
        if raise_on_reject:
            raise rejected
        log.warning("%s", rejected)
        return LoadResult(table, batch_rows, counts, found)
    typed = conform.typed(table, batch)
    store.write(table, typed, load_id)
    if table in AUDITED:
        write_audit(store, table, typed, load_id, who, at, INSERT_ORDER.get(table))
    return LoadResult(table, batch_rows, {}, spark.createDataFrame([], VIOLATION))


def write_audit(store: Store, table: str, inserted: DataFrame, load_id: int, who: str | None,
                at: _dt.datetime | None, order: list | None = None) -> None:
    """Append one audit row per inserted row, ids continuing after the largest stored audit id."""
    audit = AUDITED[table]
    id_col = f"{audit}_id"
    last = store.read_others(audit, load_id).agg(F.max(id_col)).first()[0] or 0
    rows = audit_rows(inserted, KEY[table], id_col, who=who, at=at, order=order, start=last)
    store.write(audit, rows, load_id)


def load_catalogue(store: Store, tables: Mapping[str, DataFrame], who: str | None = None,
                   at: _dt.datetime | None = None) -> list[LoadResult]:
    """Load every table parent-first, each all or nothing; a rejected parent stays empty."""
    results = []
    for i, table in enumerate(LOAD_ORDER, start=1):
        results.append(load_batch(store, table, tables[table], load_id=i, who=who, at=at,
                                  raise_on_reject=False))
    return results


def reject_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per table and rule, each table checked against an empty store and given parents."""
    parts = []
    for table in LOAD_ORDER:
        batch = tables[table]
        spark = batch.sparkSession
        stored = {table: empty(spark, table)}
        for p in PARENTS[table]:
            stored[p] = conform.typed(p, tables[p])
        parts.append(violations(table, batch, stored).select(F.lit(table).alias("table_name"), "rule"))
    with small_tasks(spark):
        return cut_lineage(_union(parts).groupBy("table_name", "rule")
                                        .agg(F.count(F.lit(1)).alias("violations")))

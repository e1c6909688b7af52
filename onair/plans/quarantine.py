"""Load the catalogue row by row: store what is sound, quarantine the rest.

A load that is all or nothing refuses a whole table for one bad row.  Here each
row is judged on its own, parents before children, so that a row is also held
back when the row it refers to was.  Rows are judged by the same rules as in
the all-or-nothing loads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.operators.dedupe import latest_delivery
from onair.plans import conform
from onair.plans.loads import INSERT_ORDER, PARENTS, violations, write_audit
from onair.session import small_tasks, stored
from onair.sources.schemas import AUDITED, KEY, LOAD_ORDER
from onair.sources.store import Store

REFERENCE = "foreign_key"
#: Tables whose rows are known by two columns.
PAIR = {"artist_song": "artist_id", "genre_song": "genre_id"}


@dataclass
class SplitResult:
    """How the rows of one table's batch were dealt with; all but ``batch_rows`` add up to it."""

    table_name: str
    batch_rows: int
    repeats: int
    broken: int
    orphaned: int
    stored_rows: int


def without_repeats(table: str, batch: DataFrame) -> DataFrame:
    """One row per play, the latest delivery; elsewhere identical rows count as one."""
    return latest_delivery(batch) if table == "dailysongs" else batch.distinct()


def known_favourites(artists: DataFrame) -> DataFrame:
    """``artists`` with favourites that are not among them set to NULL."""
    known = artists.select(F.col("artist_id").alias("_known"))
    return (artists.join(known, F.col("favorit_artist") == F.col("_known"), "left")
                   .withColumn("favorit_artist", F.col("_known")).drop("_known"))


def load_sound_rows(store: Store, table: str, batch: DataFrame, load_id: int, who: str | None = None,
                    at: _dt.datetime | None = None) -> SplitResult:
    """Store the sound rows of ``batch`` whose parents are stored, and quarantine the others with their reasons.

    A key or name that several rows share, or that is stored already, breaks
    all of them.  A row is orphaned if a missing parent is all that is wrong.
    An artist is stored before its favourite is looked up, so a favourite never
    holds an artist back.  Repeating a load id replaces that load.
    """
    rows = stored(without_repeats(table, batch), f"{table}-once")
    there = {p: store.read(p) for p in PARENTS[table]} | {table: store.read_others(table, load_id)}
    found = violations(table, rows, there)
    if table == "artists":
        found = found.where(F.col("rule") != REFERENCE)
    reason = F.concat_ws(": ", "rule", "column_name")
    reasons = (found.groupBy("row_key", "row_key2")
                    .agg(F.array_sort(F.collect_set(reason)).alias("rules"), F.bool_and(F.col("rule") == REFERENCE).alias("orphaned")))
    with small_tasks(batch.sparkSession):
        reasons = stored(reasons, f"{table}-reasons")
    same = F.col(KEY[table]).eqNullSafe(F.col("row_key"))
    if table in PAIR:
        same &= F.col(PAIR[table]).eqNullSafe(F.col("row_key2"))

    # The rows are matched with their reasons once; both writes and the audit read the result.
    judged = stored(rows.join(reasons, same, "left").select(*rows.columns, "rules", "orphaned"), f"{table}-judged")
    held = judged.where("rules is not null")
    store.write(f"{table}_quarantine", held, load_id)
    sound = conform.typed(table, judged.where("rules is null").select(*rows.columns))
    store.write(table, known_favourites(sound) if table == "artists" else sound, load_id)
    if table in AUDITED:
        write_audit(store, table, sound, load_id, who, at, INSERT_ORDER.get(table))
    once, total = rows.count(), batch.count()
    kept, orphaned = held.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("orphaned").cast("int")), F.lit(0))).first()
    return SplitResult(table, total, total - once, kept - orphaned, orphaned, once - kept)


def load_sound_catalogue(store: Store, tables: Mapping[str, DataFrame], who: str | None = None,
                         at: _dt.datetime | None = None) -> list[SplitResult]:
    """Load all tables, parents first, as load 1 of ``store``."""
    return [load_sound_rows(store, table, tables[table], 1, who, at) for table in LOAD_ORDER]

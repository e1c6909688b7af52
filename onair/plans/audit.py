"""Audit trail: one row per inserted row with a dense id, the loading user and the load time.

The user and time are single values for the whole load (as a statement's
``CURRENT_USER`` and ``CURRENT_TIMESTAMP`` are), fixed on the driver before
the plan runs so every task writes the same ones.  Updates add no audit rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.operators.numbering import dense_number


def loading_user(spark) -> str:
    return spark.sparkContext.sparkUser()


def load_time() -> _dt.datetime:
    """Now, in UTC, to whole seconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def audit_rows(inserted: DataFrame, key: str, id_col: str, who: str | None = None,
               at: _dt.datetime | None = None, order: list[str] | None = None, start=0,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``id_col``, ``key``, ``who``, ``when`` and those to ``keep``; ids start+1..start+n in insertion order.

    ``order`` names the columns of the insertion order (ascending, NULL
    first); it defaults to ``key``.  Repeated rows each get an id.
    """
    spark = inserted.sparkSession
    who = who if who is not None else loading_user(spark)
    at = at if at is not None else load_time()
    order = order or [key]
    cols = list(dict.fromkeys([*order, key, *keep]))
    numbered = dense_number(inserted.select(*cols), [F.col(c).asc_nulls_first() for c in order],
                            id_col, start=start)
    return numbered.select(id_col, key, F.lit(who).alias("who"),
                           F.lit(at).cast("timestamp").alias("when"), *keep)


def reconcile(stored: DataFrame, audit: DataFrame, key: str) -> DataFrame:
    """Keys whose stored row count differs from their audit row count, with a status.

    Both sides are counted per key first (map-side combine), then full-outer
    joined on the key, so neither side's repeats multiply the other.
    """
    s = stored.groupBy(key).agg(F.count(F.lit(1)).alias("stored_rows"))
    a = audit.groupBy(key).agg(F.count(F.lit(1)).alias("audit_rows"))
    j = s.join(a, key, "full_outer").select(
        key, F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"))
    return (j.where(F.col("stored_rows") != F.col("audit_rows"))
             .withColumn("status", F.when(F.col("stored_rows") == 0, "orphan_audit")
                                    .when(F.col("audit_rows") < F.col("stored_rows"), "missing_audit")
                                    .otherwise("extra_audit")))

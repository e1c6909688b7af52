"""Data-quality rule primitives.

Spark's Parquet tables do not enforce ``NOT NULL``, ``CHECK``, primary,
unique or foreign keys, so each rule is a DataFrame operator that returns the
violating rows.  Row rules are plain column predicates, evaluated together in
one projection; a rule is broken only when its failing condition is *true*,
so NULL passes every rule except ``not_null``.  Key rules aggregate first
(map-side combine absorbs hot keys) and give out only the offending keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.sources.schemas import VIOLATION


@dataclass(frozen=True)
class RowRule:
    """``failing`` is a boolean Column that is true on a violating row."""

    column_name: str | None
    rule: str
    failing: Column


def row_violations(df: DataFrame, rules: list[RowRule], row_key: Column,
                   row_key2: Column | None = None) -> DataFrame:
    """One output row per input row and broken row rule, computed in a single projection.

    Columns: row_key, row_key2, column_name, rule.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION)
    hits = F.array(*[
        F.when(r.failing, F.struct(F.lit(r.column_name).cast("string").alias("column_name"),
                                   F.lit(r.rule).alias("rule")))
        for r in rules
    ])
    key2 = row_key2 if row_key2 is not None else F.lit(None)
    return (df.select(row_key.cast("long").alias("row_key"), key2.cast("long").alias("row_key2"),
                      F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit"))
              .select("row_key", "row_key2", F.col("_hit.column_name").alias("column_name"),
                      F.col("_hit.rule").alias("rule")))


def tag(rows: DataFrame, row_key: Column, row_key2: Column | None, column_name: str | None,
        rule: str) -> DataFrame:
    """Shape rows found by a key rule as violations."""
    key2 = row_key2 if row_key2 is not None else F.lit(None)
    return rows.select(row_key.cast("long").alias("row_key"), key2.cast("long").alias("row_key2"),
                       F.lit(column_name).cast("string").alias("column_name"), F.lit(rule).alias("rule"))


def repeated_keys(batch: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Distinct key tuples held by more than one batch row or already present in ``stored``."""
    dup = (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*keys))
    if stored is not None:
        dup = dup.unionByName(stored.select(*keys)).distinct()
    return dup


def rows_with_repeated_key(batch: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame:
    """The key of every batch row whose key repeats in the batch or is already stored.

    Batch and stored keys are counted together in one aggregation (combined
    map-side, so a hot key costs one row per task before the shuffle).  A key
    is then given out as often as it was counted, a thousand times a step, so
    the batch is neither sorted nor joined.  NULL keys never match.
    """
    mine = batch.select(*keys, F.lit(1).alias("_b"))
    if stored is not None:
        mine = mine.unionByName(stored.select(*keys, F.lit(0).alias("_b")))
    no_null = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        no_null = no_null & F.col(k).isNotNull()
    counted = (mine.where(no_null)
                   .groupBy(*keys).agg(F.sum("_b").alias("_n"), F.count(F.lit(1)).alias("_all")))
    bad = counted.where((F.col("_n") > 0) & (F.col("_all") > 1))
    steps = bad.select(*keys, "_n", F.explode(F.expr("sequence(0L, _n - 1, 1000L)")).alias("_from"))
    return steps.select(*keys, F.explode(F.expr("array_repeat(1, int(least(1000, _n - _from)))")).alias("_row")).select(*keys)


def missing_references(child: DataFrame, column: str, parent_keys: DataFrame, parent_column: str) -> DataFrame:
    """Every child row whose non-NULL ``column`` names no parent key.

    The child is joined as it is, so Spark can split a key with very many rows.
    """
    parents = parent_keys.select(F.col(parent_column).alias("_ref"))
    return child.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_ref"), "left_anti")


def count_by_rule(violations: DataFrame) -> dict[str, int]:
    """Violation counts per rule, collected to the driver (at most one row per rule name)."""
    rows = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["rule"]: int(r["n"]) for r in rows}

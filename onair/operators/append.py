"""Append a batch that names only some columns, in any order, by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_by_name(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder ``batch`` to ``schema`` by name, filling omitted nullable columns with NULL.

    Names compare ignoring case (as SQL column names do).  A batch column the
    schema lacks, or an omitted non-nullable column, is an error.
    """
    given = {c.lower(): c for c in batch.columns}
    wanted = {f.name.lower() for f in schema}
    unknown = sorted(set(given) - wanted)
    if unknown:
        raise ValueError(f"batch has columns the table lacks: {unknown}")
    cols = []
    for f in schema:
        if f.name.lower() in given:
            cols.append(F.col(given[f.name.lower()]).cast(f.dataType).alias(f.name))
        elif f.nullable:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"batch omits required column {f.name}")
    return batch.select(*cols)


def append_by_name(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows followed by the batch rows matched to the stored columns by name."""
    return stored.unionByName(align_by_name(batch, stored.schema))


def append_to_table(path: str, batch: DataFrame, schema: T.StructType) -> None:
    """Append ``batch`` to the Parquet table at ``path`` (declared ``schema``) by column name."""
    align_by_name(batch, schema).write.mode("append").parquet(path)

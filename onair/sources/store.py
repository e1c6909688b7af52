"""A Parquet store for the stored (typed) tables and their audit tables.

Each table is a folder of Parquet files partitioned by ``load_id``.  A load
overwrites only its own partition, so a retried load after a lost executor or
a replayed stream micro-batch replaces what it wrote before instead of adding
rows twice.  Parquet has no cross-table transaction: data and audit rows are
two writes, and a crash between them is repaired by retrying the same load id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onair.sources.schemas import STORED


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, with_load_id: bool = False) -> DataFrame:
        """The stored rows of ``table``; an empty frame when nothing was stored yet."""
        schema = T.StructType(list(STORED[table].fields) + [T.StructField("load_id", T.LongType())])
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = self.spark.createDataFrame([], schema)
        return df if with_load_id else df.drop("load_id")

    def read_others(self, table: str, load_id: int) -> DataFrame:
        """The stored rows of ``table`` without those of load ``load_id``, which a retry replaces."""
        return self.read(table, with_load_id=True).where(F.col("load_id") != load_id).drop("load_id")

    def write(self, table: str, rows: DataFrame, load_id: int) -> None:
        """Write ``rows`` as load ``load_id`` of ``table``, replacing an earlier try of that load."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED[table]]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path(table)}/load_id={load_id}")

    def write_each(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as the loads that their ``load_id`` names, replacing earlier tries of these loads only."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED[table]]
        (rows.select(*cols, "load_id").hint("rebalance", "load_id").write.mode("overwrite").partitionBy("load_id")
             .option("partitionOverwriteMode", "dynamic").parquet(self.path(table)))

    def seed(self, table: str, rows: DataFrame) -> None:
        """Store already typed rows as load 0 (a table that exists before any load)."""
        self.write(table, rows, 0)

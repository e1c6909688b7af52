"""Readers for the raw Parquet tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onair.sources.schemas import RAW


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema (no inference)."""
    schema = RAW.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder: ``RawTables(spark, folder).songs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

"""Session helpers: time zone, scratch locations and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All play times are UTC; date and hour extraction follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; every executor and the driver must be
    able to reach it, so a machine-local temporary folder is never used here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/onair/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a result must not be recomputed differently after a lost
    executor (numbering) or where iterative plans would otherwise grow.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts lineage like :func:`cut_lineage`.  The rows also come back with a
    known size and no partitioning, so Spark broadcasts a small table by its
    measured size and can split a hot key of a large one in later joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_together(df: DataFrame, column: str) -> DataFrame:
    """``df`` stored with the rows of each ``column`` value in one partition: later grouping by it moves no rows.

    An adaptive plan does not tell how its rows lie, so the last step, which
    only deals out stored rows, is planned without it.
    """
    spark, adaptive = df.sparkSession, "spark.sql.adaptive.enabled"
    rows, before = stored(df, "dealt-rows"), spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        return cut_lineage(rows.repartition(shuffle_partitions(spark), column))
    finally:
        spark.conf.set(adaptive, before)


#: Most bytes that a task reads of files and of shuffled rows where it keeps the keys of all its rows in memory.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 << 20}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Actions run within read little per task: key columns compress well and take some 20 times their stored size in memory."""
    before = {name: spark.conf.get(name) for name in SMALL_TASKS}
    for name, size in SMALL_TASKS.items():
        spark.conf.set(name, str(size))
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200

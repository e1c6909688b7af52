"""De-duplication of the play log.

The playout system re-delivers plays (exact copies) and sends corrections
(same play, new audience figure, later ``received_at``).  Both operators
shuffle once on ``daily_song_id`` and keep one row per play; a
``row_number() == 1`` filter lets Spark insert a per-partition group limit
before the shuffle, so repeats are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAY_KEY = "daily_song_id"
_TIE_BREAK = ["song_id", "show_id", "start_time", "end_time"]


def tie_break(df: DataFrame) -> list:
    """Sort keys that separate deliveries of one play tied on time and audience."""
    return [F.col(c).asc_nulls_first() for c in _TIE_BREAK if c in df.columns]


def _keep_first(df: DataFrame, order: list) -> DataFrame:
    rest = tie_break(df)
    w = Window.partitionBy(PLAY_KEY).orderBy(*order, *rest)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_delivery(plays: DataFrame) -> DataFrame:
    """One row per play: the latest ``received_at``, ties by the largest audience, NULL last."""
    return _keep_first(plays, [F.col("received_at").desc_nulls_last(),
                               F.col("num_of_listeners").desc_nulls_last()])


def first_arrival(plays: DataFrame) -> DataFrame:
    """One row per play: the earliest arrival (``received_at``, then smaller audience, NULL first)."""
    return _keep_first(plays, [F.col("received_at").asc_nulls_first(),
                               F.col("num_of_listeners").asc_nulls_first()])


def arrival_order() -> list:
    """The order in which play rows reach the log."""
    return [F.col("received_at").asc_nulls_first(), F.col("num_of_listeners").asc_nulls_first()]

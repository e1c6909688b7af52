"""Daily show figures as published, and what later deliveries changed about them.

A play has two dates: when it aired and when its figures became known.  Each
delivery that replaces an earlier one takes the play out of the old figures and
puts it into the new ones, on the date of its receipt.  Summed up along these
dates, the changes give every publication at once, so the log is read once and
not again for each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import read_play_time
from onair.operators.dedupe import PLAY_KEY, tie_break
from onair.session import stored
from onair.sources.store import Store


def _change(sign: int, show: str, date: str, listeners: str) -> Column:
    return F.struct(F.col(show).alias("show_id"), F.col(date).alias("play_date"), F.lit(sign).alias("plays"),
                    (F.coalesce(F.col(listeners), F.lit(0)) * sign).cast("long").alias("listeners"))


def figure_changes(plays: DataFrame) -> DataFrame:
    """Per publication date, show and day of airing: by how much plays and listeners changed.

    Of a play's deliveries on one date the last counts.  Plays without a show
    or a readable start take no part.
    """
    newest = [F.desc_nulls_last("received_at"), F.desc_nulls_last("num_of_listeners"), *tie_break(plays)]
    by_play = Window.partitionBy(PLAY_KEY).orderBy(*newest)
    received = F.to_date("received_at")
    versions = (plays.withColumns({"published_on": received, "later": F.lag(received).over(by_play)})
                     .where("later is null or later <> published_on")
                     .withColumn("play_date", F.when(F.col("show_id").isNotNull(), F.to_date(read_play_time("start_time")))))
    before = {f"old_{c}": F.lead(c).over(by_play) for c in ("show_id", "play_date", "num_of_listeners")}
    changes = (versions.withColumns(before)
                       .select("published_on", F.explode(F.array(_change(1, "show_id", "play_date", "num_of_listeners"),
                                                                 _change(-1, "old_show_id", "old_play_date", "old_num_of_listeners"))).alias("change"))
                       .select("published_on", "change.*").where("play_date is not null"))
    return (changes.groupBy("published_on", "show_id", "play_date")
                   .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
                   .where("plays <> 0 or listeners <> 0"))


def published_figures(changes: DataFrame) -> DataFrame:
    """Old and new figures of every show and day of airing on each date that changed them."""
    so_far = Window.partitionBy("show_id", "play_date").orderBy("published_on").rowsBetween(Window.unboundedPreceding, 0)
    new = {c: F.sum(c).over(so_far) for c in ("plays", "listeners")}
    return changes.select("published_on", "show_id", "play_date",
                          *[part for c in new for part in ((new[c] - F.col(c)).alias(f"old_{c}"), new[c].alias(f"new_{c}"))])


def airplay_restatements(plays: DataFrame, store: Store, load_id: int = 1) -> DataFrame:
    """Figures of past days that changed, on the date of each change.

    The latest figures are kept in the store's ``show_figures``, with the date
    since which they have been so.
    """
    figures = stored(published_figures(figure_changes(plays)), "published-figures")
    latest = figures.groupBy("show_id", "play_date").agg(
        F.max("published_on").alias("since"), *[F.max_by(f"new_{c}", "published_on").alias(c) for c in ("plays", "listeners")])
    store.write("show_figures", latest.where("plays > 0"), load_id)
    return figures.where("play_date < published_on")

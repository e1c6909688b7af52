"""The country airplay report kept current as plays stream in, against the stored catalogue.

Each micro-batch counts its new plays (first arrivals) per exact country
spelling after the joins to songs, credits and artists, and appends those
partial counts; the report is then re-folded from the partials, whose size
is bounded by the number of country spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.plans.reports import country_rollup, credited_plays
from onair.sources.store import Store
from onair.streaming.plays import new_first_arrivals, play_stream, run_available, with_new_ids

REPORT_SCHEMA = "country string, num_of_artists bigint, duration_of_longest_song string"


class CountryAirplay:
    def __init__(self, store: Store, songs: DataFrame, credits: DataFrame, artists: DataFrame,
                 threshold: int = 3500):
        self.store = store
        self.songs, self.credits, self.artists = songs, credits, artists
        self.threshold = threshold
        self.report_path = store.path("airplay_by_country")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = new_first_arrivals(batch)
        spelled = credited_plays(new, self.songs, self.credits, self.artists, self.threshold)
        self.store.write("country_deltas", spelled, batch_id)
        merged = (self.store.read("country_deltas").groupBy("country")
                  .agg(F.sum("n").alias("n"), F.max("secs").alias("secs")))
        country_rollup(merged).write.mode("overwrite").parquet(self.report_path)


def airplay_by_country_stream(spark, source: str, root: str, songs: DataFrame, credits: DataFrame,
                              artists: DataFrame, glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    store = Store(spark, root)
    handler = CountryAirplay(store, songs, credits, artists)
    run_available(with_new_ids(play_stream(spark, source, glob, max_files_per_trigger)), handler, f"{root}/_checkpoint")
    report = spark.read.schema(REPORT_SCHEMA).parquet(handler.report_path)
    return report.orderBy("num_of_artists", (F.col("country") == "TOTAL"), F.col("country").asc_nulls_first())

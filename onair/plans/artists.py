"""Reports about artists: names that look misspelt, and who counts as influential."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onair.operators.similarity import similar_texts
from onair.session import scratch_path, stored

#: Part of an artist's influence that it passes on to its favourites.
PASSED_ON = 0.85


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in capitals, without accents and outer blanks."""
    def plain(name):
        if name is None:
            return None
        return "".join(c for c in unicodedata.normalize("NFD", name.upper()) if unicodedata.category(c) != "Mn").strip(" ")
    return names.map(plain)


def misspelt_names(artists: DataFrame) -> DataFrame:
    """Pairs of artist names that differ in at most one letter of five, beyond case, accents and outer blanks."""
    names = stored(artists.groupBy("artist_name").agg(F.min("artist_id").alias("artist_id"))
                          .groupBy(plain_name("artist_name").alias("text")).agg(F.min("artist_id").alias("artist_id")), "plain-names")
    pairs = similar_texts(names)
    for side in ("1", "2"):
        pairs = pairs.join(names.select(F.col("text").alias(f"text_{side}"), F.col("artist_id").alias(f"artist_id_{side}")), f"text_{side}")
    return pairs.select(F.col("text_1").alias("name_1"), F.col("text_2").alias("name_2"), "artist_id_1", "artist_id_2", "distance")


def admirations(artists: DataFrame) -> DataFrame:
    """``admirer`` and ``admired``, once each: favourites that exist and are not the artist itself."""
    known = artists.select(F.col("artist_id").alias("admired")).distinct()
    named = artists.select(F.col("artist_id").alias("admirer"), F.col("favorit_artist").alias("admired")).where("admirer <> admired")
    return named.distinct().join(known, "admired", "left_semi")


def influence(artists: DataFrame, accuracy: float = 4e-4) -> DataFrame:
    """``artist_id``, ``admirers`` and ``influence``, which adds up to 1 over all artists.

    Every artist starts with the same weight and passes 85 % of it on, in equal
    parts, to those it admires; they pass on 85 % of what they got, and so
    forth.  Influence is an artist's share of all weight ever held.  What
    artists without favourites would pass to everybody is the same for all and
    so changes no share.

    No step is needed once every artist receives ``accuracy`` or less: what
    follows adds at most that part to any artist's sum.  Steps so grow with the
    logarithm of the number of artists.
    """
    spark = artists.sparkSession
    everyone = stored(artists.select("artist_id").where("artist_id is not null").distinct(), "artists")
    links = stored(admirations(artists), "admirations")
    parts = links.groupBy("admirer").agg((PASSED_ON / F.count(F.lit(1))).alias("part"))
    links = stored(links.join(parts, "admirer"), "weighted-admirations")

    folder = scratch_path(spark, "passed-weight")
    held = everyone.select("artist_id", F.lit(1.0).alias("weight"))
    step, largest = 0, 1.0
    while largest is not None and largest > accuracy:
        seen = Observation()
        held.observe(seen, F.max("weight").alias("largest")).write.parquet(f"{folder}/step={step}")
        largest = seen.get["largest"]
        held = (spark.read.schema("artist_id bigint, weight double").parquet(f"{folder}/step={step}")
                     .join(links, F.col("artist_id") == F.col("admirer"))
                     .groupBy(F.col("admired").alias("artist_id")).agg(F.sum(F.col("weight") * F.col("part")).alias("weight")))
        step += 1

    total = stored(spark.read.schema("artist_id bigint, weight double, step int").parquet(folder)
                        .groupBy("artist_id").agg(F.sum("weight").alias("weight")), "influence")
    fans = links.groupBy(F.col("admired").alias("artist_id")).agg(F.count(F.lit(1)).alias("admirers"))
    return (total.join(fans, "artist_id", "left")
                 .select("artist_id", F.coalesce("admirers", F.lit(0)).alias("admirers"),
                         (F.col("weight") / total.select(F.sum("weight")).scalar()).alias("influence")))

"""Merging artists that were entered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.functions import fold, upper_name
from onair.operators.graphs import connected_components
from onair.session import stored


@dataclass
class MergedCatalogue:
    """One row per artist, and the tables that name artists, with the surviving ids."""

    artists: DataFrame
    credits: DataFrame
    albums: DataFrame
    favourites: DataFrame


def surviving_ids(artists: DataFrame) -> DataFrame:
    """``id`` and ``survivor``, the smallest id of the same artist, for every artist id.

    Rows are one artist if they share an id or a name, ignoring case and
    accents, directly or through other rows.  Rows without a name match by id.
    """
    named = stored(artists.select(F.col("artist_id").alias("u"), fold(upper_name("artist_name")).alias("name"))
                          .where("name is not null"), "artist-names")
    first = stored(named.groupBy("name").agg(F.min("u").alias("v")), "first-of-name")
    links = named.join(first, "name").select("u", "v")
    found = connected_components(artists.select(F.col("artist_id").alias("node")), links)
    return stored(found.select(F.col("node").alias("id"), F.col("component_id").alias("survivor")), "surviving-artists")


def merge_artists(artists: DataFrame, credits: DataFrame, albums: DataFrame) -> MergedCatalogue:
    """Merge repeated artists and move credits, albums and favourites to the surviving ids.

    Each credit is kept once.  Ids that name no artist stay as they are.
    """
    ids = surviving_ids(artists)

    def moved(table: DataFrame, column: str) -> DataFrame:
        to = ids.select(F.col("id").alias(column), "survivor")
        return (table.join(to, column, "left").withColumn(column, F.coalesce("survivor", column))
                     .select(table.columns))

    named = artists.select("artist_id", upper_name("artist_name").alias("artist_name"))
    merged = (named.join(ids, named.artist_id == ids.id).groupBy(F.col("survivor").alias("artist_id"))
                   .agg(F.min("artist_name").alias("artist_name"), F.count_distinct("id").alias("merged_ids")))
    favourites = moved(moved(artists.select("artist_id", "favorit_artist").where("favorit_artist is not null"), "artist_id"),
                       "favorit_artist").distinct()
    return MergedCatalogue(merged, moved(credits, "artist_id").distinct(), moved(albums, "artist_id"), favourites)


def merge_report(merged: MergedCatalogue) -> DataFrame:
    """Each merged artist with the number of its former ids, credited songs and albums."""
    songs = merged.credits.groupBy("artist_id").agg(F.count("song_id").alias("songs"))
    albums = merged.albums.groupBy("artist_id").agg(F.count("*").alias("albums"))
    return (merged.artists.join(songs, "artist_id", "left").join(albums, "artist_id", "left")
                  .select("artist_id", "artist_name", "merged_ids", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("songs", "albums")]))

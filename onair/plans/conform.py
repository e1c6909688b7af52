"""Conforming: type raw rows as they are stored, without dropping or validating.

Each function is a single projection over its table (no shuffle), so it
pipelines into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.functions import read_flag, read_hms, read_play_time, read_salary, upper_name
from onair.functions.relaxed import relaxed_seconds, relaxed_timestamp
from onair.functions.timecodes import format_hms


def artists(raw: DataFrame) -> DataFrame:
    """Upper-case names (the insert normaliser) and read the band flag as a boolean."""
    return raw.select("artist_id", upper_name("artist_name").alias("artist_name"), "country",
                      read_flag("is_band").alias("is_band"), "favorit_artist")


def normalise_artist_name(raw: DataFrame) -> DataFrame:
    """Artists with only the name upper-cased; every other column as given."""
    return raw.withColumn("artist_name", upper_name("artist_name"))


def albums(raw: DataFrame) -> DataFrame:
    return raw.withColumn("total_duration", read_hms("total_duration"))


def songs(raw: DataFrame) -> DataFrame:
    return raw.withColumn("duration", read_hms("duration"))


def employees(raw: DataFrame) -> DataFrame:
    return raw.withColumn("monthly_salary", read_salary("monthly_salary"))


def shows(raw: DataFrame) -> DataFrame:
    return raw.select("show_id", "show_name",
                      read_hms("start_hour", time_of_day=True).alias("start_hour"),
                      read_hms("end_hour", time_of_day=True).alias("end_hour"))


def dailysongs(raw: DataFrame) -> DataFrame:
    """Play times read as UTC timestamps; ``received_at`` kept when present."""
    return (raw.withColumn("start_time", read_play_time("start_time"))
               .withColumn("end_time", read_play_time("end_time")))


def identity(raw: DataFrame) -> DataFrame:
    return raw


BY_TABLE = {
    "artists": artists, "albums": albums, "songs": songs, "employees": employees,
    "shows": shows, "dailysongs": dailysongs, "genres": identity, "artist_song": identity,
    "genre_song": identity, "presenters": identity, "show_presenter": identity,
}


def typed(table: str, raw: DataFrame) -> DataFrame:
    return BY_TABLE[table](raw)


def relaxed_readings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every time-like text value with its strict and relaxed reading, as canonical text.

    Columns: table_name, row_key, column_name, value, strict_reading,
    relaxed_reading.  Durations and hours show as ``HH:MM:SS``; play times as
    ``yyyy-MM-dd HH:mm:ss``; release dates (already dates) as ``yyyy-MM-dd``.
    """
    specs = [
        ("dailysongs", "daily_song_id", "start_time", "ts"), ("dailysongs", "daily_song_id", "end_time", "ts"),
        ("songs", "song_id", "duration", "dur"), ("albums", "album_id", "total_duration", "dur"),
        ("shows", "show_id", "start_hour", "tod"), ("shows", "show_id", "end_hour", "tod"),
        ("songs", "song_id", "release_date", "date"), ("albums", "album_id", "release_date", "date"),
    ]
    fmt = "yyyy-MM-dd HH:mm:ss"
    parts = []
    for table, key, col, kind in specs:
        v = F.col(col)
        if kind == "ts":
            strict, relaxed = F.date_format(read_play_time(v), fmt), F.date_format(relaxed_timestamp(v), fmt)
        elif kind == "date":
            strict = relaxed = F.date_format(v, "yyyy-MM-dd")
        else:
            tod = kind == "tod"
            strict, relaxed = format_hms(read_hms(v, time_of_day=tod)), format_hms(relaxed_seconds(v, tod))
        parts.append(tables[table].where(v.isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
            F.lit(col).alias("column_name"), v.cast("string").alias("value"),
            strict.alias("strict_reading"), relaxed.alias("relaxed_reading")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

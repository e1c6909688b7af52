"""Declared schemas: raw tables as the load jobs receive them, and tables as stored.

Raw tables carry durations, times of day, play times and salaries as text;
the stored tables hold them typed (seconds, timestamps, decimals).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "artists": _schema(("artist_id", L), ("artist_name", S), ("country", S), ("is_band", I), ("favorit_artist", L)),
    "genres": _schema(("genre_id", L), ("genre_name", S)),
    "albums": _schema(("album_id", L), ("album_name", S), ("release_date", D), ("artist_id", L),
                      ("total_duration", S), ("num_of_songs", I)),
    "songs": _schema(("song_id", L), ("song_name", S), ("duration", S), ("album_id", L), ("release_date", D),
                     ("lyrics", S), ("languag", S)),
    "employees": _schema(("employee_id", L), ("first_name", S), ("last_name", S), ("job_title", S),
                         ("birth_date", D), ("marital_status", S), ("gender", S), ("hiredate", D),
                         ("monthly_salary", S)),
    "artist_song": _schema(("song_id", L), ("artist_id", L)),
    "genre_song": _schema(("song_id", L), ("genre_id", L)),
    "presenters": _schema(("presenter_id", L), ("description", S)),
    "shows": _schema(("show_id", L), ("show_name", S), ("start_hour", S), ("end_hour", S)),
    "show_presenter": _schema(("show_presenter_id", L), ("show_id", L), ("presenter_id", L), ("week_day", I)),
    "dailysongs": _schema(("daily_song_id", L), ("song_id", L), ("start_time", S), ("end_time", S),
                          ("show_id", L), ("num_of_listeners", I), ("received_at", TS)),
    "row_updates": _schema(("update_id", L), ("table_name", S), ("key_value", L), ("column_name", S),
                           ("new_value", S), ("issued_at", TS)),
}

STORED = {
    "artists": _schema(("artist_id", L), ("artist_name", S), ("country", S), ("is_band", B), ("favorit_artist", L)),
    "genres": RAW["genres"],
    "albums": _schema(("album_id", L), ("album_name", S), ("release_date", D), ("artist_id", L),
                      ("total_duration", I), ("num_of_songs", I)),
    "songs": _schema(("song_id", L), ("song_name", S), ("duration", I), ("album_id", L), ("release_date", D),
                     ("lyrics", S), ("languag", S)),
    "employees": _schema(("employee_id", L), ("first_name", S), ("last_name", S), ("job_title", S),
                         ("birth_date", D), ("marital_status", S), ("gender", S), ("hiredate", D),
                         ("monthly_salary", MONEY)),
    "artist_song": RAW["artist_song"],
    "genre_song": RAW["genre_song"],
    "presenters": RAW["presenters"],
    "shows": _schema(("show_id", L), ("show_name", S), ("start_hour", I), ("end_hour", I)),
    "show_presenter": RAW["show_presenter"],
    "dailysongs": _schema(("daily_song_id", L), ("song_id", L), ("start_time", TS), ("end_time", TS),
                          ("show_id", L), ("num_of_listeners", I)),
    "dailysongs_audit": _schema(("dailysongs_audit_id", L), ("daily_song_id", L), ("who", S), ("when", TS)),
    "songs_audit": _schema(("songs_audit_id", L), ("song_id", L), ("who", S), ("when", TS)),
    "employees_audit": _schema(("employees_audit_id", L), ("employee_id", L), ("who", S), ("when", TS)),
    "shows_audit": _schema(("shows_audit_id", L), ("show_id", L), ("who", S), ("when", TS)),
    # Streaming ingest: the last audit id that each micro-batch gave.
    "ingested_batches": _schema(("last_audit_id", L)),
    # Latest published figures per show and day of airing.
    "show_figures": _schema(("show_id", L), ("play_date", D), ("plays", L), ("listeners", L), ("since", D)),
    "hourly_deltas": _schema(("hour_start", TS), ("plays", L), ("listeners", L)),
    "country_deltas": _schema(("country", S), ("n", L), ("secs", I)),
}

# Raw rows that may not be stored, with the rules that each of them broke.
STORED |= {f"{table}_quarantine": T.StructType([*schema.fields, T.StructField("rules", T.ArrayType(S), True)])
           for table, schema in RAW.items() if table != "row_updates"}

# Key column of each table (the first column), and the audit table fed by inserts.
KEY = {
    "artists": "artist_id", "genres": "genre_id", "albums": "album_id", "songs": "song_id",
    "employees": "employee_id", "artist_song": "song_id", "genre_song": "song_id",
    "presenters": "presenter_id", "shows": "show_id", "show_presenter": "show_presenter_id",
    "dailysongs": "daily_song_id",
}
AUDITED = {"dailysongs": "dailysongs_audit", "songs": "songs_audit",
           "employees": "employees_audit", "shows": "shows_audit"}

# Parent-first load order of the eleven catalogue, staff, schedule and play tables.
LOAD_ORDER = ["artists", "genres", "employees", "shows", "albums", "presenters", "songs",
              "show_presenter", "artist_song", "genre_song", "dailysongs"]

VIOLATION = _schema(("row_key", L), ("row_key2", L), ("column_name", S), ("rule", S))

"""Job entry points: each takes ``(spark, folder)``, reads the raw tables in
``folder`` with their declared schemas and returns the job's result DataFrame.

Jobs that must write (loads, audits, updates, streams) write under a fresh
location in the cluster's shared folder (``spark.checkpoint.dir``) and return
what they stored or decided.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onair.operators import graphs, sketches
from onair.operators.dedupe import latest_delivery
from onair.operators.numbering import dense_number
from onair.plans import (
    airplay, artists, audience, audit, checks, conform, deliveries, learning, loads, merging, quarantine, reports, restatements, rotation,
    schedule, staffing, updates,
)
from onair.session import ensure_utc, scratch_path, stored
from onair.sources.schemas import AUDITED, KEY, LOAD_ORDER
from onair.sources.store import Store
from onair.sources.tables import RawTables, table_path
from onair.streaming import airplay as stream_airplay
from onair.streaming import hourly, ingest


#: The season that the schedule reports cover.
SEASON = _dt.date(2023, 2, 1), _dt.date(2023, 7, 31)


def _tables(spark: SparkSession, folder: str) -> RawTables:
    ensure_utc(spark)
    return RawTables(spark, folder)


# ---------------------------------------------------------------- reports

def staff_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with salary, best paid first."""
    return reports.staff_by_salary(_tables(spark, folder).employees)


def song_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credited artist names per song title."""
    t = _tables(spark, folder)
    return reports.song_credits(t.songs, t.artist_song, t.artists)


def song_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre names per song title; untagged titles get NULL."""
    t = _tables(spark, folder)
    return reports.song_genres(t.songs, t.genre_song, t.genres)


def presenter_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The presenter of every weekday assignment, by weekday."""
    t = _tables(spark, folder)
    return reports.presenter_roster(t.shows, t.show_presenter, t.presenters, t.employees)


def airplay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Credited plays above 3,500 listeners and the longest song per artist country, plus TOTAL."""
    t = _tables(spark, folder)
    return reports.airplay_by_country(t.dailysongs, t.songs, t.artist_song, t.artists)


def airplay_by_country_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """The country airplay report per play date, with a total per date."""
    t = _tables(spark, folder)
    return reports.airplay_by_country_and_day(t.dailysongs, t.songs, t.artist_song, t.artists)


def register_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four report views over the tables in ``folder``; row count per view."""
    ensure_utc(spark)
    return reports.register_report_views(spark, {name: table_path(folder, name) for name in [
        "employees", "songs", "artist_song", "artists", "genre_song", "genres", "shows", "show_presenter", "presenters"]})


# ---------------------------------------------------------------- conforming

def conform_artists(spark: SparkSession, folder: str) -> DataFrame:
    return conform.artists(_tables(spark, folder).artists)


def conform_albums(spark: SparkSession, folder: str) -> DataFrame:
    return conform.albums(_tables(spark, folder).albums)


def conform_songs(spark: SparkSession, folder: str) -> DataFrame:
    return conform.songs(_tables(spark, folder).songs)


def conform_employees(spark: SparkSession, folder: str) -> DataFrame:
    return conform.employees(_tables(spark, folder).employees)


def conform_shows(spark: SparkSession, folder: str) -> DataFrame:
    return conform.shows(_tables(spark, folder).shows)


def conform_dailysongs(spark: SparkSession, folder: str) -> DataFrame:
    return conform.dailysongs(_tables(spark, folder).dailysongs)


def normalise_artist_name(spark: SparkSession, folder: str) -> DataFrame:
    return conform.normalise_artist_name(_tables(spark, folder).artists)


# ---------------------------------------------------------------- checks and guards

def _all(spark: SparkSession, folder: str, names: list[str]) -> dict:
    t = _tables(spark, folder)
    return {n: t[n] for n in names}


_CATALOGUE = ["artists", "genres", "albums", "songs", "employees", "artist_song", "genre_song",
              "presenters", "shows", "show_presenter", "dailysongs"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null(_all(spark, folder, _CATALOGUE))


def check_type_fit(spark: SparkSession, folder: str) -> DataFrame:
    return checks.type_fit(_all(spark, folder, _CATALOGUE))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.primary_key(_all(spark, folder, _CATALOGUE))


def check_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.composite_key(_all(spark, folder, _CATALOGUE))


def check_unique_artist_name(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_artist_name(_tables(spark, folder).artists)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.foreign_key(_all(spark, folder, _CATALOGUE))


def check_self_reference(spark: SparkSession, folder: str) -> DataFrame:
    return checks.self_reference(_tables(spark, folder).artists)


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.date_range(_all(spark, folder, _CATALOGUE))


def check_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.time_range(_all(spark, folder, _CATALOGUE))


def check_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.numeric_range(_all(spark, folder, _CATALOGUE))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.allowed_values(_tables(spark, folder).employees)


def guard_play_interval(spark: SparkSession, folder: str) -> DataFrame:
    return checks.play_interval(_tables(spark, folder).dailysongs)


def guard_hire_date(spark: SparkSession, folder: str) -> DataFrame:
    return checks.hire_date(_tables(spark, folder).employees)


def guard_show_hours(spark: SparkSession, folder: str) -> DataFrame:
    return checks.show_hours(_tables(spark, folder).shows)


# ---------------------------------------------------------------- play-log analytics

def dedupe_play_log(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.dedupe_play_log(_tables(spark, folder).dailysongs)


def plays_per_song(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.plays_per_song(_tables(spark, folder).dailysongs)


def top_songs_by_listeners(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.top_songs_by_listeners(t.dailysongs, t.songs, k=10)


def genre_airplay_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.genre_airplay_share(t.dailysongs, t.genre_song, t.genres)


def artist_airplay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.artist_airplay_ranking(t.dailysongs, t.artist_song, t.artists, n=3)


def presenter_airtime(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.presenter_airtime(t.dailysongs, t.show_presenter)


def daily_show_airplay(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.daily_show_airplay(_tables(spark, folder).dailysongs)


def show_listener_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.show_listener_moving_average(_tables(spark, folder).dailysongs)


def late_play_report(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.late_play_report(_tables(spark, folder).dailysongs, late_after=3600)


def plays_outside_show_hours(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.plays_outside_show_hours(t.dailysongs, t.shows)


def overlapping_plays(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.overlapping_plays(_tables(spark, folder).dailysongs)


def top_genres_per_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.top_genres_per_month(t.dailysongs, t.genre_song, n=3)


def play_listener_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.play_listener_corrections(_tables(spark, folder).dailysongs)


def song_listener_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Week-on-week change in each song's average audience."""
    return airplay.song_listener_trend(_tables(spark, folder).dailysongs)


def listener_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each clock hour's share of a show's listeners on that day."""
    return airplay.listener_share_by_hour(_tables(spark, folder).dailysongs)


def presenter_weekly_airtime(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled seconds beside aired plays and seconds, per presenter and weekday."""
    t = _tables(spark, folder)
    return airplay.presenter_weekly_airtime(t.dailysongs, t.shows, t.show_presenter)


def presenter_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Presenters rostered on one weekday to two shows whose hours overlap."""
    t = _tables(spark, folder)
    return airplay.presenter_double_bookings(t.shows, t.show_presenter)


def song_rotation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per song, the longest stretch between consecutive plays, to spot songs dropped from rotation."""
    return airplay.song_rotation_gaps(_tables(spark, folder).dailysongs)


def show_audience_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Each show's audience in its last hour of a day against its first."""
    return audience.show_audience_retention(_tables(spark, folder).dailysongs)


def artist_royalty_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's royalties divided among the credited artists by listening time."""
    t = _tables(spark, folder)
    return audience.artist_royalty_shares(t.dailysongs, t.artist_song)


def peak_concurrent_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's largest simultaneous audience over all shows, and when it was reached."""
    return audience.peak_concurrent_audience(_tables(spark, folder).dailysongs)


def airplay_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Published daily show figures that later deliveries changed, with old and new values."""
    store = Store(spark, scratch_path(spark, "show-figures"))
    return restatements.airplay_restatements(_tables(spark, folder).dailysongs, store)


def show_staff_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What each show's presenters cost on each day of the season."""
    t = _tables(spark, folder)
    return schedule.show_staff_cost(t.show_presenter, _salaried(t.employees), t.row_updates, *SEASON)


def dead_air(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of the season's broadcasts in which the show played no music."""
    t = _tables(spark, folder)
    return schedule.dead_air(t.dailysongs, t.shows, t.show_presenter, *SEASON)


def album_duration_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Albums whose stated length or track count differs from the songs that name them."""
    t = _tables(spark, folder)
    return checks.album_duration_mismatch(t.albums, t.songs)


def songs_never_played(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.songs_never_played(t.songs, t.dailysongs)


def artists_without_airplay(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.artists_without_airplay(t.artists, t.artist_song, t.dailysongs)


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.roster_coverage(t.shows, t.show_presenter)


def salary_by_job_title(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.salary_by_job_title(_tables(spark, folder).employees)


# ---------------------------------------------------------------- sketches and graphs

def approx_distinct_songs_per_show(spark: SparkSession, folder: str) -> DataFrame:
    plays = _tables(spark, folder).dailysongs.where(F.col("show_id").isNotNull())
    return sketches.approx_distinct(plays, ["show_id"], "song_id", out="distinct_songs")


def approx_listener_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    kept = latest_delivery(_tables(spark, folder).dailysongs).where(F.col("show_id").isNotNull())
    out = sketches.approx_quantiles(kept, ["show_id"], "num_of_listeners", [0.5, 0.9], ["p50", "p90"])
    return out.select("show_id", "n", F.col("p50").cast("int"), F.col("p90").cast("int"))


def heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_tables(spark, folder).dailysongs, "song_id", phi=0.01)


def artist_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    credits = _tables(spark, folder).artist_song.select("song_id", "artist_id").distinct()
    lead = credits.groupBy("song_id").agg(F.min("artist_id").alias("v"))
    edges = credits.join(lead, "song_id").select(F.col("artist_id").alias("u"), "v")
    comp = graphs.connected_components(credits.select(F.col("artist_id").alias("node")), edges)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(F.col("node").alias("artist_id"), "component_id",
                                                   F.col("component_size").cast("long"))


def favourite_cycles(spark: SparkSession, folder: str) -> DataFrame:
    artists = _tables(spark, folder).artists
    edges = artists.select(F.col("artist_id").alias("src"), F.col("favorit_artist").alias("dst"))
    comp = graphs.strongly_connected_components(edges)
    return comp.select(F.col("node").alias("artist_id"), "component_id", "component_size")


def merge_duplicate_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Merge artists entered more than once; write the four changed tables; one row per merged artist."""
    t = _tables(spark, folder)
    merged = merging.merge_artists(t.artists, t.artist_song, t.albums)
    root = scratch_path(spark, "merged")
    written = {}
    for name, table in vars(merged).items():
        table.write.parquet(f"{root}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{root}/{name}")
    return merging.merge_report(merging.MergedCatalogue(**written))


# ---------------------------------------------------------------- loads and audits

def _load_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load one raw batch into a fresh store whose parents hold the given tables, typed."""
    t = _tables(spark, folder)
    store = Store(spark, scratch_path(spark, f"load_{table}"))
    parents = {p: conform.typed(p, t[p]) for p in loads.PARENTS[table]}
    result = loads.load_batch(store, table, t[table], load_id=1, parents=parents, raise_on_reject=False)
    return result.violations


def load_artists(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "artists")


def load_genres(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "genres")


def load_albums(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "albums")


def load_songs(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "songs")


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "employees")


def load_artist_song(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "artist_song")


def load_genre_song(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "genre_song")


def load_presenters(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "presenters")


def load_shows(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "shows")


def load_show_presenter(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "show_presenter")


def load_dailysongs(spark: SparkSession, folder: str) -> DataFrame:
    return _load_job(spark, folder, "dailysongs")


def load_station_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Load all eleven tables parent-first into a fresh store; one outcome row per table."""
    t = _tables(spark, folder)
    store = Store(spark, scratch_path(spark, "catalogue"))
    results = loads.load_catalogue(store, {n: t[n] for n in LOAD_ORDER})
    rows = [(r.table, r.batch_rows, r.violation_rows, r.stored, r.batch_rows if r.stored else 0)
            for r in results]
    return spark.createDataFrame(
        rows, "table_name string, batch_rows bigint, violations bigint, stored boolean, stored_rows bigint")


def quarantine_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Load all eleven tables row by row into a fresh store; per table, the rows stored and held back."""
    t = _tables(spark, folder)
    store = Store(spark, scratch_path(spark, "quarantined-catalogue"))
    results = quarantine.load_sound_catalogue(store, {n: t[n] for n in LOAD_ORDER})
    return spark.createDataFrame(results, "table_name string, batch_rows bigint, repeats bigint, broken bigint, "
                                          "orphaned bigint, stored_rows bigint")


def merge_play_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the play log into a fresh store day by day as it was delivered; per delivery, what became of its rows."""
    t = _tables(spark, folder)
    return deliveries.merge_deliveries(Store(spark, scratch_path(spark, "deliveries")), t.dailysongs, t.songs, t.shows)


def reject_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table and rule; a table listed here may not be stored."""
    t = _tables(spark, folder)
    return loads.reject_summary({n: t[n] for n in LOAD_ORDER})


def _audit_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    t = _tables(spark, folder)
    store = Store(spark, scratch_path(spark, f"audit_{table}"))
    audit_table = AUDITED[table]
    rows = audit.audit_rows(t[table], KEY[table], f"{audit_table}_id", order=loads.INSERT_ORDER.get(table))
    store.write(audit_table, rows, load_id=1)
    return store.read(audit_table)


def audit_plays(spark: SparkSession, folder: str) -> DataFrame:
    return _audit_job(spark, folder, "dailysongs")


def audit_songs(spark: SparkSession, folder: str) -> DataFrame:
    return _audit_job(spark, folder, "songs")


def audit_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _audit_job(spark, folder, "employees")


def audit_shows(spark: SparkSession, folder: str) -> DataFrame:
    return _audit_job(spark, folder, "shows")


def auto_increment(spark: SparkSession, folder: str, last_key: int = 0) -> DataFrame:
    """Dense new keys for every arriving play, continuing after ``last_key``, in arrival order."""
    plays = _tables(spark, folder).dailysongs.select("daily_song_id", "received_at", "num_of_listeners")
    order = [F.col(c).asc_nulls_first() for c in loads.INSERT_ORDER["dailysongs"]]
    return (dense_number(plays, order, "new_id", start=last_key)
            .select("new_id", "daily_song_id", "received_at"))


# ---------------------------------------------------------------- keyed updates

def _salaried(employees: DataFrame) -> DataFrame:
    return conform.employees(employees)


def apply_row_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the keyed updates in issue order; write the updated tables; one status per update."""
    t = _tables(spark, folder)
    statuses, new_artists, new_employees = updates.apply_updates(
        t.row_updates, t.artists, _salaried(t.employees))
    root = scratch_path(spark, "updated")
    new_artists.write.parquet(f"{root}/artists")
    new_employees.write.parquet(f"{root}/employees")
    return statuses


def update_salary_through_view(spark: SparkSession, folder: str) -> DataFrame:
    """Apply salary changes through the salary view; the view afterwards, best paid first."""
    t = _tables(spark, folder)
    view = updates.salary_changes_through_view(t.row_updates, _salaried(t.employees))
    employees = _salaried(t.employees)
    changed = (employees.drop("monthly_salary")
               .join(view.select("employee_id", "monthly_salary"), "employee_id")
               .select(*employees.columns))
    path = scratch_path(spark, "employees")
    changed.write.parquet(path)
    stored = spark.read.schema(employees.schema).parquet(path)
    return (stored.select("employee_id", "first_name", "last_name", "monthly_salary")
                  .orderBy(F.col("monthly_salary").desc_nulls_last(), F.col("employee_id").asc()))


def salary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted salary change with the salary before and after, and its period."""
    t = _tables(spark, folder)
    return updates.salary_history(t.row_updates, _salaried(t.employees))


# ---------------------------------------------------------------- artists and rotation

def misspelt_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of artist names so alike that one is probably a misspelling of the other."""
    return artists.misspelt_names(_tables(spark, folder).artists)


def artist_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Artists weighted by who names them as favourite, and by the influence of those who do."""
    return artists.influence(_tables(spark, folder).artists)


def songs_played_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of songs that shows often play on the same day, compared with chance."""
    return rotation.songs_played_together(_tables(spark, folder).dailysongs)


def show_song_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different songs per show in the four weeks up to each day, from stored daily sketches."""
    summaries = stored(rotation.daily_songs(_tables(spark, folder).dailysongs), "daily-songs")
    return rotation.song_variety(summaries)


def song_pull(spark: SparkSession, folder: str) -> DataFrame:
    """How much audience each song draws or loses, beyond what its shows and hours explain."""
    return rotation.song_pull(_tables(spark, folder).dailysongs)


def proposed_roster(spark: SparkSession, folder: str) -> DataFrame:
    """A presenter for as many unstaffed show days as possible, without double bookings."""
    t = _tables(spark, folder)
    return staffing.proposed_roster(t.shows, t.show_presenter, t.presenters, t.employees)


# ---------------------------------------------------------------- streams

def _play_source(folder: str) -> str:
    """The play log as a stream source: a pattern, which fits one file as well as a folder of part files."""
    return f"{folder.rstrip('/')}/dailysongs.parque[t]"


def stream_play_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the play folder as a stream; the stored plays after the whole stream."""
    t = _tables(spark, folder)
    store = ingest.ingest_plays(spark, _play_source(folder), scratch_path(spark, "ingest"), t.songs, t.shows)
    return store.read("dailysongs")


def hourly_listeners_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per hour of airing from the streamed play log."""
    _tables(spark, folder)
    return hourly.hourly_listeners(spark, _play_source(folder), scratch_path(spark, "hourly"))


def stream_airplay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country airplay report kept current over the streamed play log."""
    t = _tables(spark, folder)
    return stream_airplay.airplay_by_country_stream(spark, _play_source(folder), scratch_path(spark, "airplay"),
                                                    t.songs, t.artist_song, t.artists)


# ---------------------------------------------------------------- learned suggestions

def listener_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Audience predictions for plays from July 2023, learned from earlier plays; the model is stored."""
    t = _tables(spark, folder)
    return learning.listener_forecast(t.dailysongs, model_path=scratch_path(spark, "listener_model"))


def untagged_song_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One suggested genre per untagged or held-out song; the model is stored."""
    t = _tables(spark, folder)
    return learning.untagged_song_genres(t.songs, t.genre_song, t.genres, t.artist_song, t.albums,
                                         model_path=scratch_path(spark, "genre_model"))


def relaxed_time_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Play times, durations, hours and dates read in every looser accepted form, beside the strict reading."""
    t = _tables(spark, folder)
    return conform.relaxed_readings({n: t[n] for n in ["dailysongs", "songs", "albums", "shows"]})

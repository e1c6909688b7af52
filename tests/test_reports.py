"""Reports on small rows written here: their order, hot groups, and views over tables that change."""

from __future__ import annotations

from onair import jobs
from onair.plans import airplay
from onair.session import scratch_path
from onair.sources.schemas import RAW
from tests.conftest import folder


def _rows(spark, table, *rows):
    """Rows of a raw table from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW[table].names) for r in rows], RAW[table])


def test_ranking_of_a_country_with_many_artists(spark):
    ids = range(1, 301)
    artists = _rows(spark, "artists", *({"artist_id": i, "country": "Peru" if i != 300 else "PERU"} for i in ids))
    credits = _rows(spark, "artist_song", *({"artist_id": i, "song_id": i} for i in ids))
    plays = [i for i in ids for _ in range(3 if i in (50, 200) else 1)]
    log = _rows(spark, "dailysongs", *({"daily_song_id": k, "song_id": i} for k, i in enumerate(plays)))
    got = airplay.artist_airplay_ranking(log, credits, artists).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("PERU", 1, 50, 3), ("PERU", 2, 200, 3), ("PERU", 3, 1, 1)]


def test_views_show_rows_added_later(spark):
    here = scratch_path(spark, "views")
    for name in ("employees", "songs", "artist_song", "artists", "genre_song", "genres", "shows", "show_presenter", "presenters"):
        spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet").write.parquet(f"{here}/{name}.parquet")
    before = {r.view_name: r.row_count for r in jobs.register_report_views(spark, here).collect()}
    new = _rows(spark, "employees", {"employee_id": 10 ** 9, "first_name": "Ada", "monthly_salary": "99999999.00"})
    new.write.mode("append").parquet(f"{here}/employees.parquet")
    rows = spark.table("employees_ordered_by_salary").collect()
    assert len(rows) == before["employees_ordered_by_salary"] + 1
    assert (rows[0].employee_id, str(rows[0].monthly_salary)) == (10 ** 9, "99999999.00")

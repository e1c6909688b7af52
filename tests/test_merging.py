"""Merging repeated artists, on small rows and on whole tables."""

from __future__ import annotations

import pytest

from onair import jobs
from onair.plans.merging import merge_artists, merge_report
from onair.sources.schemas import RAW
from onair.sources.tables import read_raw
from tests.conftest import folder


def test_ids_and_names_chain(spark):
    artists = [(5, "Zoé", None, 0, 9), (3, "ZOE", None, 0, None), (3, "Marrow", None, 0, 5), (9, "marrow", None, 0, 77),
               (7, None, None, 0, None), (8, None, None, 0, 3), (6, "Zoe ", None, 0, None), (6, "Zoe ", None, 0, None)]
    credits = [(1, 5), (1, 3), (2, 9), (2, 9), (4, 7), (4, 99)]
    albums = [(1, "A", None, 9, None, 3), (2, "B", None, 3, None, 3), (3, "C", None, None, None, 3), (4, "D", None, 99, None, 3)]
    merged = merge_artists(spark.createDataFrame(artists, RAW["artists"]), spark.createDataFrame(credits, RAW["artist_song"]),
                           spark.createDataFrame(albums, RAW["albums"]))
    got = {r.artist_id: (r.merged_ids, r.songs, r.albums) for r in merge_report(merged).collect()}
    assert got == {3: (3, 2, 2), 6: (1, 0, 0), 7: (1, 1, 0), 8: (1, 0, 0)}
    assert sorted(map(tuple, merged.credits.collect())) == [(1, 3), (2, 3), (4, 7), (4, 99)]
    assert sorted((r.album_id, r.artist_id) for r in merged.albums.where("artist_id is not null").collect()) == [(1, 3), (2, 3), (4, 99)]
    assert sorted(map(tuple, merged.favourites.collect())) == [(3, 3), (3, 77), (8, 3)]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_every_id_belongs_to_one_artist(spark, where):
    rows = jobs.merge_duplicate_artists(spark, folder(where)).collect()
    ids = {r.artist_id for r in read_raw(spark, folder(where), "artists").select("artist_id").distinct().collect()}
    assert sum(r.merged_ids for r in rows) == len(ids)
    assert len({r.artist_id for r in rows}) == len(rows) and {r.artist_id for r in rows} <= ids

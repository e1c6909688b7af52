"""Misspelt names against a comparison of all pairs; influence against a direct solution."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest

from onair import jobs
from onair.operators.similarity import similar_texts
from onair.plans.artists import influence
from onair.sources.schemas import RAW
from onair.sources.tables import read_raw
from tests.conftest import folder


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def alike(names: list[str]) -> set[tuple]:
    names = sorted(set(names))
    pairs = ((a, b) for i, a in enumerate(names) for b in names[i + 1:] if abs(len(a) - len(b)) <= max(len(a), len(b)) // 5)
    return {(a, b, d) for a, b in pairs if (d := distance(a, b)) <= max(len(a), len(b)) // 5}


def test_all_similar_texts_are_found(spark):
    rng = np.random.default_rng(5)
    texts = {"", "A", "AB", "ABCDE", "BCDE", "ABCDEF", "😀BCDE", "😁BCDE"}
    for size in list(range(4, 32)) * 6:  # made-up words of two letters, with edits at random places
        word = list(rng.choice(list("AB"), size))
        texts.add("".join(word))
        for _ in range(size // 5):
            at = rng.integers(len(word))
            word[at:at + rng.integers(2)] = rng.choice(list("ABC"), rng.integers(2))
        texts.add("".join(word))
    found = similar_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == alike([t for t in texts if t])


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_misspelt_names_of_whole_tables(spark, where):
    first = {}
    for r in read_raw(spark, folder(where), "artists").where("artist_name is not null").collect():
        plain = "".join(c for c in unicodedata.normalize("NFD", r.artist_name.upper()) if unicodedata.category(c) != "Mn").strip(" ")
        first[plain] = min(first.get(plain, r.artist_id), r.artist_id)
    want = {(a, b, first[a], first[b], d) for a, b, d in alike([n for n in first if n])}
    assert set(map(tuple, jobs.misspelt_artist_names(spark, folder(where)).collect())) == want


def solved(rows) -> dict:
    """Influence by solving the linear equations, artists without favourites passing their weight to all."""
    ids = sorted({r.artist_id for r in rows})
    at = {a: i for i, a in enumerate(ids)}
    passes = np.zeros((len(ids), len(ids)))
    for r in rows:
        if r.favorit_artist in at and r.favorit_artist != r.artist_id:
            passes[at[r.favorit_artist], at[r.artist_id]] = 1
    admirers = passes.sum(axis=1)
    passes[:, passes.sum(axis=0) == 0] = 1
    passes /= passes.sum(axis=0)
    weight = np.linalg.solve(np.eye(len(ids)) - 0.85 * passes, np.full(len(ids), 0.15 / len(ids)))
    return {a: (admirers[i], weight[i]) for a, i in at.items()}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, where):
    want = solved(read_raw(spark, folder(where), "artists").collect())
    got = {r.artist_id: (r.admirers, r.influence) for r in jobs.artist_influence(spark, folder(where)).collect()}
    assert got.keys() == want.keys()
    for artist, (admirers, weight) in want.items():
        assert got[artist] == (admirers, pytest.approx(weight, rel=5e-4))


def test_influence_in_circles_and_without_artists(spark):
    rows = [(1, "A", None, 0, 2), (2, "B", None, 0, 1), (2, "B", None, 0, 3), (3, "C", None, 0, 3), (4, "D", None, 0, 99), (4, "D", None, 0, 99)]
    table = spark.createDataFrame(rows, RAW["artists"])
    got = {r.artist_id: (r.admirers, r.influence) for r in influence(table).collect()}
    assert got == {a: (n, pytest.approx(w, rel=5e-4)) for a, (n, w) in solved(table.collect()).items()}
    assert sum(w for _, w in got.values()) == pytest.approx(1)
    assert influence(table.limit(0)).collect() == []

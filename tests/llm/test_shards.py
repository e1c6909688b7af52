"""Shards of equal bytes on small made-up documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from onair.llm.shards import find_cuts, write_shards
from onair.session import scratch_path

SCHEMA = "doc_id long, text string, slot string, `to` string"


def _check(spark, rows, shards=8):
    table = spark.createDataFrame(rows, SCHEMA)
    found = write_shards(table, scratch_path(spark, "shards"), shards)
    assert found.columns == ["doc_id", "text", "to", "slot", "shard"]
    found, by = found.collect(), defaultdict(list)
    assert sorted(((r.doc_id, r.text, r.to) for r in found), key=repr) == sorted(((i, t, to) for i, t, _, to in rows), key=repr)
    for r in found:
        by[r.shard].append(r)
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return by, [sum(len((r.text or "").encode()) + 1 for r in by[s]) for s in range(shards)]


def test_shards_have_equal_bytes_and_keep_equal_texts_together(spark):
    draw = np.random.default_rng(1)
    rows = [(i, "ä" * int(draw.integers(0, 90)) + f"{i % 1500}" if i % 97 else None, "x", None) for i in range(3000)]
    by, sizes = _check(spark, rows)
    assert max(sizes) - min(sizes) < 0.03 * np.mean(sizes)
    homes = defaultdict(set)
    for shard, members in by.items():
        for r in members:
            homes[r.text].add(shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 1  # only the many empty texts may be cut


def test_copies_that_outweigh_a_shard_are_spread(spark):
    _, sizes = _check(spark, [(i, "one and the same text" if i % 3 else f"text {i}", None, "y") for i in range(4000)])
    assert max(sizes) - min(sizes) < 0.03 * np.mean(sizes)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(1, "a" * 100_000, None, None), (2, "b", None, None), (2, "b", None, None)]])
def test_odd_tables_keep_all_rows(spark, rows):
    _check(spark, rows, 3)


def test_cuts_count_exactly(spark):
    draw = np.random.default_rng(2)
    keys, sizes = draw.integers(-2**62, 2**62, 5000), draw.integers(1, 500, 5000)
    table = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, sizes)], "key long, size long")
    for i, (key, rows) in enumerate(find_cuts(table, 6, 0.01), 1):
        assert rows == (keys < key).sum()
        assert abs(sizes[keys < key].sum() - sizes.sum() * i / 6) <= max(0.01 * sizes.sum() / 6, 250)

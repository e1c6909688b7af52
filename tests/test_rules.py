"""Key rules on whole batches."""

from __future__ import annotations

from collections import Counter

from onair.operators.rules import rows_with_repeated_key


def test_repeated_keys_are_given_out_once_per_row_without_a_join(spark):
    keys = [1] * 2500 + [2] * 1000 + [3] * 1001 + [4, 5, 5, None, None]
    batch = spark.createDataFrame([(k,) for k in keys], "song_id bigint")
    there = spark.createDataFrame([(4,), (4,), (9,), (9,)], "song_id bigint")
    got = rows_with_repeated_key(batch, ["song_id"], there)
    assert "Join" not in got._jdf.queryExecution().toString()
    assert Counter(r.song_id for r in got.collect()) == {1: 2500, 2: 1000, 3: 1001, 4: 1, 5: 2}

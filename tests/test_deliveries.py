"""Merging play deliveries against a plain day-by-day merge of whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from onair.functions import read_play_time
from onair.plans.deliveries import OUTCOMES, current_plays, merge_deliveries
from onair.session import scratch_path
from onair.sources.store import Store
from onair.sources.tables import read_raw
from tests.conftest import folder


def merged_by_hand(rows, songs, shows):
    """The stored plays and the outcomes per delivery date, one row at a time."""
    days, plays, outcomes = defaultdict(list), {}, defaultdict(Counter)
    for r in rows:
        days[r.received_at.date()].append(r)

    def low(value):
        return value is not None, value

    for date in sorted(days):
        best = {}
        for r in days[date]:
            unread = (r.start_time is not None and r.start is None) or (r.end_time is not None and r.end is None)
            unknown = (r.song_id is not None and r.song_id not in songs) or (r.show_id is not None and r.show_id not in shows)
            if unread or unknown or (r.num_of_listeners is not None and r.num_of_listeners <= 0) or (r.start and r.end and r.start >= r.end):
                outcomes[date]["rejected"] += 1
                continue
            heard = r.num_of_listeners if r.num_of_listeners is not None else -1
            rank = (-r.received_at.timestamp(), -heard, low(r.song_id), low(r.show_id), low(r.start_time), low(r.end_time))
            if r.daily_song_id in best:
                outcomes[date]["superseded"] += 1
            if r.daily_song_id not in best or rank < best[r.daily_song_id][0]:
                best[r.daily_song_id] = rank, (r.song_id, r.show_id, r.num_of_listeners, r.start, r.end)
        for play, (_, figures) in best.items():
            outcomes[date]["inserted" if play not in plays else "unchanged" if plays[play] == figures else "updated"] += 1
            plays[play] = figures
    return plays, {d: tuple(c[o] for o in OUTCOMES) for d, c in outcomes.items()}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_deliveries_are_merged_in_order(spark, where):
    log, songs, shows = (read_raw(spark, folder(where), t) for t in ("dailysongs", "songs", "shows"))
    rows = log.withColumn("start", read_play_time("start_time")).withColumn("end", read_play_time("end_time")).where("received_at is not null").collect()
    plays, outcomes = merged_by_hand(rows, {r.song_id for r in songs.collect()}, {r.show_id for r in shows.collect()})

    store = Store(spark, scratch_path(spark, "deliveries"))
    report = merge_deliveries(store, log, songs, shows).collect()
    assert {r.delivery_date: tuple(r[o] for o in OUTCOMES) for r in report} == outcomes
    assert sum(r.delivered for r in report) == len(rows)

    def state():
        audit = sorted(map(tuple, store.read("dailysongs_audit").select("dailysongs_audit_id", "daily_song_id").collect()))
        return {r[0]: tuple(r[1:]) for r in current_plays(store).collect()}, audit, store.read("dailysongs_quarantine").count()

    first = state()
    assert first[0] == plays
    assert [a for a, _ in first[1]] == list(range(1, len(plays) + 1)) and {p for _, p in first[1]} == plays.keys()
    assert first[2] == sum(o[0] for o in outcomes.values())

    latest = max(outcomes)
    again = merge_deliveries(store, log.where(f"to_date(received_at) = '{latest}'"), songs, shows).collect()
    assert [tuple(r[o] for o in OUTCOMES) for r in again] == [outcomes[latest]]
    after = state()
    assert after[0] == first[0] and after[2] == first[2] and len(after[1]) == len(first[1])


def test_nothing_delivered(spark):
    log, songs, shows = (read_raw(spark, folder("odd"), t) for t in ("dailysongs", "songs", "shows"))
    assert merge_deliveries(Store(spark, scratch_path(spark, "deliveries")), log.limit(0), songs, shows).collect() == []

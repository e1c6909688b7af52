"""Proposed rosters: the rules hold, and no other proposal fills more slots."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from onair import jobs
from onair.sources.tables import read_raw
from tests.conftest import folder


def most_pairs(allowed: dict) -> int:
    """Size of the largest matching, improved by one path at a time."""
    partner = {}

    def placed(left, seen):
        for right in allowed[left] - seen:
            seen.add(right)
            if right not in partner or placed(partner[right], seen):
                partner[right] = left
                return True
        return False

    return sum(placed(left, set()) for left in list(allowed))


def seconds(text):
    parts = (text or "").split(":")
    if [len(p) for p in parts] != [2, 2, 2] or not all(p.isdigit() for p in parts):
        return None
    h, m, s = map(int, parts)
    return h * 3600 + m * 60 + s if h < 24 and m < 60 and s < 60 else None


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_roster_of_whole_tables(spark, where):
    shows, works, presenters, employees = (read_raw(spark, folder(where), t).collect() for t in ("shows", "show_presenter", "presenters", "employees"))
    hours = {r.show_id: (seconds(r.start_hour), seconds(r.end_hour)) for r in shows}
    hours = {s: h for s, h in hours.items() if None not in h and h[0] < h[1]}
    staffed = {(r.show_id, r.week_day) for r in works}
    staff = {r.presenter_id for r in presenters} & {r.employee_id for r in employees}
    team, busy = defaultdict(set), defaultdict(set)
    for r in works:
        if r.week_day in range(1, 8):
            team[r.show_id].add(r.presenter_id)
            if r.show_id in hours:
                busy[r.presenter_id, r.week_day].add(hours[r.show_id])
    allowed = {(s, d): {p for p in team[s] & staff if all(b <= hours[s][0] or a >= hours[s][1] for a, b in busy[p, d])}
               for s in hours for d in range(1, 8) if (s, d) not in staffed}

    got = jobs.proposed_roster(spark, folder(where)).collect()
    assert len(got) == len(allowed) and {(r.show_id, r.week_day) for r in got} == allowed.keys()
    filled = [r for r in got if r.presenter_id is not None]
    assert all(r.presenter_id in allowed[r.show_id, r.week_day] for r in filled)
    assert len({r.presenter_id for r in filled}) == len(filled) == most_pairs(allowed)

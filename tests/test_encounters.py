"""Weekly friend recommendations and what came of them, against a search of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators import encounters
from eventmarts.plans import geo

FIRST, LAST = dt.date(2024, 1, 8), dt.date(2024, 2, 5)
CENTRES = [(89.999, 0.0), (0.0, 179.9995), (55.75, 37.6)]


def _row(kind, ts, place=(None, None), **payload):
    return (kind, ts.date(), ts, *place, *[payload.get(n) for n in schemas.PAYLOAD_NAMES])


def _outcomes(spark, rows):
    events = spark.createDataFrame(rows, schemas.FLAT_EVENTS)
    unlabelled = events.withColumns({c: F.lit(None) for c in geo.LABELS})
    return geo.recommendation_outcomes(events, geo.located_messages(unlabelled, None, dt.date(2024, 3, 1)), FIRST, LAST)


def _km(p, q) -> float:
    (la1, lo1), (la2, lo2) = ([math.radians(v) for v in x] for x in (p, q))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _by_hand(posts, joins, letters):
    """The figures of each run, from a look at every pair on every run."""
    out, before = [], set()
    for week in range((LAST - FIRST).days // 7 + 1):
        run = FIRST + dt.timedelta(7 * week)
        at, groups, met, next_met = {}, {}, set(), set()
        for ts, _, user, place in sorted(posts):
            if ts.date() < run:
                at[user] = place
        for day, user, channel in joins:
            if day < run:
                groups.setdefault(user, set()).add(channel)
        for day, a, b in letters:
            if day < run:
                met.add(frozenset((a, b)))
            elif day < run + dt.timedelta(7):
                next_met.add(frozenset((a, b)))
        users = [u for u in at if u in groups]
        pairs = {frozenset((a, b)) for a in users for b in users if a < b and groups[a] & groups[b] and _km(at[a], at[b]) <= 1.0} - met
        out.append((run, len(pairs), len(pairs - before), len(pairs & next_met)))
        before |= pairs
    return out


@pytest.mark.parametrize("users_of_a_part", [12, encounters.USERS])
def test_outcomes_match_a_search_of_all_pairs(spark, monkeypatch, users_of_a_part):
    monkeypatch.setattr(encounters, "USERS", users_of_a_part)
    rng = random.Random(5)
    posts, joins, letters, rows = [], [], [], []
    for n in range(700):
        user = rng.randrange(90)
        lat, lon = CENTRES[user % 3] if rng.random() < 0.9 else rng.choice(CENTRES)
        place = (min(90.0, lat + rng.uniform(-0.008, 0.008)), (lon + rng.uniform(-0.008, 0.008) + 180) % 360 - 180)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(43 * 1440))
        to = rng.choice([None, user, (user + 3 * rng.randrange(1, 30)) % 90])
        posts.append((ts, n, user, place))
        rows.append(_row("message", ts, place, message_id=n, message_from=user, message_to=to))
        if to not in (None, user):
            letters.append((ts.date(), user, to))
    for _ in range(400):
        ts = dt.datetime(2023, 12, 20) + dt.timedelta(minutes=rng.randrange(50 * 1440))
        user, channel = rng.randrange(90), rng.choice([1, 1, 1, 2, 2, *range(3, 80)])
        joins.append((ts.date(), user, channel))
        rows.append(_row("subscription", ts, user=user, subscription_channel=channel))
    want = _by_hand(posts, joins, letters)
    assert sorted(map(tuple, _outcomes(spark, rows).collect())) == want
    assert all(sum(w[i] for w in want) > 5 for i in (1, 2, 3)) and want[-1][1] > want[-1][2]


def test_pairs_of_a_crowd_are_counted_where_they_are_found(spark):
    """600 subscribers of one channel in one place: 179,700 pairs on each of five runs, and none is shuffled."""
    ts = dt.datetime(2024, 1, 2)
    rows = [_row("message", ts, CENTRES[2], message_id=u, message_from=u) for u in range(600)]
    rows += [_row("subscription", ts, user=u, subscription_channel=1) for u in range(600)]
    found = _outcomes(spark, rows)
    assert "CoGroup" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r[1:] for r in sorted(map(tuple, found.collect()))] == [(179_700, 179_700, 0)] + [(179_700, 0, 0)] * 4

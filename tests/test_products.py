"""Best columns of sparse products, against sums made one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from example import message, subscription

from eventmarts import schemas
from eventmarts.operators import products
from eventmarts.plans import graph


@pytest.mark.parametrize("terms", [1, 50, products.TERMS])
@pytest.mark.parametrize("least_first", [True, False])
def test_top_products_are_the_best_sums(least_first, terms, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(products, "TERMS", terms)
    rng = random.Random(7)
    links = [(r, rng.randrange(12), rng.choice([1, 1, 2, -3])) for r in range(40) for _ in range(rng.choice([1, 2, 9]))]
    values = [(key, f"t{rng.randrange(900)}", rng.randrange(1, 4)) for key in range(10) for _ in range(30)]
    left = pa.table(dict(zip(("row", "key", "weight"), map(list, zip(*links)))))
    right = pa.table(dict(zip(("key", "col", "value"), map(list, zip(*values)))))
    got = {}
    for part in products._best_of_part(left, right, 3, least_first):
        for row, rank, col, total in zip(*(c.tolist() for c in part)):
            got[row, rank] = col, total
    sums: dict[int, Counter] = {}
    for row, key, weight in links:
        for other, col, value in values:
            if key == other:
                sums.setdefault(row, Counter())[col] += weight * value
    want = {}
    for row, cols in sums.items():
        best = sorted(((c, n) for c, n in cols.items() if n > 0), reverse=not least_first)
        best.sort(key=lambda x: -x[1])
        want |= {(row, rank): x for rank, x in enumerate(best[:3], 1)}
    assert got == want


def test_dates_do_not_mix_and_unknown_keys_add_nothing(spark):
    a, b = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    links = spark.createDataFrame([(a, 1, 10, 1), (a, 1, 11, 1), (b, 1, 10, 1), (b, 2, 99, 1)], "d date, row long, key long, weight int")
    values = spark.createDataFrame([(a, 10, "x", 1), (a, 11, "x", 4), (a, 11, "y", 5), (b, 10, "z", 2)], "d date, key long, col string, value int")
    got = products.top_products(links, values, 2, ["d"], parts=2).collect()
    assert sorted(map(tuple, got)) == [(a, 1, 1, "y", 5), (a, 1, 2, "x", 5), (b, 1, 1, "z", 2)]


def test_recommending_the_channels_of_a_hub_shuffles_no_row_per_user_and_channel(spark):
    """One user with 300 contacts and 300 channels: 90,000 sums, of which ten a contact are asked for."""
    rows = [message(3, i, 1, None, to=1 + i) for i in range(1, 301)] + [subscription(4, 1, c) for c in range(300)] + [subscription(4, 2, 0)]
    events = spark.createDataFrame(rows, schemas.FLAT_EVENTS)
    channels = spark.range(300).selectExpr("id channel_id", "id <> 5 is_public")
    found = graph.channel_recommendations(events, channels, dt.date(2024, 1, 25))
    assert "CoGroup" in found._jdf.queryExecution().optimizedPlan().toString()
    got: dict[int, list] = {}
    for r in sorted(found.collect()):
        got.setdefault(r.user_id, []).append((r.rank, r.channel_id, r.contacts_subscribed))
    assert set(got) == set(range(2, 302))
    assert [c for _, c, _ in got[2]] == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    assert got[3] == [(i, c, 1) for i, c in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 1)]

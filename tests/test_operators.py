"""Operators checked on small rows built here, against brute force where possible."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.geo import EARTH_RADIUS_KM, haversine_km, local_time, nearest_city
from eventmarts.operators.proximity import pairs_within
from eventmarts.operators.ranking import group_mode, rank_tags
from eventmarts.operators.visits import city_visits
from eventmarts.plans.graph import connected_components, pagerank
from eventmarts.sources.lake import scan_window


def test_rank_ties_go_to_greatest_binary(spark):
    df = spark.createDataFrame([(1, "t9", 2), (1, "t10", 2), (1, "a", 1), (1, "Z", 1)], "user_id long, tag string, count long")
    got = [r.tag for r in rank_tags(df, ["user_id"]).orderBy("rank").collect()]
    assert got == ["t9", "t10", "a", "Z"]


def test_group_mode_ties_nulls_and_all_null(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (2, None), (3, "x"), (3, "x"), (3, "y")], "k long, v string"
    )
    got = {r.k: r.v for r in group_mode(df, ["k"], ["v"]).collect()}
    assert got == {1: "b", 2: None, 3: "x"}


def test_window_rejects_depth_below_one(spark):
    df = spark.createDataFrame([], schemas.FLAT_EVENTS)
    with pytest.raises(ValueError):
        scan_window(df, "2022-05-31", 0)
    assert scan_window(df, "2022-05-31", 7).count() == 0


def _haversine(a, b, c, d):
    la1, lo1, la2, lo2 = map(math.radians, (a, b, c, d))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_city_ties_and_nulls(spark):
    cities = spark.createDataFrame(
        [(2, "B", 10.0, 10.0, "Europe/London"), (1, "A", 10.0, 10.0, None), (3, "C", -10.0, 179.9, "Asia/Tokyo")],
        "city_id long, city string, lat double, lon double, timezone string",
    )
    pts = spark.createDataFrame([(0, 10.1, 10.1), (1, None, 5.0), (2, -10.0, -179.95), (3, 5.0, None)], "id int, lat double, lon double")
    got = {r.id: (r.zone_id, r.city) for r in nearest_city(pts, cities).collect()}
    assert got == {0: (1, "A"), 1: (None, None), 2: (3, "C"), 3: (None, None)}


def test_nearest_city_matches_brute_force(spark):
    rnd = random.Random(7)
    cities = [(i, f"c{i}", rnd.uniform(-80, 80), rnd.uniform(-180, 180), None) for i in range(1, 60)]
    pts = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(400)]
    cdf = spark.createDataFrame(cities, "city_id long, city string, lat double, lon double, timezone string")
    got = {r.id: r.zone_id for r in nearest_city(spark.createDataFrame(pts, "id int, lat double, lon double"), cdf).collect()}
    for i, la, lo in pts:
        best = min(cities, key=lambda c: (_haversine(la, lo, c[2], c[3]), c[0]))
        assert got[i] == best[0]


def test_haversine_null_is_not_clamped(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d").alias("x")).first().x is None


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 15, 0, 0), "Australia/Sydney"), (dt.datetime(2022, 7, 15, 0, 0), "Australia/Sydney"), (dt.datetime(2022, 7, 15, 0, 0), None)],
        "ts timestamp_ntz, tz string",
    )
    got = [r.x for r in df.select(local_time("ts", "tz").alias("x")).collect()]
    assert got == [dt.datetime(2022, 1, 15, 11, 0), dt.datetime(2022, 7, 15, 10, 0), None]


def test_pairs_within_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    centres = [(89.999, 0.0), (-89.9995, 120.0), (0.0, 179.9995), (0.0, -179.9995), (45.0, 45.0), (12.0, -60.0)]
    uid = 0
    for la, lo in centres:
        for _ in range(25):
            pts.append((uid, la + rnd.uniform(-0.01, 0.01), ((lo + rnd.uniform(-0.01, 0.01) + 180) % 360) - 180))
            uid += 1
    pts = [(u, max(-90.0, min(90.0, la)), lo) for u, la, lo in pts]
    df = spark.createDataFrame(pts, "user_id long, lat double, lon double")
    got = {(r.left_id, r.right_id) for r in pairs_within(df, 1.0).collect()}
    want = set()
    for a in pts:
        for b in pts:
            if a[0] < b[0] and _haversine(a[1], a[2], b[1], b[2]) <= 1.0 - 1e-9:
                want.add((a[0], b[0]))
    borderline = {
        (a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and abs(_haversine(a[1], a[2], b[1], b[2]) - 1.0) <= 1e-9
    }
    assert want <= got <= want | borderline
    assert any(abs(pts[a][2] - pts[b][2]) > 300 for a, b in got)  # a pair across the antimeridian


def _brute_visits(rows):
    by_user = {}
    for u, ts, mid, date, zone in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_user.setdefault(u, []).append((ts, mid, date, zone))
    out = []
    for u, msgs in by_user.items():
        visits = []
        for ts, mid, date, zone in msgs:
            if not visits or visits[-1]["zone"] != zone:
                visits.append({"zone": zone, "first": ts, "last": ts, "fd": date, "ld": date})
            else:
                visits[-1]["last"], visits[-1]["ld"] = ts, date
        for i, v in enumerate(visits):
            end = (visits[i + 1]["fd"] - v["fd"]).days if i + 1 < len(visits) else (v["ld"] - v["fd"]).days + 1
            out.append((u, i + 1, v["zone"], v["first"], v["last"], end))
    return sorted(out)


def test_city_visits_match_a_per_user_scan(spark):
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2022, 3, 1)
    for u in range(1, 8):
        zone = rnd.randint(1, 4)
        t = base
        for i in range(rnd.randint(1, 120)):
            t += dt.timedelta(hours=rnd.choice([1, 3, 7, 20, 30, 60]))
            if rnd.random() < 0.15:
                zone = rnd.randint(1, 4)
            rows.append((u, t, u * 10_000 + i, t.date(), zone))
    # A user whose visit continues across many days, then returns to an old city.
    for i in range(40):
        t = base + dt.timedelta(days=i, hours=2)
        rows.append((99, t, 990_000 + i, t.date(), 1 if i < 30 or i >= 35 else 2))
    df = (
        spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, message_id long, date date, zone_id long")
        .withColumn("city", F.concat(F.lit("c"), F.col("zone_id").cast("string")))
        .withColumn("lat", F.col("zone_id").cast("double"))
        .withColumn("lon", F.lit(0.0))
    )
    # Every message delivered twice must count once.
    df = df.unionByName(df)
    got = sorted(
        (r.user_id, r.visit_no, r.zone_id, r.first_ts, r.last_ts, r.length_days)
        for r in city_visits(df).collect()
    )
    assert got == _brute_visits(rows)
    for unit in ("day", "week"):
        other = sorted(
            (r.user_id, r.visit_no, r.zone_id, r.first_ts, r.last_ts, r.length_days)
            for r in city_visits(df, bucket_unit=unit).collect()
        )
        assert other == got, unit


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(70)] + [(100, 101), (101, 102), (102, 100), (103, 103)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    want = {}
    for n in nodes:
        want[n] = min(m for m in nodes if find(m) == find(n))
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 2, 2), (4, 1, 1), (4, 4, 2), (5, 3, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r.node: r.rank for r in pagerank(df, tol=1e-13).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    for s in nodes:
        if s not in out:
            m[:, idx[s]] += 1.0 / n
    a = np.eye(n) - 0.85 * m
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    for node in nodes:
        assert got[node] == pytest.approx(want[idx[node]], rel=1e-9, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("heavy_degree", [2, 4, 1000])
def test_mutual_contacts_match_brute_force(spark, heavy_degree):
    from eventmarts.plans.graph import mutual_contacts

    rnd = random.Random(heavy_degree)
    edges = [(rnd.randint(1, 25), rnd.randint(1, 25)) for _ in range(120)]
    edges += [(100, n) for n in range(1, 20)] + [(101, n) for n in range(1, 20)] + [(102, n) for n in range(5, 25)]
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    nbrs = {}
    for a, b in und:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    want = set()
    for u in nbrs:
        for w in nbrs:
            if u < w and (u, w) not in und:
                n = len(nbrs[u] & nbrs[w])
                if n >= 3:
                    want.add((u, w, n))
    df = spark.createDataFrame(edges, "u long, v long")
    got = {tuple(r) for r in mutual_contacts(df, 3, heavy_degree).collect()}
    assert got == want


def test_rank_large_groups_matches_a_window(spark):
    from pyspark.sql import Window

    from eventmarts.operators.ranking import rank_large_groups

    rnd = random.Random(9)
    rows = [(1, f"t{i}", rnd.randint(1, 50)) for i in range(3000)]  # one heavy group
    rows += [(u, f"t{i}", rnd.randint(1, 5)) for u in range(2, 40) for i in range(rnd.randint(1, 20))]
    df = spark.createDataFrame(rows, "user_id long, tag string, count long")
    order = [F.col("count").desc(), F.col("tag").desc()]
    got = {(r.user_id, r.tag): r.rank for r in rank_large_groups(df, ["user_id"], order, partitions=16).collect()}
    want_df = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    want = {(r.user_id, r.tag): r.rank for r in want_df.collect()}
    assert got == want


def test_nearest_of_50_000_cities_matches_brute_force(spark):
    draw = np.random.default_rng(8)
    lat, lon = np.degrees(np.arcsin(draw.uniform(-1, 1, 50_000))), draw.uniform(-180, 180, 50_000)
    lat[:9_000], lon[:9_000] = 48 + draw.normal(0, 0.2, 9_000), 2 + draw.normal(0, 0.2, 9_000)  # a crowded region
    lat[9_000:9_500], lon[9_000:9_500] = lat[:500], lon[:500]  # shared centres
    lat[-4:], lon[-4:] = [90, -90, 0, 0], [0, 0, 180, 0]
    ids = draw.permutation(50_000)
    cities = spark.createDataFrame(pd.DataFrame({"city_id": ids, "city": ids.astype(str), "lat": lat, "lon": lon}))
    p_lat = np.concatenate((draw.uniform(-90, 90, 300), 48 + draw.normal(0, 0.3, 300), lat[:100], [90, -90, 0, 0, 0]))
    p_lon = np.concatenate((draw.uniform(-180, 180, 300), 2 + draw.normal(0, 0.3, 300), lon[:100], [77, 0, 180, -180, 0]))
    rows = [(i, float(a), float(b), 7) for i, (a, b) in enumerate(zip(p_lat, p_lon))] + [(-1, None, 1.0, 7), (-2, 1.0, None, 7)]
    found = nearest_city(spark.createDataFrame(rows, "id int, lat double, lon double, i int"), cities)
    assert found.columns == ["id", "lat", "lon", "i", "zone_id", "city", "timezone"]
    got = {r.id: (r.zone_id, r.city, r.i) for r in found.collect()}
    la, lo = np.radians(lat), np.radians(lon)
    for i, a, b, _ in rows[:-2]:
        h = np.sin((la - np.radians(a)) / 2) ** 2 + np.cos(la) * np.cos(np.radians(a)) * np.sin((lo - np.radians(b)) / 2) ** 2
        assert got[i][1:] == (str(got[i][0]), 7)
        place = np.flatnonzero(ids == got[i][0])[0]
        assert h[place] <= h.min() + 1e-15
        if h.min() < 1e-18:  # on a shared centre the least id counts
            assert got[i][0] == ids[h < 1e-18].min()
    assert got[-1] == got[-2] == (None, None, 7) and len(got) == len(rows)

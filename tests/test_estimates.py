"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import numpy as np
from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs
from eventmarts.plans import geo, graph, sketches, tags


def test_approx_tag_candidates_within_five_percent(spark):
    folder = data_dir("sf0.1")
    ev, ver = jobs.events(spark, folder), jobs.verified(spark, folder)
    threshold = 300
    exact = {r.tag: r.suggested_count for r in tags.tag_candidates(ev, ver, jobs.RUN_DATE, 84, 1).collect()}
    approx = {r.tag: r.suggested_count for r in sketches.approx_tag_candidates(ev, ver, jobs.RUN_DATE, 84, threshold).collect()}
    assert any(v >= threshold for v in exact.values())
    for tag, value in approx.items():
        assert abs(value - exact[tag]) <= 0.05 * exact[tag]
    for tag, value in exact.items():
        if value >= threshold * 1.05:
            assert tag in approx
        if value < threshold * 0.95:
            assert tag not in approx


def test_approx_city_daily_active_users_within_bounds(spark):
    folder = data_dir("sf0.01")
    located = geo.located_events(jobs.events(spark, folder), jobs.cities(spark, folder))
    exact = {(r.date, r.zone_id): r.active_users for r in geo.city_daily_active_users(located).collect()}
    approx = {(r.date, r.zone_id): r.active_users for r in jobs.approx_city_daily_active_users(spark, folder).collect()}
    assert set(approx) == set(exact)
    for key, value in approx.items():
        bound = 1 if exact[key] < 20 else 0.05 * exact[key]
        assert abs(value - exact[key]) <= bound


def test_approx_quantiles_positions(spark):
    folder = data_dir("sf0.01")
    ev = jobs.events(spark, folder)
    located = jobs._located_messages(spark, folder)
    now = geo.current_city(located).select("user_id", "zone_id")
    m = ev.where("event_type = 'message' AND message_from IS NOT NULL AND date <= DATE'2022-05-31'").groupBy(
        F.col("message_from").alias("user_id")
    ).count()
    per_city: dict[int, list[int]] = {}
    for r in now.join(m, "user_id").collect():
        per_city.setdefault(r.zone_id, []).append(r["count"])
    out = jobs.approx_messages_per_user_quantiles(spark, folder).collect()
    assert {r.zone_id for r in out} == set(per_city)
    for r in out:
        values = sorted(per_city[r.zone_id])
        assert r.users == len(values)
        slack = max(1, 0.01 * len(values))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - slack <= q * len(values) <= hi + slack


def test_trending_tags_are_the_exact_top_twenty(spark):
    folder = data_dir("sf0.01")
    usage = tags.daily_tag_usage(jobs.events(spark, folder))
    got = jobs.approx_trending_tags_daily(spark, folder).collect()
    exact = {(r.date, r.tag): r.uses for r in usage.collect()}
    for r in got:
        assert exact[(r.date, r.tag)] == r.uses
    per_day: dict = {}
    for (d, _), u in exact.items():
        per_day.setdefault(d, []).append(u)
    for r in got:
        ranked = sorted(per_day[r.date], reverse=True)
        assert r.uses >= ranked[min(19, len(ranked) - 1)]


def test_influence_rank_solves_the_pagerank_equation(spark):
    folder = data_dir("sf0.001")
    edges = graph.like_graph(jobs.events(spark, folder), jobs.RUN_DATE).collect()
    got = {r.user_id: r.rank for r in jobs.user_influence_rank(spark, folder).collect()}
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    mat = np.zeros((n, n))
    out: dict = {}
    for e in edges:
        out[e.src] = out.get(e.src, 0) + e.w
    for e in edges:
        mat[idx[e.dst], idx[e.src]] += e.w / out[e.src]
    for s in nodes:
        if s not in out:
            mat[:, idx[s]] += 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * mat, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node] - want[idx[node]]) <= 1e-9

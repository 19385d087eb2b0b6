"""Communities against a greedy search in plain Python, and churn risk against what then happened."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs
from eventmarts.plans import churn, communities
from eventmarts.plans.graph import connected_components


def modularity(edges, group):
    total = sum(w for *_, w in edges)
    ends = Counter()
    for a, b, w in edges:
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(w for a, b, w in edges if group[a] == group[b]) / total - sum((x / 2 / total) ** 2 for x in ends.values())


def greedy(edges):
    """Merge the two groups that gain most until nothing gains."""
    total, links, ends, group = sum(w for *_, w in edges), defaultdict(float), Counter(), {}
    for a, b, w in edges:
        group[a], group[b] = a, b
        links[min(a, b), max(a, b)] += w
        ends[a] += w
        ends[b] += w
    while links:
        (a, b), gain = max((((a, b), w / total - ends[a] * ends[b] / 2 / total**2) for (a, b), w in links.items()), key=lambda x: x[1])
        if gain <= 0:
            break
        group = {u: a if g == b else g for u, g in group.items()}
        ends[a] += ends.pop(b)
        merged = defaultdict(float)
        for (c, d), w in links.items():
            c, d = (a if x == b else x for x in (c, d))
            if c != d:
                merged[min(c, d), max(c, d)] += w
        links = merged
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_are_nearly_as_good_as_greedy_merging(spark, scale):
    log = jobs.events(spark, data_dir(scale))
    weights = communities.contact_weights(log, jobs.RUN_DATE)
    edges = [tuple(r) for r in weights.collect()]
    rows = jobs.contact_communities(spark, data_dir(scale)).collect()
    group = {r.user_id: r.community_id for r in rows}
    assert len(group) == len(rows) and set(group) == {u for a, b, _ in edges for u in (a, b)}
    sizes, least = Counter(group.values()), {}
    for user, name in group.items():
        least[name] = min(user, least.get(name, user))
    assert all(r.community_size == sizes[r.community_id] for r in rows) and all(k == v for k, v in least.items())
    assert modularity(edges, group) >= 0.9 * modularity(edges, greedy(edges))
    part = {r.node: r.component for r in connected_components(weights.select(F.col("a").alias("u"), F.col("b").alias("v"))).collect()}
    assert len({(name, part[user]) for user, name in group.items()}) == len(sizes)


def test_clear_groups_are_found_and_no_edges_give_no_rows(spark):
    # Three rings of friends, joined by single messages, and a pair apart from them.
    edges = [(10 * g + i, 10 * g + j, 5.0) for g in range(3) for i in range(6) for j in range(i + 1, 6)]
    edges += [(0, 10, 1.0), (10, 20, 1.0), (98, 99, 1.0)]
    frame = spark.createDataFrame(edges, "a long, b long, weight double")
    found = {r.node: r.community for r in communities.communities(frame).collect()}
    assert found == {**{10 * g + i: 10 * g for g in range(3) for i in range(6)}, 98: 98, 99: 98}
    assert communities.communities(frame.limit(0)).count() == 0


def test_risk_ranks_those_who_fell_silent_and_ignores_later_events(spark):
    log = jobs.flat(jobs.events(spark, data_dir("sf0.1")))
    risk = jobs.churn_risk_scores(spark, data_dir("sf0.1")).toPandas()
    later = log.where(F.col("date") > F.lit(jobs.CHURN_DATE)).select(churn.acting_user().alias("u")).distinct().toPandas().u
    silent = ~risk.user_id.isin(later).to_numpy()
    assert silent.sum() >= 100 and risk.user_id.is_unique and risk.risk.between(0, 1).all()
    rank = risk.risk.rank().to_numpy()
    area = (rank[silent].sum() - silent.sum() * (silent.sum() + 1) / 2) / (silent.sum() * (~silent).sum())
    assert area >= 0.75 and abs(risk.risk.mean() - silent.mean()) <= 0.05
    known = churn.churn_risk(log.where(F.col("date") <= F.lit(jobs.CHURN_DATE)), jobs.CHURN_DATE).toPandas()
    both = risk.merge(known, on="user_id")
    assert len(both) == len(risk) == len(known) and np.allclose(both.risk_x, both.risk_y, atol=1e-6)


def test_risk_without_a_past_is_still_a_probability(spark):
    log = jobs.flat(jobs.events(spark, data_dir("sf0.001")))
    start = churn.churn_risk(log, dt.date(2022, 3, 10)).toPandas()
    assert len(start) and (start.risk == 0.5).all()
    assert churn.churn_risk(log.limit(0), dt.date(2022, 5, 3)).count() == 0

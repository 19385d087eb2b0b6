"""Graph jobs over the contact and like graphs: communities and influence.

Both are iterative.  Each round is a few DataFrame joins and aggregates, and
its result is written to the shared checkpoint folder, which cuts the lineage
so that a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.events import channel_subscriptions, private_messages
from eventmarts.operators.products import top_products
from eventmarts.session import materialize
from eventmarts.sources.lake import scan_history


def channel_recommendations(events: DataFrame, channels: DataFrame, date: str | dt.date, k: int = 10) -> DataFrame:
    """``user_id, rank, channel_id, contacts_subscribed``: public channels that most of a user's contacts have and they lack.

    Contacts and subscriptions are sets, so a very active pair or a repeated
    subscription counts once.
    """
    sent = private_messages(scan_history(events, "message", date)).select(F.col("message_from").alias("u"), F.col("message_to").alias("v"))
    contacts = _both_ways(_undirected(sent)).select(F.col("u").alias("row"), F.col("v").alias("key"), F.lit(1).alias("weight"))
    public = channels.where("is_public").select("channel_id")
    has = channel_subscriptions(scan_history(events, "subscription", date)).join(public, "channel_id", "left_semi").distinct()
    # What a user has counts against it by more than all contacts can count for it.
    own = has.select(F.col("user_id").alias("row"), F.col("user_id").alias("key"), F.lit(-(1 << 40)).alias("weight")).distinct()
    values = has.select(F.col("user_id").alias("key"), F.col("channel_id").alias("col"), F.lit(1).alias("value"))
    best = top_products(contacts.unionByName(own), values, k, least_first=True)
    return best.select(F.col("row").alias("user_id"), "rank", F.col("col").alias("channel_id"), F.col("total").alias("contacts_subscribed"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as distinct ``(a, b)`` with ``a < b``; self loops dropped."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's least neighbour (or itself)."""
    sym = _both_ways(edges)
    least = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    sym = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = sym.groupBy("u").agg(F.min("v").alias("m"))
    spokes = sym.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select("u", F.col("m").alias("v"))
    return _undirected(spokes.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every component is a star around its least node."""
    hubs = edges.select(F.col("a").alias("n")).distinct()
    leaves = edges.select(F.col("b").alias("n"))
    multi = leaves.groupBy("n").count().where(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    return hubs.join(leaves.distinct(), "n").limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the least node.

    ``edges`` holds undirected ``(u, v)`` pairs.  Uses the alternating
    large-star / small-star rounds of Kiveris et al. (2014), which converge in
    a logarithmic number of rounds and never gather a node's neighbourhood into
    one group: every step is an aggregate or an equi-join.
    """
    current = materialize(_undirected(edges), "components")
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)), "components")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    hubs = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return hubs.unionByName(leaves)


def contact_components(events: DataFrame, date: str | dt.date) -> DataFrame:
    """Communities of the private-message graph up to ``date``: ``user_id, component_id, component_size``."""
    pm = scan_history(events, "message", date).where(
        F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
    )
    comps = connected_components(pm.select(F.col("message_from").alias("u"), F.col("message_to").alias("v")))
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def like_graph(events: DataFrame, date: str | dt.date) -> DataFrame:
    """``(src, dst, w)``: how many likes user ``src`` gave to messages authored by ``dst``.

    A message's author is the least author among its stored rows; likes on
    unknown messages are skipped.
    """
    msgs = scan_history(events, "message", date).where(
        F.col("message_id").isNotNull() & F.col("message_from").isNotNull()
    )
    authors = msgs.groupBy("message_id").agg(F.min("message_from").alias("dst"))
    likes = scan_history(events, "reaction", date).where(
        (F.col("reaction_type") == "like") & F.col("reaction_from").isNotNull() & F.col("message_id").isNotNull()
    )
    per_msg = likes.groupBy(F.col("reaction_from").alias("src"), "message_id").agg(F.count("*").alias("n"))
    return per_msg.join(authors, "message_id").groupBy("src", "dst").agg(F.sum("n").alias("w"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 300,
    check_every: int = 5,
    leap_every: int = 10,
) -> DataFrame:
    """``(node, rank)``: PageRank of a weighted directed graph, ranks summing to 1.

    Nodes without out-weight spread their rank evenly over all nodes.  Each
    round joins ranks with the normalized out-edges and sums the
    contributions per target; the dangling mass enters as a scalar subquery.
    Rounds stop when the total absolute change falls below
    ``tol``; the distance to the fixed point is then at most
    ``tol * damping / (1 - damping)`` in total.

    Users who like only themselves or each other keep their error longest: it
    shrinks by exactly ``damping`` a round.  Every ``leap_every`` rounds that part is
    taken off at once, which saves most rounds.  No join of a round broadcasts, so
    nothing but counts reaches the driver, and the edges are partitioned only once.
    """
    edges = materialize(edges, "pagerank-edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = edges.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    norm = shares.repartition(partitions, "src").persist()
    ends = edges.select(F.col("src").alias("node"), F.lit(False).alias("sink")).unionByName(edges.select(F.col("dst").alias("node"), F.lit(True).alias("sink")))
    nodes = materialize(ends.groupBy("node").agg(F.min("sink").alias("sink")), "pagerank-nodes")
    n = nodes.count()
    start = F.lit(1.0 / n if n else 0.0)
    ranks = nodes.select("node", "sink", start.alias("rank"), start.alias("last"), start.alias("older"))
    for i in range(1, max_rounds + 1):
        dangling = ranks.where("sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(norm.hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        rank = F.lit((1.0 - damping) / max(n, 1)) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / F.lit(n))
        new = ranks.join(contrib.hint("merge"), "node", "left").select("node", "sink", rank.alias("rank"), F.col("rank").alias("last"), F.col("last").alias("older"))
        ranks = materialize(new, "pagerank-ranks")
        if i % check_every == 0 and (ranks.agg(F.sum(F.abs(F.col("rank") - F.col("last")))).first()[0] or 0.0) < tol:
            break
        if i % leap_every == 0:
            leap = (F.col("rank") - F.lit(damping**2) * F.col("older")) / F.lit(1.0 - damping**2)
            ranks = ranks.withColumn("rank", leap)
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    norm.unpersist()
    return ranks.select("node", "rank")


def influence_rank(events: DataFrame, date: str | dt.date) -> DataFrame:
    """PageRank of users over who likes whose messages, up to ``date``: ``user_id, rank``."""
    ranks = pagerank(like_graph(events, date))
    return ranks.select(F.col("node").alias("user_id"), "rank")



def mutual_contacts(edges: DataFrame, min_common: int = 3, heavy_degree: int = 1000) -> DataFrame:
    """``(user_left, user_right, common_contacts)`` for non-adjacent pairs sharing at least ``min_common`` contacts.

    ``edges`` holds undirected ``(u, v)`` pairs.  Pairing the neighbours of
    every node would cost the square of the largest degree, so contacts are
    split by degree:

    * a light contact (degree up to ``heavy_degree``) pairs its neighbours,
      at most ``heavy_degree`` squared pairs each, summed per pair;
    * heavy contacts are few (at most ``2 |E| / heavy_degree``): each user's
      set of heavy contacts is one small array, and the heavy contacts two
      users share are the intersection of their arrays.

    Pairs with a light contact in common get their heavy share from that
    intersection.  Pairs sharing only heavy contacts share at least
    ``min_common`` of them, so they are found by grouping users on each
    ``min_common``-subset of their heavy contacts; every pair in such a group
    is a true result, so the work follows the size of the result.
    """
    und = _undirected(edges)
    adj = _both_ways(und).select(F.col("u").alias("x"), F.col("v").alias("c"))
    degree = adj.groupBy("c").agg(F.count("*").alias("deg"))
    tagged = adj.join(degree, "c")
    light = tagged.where(F.col("deg") <= heavy_degree).select("x", "c")
    heavy = tagged.where(F.col("deg") > heavy_degree).select("x", "c")

    a, b = light.alias("a"), light.alias("b")
    light_pairs = (
        a.join(b, (F.col("a.c") == F.col("b.c")) & (F.col("a.x") < F.col("b.x")))
        .groupBy(F.col("a.x").alias("user_left"), F.col("b.x").alias("user_right"))
        .agg(F.count("*").alias("light"))
    )
    hsets = heavy.groupBy("x").agg(F.array_sort(F.collect_set("c")).alias("h"))
    left_h = hsets.select(F.col("x").alias("user_left"), F.col("h").alias("hl"))
    right_h = hsets.select(F.col("x").alias("user_right"), F.col("h").alias("hr"))

    def shared(hl, hr):
        return F.coalesce(F.size(F.array_intersect(hl, hr)), F.lit(0))

    with_light = (
        light_pairs.join(left_h, "user_left", "left")
        .join(right_h, "user_right", "left")
        .select("user_left", "user_right", (F.col("light") + shared(F.col("hl"), F.col("hr"))).alias("common_contacts"))
    )

    k = min_common
    subsets = heavy.select("x", F.col("c").alias("c1"))
    for i in range(2, k + 1):
        nxt = heavy.select(F.col("x"), F.col("c").alias(f"c{i}"))
        subsets = subsets.join(nxt, "x").where(F.col(f"c{i}") > F.col(f"c{i - 1}"))
    keys = [f"c{i}" for i in range(1, k + 1)]
    s1 = subsets.select(F.col("x").alias("user_left"), *keys)
    s2 = subsets.select(F.col("x").alias("user_right"), *keys)
    heavy_only = (
        s1.join(s2, keys)
        .where(F.col("user_left") < F.col("user_right"))
        .select("user_left", "user_right")
        .distinct()
        .join(light_pairs.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")
        .join(left_h, "user_left")
        .join(right_h, "user_right")
        .select("user_left", "user_right", shared(F.col("hl"), F.col("hr")).alias("common_contacts"))
    )
    pairs = with_light.unionByName(heavy_only).where(F.col("common_contacts") >= min_common)
    linked = und.select(F.col("a").alias("user_left"), F.col("b").alias("user_right"))
    return pairs.join(linked, ["user_left", "user_right"], "left_anti")


def mutual_contact_suggestions(events: DataFrame, date: str | dt.date, depth: int, min_common: int = 3) -> DataFrame:
    """People-you-may-know over the private messages of the window ending on ``date``."""
    from eventmarts.sources.lake import in_window

    pm = events.where(
        (F.col("event_type") == "message")
        & in_window(date, depth)
        & F.col("message_from").isNotNull()
        & F.col("message_to").isNotNull()
    )
    return mutual_contacts(pm.select(F.col("message_from").alias("u"), F.col("message_to").alias("v")), min_common)

"""Communities of the contact graph: groups of users who write mostly among themselves.

Groups are found by modularity, the share of messages inside groups beyond what the
users' activity alone would give.  Users move to the neighbouring group that raises
it most; when few still move, each group becomes one node and the moves go on between
groups.  Every round is a join and some aggregates, stored in the checkpoint folder.  Its joins never
broadcast: over many rounds, even small tables would add up on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.events import private_messages
from eventmarts.session import materialize
from eventmarts.sources.lake import scan_history

ROUNDS, LEVELS = 12, 10
FEW = 0.01  # of the nodes


def contact_weights(events: DataFrame, date: str | dt.date) -> DataFrame:
    """``(a, b, weight)`` with a < b: private messages between two users up to ``date``, in both directions."""
    sent = private_messages(scan_history(events, "message", date)).where("message_from <> message_to")
    pair = [F.least("message_from", "message_to").alias("a"), F.greatest("message_from", "message_to").alias("b")]
    return sent.groupBy(*pair).agg(F.count("*").cast("double").alias("weight"))


def _moved(links: DataFrame, nodes: DataFrame, total: float, turn: int) -> DataFrame:
    """Each node with the group it is best in; half of the nodes may move, so that two don't just swap."""
    around = links.join(nodes.select(F.col("node").alias("to"), "group").hint("merge"), "to").select("node", "group", "weight")
    stay = nodes.select("node", "group", F.lit(0.0).alias("weight"))
    sizes = nodes.groupBy("group").agg(F.sum("degree").alias("size"))
    options = (
        around.unionByName(stay)
        .groupBy("node", "group")
        .agg(F.sum("weight").alias("weight"))
        .join(sizes.hint("merge"), "group")
        .join(nodes.select("node", F.col("group").alias("own"), "degree").hint("merge"), "node")
    )
    others = F.col("size") - F.when(F.col("group") == F.col("own"), F.col("degree")).otherwise(0.0)
    options = options.withColumn("gain", F.col("weight") - F.col("degree") * others / total)
    best = options.groupBy("node", "own", "degree").agg(
        F.max(F.struct("gain", (-F.col("group")).alias("minus"))).alias("best"),
        F.max(F.when(F.col("group") == F.col("own"), F.col("gain"))).alias("now"),
    )
    moves = (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0) & (F.col("best.gain") > F.col("now") + 1e-9)
    return best.select("node", F.when(moves, -F.col("best.minus")).otherwise(F.col("own")).alias("group"), "degree", moves.alias("moved"))


def communities(weights: DataFrame) -> DataFrame:
    """``(node, community)`` of every node of the undirected edges ``(a, b, weight)``; the least node names its community."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")), F.struct(F.col("b").alias("node"), F.col("a").alias("to"))))
    links = materialize(weights.select(ends.alias("e"), "weight").select("e.*", "weight"), "communities")
    nodes = materialize(links.groupBy("node").agg(F.sum("weight").alias("degree")), "communities")
    total = nodes.agg(F.sum("degree")).first()[0] or 1.0
    members = nodes.select("node", F.col("node").alias("group"))
    for level in range(LEVELS):
        placed, count = nodes.select("node", F.col("node").alias("group"), "degree"), nodes.count()
        moved = 0
        for turn in range(ROUNDS):
            placed = materialize(_moved(links, placed, total, level * ROUNDS + turn), "communities")
            now = placed.where("moved").count()
            moved += now
            if turn and now <= FEW * count:
                break
        if not moved:
            break
        groups = placed.select("node", F.col("group").alias("into"))
        members = materialize(members.join(groups.withColumnRenamed("node", "group").hint("merge"), "group").select("node", F.col("into").alias("group")), "communities")
        joined = links.join(groups.hint("merge"), "node").join(groups.select(F.col("node").alias("to"), F.col("into").alias("to_group")).hint("merge"), "to")
        links = materialize(
            joined.where("into <> to_group").groupBy(F.col("into").alias("node"), F.col("to_group").alias("to")).agg(F.sum("weight").alias("weight")), "communities"
        )
        nodes = materialize(placed.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree")), "communities")
    names = members.groupBy("group").agg(F.min("node").alias("community"))
    return members.join(names, "group").select("node", "community")


def contact_communities(events: DataFrame, date: str | dt.date) -> DataFrame:
    """``user_id, community_id, community_size`` for every user with a contact up to ``date``."""
    found = materialize(communities(contact_weights(events, date)), "communities")
    sizes = found.groupBy("community").agg(F.count("*").alias("community_size"))
    return found.join(sizes, "community").select(F.col("node").alias("user_id"), F.col("community").alias("community_id"), "community_size")

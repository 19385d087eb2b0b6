"""A Merkle tree over the rows of a data set, and each row's proof that it belongs to it.

Rows are leaves of one tree per group, in the order of a key; the roots of the
groups are the leaves of a last tree.  On every level ``fan_out`` consecutive nodes
become the digest of their digests, until one node is left.  A row's proof holds
the other nodes of its run on every level, so whoever has the root can check the
row without the rest of the data.

The place of a row, written in base ``fan_out``, tells the way to it.  Leaves are cut
into blocks by the leading digits, and within a block one digit after the other is
grouped away, each node keeping its children as nested structs.  The roots of the
blocks are the leaves of the next grade, so no group holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize

DIGITS = 8  # of a place that are grouped away within a block
STEP = "array<struct<before: array<string>, after: array<string>>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes so that none runs into the next; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, from 0 in the order of ``key`` and ``digest`` within a tree, and ``n``, the tree's leaves.

    The order is cut into ranges, so a tree of any size is numbered by many tasks.
    """
    order = ["tree", "key", "digest"]
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = leaves.repartitionByRange(partitions, *order).withColumn("range", F.spark_partition_id())
    cut = materialize(cut, "manifest-ranges")  # once: a second run could cut elsewhere
    tree = Window.partitionBy("tree")
    sizes = cut.groupBy("tree", "range").agg(F.count("*").alias("size"))
    sizes = sizes.select(
        "tree",
        "range",
        F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(tree.orderBy("range")) - F.col("size")).alias("before"),
    )
    local = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "digest")) - 1
    return (
        cut.withColumn("local", local)
        .join(sizes, ["tree", "range"])
        .select("tree", "n", (F.col("before") + F.col("local")).alias("place"), "digest", "below")
    )


def _roll_up(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Blocks of nodes: ``tree``, ``n``, ``block``, ``digest`` of the whole and ``below``, its nested children."""
    digits = [f"digit_{k}" for k in range(DIGITS)]
    rolled = nodes.select(
        "tree",
        "n",
        F.floor(F.col("place") / fan_out**DIGITS).alias("block"),
        *[(F.floor(F.col("place") / fan_out**k) % fan_out).alias(d) for k, d in enumerate(digits)],
        "digest",
        "below",
    ).repartition("tree", "block")
    for k, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        rolled = rolled.groupBy("tree", "n", "block", *digits[k + 1 :]).agg(children.alias("below"))
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        digest = F.when(F.col("n") > fan_out**k, joined).otherwise(F.col("below")[0]["digest"])
        rolled = rolled.select("tree", "n", "block", *digits[k + 1 :], digest.alias("digest"), "below")
    return rolled


def _proofs(below: Column, level: int, above: Column, fan_out: int) -> Column:
    """The leaves nested in ``below``, each with the steps from it up to the root."""

    def visit(child: Column, i: Column) -> Column:
        digests = below["digest"]
        step = F.struct(F.slice(digests, 1, i).alias("before"), F.slice(digests, i + 2, F.size(digests)).alias("after"))
        steps = F.when(F.col("n") > fan_out**level, F.concat(F.array(step), above)).otherwise(above)
        if level == 0:
            return F.array(F.struct(child["below"].alias("leaf"), steps.alias("proof")))
        return _proofs(child["below"], level - 1, steps, fan_out)

    return F.flatten(F.transform(below, visit))


def _grow(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and the blocks of each grade below them."""
    nodes, grades = leaves, []
    while (nodes.agg(F.max("n")).first()[0] or 0) > 1:
        grades.append(materialize(_roll_up(nodes, fan_out), "manifest-blocks"))
        size = fan_out**DIGITS
        nodes = grades[-1].select(
            "tree", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("place"), "digest", F.struct("block").alias("below")
        )
    return nodes, grades


def _hand_down(roots: DataFrame, grades: list[DataFrame], fan_out: int) -> DataFrame:
    """The leaves (``tree``, ``leaf``, ``proof``) from the roots' proofs (``tree``, ``below``, ``proof``)."""
    found = roots.select("tree", F.col("below").alias("leaf"), "proof")
    for blocks in reversed(grades):
        above = found.select("tree", F.col("leaf.block").alias("block"), F.col("proof").alias("above"))
        inside = _proofs(F.col("below"), DIGITS - 1, F.col("above"), fan_out)
        found = blocks.join(above, ["tree", "block"]).select("tree", F.inline(inside))
    return found


def with_proofs(rows: DataFrame, digest: str, key: str, group: str, keep: Sequence[str] = (), fan_out: int = 2) -> DataFrame:
    """``key``, ``digest`` and ``keep`` of every row, with ``subroot``, ``root`` and ``proof``.

    Each value of ``group`` has a tree of its own, its leaves ordered by ``key``; the
    trees' roots, ordered by group (NULL first, then by bytes), form the last tree.
    ``proof`` lists the levels from the row up: the digests ``before`` and ``after``
    its node in the run.  Rows with equal keys are ordered by digest, repeated rows
    are leaves of their own, a NULL key comes first, and an empty table gives none.
    """
    names = [key, digest, *keep]
    leaf = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(
        rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), leaf.alias("below")), "manifest-leaves"
    )
    subroots, grades = _grow(materialize(_numbered(leaves), "manifest-places"), fan_out)
    tops = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest", "below").alias("below")
    )
    roots, top_grades = _grow(materialize(_numbered(tops), "manifest-subroots"), fan_out)
    whole = roots.withColumn("proof", F.array().cast(STEP))
    under = _hand_down(whole, top_grades, fan_out).crossJoin(F.broadcast(roots.select(F.col("digest").alias("root"))))
    under = materialize(
        under.select(F.col("leaf.tree").alias("tree"), F.col("leaf.digest").alias("subroot"), "root", F.col("leaf.below").alias("below"), "proof"),
        "manifest-groups",
    )
    found = _hand_down(under, grades, fan_out).join(under.select("tree", "subroot", "root"), "tree")
    return found.select(*[F.col(f"leaf.c{i}").alias(c) for i, c in enumerate(names)], "subroot", "root", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; another than the data set's if the row was changed."""
    return F.aggregate(
        proof, digest, lambda at, step: F.sha2(F.concat(F.array_join(step["before"], ""), at, F.array_join(step["after"], "")), 256)
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), ""), 256)

"""Hard negatives for contrastive training: rows of other labels nearly as close to an anchor as its positives.

The vectors are searched with a geometric near-neighbour access tree.  A node has
several split points; each row belongs to the nearest of them, and the node stores
how near and how far the rows of every part are from every split point.  A query
looks for scores within a window, which is a ring around it: where the ring and a
stored range can't meet, the whole part is passed over.  What is left is compared
exactly, leaf by leaf.

The split points come from a sample of fixed size.  Every row is placed, the ranges
cover all rows, and a leaf of any size is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize

SLACK = 1e-6  # for the rounding of distances


@dataclass
class Node:
    """A split of the rows; ``children`` holds a node or the number of a leaf for each split point."""

    number: int
    points: np.ndarray
    children: list = field(default_factory=list)
    near: np.ndarray | None = None  # by split point and part
    far: np.ndarray | None = None
    short: np.ndarray | None = None  # squared lengths of the part's vectors
    long: np.ndarray | None = None


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _grow(sample: np.ndarray, fan_out: int, leaf_rows: int, nodes: list[Node], leaves: list[int]) -> Node | int:
    """A tree over the sample: split points far from each other, then the same within each part."""
    points = sample[:1]
    while leaf_rows < len(sample) and len(points) < fan_out:
        gap = _distances(sample, points).min(1)
        if gap.max() == 0:
            break
        points = np.vstack((points, sample[gap.argmax()]))
    if len(points) < 2:
        leaves.append(len(leaves))
        return leaves[-1]
    node = Node(len(nodes), points)
    nodes.append(node)
    nearest = _distances(sample, points).argmin(1)
    node.children = [_grow(sample[nearest == j], fan_out, leaf_rows, nodes, leaves) for j in range(len(points))]
    return node


def _place(tree: Node | int, rows: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The leaf of each row, and for each node the distances of its rows to the split points and their parts."""
    leaf, seen = np.zeros(len(rows), np.int32), {}

    def visit(node: Node | int, at: np.ndarray) -> None:
        if isinstance(node, int):
            leaf[at] = node
        elif len(at):
            distance = _distances(rows[at], node.points)
            part = distance.argmin(1)
            seen[node.number] = (distance, part, at)
            for j, child in enumerate(node.children):
                visit(child, at[part == j])

    visit(tree, np.arange(len(rows)))
    return leaf, seen


def _reached(tree: Node | int, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a leaf that may hold rows with a score from ``low`` to ``high``."""
    found, length = [], (queries**2).sum(1)

    def visit(node: Node | int, at: np.ndarray) -> None:
        if isinstance(node, int):
            found.append((at, np.full(len(at), node)))
            return
        distance = _distances(queries[at], node.points)
        for j, child in enumerate(node.children):
            inner = np.sqrt(np.maximum(length[at] + node.short[j] - 2 * high[at], 0))[:, None] - SLACK
            outer = np.sqrt(np.maximum(length[at] + node.long[j] - 2 * low[at], 0))[:, None] + SLACK
            meets = (distance - outer <= node.far[:, j]) & (distance + outer >= node.near[:, j])
            meets &= inner - distance <= node.far[:, j]
            visit(child, at[meets.all(1) & (node.long[j] >= 0)])

    visit(tree, np.flatnonzero(high >= low))
    return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One row per vector, filled up with zeros to ``size``."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    made = np.zeros((len(vectors), size))
    made[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return made


def _best(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest finite keys of every row."""
    k = min(k, keys.shape[1])
    top = np.argpartition(keys, keys.shape[1] - k, axis=1)[:, keys.shape[1] - k :] if k else np.zeros((len(keys), 0), int)
    row, place = np.nonzero(np.isfinite(np.take_along_axis(keys, top, 1)))
    return row, top[row, place]


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest score of every row; minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


@dataclass
class Index:
    """All usable rows in their leaves, the tree, and the sample that it was made from."""

    rows: DataFrame  # id, label, vector (whole numbers), leaf
    tree: Node | int
    size: int  # of a vector
    seed_ids: np.ndarray
    seed_labels: np.ndarray
    seeds: np.ndarray


def build_index(embeddings: DataFrame, scale: int = 256, sample_rows: int = 4096, fan_out: int = 16, leaf_rows: int = 32) -> Index:
    """Place the rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) in a tree.

    Components become whole numbers, ``floor(scale * x)``.  Rows with a NULL id,
    label or vector and those with a NULL or infinite component or one that is no
    number are left out; shorter vectors count as filled up with zeros.
    """
    wide = F.col("embedding").cast("array<double>")
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform(wide, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
    )
    rows = materialize(rows, "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    seeds = _matrix(sample.column("vector"), size)
    nodes: list[Node] = []
    tree = _grow(seeds, fan_out, leaf_rows, nodes, [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = _place(tree, _matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            length = (vectors**2).sum(1)
            for number, (distance, part, at) in _place(tree, vectors)[1].items():
                for j in np.unique(part):
                    inside = part == j
                    ends = [f(x[inside], axis=0) for x in (distance, length[at]) for f in (np.min, np.max)]
                    yield pa.RecordBatch.from_pylist(
                        [{"node": number, "part": int(j), "near": ends[0].tolist(), "far": ends[1].tolist(), "short": float(ends[2]), "long": float(ends[3])}]
                    )

    ranges = rows.mapInArrow(measure, "node long, part long, near array<double>, far array<double>, short double, long double")
    for node in nodes:
        m = len(node.points)
        node.near, node.far = np.full((m, m), np.inf), np.full((m, m), -np.inf)
        node.short, node.long = np.full(m, np.inf), np.full(m, -np.inf)
    ends = ranges.select("node", "part", "short", "long", F.posexplode(F.arrays_zip("near", "far")).alias("point", "r"))
    ends = ends.groupBy("node", "part", "point").agg(F.min("r.near"), F.max("r.far"), F.min("short"), F.max("long"))
    for number, part, point, near, far, short, long in ends.collect():  # at most a row per part and split point
        node = nodes[number]
        node.near[point, part], node.far[point, part] = near, far
        node.short[part], node.long[part] = short, long
    schema = "id long, label long, vector array<double>, leaf int"
    placed = materialize(rows.mapInArrow(place, schema), "placed-vectors")
    ids, labels = (sample.column(c).to_numpy() for c in ("id", "label"))
    return Index(placed, tree, size, ids, labels, seeds)


def _search(index: Index, queries: DataFrame, wanted: str, k: int, block_rows: int) -> DataFrame:
    """The ``k`` best rows of each window: ``anchor``, ``window``, ``id``, ``score``.

    ``queries`` has ``anchor``, ``label``, ``vector`` and lists ``low`` and ``high`` of
    score bounds.  ``wanted`` says which rows count: of the ``same`` label or of ``other`` ones.
    """
    tree, size, seeds, seed_ids, seed_labels = index.tree, index.size, index.seeds, index.seed_ids, index.seed_labels

    def allowed(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, own: np.ndarray) -> np.ndarray:
        return ((own[:, None] == labels) == (wanted == "same")) & (anchors[:, None] != ids)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                vectors = _matrix(batch.column("vector"), size)
                anchors, own = (batch.column(c).to_numpy() for c in ("anchor", "label"))
                low, high = (np.array(batch.column(c).to_pylist(), float).reshape(batch.num_rows, -1) for c in ("low", "high"))
                # What the sample offers already bounds each window from below.
                score = np.where(allowed(seed_ids, seed_labels, anchors, own), vectors @ seeds.T, -np.inf)
                for w in range(low.shape[1]):
                    fit = np.where((score >= low[:, w, None]) & (score <= high[:, w, None]), score, -np.inf)
                    low[:, w] = np.maximum(low[:, w], _kth(fit, k))
                empty = low > high
                least = np.where(empty, np.inf, low).min(1)
                most = np.where(empty, -np.inf, high).max(1)
                query, leaf = _reached(tree, vectors, least, most)
                taken = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaf.astype(np.int32))], [*taken.schema.names, "leaf"])

    fields = "anchor long, label long, vector array<double>, low array<double>, high array<double>"
    routed = materialize(queries.mapInArrow(route, f"{fields}, leaf int"), "routed-queries")
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    blocks = F.broadcast(blocks(index.rows, "row_blocks").join(blocks(routed, "query_blocks"), "leaf"))  # a row per leaf

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one of its own side's blocks, and there once for each block of the other side."""
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return df.join(blocks, "leaf").select(*df.columns, mine, every)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "descending")])
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        anchors, own = (queries.column(c).to_numpy() for c in ("anchor", "label"))
        low, high = (np.array(queries.column(c).to_pylist(), float).reshape(queries.num_rows, -1) for c in ("low", "high"))
        vectors, others, found = _matrix(queries.column("vector"), size), _matrix(rows.column("vector"), size), []
        for start in range(0, len(anchors), 256):
            s = slice(start, start + 256)
            score = np.where(allowed(ids, labels, anchors[s], own[s]), vectors[s] @ others.T, -np.inf)
            key = score * len(ids) + np.arange(len(ids))  # of equal scores, the smaller id is larger
            for w in range(low.shape[1]):
                fit = np.where((score >= low[s, w, None]) & (score <= high[s, w, None]), key, -np.inf)
                query, row = _best(fit, k)
                found.append((anchors[s][query], np.full(len(query), w), ids[row], score[query, row]))
        columns = [np.concatenate([f[c] for f in found] or [np.zeros(0)]) for c in range(4)]
        types = {"anchor": np.int64, "window": np.int32, "id": np.int64, "score": np.int64}
        return pa.table({name: pa.array(c.astype(t)) for (name, t), c in zip(types.items(), columns)})

    keys = ["leaf", "row_block", "query_block"]
    near = (
        dealt(routed, "anchor", "query_blocks", "row_blocks")
        .groupBy(*keys)
        .cogroup(dealt(index.rows, "id", "row_blocks", "query_blocks").groupBy(*keys))
        .applyInArrow(compare, "anchor long, window int, id long, score long")
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    index: Index, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, block_rows: int = 8192
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` tells from ``id`` which rows are anchors.  A score is the inner product
    of two rows' whole numbers; higher ones come first, then smaller ids.  An anchor's
    positives are the first rows of its label.  The negatives of a positive are the
    first rows of other labels that score at most as high as it and at least
    ``least_percent`` percent of that.  An anchor is never its own match; one without
    positives or negatives has no rows.  Ids should tell the rows apart: of rows that
    repeat an id each is a match of its own.  Sums are exact below 2**53.
    """
    chosen = index.rows.where(anchors).select(F.col("id").alias("anchor"), "label", "vector")
    window = chosen.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    found = materialize(_search(index, window, "same", positives, block_rows).drop("window"), "positives")
    high = F.array_sort(F.collect_list(F.struct("rank", F.col("score").cast("double").alias("score"), "id")))
    lists = found.groupBy("anchor").agg(high.alias("positives"))
    # Windows of an anchor with fewer positives are filled up with empty ones.
    pad = lambda values, empty: F.slice(F.concat(values, F.array_repeat(F.lit(empty), positives)), 1, positives)
    bounded = chosen.join(lists, "anchor").select(
        "anchor",
        "label",
        "vector",
        pad(F.transform("positives", lambda p: p["score"] * least_percent / 100 - SLACK), float("inf")).alias("low"),
        pad(F.transform("positives", lambda p: p["score"]), float("-inf")).alias("high"),
    )
    hard = _search(index, bounded, "other", negatives, block_rows)
    positive = found.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

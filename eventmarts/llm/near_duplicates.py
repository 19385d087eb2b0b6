"""Jaccard similarity join on word n-grams with a MinHash LSH forest.

Each document is a set of word n-grams with one MinHash signature per tree.  A
tree sorts the signatures as a prefix trie; the shared prefix that makes two
documents candidates is shortened until pairs at the threshold meet in some tree
with the target recall.  Candidates are verified on the n-grams themselves.

Documents with equal sets are one class from the start, and large trie nodes are
compared in blocks, so no task holds an unbounded group and no pairs are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.llm.text import Words, lists, mix, with_text_columns, word_arrays
from eventmarts.plans.graph import connected_components
from eventmarts.session import materialize

TREES, MAX_DEPTH = 16, 5
SEEDS = mix(np.arange(1, TREES * MAX_DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
# Signatures of pairs at the threshold agree on a binomial share of their places;
# this many standard deviations below it, a pair is not worth verifying.
SLACK = 5
# Slots of the filter in ``_mostly_in``, with 64 bits each.
SLOTS = 1 << 19


def prefix_depth(threshold: float, recall: float) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in some tree with the target recall."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(words: Words, n: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted 48-bit keys, and how many each text has.

    A text with fewer than ``n`` words has one n-gram of all its words.
    """
    key = words.key.copy()
    for j in range(1, n):
        same = words.row[j:] == words.row[:-j]
        key[:-j][same] += mix(words.key[j:][same] + np.uint64(j))
    count = np.bincount(words.row, minlength=rows)
    first = np.cumsum(count) - count
    place = np.arange(len(key)) - first[words.row]
    whole = (place <= count[words.row] - n) | (place == 0)
    packed = np.unique((words.row[whole].astype(np.uint64) << np.uint64(48)) | (mix(key[whole]) >> np.uint64(16)))
    return packed & np.uint64((1 << 48) - 1), np.bincount((packed >> np.uint64(48)).astype(np.int64), minlength=rows)


def _sketch(n: int, depth: int) -> Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]:
    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        rows = part.num_rows
        keys, count = shingles(word_arrays(part.column("text")), n, rows)
        filled = np.flatnonzero(count)
        starts = (np.cumsum(count) - count)[filled]
        least = np.zeros((rows, len(SEEDS)), np.uint32)
        sums = np.zeros((rows, 2), np.uint64)
        if len(filled):
            spread = mix(keys)
            for k, seed in enumerate(SEEDS):
                least[filled, k] = np.minimum.reduceat(spread * seed, starts) >> np.uint64(32)
            sums[filled, 0] = np.add.reduceat(spread, starts)
            sums[filled, 1] = np.add.reduceat(mix(spread), starts)
        nodes = np.zeros((rows, TREES), np.uint64)
        for j in range(depth):
            nodes = mix(nodes + least[:, j::MAX_DEPTH] + np.arange(TREES, dtype=np.uint64))
        return [
            pa.array(count),
            pa.array(sums[:, 0].view(np.int64)),
            pa.array(sums[:, 1].view(np.int64)),
            lists(nodes.view(np.int64).ravel(), np.full(rows, TREES)),
            pa.array([r.tobytes() for r in least], pa.binary()),
        ]

    return lambda: compute


SKETCH = [
    T.StructField("size", T.LongType()),
    T.StructField("set_a", T.LongType()),
    T.StructField("set_b", T.LongType()),
    T.StructField("nodes", T.ArrayType(T.LongType())),
    T.StructField("signature", T.BinaryType()),
]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from batches sorted by key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(v[a] for v in values)
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_batches(held)


def _likely(group: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Which pairs of a group are to be verified in it: alike by signature, and not met in an earlier tree."""
    n = group.num_rows
    sig = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(n, -1)
    nodes = group.column("nodes").flatten().to_numpy().reshape(n, -1)
    tree = int(np.argmax(np.all(nodes == group.column("node")[0].as_py(), axis=0)))
    agree, new = np.zeros((n, n), np.int32), np.ones((n, n), bool)
    for k in range(sig.shape[1]):
        agree += sig[:, k, None] == sig[None, :, k]
    for k in range(tree):
        new &= nodes[:, k, None] != nodes[None, :, k]
    least = threshold - SLACK * (threshold * (1 - threshold) / sig.shape[1]) ** 0.5
    block, i, j = (group.column(c).to_numpy() for c in ("block", "i", "j"))
    across = (block[:, None] != block[None, :]) | (i[0] == j[0])
    return (agree >= least * sig.shape[1]) & new & across & ~np.eye(n, dtype=bool)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares."""
    shared = np.zeros((len(sets), len(sets)))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [a, a + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - a] = 1
        shared += part @ part.T
    return shared


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each document the least id among those it is connected with."""
    linked = linked | np.eye(len(ids), dtype=bool)
    while True:
        least = np.where(linked, ids[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (least == ids).all():
            return ids
        ids = least


def _mostly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    A bit set of hashed ids, at most ``SLOTS`` rows, goes to every task, so most
    texts that nobody needs are not shuffled.  An exact join must follow.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS * 64))
    slot, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bits = ids.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    return (
        docs.withColumn("_slot", slot)
        .join(F.broadcast(bits), "_slot")
        .where(F.col("_bits").bitwiseAND(bit) != 0)
        .drop("_slot", "_bits")
    )


def similar_classes(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999, block_rows: int = 256
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document.

    ``n_links`` counts the other documents whose sets of word n-grams have a
    Jaccard similarity of at least ``threshold``; ``class_id`` is the least id
    among the documents connected by such links.  A document without words has
    no links and is a class of its own.  ``recall`` is the expected share of the
    pairs exactly at the threshold that are found; closer pairs are found more surely.
    """
    sketches = materialize(
        with_text_columns(docs.select("doc_id", "text"), _sketch(words, prefix_depth(threshold, recall)), SKETCH, keep_text=False),
        "sketches",
    )
    sets = materialize(
        sketches.where("size > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "size", "nodes", "signature")).alias("s"), F.count("*").alias("copies"))
        .select("set_a", "set_b", "s.*", "copies"),
        "distinct-sets",
    )
    members = sets.select("doc_id", F.explode("nodes").alias("node"))
    crowded = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    # A large node is split into blocks, and each pair of blocks is a group.
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    key = ["node", "i", "j"]
    placed = (
        members.join(crowded, "node")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .select("doc_id", "node", "block", other.alias("other"))
        .select("doc_id", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(sets.select("doc_id", "size", "copies", "nodes", "signature"), "doc_id")
    )

    def worth_verifying(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, key):
            keep = _likely(group, threshold).any(axis=1)
            if keep.any():
                yield group.filter(pa.array(keep))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, key):
            ids, size, copies = (group.column(c).to_numpy() for c in ("doc_id", "size", "copies"))
            likely = _likely(group, threshold)
            shared = _common([s.values.to_numpy() for s in group.column("grams")])
            linked = likely & (shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(_roots(linked, ids)), pa.array(linked @ copies)], ["doc_id", "root", "links"]
            )

    def grams(part: pa.RecordBatch) -> list[pa.Array]:
        keys, count = shingles(word_arrays(part.column("text")), words, part.num_rows)
        return [lists(keys.view(np.int64), count)]

    likely = materialize(
        placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(worth_verifying, placed.schema), "candidates"
    )
    wanted = likely.select("doc_id").distinct()
    # Spark would move a semi join below the filter, and shuffle all texts.
    texts = _mostly_in(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id")
    fields = [T.StructField("grams", T.ArrayType(T.LongType()))]
    full = likely.join(with_text_columns(texts, lambda: grams, fields, keep_text=False), "doc_id")
    verified = materialize(
        full.repartition(*key).sortWithinPartitions(*key).mapInArrow(verify, "doc_id long, root long, links long"),
        "verified-links",
    )
    classes = connected_components(verified.select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    by_set = (
        sets.select("set_a", "set_b", "doc_id", "copies")
        .join(links, "doc_id", "left")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "set_a",
            "set_b",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    empty = sketches.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return sketches.where("size > 0").join(by_set, ["set_a", "set_b"]).select("doc_id", "class_id", "n_links").unionByName(empty)

"""Removing passages that an earlier document already has, wherever they start.

Repeats are found as intervals of an enhanced suffix array: suffixes that begin alike
stand next to each other, and a scan with a stack turns the lengths of their common
beginnings into a tree of intervals.  An interval whose members follow different
bytes can't be extended to the left; it is a maximal repeat, with all its places.

One array over a whole corpus would not fit anywhere, so suffixes are dealt out by what
they begin with.  In every stretch of ``length`` bytes, the sequence of bytes with the
least hash is an anchor; equal stretches have equal anchors.  Documents are worked
on in chunks.  A chunk asks which of its anchors occur elsewhere, then sends the text
around those to the anchor's part, whose suffix array tells what earlier documents have.
A text that stands in a chunk many times is sent once, so a frequent passage is no hot key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.text import SLICE_BYTES, mix, raw_bytes, rolling_hashes


BLOCK = 1 << 14  # pieces of text that are copied at a time
SEGMENT = 1 << 17  # bytes that are hashed at a time
MOST = 60  # stretches of an anchor, a bit each


class Anchors(NamedTuple):
    """What consecutive stretches have as their least hash, and where the first and the last of them start."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    """The anchors of texts that lie one after another in ``data``; stretches never cross their borders.

    Each stretch belongs to one anchor, and each anchor has at most ``MOST`` stretches.
    """
    gram = max(1, 2 * length // 5)
    found = [(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))]
    for start in range(0, len(data) - length + 1, SEGMENT):
        least = _least(rolling_hashes(data[start : start + SEGMENT + length - 1], gram), length - gram + 1)
        whole = np.ones(len(least) + 2, bool)
        whole[[0, -1]] = False
        borders = offsets[slice(*np.searchsorted(offsets, (start + 1, start + len(least) + length - 1)))] - start
        across = (borders[:, None] - np.arange(length - 1)).ravel()
        whole[across[(across > 0) & (across <= len(least))]] = False
        change = np.concatenate(([True], least[1:] != least[:-1], [True]))
        first = np.flatnonzero(whole[1:-1] & (change[:-1] | ~whole[:-2]))
        last = np.flatnonzero(whole[1:-1] & (change[1:] | ~whole[2:]))
        cuts = (last - first) // MOST + 1  # more than one only where a text repeats itself at once
        begin = np.repeat(first, cuts) + MOST * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        found.append((mix(least[begin]), begin + start, np.minimum(begin + MOST - 1, np.repeat(last, cuts)) + start))
    return Anchors(*(np.concatenate([f[k] for f in found]) for k in range(3)))


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes from each start to each end."""
    size = end - start
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
    found = np.empty(offsets[-1], np.uint8)
    for a in range(0, len(size), BLOCK):
        b = min(a + BLOCK, len(size))
        found[offsets[a] : offsets[b]] = data[np.arange(offsets[a], offsets[b]) + np.repeat(start[a:b] - offsets[a:b], size[a:b])]
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(found)])


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Repeats of at least ``length`` bytes among the suffixes ``data[start:end]``.

    Returns the suffixes in sorted order and, for each repeat, its length and the first
    and last of its places in that order.  ``left`` has what stands before each suffix;
    a negative number is unlike any other.  Every suffix has ``length`` bytes or more.
    """
    none = np.zeros(0, int)
    if len(starts) < 2:
        return np.arange(len(starts)), none, none, none
    width = -(-int((ends - starts).max()) // 8) * 8
    rows = np.zeros((len(starts), width), np.uint8)
    for a in range(0, len(starts), BLOCK):
        at = starts[a : a + BLOCK, None] + np.arange(width)
        inside = at < ends[a : a + BLOCK, None]
        rows[a : a + BLOCK][inside] = data[at[inside]]
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, size = rows[order], (ends - starts)[order]
    unlike = rows[1:] != rows[:-1]
    common = np.where(unlike.any(1), unlike.argmax(1), width)
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    found, stack = [], []
    for i, shared in enumerate([*common.tolist(), 0], 1):
        begin = i - 1
        while stack and stack[-1][0] > shared:
            depth, begin = stack.pop()
            found.append((depth, begin, i - 1))
        if shared >= length and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))
    depth, begin, end = np.array(found, int).reshape(-1, 3).T
    before = left[order]
    changes = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))))
    diverse = changes[end] > changes[begin]
    return order, depth[diverse], begin[diverse], end[diverse]


def _repeated(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Where stretches start that probably occur more than once; all that do are among them."""
    hashes = np.zeros(max(0, len(data) - length + 1), np.uint32)
    for a in range(0, len(hashes), SLICE_BYTES):
        hashes[a : a + SLICE_BYTES] = rolling_hashes(data[a : a + SLICE_BYTES + length - 1], length) >> np.uint64(32)
    whole = np.ones(len(hashes), bool)
    for k in range(1, length):
        whole[offsets[1:-1] - k] = False
    found = [np.zeros(0, int)]
    for top in range(16):  # equal hashes meet in one of 16 rounds
        at = np.flatnonzero(whole & (hashes >> 28 == top))
        at = at[np.argsort(hashes[at])]
        same = hashes[at[1:]] == hashes[at[:-1]]
        found.append(at[np.append(same, False) | np.append(False, same)] if len(at) else at)
    return np.sort(np.concatenate(found))


def _covered(pieces: pa.Array, docs: np.ndarray, length: int) -> np.ndarray:
    """For each piece of text, a bit for each of its stretches that a document before its own has."""
    coded = pieces.dictionary_encode()
    kind, texts = coded.indices.to_numpy(), coded.dictionary
    earliest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, docs)
    data, offsets = np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    size = np.diff(offsets) - length + 1
    starts = _repeated(data, offsets, length)
    text = np.searchsorted(offsets, starts, "right") - 1
    left = np.where(starts > offsets[text], data[starts - 1].astype(int), -1)
    order, depth, begin, end = maximal_repeats(data, starts, offsets[text + 1], left, length)
    owner = earliest[text[order]]
    known = np.zeros(len(data) + 1, np.int16)  # less than MOST**2 overlap
    if len(depth):
        bounds = np.stack((begin, end + 1), 1).ravel()
        first = np.minimum.reduceat(np.append(owner, np.iinfo(np.int64).max), bounds)[::2]
        count = end - begin + 1
        member = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        later = np.repeat(first, count) < owner[member]
        at = starts[order[member[later]]]
        np.add.at(known, at, 1)
        np.add.at(known, at + np.repeat(depth, count)[later] - length + 1, -1)
    known = np.cumsum(known, dtype=np.int16)[:-1] > 0
    bits = np.zeros(len(texts), np.int64)
    for k in range(int(size.max(initial=0))):
        inside = k < size
        bits[inside] |= known[offsets[:-1][inside] + k].astype(np.int64) << k
    return np.where(docs > earliest[kind], (1 << size[kind]) - 1, bits[kind])


def _per_part(part: np.ndarray, parts: int) -> list[slice]:
    """Where each part lies in a sorted list of part numbers."""
    cut = np.searchsorted(part, np.arange(parts + 1))
    return [slice(a, b) for a, b in zip(cut, cut[1:])]


def drop_repeated_passages(docs: DataFrame, length: int = 50, chunk_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed``, the cut spans as first byte and byte after the last.

    Texts are UTF-8 bytes; a NULL text is empty.  Each byte goes that is part of a
    string of ``length`` bytes which also starts in a document with a smaller ``doc_id``,
    in the texts as given.  Documents with equal ids don't count as earlier than each
    other, and each has its row.  A cut may fall within a character.

    A chunk has about ``chunk_bytes`` of text, and there are as many parts as chunks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1)
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def opened(table: pa.Table) -> tuple:
        """The texts in a fixed order, their anchors, and the anchors' distinct codes (part, then 32 bits)."""
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        data, offsets = raw_bytes(pa.concat_arrays(table.column("text").chunks) if table.num_rows else pa.array([], pa.string()))
        anchors = find_anchors(data, offsets, length)
        part = ((anchors.key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        codes, place = np.unique((part << np.uint64(32)) | (anchors.key & np.uint64(0xFFFFFFFF)), return_inverse=True)
        ids = table.column("doc_id").to_numpy()
        return table, ids, data, offsets, anchors, codes, place, _per_part(codes >> np.uint64(32), parts)

    def around(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, anchors: Anchors, codes: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple:
        """The distinct texts around shared anchors with their first document and part, and which one each anchor has."""
        chosen = np.flatnonzero(shared[place])
        first, last = anchors.first[chosen], anchors.last[chosen]
        coded = _pieces(data, first, last + length).dictionary_encode()
        kind = coded.indices.to_numpy()
        earliest = np.unique(kind, return_index=True)[1]
        doc = ids[np.searchsorted(offsets, first, "right") - 1]
        part = (codes[place[chosen[earliest]]] >> np.uint64(32)).astype(int)
        order = np.argsort(part, kind="stable")
        rank = np.argsort(order)
        return first, last, doc, doc[earliest[order]], coded.dictionary.take(pa.array(order)), part[order], rank[kind]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        *_, codes, _, spans = opened(table)
        keys = [codes[s].astype(np.uint32).tobytes() for s in spans]
        return pa.table({"chunk": pa.array([key[0].as_py()] * parts, pa.int32()), "part": pa.array(range(parts), pa.int32()), "keys": pa.array(keys, pa.binary())})

    def tell_shared(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]
        _, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum([len(k) for k in keys])[:-1])
        return table.select(["chunk", "part"]).append_column("shared", pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()))

    def send(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, ids, data, offsets, anchors, codes, place, spans = opened(texts)
        doc = ids[np.searchsorted(offsets, anchors.first, "right") - 1]
        low, high = np.full(len(codes), np.iinfo(np.int64).max), np.full(len(codes), np.iinfo(np.int64).min)
        np.minimum.at(low, place, doc)
        np.maximum.at(high, place, doc)
        shared = _unpacked(answers, spans) | (low < high)
        _, _, _, docs, pieces, part, _ = around(ids, data, offsets, anchors, codes, place, shared)
        sent = _per_part(part, parts)
        rows = {
            "chunk": pa.array([key[0].as_py()] * parts, pa.int32()),
            "part": pa.array(range(parts), pa.int32()),
            "shared": pa.array([np.packbits(shared[s]).tobytes() for s in spans], pa.binary()),
            "docs": pa.array([docs[s] for s in sent], pa.list_(pa.int64())),
            "pieces": pa.array([pieces[s.start : s.stop].cast(pa.binary()).to_pylist() for s in sent], pa.list_(pa.binary())),
        }
        return pa.table(rows)

    def tell_covered(table: pa.Table) -> pa.Table:
        docs, pieces = (table.column(c).combine_chunks() for c in ("docs", "pieces"))
        docs, pieces = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (docs, pieces))
        bits = _covered(pieces.flatten().cast(pa.large_binary()), docs.flatten().to_numpy(), length)
        ends = np.cumsum(docs.value_lengths().to_numpy())
        found = [b.tobytes() for b in np.split(bits, ends[:-1])]
        return table.select(["chunk", "part", "shared"]).append_column("covered", pa.array(found, pa.binary()))

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, ids, data, offsets, anchors, codes, place, spans = opened(texts)
        first, last, doc, docs, _, _, kind = around(ids, data, offsets, anchors, codes, place, _unpacked(answers, spans))
        bits = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(b, np.int64) for b in answers.sort_by("part").column("covered").to_pylist())])
        known = np.zeros(len(data), bool)
        for k in range(int((last - first).max(initial=-1)) + 1):
            hit = (first + k <= last) & ((doc > docs[kind]) | (bits[kind] >> k & 1 == 1))
            known[first[hit] + k] = True
        start = np.flatnonzero(known)
        depth = np.zeros(len(data) + 1, np.int16)
        depth[start] += 1
        depth[start + length] -= 1
        gone = np.cumsum(depth, dtype=np.int16)[:-1] > 0
        border = offsets[(offsets > 0) & (offsets < len(data))]
        begins = np.flatnonzero(gone & np.append(True, ~gone)[:-1])
        begins = np.union1d(begins, border[gone[border]])
        ends = np.flatnonzero(gone & np.append(~gone, True)[1:]) + 1
        ends = np.union1d(ends, border[gone[border - 1]])
        row = np.searchsorted(offsets, begins, "right") - 1
        pairs = pa.StructArray.from_arrays([pa.array(begins - offsets[row]), pa.array(ends - offsets[row])], ["start", "end"])
        left = offsets - np.concatenate(([0], np.cumsum(np.bincount(row, ends - begins, len(ids)))))
        kept = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
        n = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(ids)))))
        return pa.table(
            {
                "doc_id": pa.array(ids),
                "n_bytes": pa.array(np.diff(offsets)),
                "kept": kept.cast(pa.binary()),
                "removed": pa.ListArray.from_arrays(pa.array(n.astype(np.int32)), pairs),
            }
        )

    by_chunk = dealt.groupBy("chunk")
    shared = by_chunk.applyInArrow(ask, "chunk int, part int, keys binary").groupBy("part").applyInArrow(tell_shared, "chunk int, part int, shared binary")
    sent = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send, "chunk int, part int, shared binary, docs array<long>, pieces array<binary>")
    covered = sent.groupBy("part").applyInArrow(tell_covered, "chunk int, part int, shared binary, covered binary")
    return by_chunk.cogroup(covered.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )


def _unpacked(answers: pa.Table, spans: list[slice]) -> np.ndarray:
    """Which of a chunk's codes are shared, from the answers of all parts."""
    bits = answers.sort_by("part").column("shared").to_pylist()
    return np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=s.stop - s.start) for b, s in zip(bits, spans)]).astype(bool)

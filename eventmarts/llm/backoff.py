"""Scoring documents with a word n-gram model that the same corpus provides.

Documents are dealt into chunks.  A chunk asks for each of its distinct n-grams
once, so a frequent n-gram is no hot key.  The requests are dealt by the n-gram's
hash: each part of the count table adds them up and answers every chunk, where
the answers are joined to the n-grams' places and summed per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.text import mix, slices, word_arrays


def _ngrams(table: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The text of each word, and hashed n-grams by order.

    Entry ``n`` has for each word the n-gram that ends there, or 0 where the text
    has fewer words before it; all words share the n-gram of order 0.
    """
    rows, keys, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            words = word_arrays(part.column("text"))
            rows.append(words.row + at)
            keys.append(words.key)
            at += part.num_rows
    row, key = np.concatenate(rows), np.concatenate(keys)
    count = np.bincount(row, minlength=table.num_rows)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    grams = [np.full(len(key), 1 << 16, np.uint64)]
    for n in range(1, order + 1):
        gram = grams[-1].copy()
        gram[1:] = grams[-1][:-1]
        gram = mix(gram * np.uint64(2 * n + 1) + key) | np.uint64(1 << 16) if n > 1 else key | np.uint64(1 << 16)
        gram[place < n - 1] = 0
        grams.append(gram)
    return row, grams, count


def _distinct(grams: list[np.ndarray], **more: bool) -> tuple:
    """Sorted 48-bit keys of all n-grams of a chunk."""
    return np.unique(np.concatenate(grams) >> np.uint64(16), **more)


def _pack(sorted_keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, of 4 bytes each if they are small enough."""
    step = np.diff(sorted_keys, prepend=np.uint64(0))
    first = step[:1].tobytes()
    return first + (step[1:].astype(np.uint32) if step[1:].max(initial=0) < 1 << 32 else step[1:]).tobytes()


def _unpack(packed: bytes, n: int) -> np.ndarray:
    step = np.frombuffer(packed, np.uint32 if len(packed) == 8 + 4 * (n - 1) else np.uint64, offset=8)
    return np.cumsum(np.concatenate((np.frombuffer(packed, np.uint64, 1), step.astype(np.uint64))))


def _planes(counts: np.ndarray) -> bytes:
    """Counts with their low bytes first, then the next bytes, as many as the largest needs; byte 0 tells how many."""
    size = max(1, (int(counts.max(initial=0)).bit_length() + 7) // 8)
    return bytes([size]) + counts.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    size = packed[0]
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(size, -1)
    counts = np.zeros((planes.shape[1], 4 if size <= 4 else 8), np.uint8)
    counts[:, :size] = planes.T
    return counts.view(np.uint32 if size <= 4 else np.uint64).ravel()


def _answer(table: pa.Table) -> pa.Table:
    """The totals over all chunks of the n-grams that each chunk asks for in one part of the count table."""
    sizes = table.column("n").to_pylist()
    keys = np.concatenate([_unpack(k, n) for k, n in zip(table.column("keys").to_pylist(), sizes)])
    counts = np.concatenate([_from_planes(c) for c in table.column("counts").to_pylist()])
    _, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts)[place]
    ends = np.cumsum(sizes)
    found = [_planes(total[a:b]) for a, b in zip([0, *ends], ends)]
    return table.select(["chunk", "part"]).append_column("totals", pa.array(found, pa.binary()))


def backoff_scores(
    docs: DataFrame, order: int = 3, least_count: int = 2, discount: float = 0.4, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` of every document.

    ``log_score`` sums, over the words, the logarithm of the stupid-backoff score:
    the share that the longest n-gram ending at the word, of up to ``order`` words
    and seen ``least_count`` times or more in all documents, has in the count of
    its beginning, times ``discount`` for each word of context given up.  Single
    words count however rare.  A text without words has score 0 and no mean.

    A chunk has about ``chunk_bytes`` of text, and a part of the count table as
    many n-grams as a chunk.
    """
    docs = docs.select("doc_id", "text")
    chunks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1)
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    edges = np.array([(b << 48) // chunks for b in range(chunks + 1)], np.uint64)

    def request(key: tuple, table: pa.Table) -> pa.Table:
        _, grams, _ = _ngrams(table, order)
        keys, counts = _distinct(grams, return_counts=True)
        cut = np.searchsorted(keys, edges)
        parts = np.flatnonzero(np.diff(cut))
        spans = [slice(cut[p], cut[p + 1]) for p in parts]
        return pa.table(
            {
                "chunk": pa.array(np.full(len(parts), key[0].as_py(), np.int32)),
                "part": pa.array(parts.astype(np.int32)),
                "n": pa.array(np.diff(cut)[parts].astype(np.int32)),
                "keys": pa.array([_pack(keys[s]) for s in spans], pa.binary()),
                "counts": pa.array([_planes(counts[s]) for s in spans], pa.binary()),
            }
        )

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row, grams, count = _ngrams(texts, order)
        _, place = _distinct(grams, return_inverse=True)
        answers = answers.sort_by("part")
        total = np.concatenate([np.zeros(0), *map(_from_planes, answers.column("totals").to_pylist())])
        seen = [total[p] for p in place.reshape(order + 1, -1)] if len(row) else [np.zeros(0)] * (order + 1)
        log = np.full(len(row), np.nan)
        given_up = np.zeros(len(row))
        for n in range(order, 0, -1):
            there = grams[n] != 0
            before = seen[0] if n == 1 else np.concatenate((np.ones(1), seen[n - 1][:-1]))[: len(row)]
            use = np.isnan(log) & there & ((seen[n] >= least_count) | (n == 1))
            log[use] = np.log(seen[n][use] / before[use]) + given_up[use] * np.log(discount)
            given_up += there
        sums = np.bincount(row, log, texts.num_rows).astype(float)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_words": pa.array(count.astype(np.int64)),
                "log_score": pa.array(sums),
                "mean_log_score": pa.array(sums / np.maximum(count, 1), mask=count == 0),
            }
        )

    requests = dealt.groupBy("chunk").applyInArrow(request, "chunk int, part int, n int, keys binary, counts binary")
    answers = requests.groupBy("part").applyInArrow(_answer, "chunk int, part int, totals binary")
    return (
        dealt.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log_score double")
    )

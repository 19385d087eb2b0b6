"""Text columns in Arrow batches: cutting them into words and adding columns made from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text is worked on in slices of about this many bytes, so memory does not
# depend on the size of a batch; a longer text is a slice of its own.  Arrays
# made from a slice take up to a hundred times its size.
SLICE_BYTES = 1 << 18

# What each byte of UTF-8 text is within a word: itself, a small letter for
# A-Z, or 0 between words.
FOLD = np.zeros(256, np.uint8)
FOLD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
FOLD[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = [*b"abcdefghijklmnopqrstuvwxyz"]
_SPACED = bytes(int(b) or 32 for b in FOLD)

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def split_words(text: str | None) -> list[bytes]:
    """The words of one text, as lower-cased UTF-8."""
    return (text or "").encode().translate(_SPACED).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        if size > 2 * SLICE_BYTES:
            return made[0], made[1]
        _powers[:] = made
    return _powers[0], _powers[1]


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return (total[size:] - total[:-size]) * down[: len(data) - size + 1]


class Words(NamedTuple):
    """The words of several texts, in order."""

    row: np.ndarray  # which text
    start: np.ndarray  # first byte, counted over all the texts
    end: np.ndarray  # byte after the last
    key: np.ndarray  # 64-bit hash of the lower-cased word
    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts, and the end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; NULL is empty."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_arrays(texts: pa.Array) -> Words:
    """Cut a string column into hashed words without a loop over rows."""
    data, offsets = raw_bytes(texts)
    folded = FOLD[data]
    inside = folded != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edge] = inside[edge]
    last[edge[1:] - 1] = inside[edge[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * up[: len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, key, data, offsets)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each."""
    _, offsets = raw_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def with_text_columns(
    docs: DataFrame,
    prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    fields: list[T.StructField],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add columns that are computed from the text.

    ``prepare`` runs once per task and returns a function from some rows to one
    array per field.  A column of ``docs`` that has the name of a new one gives
    way to it.
    """
    new = {f.name.lower() for f in fields} | (set() if keep_text else {text})
    kept = [c for c in docs.columns if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *compute(part)], schema.names)
            batch = part = None  # else they stay in memory while the next batch is read

    return docs.mapInArrow(run, schema)


def lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list per text from the values of all texts in order."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(flat))

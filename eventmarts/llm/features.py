"""Hashed sparse features of texts, and choosing a bounded sample to fit on."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Sparse(NamedTuple):
    """Rows of (feature, value) entries: row ``i`` has entries ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """The sum of each row's entries; ``entries`` may have further axes."""
        total = np.concatenate((np.zeros((1, *entries.shape[1:])), np.cumsum(entries, axis=0, dtype=float)))
        return total[self.starts[1:]] - total[self.starts[:-1]]


def counted(row: np.ndarray, feature: np.ndarray, rows: int) -> Sparse:
    """Each row's distinct features with their number of occurrences."""
    both, count = np.unique((row.astype(np.int64) << 32) | feature.astype(np.int64), return_counts=True)
    starts = np.searchsorted(both >> 32, np.arange(rows + 1))
    return Sparse(starts, both & 0xFFFFFFFF, count.astype(float))


def from_lists(feature: list, value: list | None = None) -> Sparse:
    """Rows read back from list columns."""
    starts = np.concatenate(([0], np.cumsum([len(f) for f in feature]))).astype(np.int64)
    flat = np.concatenate([*feature, []]).astype(np.int64)
    return Sparse(starts, flat, np.concatenate([*value, []]) if value is not None else np.ones(len(flat)))


def bounded_sample(rows: DataFrame, count: int, at_most: int) -> DataFrame:
    """About ``at_most`` of ``count`` rows, the same ones on every run, chosen by a hash of ``doc_id``."""
    share = min(1.0, at_most / max(count, 1))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def probabilities(score: np.ndarray) -> pa.Array:
    return pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))

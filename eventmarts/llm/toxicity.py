"""Scoring toxicity with a factorization machine over hashed terms.

Terms are a document's distinct words and the beginnings of longer ones, hashed
into a fixed number of buckets.  Besides a weight per bucket, the model learns a
vector per bucket whose products weigh pairs of terms that stand in one text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.llm.features import Sparse, bounded_sample, counted, from_lists, probabilities
from eventmarts.llm.text import FOLD, lists, mix, with_text_columns, word_arrays

BEGINNINGS = (4, 5)  # bytes of a longer word that make a term of their own


class FactorizationMachine(NamedTuple):
    bias: float
    weight: np.ndarray  # by bucket
    vector: np.ndarray  # buckets x factors


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each term's text and 64-bit hash, repeats included."""
    words = word_arrays(texts)
    rows, keys = [words.row], [words.key]
    folded = FOLD[words.data].astype(np.uint64)
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        at = words.start[longer]
        start = np.zeros(len(at), np.uint64)
        for j in range(n):
            start = start * np.uint64(257) + folded[at + j]
        rows.append(words.row[longer])
        keys.append(mix(start + np.uint64(n << 60)))
    return np.concatenate(rows), np.concatenate(keys)


def hashed_terms(texts: pa.Array, buckets: int) -> Sparse:
    """The distinct buckets of each text's terms."""
    row, key = terms(texts)
    return counted(row, key % np.uint64(buckets), len(texts))


def raw_scores(x: Sparse, m: FactorizationMachine) -> np.ndarray:
    v = m.vector[x.feature]
    pairs = 0.5 * (x.sums(v) ** 2 - x.sums(v**2)).sum(axis=1)
    return m.bias + x.sums(m.weight[x.feature]) + pairs


class _Batch(NamedTuple):
    """Some texts with their labels; their terms are numbered within the batch."""

    label: np.ndarray
    row: np.ndarray  # the text of each entry, in order
    term: np.ndarray
    bucket: np.ndarray  # of each term
    by_term: np.ndarray  # the entries in the order of their terms
    starts: np.ndarray  # where each term starts in that order

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of its terms' values for each text."""
        total = np.concatenate((np.zeros((1, values.shape[1])), np.cumsum(values[self.term], axis=0)))
        ends = np.searchsorted(self.row, np.arange(len(self.label) + 1))
        return total[ends[1:]] - total[ends[:-1]]

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """The sum of its texts' values for each term."""
        return np.add.reduceat(values[self.row[self.by_term]], self.starts, axis=0)


def _batches(x: Sparse, y: np.ndarray, size: int) -> list[_Batch]:
    found = []
    for at in range(0, len(y), size):
        starts = x.starts[at : at + size + 1]
        bucket, term = np.unique(x.feature[starts[0] : starts[-1]], return_inverse=True)
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        by_term = np.argsort(term, kind="stable")
        first = np.searchsorted(term[by_term], np.arange(len(bucket)))
        if len(bucket):
            found.append(_Batch(y[at : at + size, None], row, term, bucket, by_term, first))
    return found


def _evidence(x: Sparse, y: np.ndarray, buckets: int) -> np.ndarray:
    """How far each bucket may move a score, from 0 to 1.

    That is in full for terms that a chi-square test ties to the label, or that
    every text has, and next to nothing for rare terms without such a tie.
    """
    texts = np.bincount(x.feature, minlength=buckets)
    toxic = np.bincount(x.feature, np.repeat(y, np.diff(x.starts)), minlength=buckets)
    share = y.mean()
    told = (toxic - texts * share) ** 2 / (texts * share * (1 - share) * (1 - texts / (len(y) + 1)) + 1)
    return np.minimum(1, np.maximum(told / 50, (texts / len(y)) ** 2)).astype(np.float32)


def _train(x: Sparse, y: np.ndarray, buckets: int, factors: int, steps: int) -> FactorizationMachine:
    """Log loss by gradient descent over batches; the steps of a term shrink with the slopes it has had."""
    bias = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    value = np.zeros((buckets, 1 + factors), np.float32)  # the weight, then the vector
    if len(np.unique(y)) < 2 or not len(x.feature):
        return FactorizationMachine(float(bias), value[:, 0], value[:, 1:])
    value[:, 1:] = np.random.default_rng(7).normal(0, 0.02, (buckets, factors))
    past = np.ones_like(value)
    scale = _evidence(x, y, buckets)[:, None]
    batches = _batches(x, y, 512)
    for step in range(steps):
        b = batches[step % len(batches)]
        w, v = np.split(value[b.bucket] * scale[b.bucket], [1], axis=1)
        linear, inner, squares = np.split(b.per_text(np.hstack([w, v, v**2])), [1, 1 + factors], axis=1)
        score = bias + linear + 0.5 * (inner**2 - squares).sum(axis=1, keepdims=True)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - b.label
        slope = b.per_term(np.hstack([error, error * inner]).astype(np.float32))
        slope[:, 1:] -= slope[:, :1] * v
        slope *= scale[b.bucket]
        past[b.bucket] += slope**2
        value[b.bucket] -= 0.3 * slope / np.sqrt(past[b.bucket])
        bias -= 0.3 * error.mean()
    value *= scale
    return FactorizationMachine(float(bias), value[:, 0], value[:, 1:])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    buckets: int = 1 << 18,
    factors: int = 4,
    steps: int = 100,
) -> FactorizationMachine:
    """Learn from documents ``(doc_id, text)`` and ``labels (doc_id, toxic)``.

    Fits on a sample of about ``sample_rows`` labelled documents, whose distinct
    buckets the driver holds; every term counts, however rare.  Labels other than
    0 and 1 are ignored.  If all labels are equal, every text scores the share of
    toxic ones, and one half without any label.
    """
    labelled = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    sample = bounded_sample(labelled, labelled.count(), sample_rows)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        x = hashed_terms(part.column("text"), buckets)
        return [lists(x.feature.astype(np.int32), np.diff(x.starts))]

    table = with_text_columns(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),  # about sample_rows rows
        lambda: compute,
        [T.StructField("terms", T.ArrayType(T.IntegerType()))],
        keep_text=False,
    ).toPandas()
    table = table.iloc[np.argsort(mix(table.doc_id.to_numpy(np.int64).view(np.uint64)), kind="stable")]
    y = table.label.to_numpy(float)
    return _train(from_lists(table.terms.tolist()), y, buckets, factors, steps)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; an empty or NULL text gets the one of a text without terms."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        return [probabilities(raw_scores(hashed_terms(part.column("text"), len(model.weight)), model))]

    return with_text_columns(docs, lambda: compute, [T.StructField(name, T.DoubleType())])

"""Rating text quality without labels.

Several heuristic labellers vote good, bad or nothing on every document.
Expectation-maximisation over the counts of all vote patterns estimates how
accurate each labeller is; the patterns' posterior probabilities then train a
linear scorer on hashed features, which rates every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.llm.features import Sparse, bounded_sample, counted, from_lists, probabilities
from eventmarts.llm.text import Words, lists, mix, with_text_columns, word_arrays

BAD, NONE, GOOD = 0, 1, 2
BUCKETS = 1 << 14

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that it for on with as was be by this are from "
    "le la les de des du et un une est en que qui pour par sur dans au "
    "der die das und den dem von zu ein eine ist mit auf für nicht auch "
    "el los las y del se por con para su lo al como no"
).split()


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def vote(words: Words, function_words: np.ndarray) -> np.ndarray:
    """One column per labeller, one row per text."""
    rows, data, offsets = len(words.offsets) - 1, words.data, words.offsets
    n = np.bincount(words.row, minlength=rows)
    size = np.diff(offsets)
    upper = _per_text((data >= 65) & (data <= 90), offsets)
    lower = _per_text(((data >= 97) & (data <= 122)) | (data >= 128), offsets)
    is_symbol = np.isin(data, [*b"!#$%&*+<=>@[\\]^_`{|}~"])
    symbols = _per_text(is_symbol, offsets)
    again = np.zeros(len(words.key), bool)
    again[1:] = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    repeats = _share(np.bincount(words.row, weights=again, minlength=rows), n)
    common = np.isin(words.key, function_words)
    function = _share(np.bincount(words.row, weights=common, minlength=rows), n)
    pairs = words.key[1:] * np.uint64(3) + words.key[:-1]
    distinct = counted(words.row[1:], mix(pairs) >> np.uint64(33), rows)
    variety = _share(np.diff(distinct.starts), n - 1)
    length = _share(np.bincount(words.row, weights=words.end - words.start, minlength=rows), n)
    odd = np.concatenate(([0], np.cumsum(is_symbol)))
    between = words.row[1:] == words.row[:-1]
    marked = _share(
        np.bincount(words.row[1:], weights=between & (odd[words.start[1:]] > odd[words.end[:-1]]), minlength=rows), n
    )
    wide = np.bincount(words.row[1:], weights=between & (words.start[1:] - words.end[:-1] > 2), minlength=rows)
    plain = 1 - _share(wide, n)

    def judge(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
        return np.where((n == 0) | bad, BAD, np.where(good, GOOD, NONE))

    # A labeller that looks for one defect says nothing where it finds none.
    return np.stack(
        [
            judge(repeats > 0.15),
            judge((variety < 0.6) & (n >= 20)),
            judge(_share(symbols, size) > 0.03),
            judge(marked > 0.15),
            judge(plain < 0.8, plain > 0.95),
            judge(_share(upper, upper + lower) > 0.3),
            judge((function < 0.03) & (n >= 20), function > 0.12),
            judge(length > 14),
        ],
        axis=1,
    ).astype(np.int32)


def style(words: Words) -> Sparse:
    """Hashed features of how a text is written: runs of character kinds, function words, repeats."""
    rows, data = len(words.offsets) - 1, words.data
    kind = data.astype(np.uint64)
    kind[(data >= 97) & (data <= 122) | (data >= 128)] = 1
    kind[(data >= 65) & (data <= 90)] = 2
    kind[(data >= 48) & (data <= 57)] = 3
    row = np.repeat(np.arange(rows), np.diff(words.offsets))
    grams = kind[3:] + (kind[2:-1] << np.uint64(8)) + (kind[1:-2] << np.uint64(16)) + (kind[:-3] << np.uint64(24))
    again = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    features = counted(
        np.concatenate((row[3:], words.row[1:][again])),
        np.concatenate((mix(grams) % np.uint64(BUCKETS - 1) + np.uint64(1), np.zeros(again.sum(), np.uint64))),
        rows,
    )
    value = np.sqrt(features.value)
    norm = np.sqrt(features.sums(value**2))
    return features._replace(value=value / np.repeat(np.maximum(norm, 1e-9), np.diff(features.starts)))


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is a good text, and each labeller's accuracy.

    Dawid and Skene's expectation-maximisation, started from texts being good
    unless two labellers object.  Labellers are taken to err independently
    given the class.
    """
    votes = patterns[:, :, None] == np.arange(3)
    good = np.clip(0.95 - 0.45 * (patterns == BAD).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        table = (np.einsum("cp,plv->clv", weight, votes) + 0.1) / (weight.sum(axis=1)[:, None, None] + 0.3)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(table), votes)
        before, good = good, 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(good - before).max() < 1e-6:
            break
    right = prior[0] * table[0, :, BAD] + prior[1] * table[1, :, GOOD]
    wrong = prior[0] * table[0, :, GOOD] + prior[1] * table[1, :, BAD]
    return good, right / (right + wrong)


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    accuracy: np.ndarray  # of each labeller


def _votes(docs: DataFrame) -> DataFrame:
    def prepare():
        known = word_arrays(pa.array(FUNCTION_WORDS)).key

        def compute(part: pa.RecordBatch) -> list[pa.Array]:
            votes = vote(word_arrays(part.column("text")), known)
            return [lists(votes.ravel(), np.full(len(votes), votes.shape[1]))]

        return compute

    return with_text_columns(
        docs.select("doc_id", "text"), prepare, [T.StructField("votes", T.ArrayType(T.IntegerType()))]
    )


def fit_quality(docs: DataFrame, sample_rows: int = 6000, steps: int = 300) -> QualityModel:
    """Learn to rate quality from ``docs``.

    The labellers' accuracies follow from the votes on all documents.  The
    scorer is fitted to a sample of about ``sample_rows`` of them.
    """
    votes = _votes(docs)
    found = votes.groupBy("votes").count().collect()  # at most 3 ** labellers rows
    if not found:
        return QualityModel(np.zeros(BUCKETS), 0.0, np.zeros(0))
    patterns = np.array([r["votes"] for r in found])
    counts = np.array([r["count"] for r in found], float)
    good, accuracy = estimate_labels(patterns, counts)
    posterior = {tuple(p): g for p, g in zip(patterns.tolist(), good)}

    def features(part: pa.RecordBatch) -> list[pa.Array]:
        s = style(word_arrays(part.column("text")))
        return [lists(s.feature.astype(np.int32), np.diff(s.starts)), lists(s.value.astype(np.float32), np.diff(s.starts))]

    fields = [T.StructField("f", T.ArrayType(T.IntegerType())), T.StructField("v", T.ArrayType(T.FloatType()))]
    sample = bounded_sample(docs.select("doc_id", "text"), int(counts.sum()), sample_rows)
    table = with_text_columns(_votes(sample), lambda: features, fields, keep_text=False).orderBy("doc_id").toPandas()
    if table.empty:
        return QualityModel(np.zeros(BUCKETS), float(np.log(good @ counts / ((1 - good) @ counts))), accuracy)
    x = from_lists(table.f.tolist(), table.v.tolist())
    y = np.array([posterior[tuple(v)] for v in table.votes])
    row = np.repeat(np.arange(len(y)), np.diff(x.starts))
    w, bias, speed = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS)
    for _ in range(steps):  # logistic regression by gradient descent with momentum
        error = 1 / (1 + np.exp(-(x.sums(w[x.feature] * x.value) + bias))) - y
        speed = 0.9 * speed - 2.0 * (np.bincount(x.feature, x.value * error[row], BUCKETS) / len(y) + 1e-5 * w)
        w += speed
        bias -= error.mean()
    return QualityModel(w, bias, accuracy)


def rate_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``keep``, whether it is at least ``least``.

    A text without words has quality 0.  Input columns of these names are replaced.
    """

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        words = word_arrays(part.column("text"))
        x = style(words)
        score = x.sums(model.weights[x.feature] * x.value) + model.bias
        p = probabilities(score).to_numpy() * (np.bincount(words.row, minlength=part.num_rows) > 0)
        return [pa.array(p), pa.array(p >= least)]

    fields = [T.StructField("quality", T.DoubleType()), T.StructField("keep", T.BooleanType())]
    return with_text_columns(docs, lambda: compute, fields)

"""Removing lines that recur across documents, by templates as in log parsing.

A line goes down a tree of fixed depth: its number of words, its first words,
then its remaining words in four stretches.  Equal lines have the same template.
Words with digits are variable fields, and so is any one of the stretches: lines
that agree on all else, half of the words at least, share a template as well.

Two equal lines are a repeat, but two lines that differ in a field may state two
facts.  Such a template is boilerplate only if many texts have it, or if it is as
long as a whole passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.llm.text import FOLD, Words, lists, mix, with_text_columns, word_arrays
from eventmarts.session import materialize

LEADING, STRETCHES = 3, 4
FIELDS = [T.StructField("templates", T.ArrayType(T.LongType())), T.StructField("lines", T.ArrayType(T.IntegerType()))]


def _sums(x: np.ndarray) -> np.ndarray:
    """The sum of the values before each place, and of all."""
    return np.concatenate((np.zeros(1, x.dtype), np.cumsum(x, dtype=x.dtype)))


def _marks(words: Words, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each line's characters outside words, such as signs and points, and of their places."""
    marks = np.flatnonzero((words.data > 32) & (FOLD[words.data] == 0))
    at = np.searchsorted(marks, np.append(starts, len(words.data)))
    line = np.repeat(np.arange(len(starts)), np.diff(at))
    place = (np.searchsorted(words.start, marks) - first[line]) << 32 | (np.arange(len(marks)) - at[line])
    total = _sums(mix(mix(place.astype(np.uint64)) + words.data[marks]))
    return total[at[1:]] - total[at[:-1]]


def _templates(min_words: int, min_variable: int, passage_words: int):
    """The templates of each text's lines, and the number of the line each belongs to.

    Odd templates are those that only many texts make boilerplate.
    """

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        words = word_arrays(part.column("text"))
        breaks = np.flatnonzero(words.data == 10) + 1
        starts = np.union1d(words.offsets[:-1], breaks)  # a line starts at a text or after a break
        digits = np.concatenate(([0], np.cumsum((words.data >= 48) & (words.data < 58))))
        field = digits[words.end] > digits[words.start]
        line = np.searchsorted(starts, words.start, "right") - 1
        count = np.bincount(line, minlength=len(starts))
        first = np.cumsum(count) - count
        place = (np.arange(len(line)) - first[line]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        exact = _sums(mix(words.key + place))
        total = _sums(mix(np.where(field, np.uint64(0), words.key) + place))
        fixed = _sums((~field).astype(np.int64))
        row = np.searchsorted(words.offsets, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, words.offsets[:-1])[np.minimum(row, part.num_rows - 1)]
        n, at = count.astype(np.uint64), first
        whole = total[at + count] - total[at]
        n_fixed = fixed[at + count] - fixed[at]
        equal = exact[at + count] - exact[at] + _marks(words, starts, first)
        few = (count < passage_words).astype(np.uint64)

        def template(key: np.ndarray, kind: int, odd: np.ndarray | np.uint64) -> np.ndarray:
            return mix(mix(key + n) + np.uint64(kind)) & ~np.uint64(1) | odd

        fields = (n_fixed < count) & (2 * n_fixed >= count) & (count >= min_words)
        found = [
            (template(np.where(n_fixed == count, whole, equal), 0, np.uint64(0)), np.flatnonzero(count)),
            (template(whole, 1, few), np.flatnonzero(fields)),
        ]
        rest = np.maximum(count - LEADING, 0)
        for q in range(STRETCHES):
            a, b = (at + np.minimum(count, LEADING) + rest * x // STRETCHES for x in (q, q + 1))
            varies = (count >= min_variable) & (2 * (n_fixed - (fixed[b] - fixed[a])) >= count)
            found.append((template(whole - (total[b] - total[a]), q + 2, few), np.flatnonzero(varies)))
        which = np.concatenate([w for _, w in found])
        keys = np.concatenate([k[w] for k, w in found])
        order = np.argsort(which, kind="stable")
        which, keys = which[order], keys[order]
        per_row = np.bincount(row[which], minlength=part.num_rows)
        return [lists(keys.view(np.int64), per_row), lists(number[which].astype(np.int32), per_row)]

    return lambda: compute


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The text without the numbered lines."""

    def one(t: str | None, drop: np.ndarray | None) -> str | None:
        if drop is None:
            return t
        gone = set(drop)
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([*map(one, text, lines)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 3, min_variable: int = 12, min_texts: int = 50, passage_words: int = 50
) -> DataFrame:
    """``docs`` without lines whose template recurs in other documents; ``n_dropped`` counts them.

    Lines that agree in every word, and in every sign if they have digits, recur
    from two texts on.  Words with digits may vary in lines of ``min_words`` words
    or more, and from ``min_variable`` words on also a quarter of a line, if
    ``min_texts`` different texts have such a line, or two if it has
    ``passage_words`` words.  At least half of the words must be fixed.

    One text keeps its lines of a template, the one with the least hash.  So every
    repeated wording stays once, while what the variable fields of boilerplate held
    elsewhere goes.  Documents with equal texts count as one and are treated alike;
    repeats within one document stay, and so do lines without words, such as blank
    ones, and NULL texts.  Rows that share a ``doc_id`` lose the same line numbers.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    compute = _templates(min_words, min_variable, passage_words)
    parsed = materialize(with_text_columns(keyed, compute, FIELDS, keep_text=False), "line-templates")
    lines = parsed.select("doc_id", "text_key", F.explode(F.arrays_zip("templates", "lines")).alias("x")).select(
        "doc_id", "text_key", F.col("x.templates").alias("template"), F.col("x.lines").alias("line")
    )
    needs_many = F.col("template").bitwiseAND(F.lit(1)) == 1
    recurring = (
        lines.groupBy("template")
        .agg(F.min("text_key").alias("owner"), F.max("text_key").alias("last"), F.count("*").alias("n"))
        .where((F.col("owner") != F.col("last")) & (~needs_many | (F.col("n") >= min_texts)))
        .select("template", "owner")
    )
    places = materialize(lines.join(recurring, "template"), "recurring-lines")
    many = (
        places.where(needs_many)
        .select("template", "text_key")
        .distinct()
        .groupBy("template")
        .count()
        .where(F.col("count") >= min_texts)
        .select("template")
    )
    boilerplate = places.where(~needs_many).unionByName(places.where(needs_many).join(many, "template", "left_semi"))
    repeated = boilerplate.where("text_key != owner").groupBy("doc_id").agg(F.collect_set("line").alias("_lines"))
    return (
        docs.drop("n_dropped")
        .join(repeated, "doc_id", "left")
        .withColumn("text", _without("text", "_lines"))
        .withColumn("n_dropped", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long"))
        .drop("_lines")
    )

"""The best columns of a sparse product: links of rows to keys, times values of keys in columns.

A join and a sum would make one row for every link and every column its key has, which
for popular keys is far more than the input and the result together.  Here rows
are dealt over parts, a part gets the values of the keys it links to once, and the
sums exist only inside the part's task, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TERMS = 1 << 20  # summed at a time


def _ordered_codes(column: pa.ChunkedArray, least_first: bool) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column from the last in a tie to the first, and each row's place among them."""
    coded = pa.concat_arrays(column.chunks).dictionary_encode()
    order = pc.sort_indices(coded.dictionary, sort_keys=[("", "descending" if least_first else "ascending")])
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), place[coded.indices.to_numpy()]


def _top_scores(cells: np.ndarray, terms: np.ndarray, n_rows: int, n_cols: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, rank, score`` of the ``k`` best positive sums of each row; a score is ``sum * n_cols + column``."""
    if n_rows * n_cols <= 4 * max(len(cells), TERMS):
        sums = np.bincount(cells, terms, n_rows * n_cols).astype(np.int64).reshape(n_rows, n_cols)
        scores = np.where(sums > 0, sums * n_cols + np.arange(n_cols), -1)
        if n_cols > k:
            scores = np.partition(scores, n_cols - k, axis=1)[:, n_cols - k :]
        scores = -np.sort(-scores, axis=1)
        rows, ranks = np.nonzero(scores >= 0)
        return rows, ranks + 1, scores[rows, ranks]
    order = np.argsort(cells, kind="stable")
    cells, first = np.unique(cells[order], return_index=True)
    sums = np.add.reduceat(terms[order], first)
    cells, sums = cells[sums > 0], sums[sums > 0]
    rows, scores = cells // n_cols, sums * n_cols + cells % n_cols
    order = np.lexsort((-scores, rows))
    rows, scores = rows[order], scores[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    return rows[ranks <= k], ranks[ranks <= k], scores[ranks <= k]


def _best_of_part(links: pa.Table, values: pa.Table, k: int, least_first: bool) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """``row, rank, col, total`` of one part, in slices."""
    names, cols = _ordered_codes(values["col"], least_first)
    by_key = np.argsort(values["key"].to_numpy(), kind="stable")
    cols, amounts = cols[by_key], values["value"].to_numpy()[by_key]
    keys, starts, sizes = np.unique(values["key"].to_numpy()[by_key], return_index=True, return_counts=True)
    wanted = links["key"].to_numpy()
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    at, weights = at[known], links["weight"].to_numpy()[known]
    ids, row = np.unique(links["row"].to_numpy()[known], return_inverse=True)
    # Rows with equally many terms are summed together.
    heavy = np.argsort(np.bincount(row, sizes[at], len(ids)), kind="stable")
    ids, place = ids[heavy], np.empty(len(ids), np.int64)
    place[heavy] = np.arange(len(ids))
    order = np.argsort(place[row], kind="stable")
    row, at, weights = place[row][order], at[order], weights[order]
    ends = np.cumsum(np.bincount(row, sizes[at], len(ids)))
    links_before = np.searchsorted(row, np.arange(len(ids) + 1))
    lo = 0
    while lo < len(ids):
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + TERMS, "right")))
        some = slice(links_before[lo], links_before[hi])
        count = sizes[at[some]]
        before = np.cumsum(count) - count
        term = np.arange(count.sum()) + np.repeat(starts[at[some]] - before, count)
        cells = np.repeat((row[some] - lo) * len(names), count) + cols[term]
        rows, ranks, scores = _top_scores(cells, amounts[term] * np.repeat(weights[some], count), hi - lo, len(names), k)
        yield ids[lo + rows], ranks, names.take(pa.array(scores % len(names))), scores // len(names)
        lo = hi


def _in_parts(schema: pa.Schema, k: int, least_first: bool) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def best(key: tuple, links: pa.Table, values: pa.Table) -> pa.Table:
        if not (links.num_rows and values.num_rows):
            return schema.empty_table()
        found = []
        for row, rank, col, total in _best_of_part(links, values, k, least_first):
            same = [pa.repeat(v, len(row)) for v in key[:-1]]
            found.append(pa.Table.from_arrays([pa.array(c).cast(f.type) for c, f in zip([*same, row, rank, col, total], schema)], schema=schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return best


def top_products(links: DataFrame, values: DataFrame, k: int, within: Sequence[str] = (), least_first: bool = False, parts: int | None = None) -> DataFrame:
    """``(*within, row, rank, col, total)``: for each row the ``k`` columns with the greatest positive totals.

    ``links`` holds ``row, key, weight`` and ``values`` holds ``key, col, value``; a total is the
    sum of ``weight * value`` over the keys of the row.  Rows, keys, weights and values are
    whole numbers; none may be NULL.  Ties go to the greatest column, or to the
    least with ``least_first``.  With ``within``, both sides have these columns too and only
    equal values there meet.
    """
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = [*within, "part"]
    dealt = links.select(*within, F.pmod(F.xxhash64("row"), F.lit(parts or partitions)).alias("part"), "row", "key", F.col("weight").cast("long").alias("weight"))
    needed = dealt.select(*within, F.col("part").alias("user"), "key").distinct()
    sent = values.select(*within, "key", "col", F.col("value").cast("long").alias("value")).join(needed, [*within, "key"])
    sent = sent.select(*within, F.col("user").alias("part"), "key", "col", "value")
    kept = [*(links.schema[c] for c in within), T.StructField("row", links.schema["row"].dataType)]
    schema = T.StructType([*kept, T.StructField("rank", T.IntegerType()), T.StructField("col", values.schema["col"].dataType), T.StructField("total", T.LongType())])
    best = _in_parts(to_arrow_schema(schema), k, least_first)
    # A fixed number of partitions: the sides are small, the work on them is not.
    left, right = (side.repartition(partitions, *groups).groupBy(*groups) for side in (dealt, sent))
    return left.cogroup(right).applyInArrow(best, schema)

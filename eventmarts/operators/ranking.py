"""Ranking tags within groups and laying the top ranks out as columns.

Ties between equal counts go to the lexicographically greatest tag, compared
byte by byte (Spark's default binary collation), so ``t9`` ranks above ``t10``
and ``a`` above ``Z``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize


def rank_tags(counts: DataFrame, keys: Sequence[str], count_col: str = "count", tag_col: str = "tag") -> DataFrame:
    """Number each group's tags 1, 2, ... by count descending, then tag descending."""
    w = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col(tag_col).desc())
    return counts.withColumn("rank", F.row_number().over(w))


def top_k(counts: DataFrame, keys: Sequence[str], k: int = 3, count_col: str = "count", tag_col: str = "tag") -> DataFrame:
    """Keep ranks 1..k of each group.

    The filter on ``row_number`` plans as a window group limit, which trims
    every group to ``k`` rows before the shuffle as well as after it, so even a
    very heavy group moves only ``k`` rows per task.
    """
    return rank_tags(counts, keys, count_col, tag_col).where(F.col("rank") <= k)


def slots(prefix: str, k: int = 3) -> list[str]:
    """Slot column names ``<prefix>_tag_top_1..k``."""
    return [f"{prefix}_tag_top_{i}" for i in range(1, k + 1)]


def ranks_to_columns(
    ranked: DataFrame,
    key: str | Sequence[str],
    signals: dict[str, str] | None = None,
    k: int = 3,
    signal_col: str = "signal",
    tag_col: str = "tag",
) -> DataFrame:
    """Turn rank rows into one row per ``key`` with slot columns.

    ``signals`` maps a signal value to its slot prefix; without it the frame has
    one implicit signal and ``prefix`` slots are named ``tag_top_i``.  Ranks
    that do not exist give NULL.  Every key present in ``ranked`` gets a row,
    even when none of its signals has a slot.
    """
    aggs: list[Column] = []
    if signals is None:
        for i in range(1, k + 1):
            aggs.append(F.max(F.when(F.col("rank") == i, F.col(tag_col))).alias(f"tag_top_{i}"))
    else:
        for signal, prefix in signals.items():
            for i, name in enumerate(slots(prefix, k), start=1):
                hit = (F.col(signal_col) == F.lit(signal)) & (F.col("rank") == i)
                aggs.append(F.max(F.when(hit, F.col(tag_col))).alias(name))
    keys = [key] if isinstance(key, str) else list(key)
    return ranked.groupBy(*keys).agg(*aggs)


def group_mode(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value of each column per group; ties go to the greatest.

    Uses Spark's ``mode`` ordered-set aggregate, which keeps a value-to-count
    map per group and merges partial maps, so no group's values are ever
    gathered into one list.  A group with only NULLs gives NULL.
    """
    aggs = [F.expr(f"mode() WITHIN GROUP (ORDER BY `{c}` DESC)").alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def rank_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partitions: int | None = None,
) -> DataFrame:
    """``row_number`` within each group, even for groups too large for one task.

    A plain window sorts each whole group in one task.  Here the rows are
    range-partitioned on ``(keys, order)``, which splits a large group across
    many partitions; each partition numbers its own slice of a group, and the
    slice sizes, prefix-summed per group over the partition ids (one small row
    per slice), turn local numbers into ranks.  ``order`` must make the
    ordering total within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    # Stored once: a second evaluation could cut the range at other bounds.
    ranged = materialize(
        df.repartitionByRange(n, *key_cols, *order).withColumn("_slice", F.spark_partition_id()), "ranked-slices"
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    )
    sizes = ranged.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = sizes.select(*keys, "_slice", before.alias("_before"))
    ranked = local.join(offsets, [*keys, "_slice"])
    return ranked.withColumn("rank", (F.col("_before") + F.col("_local")).cast("int")).drop("_slice", "_local", "_before")

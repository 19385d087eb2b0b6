"""Reference tables: extraction from the operational database and daily snapshots.

Each table keeps a current copy and a dated history partition.  Copies are
unchanged, rows repeated in the source included.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventmarts.sources.lake import as_date, read_table
from eventmarts.sources.sinks import partition_path

SNAPSHOT_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def load_reference(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table of the operational database over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def snapshot_table(df: DataFrame, root: str, name: str, date: str | dt.date) -> int:
    """Write ``df`` as ``<root>/<name>/actual`` and ``<root>/<name>/history/date=<date>``.

    Returns the number of rows written, counted from the stored copy.
    """
    spark = df.sparkSession
    current = os.path.join(root, name, "actual")
    df.write.mode("overwrite").parquet(current)
    history = partition_path(os.path.join(root, name, "history"), date)
    spark.read.parquet(current).write.mode("overwrite").parquet(history)
    return spark.read.parquet(history).count()


def snapshot_tables(
    spark: SparkSession, folder: str, names: Iterable[str], root: str, date: str | dt.date
) -> DataFrame:
    """Snapshot each named table of ``folder`` and report the rows written per table."""
    day = as_date(date)
    rows = [(name, day, snapshot_table(read_table(spark, folder, name), root, name, day)) for name in names]
    return spark.createDataFrame(rows, SNAPSHOT_REPORT)

"""Writing marts so that a re-run replaces exactly what it recomputes.

Marts are date-partitioned Parquet.  A single-date mart overwrites its own
``date=`` folder, which also clears it when the new result is empty.  A
multi-date write uses dynamic partition overwrite, which replaces only the
dates present in the result; dates that came out empty are then cleared one by
one.  A dynamic overwrite that stops half way leaves the previous contents in
place.  A folder written on its own (one date, a snapshot) is emptied first, so
after a stop it lacks rows until the next run redoes the write.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.sources.lake import as_date


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds at least one data file."""
    fs, p = filesystem(spark, folder)
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in the same run."""
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


COMPLETE_MARKER = "_COMPLETE"


def mark_complete(spark: SparkSession, root: str) -> None:
    """Record that the table at ``root`` was written in full (readers skip ``_`` files)."""
    fs, p = filesystem(spark, os.path.join(root, COMPLETE_MARKER))
    fs.create(p, True).close()


def is_complete(spark: SparkSession, root: str) -> bool:
    """Whether a full write of the table at ``root`` has finished."""
    return path_exists(spark, os.path.join(root, COMPLETE_MARKER))


def partition_path(root: str, date: str | dt.date, column: str = "date") -> str:
    """Folder of one date of a date-partitioned mart."""
    return os.path.join(root, f"{column}={as_date(date).isoformat()}")


def snapshot_path(root: str, name: str, depth: int, date: str | dt.date) -> str:
    """Folder of one run of a snapshot mart: ``<root>/<name>_d<depth>/date=<date>``."""
    return partition_path(os.path.join(root, f"{name}_d{depth}"), date)


def write_date(df: DataFrame, root: str, date: str | dt.date, column: str = "date") -> str:
    """Replace one date of a mart with ``df`` (which must not hold ``column``).

    Other dates are never touched; an empty ``df`` leaves an empty date.
    """
    leaf = partition_path(root, date, column)
    df.drop(column).write.mode("overwrite").parquet(leaf)
    return leaf


def write_snapshot(df: DataFrame, root: str, name: str, depth: int, date: str | dt.date) -> str:
    """Replace only ``<name>_d<depth>/date=<date>``, also when ``df`` is empty."""
    leaf = snapshot_path(root, name, depth, date)
    df.write.mode("overwrite").parquet(leaf)
    return leaf


def list_partitions(spark: SparkSession, root: str, column: str = "date") -> list[str]:
    """Values of the ``<column>=<value>`` folders directly under ``root``."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix) :] for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix)]


def write_partitioned(
    df: DataFrame,
    root: str,
    columns: Iterable[str] = ("date",),
    expected_dates: Iterable[str | dt.date] | None = None,
) -> str:
    """Replace the partitions present in ``df`` and leave all others alone.

    With ``expected_dates`` (for a ``date``-partitioned mart) the run owns
    exactly those dates: the result is first written to a staging folder next
    to the mart, the dates it produced replace theirs, and the expected dates
    it did not produce are cleared, so a re-run never keeps stale rows.
    """
    cols = list(columns)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    if expected_dates is None or cols != ["date"]:
        writer.parquet(root)
        return root
    spark = df.sparkSession
    staging = os.path.join(os.path.dirname(os.path.normpath(root)), "_staging", uuid.uuid4().hex)
    df.write.mode("overwrite").partitionBy("date").parquet(staging)
    produced = {as_date(v) for v in list_partitions(spark, staging)}
    if produced:
        staged = spark.read.schema(df.schema).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(root)
    empty = df.limit(0)
    for d in expected_dates:
        if as_date(d) not in produced:
            write_date(empty, root, d)
    remove_own_folder(spark, staging)
    return root


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a written mart (or one of its folders) again."""
    return spark.read.parquet(path)


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files under ``path``."""
    fs, p = filesystem(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def content_states(df: DataFrame, column: str) -> dict[str, str]:
    """For each value of ``column``, a digest of the rows that have it, in any order."""
    row = F.xxhash64(*df.columns).cast("decimal(20,0)")
    rows = df.groupBy(F.col(column).cast("string").alias("k")).agg(F.count("*").alias("n"), F.sum(row).alias("h"))
    return {r["k"]: f"{r['n']} {r['h']}" for r in rows.collect()}


def content_state(df: DataFrame) -> str:
    """A digest of all rows, in any order."""
    return content_states(df.withColumn("_all", F.lit("")), "_all").get("", "")


def read_states(spark: SparkSession, path: str) -> dict[str, str]:
    """What ``write_states`` stored at ``path``; empty if a write there did not finish."""
    return dict(map(tuple, spark.read.parquet(path).collect())) if is_complete(spark, path) else {}


def write_states(spark: SparkSession, path: str, states: dict[str, str]) -> None:
    """Store one digest per name."""
    spark.createDataFrame([*states.items()], "name string, state string").coalesce(1).write.mode("overwrite").parquet(path)
    mark_complete(spark, path)

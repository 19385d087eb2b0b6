"""Loading raw feeds into the curated log, and rewriting stored days.

The curated log is Parquet partitioned by ``date`` and ``event_type`` with the
payload in an ``event`` struct.  Every write here replaces whole day
partitions and is idempotent: running it again gives the same stored log.
Rewrites of days that are also read (merge, compaction) go through a staging
folder first, since Spark cannot overwrite the files it is reading.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.sources import raw
from eventmarts.sources.lake import as_date, read_events
from eventmarts.sources.sinks import list_partitions, partition_path, remove_own_folder


def _staging(root: str) -> str:
    return os.path.join(os.path.dirname(os.path.normpath(root)), "_staging", uuid.uuid4().hex)


def write_days(flat: DataFrame, root: str) -> None:
    """Replace the ``(date, event_type)`` partitions present in ``flat``."""
    (
        raw.to_stored(flat)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "event_type")
        .parquet(root)
    )


def replace_days(flat: DataFrame, root: str, days: list[dt.date]) -> None:
    """Make ``flat`` the whole content of ``days`` in the log at ``root``; other days stay.

    ``flat`` may be read from the same days: it is written to a staging folder first.
    """
    spark = flat.sparkSession
    staging = _staging(root)
    write_days(flat, staging)
    if list_partitions(spark, staging):
        write_days(read_events(spark, staging).select(*schemas.FLAT_NAMES), root)
    nothing = raw.to_stored(flat.limit(0)).drop("date", "event_type")
    for day in days:  # event types that a day no longer has
        made = list_partitions(spark, partition_path(staging, day), "event_type")
        for kind in set(list_partitions(spark, partition_path(root, day), "event_type")) - set(made):
            nothing.write.mode("overwrite").parquet(os.path.join(partition_path(root, day), f"event_type={kind}"))
    remove_own_folder(spark, staging)


def _write_day(stored: DataFrame, root: str, day: dt.date) -> None:
    (
        stored.drop("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # also event types that the day no longer has
        .partitionBy("event_type")
        .parquet(partition_path(root, day))
    )


def ingest_day(lines: DataFrame, date: str | dt.date, log_root: str, rejects_root: str) -> None:
    """Load the valid lines of UTC day ``date`` into the log and quarantine invalid lines.

    The day's folder is replaced as a whole (every event type), so a re-run
    gives the same rows and other days are never touched.  Rejects keep the
    feed, the raw line and the reason.
    """
    day = as_date(date)
    parsed = raw.parse_lines(lines)
    raw.rejects(parsed).write.mode("overwrite").parquet(partition_path(rejects_root, day))
    _write_day(raw.to_stored(raw.events_of_day(parsed, day)), log_root, day)


def merge_late(lines: DataFrame, log_root: str, rejects_root: str, log: DataFrame | None = None) -> list[dt.date]:
    """Upsert every valid line into the stored day of its own ``ts``; return the days touched.

    Stored rows stay as they are, with their own repeats; a raw row is added
    unless an identical row is already stored for its day (set difference,
    which compares NULLs as equal).  Only the touched days are rewritten.  The
    stored rows are those at ``log_root``, or those of ``log`` when given.
    Rejects of a merge belong to no day: their ``date`` is NULL.
    """
    spark = lines.sparkSession
    parsed = raw.parse_lines(lines)
    rejected = raw.rejects(parsed)
    rejected.write.mode("overwrite").parquet(os.path.join(rejects_root, "date=__HIVE_DEFAULT_PARTITION__"))
    valid = raw.valid_events(parsed)
    days = sorted(r["date"] for r in valid.select("date").distinct().collect())
    if not days:
        return []
    log = read_events(spark, log_root) if log is None else log
    stored = log.select(*schemas.FLAT_NAMES).where(F.col("date").isin(days))
    replace_days(stored.unionByName(valid.subtract(stored)), log_root, days)
    return days


def deduplicate_partition(spark: SparkSession, log_root: str, date: str | dt.date, log: DataFrame | None = None) -> None:
    """Keep every distinct row of one stored day exactly once; other days stay as they are.

    The rows are those at ``log_root``, or those of ``log`` when given.
    """
    day = as_date(date)
    log = read_events(spark, log_root) if log is None else log
    replace_days(log.where(F.col("date") == F.lit(day)).select(*schemas.FLAT_NAMES).distinct(), log_root, [day])


ACCOUNTS = ("message_from", "message_to", "reaction_from", "user")


def erase_accounts(accounts: DataFrame, log_root: str, log: DataFrame | None = None) -> list[dt.date]:
    """Remove every row that names one of ``accounts`` (``user_id``); return the days that held such rows.

    Only those days are rewritten.  The rows are those at ``log_root``, or those of ``log`` when given.
    """
    spark = accounts.sparkSession
    log = (read_events(spark, log_root) if log is None else log).select(*schemas.FLAT_NAMES)
    gone = accounts.select("user_id").where("user_id is not null").distinct()
    named = log.select("date", F.explode(F.array_distinct(F.array(*ACCOUNTS))).alias("user_id")).distinct()
    days = sorted(r["date"] for r in named.join(gone, "user_id", "left_semi").select("date").distinct().collect())
    if days:
        kept = log.where(F.col("date").isin(days))
        for column in ACCOUNTS:
            kept = kept.join(gone.withColumnRenamed("user_id", column), column, "left_anti")
        replace_days(kept.select(*schemas.FLAT_NAMES), log_root, days)
    return days

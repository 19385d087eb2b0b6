"""Building the tag and interest marts for any date, and running several delivery days in a row.

The ``build_`` functions take the log, the date, the window and where the mart lies, and
replace that date of the mart.  ``run_batches`` does a whole daily run for each batch
of raw lines.  What a batch adds to the log is stored under the batch's own date, so a mart
can be built, and built again later, from exactly what had been delivered by its day.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.events import row_fingerprint
from eventmarts.plans import connections, interests, tags
from eventmarts.sources import lake, raw, sinks


def mart_path(root: str, name: str, depth: int) -> str:
    """Folder of a mart below ``root``; each depth is a mart of its own."""
    return os.path.join(root, f"{name}_d{depth}")


def build_tag_candidates(events: DataFrame, verified: DataFrame, root: str, date: str | dt.date, depth: int, threshold: int) -> None:
    """Store the unverified tags that at least ``threshold`` authors used in the window."""
    sinks.write_date(tags.tag_candidates(events, verified, date, depth, threshold), root, date)


def build_user_interests(events: DataFrame, root: str, date: str | dt.date, depth: int) -> None:
    """Store each user's top posted, liked and disliked tags of the window."""
    sinks.write_date(interests.user_interests(events, date, depth), root, date)


def build_connection_interests(
    events: DataFrame, verified: DataFrame, interests_root: str, root: str, date: str | dt.date, depth: int
) -> None:
    """Store the interests of each user's contacts and channels, from the stored user interests of the same date."""
    profiles = lake.scan_mart(events.sparkSession, interests_root, date)
    sinks.write_date(connections.connection_interests(events, profiles, verified, date, depth), root, date)


def delivered_log(spark: SparkSession, log_path: str, root: str, before: dt.date) -> DataFrame:
    """The log at ``log_path`` with what the batches delivered before a day added to it."""
    log = lake.read_events(spark, log_path).select(*schemas.FLAT_NAMES)
    added = os.path.join(root, "added")
    for day in sorted(sinks.list_partitions(spark, added, "batch")):
        if lake.as_date(day) < before:
            log = log.unionByName(lake.read_events(spark, sinks.partition_path(added, day, "batch")).select(*schemas.FLAT_NAMES))
    return log


def rows_not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct flat event rows that ``known`` lacks; of the known rows only fingerprints are shuffled."""
    same_types = known.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])
    marked, seen = (
        df.withColumns(dict(zip(("_a", "_b"), row_fingerprint(df, rows.columns)))) for df in (rows.distinct(), same_types)
    )
    return marked.join(seen.select("_a", "_b"), ["_a", "_b"], "left_anti").select(*rows.columns)


def _run_batch(
    spark: SparkSession, log_path: str, lines: DataFrame, verified: DataFrame, root: str, day: dt.date, depth: int, threshold: int
) -> None:
    parsed = raw.parse_lines(lines)
    sinks.write_date(raw.rejects(parsed), os.path.join(root, "rejects"), day, "batch")
    valid = raw.valid_events(parsed)
    touched = [r["date"] for r in valid.select("date").distinct().collect()]
    known = delivered_log(spark, log_path, root, day).where(F.col("date").isin(touched))
    fresh = raw.to_stored(rows_not_in(valid, known))
    fresh.write.mode("overwrite").parquet(sinks.partition_path(os.path.join(root, "added"), day, "batch"))
    log = delivered_log(spark, log_path, root, day + dt.timedelta(days=1))
    user_root = mart_path(root, "user_interests", depth)
    build_tag_candidates(log, verified, mart_path(root, "tag_candidates", depth), day, depth, threshold)
    build_user_interests(log, user_root, day, depth)
    build_connection_interests(log, verified, user_root, mart_path(root, "connection_interests", depth), day, depth)


def run_batches(
    spark: SparkSession, log_path: str, lines: DataFrame, verified: DataFrame, root: str, depth: int, threshold: int
) -> list[dt.date]:
    """Do the daily run of every batch in ``lines`` (``batch_date, event_type, line``), in order; return the run dates.

    A run merges its batch into the log, late lines in their own days, puts invalid
    lines aside and builds the three marts of its date.  A line that came before
    adds nothing.  Each finished run notes what it was made from: its own lines, the
    log, the verified tags and the runs before it.  Runs for which that still holds
    are skipped, so a stopped job goes on where it was, a new batch costs one run, and a
    change in an old batch repeats the runs from there on.
    """
    states = sinks.content_states(lines, "batch_date")
    state = f"{sinks.files_state(spark, log_path)} {sinks.content_state(verified)} {depth} {threshold}"
    days = sorted(lake.as_date(d) for d in states)
    for day in days:
        state = hashlib.sha1(f"{state} {day} {states[str(day)]}".encode()).hexdigest()
        done = sinks.partition_path(os.path.join(root, "journal"), day, "batch")
        if sinks.read_states(spark, done).get("run") != state:
            batch = lines.where(F.col("batch_date") == F.lit(day))
            _run_batch(spark, log_path, batch, verified, root, day, depth, threshold)
            sinks.write_states(spark, done, {"run": state})
    return days

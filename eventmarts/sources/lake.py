"""Reading the event log and the reference tables.

The curated log may be stored partitioned by ``date`` and ``event_type`` or as
plain Parquet files; either way the scans below are predicates on those two
columns, so Spark turns them into partition filters or Parquet row-group
filters and never reads days outside the window.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import schemas

# Names of the tables in a folder of Parquet tables.
FEED_EVENTS = "feed_events"
RAW_EVENT_LINES = "raw_event_lines"
RAW_EVENT_BATCHES = "raw_event_batches"
TAGS_VERIFIED = "tags_verified"
CITIES = "cities"
CITY_REGIONS = "city_regions"
USERS = "users"
CHANNELS = "channels"
CHANNEL_ADMINS = "channel_admins"
CHAT_GROUPS = "chat_groups"
REFERENCE_TABLES = (USERS, CHANNELS, CHANNEL_ADMINS, CHAT_GROUPS, TAGS_VERIFIED)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds ``<name>.parquet`` entries."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a reference table (or any table) of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def as_date(value: str | dt.date) -> dt.date:
    """Accept a run date as ``YYYY-MM-DD`` or as a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def flatten(events: DataFrame) -> DataFrame:
    """Lift every payload field of the stored log to a column of its own name.

    A frame that is already flat is returned unchanged.  Spark prunes the
    nested fields that later steps do not use.
    """
    if "event" not in events.columns:
        return events
    top = [c for c in ("event_type", "date", "ts", "lat", "lon") if c in events.columns]
    return events.select(*top, *[F.col(f"event.{n}").alias(n) for n in schemas.PAYLOAD_NAMES])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated log at ``path`` in flat form."""
    return flatten(spark.read.parquet(path))


def window_bounds(date: str | dt.date, depth: int) -> tuple[dt.date, dt.date]:
    """First and last day of the trailing window of ``depth`` days ending on ``date``."""
    if depth < 1:
        raise ValueError(f"a window needs at least one day, got depth={depth}")
    end = as_date(date)
    return end - dt.timedelta(days=depth - 1), end


def in_window(date: str | dt.date, depth: int, column: str = "date") -> Column:
    """Predicate: ``column`` lies in the trailing window."""
    start, end = window_bounds(date, depth)
    return F.col(column).between(F.lit(start), F.lit(end))


def scan_window(events: DataFrame, date: str | dt.date, depth: int, event_type: str | None = None) -> DataFrame:
    """Rows of one event type (or of all types) in the trailing window.

    Days without rows simply contribute nothing; ``depth`` below 1 is an error.
    """
    cond = in_window(date, depth)
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return events.where(cond)


def scan_window_all(events: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """Rows of every event type in the trailing window."""
    return scan_window(events, date, depth, None)


def scan_history(events: DataFrame, event_type: str | None = None, until: str | dt.date | None = None) -> DataFrame:
    """All history of one event type, up to and including ``until`` when given.

    The upper bound is what lets a backfill of an old date see only the data
    that existed then.
    """
    cond = F.lit(True)
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    if until is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(until)))
    return events.where(cond)


def scan_mart(spark: SparkSession, root: str, date: str | dt.date) -> DataFrame:
    """One date of a date-partitioned mart."""
    return spark.read.parquet(root).where(F.col("date") == F.lit(as_date(date)))


def acting_user() -> Column:
    """The user who acts in an event: author, reactor or subscriber, by type."""
    return (
        F.when(F.col("event_type") == "message", F.col("message_from"))
        .when(F.col("event_type") == "reaction", F.col("reaction_from"))
        .when(F.col("event_type") == "subscription", F.col("user"))
    )

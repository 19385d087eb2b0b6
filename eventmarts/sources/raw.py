"""Parsing the raw backend feed: one JSON object per line, one feed per event type.

A line is valid when it is a well-formed JSON object and its ``ts`` has the
form ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of up to six digits.
Fields other than ``ts``, ``lat``, ``lon`` and ``event`` are ignored; absent
fields are NULL.  Invalid lines are kept, with a reason, for a rejects table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.sources.lake import as_date

TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_lines(lines: DataFrame, feed_col: str = "event_type", line_col: str = "line") -> DataFrame:
    """Parse every line with the declared schema and give each a ``reason`` (NULL when valid).

    Returns the flat event columns (``date`` is the UTC day of ``ts``) plus
    ``feed``, ``raw`` and ``reason``.
    """
    line = F.col(line_col)
    # json_object_keys stops at the closing brace, so text after it is looked
    # for by putting the line inside an array and inside an object.
    well_formed = (
        F.json_object_keys(line).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"x":'), line, F.lit("}"))).isNotNull()
    )
    parsed = lines.select(
        F.col(feed_col).alias("feed"),
        F.col(line_col).alias("raw"),
        F.coalesce(well_formed, F.lit(False)).alias("_object"),
        F.from_json(F.col(line_col), schemas.RAW_LINE).alias("j"),
    )
    ts_text = F.col("j.ts")
    ts_ok = F.coalesce(ts_text.rlike(TS_PATTERN), F.lit(False))
    ts = F.when(ts_ok, ts_text.try_cast("timestamp_ntz"))
    reason: Column = (
        F.when(~F.col("_object"), "malformed_json")
        .when(ts_text.isNull(), "missing_ts")
        .when(~ts_ok | ts.isNull(), "bad_ts")
    )
    return parsed.select(
        F.col("feed").alias("event_type"),
        F.to_date(ts).alias("date"),
        ts.alias("ts"),
        F.col("j.lat").alias("lat"),
        F.col("j.lon").alias("lon"),
        *[F.col(f"j.event.{n}").alias(n) for n in schemas.PAYLOAD_NAMES],
        "feed",
        "raw",
        reason.alias("reason"),
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Distinct valid rows in flat form; a line delivered twice gives one row."""
    return parsed.where(F.col("reason").isNull()).select(*schemas.FLAT_NAMES).distinct()


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines: ``feed, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("feed", F.col("raw").alias("line"), "reason")


def events_of_day(parsed: DataFrame, date: str | dt.date) -> DataFrame:
    """Distinct valid rows whose ``ts`` falls on the UTC day ``date``."""
    return valid_events(parsed).where(F.col("date") == F.lit(as_date(date)))


def to_stored(flat: DataFrame) -> DataFrame:
    """Flat rows back into the stored layout with an ``event`` struct."""
    payload = F.struct(*[F.col(n).cast(t).alias(n) for n, t in schemas.PAYLOAD_FIELDS])
    return flat.select("event_type", "date", "ts", "lat", "lon", payload.alias("event"))

"""Data quality of the stored log: reports, validation and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.events import acting_user, row_fingerprint
from eventmarts.sources.lake import as_date

VALID_REACTIONS = ("like", "dislike")


def known_message_ids(events: DataFrame) -> DataFrame:
    """Distinct message ids of stored message rows, of any date."""
    return (
        events.where((F.col("event_type") == "message") & F.col("message_id").isNotNull())
        .select("message_id")
        .distinct()
    )


def _with_known_target(events: DataFrame) -> DataFrame:
    """Add ``known_target``: whether a reaction names a stored message.

    Only reactions with an id meet the de-duplicated ids, so each event row
    stays one row and rows without an id never pile up under one join key.
    """
    ids = known_message_ids(events).withColumn("known_target", F.lit(True))
    has_id = (F.col("event_type") == "reaction") & F.col("message_id").isNotNull()
    reactions = events.where(has_id).join(ids, "message_id", "left")
    reactions = reactions.withColumn("known_target", F.coalesce(F.col("known_target"), F.lit(False)))
    rest = events.where(~F.coalesce(has_id, F.lit(False))).withColumn("known_target", F.lit(False))
    return reactions.unionByName(rest)


def _odd_reaction() -> Column:
    return (F.col("event_type") == "reaction") & ~F.coalesce(F.col("reaction_type").isin(*VALID_REACTIONS), F.lit(False))


def _dangling() -> Column:
    return (F.col("event_type") == "reaction") & ~F.col("known_target")


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per day and event type: rows, repeated rows, missing coordinates and actors,
    odd reaction types and reactions to unknown messages.

    Repeats are found by grouping rows on a 128-bit fingerprint of their whole
    content rather than on the content itself, so the shuffle moves a few
    dozen bytes per row instead of every message body.  Identical rows share
    all flags, so each distinct row is carried with its multiplicity.
    """
    checked = _with_known_target(events)
    h1, h2 = row_fingerprint(checked, schemas.FLAT_NAMES)
    flags = checked.select(
        "date",
        "event_type",
        h1.alias("h1"),
        h2.alias("h2"),
        (F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coords"),
        acting_user().isNull().alias("no_actor"),
        _odd_reaction().alias("odd"),
        _dangling().alias("dangling"),
    )
    grouped = flags.groupBy("date", "event_type", "h1", "h2").agg(
        F.count("*").alias("n"),
        F.max("no_coords").alias("no_coords"),
        F.max("no_actor").alias("no_actor"),
        F.max("odd").alias("odd"),
        F.max("dangling").alias("dangling"),
    )

    def rows_where(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).cast("bigint")

    return grouped.groupBy("date", "event_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("duplicate_rows"),
        rows_where("no_coords").alias("null_coordinates"),
        rows_where("no_actor").alias("missing_actor"),
        rows_where("odd").alias("odd_reaction_type"),
        rows_where("dangling").alias("dangling_reactions"),
    )


def rejection_reason() -> Column:
    """The first payload rule a row breaks, or NULL when it breaks none.

    Needs ``known_target`` (see ``validate_events``).
    """
    actor = acting_user()
    is_msg_or_reaction = F.col("event_type").isin("message", "reaction")
    no_target = (is_msg_or_reaction & F.col("message_id").isNull()) | (
        (F.col("event_type") == "subscription") & F.col("subscription_channel").isNull()
    )
    half = F.col("lat").isNull() != F.col("lon").isNull()
    out_of_range = (~F.col("lat").between(-90, 90)) | (~F.col("lon").between(-180, 180))
    return (
        F.when(actor.isNull(), "no_actor")
        .when(no_target, "no_target")
        .when(_odd_reaction(), "bad_reaction_type")
        .when(_dangling(), "dangling_reaction")
        .when(half, "half_coordinates")
        .when(F.coalesce(out_of_range, F.lit(False)), "out_of_range")
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Every row of the log with ``reason``: the first rule it breaks, NULL if it passes."""
    checked = _with_known_target(events)
    return checked.withColumn("reason", rejection_reason()).select(*schemas.FLAT_NAMES, "reason")


def deduplicate_day(events: DataFrame, date: str | dt.date) -> DataFrame:
    """The distinct rows of one stored day, every column compared."""
    return events.where(F.col("date") == F.lit(as_date(date))).select(*schemas.FLAT_NAMES).distinct()

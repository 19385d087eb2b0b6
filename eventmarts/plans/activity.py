"""Activity reports: who is active, when, and how much.

All are aggregates over the flat log.  Counts include repeated rows unless a
report says otherwise; the acting user of a row is its author, reactor or
subscriber by event type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.events import acting_user, week_start
from eventmarts.sources.lake import as_date, in_window


def with_actor(events: DataFrame) -> DataFrame:
    """Add the acting user as ``actor``."""
    return events.withColumn("actor", acting_user())


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day: distinct acting users and rows of each event type."""
    rows = with_actor(events)
    return rows.groupBy("date").agg(
        F.count_distinct("actor").alias("active_users"),
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
    )


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and day: messages, reactions, subscriptions and tags used."""
    rows = with_actor(events).where(F.col("actor").isNotNull())
    tag_count = F.when(
        F.col("event_type") == "message",
        F.coalesce(F.size(F.filter(F.col("tags"), lambda t: t.isNotNull())), F.lit(0)),
    ).otherwise(0)
    return rows.groupBy(F.col("actor").alias("user_id"), "date").agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.sum(tag_count).cast("bigint").alias("tags_used"),
    )


def top_active_users_daily(events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` most active users, with their share of the day's attributed rows.

    Users are counted per day first; the ranking then runs over one row per
    user and day and keeps ``k`` per day before the final shuffle.
    """
    rows = with_actor(events).where(F.col("actor").isNotNull())
    per_user = rows.groupBy("date", F.col("actor").alias("user_id")).agg(F.count("*").alias("events"))
    totals = rows.groupBy("date").agg(F.count("*").alias("total"))
    w = Window.partitionBy("date").orderBy(F.col("events").desc(), F.col("user_id").asc())
    top = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "date").select(
        "date",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / F.col("total")).alias("share"),
    )


def dormant_users(events: DataFrame, users: DataFrame, date: str | dt.date, depth: int = 28) -> DataFrame:
    """Users active before the trailing window but not in it, with their last activity and status."""
    rows = with_actor(events).where(F.col("actor").isNotNull())
    start = F.lit(as_date(date) - dt.timedelta(days=depth - 1))
    recent = in_window(date, depth)
    per_user = rows.groupBy(F.col("actor").alias("user_id")).agg(
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(F.col("date") < start).alias("earlier"),
        F.count_if(recent).alias("recent"),
    )
    dormant = per_user.where((F.col("earlier") > 0) & (F.col("recent") == 0))
    status = users.select("user_id", "status").dropDuplicates(["user_id"])
    return dormant.join(status, "user_id", "left").select("user_id", "last_ts", "events", "status")


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last activity, active days and rows."""
    rows = with_actor(events).where(F.col("actor").isNotNull())
    return rows.groupBy(F.col("actor").alias("user_id")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("date").alias("active_days"),
        F.count("*").alias("events"),
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Activity is reduced to distinct ``(user, week)`` rows first; a user's cohort
    is their least week, found by an aggregate, not a window.
    """
    rows = with_actor(events).where(F.col("actor").isNotNull())
    weeks = rows.select(F.col("actor").alias("user_id"), week_start("date").alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active = weeks.join(cohort, "user_id").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = active.groupBy("cohort_week", "weeks_since").agg(F.count("*").alias("active_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "cohort_size", "active_users")


def message_reaction_summary(events: DataFrame) -> DataFrame:
    """Per stored message: likes, dislikes, other reactions, reactors and first reaction time.

    Reactions are aggregated per message id before the join with the message
    ids, so the join moves one row per message.
    """
    ids = events.where((F.col("event_type") == "message") & F.col("message_id").isNotNull()).select("message_id").distinct()
    reactions = events.where((F.col("event_type") == "reaction") & F.col("message_id").isNotNull())
    per_msg = reactions.groupBy("message_id").agg(
        F.count_if(F.col("reaction_type") == "like").alias("likes"),
        F.count_if(F.col("reaction_type") == "dislike").alias("dislikes"),
        F.count_if(~F.coalesce(F.col("reaction_type").isin("like", "dislike"), F.lit(False))).alias("other_reactions"),
        F.count_distinct("reaction_from").alias("reactors"),
        F.min("ts").alias("first_reaction_ts"),
    )
    out = ids.join(per_msg, "message_id", "left")
    return out.fillna(0, ["likes", "dislikes", "other_reactions", "reactors"]).select(
        "message_id", "likes", "dislikes", "other_reactions", "reactors", "first_reaction_ts"
    )


def message_days(events: DataFrame) -> DataFrame:
    """``message_id, day``: the least date among a message's stored rows."""
    msgs = events.where((F.col("event_type") == "message") & F.col("message_id").isNotNull())
    return msgs.groupBy("message_id").agg(F.min("date").alias("day"))


def top_liked_messages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the ``k`` messages written that day with the most likes."""
    likes = (
        events.where((F.col("event_type") == "reaction") & (F.col("reaction_type") == "like") & F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.count("*").alias("likes"))
    )
    liked = likes.join(message_days(events), "message_id")
    w = Window.partitionBy("day").orderBy(F.col("likes").desc(), F.col("message_id").asc())
    top = liked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("day").alias("date"), F.col("rank").cast("int").alias("rank"), "message_id", "likes")


def contact_graph_edges(events: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """Undirected private-message pairs in the window with message volume each way."""
    pm = events.where(
        (F.col("event_type") == "message")
        & in_window(date, depth)
        & F.col("message_from").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("message_from") != F.col("message_to"))
    )
    a = F.least("message_from", "message_to")
    b = F.greatest("message_from", "message_to")
    return pm.groupBy(a.alias("user_a"), b.alias("user_b")).agg(
        F.count_if(F.col("message_from") < F.col("message_to")).alias("a_to_b"),
        F.count_if(F.col("message_from") > F.col("message_to")).alias("b_to_a"),
        F.max("ts").alias("last_ts"),
    )

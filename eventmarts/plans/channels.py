"""Channel and group-chat reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.events import explode_tags, week_start
from eventmarts.plans.tags import verified_tag_list
from eventmarts.sources.lake import as_date, in_window, scan_history, scan_window


def subscription_pairs(events: DataFrame, date: str | dt.date | None = None) -> DataFrame:
    """Subscription rows naming a user and a channel, as ``user_id, channel_id, date``; repeats kept."""
    subs = scan_history(events, "subscription", date).where(
        F.col("user").isNotNull() & F.col("subscription_channel").isNotNull()
    )
    return subs.select(F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel_id"), "date")


def channel_subscriber_counts(events: DataFrame, channels: DataFrame, date: str | dt.date) -> DataFrame:
    """Per channel up to ``date``: distinct subscribers, subscription rows and distinct posts.

    Channels come from the channel table and from any channel named in the
    log; channels without activity get zeros.
    """
    upto = scan_history(events, None, date)
    subs = upto.where((F.col("event_type") == "subscription") & F.col("subscription_channel").isNotNull())
    sub_counts = subs.groupBy(F.col("subscription_channel").alias("channel_id")).agg(
        F.count_distinct("user").alias("subscribers"), F.count("*").alias("subscription_rows")
    )
    posts = upto.where((F.col("event_type") == "message") & F.col("message_channel_to").isNotNull())
    post_counts = posts.groupBy(F.col("message_channel_to").alias("channel_id")).agg(
        F.count_distinct("message_id").alias("posts")
    )
    known = channels.select("channel_id").distinct()
    ids = known.unionByName(sub_counts.select("channel_id")).unionByName(post_counts.select("channel_id")).distinct()
    out = ids.join(sub_counts, "channel_id", "left").join(post_counts, "channel_id", "left")
    return out.fillna(0, ["subscribers", "subscription_rows", "posts"]).select(
        "channel_id", "subscribers", "subscription_rows", "posts"
    )


def channel_subscription_growth_daily(events: DataFrame) -> DataFrame:
    """Per channel and day: first-time subscribers and the running count of distinct subscribers.

    Each ``(user, channel)`` pair is reduced to its first date by an aggregate;
    the running total is a window over one row per channel and day.
    """
    firsts = subscription_pairs(events).groupBy("user_id", "channel_id").agg(F.min("date").alias("date"))
    daily = firsts.groupBy("channel_id", "date").agg(F.count("*").alias("new_subscribers"))
    w = Window.partitionBy("channel_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("total_subscribers", F.sum("new_subscribers").over(w).cast("bigint"))


def channel_verified_tag_counts(events: DataFrame, verified: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """Per channel and verified tag in the window: uses and distinct posts carrying it."""
    posts = scan_window(events, date, depth, "message").where(F.col("message_channel_to").isNotNull())
    tags = explode_tags(posts, F.col("message_channel_to").alias("channel_id"), "message_id")
    tags = tags.join(verified_tag_list(verified), "tag", "left_semi")
    return tags.groupBy("channel_id", "tag").agg(
        F.count("*").alias("uses"), F.count_distinct("message_id").alias("posts")
    )


def channel_engagement_weekly(events: DataFrame) -> DataFrame:
    """Per channel and week: posts, tagged posts, and the likes and dislikes they received.

    A post is a distinct message id sent to a channel, placed in the week of
    its earliest stored row.  Reactions are counted per message id before they
    meet the posts.
    """
    rows = events.where((F.col("event_type") == "message") & F.col("message_channel_to").isNotNull())
    has_tag = F.exists(F.col("tags"), lambda t: t.isNotNull())
    posts = rows.groupBy("message_id", F.col("message_channel_to").alias("channel_id")).agg(
        F.min("date").alias("first_date"), F.max(F.coalesce(has_tag, F.lit(False)).cast("int")).alias("tagged")
    )
    reactions = events.where(
        (F.col("event_type") == "reaction") & F.col("message_id").isNotNull() & F.col("reaction_type").isin("like", "dislike")
    )
    per_msg = reactions.groupBy("message_id").agg(
        F.count_if(F.col("reaction_type") == "like").alias("likes"),
        F.count_if(F.col("reaction_type") == "dislike").alias("dislikes"),
    )
    joined = posts.join(per_msg, "message_id", "left")
    return joined.groupBy("channel_id", week_start("first_date").alias("week")).agg(
        F.count("*").alias("posts"),
        F.sum("tagged").cast("bigint").alias("tagged_posts"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes"),
        F.coalesce(F.sum("dislikes"), F.lit(0)).cast("bigint").alias("dislikes"),
    )


def channel_admin_activity(events: DataFrame, admins: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """Per channel administrator: posts to their channel in the window and the last one's time."""
    posts = events.where(
        (F.col("event_type") == "message")
        & in_window(date, depth)
        & F.col("message_channel_to").isNotNull()
        & F.col("message_from").isNotNull()
    )
    per_author = posts.groupBy(F.col("message_channel_to").alias("channel_id"), F.col("message_from").alias("user_id")).agg(
        F.count("*").alias("posts"), F.max("ts").alias("last_post_ts")
    )
    out = admins.select("channel_id", "user_id", "role").join(per_author, ["channel_id", "user_id"], "left")
    return out.fillna(0, ["posts"]).select("channel_id", "user_id", "role", "posts", "last_post_ts")


def group_activity_weekly(events: DataFrame) -> DataFrame:
    """Per group chat and week: messages and distinct authors."""
    rows = events.where((F.col("event_type") == "message") & F.col("message_group").isNotNull())
    return rows.groupBy(F.col("message_group").alias("group_id"), week_start("date").alias("week")).agg(
        F.count("*").alias("messages"), F.count_distinct("message_from").alias("authors")
    )


def channel_tag_trends_weekly(events: DataFrame, verified: DataFrame, date: str | dt.date) -> DataFrame:
    """Per channel, Monday week and verified tag: uses that week and the week before.

    Weekly counts are aggregated once; each is then also filed under the next
    week as its previous-week figure, and one aggregate lines the two up, so
    no self-join is needed.  Weeks run up to the week of ``date``.
    """
    posts = scan_history(events, "message", date).where(F.col("message_channel_to").isNotNull())
    tags = explode_tags(posts, F.col("message_channel_to").alias("channel_id"), "date")
    tags = tags.join(verified_tag_list(verified), "tag", "left_semi")
    weekly = tags.groupBy("channel_id", week_start("date").alias("week"), "tag").agg(F.count("*").alias("uses"))
    this = weekly.select("channel_id", "week", "tag", "uses", F.lit(0).cast("bigint").alias("prev_uses"))
    prev = weekly.select(
        "channel_id", F.date_add("week", 7).alias("week"), "tag", F.lit(0).cast("bigint").alias("uses"), F.col("uses").alias("prev_uses")
    ).where(F.col("week") <= week_start(F.lit(as_date(date))))
    both = this.unionByName(prev)
    return both.groupBy("channel_id", "week", "tag").agg(
        F.sum("uses").cast("bigint").alias("uses"), F.sum("prev_uses").cast("bigint").alias("prev_uses")
    )

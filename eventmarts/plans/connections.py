"""Connection interests: what a user's contacts and subscribed channels like.

Contact interests let each private-message contact vote, slot by slot, with
their own like and dislike slots from the user-interests mart of the same
date.  Subscription interests sum the verified tags of recent channel posts
over the channels a user subscribes to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.events import channel_posts, channel_subscriptions, explode_tags, private_messages
from eventmarts.operators.products import top_products
from eventmarts.operators.ranking import group_mode, ranks_to_columns, slots, top_k
from eventmarts.plans.interests import DISLIKE_SLOTS, LIKE_SLOTS
from eventmarts.plans.tags import verified_tag_list
from eventmarts.sources.lake import as_date, scan_history, scan_window

VOTED_SLOTS = LIKE_SLOTS + DISLIKE_SLOTS
DIRECT_SLOTS = [f"direct_{s}" for s in VOTED_SLOTS]
SUB_SLOTS = slots("sub_verified")


def contact_edges(messages: DataFrame, per_direction: bool = False) -> DataFrame:
    """``(user_id, contact_id)`` rows: whom each user wrote to or heard from.

    By default each other user is one contact, however many messages went
    either way, and a message to oneself makes no contact.  With
    ``per_direction`` the outgoing and incoming pairs are deduplicated
    separately and kept side by side, so a two-way contact appears twice and a
    self-message makes the user their own contact twice.
    """
    pm = private_messages(messages).select("message_from", "message_to")
    if per_direction:
        out = pm.distinct().select(F.col("message_from").alias("user_id"), F.col("message_to").alias("contact_id"))
        inc = pm.distinct().select(F.col("message_to").alias("user_id"), F.col("message_from").alias("contact_id"))
        return out.unionByName(inc)
    pm = pm.where(F.col("message_from") != F.col("message_to"))
    out = pm.select(F.col("message_from").alias("user_id"), F.col("message_to").alias("contact_id"))
    inc = pm.select(F.col("message_to").alias("user_id"), F.col("message_from").alias("contact_id"))
    return out.unionByName(inc).distinct()


def contact_interests(
    events: DataFrame,
    profiles: DataFrame,
    date: str | dt.date,
    depth: int,
    per_direction: bool = False,
) -> DataFrame:
    """For each like and dislike slot, the commonest value among the user's contacts.

    ``profiles`` is the user-interests mart of the run date.  Each slot is a
    separate vote, so one tag may fill several slots; ties go to the greatest
    tag.  A user whose contacts have no profile still gets a row of NULLs.
    """
    edges = contact_edges(scan_window(events, date, depth, "message"), per_direction)
    votes = profiles.select(F.col("user_id").alias("contact_id"), *VOTED_SLOTS)
    joined = edges.join(votes, "contact_id", "left")
    moded = group_mode(joined, ["user_id"], VOTED_SLOTS)
    return moded.select("user_id", *[F.col(s).alias(f"direct_{s}") for s in VOTED_SLOTS])


def channel_tag_counts(events: DataFrame, verified: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """``(channel_id, tag, count)``: uses of verified tags in recent channel posts."""
    posts = channel_posts(scan_window(events, date, depth, "message"))
    tags = explode_tags(posts, F.col("message_channel_to").alias("channel_id"))
    return tags.join(verified_tag_list(verified), "tag", "left_semi").groupBy("channel_id", "tag").count()


def _summed_tags(subs: DataFrame, counts: DataFrame, k: int, within: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """``(*within, user_id, rank, tag)``: the ``k`` tags used most in all channels of a user together."""
    links = subs.select(*within, F.col("user_id").alias("row"), F.col("channel_id").alias("key"), F.lit(1).alias("weight"))
    values = counts.select(*within, F.col("channel_id").alias("key"), F.col("tag").alias("col"), F.col("count").alias("value"))
    return top_products(links, values, k, within, parts=parts).select(*within, F.col("row").alias("user_id"), "rank", F.col("col").alias("tag"))


def subscription_interests(
    events: DataFrame,
    verified: DataFrame,
    date: str | dt.date,
    depth: int,
    k: int = 3,
    per_channel: bool = False,
    as_of: bool = True,
) -> DataFrame:
    """Top verified tags across the recent posts of the channels a user subscribes to.

    By default a user's distinct channels are summed per tag before ranking.
    With ``per_channel`` the channel/tag counts are ranked as they are, one
    candidate per subscription row (repeats kept), so one tag may fill several
    slots.  Subscriptions of any age count, up to ``date`` when ``as_of``.
    Tags are counted per channel before they meet the subscribers.
    """
    counts = channel_tag_counts(events, verified, date, depth)
    subs = channel_subscriptions(scan_history(events, "subscription", date if as_of else None))
    if not per_channel:
        subs = subs.distinct()
    if per_channel:
        ranked = top_k(subs.join(counts, "channel_id").select("user_id", "tag", "count"), ["user_id"], k)
    else:
        # Each part gets the counts of nearly all channels, so there are only as many as keep the cluster busy.
        ranked = _summed_tags(subs, counts, k, parts=2 * events.sparkSession.sparkContext.defaultParallelism)
    wide = ranks_to_columns(ranked, "user_id", None, k)
    return wide.select("user_id", *[F.col(f"tag_top_{i}").alias(f"sub_verified_tag_top_{i}") for i in range(1, k + 1)])


def connection_interests(
    events: DataFrame,
    profiles: DataFrame,
    verified: DataFrame,
    date: str | dt.date,
    depth: int,
    per_direction: bool = False,
    per_channel: bool = False,
    as_of: bool = True,
) -> DataFrame:
    """Contact and subscription interests in one row per user, stamped with the date.

    A user appears when they have a contact or at least one subscription slot.
    """
    contacts = contact_interests(events, profiles, date, depth, per_direction)
    subs = subscription_interests(events, verified, date, depth, 3, per_channel, as_of)
    merged = contacts.join(subs, "user_id", "full_outer")
    return merged.select("user_id", F.lit(as_date(date)).alias("date"), *DIRECT_SLOTS, *SUB_SLOTS)


def _fan_out(df: DataFrame, lo: dt.date, hi: dt.date, depth: int) -> DataFrame:
    """Copy each row of day ``date`` to the run dates in ``[lo, hi]`` whose window holds it."""
    start = F.greatest(F.col("date"), F.lit(lo))
    end = F.least(F.date_add("date", depth - 1), F.lit(hi))
    dates = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return df.select(F.explode(dates).alias("run_date"), *[c for c in df.columns if c != "date"])


def connection_interests_range(
    events: DataFrame,
    profiles: DataFrame,
    verified: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    depth: int,
    k: int = 3,
) -> DataFrame:
    """The connection-interests mart of every run date from ``first`` to ``last``, in one pass.

    ``profiles`` is the user-interests mart holding those dates.  Each day's
    distinct contact pairs and channel tag counts are copied to the run dates
    whose window holds the day (``depth`` copies at most); a subscription
    counts for run dates on or after its first day.  Every date then gets
    exactly what ``connection_interests`` gives for it alone.
    """
    lo, hi = as_date(first), as_date(last)
    if depth < 1:
        raise ValueError(f"a window needs at least one day, got depth={depth}")
    span_start = lo - dt.timedelta(days=depth - 1)
    msgs = events.where((F.col("event_type") == "message") & F.col("date").between(F.lit(span_start), F.lit(hi)))
    pm = private_messages(msgs).where(F.col("message_from") != F.col("message_to"))
    pairs = pm.select("date", F.col("message_from").alias("user_id"), F.col("message_to").alias("contact_id")).unionByName(
        pm.select("date", F.col("message_to").alias("user_id"), F.col("message_from").alias("contact_id"))
    ).distinct()
    edges = _fan_out(pairs, lo, hi, depth).distinct()
    votes = profiles.select(F.col("date").alias("run_date"), F.col("user_id").alias("contact_id"), *VOTED_SLOTS)
    contacts = group_mode(edges.join(votes, ["run_date", "contact_id"], "left"), ["run_date", "user_id"], VOTED_SLOTS).select(
        "run_date", "user_id", *[F.col(s).alias(f"direct_{s}") for s in VOTED_SLOTS]
    )

    tags = explode_tags(channel_posts(msgs), "date", F.col("message_channel_to").alias("channel_id"))
    per_day = tags.join(verified_tag_list(verified), "tag", "left_semi").groupBy("date", "channel_id", "tag").count()
    counts = _fan_out(per_day, lo, hi, depth).groupBy("run_date", "channel_id", "tag").agg(F.sum("count").alias("count"))
    first_sub = (
        scan_history(events, "subscription", hi)
        .where(F.col("user").isNotNull() & F.col("subscription_channel").isNotNull())
        .groupBy(F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel_id"))
        .agg(F.min("date").alias("since"))
    )
    held = F.sequence(F.greatest("since", F.lit(lo)), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    subs = first_sub.select(F.explode(held).alias("run_date"), "user_id", "channel_id")
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = _summed_tags(subs, counts, k, ["run_date"], parts=max(4, partitions // 16))  # of each date
    subscribed = ranks_to_columns(ranked, ["run_date", "user_id"], None, k).select(
        "run_date", "user_id", *[F.col(f"tag_top_{i}").alias(f"sub_verified_tag_top_{i}") for i in range(1, k + 1)]
    )
    merged = contacts.join(subscribed, ["run_date", "user_id"], "full_outer")
    return merged.select("user_id", F.col("run_date").alias("date"), *DIRECT_SLOTS, *SUB_SLOTS)

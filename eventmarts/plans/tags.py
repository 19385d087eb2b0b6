"""Tag marts: candidates for verification and tag usage over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.events import explode_tags
from eventmarts.sources.lake import as_date, in_window, scan_window


def verified_tag_list(verified: DataFrame) -> DataFrame:
    """The distinct verified tags; a tag listed twice counts once."""
    return verified.select("tag").where(F.col("tag").isNotNull()).distinct()


def tag_author_pairs(messages: DataFrame) -> DataFrame:
    """``(tag, user_id)`` for every non-NULL tag of a message with a known author."""
    return explode_tags(messages.where(F.col("message_from").isNotNull()), F.col("message_from").alias("user_id"))


def tag_candidates(
    events: DataFrame,
    verified: DataFrame,
    date: str | dt.date,
    depth: int,
    threshold: int,
) -> DataFrame:
    """Unverified tags used by at least ``threshold`` distinct authors in the window.

    Distinct authors are counted with a two-level aggregate (first per tag and
    author, then per tag), so a dominant tag is spread over many tasks.
    Verified tags are removed by an anti join on the exact tag bytes.
    """
    messages = scan_window(events, date, depth, "message")
    pairs = tag_author_pairs(messages).join(verified_tag_list(verified), "tag", "left_anti")
    counts = pairs.groupBy("tag").agg(F.count_distinct("user_id").alias("suggested_count"))
    return counts.where(F.col("suggested_count") >= F.lit(threshold))


def tag_candidate_history(
    events: DataFrame,
    verified: DataFrame,
    first_date: str | dt.date,
    last_date: str | dt.date,
    depth: int,
    threshold: int,
) -> DataFrame:
    """``tag_candidates`` for every run date from ``first_date`` to ``last_date``.

    Rather than re-reading the window once per date, each distinct
    ``(day, tag, author)`` is fanned out to the run dates whose window holds that
    day (``depth`` copies at most), and one aggregate counts every date at once.
    """
    first, last = as_date(first_date), as_date(last_date)
    if depth < 1:
        raise ValueError(f"a window needs at least one day, got depth={depth}")
    span = in_window(last, (last - first).days + depth)
    messages = events.where((F.col("event_type") == "message") & span)
    daily = (
        explode_tags(messages.where(F.col("message_from").isNotNull()), "date", F.col("message_from").alias("user_id"))
        .join(verified_tag_list(verified), "tag", "left_anti")
        .distinct()
    )
    offsets = F.sequence(F.lit(0), F.lit(depth - 1))
    fanned = daily.select(
        F.explode(F.transform(offsets, lambda o: F.date_add(F.col("date"), o))).alias("run_date"),
        "tag",
        "user_id",
    ).where(F.col("run_date").between(F.lit(first), F.lit(last)))
    counts = fanned.groupBy("run_date", "tag").agg(F.count_distinct("user_id").alias("suggested_count"))
    return counts.where(F.col("suggested_count") >= F.lit(threshold)).select(
        F.col("run_date").alias("date"), "tag", "suggested_count"
    )


def daily_tag_usage(events: DataFrame) -> DataFrame:
    """Per day and tag: uses, distinct authors and distinct messages."""
    tags = explode_tags(events.where(F.col("event_type") == "message"), "date", "message_from", "message_id")
    return tags.groupBy("date", "tag").agg(
        F.count("*").alias("uses"),
        F.count_distinct("message_from").alias("authors"),
        F.count_distinct("message_id").alias("messages"),
    )


def tag_trend(events: DataFrame, date: str | dt.date, days: int = 7) -> DataFrame:
    """Tag uses and authors in the ``days`` ending on ``date`` against the ``days`` before."""
    end = as_date(date)
    this_start = end - dt.timedelta(days=days - 1)
    prev_start = this_start - dt.timedelta(days=days)
    messages = events.where((F.col("event_type") == "message") & F.col("date").between(F.lit(prev_start), F.lit(end)))
    tags = explode_tags(messages, "date", "message_from").withColumn("this_week", F.col("date") >= F.lit(this_start))
    this_author = F.when(F.col("this_week"), F.col("message_from"))
    prev_author = F.when(~F.col("this_week"), F.col("message_from"))
    return tags.groupBy("tag").agg(
        F.count_if(F.col("this_week")).alias("uses_this_week"),
        F.count_if(~F.col("this_week")).alias("uses_prev_week"),
        F.count_distinct(this_author).alias("authors_this_week"),
        F.count_distinct(prev_author).alias("authors_prev_week"),
    )


def verified_tag_usage_share(events: DataFrame, verified: DataFrame) -> DataFrame:
    """Per day: tag uses, uses of verified tags and their share."""
    tags = explode_tags(events.where(F.col("event_type") == "message"), "date")
    marked = tags.join(
        verified_tag_list(verified).withColumn("verified", F.lit(True)), "tag", "left"
    )
    out = marked.groupBy("date").agg(
        F.count("*").alias("tag_uses"),
        F.count_if(F.col("verified").isNotNull()).alias("verified_uses"),
    )
    return out.withColumn("verified_share", F.col("verified_uses") / F.col("tag_uses"))


def tag_candidates_scaled(
    events: DataFrame,
    verified: DataFrame,
    date: str | dt.date,
    depth: int,
    share: float,
) -> DataFrame:
    """Unverified tags used by at least ``share`` of the window's active authors.

    The threshold is ``ceil(share * authors)``, at least 1, where ``authors``
    counts distinct non-NULL authors of messages in the window.  It is a
    scalar subquery inside the plan, so the same job works on a sample of the
    log and on all of it.  Returns ``tag, suggested_count, threshold``.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    messages = scan_window(events, date, depth, "message")
    authors = messages.where(F.col("message_from").isNotNull()).agg(F.count_distinct("message_from").alias("n"))
    threshold = F.greatest(F.lit(1), F.ceil(F.lit(share) * authors.scalar())).cast("bigint")
    pairs = tag_author_pairs(messages).join(verified_tag_list(verified), "tag", "left_anti")
    counts = pairs.groupBy("tag").agg(F.count_distinct("user_id").alias("suggested_count"))
    scored = counts.withColumn("threshold", threshold)
    return scored.where(F.col("suggested_count") >= F.col("threshold"))

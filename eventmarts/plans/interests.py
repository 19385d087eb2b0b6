"""User interests: each user's top posted, liked and disliked tags.

Posts are the tagged messages a user wrote in the window.  Reactions must lie
in the window, but the message reacted to may be of any age up to the run date,
so reactions are joined to the whole message history.  Posts, likes and
dislikes are counted in one frame of ``(run_date, user_id, signal, tag)`` rows,
ranked once and laid out as slot columns by one aggregate.

Several run dates are computed in one pass: each post, and each matched
reaction, is copied to the run dates whose window holds it (at most ``depth``
copies), so a month of daily marts costs one join and one aggregate instead of
one of each per date.  A matched reaction only counts for run dates on or after
the day of the message it matched, so no date sees later data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.events import explode_tags
from eventmarts.operators.ranking import rank_large_groups, ranks_to_columns, slots, top_k
from eventmarts.sources.lake import as_date, scan_history

SIGNALS = {"post": "post", "like": "like", "dislike": "dislike"}
POST_SLOTS = slots("post")
LIKE_SLOTS = slots("like")
DISLIKE_SLOTS = slots("dislike")
INTEREST_SLOTS = POST_SLOTS + LIKE_SLOTS + DISLIKE_SLOTS


def _bounds(first: str | dt.date, last: str | dt.date, depth: int) -> tuple[dt.date, dt.date, dt.date]:
    if depth < 1:
        raise ValueError(f"a window needs at least one day, got depth={depth}")
    lo, hi = as_date(first), as_date(last)
    if lo > hi:
        raise ValueError("first run date is after the last")
    return lo - dt.timedelta(days=depth - 1), lo, hi


def _per_run_date(uses: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Count uses ``(user_id, signal, tag, begin, until)`` for each run date from ``begin`` to ``until``.

    Uses are brought together by user before they are copied to their run dates, so
    neither the copies nor their counts, ranks and slots are shuffled again.
    """
    if as_date(first) == as_date(last):
        return uses.groupBy("user_id", "signal", "tag").count().withColumn("run_date", F.lit(as_date(first)))
    partitions = int(uses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = uses.where("begin <= until").repartition(partitions, "user_id").groupBy("user_id", "signal", "tag", "begin", "until").count()
    dates = F.explode(F.sequence("begin", "until", F.expr("INTERVAL 1 DAY"))).alias("run_date")
    return counts.select(dates, "user_id", "signal", "tag", "count").groupBy("run_date", "user_id", "signal", "tag").agg(F.sum("count").alias("count"))


def _post_uses(events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int) -> DataFrame:
    start, lo, hi = _bounds(first, last, depth)
    posts = events.where(
        (F.col("event_type") == "message")
        & F.col("date").between(F.lit(start), F.lit(hi))
        & F.col("message_from").isNotNull()
    )
    until = F.least(F.date_add("date", depth - 1), F.lit(hi)).alias("until")
    return explode_tags(posts, F.col("message_from").alias("user_id"), F.lit("post").alias("signal"), F.greatest("date", F.lit(lo)).alias("begin"), until)


def post_tag_counts(events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int) -> DataFrame:
    """``(run_date, user_id, signal='post', tag, count)``: tag uses in the user's own messages."""
    return _per_run_date(_post_uses(events, first, last, depth), first, last)


def _reaction_uses(events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int, as_of: bool) -> DataFrame:
    start, lo, hi = _bounds(first, last, depth)
    reactions = events.where(
        (F.col("event_type") == "reaction")
        & F.col("date").between(F.lit(start), F.lit(hi))
        & F.col("reaction_from").isNotNull()
        & F.col("message_id").isNotNull()
    ).select(
        F.col("reaction_from").alias("user_id"),
        F.when(F.col("reaction_type").isin("like", "dislike"), F.col("reaction_type")).alias("signal"),
        "message_id",
        F.col("date").alias("reaction_date"),
    )
    history = scan_history(events, "message", hi if as_of else None)
    messages = history.where(F.col("message_id").isNotNull() & (F.size("tags") > 0)).select(
        "message_id", F.col("date").alias("message_date"), "tags"
    )
    begin = F.greatest("reaction_date", F.lit(lo), *(["message_date"] if as_of else []))
    until = F.least(F.date_add("reaction_date", depth - 1), F.lit(hi))
    return explode_tags(reactions.join(messages, "message_id"), "user_id", "signal", begin.alias("begin"), until.alias("until"))


def reaction_tag_counts(
    events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int, as_of: bool = True
) -> DataFrame:
    """``(run_date, user_id, signal, tag, count)`` for reactions in each window.

    Each reaction matches every stored row of the message it names; with
    ``as_of`` a match counts only for run dates on or after that row's date.
    Only the id, date and tags of the history are read, untagged messages are
    dropped before the join and tags are exploded after it.  The
    signal is ``like`` or ``dislike``, and NULL for every other reaction type.
    """
    return _per_run_date(_reaction_uses(events, first, last, depth, as_of), first, last)


def signal_counts(
    events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int, as_of: bool = True
) -> DataFrame:
    """Posts and reactions of every type as ``(run_date, user_id, signal, tag, count)``."""
    uses = _post_uses(events, first, last, depth).unionByName(_reaction_uses(events, first, last, depth, as_of))
    return _per_run_date(uses, first, last).select("run_date", "user_id", "signal", "tag", "count")


def user_tag_signal_counts(events: DataFrame, date: str | dt.date, depth: int) -> DataFrame:
    """Every ``(user_id, signal, tag)`` count for posts, likes and dislikes, with its rank.

    Ranks cover all of a user's tags, not just the top few, so a very active
    account's groups are ranked in slices across tasks.
    """
    counts = signal_counts(events, date, date, depth).where(F.col("signal").isin(list(SIGNALS)))
    ranked = rank_large_groups(counts, ["user_id", "signal"], [F.col("count").desc(), F.col("tag").desc()])
    return ranked.select("user_id", "signal", "tag", "count", F.col("rank").cast("int").alias("rank"))


def interests_from_counts(counts: DataFrame, signals: dict[str, str], k: int = 3) -> DataFrame:
    """Rank counts per run date, user and signal and lay the top ``k`` out as slot columns.

    Every user with any count gets a row, even when all their counts are under
    a signal that has no slots (an unknown reaction type).
    """
    ranked = top_k(counts, ["run_date", "user_id", "signal"], k)
    return ranks_to_columns(ranked, ["run_date", "user_id"], signals, k)


def post_interests(events: DataFrame, date: str | dt.date, depth: int, k: int = 3) -> DataFrame:
    """Top ``k`` tags of each user's own messages."""
    wide = interests_from_counts(post_tag_counts(events, date, date, depth), {"post": "post"}, k)
    return wide.drop("run_date")


def reaction_interests(events: DataFrame, date: str | dt.date, depth: int, k: int = 3, as_of: bool = True) -> DataFrame:
    """Top ``k`` liked and disliked tags of each user."""
    counts = reaction_tag_counts(events, date, date, depth, as_of)
    return interests_from_counts(counts, {"like": "like", "dislike": "dislike"}, k).drop("run_date")


def user_interests_range(
    events: DataFrame, first: str | dt.date, last: str | dt.date, depth: int, k: int = 3, as_of: bool = True
) -> DataFrame:
    """The user-interests mart of every run date from ``first`` to ``last``, in one pass.

    A user gets a row for a date by writing, or reacting with any type to, a
    message with at least one tag in that date's window.
    """
    wide = interests_from_counts(signal_counts(events, first, last, depth, as_of), SIGNALS, k)
    return wide.select(
        "user_id", F.col("run_date").alias("date"), *(slots("post", k) + slots("like", k) + slots("dislike", k))
    )


def user_interests(events: DataFrame, date: str | dt.date, depth: int, k: int = 3, as_of: bool = True) -> DataFrame:
    """Posts, likes and dislikes in one row per user, stamped with the run date."""
    return user_interests_range(events, date, date, depth, k, as_of)

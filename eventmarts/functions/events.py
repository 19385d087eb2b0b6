"""Row-level helpers over the flat event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.sources.lake import acting_user

__all__ = [
    "acting_user",
    "explode_tags",
    "private_messages",
    "channel_posts",
    "channel_subscriptions",
    "week_start",
    "month_start",
    "row_fingerprint",
]


def explode_tags(df: DataFrame, *keep: str | Column, tag: str = "tag") -> DataFrame:
    """One row per non-NULL tag element; repeats within a message stay.

    NULL and empty tag lists give no rows.  Tags are kept byte-exact: no
    trimming and no case folding.
    """
    return df.select(*keep, F.explode("tags").alias(tag)).where(F.col(tag).isNotNull())


def private_messages(messages: DataFrame) -> DataFrame:
    """Messages with both a sender and a recipient user."""
    return messages.where(F.col("message_from").isNotNull() & F.col("message_to").isNotNull())


def channel_posts(messages: DataFrame) -> DataFrame:
    """Messages posted to a channel."""
    return messages.where(F.col("message_channel_to").isNotNull())


def channel_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """``(user_id, channel_id)`` rows of subscriptions naming both; repeats kept."""
    return subscriptions.where(F.col("user").isNotNull() & F.col("subscription_channel").isNotNull()).select(
        F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel_id")
    )


def week_start(column: str | Column = "date") -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", F.col(column) if isinstance(column, str) else column).cast("date")


def month_start(column: str | Column = "date") -> Column:
    """The first day of a date's month."""
    return F.trunc(F.col(column) if isinstance(column, str) else column, "month")


def row_fingerprint(df: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes that together identify a row's content.

    Spark's hashes skip NULL values, so a bit mask of which columns are NULL
    is hashed too, and arrays are hashed through their JSON text, which keeps
    NULL elements and order.  Adding ``0.0`` turns ``-0.0`` into ``0.0``, as
    grouping does.  With 128 bits, two different rows collide with
    probability about n^2 / 2^129, negligible for any real log.
    """
    mask = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(columns)), F.lit(0).cast("long"))
    types = dict(df.dtypes)
    def part(c: str) -> Column:
        if types[c].startswith("array"):
            return F.to_json(F.col(c))
        if types[c] in ("double", "float"):
            return F.col(c) + F.lit(0.0)
        return F.col(c)

    parts = [part(c) for c in columns]
    return F.xxhash64(F.lit("row-a"), mask, *parts), F.xxhash64(F.lit("row-b"), mask, *parts)

"""Estimates that trade a bounded error for speed and memory on long windows.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge partial sketches of fixed size, so no group ever holds its distinct
values.  Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.events import explode_tags
from eventmarts.plans.tags import tag_author_pairs, verified_tag_list
from eventmarts.sources.lake import scan_history, scan_window

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound is five standard deviations.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error of about 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_tag_candidates(
    events: DataFrame, verified: DataFrame, date: str | dt.date, depth: int, threshold: int
) -> DataFrame:
    """Unverified tags whose estimated distinct-author count reaches ``threshold``."""
    pairs = tag_author_pairs(scan_window(events, date, depth, "message"))
    pairs = pairs.join(verified_tag_list(verified), "tag", "left_anti")
    counts = pairs.groupBy("tag").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("suggested_count"))
    return counts.where(F.col("suggested_count") >= F.lit(threshold))


def trending_tags_daily(events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` most used tags and their uses.

    Uses are counted per ``(date, tag)`` with a partial aggregate, whose memory
    is bounded and spills; the top ``k`` per day are then picked by a window
    group limit, which keeps only ``k`` rows per day and task before the final
    shuffle.  The counts are exact, which is within any error bound.
    """
    tags = explode_tags(events.where(F.col("event_type") == "message"), "date")
    uses = tags.groupBy("date", "tag").agg(F.count("*").alias("uses"))
    w = Window.partitionBy("date").orderBy(F.col("uses").desc(), F.col("tag").asc())
    return uses.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r")


def approx_city_daily_active_users(located: DataFrame) -> DataFrame:
    """Estimated distinct acting users per day and city (``located`` from the geo marts)."""
    rows = located.where(F.col("actor").isNotNull())
    return rows.groupBy("date", "zone_id").agg(
        F.approx_count_distinct("actor", DISTINCT_RSD).alias("active_users")
    )


def messages_per_user_quantiles(events: DataFrame, located: DataFrame, date: str | dt.date) -> DataFrame:
    """Per current city: users, and approximate median, 90th and 99th percentile of messages per user."""
    from eventmarts.plans.geo import current_city

    msgs = scan_history(events, "message", date).where(F.col("message_from").isNotNull())
    per_user = msgs.groupBy(F.col("message_from").alias("user_id")).agg(F.count("*").alias("m"))
    now = current_city(located).select("user_id", "zone_id")
    joined = now.join(per_user, "user_id")
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = joined.groupBy("zone_id").agg(F.count("*").alias("users"), q.alias("q"))
    return out.select(
        "zone_id",
        "users",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )

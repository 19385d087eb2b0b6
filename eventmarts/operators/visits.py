"""Splitting a user's located messages into city visits.

A visit is a maximal run of a user's consecutive messages (ordered by ``ts``,
then ``message_id``) in one city; returning to a city starts a new visit.

A window over each user's whole history would put one very active account
into a single task.  Instead the history is cut into time buckets (an hour by
default, so even an account with a large share of all messages spreads over
many tasks per day): runs are found inside each ``(user, bucket)`` window, each bucket is
reduced to its first and last city, and a window over those per-user bucket
summaries (at most one row per bucket) decides which runs continue the visit
of the previous bucket.  Visit numbers are then a prefix count of new visits,
and every later step is an aggregate or an equi-join on ``(user, visit_no)``,
all of which spread a heavy user over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize as materialize_stage

# Width of the time buckets; results do not depend on it, only task sizes do.
BUCKET_UNIT = "hour"


def located_runs(located: DataFrame, bucket_unit: str = BUCKET_UNIT) -> DataFrame:
    """Runs of one city inside each ``(user_id, bucket)``.

    ``located`` holds ``user_id, ts, message_id, date, lat, lon, zone_id, city``.
    Rows equal in ``(ts, message_id)`` are one message delivered twice: the
    window sort puts them side by side and only the first (least date and
    position) is kept, so no separate de-duplication shuffle is needed.
    Returns ``user_id, bucket, run, zone_id, city, first_ts, last_ts,
    first_date, last_date``.
    """
    rows = located.withColumn("bucket", F.date_trunc(bucket_unit, F.col("ts")))
    w = Window.partitionBy("user_id", "bucket").orderBy("ts", "message_id", "date", "lat", "lon")
    repeat = (F.lag("ts").over(w) == F.col("ts")) & (F.lag("message_id").over(w) == F.col("message_id"))
    once = rows.withColumn("_repeat", F.coalesce(repeat, F.lit(False))).where(~F.col("_repeat"))
    prev = F.lag("zone_id").over(w)
    started = once.withColumn("_start", F.when(prev.isNull() | (prev != F.col("zone_id")), 1).otherwise(0))
    numbered = started.withColumn("run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "bucket", "run").agg(
        F.max("zone_id").alias("zone_id"),
        F.max("city").alias("city"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def number_visits(runs: DataFrame) -> DataFrame:
    """Give every run the number of the visit it belongs to (``visit_no`` from 1)."""
    buckets = runs.groupBy("user_id", "bucket").agg(
        F.min_by("zone_id", "run").alias("first_zone"),
        F.max_by("zone_id", "run").alias("last_zone"),
        F.max("run").alias("n_runs"),
    )
    wb = Window.partitionBy("user_id").orderBy("bucket")
    cont = F.coalesce(F.lag("last_zone").over(wb) == F.col("first_zone"), F.lit(False))
    buckets = buckets.withColumn("cont", cont.cast("int")).withColumn("new_visits", F.col("n_runs") - F.col("cont"))
    before = F.coalesce(F.sum("new_visits").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = buckets.select("user_id", "bucket", "cont", before.alias("before"))
    numbered = runs.join(offsets, ["user_id", "bucket"])
    return numbered.withColumn("visit_no", (F.col("before") + F.col("run") - F.col("cont")).cast("bigint"))


def city_visits(located: DataFrame, bucket_unit: str = BUCKET_UNIT, materialize: bool = True) -> DataFrame:
    """One row per visit: ``user_id, visit_no, zone_id, city, first_ts, last_ts,
    first_date, last_date, length_days``.

    A visit's length runs from its first day to the first day of the next
    visit; the last visit runs through the day of its last message, inclusive.
    The run and visit tables are each read twice (bucket summaries, the
    next-visit join), so with ``materialize`` they are written once to the
    shared checkpoint folder instead of being recomputed.
    """
    runs = located_runs(located, bucket_unit)
    if materialize:
        runs = materialize_stage(runs, "visit-runs")
    numbered = number_visits(runs)
    visits = numbered.groupBy("user_id", "visit_no").agg(
        F.max("zone_id").alias("zone_id"),
        F.max("city").alias("city"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    if materialize:
        visits = materialize_stage(visits, "visits")
    following = visits.select(
        "user_id", (F.col("visit_no") - 1).alias("visit_no"), F.col("first_date").alias("next_first_date")
    )
    joined = visits.join(following, ["user_id", "visit_no"], "left")
    length = F.coalesce(
        F.datediff("next_first_date", "first_date"),
        F.datediff("last_date", "first_date") + 1,
    ).cast("bigint")
    return joined.withColumn("length_days", length).drop("next_first_date")

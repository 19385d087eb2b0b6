"""How likely active users are to fall silent, learned from the period before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.session import materialize
from eventmarts.sources.lake import acting_user, as_date, in_window

SPANS = (3, 7, 14)
FEATURES = ["quiet", "age", "regular", "days", "volume", "kinds", *[f"days_{n}" for n in SPANS]]


def activity_features(events: DataFrame, date: dt.date, depth: int) -> DataFrame:
    """One row per user active in the window: how recently, how often and how regularly."""
    rows = events.where(in_window(date, depth)).select(acting_user().alias("user_id"), "date", "event_type").where("user_id is not null")
    daily = rows.groupBy("user_id", "date").agg(F.count("*").alias("n"), F.collect_set("event_type").alias("kinds"))
    ago = F.date_diff(F.lit(date), F.col("date"))
    recent = [F.log1p(F.count_if(ago < n)).alias(f"days_{n}") for n in SPANS]
    found = daily.groupBy("user_id").agg(
        F.log1p(F.min(ago)).alias("quiet"),
        F.log1p(F.max(ago)).alias("age"),
        F.log1p(F.count("*")).alias("days"),
        F.log1p(F.sum("n")).alias("volume"),
        F.size(F.array_distinct(F.flatten(F.collect_set("kinds")))).cast("double").alias("kinds"),
        *recent,
    )
    # How long the user has been quiet against their usual gap between active days.
    return found.withColumn("regular", F.col("quiet") - F.col("age") + F.col("days"))


def churn_risk(events: DataFrame, date: str | dt.date, depth: int = 28) -> DataFrame:
    """``(user_id, risk)``: the probability that a user active in the window has no event in the ``depth`` days after it.

    The model is fitted one period earlier, where what followed is known, so nothing
    after ``date`` has any influence.  Without both outcomes there, everyone
    gets the share that fell silent, or a half if nobody was active.
    """
    day = as_date(date)
    before = day - dt.timedelta(days=depth)
    known = events.where(F.col("date") <= F.lit(day))
    later = known.where(F.col("date") > F.lit(before)).select(acting_user().alias("user_id")).where("user_id is not null").distinct()
    past = activity_features(known, before, depth).join(later.withColumn("stayed", F.lit(1)), "user_id", "left")
    past = materialize(past.withColumn("label", F.col("stayed").isNull().cast("double")), "churn-examples")
    share, n = past.agg(F.avg("label"), F.count("*")).first()
    now = activity_features(known, day, depth)
    if not n or share in (0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if not n else share).cast("double").alias("risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.transform(past))
    scored = model.transform(vectors.transform(now))
    return scored.select("user_id", vector_to_array("probability")[1].alias("risk"))

"""Predictive marts: like probability, next city, and interest segments.

All features are Spark aggregates and joins; the models are Spark ML
estimators that train on partitioned data.  Statistics used as features are
computed from the training period only, so scored rows never see their own
outcome.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.events import explode_tags
from eventmarts.functions.geo import unit_vector_km
from eventmarts.session import materialize
from eventmarts.sources.lake import as_date, scan_history

PRIOR_WEIGHT = 5.0


def reaction_examples(events: DataFrame, date: str | dt.date) -> DataFrame:
    """Likes and dislikes up to ``date`` on tagged messages, one row per distinct reaction.

    Returns ``user_id, message_id, ts, date, label, weight, author, tags``;
    ``weight`` counts repeated deliveries of the same reaction.
    """
    reactions = scan_history(events, "reaction", date).where(
        F.col("reaction_type").isin("like", "dislike") & F.col("reaction_from").isNotNull() & F.col("message_id").isNotNull()
    )
    grouped = reactions.groupBy(
        F.col("reaction_from").alias("user_id"), "message_id", "ts", "date", (F.col("reaction_type") == "like").cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    msgs = scan_history(events, "message", date).where(F.col("message_id").isNotNull() & (F.size("tags") > 0))
    per_msg = msgs.groupBy("message_id").agg(
        F.min("message_from").alias("author"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags")
    )
    return grouped.join(per_msg, "message_id")


def like_features(examples: DataFrame, train: DataFrame, leave_one_out: bool = False) -> DataFrame:
    """Add features from the training reactions: user, tag, user-tag and author like rates.

    Rates are smoothed towards the overall like rate.  With ``leave_one_out``
    (for the training rows themselves) each row's own outcome is taken out of
    every rate it reads, so the model never learns from its own label.
    """
    base = train.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("p")).first()["p"] or 0.5
    own_hits = F.col("label") * F.col("weight") if leave_one_out else F.lit(0.0)
    own_n = F.col("weight") if leave_one_out else F.lit(0.0)

    def rate(hits: str, n: str) -> F.Column:
        return (F.col(hits) - own_hits + F.lit(PRIOR_WEIGHT * base)) / (F.col(n) - own_n + F.lit(PRIOR_WEIGHT))

    liked = F.col("label") * F.col("weight")
    user = train.groupBy("user_id").agg(F.sum(liked).alias("u_likes"), F.sum("weight").alias("u_n"))
    author = train.groupBy("author").agg(F.sum(liked).alias("a_likes"), F.sum("weight").alias("a_n"))
    t_rows = explode_tags(train, "user_id", "label", "weight")
    tag = t_rows.groupBy("tag").agg(F.sum(liked).alias("t_likes"), F.sum("weight").alias("t_n"))
    user_tag = t_rows.groupBy("user_id", "tag").agg(F.sum(liked).alias("ut_likes"), F.sum("weight").alias("ut_n"))
    keys = ["user_id", "message_id", "ts"]
    tagged = explode_tags(examples, *keys, "label", "weight")
    tag_feats = (
        tagged.join(tag, "tag", "left")
        .join(user_tag, ["user_id", "tag"], "left")
        .fillna(0.0, ["t_likes", "t_n", "ut_likes", "ut_n"])
        .groupBy(*keys)
        .agg(
            F.avg(rate("t_likes", "t_n")).alias("tag_rate"),
            F.avg(rate("ut_likes", "ut_n")).alias("user_tag_rate"),
            F.count("*").alias("n_tags"),
        )
    )
    out = (
        examples.join(tag_feats, keys, "left")
        .join(user, "user_id", "left")
        .join(author, "author", "left")
        .fillna(0.0, ["u_likes", "u_n", "a_likes", "a_n"])
    )
    return out.select(
        *examples.columns,
        rate("u_likes", "u_n").alias("user_rate"),
        rate("a_likes", "a_n").alias("author_rate"),
        F.coalesce("tag_rate", F.lit(base)).alias("tag_rate"),
        F.coalesce("user_tag_rate", F.lit(base)).alias("user_tag_rate"),
        F.log1p(F.col("u_n") - own_n).alias("user_volume"),
        F.coalesce("n_tags", F.lit(0)).cast("double").alias("n_tags"),
    )


LIKE_FEATURES = ["user_rate", "author_rate", "tag_rate", "user_tag_rate", "user_volume", "n_tags"]


def like_probability(events: DataFrame, cutoff: str | dt.date, date: str | dt.date) -> DataFrame:
    """Score reactions in ``[cutoff, date]`` with a model trained on reactions before ``cutoff``.

    Returns ``user_id, message_id, ts, date, is_like, p_like`` for every
    distinct like or dislike of the scoring period on a tagged message.
    """
    start = as_date(cutoff)
    # Every rate and both feature frames read the examples, so they are stored once.
    examples = materialize(reaction_examples(events, date), "reaction-examples")
    train = examples.where(F.col("date") < F.lit(start))
    score = examples.where(F.col("date") >= F.lit(start))
    assembler = VectorAssembler(inputCols=LIKE_FEATURES, outputCol="features")
    train_x = assembler.transform(like_features(train, train, leave_one_out=True))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01).fit(train_x)
    scored = model.transform(assembler.transform(like_features(score, train)))
    return scored.select(
        "user_id",
        "message_id",
        "ts",
        "date",
        (F.col("label") == 1.0).alias("is_like"),
        vector_to_array("probability")[1].alias("p_like"),
    )


def log_loss(scored: DataFrame) -> float:
    """Mean log loss of scored reactions."""
    p = F.least(F.greatest(F.col("p_like"), F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = -F.when(F.col("is_like"), F.log(p)).otherwise(F.log(1 - p))
    return scored.agg(F.avg(loss)).first()[0]


def next_city(visits: DataFrame, cutoff: str | dt.date | None = None, personal_weight: float = 3.0) -> DataFrame:
    """The most likely next city of each user, from city-to-city transitions of visits.

    With ``cutoff`` only visits starting before it are used, for held-out
    evaluation.  The probability of going from city ``c`` to ``t`` blends the
    user's own transitions out of ``c`` with everyone's:
    ``(own(c, t) + w * global(c, t)) / (own(c) + w)``.  Only the user's own
    destinations and everyone's commonest one can be the likeliest.  From a city
    that nobody left, the commonest destination of all moves counts.  Returns
    ``user_id, current_zone, predicted_zone, probability`` for every user; the
    last two are NULL if no move leads elsewhere.
    """
    v = visits if cutoff is None else visits.where(F.col("first_date") < F.lit(as_date(cutoff)))
    src = v.select("user_id", "visit_no", F.col("zone_id").alias("from_zone"))
    dst = v.select("user_id", (F.col("visit_no") - 1).alias("visit_no"), F.col("zone_id").alias("to_zone"))
    moves = src.join(dst, ["user_id", "visit_no"])
    glob = moves.groupBy("from_zone", "to_zone").agg(F.count("*").alias("n"))
    glob = glob.withColumn("p_global", F.col("n") / F.sum("n").over(Window.partitionBy("from_zone")))
    own = moves.groupBy("user_id", "from_zone", "to_zone").agg(F.count("*").alias("own"))
    own_total = moves.groupBy("user_id", "from_zone").agg(F.count("*").alias("own_total"))
    current = v.groupBy("user_id").agg(F.max(F.struct("visit_no", "zone_id")).alias("last")).select(
        "user_id", F.col("last.zone_id").alias("from_zone")
    )
    common = glob.groupBy("from_zone").agg(
        F.max(F.struct("p_global", (-F.col("to_zone")).alias("neg_zone"))).alias("c")
    ).select("from_zone", (-F.col("c.neg_zone")).alias("to_zone"))
    cand = current.join(own.select("user_id", "from_zone", "to_zone"), ["user_id", "from_zone"]).unionByName(
        current.join(common, "from_zone")
    ).distinct()
    cand = cand.join(glob.select("from_zone", "to_zone", "p_global"), ["from_zone", "to_zone"])
    cand = cand.join(own, ["user_id", "from_zone", "to_zone"], "left").join(own_total, ["user_id", "from_zone"], "left")
    w = F.lit(personal_weight)
    prob = (F.coalesce("own", F.lit(0)) + w * F.col("p_global")) / (F.coalesce("own_total", F.lit(0)) + w)
    known = cand.withColumn("probability", prob).groupBy("user_id", "from_zone").agg(
        F.max(F.struct("probability", (-F.col("to_zone")).alias("neg_zone"))).alias("b")
    )
    # The two commonest destinations of all: at least one is not the current city.
    overall = moves.groupBy("to_zone").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "to_zone").limit(2).collect()
    total = moves.count()
    other = F.lit(None)
    for r in reversed(overall):
        choice = F.struct(F.lit(r["n"] / total).alias("probability"), F.lit(-r["to_zone"]).alias("neg_zone"))
        other = F.when(F.col("from_zone") != r["to_zone"], choice).otherwise(other)
    best = current.join(known, ["user_id", "from_zone"], "left")
    if overall:
        best = best.withColumn("b", F.coalesce("b", other))
    return best.select(
        "user_id",
        F.col("from_zone").alias("current_zone"),
        (-F.col("b.neg_zone")).alias("predicted_zone"),
        F.col("b.probability").alias("probability"),
    )


def next_city_accuracy(visits: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Held-out check: predictions from visits before ``cutoff`` against each user's first visit after it."""
    pred = next_city(visits, cutoff)
    after = visits.where(F.col("first_date") >= F.lit(as_date(cutoff)))
    actual = after.groupBy("user_id").agg(F.min(F.struct("visit_no", "zone_id")).alias("a")).select(
        "user_id", F.col("a.zone_id").alias("actual_zone")
    )
    joined = pred.join(actual, "user_id").where(F.col("actual_zone") != F.col("current_zone"))
    return joined.agg(
        F.count("*").alias("moves"),
        F.avg((F.col("predicted_zone") == F.col("actual_zone")).cast("double")).alias("accuracy"),
    )


def interest_segments(counts: DataFrame, current: DataFrame, buckets: int = 64, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster users by how their tag uses are spread over all tags and by where they are now.

    ``counts`` holds ``user_id, tag, count``; ``current`` holds ``user_id, lat,
    lon``.  Every tag falls into one of ``buckets`` groups by its hash.  Each
    user's share per group and their position on the unit sphere are standardized
    and clustered with k-means.  Users without tags have zero shares, users
    without a position the centre of the sphere.  Returns ``user_id, segment``.
    """
    bucketed = counts.withColumn("bucket", F.pmod(F.xxhash64("tag"), F.lit(buckets)).cast("int"))
    wide = bucketed.groupBy("user_id").pivot("bucket", [*range(buckets)]).agg(F.sum("count")).fillna(0)
    total = sum((F.col(str(i)) for i in range(1, buckets)), F.col("0"))
    shares = wide.select("user_id", *[(F.col(str(i)) / total).alias(f"s{i}") for i in range(buckets)])
    x, y, z = unit_vector_km("lat", "lon")
    where = current.select("user_id", (x / 6371.0).alias("x"), (y / 6371.0).alias("y"), (z / 6371.0).alias("z"))
    feats = shares.join(where, "user_id", "full").fillna(0.0)
    assembled = VectorAssembler(inputCols=[*(f"s{i}" for i in range(buckets)), "x", "y", "z"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("user_id", F.col("segment").cast("int").alias("segment"))


def expected_log_loss(p: float) -> float:
    """Log loss of always predicting the base rate ``p``."""
    return -(p * math.log(p) + (1 - p) * math.log(1 - p))

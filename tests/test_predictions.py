"""Predictive marts checked by held-out accuracy and basic laws."""

from __future__ import annotations

from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs
from eventmarts.plans import predictions


def test_like_model_is_calibrated_on_held_out_reactions(spark):
    scored = jobs.like_probability_model(spark, data_dir("sf0.01")).cache()
    assert scored.count() == scored.select("user_id", "message_id", "ts").distinct().count() > 100
    assert scored.where((F.col("p_like") < 0) | (F.col("p_like") > 1)).count() == 0
    base = scored.agg(F.avg(F.col("is_like").cast("double"))).first()[0]
    assert predictions.log_loss(scored) <= predictions.expected_log_loss(base) + 0.02


def test_next_city_beats_guessing(spark):
    visits = jobs._visits(spark, data_dir("sf0.01"))
    pred = predictions.next_city(visits)
    assert pred.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0
    assert pred.count() == pred.select("user_id").distinct().count()
    held_out = predictions.next_city_accuracy(visits, "2022-05-01").first()
    assert held_out.moves > 50 and held_out.accuracy > 1 / 120


def test_segments_cover_every_located_user_once(spark):
    seg = jobs.user_interest_segments(spark, data_dir("sf0.01"))
    assert seg.count() == seg.select("user_id").distinct().count() > 100
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= jobs.SEGMENTS)).count() == 0

"""Job-level behaviour over a folder of tables that changes between runs."""

from __future__ import annotations

import datetime as dt
import os

from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs


def test_enriched_table_labels_new_days_only(spark, scratch):
    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    lake = os.path.join(scratch, "lake")
    spark.conf.set("spark.eventmarts.lake.root", lake)
    try:
        log = spark.read.parquet(os.path.join(src, "feed_events.parquet"))
        spark.read.parquet(os.path.join(src, "cities.parquet")).write.parquet(os.path.join(folder, "cities.parquet"))
        cut = dt.date(2022, 5, 1)
        log.where(F.col("date") < cut).write.parquet(os.path.join(folder, "feed_events.parquet"))
        first = jobs.enriched_events(spark, folder)
        assert first.where(F.col("date") >= cut).count() == 0
        root = jobs.mart_root(spark, folder, "events_city")
        before = sorted(os.listdir(os.path.join(root, "date=2022-04-30")))
        # The log gains the days from May on.
        log.write.mode("overwrite").parquet(os.path.join(folder, "feed_events.parquet"))
        second = jobs.enriched_events(spark, folder)
        assert second.count() == log.count()
        assert sorted(os.listdir(os.path.join(root, "date=2022-04-30"))) == before
        labelled = second.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("zone_id").isNull()).count()
        assert labelled == 0
    finally:
        spark.conf.unset("spark.eventmarts.lake.root")


def test_partitioned_log_gives_the_same_marts_and_prunes_days(spark, scratch):
    from eventmarts.plans import interests, tags
    from eventmarts.sources import ingest
    from eventmarts.sources.lake import read_events, scan_window

    src = data_dir("sf0.001")
    flat_events = jobs.events(spark, src)
    lake_log = os.path.join(scratch, "events")
    ingest.write_days(flat_events, lake_log)
    parted = read_events(spark, lake_log)
    ver = jobs.verified(spark, src)
    for build in (
        lambda ev: tags.tag_candidates(ev, ver, jobs.RUN_DATE, 84, 3),
        lambda ev: interests.user_interests(ev, jobs.SHORT_RUN_DATE, 7),
    ):
        assert sorted(map(tuple, build(parted).collect())) == sorted(map(tuple, build(flat_events).collect()))
    plan = scan_window(parted, jobs.RUN_DATE, 7, "message")._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "date" in filters and "event_type" in filters


def test_enriched_table_over_a_partitioned_log(spark, scratch):
    from eventmarts.sources import ingest

    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    spark.conf.set("spark.eventmarts.lake.root", os.path.join(scratch, "lake"))
    try:
        log = jobs.events(spark, src)
        ingest.write_days(log.where(F.col("date") < dt.date(2022, 5, 1)), os.path.join(folder, "feed_events.parquet"))
        spark.read.parquet(os.path.join(src, "cities.parquet")).write.parquet(os.path.join(folder, "cities.parquet"))
        assert jobs.enriched_events(spark, folder).count() == log.where(F.col("date") < dt.date(2022, 5, 1)).count()
        ingest.write_days(log.where(F.col("date") >= dt.date(2022, 5, 1)), os.path.join(folder, "feed_events.parquet"))
        assert jobs.enriched_events(spark, folder).count() == log.count()
    finally:
        spark.conf.unset("spark.eventmarts.lake.root")

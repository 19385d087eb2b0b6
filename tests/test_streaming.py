"""Streams stopped and restarted part way give the batch result, with nothing lost or repeated."""

from __future__ import annotations

import os

from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs
from eventmarts.plans import geo
from eventmarts.streaming import jobs as streams


def _split(spark, src, folder, parts):
    """Write ``src`` as ``parts`` Parquet files, returning the file paths in order."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.hash(*[F.col(c) for c in spark.read.parquet(src).columns])) % parts)
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        paths.append(out)
    return paths


def _feed(spark, staged, inbox, upto):
    for i in range(upto):
        target = os.path.join(inbox, f"batch{i}")
        if not os.path.exists(target):
            spark.read.parquet(staged[i]).coalesce(1).write.parquet(target)


def test_zone_counts_and_tag_counts_survive_restart(spark, scratch):
    folder = data_dir("sf0.001")
    staged = _split(spark, os.path.join(folder, "feed_events.parquet"), os.path.join(scratch, "staged"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    cities = jobs.cities(spark, folder)
    zone_table, tag_table = os.path.join(scratch, "zones"), os.path.join(scratch, "tags")
    for upto in (2, 4, 4):
        _feed(spark, staged, inbox, upto)
        src = os.path.join(inbox, "*")
        streams.run(streams.zone_daily_counts_stream(spark, src, cities, zone_table, os.path.join(scratch, "ck_z"), max_files=1))
        streams.run(streams.tag_author_stream(spark, src, tag_table, os.path.join(scratch, "ck_t"), max_files=1))
    located = geo.located_events(jobs.events(spark, folder), cities)
    want = located.groupBy("date", "zone_id", "event_type").agg(F.count("*").alias("events"))
    got = streams.latest_rows(spark.read.parquet(zone_table), ["date", "zone_id", "event_type"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    batch = jobs.events(spark, folder).where("event_type = 'message'").select(F.explode("tags").alias("tag"), "message_from", "ts")
    want_tags = batch.where("tag IS NOT NULL").groupBy("tag").agg(
        F.count_distinct("message_from").alias("authors"), F.count("*").alias("uses"), F.min("ts").alias("first_ts")
    )
    got_tags = streams.tag_author_summary(spark.read.parquet(tag_table))
    assert sorted(map(tuple, got_tags.collect())) == sorted(map(tuple, want_tags.collect()))


def test_ingest_stream_is_exactly_once(spark, scratch):
    folder = data_dir("sf0.001")
    staged = _split(spark, os.path.join(folder, "raw_event_lines.parquet"), os.path.join(scratch, "staged"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    log, rejects, ck = os.path.join(scratch, "log"), os.path.join(scratch, "rejects"), os.path.join(scratch, "ck")
    for upto in (1, 3, 3):
        _feed(spark, staged, inbox, upto)
        streams.run(streams.ingest_stream(spark, os.path.join(inbox, "*"), log, rejects, ck, max_files=1))
    # The same three files again, as a late re-delivery, add nothing.
    for i in range(3):
        spark.read.parquet(staged[i]).coalesce(1).write.parquet(os.path.join(inbox, f"again{i}"))
    streams.run(streams.ingest_stream(spark, os.path.join(inbox, "*"), log, rejects, ck, max_files=1))
    got = jobs.flat(jobs.lake.read_events(spark, log))
    from eventmarts.sources import raw

    want = raw.valid_events(raw.parse_lines(jobs.raw_lines(spark, folder)))
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(rejects).count() == raw.rejects(raw.parse_lines(jobs.raw_lines(spark, folder))).distinct().count()

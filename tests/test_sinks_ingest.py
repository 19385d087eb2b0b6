"""Sinks replace exactly what a run recomputes; raw lines are validated and ingested once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.sources import ingest, raw, sinks
from eventmarts.sources.lake import read_events


def test_write_date_replaces_only_its_date(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, v string")
    sinks.write_date(df, scratch, "2022-05-24")
    sinks.write_date(df, scratch, "2022-05-25")
    sinks.write_date(df.limit(0), scratch, "2022-05-25")
    stored = spark.read.parquet(scratch)
    assert {(r.date, r.user_id) for r in stored.collect()} == {(dt.date(2022, 5, 24), 1), (dt.date(2022, 5, 24), 2)}


def test_write_partitioned_clears_expected_dates_that_came_out_empty(spark, scratch):
    root = os.path.join(scratch, "mart")
    two = spark.createDataFrame([(1, dt.date(2022, 5, 1)), (2, dt.date(2022, 5, 2)), (3, dt.date(2022, 5, 3))], "user_id long, date date")
    sinks.write_partitioned(two, root, ["date"], [dt.date(2022, 5, 1), dt.date(2022, 5, 2), dt.date(2022, 5, 3)])
    again = spark.createDataFrame([(9, dt.date(2022, 5, 1))], "user_id long, date date")
    sinks.write_partitioned(again, root, ["date"], [dt.date(2022, 5, 1), dt.date(2022, 5, 2)])
    got = {(r.date, r.user_id) for r in spark.read.parquet(root).collect()}
    assert got == {(dt.date(2022, 5, 1), 9), (dt.date(2022, 5, 3), 3)}


# Made-up raw lines for the tests: valid, repeated, truncated, missing or malformed ts.
LINES = [
    ("message", '{"ts": "2022-06-01 10:00:00.5", "lat": 1.0, "lon": 2.0, "event": {"message_id": 1, "message_from": 7, "tags": ["a", null]}}'),
    ("message", '{"ts": "2022-06-01 10:00:00.5", "lat": 1.0, "lon": 2.0, "event": {"message_id": 1, "message_from": 7, "tags": ["a", null]}}'),
    ("message", '{"ts": "2022-05-31 23:59:59", "event": {"message_id": 2, "message_from": 7}, "client": "x"}'),
    ("reaction", '{"ts": "2022-06-01 11:00:00", "event": {"message_id": 1, "reaction_from": 8'),
    ("reaction", '{"event": {"message_id": 1, "reaction_from": 8, "reaction_type": "like"}}'),
    ("subscription", '{"ts": "01/06/2022 10:00", "event": {"user": 8, "subscription_channel": 3}}'),
    ("subscription", '{"ts": "2022-06-01 12:00:00.1234567", "event": {"user": 8, "subscription_channel": 3}}'),
]


def test_parse_lines_reasons(spark):
    parsed = raw.parse_lines(spark.createDataFrame(LINES, "event_type string, line string"))
    reasons = [r.reason for r in parsed.collect()]
    assert reasons == [None, None, None, "malformed_json", "missing_ts", "bad_ts", "bad_ts"]
    valid = raw.valid_events(parsed).collect()
    assert len(valid) == 2
    assert {r.date for r in valid} == {dt.date(2022, 6, 1), dt.date(2022, 5, 31)}


def test_ingest_day_is_idempotent_and_keeps_other_days(spark, scratch):
    log, rejects = os.path.join(scratch, "events"), os.path.join(scratch, "rejects")
    other = spark.createDataFrame(
        [("message", dt.date(2022, 5, 30), dt.datetime(2022, 5, 30, 1), None, None, 5, 7, None, None, None, None, None, None, None, None, None)],
        schemas.FLAT_EVENTS,
    )
    ingest.write_days(other, log)
    lines = spark.createDataFrame(LINES, "event_type string, line string")
    for _ in range(2):
        ingest.ingest_day(lines, "2022-06-01", log, rejects)
    stored = read_events(spark, log)
    assert stored.where(F.col("date") == dt.date(2022, 6, 1)).count() == 1
    assert stored.where(F.col("date") == dt.date(2022, 5, 30)).count() == 1
    assert spark.read.parquet(rejects).count() == 4


def test_merge_late_adds_each_new_row_once(spark, scratch):
    log, rejects = os.path.join(scratch, "events"), os.path.join(scratch, "rejects")
    lines = spark.createDataFrame(LINES, "event_type string, line string")
    parsed = raw.valid_events(raw.parse_lines(lines))
    stored_day = parsed.where(F.col("date") == dt.date(2022, 5, 31))
    ingest.write_days(stored_day.unionByName(stored_day), log)
    for _ in range(2):
        days = ingest.merge_late(lines, log, rejects)
    assert days == [dt.date(2022, 5, 31), dt.date(2022, 6, 1)]
    stored = read_events(spark, log)
    assert stored.where(F.col("date") == dt.date(2022, 5, 31)).count() == 2
    assert stored.where(F.col("date") == dt.date(2022, 6, 1)).count() == 1


def test_deduplicate_partition(spark, scratch):
    log = os.path.join(scratch, "events")
    row = ("message", dt.date(2022, 5, 31), dt.datetime(2022, 5, 31, 1), 1.0, 2.0, 5, 7, None, None, None, None, ["x"], None, None, None, None)
    later = ("message", dt.date(2022, 5, 31), dt.datetime(2022, 5, 31, 2), 1.0, 2.0, 5, 7, None, None, None, None, ["x"], None, None, None, None)
    keep = ("message", dt.date(2022, 5, 30), dt.datetime(2022, 5, 30, 1), 1.0, 2.0, 4, 7, None, None, None, None, None, None, None, None, None)
    ingest.write_days(spark.createDataFrame([row, row, later, keep, keep], schemas.FLAT_EVENTS), log)
    for _ in range(2):
        ingest.deduplicate_partition(spark, log, "2022-05-31")
    stored = read_events(spark, log)
    assert stored.where(F.col("date") == dt.date(2022, 5, 31)).count() == 2
    assert stored.where(F.col("date") == dt.date(2022, 5, 30)).count() == 2


def test_snapshot_rerun_replaces_also_when_empty(spark, scratch):
    df = spark.createDataFrame([("dog", 5)], "tag string, suggested_count long")
    leaf = sinks.write_snapshot(df, scratch, "tag_candidates", 7, "2022-05-31")
    other = sinks.write_snapshot(df, scratch, "tag_candidates", 7, "2022-05-30")
    assert spark.read.parquet(leaf).count() == 1
    sinks.write_snapshot(df.limit(0), scratch, "tag_candidates", 7, "2022-05-31")
    assert spark.read.parquet(leaf).count() == 0
    assert spark.read.parquet(other).count() == 1


def test_reference_snapshots_keep_other_history_dates(spark, scratch):
    from compare import data_dir

    from eventmarts.sources import reference

    folder = data_dir("sf0.001")
    first = reference.snapshot_tables(spark, folder, ["users", "tags_verified"], scratch, "2022-05-30")
    again = reference.snapshot_tables(spark, folder, ["users", "tags_verified"], scratch, "2022-05-31")
    twice = reference.snapshot_tables(spark, folder, ["users", "tags_verified"], scratch, "2022-05-31")
    assert sorted(r.row_count for r in again.collect()) == sorted(r.row_count for r in twice.collect())
    history = spark.read.parquet(os.path.join(scratch, "users", "history"))
    counts = {r.date: r["count"] for r in history.groupBy("date").count().collect()}
    users = spark.read.parquet(os.path.join(folder, "users.parquet")).count()
    assert counts == {dt.date(2022, 5, 30): users, dt.date(2022, 5, 31): users}
    assert {r.row_count for r in first.collect() if r.table_name == "users"} == {users}

"""Daily runs in a row: each sees what had been delivered by its day, and a stopped job goes on."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import compare, data_dir, duckdb_rows
from pyspark.sql import functions as F

from eventmarts import jobs, oracle, runs
from eventmarts.operators.products import top_products
from eventmarts.plans import connections
from eventmarts.sources import ingest, raw, sinks

FIRST = dt.date(2022, 6, 1)


@pytest.fixture()
def lake(spark, scratch):
    spark.conf.set("spark.eventmarts.lake.root", os.path.join(scratch, "lake"))
    yield os.path.join(scratch, "lake")
    spark.conf.unset("spark.eventmarts.lake.root")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_mart_sees_the_lines_delivered_by_its_day(spark, scratch, lake, scale):
    folder = data_dir(scale)
    found = jobs.consecutive_daily_runs(spark, folder)
    days = sorted(r.date for r in found.select("date").distinct().collect())
    assert days == [FIRST + dt.timedelta(days=i) for i in range(5)]
    base = jobs.flat(jobs.events(spark, folder))
    later = spark.read.parquet(f"{folder}/raw_event_batches.parquet")
    lines = jobs.raw_lines(spark, folder).withColumn("batch_date", F.lit(FIRST)).unionByName(later)
    os.symlink(f"{folder}/tags_verified.parquet", f"{scratch}/tags_verified.parquet")
    for day in days[::2]:
        delivered = raw.valid_events(raw.parse_lines(lines.where(F.col("batch_date") <= F.lit(day))))
        log = raw.to_stored(base.unionByName(delivered.subtract(base)))
        log.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/log")
        part = next(f for f in os.listdir(f"{scratch}/log") if f.endswith(".parquet"))
        os.replace(f"{scratch}/log/{part}", f"{scratch}/feed_events.parquet")
        sql = oracle.sql("connection_interests_d7").replace("2022-05-25", str(day)).replace("2022-05-19", str(day - dt.timedelta(days=6)))
        ok, message = compare(found.where(F.col("date") == F.lit(day)), scratch, sql)
        assert ok, (day, message)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_job_goes_on_and_only_changed_batches_run_again(spark, scratch, lake):
    folder = data_dir("sf0.001")
    first = _rows(jobs.consecutive_daily_runs(spark, folder))
    root = next(os.path.join(lake, d, "consecutive_runs") for d in os.listdir(lake))
    times = lambda day: {f: os.stat(os.path.join(b, f)).st_mtime_ns for b, _, fs in os.walk(root) if day in b for f in fs}
    kept = times("2022-06-02")
    # A stop during the run of 3 June: its note is missing, and part of what it added is there.
    os.remove(os.path.join(root, "journal", "batch=2022-06-03", sinks.COMPLETE_MARKER))
    added = os.path.join(root, "added", "batch=2022-06-03")
    part = spark.read.parquet(added).sample(0.5, 1).toPandas()
    spark.createDataFrame(part, spark.read.parquet(added).schema).write.mode("overwrite").parquet(added)
    assert _rows(jobs.consecutive_daily_runs(spark, folder)) == first
    assert times("2022-06-02") == kept
    for name in ("tag_candidates", "user_interests", "connection_interests"):
        assert len(sinks.list_partitions(spark, runs.mart_path(root, name, 7))) == 5
    rejects = spark.read.parquet(os.path.join(root, "rejects"))
    assert rejects.where("reason is null").count() == 0 and len(sinks.list_partitions(spark, os.path.join(root, "rejects"), "batch")) == 5


def test_delivered_rows_are_compared_with_the_log_in_every_column(spark):
    fields = "event_type string, date date, ts timestamp_ntz, lat double, message_id long, tags array<string>"
    ts, day = dt.datetime(2022, 6, 1, 8), FIRST
    a, b = ("message", day, ts, 0.0, 1, ["x", None]), ("message", day, ts, None, None, None)
    rows = [a, a, b, (*a[:5], ["x"]), (*a[:4], None, a[5]), (*a[:3], None, 1, a[5]), (*b[:5], [])]
    new = spark.createDataFrame(rows, fields)
    known = spark.createDataFrame([(*a[:3], -0.0, *a[4:]), b, b], fields)
    assert _rows(runs.rows_not_in(new, known)) == _rows(new.subtract(known)) == sorted(map(str, new.collect()[3:]))


def test_subscriptions_are_not_split_further_with_more_partitions(spark, monkeypatch):
    folder, found = data_dir("sf0.001"), []
    monkeypatch.setattr(connections, "top_products", lambda *a, parts=None, **k: found.append(parts) or top_products(*a, parts=parts, **k))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in (before, "64"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        jobs.subscription_interests(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] is not None


def test_restated_figures_are_those_of_the_merged_log(spark, scratch, lake):
    folder = data_dir("sf0.001")
    found = {tuple(r)[:4]: (r.old_value, r.new_value) for r in jobs.zone_mart_restatement(spark, folder).collect()}
    base = jobs.flat(jobs.events(spark, folder))
    delivered = raw.valid_events(raw.parse_lines(jobs.delivered_lines(spark, folder)))
    raw.to_stored(base.unionByName(delivered.subtract(base))).coalesce(1).write.parquet(f"{scratch}/log")
    part = next(f for f in os.listdir(f"{scratch}/log") if f.endswith(".parquet"))
    os.replace(f"{scratch}/log/{part}", f"{scratch}/feed_events.parquet")
    os.symlink(f"{folder}/cities.parquet", f"{scratch}/cities.parquet")
    marts = []
    for source in (folder, scratch):
        names, rows = duckdb_rows(source, oracle.sql("zone_activity_mart"))
        marts.append({(*r[:3], m): r[names.index(m)] for r in rows for m in names if m.startswith("week_")})
    old, new = marts
    assert found and found == {k: (old.get(k, 0), new.get(k, 0)) for k in old | new if old.get(k, 0) != new.get(k, 0)}


def test_erasing_rewrites_only_days_that_name_an_account(spark, scratch):
    log = jobs.flat(jobs.events(spark, data_dir("sf0.001"))).where("date between '2022-05-01' and '2022-05-10'")
    ingest.write_days(log, scratch)
    quiet = log.groupBy(F.coalesce("message_from", "reaction_from", "user").alias("user_id")).agg(F.count("*").alias("n")).where("user_id is not null")
    gone = quiet.orderBy("n", "user_id").limit(1)
    before = {d: sorted(os.listdir(f"{scratch}/date={d}/event_type=message")) for d in sinks.list_partitions(spark, scratch)}
    days = ingest.erase_accounts(gone, scratch)
    after = {d: sorted(os.listdir(f"{scratch}/date={d}/event_type=message")) for d in before}
    assert 0 < len(days) < 10 and {d for d in before if before[d] != after[d]} == set(map(str, days))
    assert ingest.erase_accounts(gone, scratch) == []

"""Stored tables follow their inputs, and writes that stop part way lose nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from eventmarts import jobs
from eventmarts.operators.ranking import rank_large_groups
from eventmarts.plans import interests, predictions
from eventmarts.sources import ingest, raw
from eventmarts.streaming import jobs as streams


@pytest.fixture()
def source(spark, scratch):
    """A folder with copies of the event log and the city table that a test may replace."""
    for name in ("feed_events", "cities"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), scratch)
    return scratch


def _replace(spark, folder, name, df):
    other = os.path.join(folder, f"{name}-new")
    df.coalesce(1).write.parquet(other)
    part = next(f for f in os.listdir(other) if f.endswith(".parquet"))
    os.replace(os.path.join(other, part), os.path.join(folder, f"{name}.parquet"))
    spark.catalog.clearCache()


def test_city_labels_follow_the_log_and_the_cities(spark, source):
    log = spark.read.parquet(data_dir("sf0.001") + "/feed_events.parquet")
    before = {r.user_id: r for r in jobs.current_city(spark, source).collect()}
    days = [r.date for r in log.select("date").distinct().orderBy("date").collect()]
    author = next(iter(before))
    town = spark.read.parquet(data_dir("sf0.001") + "/cities.parquet").where("city_id = 7").first()
    # A late message on a stored day, and a day that left the log.
    late = log.where((F.col("event_type") == "message") & (F.col("event.message_from") == author)).limit(1)
    late = late.withColumns(
        {"date": F.lit(days[-1]), "ts": F.lit(f"{days[-1]} 23:59:59.999999").cast("timestamp_ntz"), "lat": F.lit(town.lat), "lon": F.lit(town.lon)}
    )
    _replace(spark, source, "feed_events", log.where(F.col("date") != days[0]).unionByName(late))
    after = {r.user_id: r for r in jobs.current_city(spark, source).collect()}
    assert after[author] != before[author]
    assert jobs.enriched_events(spark, source).where(F.col("date") == days[0]).count() == 0
    towns = spark.read.parquet(data_dir("sf0.001") + "/cities.parquet")
    _replace(spark, source, "cities", towns.withColumn("city", F.concat("city", F.lit(" Nova"))))
    assert jobs.enriched_events(spark, source).where("city not like '% Nova'").count() == 0


def test_other_reaction_types_fill_no_slot(spark):
    flat = jobs.flat(jobs.events(spark, data_dir("sf0.001")))
    one = flat.where("event_type = 'message' and message_id is not null and size(tags) > 0 and tags[0] is not null").limit(1)
    row = one.first()
    assert row
    reactions = None
    for user, kind in ((-1, "post"), (-2, "love"), (-3, None), (-4, "like")):
        r = one.withColumns(
            {"event_type": F.lit("reaction"), "reaction_from": F.lit(user).cast("long"), "reaction_type": F.lit(kind).cast("string"), "message_from": F.lit(None).cast("long"), "tags": F.lit(None).cast("array<string>")}
        )
        reactions = r if reactions is None else reactions.unionByName(r)
    found = {r.user_id: r for r in interests.user_interests(one.unionByName(reactions), row.date, 7).collect()}
    filled = {u: [v for k, v in found[u].asDict().items() if k not in ("user_id", "date") and v is not None] for u in (-1, -2, -3, -4)}
    assert filled[-1] == filled[-2] == filled[-3] == [] and filled[-4]


def test_large_groups_rank_right_with_extra_columns(spark):
    df = spark.range(300_000).select((F.col("id") % 2).alias("k"), F.xxhash64("id").alias("v"), F.lit("more").alias("extra"))
    ranked = rank_large_groups(df, ["k"], [F.col("v")], 16)
    wrong = ranked.withColumn("before", F.expr("lag(v) over (partition by k order by rank)")).where("before > v")
    assert wrong.count() == 0 and ranked.select("k", "rank").distinct().count() == 300_000


def test_lines_with_trailing_text_are_malformed(spark):
    good = '{"ts":"2022-06-01 10:00:00.000000","event":{"message_id":1}}'
    lines = spark.createDataFrame([("message", x) for x in (good, good + " junk", good + "," + good, good[:-1], "[1]")], "event_type string, line string")
    reasons = {r.raw: r.reason for r in raw.parse_lines(lines).collect()}
    assert [x for x, why in reasons.items() if why is None] == [good]


def test_a_rerun_drops_event_types_the_day_no_longer_has(spark, scratch):
    lines = jobs.raw_lines(spark, data_dir("sf0.001"))
    log, rejects = os.path.join(scratch, "log"), os.path.join(scratch, "rejects")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ingest.ingest_day(lines, "2022-06-01", log, rejects)
        ingest.ingest_day(lines.where("event_type <> 'reaction'"), "2022-06-01", log, rejects)
        assert spark.read.parquet(log).where("event_type = 'reaction'").count() == 0
        ingest.merge_late(lines, log, rejects)
        assert "date" in spark.read.parquet(rejects).columns
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_replayed_batch_replaces_only_itself(spark, scratch):
    table = os.path.join(scratch, "counts")
    store = streams.store_batch(table)
    rows = lambda *r: spark.createDataFrame(r, "k string, n long")
    store(rows(("a", 1), ("b", 1)), 0)
    broken = rows(("a", 2)).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store(broken, 1)
    store(rows(("a", 2)), 1)
    assert {tuple(r) for r in streams.latest_rows(spark.read.parquet(table), ["k"]).collect()} == {("a", 2), ("b", 1)}


def test_every_user_gets_a_next_city(spark):
    rows = [(1, 1, 10), (1, 2, 20), (2, 1, 10), (2, 2, 20), (3, 1, 30), (4, 1, 20), (5, 1, 10)]
    visits = spark.createDataFrame(rows, "user_id long, visit_no long, zone_id long")
    found = {r.user_id: r.predicted_zone for r in predictions.next_city(visits).collect()}
    assert found == {1: None, 2: None, 3: 20, 4: None, 5: 20}


def test_segments_keep_users_without_tags_or_position(spark):
    counts = spark.createDataFrame([(u, t, 3) for u in range(20) for t in ("Art", "art")], "user_id long, tag string, count long")
    where = spark.createDataFrame([(u, float(u), float(u)) for u in range(10, 30)], "user_id long, lat double, lon double")
    assert predictions.interest_segments(counts, where, k=3).select("user_id").distinct().count() == 30


def test_marts_follow_a_changed_log(spark, source, scratch):
    for name in ("tags_verified", "raw_event_lines"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), source)
    log = spark.read.parquet(data_dir("sf0.001") + "/feed_events.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    before = rows(jobs.connection_interests_d7(spark, source))
    merged, compacted = rows(jobs.merge_late_raw_events(spark, source)), rows(jobs.deduplicate_event_partition(spark, source))
    report = {r.step: r.rows_written for r in jobs.daily_marts_run(spark, source).collect()}
    # Likes become dislikes and the other way round, the last day loses its reactions, and a raw line comes again with another id.
    kind = F.when(F.col("event.reaction_type") == "like", "dislike").when(F.col("event.reaction_type") == "dislike", "like")
    changed = log.withColumn("event", F.col("event").withField("reaction_type", F.coalesce(kind, "event.reaction_type")))
    _replace(spark, source, "feed_events", changed.where("not (date = '2022-05-31' and event_type = 'reaction')"))
    lines = spark.read.parquet(data_dir("sf0.001") + "/raw_event_lines.parquet")
    new = '{"ts":"2022-06-01 10:00:00.000000","event":{"message_id":1,"message_from":2}}'
    _replace(spark, source, "raw_event_lines", lines.unionByName(spark.createDataFrame([("message", new)], lines.schema)))
    fresh = os.path.join(scratch, "fresh")
    os.mkdir(fresh)
    for name in ("feed_events", "tags_verified", "raw_event_lines"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), fresh)
    after = rows(jobs.connection_interests_d7(spark, source))
    assert after != before and after == rows(jobs.connection_interests_d7(spark, fresh))
    again = rows(jobs.merge_late_raw_events(spark, source))
    assert again != merged and again == rows(jobs.merge_late_raw_events(spark, fresh))
    again = jobs.deduplicate_event_partition(spark, source)
    assert rows(again) != compacted and again.where("event_type = 'reaction'").count() == 0
    second = {r.step: r.rows_written for r in jobs.daily_marts_run(spark, source).collect()}
    assert second["ingest_raw_events_day"] == report["ingest_raw_events_day"] + 1

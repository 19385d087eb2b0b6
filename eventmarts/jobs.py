"""Scheduled jobs: each mart with its configured run date, window and threshold.

Every job takes a Spark session and the folder holding the source tables
(``feed_events``, ``raw_event_lines``, ``tags_verified``, ``cities`` and the
other reference tables, one ``<name>.parquet`` each).  Jobs that keep a mart
write it under the lake root (see ``eventmarts.session.lake_root``), replacing
only what the run recomputes, and return the stored result; the others return
the report directly.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts import runs, schemas
from eventmarts.plans import activity, channels, churn, communities, connections, geo, graph, interests, predictions, quality, sketches, tags
from eventmarts.sources import ingest, lake, raw, reference, sinks
from eventmarts.operators.visits import city_visits
from eventmarts.session import lake_root, materialize
from eventmarts.streaming import jobs as streams

# The configured schedule: run dates, windows and thresholds of each mart.
RUN_DATE = dt.date(2022, 5, 31)
SHORT_RUN_DATE = dt.date(2022, 5, 25)
HISTORY_SCAN_UNTIL = dt.date(2022, 5, 15)
BATCH_DATE = dt.date(2022, 6, 1)
PROCESSED_AT = dt.datetime(2022, 6, 1, 0, 0, 0)
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2022, 5, 1), dt.date(2022, 5, 31)
SHORT_DEPTH, MONTH_DEPTH, LONG_DEPTH = 7, 28, 84
SHORT_THRESHOLD, LONG_THRESHOLD = 100, 1000
HOME_MIN_DAYS = 27
NEARBY_KM = 1.0
RECOMMENDATION_RUNS = dt.date(2022, 3, 7), dt.date(2022, 5, 23)


# --- inputs -----------------------------------------------------------------


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The curated event log of ``folder`` in flat form."""
    return lake.read_events(spark, lake.table_path(folder, lake.FEED_EVENTS))


def verified(spark: SparkSession, folder: str) -> DataFrame:
    """The verified-tag reference table."""
    return lake.read_table(spark, folder, lake.TAGS_VERIFIED)


def cities(spark: SparkSession, folder: str) -> DataFrame:
    """The city table used to place events."""
    return lake.read_table(spark, folder, lake.CITIES)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One day's raw backend feed: ``event_type`` (the feed) and ``line`` (JSON)."""
    return lake.read_table(spark, folder, lake.RAW_EVENT_LINES)


def mart_root(spark: SparkSession, folder: str, name: str) -> str:
    """Folder of mart ``name`` in the lake of ``folder``."""
    return os.path.join(lake_root(spark, folder), "marts", name)


def flat(df: DataFrame) -> DataFrame:
    """The flat event columns, in their standard order."""
    return df.select(*schemas.FLAT_NAMES)


# --- scans ------------------------------------------------------------------


def message_window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows of the 7 days ending on the run date."""
    return flat(lake.scan_window(events(spark, folder), RUN_DATE, SHORT_DEPTH, "message"))


def all_types_window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every type in the 7 days ending on the run date."""
    return flat(lake.scan_window_all(events(spark, folder), RUN_DATE, SHORT_DEPTH))


def message_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All message history up to the as-of bound of a backfill."""
    return flat(lake.scan_history(events(spark, folder), "message", HISTORY_SCAN_UNTIL))


# --- tag marts ----------------------------------------------------------------


def _tag_candidates(spark: SparkSession, folder: str, depth: int, threshold: int) -> DataFrame:
    result = tags.tag_candidates(events(spark, folder), verified(spark, folder), RUN_DATE, depth, threshold)
    leaf = sinks.write_snapshot(result, mart_root(spark, folder, "tag_candidates"), "tag_candidates", depth, RUN_DATE)
    return sinks.read_back(spark, leaf).select("tag", "suggested_count")


def tag_candidates_d7(spark: SparkSession, folder: str) -> DataFrame:
    """Unverified tags with at least 100 authors in 7 days; kept as the day's snapshot."""
    return _tag_candidates(spark, folder, SHORT_DEPTH, SHORT_THRESHOLD)


def tag_candidates_d84(spark: SparkSession, folder: str) -> DataFrame:
    """Unverified tags with at least 1000 authors in 84 days; kept as the day's snapshot."""
    return _tag_candidates(spark, folder, LONG_DEPTH, LONG_THRESHOLD)


SCALED_SHARE = 0.05


def tag_candidates_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """7-day candidates used by at least 5% of the window's active authors; kept as the day's snapshot."""
    result = tags.tag_candidates_scaled(events(spark, folder), verified(spark, folder), RUN_DATE, SHORT_DEPTH, SCALED_SHARE)
    leaf = sinks.write_snapshot(result, mart_root(spark, folder, "tag_candidates"), "tag_candidates_scaled", SHORT_DEPTH, RUN_DATE)
    return sinks.read_back(spark, leaf).select("tag", "suggested_count", "threshold")


def tag_candidate_history(spark: SparkSession, folder: str) -> DataFrame:
    """The 7-day candidates for every day of May 2022, one snapshot per date."""
    result = tags.tag_candidate_history(
        events(spark, folder), verified(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, SHORT_DEPTH, SHORT_THRESHOLD
    )
    root = os.path.join(mart_root(spark, folder, "tag_candidates"), f"tag_candidates_d{SHORT_DEPTH}")
    days = [BACKFILL_FIRST + dt.timedelta(days=i) for i in range((BACKFILL_LAST - BACKFILL_FIRST).days + 1)]
    sinks.write_partitioned(result, root, ["date"], days)
    stored = sinks.read_back(spark, root)
    return stored.where(F.col("date").between(F.lit(BACKFILL_FIRST), F.lit(BACKFILL_LAST))).select(
        "date", "tag", "suggested_count"
    )


def daily_tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and tag: uses, authors and messages."""
    return tags.daily_tag_usage(events(spark, folder))


def tag_trend_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Tag use in the last week against the week before."""
    return tags.tag_trend(events(spark, folder), RUN_DATE, 7)


def verified_tag_usage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of tag uses that are verified tags."""
    return tags.verified_tag_usage_share(events(spark, folder), verified(spark, folder))


# --- interest marts -------------------------------------------------------------


def post_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's top three tags of the last 7 days."""
    return interests.post_interests(events(spark, folder), RUN_DATE, SHORT_DEPTH)


def reaction_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's top three liked and disliked tags of the last 7 days."""
    return interests.reaction_interests(events(spark, folder), RUN_DATE, SHORT_DEPTH)


def _log_state(spark: SparkSession, folder: str) -> str:
    return sinks.files_state(spark, lake.table_path(folder, lake.FEED_EVENTS))


def _note_interests(spark: SparkSession, folder: str, root: str, days: list[dt.date]) -> None:
    """Record which state of the log the stored interests of ``days`` were built from."""
    state = _log_state(spark, folder)
    sinks.write_states(spark, f"{root}-state", {**sinks.read_states(spark, f"{root}-state"), **{str(d): state for d in days}})


def _user_interests(spark: SparkSession, folder: str, date: dt.date, depth: int) -> DataFrame:
    root = mart_root(spark, folder, f"user_interests_d{depth}")
    runs.build_user_interests(events(spark, folder), root, date, depth)
    _note_interests(spark, folder, root, [date])
    return lake.scan_mart(spark, root, date).select("user_id", "date", *interests.INTEREST_SLOTS)


def user_interests_d7(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-7 user-interests mart for its run date, stored and returned."""
    return _user_interests(spark, folder, SHORT_RUN_DATE, SHORT_DEPTH)


def user_interests_d28(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-28 user-interests mart for its run date, stored and returned."""
    return _user_interests(spark, folder, RUN_DATE, MONTH_DEPTH)


def user_tag_signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-user tag count of the last 28 days, for posts, likes and dislikes, ranked."""
    return interests.user_tag_signal_counts(events(spark, folder), RUN_DATE, MONTH_DEPTH)


def _backfill_interests(spark: SparkSession, folder: str, depth: int) -> DataFrame:
    root = mart_root(spark, folder, f"user_interests_d{depth}")
    days = [BACKFILL_FIRST + dt.timedelta(days=i) for i in range((BACKFILL_LAST - BACKFILL_FIRST).days + 1)]
    result = interests.user_interests_range(events(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, depth)
    sinks.write_partitioned(result, root, ["date"], days)
    _note_interests(spark, folder, root, days)
    stored = sinks.read_back(spark, root)
    return stored.where(F.col("date").between(F.lit(BACKFILL_FIRST), F.lit(BACKFILL_LAST))).select(
        "user_id", "date", *interests.INTEREST_SLOTS
    )


def backfill_user_interests(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-7 user-interests mart for every date of May 2022, each as of its own date."""
    return _backfill_interests(spark, folder, SHORT_DEPTH)


def user_interests_d28_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-28 user-interests mart for every date of May 2022, each as of its own date, in one pass."""
    return _backfill_interests(spark, folder, MONTH_DEPTH)


def rebuild_user_interests_date(spark: SparkSession, folder: str, root: str, date: dt.date, depth: int) -> DataFrame:
    """Recompute one date of a stored user-interests mart, replacing only that date."""
    result = interests.user_interests(events(spark, folder), date, depth)
    sinks.write_date(result, root, date)
    return sinks.read_back(spark, root)


# --- connection marts -------------------------------------------------------------


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return interests.user_interests(events(spark, folder), SHORT_RUN_DATE, SHORT_DEPTH)


def contact_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Commonest like and dislike slots among each user's contacts (7 days)."""
    return connections.contact_interests(events(spark, folder), _profiles(spark, folder), SHORT_RUN_DATE, SHORT_DEPTH)


def contact_interests_per_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Contact interests voted once per message direction."""
    return connections.contact_interests(
        events(spark, folder), _profiles(spark, folder), SHORT_RUN_DATE, SHORT_DEPTH, per_direction=True
    )


def subscription_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Top verified tags across each user's subscribed channels (7 days of posts)."""
    return connections.subscription_interests(events(spark, folder), verified(spark, folder), SHORT_RUN_DATE, SHORT_DEPTH)


def subscription_interests_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed-channel tags ranked per channel, repeats kept, subscriptions of any date."""
    return connections.subscription_interests(
        events(spark, folder), verified(spark, folder), SHORT_RUN_DATE, SHORT_DEPTH, per_channel=True, as_of=False
    )


def connection_interests_d7(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-7 connection-interests mart, built from the stored user-interests mart.

    The user-interests partition of the run date is read as stored (the daily
    run writes it just before); it is built first when it is missing or was
    built from another state of the log.
    """
    ui_root = mart_root(spark, folder, f"user_interests_d{SHORT_DEPTH}")
    if sinks.read_states(spark, f"{ui_root}-state").get(str(SHORT_RUN_DATE)) != _log_state(spark, folder):
        user_interests_d7(spark, folder)
    root = mart_root(spark, folder, f"connection_interests_d{SHORT_DEPTH}")
    runs.build_connection_interests(events(spark, folder), verified(spark, folder), ui_root, root, SHORT_RUN_DATE, SHORT_DEPTH)
    return lake.scan_mart(spark, root, SHORT_RUN_DATE).select(
        "user_id", "date", *connections.DIRECT_SLOTS, *connections.SUB_SLOTS
    )


def connection_interests_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-7 connection-interests mart for every date of May 2022, from the stored user-interests mart.

    The user-interests backfill is stored first; the connection mart of all
    dates is then computed in one pass and written one partition per date.
    """
    profiles = backfill_user_interests(spark, folder)
    root = mart_root(spark, folder, f"connection_interests_d{SHORT_DEPTH}")
    days = [BACKFILL_FIRST + dt.timedelta(days=i) for i in range((BACKFILL_LAST - BACKFILL_FIRST).days + 1)]
    result = connections.connection_interests_range(
        events(spark, folder), profiles, verified(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, SHORT_DEPTH
    )
    sinks.write_partitioned(result, root, ["date"], days)
    stored = sinks.read_back(spark, root)
    return stored.where(F.col("date").between(F.lit(BACKFILL_FIRST), F.lit(BACKFILL_LAST))).select(
        "user_id", "date", *connections.DIRECT_SLOTS, *connections.SUB_SLOTS
    )


def channel_verified_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Verified tag uses per channel in the last 7 days."""
    return channels.channel_verified_tag_counts(events(spark, folder), verified(spark, folder), RUN_DATE, SHORT_DEPTH)


def contact_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The undirected private-message graph of the last 7 days."""
    return activity.contact_graph_edges(events(spark, folder), RUN_DATE, SHORT_DEPTH)


def contact_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of the private-message graph up to the run date."""
    return graph.contact_components(events(spark, folder), RUN_DATE)


def contact_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users who write mostly among themselves, up to the run date."""
    return communities.contact_communities(events(spark, folder), RUN_DATE)


def channel_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each user, the ten public channels that most of their contacts subscribe to and they don't."""
    return graph.channel_recommendations(events(spark, folder), lake.read_table(spark, folder, lake.CHANNELS), RUN_DATE)


def user_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of users over who likes whose messages."""
    return graph.influence_rank(events(spark, folder), RUN_DATE)


def mutual_contact_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-contacts sharing at least three contacts in the last 7 days."""
    return graph.mutual_contact_suggestions(events(spark, folder), RUN_DATE, SHORT_DEPTH, 3)


# --- ingest and reference tables ----------------------------------------------------


def log_root(spark: SparkSession, folder: str) -> str:
    """Folder of the curated log kept by the ingest jobs."""
    return os.path.join(lake_root(spark, folder), "events")


def rejects_root(spark: SparkSession, folder: str) -> str:
    """Folder of quarantined raw lines."""
    return os.path.join(lake_root(spark, folder), "rejects")


def ingest_raw_events_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batch day of raw JSON into the curated log and quarantine invalid lines."""
    root = log_root(spark, folder)
    ingest.ingest_day(raw_lines(spark, folder), BATCH_DATE, root, rejects_root(spark, folder))
    return flat(lake.read_events(spark, root).where(F.col("date") == F.lit(BATCH_DATE)))


def merge_late_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every valid raw line into the stored day of its own event time."""
    root = os.path.join(lake_root(spark, folder), "merged_events")
    days = ingest.merge_late(raw_lines(spark, folder), root, rejects_root(spark, folder), events(spark, folder))
    if not days:
        return flat(events(spark, folder)).limit(0)
    stored = lake.read_events(spark, root)
    return flat(stored.where(F.col("date").isin(days)))


def snapshot_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current copy and dated history of every reference table, with rows written."""
    root = os.path.join(lake_root(spark, folder), "snapshots")
    return reference.snapshot_tables(spark, folder, lake.REFERENCE_TABLES, root, RUN_DATE)


def reject_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine stored rows that break a payload rule; keep the rest as the clean log."""
    root = lake_root(spark, folder)
    checked = quality.validate_events(events(spark, folder))
    q_path = os.path.join(root, "quarantine")
    c_path = os.path.join(root, "clean_events")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(q_path)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("date", "event_type").parquet(c_path)
    return sinks.read_back(spark, q_path).select(*schemas.FLAT_NAMES, "reason")


def deduplicate_event_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the run date of the stored log so every repeated delivery is kept once."""
    root = os.path.join(lake_root(spark, folder), "compacted_events")
    ingest.deduplicate_partition(spark, root, RUN_DATE, events(spark, folder))
    return flat(lake.read_events(spark, root).where(F.col("date") == F.lit(RUN_DATE)))


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The log without the rows that name a deleted account; only days with such rows are stored anew."""
    log = flat(events(spark, folder))
    deleted = lake.read_table(spark, folder, lake.USERS).where("status = 'deleted'")
    root = os.path.join(lake_root(spark, folder), "erased_events")
    days = ingest.erase_accounts(deleted, root, log)
    if not days:
        return log
    erased = lake.read_events(spark, root).where(F.col("date").isin(days))
    return log.where(~F.col("date").isin(days)).unionByName(flat(erased))


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per day and event type."""
    return quality.event_quality_report(events(spark, folder))


# --- activity --------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct acting users and rows of each event type."""
    return activity.daily_active_users(events(spark, folder))


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: messages, reactions, subscriptions and tags used."""
    return activity.user_daily_activity(events(spark, folder))


def top_active_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the 20 most active users and their share of the day's attributed rows."""
    return activity.top_active_users_daily(events(spark, folder), 20)


def dormant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users active before the 28 days ending on the run date but not in them, with their status."""
    return activity.dormant_users(events(spark, folder), lake.read_table(spark, folder, lake.USERS), RUN_DATE, MONTH_DEPTH)


def user_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first and last activity, active days and rows over the whole log."""
    return activity.user_first_last_seen(events(spark, folder))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week."""
    return activity.weekly_retention_cohorts(events(spark, folder))


def message_reaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored message: likes, dislikes, other reactions, reactors and first reaction time."""
    return activity.message_reaction_summary(events(spark, folder))


def top_liked_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """For each day, the ten messages first stored that day with the most likes."""
    return activity.top_liked_messages_daily(events(spark, folder), 10)


def channel_subscriber_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel up to the run date: distinct subscribers, subscription rows and posts."""
    return channels.channel_subscriber_counts(events(spark, folder), lake.read_table(spark, folder, lake.CHANNELS), RUN_DATE)


def channel_subscription_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: first-time subscribers and the running distinct total."""
    return channels.channel_subscription_growth_daily(events(spark, folder))


def channel_engagement_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and week: posts, tagged posts, and the likes and dislikes they received."""
    return channels.channel_engagement_weekly(events(spark, folder))


def channel_admin_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel administrator: posts to their channel in the 28 days ending on the run date."""
    admins = lake.read_table(spark, folder, lake.CHANNEL_ADMINS)
    return channels.channel_admin_activity(events(spark, folder), admins, RUN_DATE, MONTH_DEPTH)


def channel_tag_trends_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, week and verified tag: uses that week against the week before."""
    return channels.channel_tag_trends_weekly(events(spark, folder), verified(spark, folder), RUN_DATE)


def group_activity_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per group chat and week: messages and distinct authors."""
    return channels.group_activity_weekly(events(spark, folder))


# --- geo ----------------------------------------------------------------------------------


def _write_enriched(spark: SparkSession, folder: str, root: str, days: list[dt.date] | None = None) -> None:
    base = flat(events(spark, folder))
    if days is not None:
        base = base.where(F.col("date").isin(days))
    cores = spark.sparkContext.defaultParallelism
    if base.rdd.getNumPartitions() < cores:
        # Too few input splits to keep every core busy in the Python step.
        base = base.repartition(cores, "date")
    enriched = geo.enrich_with_city(base, cities(spark, folder))
    sinks.write_partitioned(enriched, root, ["date"])


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """The city-enriched event table, reused by every geo mart and kept true to its inputs.

    Beside the table lies what each stored day was made from.  Days that are new
    or whose events changed are labelled again, all days if the city table
    changed, and days that left the log are no longer read.
    """
    root = mart_root(spark, folder, "events_city")
    source = lake.table_path(folder, lake.FEED_EVENTS)
    towns = sinks.content_state(cities(spark, folder))
    log = f"{towns} {sinks.files_state(spark, source)}"
    known = sinks.read_states(spark, f"{root}-state")
    if known.get("log") != log:
        listed = sinks.list_partitions(spark, source)
        first = not listed and not sinks.path_exists(spark, root)
        if first:
            # Nothing to compare with: label everything, then take the states from the many files just written.
            _write_enriched(spark, folder, root)
            days = sinks.content_states(flat(sinks.read_back(spark, root)), "date")
        elif listed:
            days = {d: sinks.files_state(spark, sinks.partition_path(source, d)) for d in listed}
        else:
            days = sinks.content_states(flat(events(spark, folder)), "date")
        days = {d: f"{towns} {state}" for d, state in days.items()}
        changed = sorted(lake.as_date(d) for d, state in days.items() if known.get(d) != state)
        if changed and not first:
            _write_enriched(spark, folder, root, changed if len(changed) < len(days) else None)
        known = {**days, "log": log}
        sinks.write_states(spark, f"{root}-state", known)
    current = [lake.as_date(d) for d in known if d != "log"]
    return sinks.read_back(spark, root).where(F.col("date").isin(current))


def _located_messages(spark: SparkSession, folder: str) -> DataFrame:
    return geo.located_messages(enriched_events(spark, folder), None, RUN_DATE)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return city_visits(_located_messages(spark, folder))


def _located_events(spark: SparkSession, folder: str, until: dt.date | None = RUN_DATE) -> DataFrame:
    return geo.located_events(enriched_events(spark, folder), None, until)


def events_city_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event with its nearest city; only days that changed are labelled again."""
    return enriched_events(spark, folder).select(*schemas.FLAT_NAMES, "zone_id", "city")


def events_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Located events with acting user, city and local wall-clock time."""
    return geo.events_local_time(_located_events(spark, folder, None))


def local_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events per city, local hour of day and event type."""
    return geo.local_hour_activity(_located_events(spark, folder, None))


def city_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and city: distinct acting users and located rows."""
    return geo.city_daily_active_users(_located_events(spark, folder, None))


def current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's current city: that of their last located message."""
    return geo.current_city(_located_messages(spark, folder))


def city_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's city visits up to the run date, with their length in days."""
    return geo.city_stays(_located_messages(spark, folder))


def home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's home city: the latest visit longer than 27 days."""
    return geo.home_city(_visits(spark, folder), HOME_MIN_DAYS)


def travel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's number of visits and visited cities in time order."""
    return geo.travel_history(_visits(spark, folder))


def user_geo_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user geo mart for the run date, stored and returned."""
    root = mart_root(spark, folder, "user_geo")
    sinks.write_date(geo.user_geo_mart(_visits(spark, folder), HOME_MIN_DAYS), root, RUN_DATE)
    return lake.scan_mart(spark, root, RUN_DATE).select("user_id", "act_city", "home_city", "travel_count", "travel_array")


def user_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """When and in which city each user first appears in the located history."""
    return geo.registrations(_located_events(spark, folder)).select("user_id", "reg_ts", "zone_id", "city")


def zone_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The per-city weekly and monthly activity mart for the run date, stored and returned."""
    root = mart_root(spark, folder, "zone_activity")
    sinks.write_date(geo.zone_activity(_located_events(spark, folder)), root, RUN_DATE)
    return lake.scan_mart(spark, root, RUN_DATE).drop("date")


def zone_mart_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly figures of the zone mart that change once all delivered lines are in the log; stores the corrected mart.

    Only the late events are labelled with their city; the others are read from the enriched table.
    """
    late = raw.valid_events(raw.parse_lines(delivered_lines(spark, folder))).where(F.col("date") <= F.lit(RUN_DATE))
    late = materialize(late, "late-events")
    days = [r["date"] for r in late.select("date").distinct().collect()]
    fresh = late.subtract(flat(events(spark, folder)).where(F.col("date").isin(days)))
    old = _located_events(spark, folder).select("event_type", "date", "ts", "zone_id", "city", "actor")
    new = old.unionByName(geo.located_events(fresh, cities(spark, folder)).select(*old.columns))
    root = mart_root(spark, folder, "zone_activity_restated")
    sinks.write_date(geo.zone_activity(new), root, RUN_DATE)
    return geo.changed_figures(geo.zone_activity(old), lake.scan_mart(spark, root, RUN_DATE))


def regional_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity per region, per country and in all, with distinct active users on each level."""
    return geo.regional_activity(_located_events(spark, folder), lake.read_table(spark, folder, lake.CITY_REGIONS))


def leading_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The leading city by messages, likes, subscriptions and registrations."""
    return geo.leading_cities(_located_events(spark, folder))


def user_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's latest known position and city, the input of proximity matching."""
    return geo.user_last_position(_located_messages(spark, folder))


def nearby_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users whose latest positions are at most 1 km apart."""
    unlabelled = events(spark, folder).withColumns({c: F.lit(None) for c in geo.LABELS})  # no city is needed
    return geo.nearby_user_pairs(geo.located_messages(unlabelled, None, RUN_DATE), NEARBY_KM)


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly recommendation mart for the processing time, stored and returned."""
    root = mart_root(spark, folder, "friend_recommendations")
    recs = geo.friend_recommendations(events(spark, folder), _located_messages(spark, folder), RUN_DATE, PROCESSED_AT, NEARBY_KM)
    leaf = os.path.join(root, f"processed={PROCESSED_AT.strftime('%Y-%m-%dT%H%M%S')}")
    recs.write.mode("overwrite").parquet(leaf)
    return sinks.read_back(spark, leaf).select("user_left", "user_right", "processed_dttm", "zone_id", "local_time")


def friend_recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per Monday: recommended pairs, those not recommended before, and those that then wrote to each other."""
    return geo.recommendation_outcomes(events(spark, folder), _located_messages(spark, folder), *RECOMMENDATION_RUNS, NEARBY_KM)


def channel_reach_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and city: subscribers who currently live there."""
    return geo.channel_reach_by_city(events(spark, folder), _located_messages(spark, folder), RUN_DATE)


def home_city_population(spark: SparkSession, folder: str) -> DataFrame:
    """Per home city: residents and how many of them are elsewhere now."""
    located = _located_messages(spark, folder)
    return geo.home_city_population(city_visits(located), located, HOME_MIN_DAYS)


def visitor_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and month: messages written by residents and by visitors."""
    located = _located_messages(spark, folder)
    return geo.visitor_share_by_city(located, city_visits(located), HOME_MIN_DAYS)


def city_transition_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive visits per ordered pair of cities, and the users making them."""
    return geo.city_transition_flows(_visits(spark, folder))


# --- predictions ---------------------------------------------------------------------

LIKE_MODEL_CUTOFF = dt.date(2022, 5, 25)
CHURN_DATE = dt.date(2022, 5, 3)
SEGMENTS = 8


def like_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each recent like/dislike is a like, from a model of earlier reactions."""
    return predictions.like_probability(events(spark, folder), LIKE_MODEL_CUTOFF, RUN_DATE)


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each user active in the last 28 days is to fall silent in the next 28."""
    return churn.churn_risk(events(spark, folder), CHURN_DATE, MONTH_DEPTH)


def next_city_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most likely next city, from everyone's and their own city transitions."""
    return predictions.next_city(_visits(spark, folder))


def user_interest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Users clustered by the tags they post and like (28 days) and where they are now."""
    counts = interests.signal_counts(events(spark, folder), RUN_DATE, RUN_DATE, MONTH_DEPTH).where(
        F.col("signal").isin("post", "like")
    )
    per_user = counts.groupBy("user_id", "tag").agg(F.sum("count").alias("count"))
    current = geo.last_located_message(_located_messages(spark, folder)).select("user_id", "lat", "lon")
    return predictions.interest_segments(per_user, current, k=SEGMENTS)


# --- estimates -----------------------------------------------------------------------


def approx_tag_candidates_d84(spark: SparkSession, folder: str) -> DataFrame:
    """84-day verification candidates with estimated distinct-author counts."""
    return sketches.approx_tag_candidates(events(spark, folder), verified(spark, folder), RUN_DATE, LONG_DEPTH, LONG_THRESHOLD)


def approx_trending_tags_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the twenty most used tags."""
    return sketches.trending_tags_daily(events(spark, folder), 20)


def approx_city_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day and city."""
    return sketches.approx_city_daily_active_users(_located_events(spark, folder, None))


def approx_messages_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per current city: approximate median, 90th and 99th percentile of messages per user."""
    return sketches.messages_per_user_quantiles(events(spark, folder), _located_messages(spark, folder), RUN_DATE)


# --- the daily run -----------------------------------------------------------------------

REPORT = T.StructType(
    [
        T.StructField("step", T.StringType(), False),
        T.StructField("run_date", T.DateType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def daily_steps() -> list[tuple[str, dt.date, int, object]]:
    """The daily run in dependency order: ingest, tag marts, user marts, then connection marts."""
    return [
        ("ingest_raw_events_day", BATCH_DATE, 1, ingest_raw_events_day),
        ("tag_candidates_d7", RUN_DATE, SHORT_DEPTH, tag_candidates_d7),
        ("tag_candidates_d84", RUN_DATE, LONG_DEPTH, tag_candidates_d84),
        ("user_interests_d7", SHORT_RUN_DATE, SHORT_DEPTH, user_interests_d7),
        ("user_interests_d28", RUN_DATE, MONTH_DEPTH, user_interests_d28),
        ("connection_interests_d7", SHORT_RUN_DATE, SHORT_DEPTH, connection_interests_d7),
    ]


def daily_marts_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily steps in order and report the rows each one wrote.

    Each finished step records its report row in a ledger next to the marts.
    A run that stopped part way is simply started again: finished steps are
    skipped, and an unfinished step rewrites its own partitions from scratch,
    so nothing is duplicated or left half written.  A ledger holds for one state
    of the log, the raw feed and the verified tags; when they change, all steps run.
    """
    state = " ".join(
        sinks.files_state(spark, lake.table_path(folder, name)) for name in (lake.FEED_EVENTS, lake.RAW_EVENT_LINES, lake.TAGS_VERIFIED)
    )
    digest = hashlib.sha1(state.encode()).hexdigest()[:12]
    ledger = os.path.join(lake_root(spark, folder), "runs", f"daily-{BATCH_DATE.isoformat()}-{digest}")
    for name, run_date, depth, step in daily_steps():
        done = os.path.join(ledger, name)
        if sinks.path_exists(spark, os.path.join(done, "_SUCCESS")):
            continue
        written = step(spark, folder).count()
        spark.createDataFrame([(name, run_date, depth, written)], REPORT).coalesce(1).write.mode("overwrite").parquet(done)
    return spark.read.schema(REPORT).parquet(*[os.path.join(ledger, name) for name, *_ in daily_steps()])


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All raw lines with the day of their delivery: ``batch_date, event_type, line``."""
    later = lake.read_table(spark, folder, lake.RAW_EVENT_BATCHES).select("batch_date", "event_type", "line")
    return raw_lines(spark, folder).select(F.lit(BATCH_DATE).alias("batch_date"), "event_type", "line").unionByName(later)


def consecutive_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The daily runs of all delivered batches, one after another; returns the connection mart of every run date."""
    lines = delivered_lines(spark, folder)
    root = os.path.join(lake_root(spark, folder), "consecutive_runs")
    log = lake.table_path(folder, lake.FEED_EVENTS)
    days = runs.run_batches(spark, log, lines, verified(spark, folder), root, SHORT_DEPTH, SHORT_THRESHOLD)
    stored = sinks.read_back(spark, runs.mart_path(root, "connection_interests", SHORT_DEPTH))
    return stored.where(F.col("date").isin(days)).select("user_id", "date", *connections.DIRECT_SLOTS, *connections.SUB_SLOTS)


# --- streams -------------------------------------------------------------------------


def _stream_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    return os.path.join(lake_root(spark, folder), "streams", *parts)


def stream_city_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the city-enriched event table current as the log streams in; returns the table."""
    out = _stream_dir(spark, folder, "events_city")
    query = streams.city_enrichment_stream(
        spark, lake.table_path(folder, lake.FEED_EVENTS), cities(spark, folder), out, _stream_dir(spark, folder, "_checkpoints", "events_city")
    )
    streams.run(query)
    return sinks.read_back(spark, out).select(*schemas.FLAT_NAMES, "zone_id", "city")


def stream_ingest_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw feed continuously, exactly once; returns the curated rows it holds."""
    root = _stream_dir(spark, folder, "events")
    query = streams.ingest_stream(
        spark,
        lake.table_path(folder, lake.RAW_EVENT_LINES),
        root,
        _stream_dir(spark, folder, "rejects"),
        _stream_dir(spark, folder, "_checkpoints", "ingest"),
    )
    streams.run(query)
    return flat(lake.read_events(spark, root))


def stream_zone_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running located events per day, city and type over the streamed log."""
    table = _stream_dir(spark, folder, "zone_daily_counts")
    query = streams.zone_daily_counts_stream(
        spark, lake.table_path(folder, lake.FEED_EVENTS), cities(spark, folder), table, _stream_dir(spark, folder, "_checkpoints", "zone_daily_counts")
    )
    streams.run(query)
    return streams.latest_rows(sinks.read_back(spark, table), ["date", "zone_id", "event_type"])


def stream_tag_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct authors, uses and first use per tag over the streamed messages."""
    table = _stream_dir(spark, folder, "tag_author_pairs")
    query = streams.tag_author_stream(
        spark, lake.table_path(folder, lake.FEED_EVENTS), table, _stream_dir(spark, folder, "_checkpoints", "tag_author_pairs")
    )
    streams.run(query)
    return streams.tag_author_summary(sinks.read_back(spark, table))

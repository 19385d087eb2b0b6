"""Geo marts: where users are, where they travel, and what happens in each city.

Every event with coordinates is labelled with its nearest city.  The user marts
follow each author's located messages up to the run date; the zone marts count
located events of every type per city.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.events import acting_user, month_start, week_start
from eventmarts.functions.geo import local_time, nearest_city, unit_vector_km
from eventmarts.operators.encounters import count_encounters
from eventmarts.operators.proximity import pairs_within
from eventmarts.operators.visits import city_visits
from eventmarts.session import materialize
from eventmarts.sources.lake import as_date, scan_history


LABELS = ("zone_id", "city", "timezone")


def enrich_with_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Every event with ``zone_id``, ``city`` and ``timezone`` of its nearest city (NULL without coordinates)."""
    return nearest_city(events, cities)


def _labelled(rows: DataFrame, cities: DataFrame | None) -> DataFrame:
    """Rows with their city: taken from an already enriched table, else computed."""
    if all(c in rows.columns for c in LABELS):
        return rows
    if cities is None:
        raise ValueError("events carry no city labels and no city table was given")
    return nearest_city(rows.drop(*[c for c in LABELS if c in rows.columns]), cities)


def located_messages(events: DataFrame, cities: DataFrame | None, date: str | dt.date) -> DataFrame:
    """Authors' messages with coordinates up to ``date``.

    Returns ``user_id, ts, message_id, date, lat, lon, zone_id, city, timezone``.
    ``events`` may be the enriched event table (with ``zone_id``, ``city`` and
    ``timezone``), in which case no distances are computed again.  Repeated
    deliveries stay; the marts below treat rows equal in ``ts`` and
    ``message_id`` as one message.
    """
    msgs = scan_history(events, "message", date).where(
        F.col("message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    keep = ["ts", "message_id", "date", "lat", "lon", *[c for c in LABELS if c in msgs.columns]]
    rows = msgs.select(F.col("message_from").alias("user_id"), *keep)
    return _labelled(rows, cities).select("user_id", "ts", "message_id", "date", "lat", "lon", *LABELS)


def located_events(events: DataFrame, cities: DataFrame | None, date: str | dt.date | None = None) -> DataFrame:
    """Rows of any type with coordinates (up to ``date`` when given), with their city and acting user."""
    rows = scan_history(events, None, date).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return _labelled(rows.withColumn("actor", acting_user()), cities)


def last_located_message(located: DataFrame) -> DataFrame:
    """Each author's last located message: ``user_id, ts, message_id, date, lat, lon, zone_id, city, timezone``.

    Of rows equal in ``(ts, message_id)`` the one with the least date and
    position wins, as in the visits.
    """
    order = F.struct(
        "ts",
        "message_id",
        (-F.unix_date("date")).alias("nd"),
        (-F.col("lat")).alias("nlat"),
        (-F.col("lon")).alias("nlon"),
        "date",
        "lat",
        "lon",
        "zone_id",
        "city",
        "timezone",
    )
    last = located.groupBy("user_id").agg(F.max(order).alias("l"))
    return last.select("user_id", "l.ts", "l.message_id", "l.date", "l.lat", "l.lon", "l.zone_id", "l.city", "l.timezone")


def current_city(located: DataFrame) -> DataFrame:
    """``user_id, zone_id, city, last_ts``: the city of each author's last located message."""
    last = last_located_message(located)
    return last.select("user_id", "zone_id", "city", F.col("ts").alias("last_ts"))


def user_last_position(located: DataFrame) -> DataFrame:
    """``user_id, ts, message_id, lat, lon, zone_id`` of each author's last located message."""
    return last_located_message(located).select("user_id", "ts", "message_id", "lat", "lon", "zone_id")


def city_stays(located: DataFrame) -> DataFrame:
    """One row per visit: ``user_id, visit_no, zone_id, city, first_ts, last_ts, length_days``."""
    return city_visits(located).select(
        "user_id", "visit_no", "zone_id", "city", "first_ts", "last_ts", "length_days"
    )


def home_city(visits: DataFrame, longer_than_days: int = 27) -> DataFrame:
    """``user_id, zone_id, city, length_days`` of each user's latest visit longer than the limit."""
    long = visits.where(F.col("length_days") > F.lit(longer_than_days))
    latest = long.groupBy("user_id").agg(F.max(F.struct("visit_no", "zone_id", "city", "length_days")).alias("v"))
    return latest.select("user_id", "v.zone_id", "v.city", "v.length_days")


def travel_history(visits: DataFrame) -> DataFrame:
    """``user_id, travel_count, travel_array``: visit count and visited city names in time order."""
    per_user = visits.groupBy("user_id").agg(
        F.count("*").alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("v"),
    )
    return per_user.select("user_id", "travel_count", F.transform("v", lambda x: x["city"]).alias("travel_array"))


def user_geo_mart(visits: DataFrame, longer_than_days: int = 27) -> DataFrame:
    """Per user: current city, home city, visit count and the ordered list of visited cities.

    The current city is that of the last visit, which holds the last located
    message.  One aggregate over the visits yields all four columns.
    """
    home = F.when(F.col("length_days") > F.lit(longer_than_days), F.struct("visit_no", "city"))
    per_user = visits.groupBy("user_id").agg(
        F.max(F.struct("visit_no", "city")).alias("last"),
        F.max(home).alias("home"),
        F.count("*").alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("v"),
    )
    return per_user.select(
        "user_id",
        F.col("last.city").alias("act_city"),
        F.col("home.city").alias("home_city"),
        "travel_count",
        F.transform("v", lambda x: x["city"]).alias("travel_array"),
    )


def city_transition_flows(visits: DataFrame) -> DataFrame:
    """Counts of consecutive visits per ordered pair of cities, and how many users made them."""
    src = visits.select("user_id", "visit_no", F.col("zone_id").alias("from_zone"))
    dst = visits.select("user_id", (F.col("visit_no") - 1).alias("visit_no"), F.col("zone_id").alias("to_zone"))
    moves = src.join(dst, ["user_id", "visit_no"])
    return moves.groupBy("from_zone", "to_zone").agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def home_city_population(visits: DataFrame, located: DataFrame, longer_than_days: int = 27) -> DataFrame:
    """Per home city: residents and how many of them are elsewhere now."""
    home = home_city(visits, longer_than_days).select("user_id", F.col("zone_id").alias("home_zone"))
    now = current_city(located).select("user_id", F.col("zone_id").alias("now_zone"))
    both = home.join(now, "user_id", "left")
    return both.groupBy(F.col("home_zone").alias("zone_id")).agg(
        F.count("*").alias("residents"),
        F.count_if(~F.coalesce(F.col("now_zone") == F.col("home_zone"), F.lit(False))).alias("away_now"),
    )


def visitor_share_by_city(located: DataFrame, visits: DataFrame, longer_than_days: int = 27) -> DataFrame:
    """Per city and month: located messages by residents and by everyone else.

    Messages are first counted per ``(user, city, month)`` so that the join
    with the users' home cities moves aggregates, not events.  Repeated rows
    count.
    """
    counted = located.groupBy("user_id", "zone_id", month_start("date").alias("month")).count()
    home = home_city(visits, longer_than_days).select("user_id", F.col("zone_id").alias("home_zone"))
    joined = counted.join(home, "user_id", "left")
    resident = F.coalesce(F.col("home_zone") == F.col("zone_id"), F.lit(False))
    return joined.groupBy("zone_id", "month").agg(
        F.sum(F.when(resident, F.col("count")).otherwise(0)).cast("bigint").alias("by_residents"),
        F.sum(F.when(~resident, F.col("count")).otherwise(0)).cast("bigint").alias("by_visitors"),
    )


def registrations(located: DataFrame) -> DataFrame:
    """``user_id, reg_ts, date, zone_id, city``: each acting user's earliest located row, by ``(ts, zone_id)``."""
    first = located.where(F.col("actor").isNotNull()).groupBy(F.col("actor").alias("user_id")).agg(
        F.min(F.struct("ts", "zone_id", "date", "city")).alias("r")
    )
    return first.select("user_id", F.col("r.ts").alias("reg_ts"), "r.date", "r.zone_id", "r.city")


def zone_activity(located: DataFrame) -> DataFrame:
    """Per month, week and city: located messages, reactions, subscriptions and registrations.

    Weeks start on Monday; a week that spans two months gives a row in each,
    so the weeks of a month sum to the month.  Month totals are window sums
    over the already-aggregated week rows.
    """
    keys = [month_start("date").alias("month"), week_start("date").alias("week"), "zone_id"]
    weekly = located.groupBy(*keys).agg(
        F.count_if(F.col("event_type") == "message").alias("week_message"),
        F.count_if(F.col("event_type") == "reaction").alias("week_reaction"),
        F.count_if(F.col("event_type") == "subscription").alias("week_subscription"),
    )
    regs = registrations(located).groupBy(*keys).agg(F.count("*").alias("week_user"))
    rows = weekly.join(regs, ["month", "week", "zone_id"], "left").fillna(0, ["week_user"])
    wm = Window.partitionBy("month", "zone_id")
    out = rows
    for kind in ("message", "reaction", "subscription", "user"):
        out = out.withColumn(f"month_{kind}", F.sum(f"week_{kind}").over(wm).cast("bigint"))
    return out.select(
        "month",
        "week",
        "zone_id",
        "week_message",
        "week_reaction",
        "week_subscription",
        F.col("week_user").cast("bigint").alias("week_user"),
        "month_message",
        "month_reaction",
        "month_subscription",
        "month_user",
    )


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """``month, week, zone_id, metric, old_value, new_value`` where two zone marts differ in a weekly figure.

    A row that one of them lacks counts as zeros.
    """
    keys, metrics = ["month", "week", "zone_id"], ["week_message", "week_reaction", "week_subscription", "week_user"]
    both = old.select(*keys, *metrics).join(new.select(*keys, *[F.col(m).alias(f"new_{m}") for m in metrics]), keys, "full").fillna(0)
    values = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("old_value"), F.col(f"new_{m}").alias("new_value")) for m in metrics]
    return both.select(*keys, F.inline(F.array(*values))).where("old_value <> new_value")


def regional_activity(located: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly activity per region, country and in all, with distinct active users on each level.

    ``regions`` names the country and region of a ``city_id``; they are NULL for
    a city without a row and count as a country and region of their own.
    """
    located = located.select("event_type", "date", "ts", "zone_id", "city", "actor")
    first = registrations(located).select(F.lit("registration").alias("event_type"), "date", "zone_id", F.lit(None).cast("long").alias("actor"))
    places = regions.select(F.col("city_id").alias("zone_id"), "country", "region")
    rows = located.select("event_type", "date", "zone_id", "actor").unionByName(first).join(places, "zone_id", "left")
    kinds = {"messages": "message", "reactions": "reaction", "subscriptions": "subscription", "registrations": "registration"}
    # Counted per user first, so that the levels only copy one row per user, month and region.
    users = rows.groupBy(month_start("date").alias("month"), "country", "region", "actor").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()]
    )
    month, country, region = F.col("month"), F.col("country"), F.col("region")
    levels = users.groupingSets([[month, country, region], [month, country], [month]], month, country, region).agg(
        (F.grouping("region") + F.grouping("country")).alias("up"),
        *[F.sum(name).cast("bigint").alias(name) for name in kinds],
        F.count_distinct("actor").alias("active_users"),
    )
    level = F.element_at(F.array(F.lit("region"), F.lit("country"), F.lit("all")), F.col("up").cast("int") + 1)
    return levels.select("month", level.alias("level"), "country", "region", *kinds, "active_users")


def leading_cities(located: DataFrame) -> DataFrame:
    """The city leading by messages, likes, subscriptions and registrations; ties to the lowest id."""
    per_city = located.groupBy("zone_id").agg(
        F.max("city").alias("city"),
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if((F.col("event_type") == "reaction") & (F.col("reaction_type") == "like")).alias("likes"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
    )
    regs = registrations(located).groupBy("zone_id").agg(F.count("*").alias("registrations"))
    table = per_city.join(regs, "zone_id", "left").fillna(0, ["registrations"])
    metrics = ["messages", "likes", "subscriptions", "registrations"]
    long = table.select(
        "zone_id",
        "city",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
        ).alias("m"),
    ).select("zone_id", "city", "m.metric", "m.value")
    best = long.groupBy("metric").agg(F.min(F.struct((-F.col("value")).alias("nv"), "zone_id", "city")).alias("b"))
    return best.select("metric", "b.zone_id", "b.city", (-F.col("b.nv")).alias("value"))


def city_daily_active_users(located: DataFrame) -> DataFrame:
    """Per day and city: distinct acting users and located rows."""
    rows = located.where(F.col("actor").isNotNull())
    return rows.groupBy("date", "zone_id").agg(
        F.count_distinct("actor").alias("active_users"), F.count("*").alias("events")
    )


def events_local_time(located: DataFrame) -> DataFrame:
    """Located events with their acting user, city and local wall-clock time."""
    return located.select(
        "event_type",
        "date",
        "ts",
        F.col("actor").alias("user_id"),
        "zone_id",
        local_time("ts", "timezone").alias("local_ts"),
    )


def local_hour_activity(located: DataFrame) -> DataFrame:
    """Events per city, local hour of day and event type (cities with a time zone)."""
    rows = located.where(F.col("timezone").isNotNull())
    hour = F.hour(local_time("ts", "timezone")).cast("int")
    return rows.groupBy("zone_id", hour.alias("local_hour"), "event_type").agg(F.count("*").alias("events"))


def channel_reach_by_city(events: DataFrame, located: DataFrame, date: str | dt.date) -> DataFrame:
    """Per channel and city: subscribers whose current city it is."""
    subs = (
        scan_history(events, "subscription", date)
        .where(F.col("user").isNotNull() & F.col("subscription_channel").isNotNull())
        .select(F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel_id"))
        .distinct()
    )
    now = current_city(located).select("user_id", "zone_id")
    return subs.join(now, "user_id").groupBy("channel_id", "zone_id").agg(F.count("*").alias("subscribers"))


def nearby_user_pairs(located: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """``user_left, user_right, distance_km`` for users whose last positions are within the radius."""
    pos = last_located_message(located).select("user_id", "lat", "lon")
    pairs = pairs_within(pos, radius_km)
    return pairs.select(F.col("left_id").alias("user_left"), F.col("right_id").alias("user_right"), "distance_km")


def friend_recommendations(
    events: DataFrame,
    located: DataFrame,
    date: str | dt.date,
    processed_at: dt.datetime,
    radius_km: float = 1.0,
) -> DataFrame:
    """Nearby users who share a channel and have never exchanged a private message.

    Pairs come from the grid join on positions, so users are never paired by
    channel (which would be quadratic in a channel's size).  Shared channels are
    tested with a semi join, past contacts removed with an anti join.
    """
    last = last_located_message(located)
    near = pairs_within(last.select("user_id", "lat", "lon"), radius_km).select(
        F.col("left_id").alias("user_left"), F.col("right_id").alias("user_right")
    )
    subs = (
        scan_history(events, "subscription", date)
        .where(F.col("user").isNotNull() & F.col("subscription_channel").isNotNull())
        .select(F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel_id"))
        .distinct()
    )
    left_subs = near.join(subs.withColumnRenamed("user_id", "user_left"), "user_left")
    shared = left_subs.join(
        subs.withColumnRenamed("user_id", "user_right"), ["user_right", "channel_id"], "left_semi"
    ).select("user_left", "user_right").distinct()
    pm = scan_history(events, "message", date).where(
        F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
    )
    contacts = pm.select(
        F.least("message_from", "message_to").alias("user_left"),
        F.greatest("message_from", "message_to").alias("user_right"),
    ).distinct()
    recs = shared.join(contacts, ["user_left", "user_right"], "left_anti")
    pos = last.select(
        F.col("user_id").alias("user_left"), "zone_id", local_time("ts", "timezone").alias("local_time")
    )
    return recs.join(pos, "user_left").select(
        "user_left",
        "user_right",
        F.lit(processed_at).cast("timestamp_ntz").alias("processed_dttm"),
        "zone_id",
        "local_time",
    )


def recommendation_outcomes(events: DataFrame, located: DataFrame, first: dt.date, last: dt.date, radius_km: float = 1.0) -> DataFrame:
    """What came of the weekly friend recommendations: ``run_date, recommended, new_pairs, contacted``.

    Runs are a week apart, from ``first`` to ``last``, and each recommends what
    ``friend_recommendations`` does as of the day before.  All runs are found in one
    pass: a user's position holds until a later one, a subscription and a first contact
    from their day on.  ``contacted`` pairs write to each other in the week after the
    run, ``new_pairs`` were in no earlier run.  Pairs are counted where they are found
    and never shuffled.
    """
    n_runs = (last - first).days // 7 + 1
    last = first + dt.timedelta(7 * (n_runs - 1))
    week = F.floor(F.date_diff("date", F.lit(first)) / 7).cast("int")
    next_run = F.greatest(F.lit(0), week + 1)
    order = F.struct("ts", "message_id", (-F.col("lat")).alias("nlat"), (-F.col("lon")).alias("nlon"), "lat", "lon")
    latest = located.where(F.col("date") < F.lit(last)).groupBy("user_id", next_run.alias("run")).agg(F.max(order).alias("p"))
    by_run = Window.partitionBy("user_id").orderBy("run")
    held = latest.select("user_id", "run", F.max("p").over(by_run).alias("p"), F.lead("run", 1, n_runs).over(by_run).alias("until"))
    x, y, z = unit_vector_km("p.lat", "p.lon")
    places = held.groupBy("user_id").agg(F.collect_list(F.struct("run", "until", x.alias("x"), y.alias("y"), z.alias("z"))).alias("places"))
    joined = (
        events.where((F.col("event_type") == "subscription") & F.col("user").isNotNull() & F.col("subscription_channel").isNotNull())
        .where(F.col("date") < F.lit(last))
        .groupBy(F.col("user").alias("user_id"), F.col("subscription_channel").alias("id"))
        .agg(F.min(next_run).alias("run"))
    )
    groups = joined.groupBy("user_id").agg(F.collect_list(F.struct("id", "run")).alias("groups"), F.min("run").alias("since"))
    # Where somebody was before their first subscription is of no use.
    users = places.join(groups, "user_id").select("user_id", F.filter("places", lambda p: p["until"] > F.col("since")).alias("places"), "groups")
    wrote = events.where((F.col("event_type") == "message") & (F.col("message_from") != F.col("message_to")))
    pair = [F.least("message_from", "message_to").alias("a"), F.greatest("message_from", "message_to").alias("b")]
    met = wrote.where(F.col("date") < F.date_add(F.lit(last), 7)).groupBy(*pair).agg(F.greatest(F.lit(-1), F.min(week)).alias("run"))
    counts = count_encounters(materialize(users, "placed-subscribers"), met, n_runs, radius_km)
    runs = located.sparkSession.range(n_runs).withColumnRenamed("id", "run")
    return runs.join(counts, "run", "left").select(
        F.date_add(F.lit(first), (F.col("run") * 7).cast("int")).alias("run_date"),
        *[F.coalesce(n, F.lit(0).cast("long")).alias(name) for n, name in (("pairs", "recommended"), ("fresh", "new_pairs"), ("meet", "contacted"))],
    )


__all__ = [
    "as_date",
    "changed_figures",
    "channel_reach_by_city",
    "city_daily_active_users",
    "city_stays",
    "city_transition_flows",
    "current_city",
    "enrich_with_city",
    "events_local_time",
    "friend_recommendations",
    "home_city",
    "home_city_population",
    "leading_cities",
    "local_hour_activity",
    "located_events",
    "located_messages",
    "nearby_user_pairs",
    "recommendation_outcomes",
    "regional_activity",
    "registrations",
    "travel_history",
    "user_geo_mart",
    "user_last_position",
    "visitor_share_by_city",
    "zone_activity",
]

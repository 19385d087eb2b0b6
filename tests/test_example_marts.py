"""The tag, interest and connection marts on the hand-worked example."""

from __future__ import annotations

import example

from eventmarts.plans import connections, interests, tags


def rows(df, key="user_id"):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_tag_candidates(spark):
    ev, ver = example.events(spark), example.verified(spark)
    two = tags.tag_candidates(ev, ver, example.RUN_DATE, 7, 2).collect()
    assert {(r.tag, r.suggested_count) for r in two} == {("dog", 2)}
    one = tags.tag_candidates(ev, ver, example.RUN_DATE, 7, 1).collect()
    assert {(r.tag, r.suggested_count) for r in one} == {("dog", 2), ("elk", 1)}


def test_user_interests(spark):
    out = interests.user_interests(example.events(spark), example.RUN_DATE, 7)
    got = {r.user_id: (r.date, tuple(r)[2:]) for r in out.collect()}
    n = None
    assert got == {
        1: (example.RUN_DATE, ("art", "elk", "dog", n, n, n, n, n, n)),
        2: (example.RUN_DATE, ("dog", "art", n, "art", "dog", "cat", n, n, n)),
        3: (example.RUN_DATE, (n, n, n, "old", n, n, "dog", "art", n)),
    }


def _connections(spark, **options):
    ev = example.events(spark)
    profiles = interests.user_interests(ev, example.RUN_DATE, 7)
    out = connections.connection_interests(ev, profiles, example.verified(spark), example.RUN_DATE, 7, **options)
    return {r.user_id: tuple(r)[2:] for r in out.collect()}


def test_connection_interests(spark):
    n = None
    assert _connections(spark) == {
        1: ("old", "dog", "cat", "dog", "art", n, n, n, n),
        2: (n, n, n, n, n, n, n, n, n),
        3: (n, n, n, n, n, n, n, n, n),
        4: (n, n, n, n, n, n, "art", "cat", n),
        5: (n, n, n, n, n, n, "art", "cat", n),
    }


def test_connection_interests_per_direction(spark):
    got = _connections(spark, per_direction=True)
    assert got[1][0] == "art"


def test_subscription_interests_per_channel(spark):
    out = connections.subscription_interests(
        example.events(spark), example.verified(spark), example.RUN_DATE, 7, per_channel=True, as_of=False
    )
    assert rows(out) == {4: ("art", "cat", "art"), 5: ("art", "art", "cat"), 6: ("art", None, None)}


def test_duplicate_verified_tag_changes_nothing(spark):
    ev = example.events(spark)
    doubled = spark.createDataFrame([("art",), ("cat",), ("cat",)], "tag string")
    a = connections.subscription_interests(ev, example.verified(spark), example.RUN_DATE, 7).collect()
    b = connections.subscription_interests(ev, doubled, example.RUN_DATE, 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_backfill_sees_no_later_data(spark):
    ev = example.events(spark)
    early = interests.user_interests(ev, "2024-01-22", 7)
    ranged = interests.user_interests_range(ev, "2024-01-20", "2024-01-25", 7).where("date = DATE'2024-01-22'")
    assert sorted(map(tuple, early.collect())) == sorted(map(tuple, ranged.collect()))
    # On 2024-01-22 user 3 has only the post of day 18; their reactions come on day 24.
    by_user = {r.user_id: r for r in early.collect()}
    assert by_user[3].post_tag_top_1 == "dog"
    assert by_user[3].like_tag_top_1 is None and by_user[3].dislike_tag_top_1 is None


def test_connection_range_equals_each_date_alone(spark):
    ev, ver = example.events(spark), example.verified(spark)
    profiles = interests.user_interests_range(ev, "2024-01-20", "2024-01-26", 7)
    ranged = connections.connection_interests_range(ev, profiles, ver, "2024-01-20", "2024-01-26", 7).collect()
    for day in ("2024-01-20", "2024-01-23", "2024-01-25", "2024-01-26"):
        single_profiles = interests.user_interests(ev, day, 7)
        alone = connections.connection_interests(ev, single_profiles, ver, day, 7).collect()
        want = sorted(tuple(r) for r in alone)
        got = sorted(tuple(r) for r in ranged if str(r.date) == day)
        assert got == want, day


def test_scaled_threshold_follows_active_authors(spark):
    ev, ver = example.events(spark), example.verified(spark)
    half = tags.tag_candidates_scaled(ev, ver, example.RUN_DATE, 7, 0.5).collect()
    assert {(r.tag, r.suggested_count, r.threshold) for r in half} == {("dog", 2, 1), ("elk", 1, 1)}
    whole = tags.tag_candidates_scaled(ev, ver, example.RUN_DATE, 7, 1.0).collect()
    assert {(r.tag, r.suggested_count, r.threshold) for r in whole} == {("dog", 2, 2)}

"""A small, hand-worked event log (made up for the tests) with known marts.

The run date is 2024-01-25 with a 7-day window, so the window is January 19
to 25.  Verified tags are ``art`` and ``cat``.
"""

from __future__ import annotations

import datetime as dt

from eventmarts import schemas

RUN_DATE = dt.date(2024, 1, 25)


def _row(kind: str, day: int, **payload):
    date = dt.date(2024, 1, day)
    values = {n: None for n in schemas.PAYLOAD_NAMES}
    values.update(payload)
    ts = dt.datetime(2024, 1, day, 10, 0, 0) + dt.timedelta(seconds=int(values.get("message_id") or 0) % 60)
    return (kind, date, ts, None, None, *[values[n] for n in schemas.PAYLOAD_NAMES])


def message(day, mid, author, tags, to=None, channel=None):
    return _row("message", day, message_id=mid, message_from=author, message_to=to, message_channel_to=channel, tags=tags)


def reaction(day, user, mid, kind):
    return _row("reaction", day, message_id=mid, reaction_from=user, reaction_type=kind)


def subscription(day, user, channel):
    return _row("subscription", day, user=user, subscription_channel=channel)


ROWS = [
    message(10, 100, 9, ["old"]),
    message(18, 107, 3, ["dog"]),
    message(19, 101, 1, ["art", "cat"], channel=10),
    message(20, 102, 1, ["art", "dog"], channel=10),
    message(21, 103, 2, ["art", "dog", "dog"], channel=20),
    message(22, 104, 1, None, to=2),
    message(22, 105, 2, [], to=1),
    message(25, 106, 1, ["elk"], to=3),
    reaction(23, 2, 101, "like"),
    reaction(23, 2, 102, "like"),
    reaction(24, 3, 100, "like"),
    reaction(24, 3, 103, "dislike"),
    reaction(24, 4, 999, "like"),
    subscription(5, 4, 10),
    subscription(6, 4, 20),
    subscription(7, 5, 10),
    subscription(8, 5, 10),
    subscription(28, 6, 20),
]


def events(spark):
    return spark.createDataFrame(ROWS, schemas.FLAT_EVENTS)


def verified(spark):
    return spark.createDataFrame([("art",), ("cat",)], "tag string")

"""Declared schemas of the event log and of the raw feed.

The curated log stores the payload as one struct column ``event``; most marts
work on the flat form, where each payload field is a column of its own name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields of an event, in storage order.  Fields that do not apply to an
# event's type are NULL.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("message_id", T.LongType()),
    ("message_from", T.LongType()),
    ("message_to", T.LongType()),
    ("message_channel_to", T.LongType()),
    ("message_group", T.LongType()),
    ("message", T.StringType()),
    ("tags", T.ArrayType(T.StringType())),
    ("reaction_from", T.LongType()),
    ("reaction_type", T.StringType()),
    ("user", T.LongType()),
    ("subscription_channel", T.LongType()),
]

PAYLOAD = T.StructType([T.StructField(n, t, True) for n, t in PAYLOAD_FIELDS])
PAYLOAD_NAMES = [n for n, _ in PAYLOAD_FIELDS]

# The curated log as stored: partition columns first.
EVENTS = T.StructType(
    [
        T.StructField("event_type", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("event", PAYLOAD, True),
    ]
)

# The flat form used by the marts and by every scan that outputs whole events.
FLAT_EVENTS = T.StructType(
    [
        T.StructField("event_type", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in PAYLOAD_FIELDS]
)
FLAT_NAMES = [f.name for f in FLAT_EVENTS.fields]

# One raw JSON line of the backend feed.  ``ts`` stays a string so that its
# format can be validated before it is parsed.
RAW_LINE = T.StructType(
    [
        T.StructField("ts", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("event", PAYLOAD, True),
    ]
)

EVENT_TYPES = ("message", "reaction", "subscription")

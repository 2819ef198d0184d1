"""Builders of small hand-made event and place tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placetrail.sources.schemas import CITIES_SCHEMA, EVENTS_SCHEMA

_FIELDS = [f.name for f in EVENTS_SCHEMA["event"].dataType.fields]


def payload(**fields):
    return tuple(fields.get(name) for name in _FIELDS)


def message(sender, ts, to=None, text="hi", msg_id=None, datetime_text=None):
    return payload(message_from=sender, message_ts=ts, message_to=to, message=text, message_id=msg_id, datetime=datetime_text)


def reaction(user, ts, kind="like"):
    return payload(reaction_from=user, datetime=ts, reaction_type=kind)


def subscription(user, channel, ts):
    return payload(user=user, subscription_channel=channel, datetime=ts)


def events(spark: SparkSession, rows) -> DataFrame:
    """Rows of (event_id, payload, event_type, lat, lon, date text)."""
    data = [
        (eid, p, et, lat, lon, dt.date.fromisoformat(d) if isinstance(d, str) else d)
        for eid, p, et, lat, lon, d in rows
    ]
    return spark.createDataFrame(data, EVENTS_SCHEMA)


def cities(spark: SparkSession, rows) -> DataFrame:
    """Rows of (id, city, lat, lng, timezone)."""
    return spark.createDataFrame(rows, CITIES_SCHEMA)

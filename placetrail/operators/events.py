"""Flat, typed views of the tagged event payload.

The payload is a struct whose set fields depend on the event type. These
helpers pull the actor, the event time and the message and subscription
fields out of it once, so later operators read plain columns and Catalyst
can prune the untouched payload fields at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.functions.times import parse_utc


def row_digest(*columns: str) -> Column:
    """A 256-bit digest of the columns, equal for equal values; stands in for wide rows in a shuffle."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def actor_col() -> Column:
    """The acting user: sender, reacting user or subscriber, whichever is set."""
    return F.coalesce(F.col("event.message_from"), F.col("event.reaction_from"), F.col("event.user"))


def event_time_col() -> Column:
    """Event time: ``datetime`` if set, else ``message_ts``, parsed as UTC.

    The first non-NULL text is parsed, so a malformed ``datetime`` gives NULL
    even when ``message_ts`` is well formed.
    """
    return parse_utc(F.coalesce(F.col("event.datetime"), F.col("event.message_ts")))


def normalize_events(events: DataFrame) -> DataFrame:
    """One typed row per event row, copies included; nothing is dropped.

    Columns: event_id, user_id, event_type, ts, message_ts, date,
    message_from, message_to, channel_id, lat, lon.
    """
    return events.select(
        "event_id",
        actor_col().alias("user_id"),
        "event_type",
        event_time_col().alias("ts"),
        parse_utc(F.col("event.message_ts")).alias("message_ts"),
        "date",
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.subscription_channel").alias("channel_id"),
        "lat",
        "lon",
    )


def with_actor_and_time(events: DataFrame) -> DataFrame:
    """Add ``user_id`` (the actor) and ``ts`` (the event time) to enriched rows."""
    return events.withColumns({"user_id": actor_col(), "ts": event_time_col()})


def placed_rows(events_city: DataFrame) -> DataFrame:
    """Enriched rows whose actor, place, zone and time are all set.

    These are the rows from which a user's places, visits and local times
    are derived. Columns: user_id, event_id, ts, date, city, timezone,
    lat, lon, event_type. Placed rows themselves come back as they are, so a
    caller with several uses for them can store them once.
    """
    if "event" not in events_city.columns:
        return events_city
    return (
        with_actor_and_time(events_city)
        .where(
            F.col("user_id").isNotNull()
            & F.col("city").isNotNull()
            & F.col("timezone").isNotNull()
            & F.col("ts").isNotNull()
        )
        .select("user_id", "event_id", "ts", "date", "city", "timezone", "lat", "lon", "event_type")
    )


def actor_rows(events_city: DataFrame) -> DataFrame:
    """Enriched rows that have an actor, with ``user_id`` and ``ts`` added."""
    return with_actor_and_time(events_city).where(F.col("user_id").isNotNull())

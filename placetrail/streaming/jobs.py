"""Streaming jobs that keep events_city and two small marts current.

The stage event log is read as a file stream. Each micro-batch is merged
into the events_city table with the same upsert the incremental job uses,
so the table always equals a batch rebuild over everything read so far,
whatever the batch boundaries, and a better copy arriving late replaces the
stored survivor. Every step is idempotent, so a micro-batch replayed after a
failure (Structured Streaming replays the last uncommitted one) changes
nothing twice.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placetrail.functions.times import local_wall_clock, week_start
from placetrail.operators.enrich import events_city, nearest_city
from placetrail.operators.events import actor_col, event_time_col, row_digest
from placetrail.plans.incremental import merge_enriched
from placetrail.sources.schemas import EVENTS_CITY_SCHEMA, EVENTS_SCHEMA
from placetrail.sources.tables import (
    current_version,
    finish_overwrite,
    is_complete,
    materialize,
    overwrite_partitions,
    read_table,
    replace_table,
    write_table,
)

CITY_WEEK_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("messages", T.LongType()),
        T.StructField("reactions", T.LongType()),
        T.StructField("subscriptions", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)

# Candidates for a user's current place: the survivor of each payload at the
# user's latest time.
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("dist", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
_SURVIVOR = ["dist", "date", "event_id", "event_type", "lat", "lon", "city", "timezone"]

# Hash buckets of the current-place table; a micro-batch rewrites only the
# buckets of the users it touches.
USER_BUCKETS = 64


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stage event log as a file stream with the declared schema.

    ``source`` is a folder of Parquet files or a glob of them.
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def upsert_batch(spark: SparkSession, batch: DataFrame, cities: DataFrame, table_path: str):
    """Merge one micro-batch of stage rows into the events_city table.

    The first batch creates the table; later ones are upserts. Returns the
    merge's changes, or None when the batch created the table.
    """
    if not is_complete(spark, table_path):
        write_table(events_city(batch, cities), table_path, ("date",))
        return None
    return merge_enriched(spark, table_path, events_city(batch, cities))


def start_events_city(
    spark: SparkSession,
    source: str,
    cities: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream stage events into events_city (partitioned by date)."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(spark, batch, cities, table_path)

    writer = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _pending_keys(spark: SparkSession, state_root: str, epoch_id: int, compute) -> DataFrame:
    """The (region_id, week) keys a micro-batch may change, saved before it runs.

    A replayed batch reuses the keys saved by its first attempt, because by
    then the stored survivors it would look at may already be replaced.
    """
    path = posixpath.join(state_root, "pending", f"epoch={epoch_id}")
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("week", T.DateType())])
    if not is_complete(spark, path):
        write_table(compute().select("region_id", "week").distinct(), path)
    return read_table(spark, path, schema)


def _city_week_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("city").alias("region_id"), week_start("date").alias("week")).agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count(F.lit(1)).alias("events"),
    )


def start_city_week_counts(
    spark: SparkSession,
    source: str,
    cities: DataFrame,
    state_root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep placed-payload counts per (place, week) current from the event stream.

    The enriched table under ``state_root`` decides each payload's place, so a
    copy never counts twice and a better copy moves its payload's count.
    Each batch recomputes only the (place, week) keys it may change.
    """
    table_path = posixpath.join(state_root, "events_city")
    counts_path = posixpath.join(state_root, "city_week_counts")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        finish_overwrite(spark, table_path, EVENTS_CITY_SCHEMA, ("date",))

        def keys() -> DataFrame:
            enriched = nearest_city(batch, cities).select("event", "city", "date")
            touched = enriched
            if _exists(spark, table_path, EVENTS_CITY_SCHEMA):
                stored = read_table(spark, table_path, EVENTS_CITY_SCHEMA)
                rivals = stored.join(batch.select("event").distinct(), "event", "left_semi")
                touched = enriched.unionByName(rivals.select("event", "city", "date"))
            return touched.where(F.col("city").isNotNull()).select(
                F.col("city").alias("region_id"), week_start("date").alias("week")
            )

        pending = materialize(_pending_keys(spark, state_root, epoch_id, keys))
        upsert_batch(spark, batch, cities, table_path)
        weeks = sorted({r["week"] for r in pending.select("week").distinct().collect()})
        if not weeks:
            return
        days = F.col("date").between(F.lit(weeks[0]), F.date_add(F.lit(weeks[-1]), 6))
        rows = read_table(spark, table_path, EVENTS_CITY_SCHEMA).where(days & F.col("city").isNotNull())
        fresh = _city_week_counts(rows).join(pending, ["region_id", "week"], "left_semi")
        if stored := current_version(spark, counts_path):
            kept = read_table(spark, stored, CITY_WEEK_SCHEMA).join(pending, ["region_id", "week"], "left_anti")
            fresh = kept.unionByName(fresh)
        replace_table(fresh, counts_path)

    writer = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_survivors(rows: DataFrame) -> DataFrame:
    """Each user's payloads at their latest time, one row per payload: the nearest, then earliest copy."""
    survivors = rows.groupBy("user_id", "ts", "payload").agg(F.min(F.struct(*_SURVIVOR)).alias("s"))
    latest = rows.groupBy("user_id").agg(F.max("ts").alias("ts"))
    return survivors.join(latest, ["user_id", "ts"]).select(
        "user_id", "ts", "payload", "s.*", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int").alias("bucket")
    )


def start_current_city(
    spark: SparkSession,
    source: str,
    cities: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each user's current place and local time current from the stream.

    A payload fixes its user and time, so only the survivors of the payloads
    at a user's latest time can decide the current place. They are kept in a
    table partitioned by user hash bucket; each batch merges its own and
    rewrites only the buckets of its users. Merging a batch twice changes
    nothing, so a replay after a stop is harmless.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        placed = (
            nearest_city(batch, cities)
            .withColumns({"user_id": actor_col(), "ts": event_time_col(), "payload": row_digest("event")})
            .dropna(subset=["user_id", "city", "timezone", "ts"])
        )
        new = materialize(_latest_survivors(placed.select("user_id", "ts", "payload", *_SURVIVOR)))
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not buckets:
            return
        finish_overwrite(spark, table_path, LATEST_SCHEMA, ("bucket",))
        if _exists(spark, table_path, LATEST_SCHEMA):
            old = read_table(spark, table_path, LATEST_SCHEMA).where(F.col("bucket").isin(buckets))
            new = materialize(_latest_survivors(old.unionByName(new)))
        overwrite_partitions(new, table_path, ("bucket",))

    writer = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_city(spark: SparkSession, table_path: str) -> DataFrame:
    """Each user's current place from the table kept by :func:`start_current_city`.

    Columns: user_id, act_city, timezone, last_ts, local_time.
    """
    latest = read_table(spark, table_path, LATEST_SCHEMA).groupBy("user_id").agg(
        F.max(F.struct("ts", "event_id", "city", "timezone")).alias("m")
    )
    return latest.select(
        "user_id",
        F.col("m.city").alias("act_city"),
        F.col("m.timezone").alias("timezone"),
        F.col("m.ts").alias("last_ts"),
        local_wall_clock(F.col("m.ts"), F.col("m.timezone")).alias("local_time"),
    )


def read_city_week_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The per-(place, week) counts kept by :func:`start_city_week_counts`."""
    path = posixpath.join(state_root, "city_week_counts")
    return read_table(spark, current_version(spark, path) or path, CITY_WEEK_SCHEMA)


def start_last_activity(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the time of each user's latest event current from the stream.

    Times are kept in a table partitioned by user hash bucket; a batch raises
    those of its users and rewrites only their buckets. Late and repeated rows
    never lower a time, so a replay after a stop changes nothing.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        acts = batch.select(actor_col().alias("user_id"), event_time_col().alias("last_ts")).dropna()
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int").alias("bucket")
        new = materialize(acts.groupBy("user_id", bucket).agg(F.max("last_ts").alias("last_ts")))
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not buckets:
            return
        finish_overwrite(spark, table_path, ACTIVITY_SCHEMA, ("bucket",))
        if _exists(spark, table_path, ACTIVITY_SCHEMA):
            old = read_table(spark, table_path, ACTIVITY_SCHEMA).where(F.col("bucket").isin(buckets))
            new = materialize(old.unionByName(new).groupBy("user_id", "bucket").agg(F.max("last_ts").alias("last_ts")))
        overwrite_partitions(new.select(*ACTIVITY_SCHEMA.fieldNames()), table_path, ("bucket",))

    writer = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quiet_users(spark: SparkSession, table_path: str, min_days: int = 7) -> DataFrame:
    """Users without an event for ``min_days`` times 24 hours before the latest event of all.

    Reads the table kept by :func:`start_last_activity`. Columns: user_id,
    last_ts, quiet_days (whole days of silence).
    """
    users = read_table(spark, table_path, ACTIVITY_SCHEMA)
    now = users.agg(F.max("last_ts").alias("now"))
    silent = F.expr("timestampdiff(DAY, last_ts, now)").cast("int")
    return users.join(F.broadcast(now), F.lit(True)).select("user_id", "last_ts", silent.alias("quiet_days")).where(F.col("quiet_days") >= min_days)

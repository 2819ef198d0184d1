import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from placetrail.operators import enrich, mobility
from placetrail.sources import EVENTS_CITY_SCHEMA, read_cities, read_events, read_table
from placetrail.sources.schemas import EVENTS_SCHEMA
from placetrail.sources import tables
from placetrail.sources.tables import current_version, replace_table, write_table
from placetrail.streaming import jobs as streaming
from tests.rows import events, message


@pytest.fixture(scope="module")
def small(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return (
        d,
        read_events(spark, f"{d}/geo_events.parquet"),
        read_events(spark, f"{d}/geo_events_delta.parquet"),
        read_cities(spark, f"{d}/geo_cities.parquet"),
    )


def _same(a, b):
    cols = [c for c in a.columns if c != "travel_array"]
    if "travel_array" in a.columns:
        a = a.withColumn("t", F.array_join("travel_array", "|"))
        b = b.withColumn("t", F.array_join("travel_array", "|"))
        cols.append("t")
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def _split_source(events, folder, parts):
    # Unlocated copies first, so better copies of a payload arrive later.
    ordered = events.withColumn("_late", F.col("lat").isNotNull()).orderBy("_late", "event_id").drop("_late")
    for i, part in enumerate(ordered.randomSplit([1.0] * parts, seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, f"part={i}"))


def test_streaming_enrichment_survives_restart(spark, small, scratch_dir):
    d, ev, _, ci = small
    source = posixpath.join(scratch_dir, "source")
    staged = posixpath.join(scratch_dir, "staged")
    _split_source(ev, staged, 4)
    table = posixpath.join(scratch_dir, "events_city")
    ckpt = posixpath.join(scratch_dir, "checkpoint")
    parts = sorted(os.listdir(staged))
    for p in parts[:2]:
        spark.read.parquet(posixpath.join(staged, p)).write.parquet(posixpath.join(source, p))
    streaming.start_events_city(spark, source, ci, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        spark.read.parquet(posixpath.join(staged, p)).write.parquet(posixpath.join(source, p))
    streaming.start_events_city(spark, source, ci, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _same(read_table(spark, table, EVENTS_CITY_SCHEMA), enrich.events_city(ev, ci))


def test_streaming_counts_and_current_city_match_batch(spark, small, scratch_dir):
    d, ev, _, ci = small
    source = posixpath.join(scratch_dir, "source")
    _split_source(ev, source, 3)
    state = posixpath.join(scratch_dir, "counts")
    streaming.start_city_week_counts(spark, source, ci, state, posixpath.join(scratch_dir, "c1"), max_files_per_trigger=1).awaitTermination()
    ec = enrich.events_city(ev, ci).where(F.col("city").isNotNull())
    want = ec.groupBy(F.col("city").alias("region_id"), F.trunc("date", "week").alias("week")).agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count(F.lit(1)).alias("events"),
    )
    assert _same(streaming.read_city_week_counts(spark, state), want)
    table = posixpath.join(scratch_dir, "current")
    streaming.start_current_city(spark, source, ci, table, posixpath.join(scratch_dir, "c2"), max_files_per_trigger=1).awaitTermination()
    assert _same(streaming.read_current_city(spark, table), mobility.current_city(enrich.events_city(ev, ci)))


def _event(message_id, user, at):
    # A made-up reaction: the payload is what copies share.
    return {"reaction_from": user, "reaction_type": "like", "message_id": message_id, "datetime": at}


def _stage(spark, rows):
    """Stage rows from (event_id, payload, lat, lon, date)."""
    data = [(i, e, "reaction", lat, lon, dt.date.fromisoformat(day)) for i, e, lat, lon, day in rows]
    fields = EVENTS_SCHEMA["event"].dataType.fieldNames()
    data = [(i, tuple(e.get(f) for f in fields), t, lat, lon, day) for i, e, t, lat, lon, day in data]
    order = ["event_id", "event", "event_type", "lat", "lon", "date"]
    return spark.createDataFrame(data, EVENTS_SCHEMA.__class__([EVENTS_SCHEMA[c] for c in order])).select(*EVENTS_SCHEMA.fieldNames())


@pytest.fixture(scope="module")
def two_places(spark):
    rows = [(1, "Foo Bär", 0.0, 0.0, "Asia/Tokyo"), (2, "Bar", 10.0, 10.0, "Asia/Tokyo")]
    return spark.createDataFrame(rows, "id int, city string, lat double, lng double, timezone string")


def test_a_stopped_replacement_loses_nothing(spark, scratch_dir):
    path = posixpath.join(scratch_dir, "table")
    replace_table(spark.range(3), path)
    spark.range(5).write.parquet(path + "_next", mode="overwrite")
    half = spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.mode("overwrite").parquet(path)
    kept = read_table(spark, current_version(spark, path), spark.range(1).schema)
    assert kept.count() == 5
    replace_table(kept.where("id > 0"), path)
    assert current_version(spark, path) == path and spark.read.parquet(path).count() == 4


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_streamed_current_city_follows_the_surviving_copy(spark, two_places, scratch_dir, order):
    same, tie = _event(1, 7, "2024-01-01 10:00:00"), _event(2, 7, "2024-01-01 10:00:00")
    copies = [(5, same, 0.0, 0.0, "2024-01-01"), (9, same, 10.5, 10.0, "2024-01-01"), (6, tie, 10.0, 10.0, "2024-01-01")]
    source, table = posixpath.join(scratch_dir, "source"), posixpath.join(scratch_dir, "current")
    for i in order:
        _stage(spark, [copies[i]]).coalesce(1).write.parquet(posixpath.join(source, f"part={i}"))
        streaming.start_current_city(spark, source + "/*", two_places, table, posixpath.join(scratch_dir, "c")).awaitTermination()
    want = mobility.current_city(enrich.events_city(_stage(spark, copies), two_places))
    assert _same(streaming.read_current_city(spark, table), want)


def test_an_overwrite_stopped_after_removing_old_partitions_is_finished(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    tables.overwrite_partitions(spark.createDataFrame([("a", 1), ("b", 2)], "value string, day int"), path, ("day",))
    new = spark.createDataFrame([("c", 1), ("d", 3)], "value string, day int")
    tables.write_table(new, tables._changes(path), ("day",))  # complete, when the run stops:
    spark.createDataFrame([], "value string").write.mode("overwrite").parquet(f"{path}/day=1")
    for _ in range(2):
        tables.finish_overwrite(spark, path, new.schema, ("day",))
        assert sorted(map(tuple, spark.read.schema(new.schema).parquet(path).collect())) == [("b", 2), ("c", 1), ("d", 3)]


def _written(rows, places, folder):
    paths = f"{folder}/stage_events", f"{folder}/stage_cities"
    for table, path in zip((rows, places), paths):
        table.write.parquet(path)
    return paths


def test_steps_between_are_kept_compressed(spark):
    texts = spark.range(20000).select("id", F.lit("the same long text " * 20).alias("text"))
    kept = tables.materialize(texts)
    assert kept.count() == 20000 and kept.select("text").distinct().count() == 1
    sizes = kept.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert sum(r["file_size"] for r in sizes) < 1_000_000

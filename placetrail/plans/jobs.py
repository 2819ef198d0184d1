"""Ready-to-run jobs over a folder of stage tables.

Each job takes a SparkSession and a folder holding ``geo_events.parquet``,
``geo_events_delta.parquet`` (the next delivery) and ``geo_cities.parquet``,
and returns a DataFrame. Jobs that publish a table write it under a fresh
folder inside the session's shared checkpoint folder and return what they
wrote, read back.

The enriched event table is the detail layer every mart reads, so it is
built once per session and input folder, written to the checkpoint folder,
and read back by later jobs, as the production marts read the written
events_city instead of recomputing it.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.operators import activity, audience, channels, enrich, events, interactions, mobility, places, quality, social, tiles
from placetrail.plans import incremental, refresh
from placetrail.sources.schemas import AD_AUDIENCE_SCHEMA, EVENTS_CITY_SCHEMA, REC_SYS_SCHEMA
from placetrail.streaming import jobs as streaming
from placetrail.sources.tables import checkpoint_dir, read_cities, read_events, read_table, write_table

EVENTS_FILE = "geo_events.parquet"
DELTA_FILE = "geo_events_delta.parquet"
CITIES_FILE = "geo_cities.parquet"

# Seed of the repeatable sample used by the sampled enrichment job.
SAMPLE_SEED = 42

_detail_tables: dict[tuple, str] = {}


def events_path(data_dir: str) -> str:
    return posixpath.join(data_dir, EVENTS_FILE)


def delta_path(data_dir: str) -> str:
    return posixpath.join(data_dir, DELTA_FILE)


def cities_path(data_dir: str) -> str:
    return posixpath.join(data_dir, CITIES_FILE)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output inside the shared checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark), "placetrail", f"{name}-{uuid.uuid4().hex}")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, events_path(data_dir))


def stage_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities(spark, cities_path(data_dir))


def _detail_key(spark: SparkSession, data_dir: str) -> tuple:
    """Session, folder and the stage files with their modification times, so new files mean a new table."""
    files = stage_events(spark, data_dir).select("_metadata.file_path", "_metadata.file_modification_time")
    files = files.union(stage_cities(spark, data_dir).select("_metadata.file_path", "_metadata.file_modification_time"))
    return spark.sparkContext.applicationId, data_dir, frozenset(map(tuple, files.distinct().collect()))


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """events_city for ``data_dir``, written once per session and read back."""
    return read_table(spark, detail_path(spark, data_dir), EVENTS_CITY_SCHEMA)


def detail_path(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`detail_table` keeps events_city for ``data_dir``."""
    key = _detail_key(spark, data_dir)
    path = _detail_tables.get(key)
    if path is None:
        path = posixpath.join(fresh_folder(spark, "detail"), "events_city")
        enriched = enrich.events_city(stage_events(spark, data_dir), stage_cities(spark, data_dir))
        write_table(enriched, path, ("date",))
        _detail_tables[key] = path
    return path


def run_time(spark: SparkSession, data_dir: str) -> _dt.datetime:
    """Run time stamped on recommendations: midnight after the last delivery day."""
    last = stage_events(spark, data_dir).agg(F.max("date")).first()[0]
    if last is None:
        return _dt.datetime(1970, 1, 1)
    return _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())


# Enrichment ---------------------------------------------------------------


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.normalize_events(stage_events(spark, data_dir))


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich.nearest_city(stage_events(spark, data_dir), stage_cities(spark, data_dir))
    return enriched.select("event_id", "date", "lat", "lon", "city", "timezone", "dist")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.dedupe_events(stage_events(spark, data_dir))


def events_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events_city partitioned by date and return it as written."""
    path = posixpath.join(fresh_folder(spark, "events_city"), "events_city")
    refresh.build_events_city(spark, events_path(data_dir), cities_path(data_dir), posixpath.dirname(path))
    _detail_tables.setdefault(_detail_key(spark, data_dir), path)
    return read_table(spark, path, EVENTS_CITY_SCHEMA)


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sample_events(stage_events(spark, data_dir), 0.05, SAMPLE_SEED)


def events_city_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a repeatable 5% sample of event ids; write it as events_city."""
    path = posixpath.join(fresh_folder(spark, "events_city_sampled"), "events_city")
    sampled = enrich.events_city_sampled(stage_events(spark, data_dir), stage_cities(spark, data_dir), 0.05, SAMPLE_SEED)
    write_table(sampled, path, ("date",))
    return read_table(spark, path, EVENTS_CITY_SCHEMA)


def event_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.event_local_time(detail_table(spark, data_dir))


def city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.city_distances(stage_cities(spark, data_dir))


# Quality -------------------------------------------------------------------


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing rows, enrich only the valid ones, return the quarantine.

    The enriched valid rows are written as events_city beside the
    quarantine table.
    """
    root = fresh_folder(spark, "quarantine")
    path = posixpath.join(root, "invalid_events")
    valid = quality.quarantine(stage_events(spark, data_dir), path)
    write_table(enrich.events_city(valid, stage_cities(spark, data_dir)), posixpath.join(root, "events_city"), ("date",))
    return spark.read.parquet(path)


def invalid_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_cities(stage_cities(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_report(stage_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_events(stage_events(spark, data_dir))


# Mobility ------------------------------------------------------------------


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.current_city(detail_table(spark, data_dir))


def city_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.city_streaks(detail_table(spark, data_dir))


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.home_city(detail_table(spark, data_dir))


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.travel_history(detail_table(spark, data_dir))


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dm_user from the written events_city and return it as written."""
    root = fresh_folder(spark, "marts")
    refresh.build_user_mart(spark, root, events_city_path=detail_path(spark, data_dir))
    return refresh.read_mart(spark, root, "dm_user")


def user_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.user_mart_history(detail_table(spark, data_dir))


def user_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.user_city_days(detail_table(spark, data_dir))


def home_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.home_city_population(detail_table(spark, data_dir))


def current_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.current_city_population(detail_table(spark, data_dir))


def city_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.city_visitors(detail_table(spark, data_dir))


def city_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.city_transitions(detail_table(spark, data_dir))


def users_away_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.users_away_from_home(detail_table(spark, data_dir))


def top_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.top_travelers(detail_table(spark, data_dir))


def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.implausible_moves(detail_table(spark, data_dir))


# Activity ------------------------------------------------------------------


def last_message_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.last_message_city(detail_table(spark, data_dir))


def user_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_registrations(detail_table(spark, data_dir))


def events_imputed_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events_imputed_city(detail_table(spark, data_dir))


def weekly_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_city_activity(detail_table(spark, data_dir))


def monthly_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_city_activity(detail_table(spark, data_dir))


def region_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dm_region partitioned by region_id and return it as written."""
    root = fresh_folder(spark, "marts")
    refresh.build_region_mart(spark, root, events_city_path=detail_path(spark, data_dir))
    return refresh.read_mart(spark, root, "dm_region")


def region_mart_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.region_mart(detail_table(spark, data_dir), require_message=False)


def top_cities_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_cities_by_activity(activity.monthly_city_activity(detail_table(spark, data_dir)))


def top_cities_by_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_cities_by_registrations(activity.monthly_city_activity(detail_table(spark, data_dir)))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_active_users(detail_table(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_retention(detail_table(spark, data_dir))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_weekly_active_users(detail_table(spark, data_dir))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.local_hour_activity(detail_table(spark, data_dir))


def distance_to_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.distance_to_city_quantiles(detail_table(spark, data_dir))


def daily_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_city_activity(detail_table(spark, data_dir))


# Channels and recommendations ---------------------------------------------


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.user_mart(detail_table(spark, data_dir))


def _write_recs(spark: SparkSession, recs: DataFrame, name: str) -> DataFrame:
    path = posixpath.join(fresh_folder(spark, name), name)
    write_table(recs, path, ("zone_id",))
    return read_table(spark, path, REC_SYS_SCHEMA)


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dm_rec_sys from the written events_city and dm_user; return it."""
    root = fresh_folder(spark, "marts")
    ec_path = detail_path(spark, data_dir)
    refresh.build_user_mart(spark, root, events_city_path=ec_path)
    refresh.build_recommendations(spark, root, run_time(spark, data_dir), events_city_path=ec_path)
    return refresh.read_mart(spark, root, "dm_rec_sys")


def friend_recommendations_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    ec = detail_table(spark, data_dir)
    recs = social.friend_recommendations(
        ec, _users(spark, data_dir), same_city=False, processed_at=run_time(spark, data_dir)
    )
    return _write_recs(spark, recs, "dm_rec_sys_by_distance")


def friend_recommendations_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    ec = detail_table(spark, data_dir)
    recs = social.friend_recommendations(
        ec, _users(spark, data_dir), skip_unlocated=True, processed_at=run_time(spark, data_dir)
    )
    return _write_recs(spark, recs, "dm_rec_sys_last_known_position")


def _recs(spark: SparkSession, data_dir: str) -> DataFrame:
    ec = detail_table(spark, data_dir)
    return social.friend_recommendations(ec, _users(spark, data_dir), processed_at=run_time(spark, data_dir))


def shared_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ec = detail_table(spark, data_dir)
    return social.shared_channel_counts(_recs(spark, data_dir), channels.channel_memberships(ec))


def recommendations_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.recommendations_per_user(_recs(spark, data_dir))


def channel_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_memberships(stage_events(spark, data_dir))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.candidate_pairs(channels.channel_memberships(stage_events(spark, data_dir)), _users(spark, data_dir))


def uncontacted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = stage_events(spark, data_dir)
    return social.uncontacted_pairs(channels.channel_memberships(ev), _users(spark, data_dir), ev)


def message_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.message_contacts(stage_events(spark, data_dir))


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.last_position(detail_table(spark, data_dir))


def nearby_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.nearby_users(social.last_position(detail_table(spark, data_dir)))


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.user_encounters(detail_table(spark, data_dir))


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.channels_nearby(last_position(spark, data_dir), channel_memberships(spark, data_dir))


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.recommendation_outcomes(detail_table(spark, data_dir))


def channel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_sizes(channels.channel_memberships(stage_events(spark, data_dir)))


def channel_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    ec = detail_table(spark, data_dir)
    return channels.channel_city_reach(channels.channel_memberships(stage_events(spark, data_dir)), mobility.current_city(ec))


def channel_weekly_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_weekly_new_members(stage_events(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.top_senders(stage_events(spark, data_dir))


# Whole pipeline ------------------------------------------------------------


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four tables under a fresh output root; rows written per table."""
    return refresh.refresh_marts(
        spark, events_path(data_dir), cities_path(data_dir), fresh_folder(spark, "marts"), run_time(spark, data_dir)
    )


# Incremental maintenance ---------------------------------------------------


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, delta_path(data_dir))


def _initial_marts(spark: SparkSession, data_dir: str, *marts: str) -> str:
    """A fresh output root with events_city (and the named marts) from geo_events."""
    root = fresh_folder(spark, "incremental")
    refresh.build_events_city(spark, events_path(data_dir), cities_path(data_dir), root)
    if "dm_user" in marts:
        refresh.build_user_mart(spark, root)
    if "dm_region" in marts:
        refresh.build_region_mart(spark, root)
    return root


def events_city_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events_city from geo_events, merge the next delivery, return the table."""
    root = _initial_marts(spark, data_dir)
    path = refresh.table_path(root, "events_city")
    incremental.merge_delivery(spark, path, _delivery(spark, data_dir), stage_cities(spark, data_dir))
    return read_table(spark, path, EVENTS_CITY_SCHEMA)


def user_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events_city and dm_user, merge the next delivery, update dm_user."""
    root = _initial_marts(spark, data_dir, "dm_user")
    ec_path = refresh.table_path(root, "events_city")
    changes = incremental.merge_delivery(spark, ec_path, _delivery(spark, data_dir), stage_cities(spark, data_dir))
    return incremental.update_user_mart(spark, refresh.table_path(root, "dm_user"), ec_path, changes)


def region_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events_city and dm_region, merge the next delivery, update dm_region."""
    root = _initial_marts(spark, data_dir, "dm_region")
    ec_path = refresh.table_path(root, "events_city")
    incremental.merge_delivery(spark, ec_path, _delivery(spark, data_dir), stage_cities(spark, data_dir))
    return incremental.update_region_mart(spark, refresh.table_path(root, "dm_region"), ec_path)


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all user-facing marts, merge the next delivery, update dm_rec_sys; return its changes."""
    root = _initial_marts(spark, data_dir, "dm_user")
    at = run_time(spark, data_dir)
    refresh.build_recommendations(spark, root, at)
    ec_path, users_path = refresh.table_path(root, "events_city"), refresh.table_path(root, "dm_user")
    changes = incremental.merge_delivery(spark, ec_path, _delivery(spark, data_dir), stage_cities(spark, data_dir))
    incremental.update_user_mart(spark, users_path, ec_path, changes)
    return incremental.update_recommendations(spark, refresh.table_path(root, "dm_rec_sys"), users_path, ec_path, at)


# Delivery dates the backfill job rebuilds: the whole of March 2024.
BACKFILL_FIRST = _dt.date(2024, 3, 1)
BACKFILL_LAST = _dt.date(2024, 3, 31)


def events_city_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events_city, then rebuild the March 2024 partitions; return that range."""
    root = _initial_marts(spark, data_dir)
    return incremental.backfill_events_city(
        spark,
        stage_events(spark, data_dir),
        stage_cities(spark, data_dir),
        refresh.table_path(root, "events_city"),
        BACKFILL_FIRST,
        BACKFILL_LAST,
    )


# Streaming -----------------------------------------------------------------


def stream_source(data_dir: str) -> str:
    """The event log of ``data_dir`` as a file-stream source.

    The stage table is one Parquet file here, and the file source expects a
    folder or a glob, so it is given as a one-element glob.
    """
    return posixpath.join(data_dir, "{" + EVENTS_FILE + "}")


def events_city_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geo_events into events_city until caught up; return the table."""
    root = fresh_folder(spark, "stream")
    table = posixpath.join(root, "events_city")
    query = streaming.start_events_city(
        spark, stream_source(data_dir), stage_cities(spark, data_dir), table, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return read_table(spark, table, EVENTS_CITY_SCHEMA)


def city_week_counts_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geo_events into running per-(place, week) counts; return them."""
    root = fresh_folder(spark, "stream")
    query = streaming.start_city_week_counts(
        spark, stream_source(data_dir), stage_cities(spark, data_dir), root, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return streaming.read_city_week_counts(spark, root)


def current_city_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geo_events into each user's current place; return the table."""
    root = fresh_folder(spark, "stream")
    table = posixpath.join(root, "current_city")
    query = streaming.start_current_city(
        spark, stream_source(data_dir), stage_cities(spark, data_dir), table, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return streaming.read_current_city(spark, table)


def quiet_users_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geo_events into users' latest activity; return those silent for a week."""
    root = fresh_folder(spark, "stream")
    table = posixpath.join(root, "last_activity")
    streaming.start_last_activity(spark, stream_source(data_dir), table, posixpath.join(root, "checkpoint")).awaitTermination()
    return streaming.read_quiet_users(spark, table)


def message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message between two users with its reply and when that came."""
    return interactions.message_replies(stage_events(spark, data_dir))


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many contacts each two users who message each other share."""
    return interactions.mutual_contacts(stage_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' sessions: events at most 30 minutes apart."""
    return interactions.user_sessions(stage_events(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per map tile at zoom levels 0 to 14."""
    return tiles.map_tiles(stage_events(spark, data_dir))


def hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with at least 50 events in every cell of a hundredth of a degree."""
    return tiles.hot_spots(stage_events(spark, data_dir))


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each user is among those who message each other."""
    return interactions.contact_influence(stage_events(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a place was unusually busy or quiet for that weekday."""
    return activity.activity_anomalies(detail_table(spark, data_dir))


def ad_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dm_user and from it ad_audience, partitioned by current place; return the latter as written."""
    root = fresh_folder(spark, "marts")
    refresh.build_user_mart(spark, root, events_city_path=detail_path(spark, data_dir))
    found = audience.ad_audience(refresh.read_mart(spark, root, "dm_user"), detail_table(spark, data_dir), channel_memberships(spark, data_dir))
    path = posixpath.join(root, "ad_audience")
    write_table(found, path, ("act_city",))
    return read_table(spark, path, AD_AUDIENCE_SCHEMA)

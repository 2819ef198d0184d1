"""Small reports with results worked out by hand."""

import datetime as dt

from placetrail.operators import activity, channels, enrich, social
from tests import rows as r


def _set(df):
    return {tuple(x) for x in df.collect()}


def test_top_cities_keep_ties(spark):
    monthly = spark.createDataFrame(
        [("A", 3, 1, 0, 2), ("A", 2, 0, 0, 0), ("B", 5, 0, 0, 1), ("C", 0, 4, 1, 0)],
        "region_id string, month_message long, month_reaction long, month_subscription long, month_user long",
    )
    assert _set(activity.top_cities_by_activity(monthly)) == {
        ("message", "A", 5), ("message", "B", 5), ("reaction", "C", 4), ("subscription", "C", 1),
    }
    assert _set(activity.top_cities_by_registrations(monthly)) == {("A", 2)}


def test_channel_city_reach_counts_members_where_they_are(spark):
    members = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (1, 8)], "user_id long, channel_id long")
    current = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "user_id long, act_city string")
    assert _set(channels.channel_city_reach(members, current)) == {(9, "A", 2), (9, "B", 1), (8, "A", 1)}


def test_recommendations_count_for_both_users(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "user_left long, user_right long")
    assert _set(social.recommendations_per_user(pairs)) == {(1, 2), (2, 1), (3, 1)}


def test_sampled_enrichment_is_the_enrichment_of_a_sample(spark):
    places = r.cities(spark, [(1, "Foo", 0.0, 0.0, "Asia/Tokyo")])
    events = r.events(
        spark, [(i, r.reaction(i, f"2024-01-01 10:00:{i % 60:02d}"), "reaction", 0.0, 0.0, dt.date(2024, 1, 1)) for i in range(300)]
    )
    kept = {x[0] for x in enrich.sample_events(events, 0.2, 3).select("event_id").collect()}
    sampled = enrich.events_city_sampled(events, places, 0.2, 3)
    assert {x["event_id"] for x in sampled.collect()} == kept and 30 < len(kept) < 90

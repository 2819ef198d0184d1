"""Results that follow users through time, compared with the same question asked for each moment alone."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from placetrail.functions import haversine_km
from placetrail.operators import activity, channels, enrich, mobility, social
from placetrail.operators.events import event_time_col, normalize_events
from placetrail.sources.tables import write_table
from tests import rows as R

PLACES = [(1, "A", 0.0, 0.0, "UTC"), (2, "B", 0.0, 0.5, "UTC"), (3, "C", 5.0, 179.999, "UTC")]
START = dt.datetime(2024, 1, 1)


def _random_events(n=700, users=12, days=33, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        at = START + dt.timedelta(minutes=rnd.randrange(days * 24 * 60))
        user = rnd.randrange(1, users + 1)
        kind = rnd.choice(["message", "reaction", "reaction", "subscription"])
        if kind == "message":
            event = R.message(user, str(at), to=rnd.randrange(1, users + 1), msg_id=i)
        elif kind == "reaction":
            event = R.reaction(user, str(at))
        else:
            event = R.subscription(user, rnd.randrange(4), str(at))
        _, _, lat, lon, _ = PLACES[(user + rnd.choice([0, 0, 0, 1])) % 3]
        lon = (lon + rnd.uniform(-0.006, 0.006) + 180) % 360 - 180
        late = at.date() + dt.timedelta(days=rnd.choice([0, 0, 0, 3]))
        out.append((i, event, kind, *(rnd.choice([(lat, lon)] * 9 + [(None, None)])), str(late)))
    return out


@pytest.fixture(scope="module")
def events_city(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("over_time") / "events_city")
    enrich.events_city(R.events(spark, _random_events()), R.cities(spark, PLACES)).write.parquet(path)
    return spark.read.parquet(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_day_of_the_history_is_the_mart_of_that_day(events_city):
    history = mobility.user_mart_history(events_city, min_days=3).cache()
    assert history.where("home_city is not null").count() > 0
    for day in (7, 20, 32):
        day = (START + dt.timedelta(days=day)).date()
        known = events_city.where(F.to_date(event_time_col()) <= F.lit(day))
        mart = mobility.user_mart(known, min_days=3).select("user_id", "act_city", "home_city")
        assert _rows(history.where(F.col("day") == F.lit(day)).drop("day")) == _rows(mart)


def test_outcomes_equal_the_suggestions_of_each_monday(events_city):
    got = {r["run_date"]: (r["suggested"], r["messaged"]) for r in social.recommendation_outcomes(events_city).collect()}
    timed = events_city.where(event_time_col().isNotNull())
    want = {}
    for week in (0, 2, 4):
        run = START + dt.timedelta(days=7 * week)
        before = timed.where(event_time_col() < F.lit(str(run)).cast("timestamp_ntz"))
        after = timed.where(
            (event_time_col() >= F.lit(str(run)).cast("timestamp_ntz"))
            & (event_time_col() < F.lit(str(run + dt.timedelta(days=7))).cast("timestamp_ntz"))
        )
        pairs = {r[:2] for r in social.friend_recommendations(before, mobility.user_mart(before)).collect()}
        want[run.date()] = (len(pairs), len(pairs & {tuple(r) for r in channels.message_edges(after).collect()}))
    assert len(got) == 5 and {run: got[run] for run in want} == want
    assert sum(s for s, _ in want.values()) > sum(m for _, m in want.values()) > 0


def test_outcomes_are_counted_where_pairs_are_found(events_city):
    plan = social.recommendation_outcomes(events_city)._jdf.queryExecution().optimizedPlan().toString()
    # One join finds the pairs, the other adds Mondays without any.
    assert plan.count("Join ") == 2


@pytest.mark.parametrize("max_km, max_minutes", [(1.0, 30), (0.2, 600)])
def test_encounters_equal_all_pairs(events_city, max_km, max_minutes):
    seen = normalize_events(events_city).where("user_id is not null and ts is not null and lat is not null").select("user_id", "ts", "lat", "lon")
    a, b = seen.alias("a"), seen.alias("b")
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("a.ts"), F.col("b.ts")))
    later = F.greatest("a.ts", "b.ts")
    want = (
        a.join(b, F.col("a.user_id") < F.col("b.user_id"))
        .where((apart <= max_minutes * 60_000_000) & (haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= max_km))
        .groupBy("a.user_id", "b.user_id")
        .agg(F.count_distinct(F.to_date(later)), F.min(later), F.max(later))
    )
    got = social.user_encounters(events_city, max_km, max_minutes)
    assert _rows(got) == _rows(want)
    assert not got.isEmpty()


def test_retention_keeps_weeks_without_anyone(spark):
    rows = [
        (1, R.reaction(1, "2024-01-01 00:00:00"), "reaction", 0.0, 0.0, "2024-01-01"),
        (2, R.reaction(2, "2024-01-03 00:00:00"), "reaction", 0.0, 0.0, "2024-01-03"),
        (3, R.reaction(1, "2024-01-16 00:00:00"), "reaction", 0.0, 0.5, "2024-01-16"),
        (4, R.reaction(3, "2024-01-08 00:00:00"), "reaction", None, None, "2024-01-08"),
    ]
    got = activity.user_retention(enrich.events_city(R.events(spark, rows), R.cities(spark, PLACES)))
    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)
    assert _rows(got) == sorted(
        [("A", first, first, 2, 2), ("A", first, second, 2, 0), ("A", first, third, 2, 1), (None, second, second, 1, 1), (None, second, third, 1, 0)],
        key=repr,
    )


def test_channels_come_from_users_nearby(spark):
    nearby = spark.createDataFrame([(1, 2), (1, 3)], "user_left long, user_right long")
    members = spark.createDataFrame([(2, 10), (3, 10), (3, 11), (1, 11), (4, 12)], "user_id long, channel_id long")
    assert _rows(social.channel_recommendations(nearby, members)) == [(1, 10, 2), (2, 11, 1)]


def test_channels_are_counted_where_users_meet(spark, monkeypatch):
    monkeypatch.setattr(social, "NEIGHBOURS_AT_ONCE", 3)
    monkeypatch.setattr(social, "NEIGHBOURS_A_TASK", 10)
    rnd = random.Random(5)
    users = [(u, rnd.uniform(-0.01, 0.01), (rnd.uniform(-0.01, 0.01) + 360) % 360 - 180 * (u % 2)) for u in range(60)]
    positions = spark.createDataFrame(users, "user_id long, lat double, lon double")
    joined = {(rnd.randrange(70), rnd.randrange(8)) for _ in range(90)}
    members = spark.createDataFrame(sorted(joined), "user_id long, channel_id long")
    got = social.channels_nearby(positions, members)
    want = _rows(social.channel_recommendations(social.nearby_users(positions), members))
    assert _rows(got) == want and len(want) > 50
    # The counts need no shuffle of their own after the join.
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")[0]


def test_user_mart_reads_the_events_once(events_city):
    assert "message_from" not in mobility.user_mart(events_city)._jdf.queryExecution().optimizedPlan().toString()

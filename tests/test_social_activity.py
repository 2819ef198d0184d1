import datetime as dt
import random

from pyspark.sql import functions as F

from placetrail.functions import haversine_km
from placetrail.operators import activity, enrich, social
from tests import rows as R


def test_grid_pairs_equal_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    uid = 0
    # Clusters near the date line, a pole, the equator and mid-latitudes.
    for clat, clon in [(0.0, 179.995), (89.999, 0.0), (-33.9, 151.2), (0.0, 0.0), (60.0, -0.005)]:
        for _ in range(60):
            uid += 1
            lon = clon + rnd.uniform(-0.02, 0.02)
            lon = (lon + 180) % 360 - 180
            pts.append((uid, clat + rnd.uniform(-0.01, 0.01), lon))
    pts.append((uid + 1, pts[0][1], pts[0][2]))
    df = spark.createDataFrame(pts, "user_id long, lat double, lon double")
    got = {(r["user_left"], r["user_right"]) for r in social.nearby_users(df, 1.0).collect()}
    a = df.alias("a")
    b = df.alias("b")
    brute = (
        a.join(b, F.col("a.user_id") < F.col("b.user_id"))
        .where(haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= 1.0)
        .select(F.col("a.user_id").alias("l"), F.col("b.user_id").alias("r"))
    )
    want = {(r["l"], r["r"]) for r in brute.collect()}
    assert got == want and len(want) > 100
    zero = {(r["user_left"], r["user_right"]) for r in social.nearby_users(df, 0.0).collect()}
    assert (pts[0][0], uid + 1) in zero


PLACES = [(1, "A", 0.0, 0.0, "UTC"), (2, "B", 0.0, 0.009, "UTC"), (3, "C", 5.0, 5.0, "UTC")]


def _recs_input(spark, extra=()):
    rows = [
        (1, R.subscription(1, 10, "2024-01-01 00:00:00"), "subscription", 0.0, 0.0, "2024-01-01"),
        (2, R.subscription(2, 10, "2024-01-01 00:00:00"), "subscription", 0.0, 0.0, "2024-01-01"),
        (3, R.subscription(2, 11, "2024-01-01 00:01:00"), "subscription", 0.0, 0.0, "2024-01-01"),
        (4, R.subscription(1, 11, "2024-01-01 00:01:00"), "subscription", 0.0, 0.0, "2024-01-01"),
        (5, R.reaction(1, "2024-01-02 00:00:00"), "reaction", 0.0, 0.001, "2024-01-02"),
        (6, R.reaction(2, "2024-01-02 00:00:00"), "reaction", 0.0, 0.004, "2024-01-02"),
        *extra,
    ]
    ec = enrich.events_city(R.events(spark, rows), R.cities(spark, PLACES))
    from placetrail.operators.mobility import user_mart

    return ec, user_mart(ec)


def test_pair_with_shared_channels_suggested_once(spark):
    ec, users = _recs_input(spark)
    recs = social.friend_recommendations(ec, users, processed_at=dt.datetime(2024, 6, 1)).collect()
    assert [(r["user_left"], r["user_right"], r["zone_id"]) for r in recs] == [(1, 2, "A")]
    counts = social.shared_channel_counts(
        social.friend_recommendations(ec, users), social.channel_memberships(ec)
    ).first()
    assert counts["shared_channels"] == 2


def test_message_in_either_direction_removes_pair(spark):
    msg = (7, R.message(2, "2024-01-03 00:00:00", to=1), "message", None, None, "2024-01-03")
    post = (8, R.message(1, "2024-01-03 00:00:00", to=None, text="post"), "message", None, None, "2024-01-03")
    ec, users = _recs_input(spark, [msg])
    assert social.friend_recommendations(ec, users).count() == 0
    ec, users = _recs_input(spark, [post])
    assert social.friend_recommendations(ec, users).count() == 0  # user 1's latest row has no position
    assert social.friend_recommendations(ec, users, skip_unlocated=True).count() == 1


def test_different_cities_need_distance_rule_only(spark):
    far = (9, R.reaction(2, "2024-01-05 00:00:00"), "reaction", 0.0, 0.0075, "2024-01-05")
    ec, users = _recs_input(spark, [far])
    cities = {r["user_id"]: r["act_city"] for r in users.collect()}
    assert cities == {1: "A", 2: "B"}
    assert social.friend_recommendations(ec, users).count() == 0
    by_distance = social.friend_recommendations(ec, users, same_city=False).collect()
    assert [(r["user_left"], r["zone_id"]) for r in by_distance] == [(1, "A")]


def test_week_spanning_two_months_gives_two_rows(spark):
    rows = [
        (1, R.message(1, "2024-02-29 10:00:00", text="x"), "message", 0.0, 0.0, "2024-02-29"),
        (2, R.message(1, "2024-03-01 10:00:00", text="y"), "message", 0.0, 0.0, "2024-03-01"),
    ]
    ec = enrich.events_city(R.events(spark, rows), R.cities(spark, PLACES))
    mart = sorted(activity.region_mart(ec).collect(), key=lambda r: r["month"])
    assert [(str(r["week"]), str(r["month"]), r["week_message"], r["month_message"]) for r in mart] == [
        ("2024-02-26", "2024-02-01", 2, 1),
        ("2024-02-26", "2024-03-01", 2, 1),
    ]
    assert [r["week_user"] for r in mart] == [1, 1] and [r["month_user"] for r in mart] == [1, 0]


def test_registration_is_first_row_of_first_day(spark):
    rows = [
        (1, R.reaction(1, "2024-01-01 09:00:00"), "reaction", 0.0, 0.0, "2024-01-01"),
        (2, R.reaction(1, "2024-01-01 08:00:00", kind="wow"), "reaction", 5.0, 5.0, "2024-01-01"),
    ]
    ec = enrich.events_city(R.events(spark, rows), R.cities(spark, PLACES))
    assert activity.user_registrations(ec).first()["reg_city"] == "C"


def test_users_without_placed_message_dropped_by_default(spark):
    rows = [(1, R.reaction(1, "2024-01-01 09:00:00"), "reaction", 0.0, 0.0, "2024-01-01")]
    ec = enrich.events_city(R.events(spark, rows), R.cities(spark, PLACES))
    assert activity.region_mart(ec).count() == 0
    assert activity.region_mart(ec, require_message=False).first()["week_reaction"] == 1


def test_registration_flags_one_per_user_and_helpers(spark):
    import os

    from placetrail.functions import great_circle_distance
    from placetrail.operators.channels import channel_memberships
    from placetrail.operators.mobility import user_mart
    from placetrail.sources import read_cities, read_events

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ec = enrich.events_city(read_events(spark, f"{d}/geo_events.parquet"), read_cities(spark, f"{d}/geo_cities.parquet"))
    flags = activity.registration_flags(ec)
    per_user = flags.groupBy("user_id").agg(F.count_if("is_registration").alias("n"))
    assert per_user.where("n <> 1").count() == 0
    imputed = activity.impute_city(flags, activity.last_message_city(ec))
    direct = activity.events_imputed_city(ec)
    assert imputed.count() == direct.count()
    pos = social.last_position(ec)
    cand = social.candidate_pairs(channel_memberships(ec), user_mart(ec))
    near = social.nearby_pairs(cand, pos).select("user_left", "user_right")
    grid = social.pairs_within(
        pos.join(user_mart(ec).select("user_id", "act_city"), "user_id"), 1.0, same=("act_city",)
    ).select("user_left", "user_right")
    assert near.exceptAll(grid).count() == 0
    one = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert round(great_circle_distance(one, "a", "b", "c", "d").first()["dist"], 3) == 111.195


def test_conditions_on_pairs_are_checked_where_pairs_are_found(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0, [5]), (2, 0.0, 0.001, [5]), (3, 0.0, 0.002, [6])], "user_id long, lat double, lon double, channels array<long>")
    near = social.pairs_within(points, payload=("channels",)).where(F.arrays_overlap("l_channels", "r_channels"))
    assert [(r["user_left"], r["user_right"]) for r in near.collect()] == [(1, 2)]
    assert near._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_pairs_in_crowded_channels_are_given_once(spark, monkeypatch):
    import itertools
    import random

    monkeypatch.setattr(social, "PAIRED_MEMBERS", 4)
    rng = random.Random(3)
    place = {u: rng.choice("AB") for u in range(40)}
    joined = {(u, c) for u in place for c in range(12) if rng.random() < (0.6 if c in (3, 7) else 0.1)}
    expected = {
        (u, v, place[u])
        for u, v in itertools.combinations(place, 2)
        if place[u] == place[v] and any((u, c) in joined and (v, c) in joined for c in range(12))
    }
    memberships = spark.createDataFrame(sorted(joined), "user_id long, channel_id long")
    users = spark.createDataFrame(sorted(place.items()), "user_id long, act_city string")
    for crowd in (0, 5, 100):
        found = [tuple(r) for r in social.candidate_pairs(memberships, users, crowd=crowd).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected


def test_contacts_are_left_out_where_pairs_are_found(spark):
    # Everyone is in two channels of one place; user 1 has written to all but user 6.
    members = spark.createDataFrame([(u, c) for u in range(1, 7) for c in (1, 2)], "user_id long, channel_id long")
    users = spark.createDataFrame([(u, "A") for u in range(1, 7)], "user_id long, act_city string")
    at = "2024-01-01 00:00:00"
    sent = [(1, 2), (3, 1), (1, 4), (1, 5), (5, 4), (2, 2), (6, None), (3, 9)]
    events = R.events(spark, [(i, R.message(a, at, to=b, msg_id=i), "message", 0.0, 0.0, "2024-01-01") for i, (a, b) in enumerate(sent)])
    wanted = {(a, b) for a in range(1, 7) for b in range(a + 1, 7)} - {(1, 2), (1, 3), (1, 4), (1, 5), (4, 5)}
    for crowd in (0, 100):
        got = social.candidate_pairs(members, users, crowd, social._contacts(events)).collect()
        assert sorted(r[:2] for r in got) == sorted(wanted)
    found = social.uncontacted_pairs(members, users, events)
    assert sorted(r[:2] for r in found.collect()) == sorted(wanted)
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()

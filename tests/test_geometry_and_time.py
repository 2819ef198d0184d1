import datetime as dt

import pytest

from placetrail.functions import haversine_km, local_wall_clock, parse_utc


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((0, 0), (0, 0), 0.0),
        ((0, 0), (0, 1), 111.195),
        ((33, 0), (33, 0.1), 9.326),
        ((60, 0), (60, 0.015), 0.834),
        ((0, 179.999), (0, -179.999), 0.222),
        ((0, 0), (0, 180), 20015.087),
    ],
)
def test_haversine_known_distances(spark, a, b, km):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("km")).first()["km"]
    assert got == pytest.approx(km, abs=5e-4)
    back = df.select(haversine_km("c", "d", "a", "b").alias("km")).first()["km"]
    assert back == pytest.approx(got, abs=1e-9)


def test_haversine_null_coordinate_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d").alias("km")).first()["km"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-29 13:05:09", dt.datetime(2024, 2, 29, 13, 5, 9)),
        ("2024-02-29 13:05:09.5", dt.datetime(2024, 2, 29, 13, 5, 9, 500000)),
        ("2024-02-29 13:05:09.123456", dt.datetime(2024, 2, 29, 13, 5, 9, 123456)),
        ("", None),
        ("N/A", None),
        ("null", None),
        ("unknown", None),
        ("0000-00-00 00:00:00", None),
        ("2024-02-30 25:61:00", None),
        ("2024-02-28T10:00:00", None),
        (" 2024-02-28 10:00:00", None),
        ("2024-02-28 10:00:00.1234567", None),
        (None, None),
    ],
)
def test_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_utc("s").alias("t")).first()["t"] == expected


def test_local_time_follows_zone_rules(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 3, 10, 6, 30), "America/New_York"),
            (dt.datetime(2024, 3, 10, 7, 30), "America/New_York"),
            (dt.datetime(2024, 1, 1, 0, 0), "Pacific/Chatham"),
            (dt.datetime(2024, 1, 1, 0, 0), "Asia/Kolkata"),
        ],
        "ts timestamp_ntz, tz string",
    )
    got = [r["l"] for r in df.select(local_wall_clock("ts", "tz").alias("l")).collect()]
    assert got == [
        dt.datetime(2024, 3, 10, 1, 30),
        dt.datetime(2024, 3, 10, 3, 30),
        dt.datetime(2024, 1, 1, 13, 45),
        dt.datetime(2024, 1, 1, 5, 30),
    ]


def test_event_times_ignore_the_session_zone(spark):
    texts = ["2024-03-10 02:30:00", "2024-03-10 02:30:00.25", "2024-02-30 25:61:00", "N/A", "2024-03-10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_utc("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00.25", None, None, None]

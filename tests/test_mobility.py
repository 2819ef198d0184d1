import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

from placetrail.operators import mobility
from placetrail.operators.sequence import with_previous
from tests import rows as R

PLACES = [(1, "A", 0.0, 0.0, "UTC"), (2, "B", 0.0, 1.0, "UTC"), (3, "C", 0.0, 2.0, "UTC")]
POS = {"A": (0.0, 0.0), "B": (0.0, 1.0), "C": (0.0, 2.0), None: (None, None)}


def _enriched(spark, user_rows):
    """user_rows: (event_id, user, city or None, 'YYYY-MM-DD HH:MM:SS').

    Each row gets its own payload (the reaction kind carries the event id).
    """
    from placetrail.operators import enrich

    ev = R.events(
        spark,
        [(eid, R.reaction(u, ts, kind=f"k{eid}"), "reaction", *POS[c], ts[:10]) for eid, u, c, ts in user_rows],
    )
    return enrich.events_city(ev, R.cities(spark, PLACES))


def _days(city, start, n, user=1, first_id=0):
    d0 = dt.date.fromisoformat(start)
    return [(first_id + i, user, city, f"{d0 + dt.timedelta(days=i)} 12:00:00") for i in range(n)]


def test_home_needs_27_days(spark):
    short = _enriched(spark, _days("A", "2024-01-01", 26))
    assert mobility.home_city(short).count() == 0
    full = _enriched(spark, _days("A", "2024-01-01", 27))
    assert [r["home_city"] for r in mobility.home_city(full).collect()] == ["A"]


def test_gap_breaks_a_streak(spark):
    rows = _days("A", "2024-01-01", 14) + _days("A", "2024-01-16", 14, first_id=100)
    streaks = mobility.city_streaks(_enriched(spark, rows)).collect()
    assert sorted(r["days"] for r in streaks) == [14, 14]


def test_most_recent_qualifying_home_wins(spark):
    rows = _days("A", "2024-01-01", 40) + _days("B", "2024-02-15", 27, first_id=100)
    assert mobility.home_city(_enriched(spark, rows)).first()["home_city"] == "B"


def test_travel_collapses_runs(spark):
    rows = [
        (1, 1, "A", "2024-01-01 01:00:00"),
        (2, 1, "A", "2024-01-01 02:00:00"),
        (3, 1, None, "2024-01-01 03:00:00"),
        (4, 1, "A", "2024-01-01 04:00:00"),
        (5, 1, "B", "2024-01-01 05:00:00"),
        (6, 1, "A", "2024-01-01 06:00:00"),
    ]
    t = mobility.travel_history(_enriched(spark, rows)).first()
    assert t["travel_array"] == ["A", "B", "A"] and t["travel_count"] == 3


def test_current_city_any_type_and_tie(spark):
    rows = [(10, 1, "A", "2024-01-01 01:00:00"), (11, 1, "B", "2024-01-01 01:00:00")]
    c = mobility.current_city(_enriched(spark, rows)).first()
    assert c["act_city"] == "B"


def test_previous_row_with_hot_keys_matches_plain_lag(spark):
    base = spark.range(3000).select(
        (F.col("id") % 3).alias("k"),
        F.timestamp_seconds((F.col("id") * 7919) % 5000).cast("timestamp_ntz").alias("ts"),
        F.col("id").alias("eid"),
        ((F.col("id") * 31) % 5).cast("string").alias("v"),
    )
    split = with_previous(base, "k", "ts", ["eid"], ["v", "eid"], hot_rows=50)
    w = Window.partitionBy("k").orderBy("ts", "eid")
    plain = base.withColumns({"prev_v": F.lag("v").over(w), "prev_eid": F.lag("eid").over(w)})
    cols = ["k", "ts", "eid", "v", "prev_v", "prev_eid"]
    assert split.select(*cols).exceptAll(plain.select(*cols)).count() == 0
    assert plain.select(*cols).exceptAll(split.select(*cols)).count() == 0


def test_rows_of_a_hot_key_are_not_joined_by_key(spark):
    rows = spark.range(1000).select(
        (F.col("id") % 2).alias("k"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"), F.col("id").alias("eid")
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        found = with_previous(rows, "k", "ts", ["eid"], ["eid"], hot_rows=50)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

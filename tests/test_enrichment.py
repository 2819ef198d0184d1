import pytest
from pyspark.sql import functions as F

from placetrail.operators import enrich
from tests import rows as R


@pytest.fixture()
def places(spark):
    return R.cities(
        spark,
        [
            (1, "Alpha", 0.0, 0.0, "UTC"),
            (2, "Beta", 0.0, 2.0, "Asia/Kolkata"),
            (3, "Nowhere", None, None, "UTC"),
            (4, "Dateline East", 0.0, 179.9, "Pacific/Fiji"),
        ],
    )


def _one(spark, lat, lon):
    return R.events(spark, [(1, R.reaction(1, "2024-01-01 00:00:00"), "reaction", lat, lon, "2024-01-01")])


def test_midpoint_goes_to_smaller_name(spark, places):
    out = enrich.nearest_city(_one(spark, 0.0, 1.0), places).first()
    assert out["city"] == "Alpha"
    assert out["dist"] == pytest.approx(111.195, abs=1e-3)


def test_date_line_neighbours_are_close(spark, places):
    out = enrich.nearest_city(_one(spark, 0.0, -179.95), places).first()
    assert out["city"] == "Dateline East"
    assert out["dist"] < 20


def test_unlocated_rows_stay_with_nulls(spark, places):
    out = enrich.nearest_city(_one(spark, None, 5.0), places).first()
    assert (out["city"], out["timezone"], out["dist"]) == (None, None, None)


def test_no_usable_place_keeps_rows(spark):
    only_bad = R.cities(spark, [(3, "Nowhere", None, None, "UTC")])
    out = enrich.nearest_city(_one(spark, 1.0, 1.0), only_bad).collect()
    assert len(out) == 1 and out[0]["city"] is None


def test_dedupe_prefers_located_copy(spark, places):
    p = R.reaction(7, "2024-01-02 10:00:00")
    ev = R.events(
        spark,
        [
            (5, p, "reaction", None, None, "2024-01-02"),
            (5, p, "reaction", 0.0, 1.9, "2024-01-04"),
            (5, p, "reaction", 0.0, 1.9, "2024-01-04"),
            (6, R.reaction(8, "2024-01-02 11:00:00"), "reaction", 0.0, 0.1, "2024-01-02"),
        ],
    )
    out = {r["event_id"]: r for r in enrich.events_city(ev, places).collect()}
    assert len(out) == 2
    assert out[5]["city"] == "Beta" and out[5]["lat"] == 0.0 and str(out[5]["date"]) == "2024-01-04"
    raw = {r["event_id"]: r for r in enrich.dedupe_events(ev).collect()}
    assert raw[5]["lat"] == 0.0


def _before_shuffle(df):
    """The part of the plan that runs before the rows are shuffled."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_texts_are_not_sorted_before_the_shuffle(spark, places):
    ev = R.events(spark, [(i, R.message(i, "2024-01-02 10:00:00"), "message", 0.0, 0.1, "2024-01-02") for i in range(5)])
    for found in (enrich.dedupe_events(ev), enrich.events_city(ev, places)):
        assert "partial_min" not in _before_shuffle(found)
        assert found.count() == 5


def test_much_repeated_payload_gives_one_row(spark):
    same, other = R.reaction(7, "2024-01-02 10:00:00"), R.reaction(8, "2024-01-02 10:00:00")
    rows = [(i, same, "reaction", 0.0, 0.1, "2024-01-02") for i in range(20, 0, -1)]
    ev = R.events(spark, [*rows, (50, other, "reaction", 0.0, 0.1, "2024-01-02")])
    assert len(enrich._much_repeated(ev, many=10)) == 1
    found = enrich._per_payload(ev, ev, F.min("event_id").alias("first"), many=10)
    assert sorted(r["first"] for r in found.collect()) == [1, 50]


@pytest.mark.parametrize("limit, shuffled", [(0, 10), (10, 4)])
def test_only_rows_with_copies_are_shuffled(spark, limit, shuffled):
    rows = [(i, R.reaction(i, "2024-01-02 10:00:00"), "reaction", 0.0, 0.1, "2024-01-02") for i in range(1, 9)]
    marked = enrich._told_apart(R.events(spark, [*rows, (9, *rows[0][1:]), (0, *rows[1][1:])]), limit)
    assert marked.count() == 10 and marked.where("_copied").count() == shuffled
    found = enrich._survivors(marked, F.struct("event_id"))
    assert sorted(r["s"]["event_id"] for r in found.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]


def test_sample_is_repeatable_and_monotone(spark):
    ev = spark.range(20000).select(F.col("id").alias("event_id"))
    small = {r[0] for r in enrich.sample_events(ev, 0.05, 7).collect()}
    again = {r[0] for r in enrich.sample_events(ev.repartition(3), 0.05, 7).collect()}
    large = {r[0] for r in enrich.sample_events(ev, 0.2, 7).collect()}
    assert small == again
    assert small <= large
    n, f = 20000, 0.05
    assert abs(len(small) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5


def test_grid_fallback_matches_inline_places(spark):
    import os

    from placetrail.sources import read_cities, read_events

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ev = read_events(spark, f"{d}/geo_events.parquet")
    ci = read_cities(spark, f"{d}/geo_cities.parquet")
    inline = enrich.events_city(ev, ci)
    grid = enrich.events_city(ev, ci, max_inline_places=0)
    cols = ["event_id", "event", "date", "city", "timezone", F.round("dist", 6).alias("d")]
    assert inline.select(*cols).exceptAll(grid.select(*cols)).count() == 0
    assert grid.select(*cols).exceptAll(inline.select(*cols)).count() == 0

"""Hot spots, influence, unusual days and audiences against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from math import floor
from statistics import median

import numpy as np
import pytest

from placetrail.operators import activity, audience, graph, interactions, tiles
from placetrail.sources.schemas import EVENTS_CITY_SCHEMA, USER_MART_SCHEMA
from tests.rows import events, message, reaction

DAY = dt.date(2024, 3, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def components(nodes, touch):
    """Groups of nodes linked by ``touch``, by their smallest node."""
    groups, left = {}, set(nodes)
    while left:
        group, queue = set(), [min(left)]
        while queue:
            node = queue.pop()
            if node in left:
                left.remove(node)
                group.add(node)
                queue += [other for other in left if touch(node, other)]
        groups[min(group)] = group
    return groups


def test_components_of_chains_rings_and_stars(spark):
    pick = random.Random(5)
    chain = list(range(100, 160))
    pick.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(200, k) for k in range(201, 240)] + [(300, 301), (301, 302), (302, 300), (7, 7)]
    found = rows(graph.connected_components(spark.createDataFrame(pairs + pairs[:9], "node long, root long")))
    assert found == sorted([(k, 100) for k in range(101, 160)] + [(k, 200) for k in range(201, 240)] + [(301, 300), (302, 300)])
    assert graph.connected_components(spark.createDataFrame([], "node long, root long")).isEmpty()


def test_hot_spots(spark):
    pick, log = random.Random(4), []
    corners = [(10.0, 179.97), (-0.03, -0.03), (89.97, 20.0), (-90.0, -180.0), (50.29, 8.57)]
    for i in range(900):
        lat, lon = pick.choice(corners)
        lat, lon = min(90.0, round(lat + pick.randrange(7) / 100, 6)), lon + pick.randrange(7) / 100
        log.append((lat, round(lon - 360 if lon > 180 else lon, 6), pick.choice([1, 2, 3, 4, None])))
    log += [(0.0, 0.0, 1)] * 9 + [(None, 5.0, 1)] * 9 + [(91.0, 5.0, 1)] * 9 + [(10.0, 180.0, 5)] * 9
    table = events(spark, [(i, reaction(u, str(i)), "reaction", lat, lon, DAY) for i, (lat, lon, u) in enumerate(log)])

    cells = defaultdict(list)
    for lat, lon, user in log:
        if lat is not None and abs(lat) <= 90 and (lat, lon) != (0, 0):
            column = floor(100 * Decimal(str(lon)))
            cells[floor(100 * Decimal(str(lat))), -18000 if column == 18000 else column].append(user)
    dense = {cell: users for cell, users in cells.items() if len(users) >= 4}
    touch = lambda a, b: abs(a[0] - b[0]) <= 1 and (a[1] - b[1]) % 36000 in (0, 1, 35999)
    expected = []
    for first, group in components(dense, touch).items():
        users = [u for cell in group for u in dense[cell]]
        expected.append((*first, len(group), len(users), len(set(users) - {None})))
    assert len(expected) >= 5
    assert rows(tiles.hot_spots(table.unionByName(table.limit(300)), min_events=4)) == sorted(expected)
    assert tiles.hot_spots(table.where("false")).isEmpty()


@pytest.mark.parametrize("shape", ["mixed", "pairs only", "all to one"])
def test_influence_solves_its_equation(spark, shape):
    pick = random.Random(6)
    links = {
        "mixed": {(a, b) for a in range(40) for b in pick.sample(range(60), 3)} | {(0, k) for k in range(60)} | {(k, 59) for k in range(30)},
        "pairs only": {(1, 2), (2, 1), (3, 4)},
        "all to one": {(k, 0) for k in range(1, 50)} | {(0, 1)},
    }[shape]
    log = [(i, message(a, "2024-03-01 10:00:00", to=b), "message", None, None, DAY) for i, (a, b) in enumerate(sorted(links))]
    found = dict(rows(interactions.contact_influence(events(spark, log + log[:5]))))

    links = {(a, b) for a, b in links if a != b}
    users = sorted({u for link in links for u in link})
    sent, n = Counter(a for a, _ in links), len(users)
    flow = np.full((n, n), 0.0)
    for j, v in enumerate(users):
        for i, u in enumerate(users):
            flow[i, j] = ((v, u) in links) / sent[v] if sent[v] else 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    assert sorted(found) == users
    assert [found[u] for u in users] == pytest.approx(exact, rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_influence_without_messages(spark):
    assert interactions.contact_influence(events(spark, [])).isEmpty()


def enriched(spark, table):
    """Rows of (city, day, user, time) as enriched events."""
    return spark.createDataFrame(
        [(i, reaction(user, str(at) if at else None), "reaction", 1.0, 1.0, day, 0.0, city, "Asia/Kolkata") for i, (city, day, user, at) in enumerate(table)],
        EVENTS_CITY_SCHEMA,
    )


def test_unusual_days(spark):
    pick, log = random.Random(8), []
    days = [DAY + dt.timedelta(days=k) for k in range(60) if k != 9]
    for day in days:
        log += [("Steady", day, 1, None)] * (20 + pick.randrange(4) + 30 * (day.weekday() == 5))
        log += [(None, day, 1, None)] * 2
    log += [("Steady", days[7], 1, None)] * 40 + [("Rare", days[3], 1, None)] * 5 + [("Rare", days[4], 1, None)] * 4
    count, expected = Counter((city, day) for city, day, *_ in log), []
    for city in ("Steady", "Rare"):
        usual = {w: median(count[city, d] for d in days if d.weekday() == w) for w in range(7)}
        spread = max(1, median(abs(count[city, d] - usual[d.weekday()]) for d in days))
        expected += [(city, d, count[city, d], usual[d.weekday()], spread) for d in days if abs(count[city, d] - usual[d.weekday()]) >= 5 * spread]
    assert {("Steady", days[7]), ("Rare", days[3])} == {row[:2] for row in expected}
    assert rows(activity.activity_anomalies(enriched(spark, log))) == sorted(expected)
    assert activity.activity_anomalies(enriched(spark, [])).isEmpty()


def test_audience(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour, 45)  # 5.5 hours later in the zone of the rows
    log = [("A", DAY, 1, at(3)), ("B", DAY, 1, at(2)), ("A", DAY, 2, at(20)), ("A", DAY, 2, at(20)), ("A", DAY, 2, at(1)), ("A", DAY, 3, at(1))]
    users = spark.createDataFrame([(1, "A", "A", 1, ["A"], None), (2, "A", "B", 1, ["A"], None), (3, "A", None, 1, ["A"], None)], USER_MART_SCHEMA)
    memberships = spark.createDataFrame([(1, 9), (1, 3), (2, 5), (4, 5)], "user_id long, channel_id long")
    found = rows(audience.ad_audience(users, enriched(spark, log), memberships))
    assert found == [(1, "A", "resident", 8, [3, 9]), (2, "A", "visitor", 2, [5]), (3, "A", "unknown", 7, [])]

"""Sessions, replies, shared contacts, map tiles and quiet users against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from placetrail.operators import interactions, tiles
from placetrail.streaming import jobs as streaming
from tests.rows import events, message, reaction

START = dt.datetime(2024, 3, 1)
GAPS = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(days=3)]


@pytest.fixture(scope="module")
def log():
    """Made-up rows: (event_id, sender, recipient, time, lat, lon), times often equal or just 30 minutes apart."""
    pick, at, rows = random.Random(2), START, []
    for i in range(400):
        at += pick.choice(GAPS)
        rows.append((i, pick.choice([1, 2, 3, 4, 5, 6, None]), pick.choice([1, 2, 3, 4, 5, 6, 7, None]), at, pick.uniform(-90, 90), pick.uniform(-180, 180)))
    places = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (0.0, 5.0), (None, 5.0), (85.06, 0.0), (-85.06, 0.0), (91.0, 0.0)]
    return rows + [(1000 + i, 1, 9, START, lat, lon) for i, (lat, lon) in enumerate(places)]


@pytest.fixture(scope="module")
def table(spark, log):
    rows = [(i, message(s, str(t), to=r, text=str(i)), "message", lat, lon, "2024-03-01") for i, s, r, t, lat, lon in log]
    bad = [(5000, message(1, "N/A", to=2), "message", None, None, "2024-03-01"), (5001, message(3, None, to=3), "message", None, None, "2024-03-01")]
    return events(spark, rows + rows[:50] + bad).cache()


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sessions(table, log):
    times, expected = defaultdict(list), []
    for _, sender, _, at, *_ in log:
        times[sender].append(at)
    times.pop(None, None)
    for user, all_times in times.items():
        run = []
        for at in sorted(all_times):
            if run and at - run[-1] > dt.timedelta(minutes=30):
                expected.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        expected.append((user, run[0], run[-1], len(run)))
    assert collected(interactions.user_sessions(table)) == sorted(expected, key=str)


def test_replies(table, log):
    between = [r for r in log if None not in r[1:3] and r[1] != r[2]]
    expected = []
    for i, sender, recipient, at, *_ in between:
        back = min(((t, j) for j, s, r, t, *_ in between if (s, r) == (recipient, sender) and t > at), default=(None, None))
        expected.append((i, sender, recipient, at, back[1], back[0]))
    assert collected(interactions.message_replies(table)) == sorted(expected, key=str)


def test_mutual_contacts(spark):
    pick = random.Random(3)
    pairs = {tuple(sorted(pick.sample(range(25), 2))) for _ in range(110)} | {(0, k) for k in range(1, 25)}
    log = [(i, message(a, "2024-03-01 10:00:00", to=b), "message", None, None, "2024-03-01") for i, (a, b) in enumerate(pairs)]
    known = defaultdict(set)
    for a, b in pairs:
        known[a].add(b)
        known[b].add(a)
    found = collected(interactions.mutual_contacts(events(spark, log)))
    assert found == sorted(((a, b, len(known[a] & known[b])) for a, b in pairs), key=str)
    triangles = sum(b in known[a] and c in known[a] and c in known[b] for a, b, c in combinations(range(25), 3))
    assert sum(r[2] for r in found) == 3 * triangles


def test_map_tiles(table, log):
    count, users = defaultdict(int), defaultdict(set)
    for _, sender, _, _, lat, lon in log:
        if lat is None or abs(lat) > 90 or (lat, lon) == (0, 0):
            continue
        for zoom in range(15):
            n = 2**zoom
            if abs(lat) > 85.0512:
                y = 0 if lat > 0 else n - 1
            else:
                phi = math.radians(lat)
                y = math.floor(n * (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2)
            tile = zoom, math.floor(n * ((-180 if lon == 180 else lon) + 180) / 360), y
            count[tile] += 1
            users[tile] |= {sender} - {None}
    assert collected(tiles.map_tiles(table)) == sorted(((*t, n, len(users[t])) for t, n in count.items()), key=str)


def test_quiet_users_follow_late_rows_and_survive_a_restart(spark, scratch_dir):
    times = {1: START, 2: START + dt.timedelta(days=3), 3: START + dt.timedelta(days=10), 4: START + dt.timedelta(days=3, microseconds=1)}
    act = lambda user, at: (user, reaction(user, str(at)), "reaction", None, None, "2024-03-01")
    source, table, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "activity", "checkpoint"))
    for rows in ([act(3, times[3]), act(1, START)], [act(2, times[2]), act(4, times[4]), act(2, START)]):
        events(spark, rows).write.mode("append").parquet(source)
        streaming.start_last_activity(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert collected(streaming.read_quiet_users(spark, table)) == [(1, times[1], 10), (2, times[2], 7)]
    events(spark, [act(1, times[3])]).write.mode("append").parquet(source)
    streaming.start_last_activity(spark, source, table, checkpoint).awaitTermination()
    assert collected(streaming.read_quiet_users(spark, table)) == [(2, times[2], 7)]

"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from placetrail.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, n_links string, row int"


def expected(rows, min_cosine):
    """(id, links, component, kept) of each row, from all pairs."""
    valid = [i for i, (_, v, *_) in enumerate(rows) if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    units = np.zeros((len(valid), max([len(rows[i][1]) for i in valid], default=0)))
    for unit, i in zip(units, valid):
        unit[: len(rows[i][1])] = np.asarray(rows[i][1], np.float32)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.zeros((len(rows), len(rows)), bool)
    near[np.ix_(valid, valid)] = units @ units.T >= min_cosine
    np.fill_diagonal(near, False)
    component, out = [None] * len(rows), []
    for start in range(len(rows)):
        if component[start] is None:
            members, frontier = {start}, [start]
            while frontier:
                new = set(np.flatnonzero(near[frontier.pop()])) - members
                members |= new
                frontier += new
            least = min((rows[m][0] for m in members if rows[m][0] is not None), default=None)
            for m in members:
                component[m] = (least,)
    for i, row in enumerate(rows):
        out.append((row[0], int(near[i].sum()), component[i][0], row[0] == component[i][0]))
    return sorted(out, key=str)


def found(spark, rows, **options):
    return sorted([tuple(r) for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect()], key=str)


def noisy(random, centre, n, noise):
    return (centre + random.normal(0, noise, (n, len(centre)))).tolist()


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (60, 16))
    vectors = [v for k, c in enumerate(centres) for v in noisy(random, c, 1 + k % 4, 0.1)]
    vectors += noisy(random, centres[0], 150, 0.05)  # a dense group
    vectors += noisy(random, centres[1], 60, 0.33)  # a loose one, whose members are not all alike
    turn = np.linspace(0, 3, 40)
    vectors += np.stack([np.cos(turn), np.sin(turn), *[0 * turn] * 14], axis=1).tolist()  # a chain
    vectors += [vectors[5]] * 30
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, None] + [1.0] * 14, [1.0], [3e38] * 16, [1e-30] * 16]
    return [(i, v, "x", i) for i, v in enumerate(vectors + odd)] + [(None, vectors[5], None, None), (2**53 + 1, vectors[7], None, 0), (3, vectors[9], None, 0)]


def test_links_and_components_equal_those_of_all_pairs(spark, rows):
    assert found(spark, rows) == expected(rows, 0.9)


def test_narrow_windows_and_small_blocks_give_the_same(spark, rows):
    assert found(spark, rows, window=64, block=20, recall=0.999999) == expected(rows, 0.9)


def test_tables_without_a_usable_vector(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None, "", 0), (None, [0.0], "", 0)]) == [(1, 0, 1, True), (None, 0, None, True)]


def test_more_vectors_need_more_passes():
    needed = [embedding_dedup.passes_needed(n, 0.9, 1024, 0.95) for n in (10, 10**4, 10**6, 10**8)]
    assert needed == sorted(needed) and needed[0] < needed[-1]

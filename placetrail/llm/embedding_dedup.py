"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes a vector to 64 bits, the sides of 64 random planes it lies on,
and sorts all vectors by these bits. Similar vectors tend to share the first
bits and so to meet: each is compared with its neighbours in a window of
bounded size. Pairs that reach the similarity are linked, and the links of all
passes together give the components. The number of passes follows from the
number of vectors, so that a pair that just reaches the similarity is met with
the wanted probability; closer pairs are met more surely.

Links are then counted within each component without listing them. Around the
component's mean direction lies its core: vectors within half the linking angle
of the mean, which are all linked with each other, however many there are.
Only vectors outside the core are compared one by one, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import numbered, stored
from placetrail.llm.components import connected_components

WINDOW = 1024
BLOCK = 1024
BITS = 64


def passes_needed(vectors: int, min_cosine: float, window: int, recall: float) -> int:
    """Passes that let a pair at ``min_cosine`` meet with probability ``recall``.

    Two vectors share a bit with probability p = 1 - angle / pi, and each shared
    bit halves the stretch of the order that holds both. A stretch i halvings
    shorter than a window lies within one with probability 1 - 2 ** -i; summed
    over i, that gives the factor (p / 2) / (1 - p / 2) below.
    """
    if vectors <= window:
        return 1
    p = 1 - math.acos(min_cosine) / math.pi
    meet = p ** math.log2(vectors / window) * (p / 2) / (1 - p / 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _units(vectors: pd.Series, dims: int) -> np.ndarray:
    """Unit vectors as rows, in double precision; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), dims))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of the largest components would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the symmetric matrix ``near`` connects, without listing all its pairs."""
    links, unseen = [], near.any(axis=1)
    while unseen.any():
        frontier = [int(np.argmax(unseen))]
        unseen[frontier] = False
        while frontier:
            at = frontier.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            links += [(at, int(k)) for k in new]
            frontier += new.tolist()
    return links


def _window_links(vectors: DataFrame, dims: int, passes: int, min_cosine: float, window: int) -> DataFrame:
    """Verified links ``a``, ``b`` between row numbers from all passes."""

    @F.pandas_udf("array<long>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes = np.random.default_rng(0).standard_normal((dims, passes * BITS))
        for batch in batches:
            sides = _units(batch, dims) @ planes > 0
            yield pd.Series(list(np.packbits(sides, axis=1).view(">i8").astype(np.int64)))

    def compare(near_by: pd.DataFrame) -> pd.DataFrame:
        near_by = near_by.sort_values("row")
        rows, units = near_by["row"].to_numpy(), _units(near_by["embedding"], dims)
        near = units @ units.T >= min_cosine
        np.fill_diagonal(near, False)
        return pd.DataFrame([(rows[i], rows[k]) for i, k in _spanning_links(near | near.T)], columns=["a", "b"], dtype=np.int64)

    # Only the bits are sorted; the vectors go straight to their windows.
    keys = vectors.select("row", F.posexplode(projected("embedding")).alias("pass", "key"))
    places = numbered(keys, "pass", "key", "row").select("row", "pass", F.expr(f"pos div {window}").alias("window"))
    return places.join(vectors, "row").groupBy("pass", "window").applyInPandas(compare, "a long, b long")


def _centres(members: DataFrame, dims: int) -> DataFrame:
    """``root`` and ``centre``, the sum of the component's unit vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            roots, at = np.unique(batch["root"], return_inverse=True)
            sums = np.zeros((len(roots), dims))
            np.add.at(sums, at, _units(batch["embedding"], dims))
            yield pd.DataFrame({"root": roots, "centre": list(sums)})

    def total(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"root": [key[0]], "centre": [np.sum(np.stack(sums["centre"]), axis=0)]})

    sums = members.select("root", "embedding").mapInPandas(partial, "root long, centre array<double>")
    return sums.groupBy("root").applyInPandas(total, "root long, centre array<double>")


def _link_counts(members: DataFrame, dims: int, min_cosine: float, block: int) -> DataFrame:
    """``row`` and ``n_links``: how many others of its component reach the similarity."""
    half_angle = math.acos(min_cosine) / 2 - 1e-9

    @F.pandas_udf("boolean")
    def in_core(embedding: pd.Series, centre: pd.Series) -> pd.Series:
        centres = np.stack(centre)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
        return pd.Series((_units(embedding, dims) * centres).sum(axis=1) >= math.cos(half_angle))

    placed = stored(members.join(_centres(members, dims), "root").select("root", "row", "embedding", in_core("embedding", "centre").alias("core")))
    sizes = placed.groupBy("root").agg(F.count_if("core").alias("core_rows"), F.count_if(~F.col("core")).alias("rim_rows"))
    within_core = placed.select("root", "row", "core").join(sizes, "root").select("row", F.when(F.col("core"), F.col("core_rows") - 1).otherwise(0).alias("n_links"))
    spread = sizes.filter("rim_rows > 0")
    if spread.isEmpty():
        return within_core

    # Blocks of the rim are numbered from 0 and those of the core follow. A pair of
    # blocks (i, k), i <= k, meets if i belongs to the rim.
    blocks = spread.select("root", *[F.ceil(F.col(c) / block).alias(c) for c in ("rim_rows", "core_rows")])
    own = F.when(F.col("core"), F.col("rim_rows") + F.pmod(F.xxhash64("row"), F.col("core_rows"))).otherwise(F.pmod(F.xxhash64("row"), F.col("rim_rows")))
    numbered = placed.join(blocks, "root").withColumn("own", own)
    before = F.sequence(F.lit(0).cast("long"), F.least("own", F.col("rim_rows") - 1))
    after = F.when(F.col("core"), F.array().cast("array<long>")).otherwise(
        F.filter(F.sequence(F.col("own"), F.col("rim_rows") + F.col("core_rows") - 1), lambda k: k > F.col("own"))
    )
    pairs = F.concat(
        F.transform(before, lambda i: F.struct(i.alias("i"), F.col("own").alias("k"))), F.transform(after, lambda k: F.struct(F.col("own").alias("i"), k.alias("k")))
    )
    met = numbered.select("root", "row", "embedding", "own", F.explode(pairs).alias("pair")).select("root", "row", "embedding", "own", "pair.*")

    def count(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        units, first = _units(both["embedding"], dims), (both["own"] == key[1]).to_numpy()
        if key[1] == key[2]:
            return pd.DataFrame({"row": both["row"], "n_links": (units @ units.T >= min_cosine).sum(axis=1) - 1})
        near = units[first] @ units[~first].T >= min_cosine
        return pd.DataFrame({"row": [*both["row"][first], *both["row"][~first]], "n_links": [*near.sum(axis=1), *near.sum(axis=0)]})

    compared = met.groupBy("root", "i", "k").applyInPandas(count, "row long, n_links long")
    return within_core.unionByName(compared).groupBy("row").agg(F.sum("n_links").alias("n_links"))


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    window: int = WINDOW,
    block: int = BLOCK,
) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows of its component with a cosine of at
    least ``min_cosine``, repeated rows included. ``component_id`` is the
    smallest id reachable over links, the row's own included, and ``kept`` says
    whether that is the row's id. ``recall`` is the chance that a pair of exactly
    that cosine is compared; no pair below it is ever linked.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing. A shorter vector counts as ending in zeros. Null ids do not
    count towards the smallest id. An empty table gives an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("the least cosine must lie between 0 and 1")
    values = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(values, finite) & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select(F.col(id_col).alias("vec_id"), F.when(usable, F.col(vector_col)).alias("embedding"), F.monotonically_increasing_id().alias("row")))
    valid = rows.filter("embedding is not null")
    n, dims = valid.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = _window_links(valid, dims, passes_needed(n, min_cosine, window, recall), min_cosine, window)
    roots = stored(connected_components(links).withColumnRenamed("node", "row"))
    roots = stored(roots.unionByName(roots.select(F.col("root").alias("row"), "root")).distinct())
    linked = rows.join(roots, "row")
    firsts = linked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    counts = _link_counts(linked.select("root", "row", "embedding"), dims, min_cosine, block)
    found = roots.join(firsts, "root").join(counts, "row").select("row", "component_id", "n_links")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )

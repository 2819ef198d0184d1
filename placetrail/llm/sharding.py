"""Balanced shards by consistent hashing with bounded loads.

Shards own many points on a hash ring, and a document belongs to the first
point clockwise from its own. A shard takes no more rows than its share;
those beyond it walk on clockwise to the next shard with room. Row counts
therefore differ by at most one, and few documents leave the shard that the
ring alone would give them.

Only counts decide who walks where. The ring is cut into ``CELLS`` cells, each
split into ``PARTS`` by row, so that repeats of one id spread as well. The
driver sees one count for each part, a number that the corpus never changes,
and sends back which ranks of a part go to which shard.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import xxhash

from placetrail.llm.common import filled, stored

CELLS = 1 << 13
PARTS = 8
VIRTUAL_NODES = 128
ROW_BYTES = 8


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}:{node}") % CELLS, shard) for shard in range(shards) for node in range(virtual_nodes)
    )


def place_counts(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Ranges (part, from, to, shard, slot): ranks ``from`` to ``to`` of a part go to a shard from ``slot`` on.

    ``counts`` has the rows of each part, numbered in ring order.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    points = ring_points(shards, virtual_nodes)
    after = list(range(len(points)))  # of each point: one clockwise that may have room

    def with_room(k: int) -> int:
        passed = []
        while used[points[k][1]] == room[points[k][1]]:
            passed.append(k)
            k = after[k] if after[k] != k else (k + 1) % len(points)
        for p in passed:
            after[p] = k
        return k

    out = []
    for part in sorted(counts):
        k = bisect.bisect_left(points, (part // PARTS, -1)) % len(points)
        rank = 0
        while rank < counts[part]:
            k = with_room(k)
            shard = points[k][1]
            n = min(counts[part] - rank, room[shard] - used[shard])
            out.append((part, rank, rank + n, shard, used[shard]))
            rank, used[shard] = rank + n, used[shard] + n
    return out


def assign_shards(
    docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus ``ROW_BYTES`` and slots
    number a shard's rows from 0. A null text has no bytes; rows that repeat an
    id, or have none, are placed each. An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = filled(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)) * PARTS + F.pmod(F.xxhash64("row"), F.lit(PARTS))
    rows = rows.withColumn("part", part)
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    ranges = docs.sparkSession.createDataFrame(
        place_counts(counts, shards, virtual_nodes), "part long, first long, past long, shard int, slot long"
    )
    rank = F.row_number().over(Window.partitionBy("part").orderBy("doc_id", "row")) - 1
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(ranges), "part")
        .filter("rank >= first and rank < past")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
    )

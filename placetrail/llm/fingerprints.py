"""Document fingerprints by weighted SimHash, and search within a Hamming radius.

Each word of a text casts a weighted vote on each of 64 bits, for the bit if
its hash sets it and against it otherwise; the sign of the sum decides. Texts
that share most of their weight get fingerprints that differ in few bits.

Two bits share one counter, in its lower and upper half, so 32 sums hold all
votes; they combine before the shuffle like any other sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import filled

BITS = 64
_HALF = BITS // 2
_PAIR = (1 << _HALF) + 1
_LOW = (1 << _HALF) - 1

# A word votes with its squared length, since long words say more about a text
# than the short ones that all texts share. Beyond this length words count alike,
# which keeps the sums of very long texts within their half of a counter.
MAX_LENGTH = 16

BLOCKS = 6


def fingerprints(docs: DataFrame, *keys: str, text_col: str = "text") -> DataFrame:
    """The ``keys`` columns and ``fingerprint``, a long, one row per distinct key.

    Words are split at ASCII white space and compared in lower case. A null
    text counts as empty, and a text without words has fingerprint 0. Rows that
    repeat a key vote together, which for repeated texts changes nothing. An
    empty table gives an empty result.
    """
    words = docs.select(*keys, F.explode(F.split(F.lower(filled(text_col)), r"[\x20\x09-\x0D]+")).alias("word"))
    length = F.least(F.length("word"), F.lit(MAX_LENGTH)).cast("long")
    cast = words.select(*keys, F.xxhash64("word").alias("hash"), (length * length).alias("weight"))
    sums = [
        F.sum(F.col("weight") * F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(_PAIR))).alias(f"votes_{k}")
        for k in range(_HALF)
    ]
    voted = cast.groupBy(*keys).agg(F.sum("weight").alias("all_votes"), *sums)
    bits = F.lit(0).cast("long")
    for k in range(_HALF):
        low = F.col(f"votes_{k}").bitwiseAND(F.lit(_LOW))
        high = F.shiftrightunsigned(f"votes_{k}", _HALF)
        for count, bit in ((low, k), (high, k + _HALF)):
            value = (1 << bit) if bit < BITS - 1 else -(1 << bit)
            bits = bits.bitwiseOR(F.when(2 * count > F.col("all_votes"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return voted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def _tables(value: Column, radius: int, blocks: int) -> Column:
    """The value's key in each block table: all choices of blocks that ``radius`` differences cannot all touch."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(1 << i for b in chosen for i in range(edges[b], edges[b + 1]))
        keys.append(value.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)))
    return F.array(*keys)


def search(queries: DataFrame, values: DataFrame, radius: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``query``, ``match``, ``distance`` within ``radius`` bits.

    Both tables have a long column ``fingerprint``, whose distinct values are
    compared. The bits are cut into blocks; ``radius`` differing bits touch at
    most as many blocks, so each matching pair agrees on all blocks of at least
    one choice of the others, and one table per choice, keyed by those blocks,
    finds it.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be at least 0 and less than the number of blocks")
    q = queries.select(F.col("fingerprint").alias("query")).distinct()
    v = values.select(F.col("fingerprint").alias("match")).distinct()
    q = q.select("query", F.posexplode(_tables(F.col("query"), radius, blocks)).alias("table", "key"))
    v = v.select("match", F.posexplode(_tables(F.col("match"), radius, blocks)).alias("table", "key"))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("match")))
    return q.join(v, ["table", "key"]).filter(distance <= radius).select("query", "match", distance.alias("distance")).distinct()

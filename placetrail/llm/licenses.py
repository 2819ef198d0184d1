"""License scan: MinHash bands retrieve notices, shingle containment verifies them.

A text is cut into overlapping windows about as long as the notices sought,
and each window's MinHash signature is compared with the signatures of all
notices. Windows that agree in any band are candidates, and a candidate counts
when it holds at least ``min_containment`` of the notice's word shingles, and
as many of those that set the notice apart from each notice of another license:
related licenses differ in a word or two, which must then be there.

Windows come in several lengths, each for the notices of up to that many
shingles, and overlap so far that one of them holds any occurrence whole. Its
similarity to the notice then has a lower bound, from which the number of bands
follows: a true match is missed with a probability of at most ``MISS``.

Windows without a single shingle of any notice cannot agree in a band, as a
band holds the least hash of its window, so they are left out beforehand.
Everything is a column expression over one document; the only shuffle gathers
the matches found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from placetrail.llm.common import filled, let
from placetrail.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
MISS = 1e-6


def _shingles(text: Column) -> Column:
    """Hashes of all runs of words; a shorter text is one shingle, an empty one has none."""

    def of_words(words: Column) -> Column:
        n = F.size(words) - SHINGLE_WORDS + 1
        runs = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*[words[i + k] for k in range(SHINGLE_WORDS)]))
        none = F.array().cast("array<bigint>")
        return F.when(n > 0, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(none)

    return let(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), of_words)


def bands_for(similarity: float, miss: float = MISS) -> int:
    """Single-hash bands after which a pair of this similarity is missed with probability ``miss`` at most."""
    return max(1, math.ceil(math.log(miss) / math.log(1 - similarity))) if similarity < 1 else 1


def _signature(shingles: Column, bands: Column) -> Column:
    """The least hash of the shingles under each of ``bands`` hash functions."""
    return F.transform(
        F.sequence(F.lit(1), bands), lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band)))
    )


def _shape(length: int, min_containment: float) -> dict[str, int]:
    """Windows for notices of more than half of ``length`` shingles and at most ``length``.

    Some window holds any such notice whole. Of a true match it has at least
    ``min_containment`` of the shingles, which bounds the similarity from below.
    """
    window, fewest = length + length // 2, length // 2 + 1 if length > 1 else 1
    similarity = min_containment * fewest / (window + (1 - min_containment) * fewest)
    return {"length": length, "window": window, "stride": length // 2 + 1, "bands": bands_for(similarity)}


def _apart(row: Row, rows: list[Row]) -> list[list[int]]:
    """For each similar notice of another license, the shingles that only ``row`` has."""
    sought = set(row["sought"])
    rests = {frozenset(sought.difference(o["sought"])) for o in rows if o["license"] != row["license"]}
    return [sorted(rest) for rest in rests if 0 < len(rest) < len(sought)]


def scan_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    min_containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``license``, ``containment``, ``first_word``: the licenses each document declares.

    One row per id and license, with the best containment and the word at
    which the first matching window begins. Case and punctuation are ignored.
    Null, empty and license-free texts give no row, nor does an empty table;
    rows that repeat an id are read as one document. ``notices`` is a short
    list held by the driver.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(notices), "license string, notice string")
    rows = table.select("license", F.array_distinct(_shingles(F.col("notice"))).alias("sought")).collect()
    rows = [r for r in rows if r["sought"]]
    if not rows:
        raise ValueError("no notice has a word")
    known = spark.createDataFrame(
        [(r["license"], r["sought"], _apart(r, rows), 1 << (len(r["sought"]) - 1).bit_length()) for r in rows],
        "license string, sought array<long>, apart array<array<long>>, length int",
    )
    lengths = sorted({1 << (len(r["sought"]) - 1).bit_length() for r in rows})
    any_sought = F.array(*[F.lit(h) for h in sorted({h for r in rows for h in r["sought"]})])

    text = docs.select(F.col(id_col).alias("doc_id"), _shingles(filled(text_col)).alias("shingles"))
    text = text.filter(F.arrays_overlap("shingles", any_sought))
    shapes = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in _shape(n, min_containment).items()]) for n in lengths])
    windows = text.select("doc_id", "shingles", F.explode(shapes).alias("shape")).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.col("shape.stride"))).alias("first_word")
    )
    held = F.slice("shingles", F.col("first_word") + 1, F.col("shape.window"))
    windows = windows.select("doc_id", "first_word", "shape", held.alias("held")).filter(F.arrays_overlap("held", any_sought))
    keyed = windows.select(
        "doc_id", "first_word", "held", F.col("shape.length").alias("length"),
        F.posexplode(_signature(F.col("held"), F.col("shape.bands"))).alias("band", "least"),
    )
    most = max(_shape(n, min_containment)["bands"] for n in lengths)
    sought = known.select("license", "sought", "apart", "length", F.posexplode(_signature(F.col("sought"), F.lit(most))).alias("band", "least"))
    told_apart = F.forall("apart", lambda a: F.size(F.array_intersect(a, F.col("held"))) >= min_containment * F.size(a))
    there = F.size(F.array_intersect("sought", "held")) / F.size("sought")
    found = keyed.join(F.broadcast(sought), ["length", "band", "least"]).filter(told_apart)
    found = found.select("doc_id", "license", "first_word", there.alias("containment"))
    return (
        found.filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )

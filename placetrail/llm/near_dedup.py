"""Near-duplicate groups by SimHash, linked through covering hash tables.

A text's fingerprint has 64 bits: each of its word shingles is hashed, and a
bit is set when more than half of the hashes set it, so texts that share most
shingles differ in few bits. Fingerprints within ``radius`` bits are linked,
and documents reachable over links form a group.

Links are found without comparing all pairs. For radius r, every bit position
gets a non-zero vector of r + 1 bits, and for each non-zero vector v of that
length a mask keeps the positions whose vector has an odd product with v. The
vectors of at most r differing positions cannot span all r + 1 dimensions, so
some v is orthogonal to all of them, and its mask hides every difference: each
pair within the radius meets in at least one table, with certainty.

Groups of copies share one fingerprint and enter the tables once. A bucket
within ``BUCKET_LIMIT`` fingerprints is linked as one small array. Members of
larger buckets are linked exactly by their common neighbours instead: two
fingerprints lie within 2 h bits if and only if some value lies within h bits
of both (for an odd radius the pair's own distance is checked). At most a
fixed number of fingerprints can surround one value, so no group there grows
with the corpus either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import filled, join_groups, stored
from placetrail.llm.components import connected_components
from placetrail.llm.stored_rows import StoredRows

BITS = 64
BUCKET_LIMIT = 4096


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, as an unsigned integer.

    Letters A-Z are lower-cased and words are separated by ASCII white space.
    Shorter texts have their whole word sequence as one shingle; a text
    without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII rules only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of_texts(filled(text_col)).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` differing bits."""
    vectors = (1 << (radius + 1)) - 1
    return [
        _signed(sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2)) for v in range(1, vectors + 1)
    ]


def _bucket_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within the radius: a spanning forest, not all pairs."""
    links, rest = [], np.unique(members)
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            x = frontier.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            links += [(int(x), int(y)) for y in rest[near]]
            frontier += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(values: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within the radius.

    ``values`` has distinct values in ``fingerprint``. Chains of the returned
    edges connect exactly the fingerprints that chains of pairs within the
    radius connect.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    cells = values.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("cell")
    )
    shared = stored(cells.groupBy("table", "cell").agg(F.count("*").alias("n")).filter("n > 1"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"a": a, "b": b} for a, b in _bucket_links(np.asarray(m, np.int64), radius)] for m in buckets]
        )

    small = (
        cells.join(shared.filter(F.col("n") <= bucket_limit), ["table", "cell"])
        .groupBy("table", "cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode(links("members")).alias("link"))
        .select("link.*")
    )
    large = shared.filter(F.col("n") > bucket_limit)
    if large.isEmpty():
        return small
    return small.unionByName(_common_neighbours(cells.join(large, ["table", "cell"]).select("fingerprint").distinct(), radius))


def _common_neighbours(values: DataFrame, radius: int) -> DataFrame:
    """Edges between fingerprints that have a value within half the radius of both."""
    half = (radius + 1) // 2
    flips = [_signed(sum(1 << i for i in bits)) for k in range(half + 1) for bits in combinations(range(BITS), k)]
    around = values.select("fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    )
    if radius % 2 == 0:
        least = around.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).filter("n > 1")
        return around.join(least, "value").select(F.col("fingerprint").alias("a"), "b").filter("a <> b").distinct()
    other = around.withColumnRenamed("fingerprint", "b")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b")))
    return around.join(other, "value").filter((F.col("fingerprint") < F.col("b")) & (apart <= radius)).select(
        F.col("fingerprint").alias("a"), "b"
    ).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint``, ``component_id``.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the
    smallest doc_id reachable over links, the row's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated
    rows appear as often as they came in; null ids do not count towards the
    smallest id; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    roots = connected_components(fingerprint_links(values.select("fingerprint"), radius, bucket_limit))
    member = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", "n", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = stored(member.join(groups, "root").select("fingerprint", "component_id", "n"))
    return join_groups(prints, placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text", in_files: bool = False
) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates.

    The row with the smallest id stays; null ids come last, and of rows that
    share the smallest id one stays. Rows are told apart by their place in the
    stored table, so missing and repeated ids remove no other row. Columns are
    unchanged, and an empty table gives an empty result. ``in_files`` is
    explained at ``StoredRows``.
    """
    table = StoredRows(docs, in_files)
    doc_id = F.col(f"doc.`{id_col}`")
    ranked = table.rows.select(
        F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "address").alias("rank"), F.col(f"doc.`{text_col}`").alias("text")
    )
    groups = near_duplicates(ranked, shingle_words, radius, "rank", "text")
    return table.without(groups.filter("doc_id.address <> component_id.address").select("doc_id.address"))

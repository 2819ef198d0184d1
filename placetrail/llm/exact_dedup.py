"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts are copies when they are identical after every run of ASCII white
space is replaced by one space. A first pass reduces each text to its length
and a hash of its beginning; only texts that share both with another row can
be copies. A second pass reads the full content of those rows alone, so most
texts never reach the wide hash, and no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import filled, join_groups, stored
from placetrail.llm.stored_rows import StoredRows

PREFIX_CHARS = 64

# Runs of white space other than a lone space, which needs no replacement.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, _RUNS, " ")


def _compared(table: StoredRows, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows, those hashed in full, and those with a copy, by ``address``.

    All have ``doc_id``, hashed rows ``text_sha256`` as well, and those with a
    copy the group's size ``n`` and the id and address to ``keep``.
    """
    content = single_spaced(filled(f"doc.`{text_col}`"))
    # Length, then prefix: counts combine before the shuffle, so one group
    # with a third of all rows is as cheap as any other.
    key = F.struct(F.octet_length(content).alias("size"), F.xxhash64(F.substring(content, 1, PREFIX_CHARS)).alias("prefix"))
    rows = stored(table.rows.select(F.col(f"doc.`{id_col}`").alias("doc_id"), "address", key.alias("key")))
    shared = stored(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    hashed = stored(_hashed(table.only(join_groups(rows, shared, "key")), id_col, text_col))
    groups = hashed.groupBy("text_sha256").agg(F.min(F.struct("doc_id", "address")).alias("keep"), F.count("*").alias("n"))
    return rows, hashed, join_groups(hashed, stored(groups.filter("n > 1")), "text_sha256")


def _hashed(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``address`` and the full hash of rows of a stored table."""
    full = F.sha2(single_spaced(filled(f"doc.`{text_col}`")), 256)
    return rows.select(F.col(f"doc.`{id_col}`").alias("doc_id"), "address", full.alias("text_sha256"))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_hashes: bool = False, in_files: bool = False
) -> DataFrame:
    """One row per input row, saying which row of its group of copies stays.

    Returns ``doc_id``, ``keep_id`` (id of the row that stays: the smallest),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the
    normalised text in UTF-8; null where the refinement needed no full hash,
    unless ``all_hashes`` asks for it everywhere: the other texts are then hashed
    after the refinement, for their digest alone).

    Null and empty texts are copies of each other. Of repeated rows with one
    id and text exactly one is kept. Null ids sort first. An empty table gives
    an empty result. ``in_files`` is explained at ``StoredRows``.
    """
    table = StoredRows(docs.select(f"`{id_col}`", f"`{text_col}`"), in_files)
    rows, hashed, copies = _compared(table, id_col, text_col)
    if all_hashes:
        rows = hashed.unionByName(_hashed(table.others(hashed), id_col, text_col))
    else:
        rows = rows.join(hashed.select("address", "text_sha256"), "address", "left")
    return rows.join(copies.select("address", "keep", "n"), "address", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("address") == F.col("keep.address"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", in_files: bool = False) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row with the smallest id stays, null first; of repeated rows one stays.
    Only texts that share length and beginning with another are hashed in full.
    An empty table gives an empty result. ``in_files`` is explained at ``StoredRows``.
    """
    table = StoredRows(docs, in_files)
    _, _, copies = _compared(table, id_col, text_col)
    return table.without(copies.filter("address <> keep.address"))

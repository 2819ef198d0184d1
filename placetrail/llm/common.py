"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placetrail.sources.tables import materialize as stored


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the row of ``groups`` that has their ``key``.

    ``groups`` has one row a key and says in ``n`` how many rows share it. Keys
    with very many rows, a million at most, are broadcast, so that their rows
    don't all meet in one task. ``rows`` and ``groups`` should be stored.
    """
    many = max(1000, (groups.agg(F.sum("n")).first()[0] or 0) // 1_000_000)
    large = F.broadcast(groups.filter(F.col("n") > many))
    others = rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col("n") <= many), key)
    return rows.join(large, key).unionByName(others)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place in their group from 0 on, and ``n``, the group's size.

    Nulls come first in the order. The sort spreads each group, however large,
    over many tasks; only counts of (task, group) tell where a task's rows
    begin. Groups must not be null.
    """
    ordered = rows.orderBy(group, *[F.asc_nulls_first(c) for c in order]).withColumn("_at", F.monotonically_increasing_id())
    ordered = stored(ordered).withColumn("_task", F.shiftright("_at", 33))
    runs = ordered.groupBy(group, "_task").agg(F.min("_at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("_task")) - F.col("rows")
    runs = runs.select(group, "_task", F.sum("rows").over(whole).alias("n"), (before - F.col("first")).alias("_shift"))
    return ordered.join(runs, [group, "_task"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def filled(text: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    A column that a higher-order function's body mentions would otherwise be
    computed again for every element.
    """
    return F.transform(F.array(value), use)[0]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human judgements of some documents: doc_id, quality 0/1, toxic 0/1."""
    return spark.read.parquet(posixpath.join(data_dir, "labels.parquet"))

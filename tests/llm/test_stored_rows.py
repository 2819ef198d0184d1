"""Dropping rows by their place in a stored table, in one broadcast or several."""

import pytest
from pyspark.sql import functions as F

from placetrail.llm.common import join_groups, stored
from placetrail.llm.stored_rows import StoredRows


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rows") / "a table")  # a name that file addresses escape
    rows = spark.range(0, 1000, 1, 7).select((F.col("id") % 50).alias("address"), F.lit("same").alias("file"), F.col("id").alias("doc"))
    rows.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("in_files", [True, False])
@pytest.mark.parametrize("at_once", [10, 10**6])
def test_exactly_the_named_rows_go(table, in_files, at_once):
    located = StoredRows(table, in_files)
    assert located.rows.select("address").distinct().count() == 1000
    gone = located.rows.filter("doc.doc % 3 = 0")
    left = located.without(gone, at_once)
    assert left.columns == table.columns
    assert sorted(r.doc for r in left.collect()) == [i for i in range(1000) if i % 3]
    assert sorted(r.doc.doc for r in located.only(gone, at_once).collect()) == [i for i in range(1000) if i % 3 == 0]


def test_rows_filtered_before_keep_their_place(table):
    some = table.filter("doc > 500").select("doc")
    located = StoredRows(some, in_files=True)
    assert sorted(r.doc for r in located.without(located.rows.filter("doc.doc < 990")).collect()) == list(range(990, 1000))


def test_large_and_small_groups_join_alike(spark):
    rows = stored(spark.range(3000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 10).alias("key")))
    groups = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")))
    joined = join_groups(rows, groups.filter("key <> 3"), "key").collect()
    assert len(joined) == 2900 and {r["first"] for r in joined if r["id"] < 2000} == {0}

"""Each query with a SQL statement of its result must match it exactly.

The SQL files beside the operators are brute-force restatements; they run
in DuckDB over the same Parquet tables.
"""

import os

import pytest

from placetrail.operators import load_oracle_sql
from placetrail.plans import jobs
from tests.compare import diff, duck, duck_rows, spark_rows

SQL = load_oracle_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), SQL[name], df.columns)
    assert got == want, diff(got, want)

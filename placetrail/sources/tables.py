"""Reading the stage tables and writing the marts.

Every read declares its schema, so an empty or partitioned table never falls
back to inference, and every write is a whole-table or whole-partition
overwrite, so a rerun replaces the previous output instead of adding to it.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetrail.sources.schemas import CITIES_SCHEMA, EVENTS_SCHEMA


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema; columns come back in schema order.

    Partition columns (directory names such as ``date=2024-01-07``) are
    recovered with the declared type instead of an inferred one.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The stage event log: one row per delivered event copy."""
    return read_table(spark, path, EVENTS_SCHEMA)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """The place table: id, name, centre and IANA zone."""
    return read_table(spark, path, CITIES_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``.

    Before a partitioned write the rows are rebalanced on the partition
    columns, so each output partition gets a few large files rather than one
    small file from every task.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Partitions without a row in ``df`` are left exactly as they are. The new
    partitions are completed beside the table first: Spark's dynamic partition
    overwrite removes old files before it moves new ones in, and a stop in
    between would lose rows. :func:`finish_overwrite` then takes it up again.
    """
    write_table(df, _changes(path), partition_by)
    finish_overwrite(df.sparkSession, path, df.schema, partition_by)


def _changes(path: str) -> str:
    return path.rstrip("/") + "_changes"


def finish_overwrite(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Carry out an overwrite whose new partitions are complete but may not all be in the table.

    Call it before reading a table that a stopped run may have been writing.
    """
    side = _changes(path)
    if not is_complete(spark, side):
        return
    new = read_table(spark, side, schema)
    if new.isEmpty():
        return
    (
        new.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    write_table(spark.createDataFrame([], schema), side)


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Make the partitions ``values`` of ``path`` hold exactly the rows of ``df``.

    ``df`` has rows of those partitions only. It may read from ``path``, since it
    is written beside the table before the table changes. A partition that gets
    no row is left empty, where a dynamic overwrite would leave its old rows.
    """
    spark = df.sparkSession
    write_table(df, _changes(path), (column,))
    with_rows = {r[0] for r in read_table(spark, _changes(path), df.schema).select(column).distinct().collect()}
    emptied = [v for v in values if v not in with_rows]
    finish_overwrite(spark, path, df.schema, (column,))
    if emptied:
        is_emptied = reduce(lambda a, b: a | b, [F.col(column).eqNullSafe(F.lit(v)) for v in emptied])
        old = spark.read.schema(df.schema).parquet(path).where(is_emptied)
        files = [r[0] for r in old.select("_metadata.file_path").distinct().collect()]
        nothing = spark.createDataFrame([], df.drop(column).schema)
        for folder in sorted({posixpath.dirname(unquote(f)) for f in files}):
            nothing.write.mode("overwrite").parquet(folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS"))
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _next_version(path: str) -> str:
    return path.rstrip("/") + "_next"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds a table kept by :func:`replace_table`, or None if there is none yet.

    After a stop in the middle of a replacement that is the complete new
    version beside the table.
    """
    return next((p for p in (path, _next_version(path)) if is_complete(spark, p)), None)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned table at ``path`` so that a stop never loses it.

    The new version is completed beside the table before the table itself is
    overwritten. ``df`` is computed first and so may read from the table.
    """
    new = _next_version(path)
    write_table(materialize(df), new)
    write_table(read_table(df.sparkSession, new, df.schema), path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or a folder already set on the
    SparkContext). Jobs that cut lineage use it, because a folder on one
    machine would vanish with that machine's executor. Only a local-mode
    session, whose executors all run on this machine, gets a fresh local
    folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="placetrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Used where a result is both read back and overwritten, or consumed by
    several later steps: these start from files every executor can read,
    whatever executors were lost meanwhile, and read only the columns they use.
    The files are compressed, and their size tells Spark which tables are small
    enough to broadcast.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "placetrail", f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Dropping rows of a stored table without moving its texts.

A row of a Parquet table has an address: its file and its place there. Steps
that decide which rows go work on addresses and narrow columns alone. The
verdicts then return to the files as broadcast tables of bounded size, each for
as many files as fit, so that no text is ever shuffled, however many rows go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import stored

# Rows that one broadcast table names at most, unless a single file holds more.
BROADCAST_ROWS = 4_000_000

_FILE_SHIFT = 40


class StoredRows:
    """A table whose rows are known by address.

    ``rows`` has the columns ``doc``, the whole row, and ``address``, a long.
    ``in_files`` says that the table was read from Parquet files and at most had
    columns selected or rows filtered; any other table is stored first.
    """

    def __init__(self, table: DataFrame, in_files: bool = False):
        if not in_files:
            table = stored(table)
        self.columns = table.columns
        whole = F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("doc")
        self._located = table.select(whole, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        self._files = sorted(r[0] for r in self._located.select("file").distinct().collect())
        self.rows = self._addressed(0, len(self._files))

    def _addressed(self, first: int, past: int) -> DataFrame:
        """The rows of some of the files."""
        spark = self._located.sparkSession
        numbers = spark.createDataFrame([(f, n) for n, f in enumerate(self._files[first:past], first)], "file string, number long")
        located = self._located if past - first == len(self._files) else self._located.filter(F.col("file").isin(self._files[first:past]))
        address = F.shiftleft("number", _FILE_SHIFT) + F.col("at")
        return located.join(F.broadcast(numbers), "file").select("doc", address.alias("address"))

    def _matched(self, addresses: DataFrame, how: str, broadcast_rows: int) -> DataFrame:
        addresses = stored(addresses.select("address"))
        number = F.shiftright("address", _FILE_SHIFT)
        counts = dict(addresses.groupBy(number.alias("number")).count().collect())  # one row a file
        groups, first, held = [], 0, 0
        for n in range(len(self._files)):
            if held and held + counts.get(n, 0) > broadcast_rows:
                groups.append((first, n))
                first, held = n, 0
            held += counts.get(n, 0)
        groups.append((first, len(self._files)))
        parts = []
        for first, past in groups:
            own = addresses.filter((number >= first) & (number < past)) if len(groups) > 1 else addresses
            parts.append(self._addressed(first, past).join(F.broadcast(own), "address", how))
        return reduce(DataFrame.unionByName, parts)

    def without(self, addresses: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
        """The table without the rows at ``addresses``, in its own columns."""
        return self._matched(addresses, "left_anti", broadcast_rows).select("doc.*")

    def only(self, addresses: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
        """``doc`` and ``address`` of the rows at ``addresses``."""
        return self._matched(addresses, "left_semi", broadcast_rows)

    def others(self, addresses: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
        """``doc`` and ``address`` of the rows not at ``addresses``."""
        return self._matched(addresses, "left_anti", broadcast_rows)

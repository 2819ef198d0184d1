"""Previous-row lookups over per-key time series that survive hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a single automated user with a third of all rows would then sort
and hold that third in one task. Here keys with more than ``hot_rows`` rows
are split at quantiles of their own times, so a burst is split as well as a
steady stream. ``lag`` runs per (key, bucket), and the first row of each bucket
takes its predecessor from the last row of the previous non-empty bucket. All
keys take the same path; those that are not hot have one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.times import epoch_micros

# Rows above which one key is split into time buckets.
DEFAULT_HOT_ROWS = 1_000_000

# Buckets of a hot key, a power of two.
HOT_BUCKETS = 256


def _limits_below(limits: Column, at: Column) -> Column:
    """How many of the ascending ``limits``, fewer than ``HOT_BUCKETS``, lie below ``at``.

    A binary search; ``at`` is kept in its state, so that it is computed once a row.
    """
    steps = F.array(*[F.lit(HOT_BUCKETS >> i) for i in range(1, HOT_BUCKETS.bit_length())])

    def step(state: Column, size: Column) -> Column:
        further = F.get(limits, state["n"] + size - 1) < state["at"]
        return F.struct((state["n"] + F.when(further, size).otherwise(0)).alias("n"), state["at"].alias("at"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("n"), at.alias("at")), step, lambda state: state["n"])


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row.

    Rows of one ``key`` are ordered by (``time_col``, *``tiebreak``);
    ``time_col`` must be a non-NULL timestamp. The first row of a key gets
    NULLs. The result equals ``lag(c) over (partition by key order by ...)``
    whatever the key sizes.
    """
    order = [time_col, *tiebreak]
    at = epoch_micros(time_col)
    # Tables of hot keys have at most one key per ``hot_rows`` rows, so they are
    # broadcast: a join by key would bring all rows of a hot key into one task.
    hot = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(key)
    shares = F.array(*[F.lit(i / HOT_BUCKETS) for i in range(1, HOT_BUCKETS)])
    limits = (
        df.select(key, at.alias("_at"))
        .join(F.broadcast(hot), key, "left_semi")
        .groupBy(key)
        .agg(F.array_distinct(F.percentile_approx("_at", shares, F.lit(4 * HOT_BUCKETS))).alias("_limits"))
    )
    bucket = _limits_below(F.col("_limits"), at) + 1
    staged = df.join(F.broadcast(limits), key, "left").withColumn("_b", F.when(F.col("_limits").isNull(), F.lit(0)).otherwise(bucket))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    staged = staged.withColumns(
        {**{f"_lag_{c}": F.lag(c).over(w) for c in carry}, "_head": F.row_number().over(w) == 1}
    )
    last = (
        staged.where(F.col("_b") > 0)
        .groupBy(key, "_b")
        .agg(F.max(F.struct(*dict.fromkeys([*order, *carry]))).alias("_last"))
    )
    wb = Window.partitionBy(key).orderBy("_b")
    before = last.select(key, "_b", F.lag("_last").over(wb).alias("_prev_last"))
    staged = staged.join(F.broadcast(before), [key, "_b"], "left")

    def pick(c: str) -> Column:
        return F.when(F.col("_head") & (F.col("_b") > 0), F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))

    out = staged.withColumns({f"prev_{c}": pick(c) for c in carry})
    return out.drop("_limits", "_b", "_head", "_prev_last", *[f"_lag_{c}" for c in carry])

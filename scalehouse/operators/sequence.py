"""Ordered, per-key operations that stay balanced when one key is huge.

A plain ``Window.partitionBy(customer)`` sends a customer's whole history to
one task, so a shared clinic account holding a third of all weigh-ins would
become one straggler task. These operators split each key's series into
calendar-day buckets: the ordered work runs per (key, day), and what must
cross a bucket boundary (a running count, the previous row) is carried from
a per-(key, day) summary that is aggregated map-side and is tiny next to the
rows. Results are exact and identical to the single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_keys: bool = True
) -> DataFrame:
    """Equi-join on ``keys``; with ``null_keys`` NULL matches NULL (a NULL key is a group).

    Without NULL keys a plain equi-join is used, which lets Spark reuse an
    existing hash partitioning on the keys instead of shuffling again.
    """
    if not null_keys:
        return left.join(right, list(keys), how)
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Spark plans ``row_number() == 1`` with a partial per-task limit before the
    shuffle (WindowGroupLimit), so a hot key sends one row per task, not its
    whole history.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def bucketed_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, out: str, null_keys: bool = False
) -> DataFrame:
    """``row_number()`` over ``keys`` ordered by ``order``, computed per bucket.

    ``bucket`` must be non-decreasing along ``order`` (a day of the ordering
    timestamp); ``null_keys`` makes a NULL key one group. Each row's number
    is its position within its (key, bucket) plus the number of rows in the
    key's earlier buckets.
    """
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    counts = staged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*_cols(keys)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*order)
    numbered = staged.withColumn("_pos", F.row_number().over(within))
    return (
        join_on_keys(numbered, offsets, [*keys, b], null_keys=null_keys)
        .withColumn(out, (F.col("_pos") + F.col("_offset")).cast("int"))
        .drop(b, "_pos", "_offset")
    )


def bucketed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    null_keys: bool = False,
) -> DataFrame:
    """Add ``prefix + v``: the value of the previous row of the same key.

    ``order`` names columns that order rows totally (identical rows may tie);
    ``bucket`` must be non-decreasing along that order. The first row of a
    bucket takes the last row of the key's nearest earlier non-empty bucket.
    NULL values are carried as they are (no skipping).
    """
    b = "_bucket"
    # rows that arrive dealt by key alone would otherwise stay in one task per key
    staged = df.withColumn(b, bucket).repartition(*keys, b)
    within = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*_cols(order))
    lagged = staged.withColumn("_pos", F.row_number().over(within))
    for v in values:
        lagged = lagged.withColumn(prefix + v, F.lag(v).over(within))
    last_row = F.max(F.struct(*_cols(order), F.struct(*_cols(values)).alias("_vals")))
    last_per_bucket = staged.groupBy(*keys, b).agg(last_row.alias("_last"))
    previous_bucket = Window.partitionBy(*_cols(keys)).orderBy(b)
    carry = last_per_bucket.select(*keys, b, F.lag(F.col("_last._vals")).over(previous_bucket).alias("_carry"))
    joined = join_on_keys(lagged, carry, [*keys, b], null_keys=null_keys)
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(F.col("_pos") == 1, F.col("_carry").getField(v)).otherwise(F.col(prefix + v))
        )
    return joined.drop(b, "_pos", "_carry")

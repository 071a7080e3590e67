"""Trailing time-window aggregates per key that stay balanced for huge keys.

For a row at time t, the window [t - D days, t] of the same key is split
into three parts, so that no task ever holds more than one key-day:

* the row's own day up to t (a window over the key-day, peers included);
* the D - 1 whole days in between (a window over a per-key daily summary,
  which has at most one row per day);
* the day D days back from t's day, from t - D days on: that day's total
  minus its rows strictly before t - D days, found by placing a marker at
  t - D days among that day's rows.

The result depends only on (key, t), so it is computed once per distinct
(key, t) and joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_number


def trailing_stats(df: DataFrame, key: str, ts: str, value: str, days: int, count_as: str, mean_as: str) -> DataFrame:
    """Add the count of rows and the mean of non-NULL ``value`` over [t - days, t]."""
    rows = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(ts).alias("_t"),
        day_number(F.col(ts)).alias("_d"),
        F.lit(1).alias("_n"),
        F.when(F.col(value).isNotNull(), 1).otherwise(0).alias("_vn"),
        F.coalesce(F.col(value), F.lit(0.0)).alias("_vs"),
    )
    sums = ["_n", "_vn", "_vs"]

    # Own day, up to and including t.
    own_day = Window.partitionBy("_k", "_d").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    part_own = rows.select(
        "_k", "_t", "_d", *[F.sum(c).over(own_day).alias(f"own{c}") for c in sums]
    ).distinct()

    # Whole days in between and the total of the day `days` back.
    daily = rows.groupBy("_k", "_d").agg(*[F.sum(c).alias(c) for c in sums])
    per_key = Window.partitionBy("_k").orderBy("_d")
    between = per_key.rangeBetween(-(days - 1), -1)
    edge = per_key.rangeBetween(-days, -days)
    part_days = daily.select(
        "_k",
        "_d",
        *[F.sum(c).over(between).alias(f"mid{c}") for c in sums],
        *[F.sum(c).over(edge).alias(f"edge{c}") for c in sums],
    )

    # Rows of the edge day strictly before t - days: markers sort before data.
    markers = part_own.select(
        "_k",
        (F.col("_d") - F.lit(days)).alias("_d"),
        (F.col("_t") - F.expr(f"INTERVAL {days} DAYS")).alias("_at"),
        F.col("_t").alias("_probe"),
        F.lit(0).alias("_kind"),
        *[F.lit(0).cast("long" if c != "_vs" else "double").alias(c) for c in sums],
    )
    data = rows.select(
        "_k",
        "_d",
        F.col("_t").alias("_at"),
        F.lit(None).cast(rows.schema["_t"].dataType).alias("_probe"),
        F.lit(1).alias("_kind"),
        *sums,
    )
    before = Window.partitionBy("_k", "_d").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    part_edge = (
        markers.unionByName(data)
        .select("_k", "_probe", "_kind", *[F.sum(c).over(before).alias(f"pre{c}") for c in sums])
        .filter(F.col("_kind") == 0)
        .select(F.col("_k"), F.col("_probe").alias("_t"), *[f"pre{c}" for c in sums])
    )

    combined = part_own.join(part_days, ["_k", "_d"], "left").join(part_edge, ["_k", "_t"], "left")

    def total(c: str):
        return (
            F.col(f"own{c}")
            + F.coalesce(F.col(f"mid{c}"), F.lit(0))
            + F.coalesce(F.col(f"edge{c}"), F.lit(0))
            - F.coalesce(F.col(f"pre{c}"), F.lit(0))
        )

    stats = combined.select(
        F.col("_k").alias(key),
        F.col("_t").alias(ts),
        total("_n").cast("long").alias(count_as),
        (total("_vs") / F.nullif(total("_vn"), F.lit(0))).alias(mean_as),
    )
    return df.join(stats, [key, ts], "left")


def trailing_max(df: DataFrame, key: str, ts: str, value: str, days: int, out: str) -> DataFrame:
    """Add the greatest ``value`` over [t - days, t], both ends included. Keys and times must not be NULL.

    The window's first day is covered by moving every row ``days`` ahead: among the moved rows of t's day, those from t on count.
    """
    rows = df.withColumn("_d", day_number(F.col(ts)))
    moved = rows.select(
        key, (F.col(ts) + F.expr(f"INTERVAL {days} DAYS")).alias(ts), (F.col("_d") + days).alias("_d"), F.col(value).alias("_moved")
    )
    day = Window.partitionBy(key, "_d")
    both = rows.withColumn("_own", F.lit(True)).unionByName(moved, allowMissingColumns=True)
    near = both.withColumn(
        "_near",
        F.greatest(
            F.max(value).over(day.orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)),
            F.max("_moved").over(day.orderBy(F.desc(ts)).rangeBetween(Window.unboundedPreceding, 0)),
        ),
    ).where("_own")
    between = Window.partitionBy(key).orderBy("_d").rangeBetween(-(days - 1), -1)
    daily = rows.groupBy(key, "_d").agg(F.max(value).alias("_most")).select(key, "_d", F.max("_most").over(between).alias("_between"))
    return near.join(daily, [key, "_d"]).select(*df.columns, F.greatest("_near", "_between").alias(out))

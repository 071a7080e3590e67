"""Outlier screening of weigh-in series.

Both stages use aggregate-then-join rather than a window over each
customer: the aggregates combine map-side (a hot account contributes one
partial row per task), and a skewed join partition is split by adaptive
execution, whereas a window would put one account's history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from .percentiles import exact_percentiles

WEEKLY_DEVIATIONS = 1.5
IQR_MULTIPLIER = 1.0
# A limit exceeded by at most this many kilograms still holds, so neither rounding nor row order decides.
TOLERANCE = 1e-9


def weekly_stats(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per key and Monday week: row count, mean and sample deviation of non-NULL values."""
    return rows.groupBy(F.col(key), week_start(F.col(ts)).alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("num_weighins"),
        F.avg(value).alias("weekly_avg_weight"),
        F.stddev_samp(value).alias("weekly_stddev_weight"),
    )


def attach_weekly_stats(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Rows with their key-week's count, mean and deviation joined back."""
    stats = weekly_stats(rows, key, ts, value)
    return rows.withColumn("week_start_date", week_start(F.col(ts))).join(stats, [key, "week_start_date"])


def within_weekly_band(value: Column, mean: Column, sd: Column, k: float = WEEKLY_DEVIATIONS, tolerance: float = TOLERANCE) -> Column:
    """|value - mean| <= k * sd + tolerance; NULL is False."""
    return F.coalesce(F.abs(value - mean) <= F.lit(k) * sd + F.lit(tolerance), F.lit(False))


def within_fences(value: Column, lower: Column, upper: Column, tolerance: float = TOLERANCE) -> Column:
    """lower - tolerance <= value <= upper + tolerance; NULL is False."""
    return F.coalesce(value.between(lower - F.lit(tolerance), upper + F.lit(tolerance)), F.lit(False))


def weekly_filter(
    rows: DataFrame, key: str, ts: str, value: str, k: float = WEEKLY_DEVIATIONS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Keep rows within k sample deviations of their key-week mean.

    A NULL value, or a week with fewer than two values, drops the row.
    """
    staged = attach_weekly_stats(rows, key, ts, value)
    return staged.filter(
        within_weekly_band(F.col(value), F.col("weekly_avg_weight"), F.col("weekly_stddev_weight"), k, tolerance)
    ).drop("week_start_date", "num_weighins", "weekly_avg_weight", "weekly_stddev_weight")


def quartiles(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact, linearly interpolated 25th and 75th percentiles per key, with the reading count."""
    return exact_percentiles(rows, [key], value, {"q1": 0.25, "q3": 0.75}, count_as="readings").select(
        key, "readings", "q1", "q3"
    )


def iqr_bounds(df: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return df.withColumn("iqr", iqr).withColumn("lower_bound", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_bound", F.col("q3") + F.lit(k) * iqr
    )


def iqr_filter(rows: DataFrame, key: str, value: str, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Keep rows inside their key's IQR fences, inclusive."""
    fences = iqr_bounds(quartiles(rows, key, value), k).select(key, "lower_bound", "upper_bound")
    return (
        rows.join(fences, key)
        .filter(within_fences(F.col(value), F.col("lower_bound"), F.col("upper_bound")))
        .drop("lower_bound", "upper_bound")
    )

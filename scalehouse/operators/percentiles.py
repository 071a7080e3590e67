"""Exact, linearly interpolated percentiles per group (``percentile_cont``).

For p, with n values sorted ascending and 0-based ranks, the result is
``v[lo] + (pos - lo) * (v[hi] - v[lo])`` where ``pos = p * (n - 1)``,
``lo = floor(pos)`` and ``hi = ceil(pos)``: the interpolation of SQL's
``percentile_cont``, written in the ``lo + d * (hi - lo)`` form so values
sitting exactly on an IQR fence are kept or dropped as SQL engines do
(Spark's built-in ``percentile`` rounds ``(1 - d) * lo + d * hi`` instead).

The work is done on (group, value, count) rows: counting is combined
map-side, so memory and shuffle follow the number of distinct values per
group (bounded by the scale's precision), not the number of readings, and a
hot group does not become one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], count_as: str | None = None
) -> DataFrame:
    """One row per group with a non-NULL value: ``keys`` and one column per ``probs`` entry.

    NULL values are ignored. ``count_as`` adds the number of non-NULL values.
    """
    keys = list(keys)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *keys,
        F.col(value).alias("_v"),
        (F.sum("_c").over(running) - F.col("_c")).alias("_start"),
        F.sum("_c").over(running).alias("_end"),
        F.sum("_c").over(by_group).alias("_n"),
    )
    picks = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{side}"))
        picks.append(F.first(pos - F.floor(pos)).alias(f"_{name}_d"))
    picked = ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *picks)
    out = [F.col(k) for k in keys]
    if count_as:
        out.append(F.col("_n").alias(count_as))
    for name in probs:
        lo, hi, d = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_d")
        out.append((lo + d * (hi - lo)).alias(name))
    return picked.select(*out)

"""As-of lookup: the latest fact row at or before a probe time, per key.

Spark has no as-of join. A per-key window over facts and probes together
would put a huge key in one task, so the lookup is split by calendar day:

* same day: probes and that day's facts share a (key, day) window, and each
  probe takes the last fact at or before its time;
* earlier days: a per-(key, day) "last fact" summary, aggregated map-side,
  is scanned per key (one row per day, so even a huge key is small) to give
  each probe day the last fact of any earlier day.

The same-day match wins when present; otherwise the carried fact is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    facts: DataFrame,
    fact_key: str,
    fact_order: Sequence[str],
    fact_values: Sequence[str],
    out: str,
) -> DataFrame:
    """Add struct column ``out`` with the matched fact's order and value fields.

    ``fact_order`` starts with the fact time and continues with tie-breakers;
    the match is the greatest ``fact_order`` with fact time <= probe time and
    the same key. NULL keys and NULL probe times match nothing; unmatched
    probes get NULL. Probe rows are returned once each, repeats included.
    """
    fact_time = fact_order[0]
    fields = [*fact_order, *[v for v in fact_values if v not in fact_order]]
    fact_rows = facts.filter(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(fact_key).alias("_k"),
        F.to_date(fact_time).alias("_day"),
        F.col(fact_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*[F.col(f) for f in fields]).alias("_fact"),
    )
    probe_cols = probes.columns
    probe_rows = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col(probe_key).alias("_k"),
        F.to_date(probe_time).alias("_day"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
    )

    probe_days = probe_rows.filter(F.col("_k").isNotNull() & F.col("_day").isNotNull()).select("_k", "_day").distinct()
    same_day_facts = fact_rows.join(probe_days, ["_k", "_day"], "left_semi")
    same_day = Window.partitionBy("_k", "_day").orderBy("_t", "_kind", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        probe_rows.unionByName(same_day_facts, allowMissingColumns=True)
        .withColumn("_same_day", F.last("_fact", ignorenulls=True).over(same_day))
        .filter(F.col("_kind") == 1)
    )

    daily_last = fact_rows.groupBy("_k", "_day").agg(F.max("_fact").alias("_fact")).withColumn("_kind", F.lit(1))
    earlier = Window.partitionBy("_k").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        probe_days.withColumn("_kind", F.lit(0))
        .unionByName(daily_last, allowMissingColumns=True)
        .withColumn("_carry", F.last("_fact", ignorenulls=True).over(earlier))
        .filter(F.col("_kind") == 0)
        .select("_k", "_day", "_carry")
    )
    return (
        matched.join(carried, ["_k", "_day"], "left")
        .withColumn(out, F.coalesce(F.col("_same_day"), F.col("_carry")))
        .select(*[F.col(c) for c in probe_cols], F.col(out))
    )

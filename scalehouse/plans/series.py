"""Weigh-in series analytics over silver readings and the gold fact.

Everything here is keyed by customer (or by calendar bucket). Aggregations
combine map-side; ordered work goes through the day-bucketed operators of
``operators.sequence`` and ``operators.rolling`` so that a shared clinic
account with a third of all readings does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root
from ..functions.calendar import MICROS_PER_DAY, month_start, ntz_micros, week_start
from ..operators.outliers import (
    WEEKLY_DEVIATIONS,
    attach_weekly_stats,
    iqr_bounds,
    quartiles,
    weekly_stats,
    within_fences,
    within_weekly_band,
)
from ..operators.percentiles import exact_percentiles
from ..operators.rolling import trailing_stats
from ..operators.sequence import bucketed_row_number, join_on_keys

c = F.col


def dated_readings(silver_weighins: DataFrame) -> DataFrame:
    """Silver readings with an owner and a creation time."""
    return silver_weighins.filter(c("owner_id").isNotNull() & c("created_at").isNotNull())


def weekly_weight_stats(silver_weighins: DataFrame) -> DataFrame:
    """Per owner and Monday week: readings, mean and sample deviation of weight."""
    return weekly_stats(dated_readings(silver_weighins), "owner_id", "created_at", "weight_kg").select(
        c("owner_id").alias("customer_id"),
        "week_start_date",
        "num_weighins",
        "weekly_avg_weight",
        "weekly_stddev_weight",
    )


def customer_weight_quartiles(weekly_survivors: DataFrame) -> DataFrame:
    """Exact quartiles and IQR fences (multiplier 1.0) of the weekly survivors."""
    return iqr_bounds(quartiles(weekly_survivors, "owner_id", "weight_kg")).select(
        c("owner_id").alias("customer_id"), "readings", "q1", "q3", "iqr", "lower_bound", "upper_bound"
    )


def weighin_sequence_numbers(silver_weighins: DataFrame) -> DataFrame:
    """Each owner's readings numbered 1, 2, ... by time, then id; NULL owners form one group."""
    rows = silver_weighins.filter(c("created_at").isNotNull()).select(
        c("id").alias("weighin_id"), c("owner_id").alias("customer_id"), c("created_at").alias("weighin_date")
    )
    return bucketed_row_number(
        rows,
        ["customer_id"],
        [c("weighin_date"), c("weighin_id")],
        F.to_date("weighin_date"),
        "weighin_number",
        null_keys=True,
    ).select("weighin_id", "customer_id", "weighin_date", "weighin_number")


def weighin_outlier_audit(owned: DataFrame) -> DataFrame:
    """Every owned reading (see ``gold.owned_readings``) with its week's statistics
    and which screen, if any, removed it."""
    staged = attach_weekly_stats(owned, "owner_id", "created_at", "weight_kg").withColumn(
        "_weekly_ok", within_weekly_band(c("weight_kg"), c("weekly_avg_weight"), c("weekly_stddev_weight"))
    )
    fences = iqr_bounds(quartiles(staged.filter(c("_weekly_ok")), "owner_id", "weight_kg")).select(
        "owner_id", "lower_bound", "upper_bound"
    )
    outcome = (
        F.when(~c("_weekly_ok"), F.lit("dropped_weekly"))
        .when(~within_fences(c("weight_kg"), c("lower_bound"), c("upper_bound")), F.lit("dropped_iqr"))
        .otherwise(F.lit("kept"))
    )
    return staged.join(fences, "owner_id", "left").select(
        c("id").alias("weighin_id"),
        c("owner_id").alias("customer_id"),
        c("created_at").alias("weighin_date"),
        "weight_kg",
        c("weekly_avg_weight").alias("weekly_mean"),
        c("weekly_stddev_weight").alias("weekly_stddev"),
        outcome.alias("outcome"),
    )


def weight_moving_average_7d(fact: DataFrame) -> DataFrame:
    """Trailing seven-day reading count and mean weight for each fact row."""
    return trailing_stats(
        fact.select("customer_id", "weighin_date", "weight_kg"),
        "customer_id",
        "weighin_date",
        "weight_kg",
        7,
        "readings_7d",
        "avg_weight_7d",
    ).select("customer_id", "weighin_date", "weight_kg", "readings_7d", "avg_weight_7d")


def customer_weight_journey(fact_with_ids: DataFrame) -> DataFrame:
    """First and latest kept weight per customer and the change between them."""
    point = F.struct(c("weighin_date"), c("weighin_id"), c("weight_kg"))
    per_customer = fact_with_ids.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("kept_weighins"), F.min(point).alias("_first"), F.max(point).alias("_last")
    )
    change = c("_last.weight_kg") - c("_first.weight_kg")
    return per_customer.select(
        "customer_id",
        "kept_weighins",
        c("_first.weighin_date").alias("first_weighin"),
        c("_last.weighin_date").alias("last_weighin"),
        c("_first.weight_kg").alias("first_weight"),
        c("_last.weight_kg").alias("last_weight"),
        change.alias("total_change"),
        (F.lit(100.0) * change / F.nullif(c("_first.weight_kg"), F.lit(0.0))).alias("total_pct_change"),
    )


def weekly_active_weighers(silver_weighins: DataFrame) -> DataFrame:
    """Per Monday week: distinct owners, readings and soft-deleted readings."""
    return (
        dated_readings(silver_weighins)
        .groupBy(week_start(c("created_at")).alias("week_start_date"))
        .agg(
            F.count_distinct("owner_id").alias("active_customers"),
            F.count(F.lit(1)).alias("weighins"),
            F.count("deleted_at").alias("deleted_weighins"),
        )
    )


def weighin_engagement_streaks(silver_weighins: DataFrame) -> DataFrame:
    """Longest run of consecutive active weeks per owner, and when it started.

    Works on one row per owner-week (at most one per calendar week), so even
    the largest account is small here.
    """
    weeks = dated_readings(silver_weighins).select("owner_id", week_start(c("created_at")).alias("week")).distinct()
    ordinal = F.floor(F.datediff(c("week"), F.lit("1970-01-05").cast("date")) / 7)
    by_owner = Window.partitionBy("owner_id").orderBy("week")
    runs = (
        weeks.withColumn("_island", ordinal - F.row_number().over(by_owner))
        .groupBy("owner_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("week").alias("_start"))
    )
    best = F.max(F.struct(c("_len"), F.negative(F.datediff(c("_start"), F.lit("1970-01-01").cast("date"))).alias("_neg"), c("_start")))
    return runs.groupBy("owner_id").agg(F.sum("_len").alias("active_weeks"), best.alias("_best")).select(
        c("owner_id").alias("customer_id"),
        c("active_weeks").cast("long"),
        c("_best._len").cast("int").alias("longest_streak_weeks"),
        c("_best._start").alias("streak_start_week"),
    )


def customer_weight_trend(fact: DataFrame) -> DataFrame:
    """Least-squares weight trend (kg per week) over each customer's kept readings.

    x is in days since the customer's first reading, as a fraction from
    microseconds; measuring from the customer's own start keeps x small, so
    readings seconds apart still give a well-conditioned slope.
    """
    rows = fact.filter(c("weight_kg").isNotNull()).select("customer_id", "weight_kg", ntz_micros(c("weighin_date")).alias("_us"))
    starts = rows.groupBy("customer_id").agg(F.min("_us").alias("_first"))
    points = rows.join(starts, "customer_id").select(
        "customer_id", "weight_kg", ((c("_us") - c("_first")) / F.lit(float(MICROS_PER_DAY))).alias("_x")
    )
    # dealt by day too, so that one account's readings are summed up in many tasks
    return points.repartition("customer_id", F.floor("_x")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("_x").alias("span_days"),
        (F.lit(7.0) * F.regr_slope(c("weight_kg"), c("_x"))).alias("slope_kg_per_week"),
    )


def iterative_weekly_outlier_removal(silver_weighins: DataFrame, k: float = WEEKLY_DEVIATIONS) -> DataFrame:
    """Repeat the weekly deviation screen within each owner-week until nothing is removed.

    Takes silver readings (or the owned readings of ``gold.owned_readings``).

    Only owner-weeks that lost a reading in the last round are screened
    again: a week whose round removed nothing keeps the same survivors, so
    it is settled. Each round's state is checkpointed to the shared
    checkpoint folder, which keeps plans short and lets a lost executor's
    work be recovered from the last round instead of from the start.
    """
    spark = silver_weighins.sparkSession
    checkpoint_root(spark)
    keys = ["owner_id", "week_start_date"]
    active = dated_readings(silver_weighins).select(
        "id", "owner_id", "created_at", "weight_kg", week_start(c("created_at")).alias("week_start_date"),
        F.lit(0).alias("removal_rounds"),
    )
    settled: DataFrame | None = None
    while True:
        stats = active.groupBy(*keys).agg(F.avg("weight_kg").alias("_m"), F.stddev_samp("weight_kg").alias("_sd"))
        flagged = active.join(stats, keys).withColumn("_keep", within_weekly_band(c("weight_kg"), c("_m"), c("_sd"), k))
        changed = flagged.groupBy(*keys).agg(F.max(~c("_keep")).alias("_changed"))
        flagged = (
            flagged.join(changed, keys)
            .withColumn("removal_rounds", c("removal_rounds") + c("_changed").cast("int"))
            .drop("_m", "_sd")
            .checkpoint(eager=True)
        )
        stable = flagged.filter(~c("_changed")).drop("_keep", "_changed")
        settled = stable if settled is None else settled.unionByName(stable)
        active = flagged.filter(c("_changed") & c("_keep")).drop("_keep", "_changed")
        if flagged.filter(c("_changed")).isEmpty():
            break
    return settled.select(
        c("id").alias("weighin_id"),
        c("owner_id").alias("customer_id"),
        c("created_at").alias("weighin_date"),
        "weight_kg",
        c("removal_rounds").cast("int"),
    )


def body_composition_by_cohort(silver_weighins: DataFrame) -> DataFrame:
    """Exact body-fat quartiles and median skeletal muscle by sex and ten-year age band."""
    keys = ["biological_sex", "age_band"]
    rows = silver_weighins.select(
        "biological_sex",
        (F.floor(c("age") / 10) * 10).cast("int").alias("age_band"),
        "body_fat_percent",
        "skeletal_muscle_kg",
    )
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"))
    fat = exact_percentiles(rows, keys, "body_fat_percent", {"fat_p25": 0.25, "fat_p50": 0.5, "fat_p75": 0.75})
    muscle = exact_percentiles(rows, keys, "skeletal_muscle_kg", {"muscle_p50": 0.5})
    joined = join_on_keys(join_on_keys(counts, fat, keys, "left"), muscle, keys, "left")
    return joined.select(*keys, "readings", "fat_p25", "fat_p50", "fat_p75", "muscle_p50")


# --- approximate variants for very large histories --------------------------

APPROX_ACCURACY = 10_000


def approx_weekly_active_weighers(silver_weighins: DataFrame) -> DataFrame:
    """Weekly readings (exact) and distinct owners by HyperLogLog++ (about 1% error)."""
    return (
        dated_readings(silver_weighins)
        .groupBy(week_start(c("created_at")).alias("week_start_date"))
        .agg(
            F.count(F.lit(1)).alias("weighins"),
            F.approx_count_distinct("owner_id", 0.01).alias("approx_active_customers"),
        )
    )


def approx_customer_weight_quartiles(weekly_survivors: DataFrame) -> DataFrame:
    """Per customer, readings (exact) and quartiles that are actual readings within 1/10,000 in rank."""
    q = F.percentile_approx("weight_kg", [0.25, 0.75], APPROX_ACCURACY)
    return weekly_survivors.groupBy("owner_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        c("owner_id").alias("customer_id"),
        "readings",
        c("_q")[0].alias("q1_approx"),
        c("_q")[1].alias("q3_approx"),
    )


def approx_weight_percentiles_by_month(silver_weighins: DataFrame) -> DataFrame:
    """10th, 50th and 90th weight percentiles per sex and month, by a bounded-memory sketch."""
    q = F.percentile_approx("weight_kg", [0.1, 0.5, 0.9], APPROX_ACCURACY)
    return (
        dated_readings(silver_weighins)
        .filter(c("weight_kg").isNotNull())
        .groupBy("biological_sex", month_start(c("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "biological_sex",
            "month",
            "readings",
            c("_q")[0].alias("p10"),
            c("_q")[1].alias("p50"),
            c("_q")[2].alias("p90"),
        )
    )


def heavy_weighin_accounts(bronze_weighins: DataFrame, share: float = 0.01) -> DataFrame:
    """Owner accounts holding at least ``share`` of all owned readings.

    Counts are combined map-side, so the heaviest account costs one partial
    count per task; the total is a scalar subquery, not a driver round trip.
    """
    owned = bronze_weighins.filter(c("owner_id").isNotNull())
    total = owned.select(F.count(F.lit(1))).scalar()
    counts = owned.groupBy("owner_id").agg(F.count(F.lit(1)).alias("approx_weighins"))
    return counts.filter(c("approx_weighins") >= F.lit(share) * total).select(
        "owner_id", "approx_weighins", (c("approx_weighins") / total).alias("approx_share")
    )

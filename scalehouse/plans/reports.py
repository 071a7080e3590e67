"""Customer, programme and staff reports over the gold and silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import Clock
from ..operators.asof import asof_lookup

c = F.col

# Fact fields carried by as-of lookups: time, then tie-breaker, then value.
FACT_POINT = ["weighin_date", "weighin_id"]


def _count_by_customer(df: DataFrame, name: str) -> DataFrame:
    return df.filter(c("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))


def customer_360(
    silver_customer: DataFrame,
    dim_meal_plan: DataFrame,
    dim_medicines: DataFrame,
    dim_objectives: DataFrame,
    fact_with_ids: DataFrame,
) -> DataFrame:
    """One profile row per customer: attributes, assignment counts and latest kept weight.

    Every side is aggregated to one row per customer before joining, so the
    joins are one-to-one on the customer key.
    """
    latest = fact_with_ids.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("kept_weighins"),
        F.max(F.struct("weighin_date", "weighin_id", "weight_kg")).alias("_latest"),
    )
    profile = silver_customer.select("customer_id", "customer_gender", c("age").alias("customer_age"), "churn_status")
    joined = (
        profile.join(_count_by_customer(dim_meal_plan, "meal_plans"), "customer_id", "left")
        .join(_count_by_customer(dim_medicines, "prescriptions"), "customer_id", "left")
        .join(_count_by_customer(dim_objectives, "objectives"), "customer_id", "left")
        .join(latest, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "customer_gender",
        "customer_age",
        "churn_status",
        *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n) for n in ("meal_plans", "prescriptions", "objectives", "kept_weighins")],
        c("_latest.weighin_date").alias("latest_weighin"),
        c("_latest.weight_kg").alias("latest_weight"),
    )


def _weight_at(probes: DataFrame, time_col: str, fact_with_ids: DataFrame, out: str) -> DataFrame:
    looked = asof_lookup(probes, "customer_id", time_col, fact_with_ids, "customer_id", FACT_POINT, ["weight_kg"], "_m")
    return looked.withColumn(out, c("_m.weight_kg")).drop("_m")


def meal_plan_weight_outcomes(dim_meal_plan: DataFrame, fact_with_ids: DataFrame, clock: Clock) -> DataFrame:
    """Weight at each plan's start and at its end (or now), from the last kept reading at or before."""
    probes = dim_meal_plan.filter(c("start_date").isNotNull()).select(
        "meal_plan_id",
        "meal_plan_group",
        "customer_id",
        "start_date",
        F.coalesce(c("end_date"), clock.now).alias("end_time"),
    )
    with_start = _weight_at(probes, "start_date", fact_with_ids, "start_weight")
    with_end = _weight_at(with_start, "end_time", fact_with_ids, "end_weight")
    return with_end.select(
        "meal_plan_id",
        "meal_plan_group",
        "customer_id",
        "start_date",
        "end_time",
        "start_weight",
        "end_weight",
        (c("end_weight") - c("start_weight")).alias("weight_change"),
    )


def objective_progress(dim_objectives: DataFrame, fact_with_ids: DataFrame, clock: Clock) -> DataFrame:
    """Weight when each objective started and the latest kept weight up to now."""
    probes = dim_objectives.filter(c("start_date").isNotNull()).select(
        "objectives_id", "tipo", "customer_id", "start_date", clock.now.alias("_now")
    )
    with_base = _weight_at(probes, "start_date", fact_with_ids, "baseline_weight")
    with_latest = _weight_at(with_base, "_now", fact_with_ids, "latest_weight")
    return with_latest.select(
        "objectives_id",
        "tipo",
        "customer_id",
        "start_date",
        "baseline_weight",
        "latest_weight",
        (c("latest_weight") - c("baseline_weight")).alias("change"),
    )


def _month(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def _with_ended_plan(readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``ended``: of the plans with an end date, the latest started one that runs at ``weighin_date``.

    A plan covers the months between its first and last whole, so one plan per customer and month is kept for
    those. Only in a plan's first and last month are its dates compared with the readings.
    """
    order = F.struct("start_date", "customer_meal_plan_id", "meal_plan_id").alias("plan")
    spans = plans.where("start_date <= end_date").select(
        "customer_id", "start_date", "end_date", order, _month("start_date").alias("first"), _month("end_date").alias("last")
    )
    whole = (
        spans.where("last - first > 1")
        .select("customer_id", "plan", F.explode(F.sequence(c("first") + 1, c("last") - 1)).alias("month"))
        .groupBy("customer_id", "month").agg(F.max("plan").alias("whole"))
    )
    partly = spans.select("customer_id", "start_date", "end_date", "plan", F.explode(F.array_distinct(F.array("first", "last"))).alias("month"))
    dated = readings.withColumn("month", _month("weighin_date"))
    matched = (
        dated.select("customer_id", "month", "weighin_date").distinct()
        .join(partly, ["customer_id", "month"]).where(c("weighin_date").between(c("start_date"), c("end_date")))
        .groupBy("customer_id", "weighin_date").agg(F.max("plan").alias("partly"))
    )
    joined = dated.join(whole, ["customer_id", "month"], "left").join(matched, ["customer_id", "weighin_date"], "left")
    return joined.withColumn("ended", F.greatest("whole", "partly")).drop("month", "whole", "partly")


def weighin_treatment_context(fact: DataFrame, plans: DataFrame, prescriptions: DataFrame, objectives: DataFrame) -> DataFrame:
    """Each kept weigh-in with the meal plan, prescription and objective in force at that moment.

    The latest started assignment wins, then the greatest assignment id. Every weigh-in comes back exactly once,
    with NULL where nothing applied.
    """
    rows = fact.select("customer_id", "weighin_date", "weight_kg", "weight_change")

    def latest(probes: DataFrame, assignments: DataFrame, order: list[str], out: str) -> DataFrame:
        return asof_lookup(probes, "customer_id", "weighin_date", assignments, "customer_id", order, [], out)

    rows = latest(rows, prescriptions, ["created_at", "customer_medicines_prescriptions_id", "medicine_id", "dosage"], "prescription")
    rows = latest(rows, objectives, ["start_date", "customer_objectives_id", "objective"], "goal")
    rows = latest(rows, plans.where("end_date is null"), ["start_date", "customer_meal_plan_id", "meal_plan_id"], "running")
    return _with_ended_plan(rows, plans).select(
        "customer_id",
        "weighin_date",
        "weight_kg",
        "weight_change",
        F.greatest("running", "ended").getField("meal_plan_id").alias("meal_plan_id"),
        "prescription.medicine_id",
        "prescription.dosage",
        "goal.objective",
    )


def medicine_cohort_weight_change(dim_medicines: DataFrame, journey: DataFrame) -> DataFrame:
    """Per medicine: customers prescribed it, those measured twice or more, their mean change."""
    pairs = dim_medicines.select("medicine_id", "medicine_name", "customer_id").distinct()
    measured = journey.filter(c("kept_weighins") >= 2).select("customer_id", "total_change", F.lit(True).alias("_m"))
    joined = pairs.join(measured, "customer_id", "left")
    return joined.groupBy("medicine_id", "medicine_name").agg(
        F.count("customer_id").alias("customers"),
        F.count(F.when(c("_m"), c("customer_id"))).alias("measured_customers"),
        F.avg(F.when(c("_m"), c("total_change"))).alias("avg_total_change"),
    )


def staff_caseload(meal_plan_assignments: DataFrame, prescriptions: DataFrame, objective_assignments: DataFrame) -> DataFrame:
    """Per staff member: rows in each assignment table and distinct customers across all three."""
    tagged = (
        meal_plan_assignments.select("staff_id", "customer_id", F.lit(0).alias("_src"))
        .unionByName(prescriptions.select("staff_id", "customer_id", F.lit(1).alias("_src")))
        .unionByName(objective_assignments.select("staff_id", "customer_id", F.lit(2).alias("_src")))
        .filter(c("staff_id").isNotNull())
    )
    return tagged.groupBy("staff_id").agg(
        F.count(F.when(c("_src") == 0, 1)).alias("meal_plan_assignments"),
        F.count(F.when(c("_src") == 1, 1)).alias("prescriptions"),
        F.count(F.when(c("_src") == 2, 1)).alias("objective_assignments"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


RESTRICTION_FLAGS = {
    "vegan": "restrictions_vegan",
    "gluten": "restrictions_gluten",
    "lactose": "restrictions_lactose",
    "ovolacto": "restrictions_ovolacto",
    "high_fod_maps": "restrictions_high_fod_maps",
}


def meal_plan_restriction_summary(dim_meal_plan: DataFrame) -> DataFrame:
    """Per plan group: assignments, distinct customers and assignments per dietary restriction."""
    return dim_meal_plan.groupBy("meal_plan_group").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        *[F.count(F.when(c(flag), 1)).alias(name) for name, flag in RESTRICTION_FLAGS.items()],
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1 (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_prescribed_medicines(dim_medicines: DataFrame, k: int = 10) -> DataFrame:
    per_medicine = dim_medicines.groupBy("medicine_id").agg(
        F.min("medicine_name").alias("medicine_name"), F.count_distinct("customer_id").alias("customers")
    )
    order = [c("customers").desc(), c("medicine_id").asc()]
    return _ranked(per_medicine, order, k).select(c("rank").cast("int"), "medicine_id", "medicine_name", "customers")


def top_weight_losers(journey: DataFrame, k: int = 20) -> DataFrame:
    eligible = journey.filter((c("kept_weighins") >= 2) & c("total_pct_change").isNotNull())
    order = [c("total_pct_change").asc(), c("customer_id").asc()]
    return _ranked(eligible, order, k).select(
        c("rank").cast("int"), "customer_id", "first_weight", "last_weight", "total_pct_change"
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def churn_cohort_retention(silver_customer: DataFrame, clock: Clock) -> DataFrame:
    """Monthly start cohorts and how many customers are unchurned after each month.

    A customer is retained at month m when their churn date is NULL or after
    the last day of cohort month + m. Work is per cohort and month index, so
    the grid is tiny whatever the number of customers.
    """
    base = silver_customer.filter(c("first_start_date").isNotNull()).select(
        F.trunc("first_start_date", "month").alias("cohort_month"), "churn_date"
    )
    sizes = base.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    churned = (
        base.filter(c("churn_date").isNotNull())
        .select("cohort_month", F.greatest(_month_index(c("churn_date")) - _month_index(c("cohort_month")), F.lit(0)).alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("_churned"))
    )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), _month_index(clock.today) - _month_index(c("cohort_month")))).alias("months_since"),
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(churned, ["cohort_month", "months_since"], "left")
        .withColumn("_gone", F.sum(F.coalesce(c("_churned"), F.lit(0))).over(running))
        .select(
            "cohort_month",
            c("months_since").cast("int"),
            c("cohort_size").cast("long"),
            (c("cohort_size") - c("_gone")).cast("long").alias("retained"),
        )
    )


def medicine_dosage_options(silver_medicines: DataFrame) -> DataFrame:
    """One row per medicine copy and non-NULL dosage slot."""
    slots = [f"dosage_{i}" for i in range(8)]
    long = silver_medicines.unpivot(["medicine_id", "name"], slots, "_slot", "dosage")
    return long.filter(c("dosage").isNotNull()).select(
        "medicine_id", "name", F.regexp_extract("_slot", r"(\d+)$", 1).cast("int").alias("slot"), "dosage"
    )


def active_meal_plans_on_date(dim_meal_plan: DataFrame, day) -> DataFrame:
    """Customer and plan pairs with an assignment running on ``day`` (a date column)."""
    active = dim_meal_plan.filter(
        c("start_date").isNotNull()
        & (F.to_date("start_date") <= day)
        & (c("end_date").isNull() | (F.to_date("end_date") >= day))
    )
    return active.groupBy("customer_id", "meal_plan_id").agg(
        F.min("meal_plan_name").alias("meal_plan_name"), F.count(F.lit(1)).alias("active_rows")
    )


def acquisition_funnel_by_channel(silver_customer: DataFrame, silver_weighins: DataFrame) -> DataFrame:
    """Per acquisition channel: customers acquired, started, paying, weighing in and churned, and the median days to pay.

    Each count stands alone: a customer without a start date may still count as paid.
    """
    weighers = silver_weighins.select(c("owner_id").alias("customer_id"), F.lit(True).alias("_weighed")).distinct()
    return silver_customer.join(weighers, "customer_id", "left").groupBy("origin_channel_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("acquired_date").alias("acquired"),
        F.count("first_start_date").alias("started"),
        F.count("first_payment_date").alias("paid"),
        F.count("_weighed").alias("weighed"),
        F.count_if(c("churn_status") == "churn").alias("churned"),
        F.median(F.datediff("first_payment_date", "acquired_date")).alias("median_days_to_payment"),
    )

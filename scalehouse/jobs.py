"""Job entry points: one function per published query.

Each takes a SparkSession and the folder holding the landing tables
(``<root>/<table>.parquet``), plus optional parameters, and returns a
DataFrame. ``as_of`` defaults to the ``scalehouse.as_of`` session setting,
else the current UTC time, read once per call.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import Clock, job_clock
from .plans import bronze as B
from .plans import changes
from .plans import incremental as I
from .plans import journeys as J
from .plans import models as M
from .plans import quality as Q
from .plans import reports as R
from .plans import matching, research
from .plans import series as S
from .plans import warehouse as W
from .plans.layers import Layers
from .sources.tables import name_table, read_table, write_table


def _layers(spark: SparkSession, root: str, as_of=None) -> Layers:
    return Layers.from_raw(spark, root, as_of)


def _published(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write a table of the warehouse, replacing its earlier version, and read back what was written."""
    layer, warehouse = name.split("_", 1)[0], W.default_warehouse(spark, root)
    name_table(spark, layer, name, write_table(df, warehouse, layer, name))
    return read_table(spark, warehouse, layer, name)


# --- bronze ----------------------------------------------------------------


def bronze_customer(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer versions copied unchanged."""
    return _published(spark, root, "bronze_customer", _layers(spark, root).bronze_customer)


def bronze_customer_meal_plan(spark: SparkSession, root: str) -> DataFrame:
    """Raw meal-plan assignments copied unchanged."""
    return _published(spark, root, "bronze_customer_meal_plan", _layers(spark, root).bronze_customer_meal_plan)


def bronze_customer_medicines_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Raw prescriptions copied unchanged."""
    return _published(spark, root, "bronze_customer_medicines_prescriptions", _layers(spark, root).bronze_customer_medicines_prescriptions)


def bronze_customer_objectives(spark: SparkSession, root: str) -> DataFrame:
    """Raw objective assignments copied unchanged."""
    return _published(spark, root, "bronze_customer_objectives", _layers(spark, root).bronze_customer_objectives)


def bronze_meal_plans(spark: SparkSession, root: str) -> DataFrame:
    """The meal-plan catalogue copied unchanged."""
    return _published(spark, root, "bronze_meal_plans", _layers(spark, root).bronze_meal_plans)


def bronze_medicines(spark: SparkSession, root: str) -> DataFrame:
    """The medicine catalogue copied unchanged."""
    return _published(spark, root, "bronze_medicines", _layers(spark, root).bronze_medicines)


def bronze_objectives(spark: SparkSession, root: str) -> DataFrame:
    """The objective catalogue copied unchanged."""
    return _published(spark, root, "bronze_objectives", _layers(spark, root).bronze_objectives)


def bronze_weighins(spark: SparkSession, root: str) -> DataFrame:
    """Weigh-in documents shredded to typed columns (the 20 summary columns)."""
    return B.summary(_published(spark, root, "bronze_weighins", _layers(spark, root).bronze_weighins))


# --- silver ----------------------------------------------------------------


def silver_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One current, typed and cleaned row per customer id."""
    return _published(spark, root, "silver_customer", _layers(spark, root, as_of).silver_customer)


def silver_customer_meal_plan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Typed meal-plan assignments without missing ids or future dates."""
    return _published(spark, root, "silver_customer_meal_plan", _layers(spark, root, as_of).silver_customer_meal_plan)


def silver_customer_medicines_prescriptions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Typed prescriptions without missing ids or future dates, placeholders blanked."""
    return _published(spark, root, "silver_customer_medicines_prescriptions", _layers(spark, root, as_of).silver_customer_medicines_prescriptions)


def silver_customer_objectives(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Typed objective assignments; future start and update times blanked."""
    return _published(spark, root, "silver_customer_objectives", _layers(spark, root, as_of).silver_customer_objectives)


def silver_meal_plans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The typed meal-plan catalogue."""
    return _published(spark, root, "silver_meal_plans", _layers(spark, root, as_of).silver_meal_plans)


def silver_medicines(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The typed medicine catalogue with placeholder dosage slots blanked."""
    return _published(spark, root, "silver_medicines", _layers(spark, root, as_of).silver_medicines)


def silver_objectives(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The objective catalogue as text, without entries lacking an id."""
    return _published(spark, root, "silver_objectives", _layers(spark, root, as_of).silver_objectives)


def silver_weighins(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Plausible weigh-ins (the 20 summary columns)."""
    return B.summary(_published(spark, root, "silver_weighins", _layers(spark, root, as_of).silver_weighins))


# --- gold ------------------------------------------------------------------


def gold_dim_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The customer dimension."""
    return _published(spark, root, "gold_dim_customer", _layers(spark, root, as_of).gold_dim_customer)


def gold_dim_meal_plan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Meal-plan assignments joined to the plan catalogue."""
    return _published(spark, root, "gold_dim_meal_plan", _layers(spark, root, as_of).gold_dim_meal_plan)


def gold_dim_medicines(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Prescriptions joined to the medicine catalogue."""
    return _published(spark, root, "gold_dim_medicines", _layers(spark, root, as_of).gold_dim_medicines)


def gold_dim_objectives(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Objective assignments joined to the objective catalogue by id."""
    return _published(spark, root, "gold_dim_objectives", _layers(spark, root, as_of).gold_dim_objectives)


def gold_fact_weighins(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trustworthy weigh-ins with changes since the previous kept weigh-in."""
    return _published(spark, root, "gold_fact_weighins", _layers(spark, root, as_of).gold_fact_weighins)


# --- weigh-in series -------------------------------------------------------


def weekly_weight_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per customer and week: readings, mean and sample deviation of weight."""
    return S.weekly_weight_stats(_layers(spark, root, as_of).silver_readings)


def customer_weight_quartiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exact weight quartiles and IQR fences over weekly-screened readings."""
    return S.customer_weight_quartiles(_layers(spark, root, as_of).weekly_survivors)


def weighin_sequence_numbers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each customer's readings numbered in time order, before outlier removal."""
    return S.weighin_sequence_numbers(_layers(spark, root, as_of).silver_readings)


def weighin_outlier_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Which screen, if any, removed each owned reading."""
    return S.weighin_outlier_audit(_layers(spark, root, as_of).owned_readings)


def weight_moving_average_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing seven-day mean weight for each kept reading."""
    return S.weight_moving_average_7d(_layers(spark, root, as_of).gold_fact_weighins)


def customer_weight_journey(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """First and latest kept weight per customer and the total change."""
    return S.customer_weight_journey(_layers(spark, root, as_of).fact_with_ids)


def weekly_active_weighers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per week: distinct customers weighing in, readings and soft-deleted readings."""
    return S.weekly_active_weighers(_layers(spark, root, as_of).silver_readings)


def weighin_engagement_streaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Longest run of consecutive weeks with a reading, per customer."""
    return S.weighin_engagement_streaks(_layers(spark, root, as_of).silver_readings)


def customer_weight_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Least-squares weight trend in kg per week over kept readings."""
    return S.customer_weight_trend(_layers(spark, root, as_of).gold_fact_weighins)


def iterative_weekly_outlier_removal(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The weekly deviation screen repeated until no reading is removed."""
    return S.iterative_weekly_outlier_removal(_layers(spark, root, as_of).owned_readings)


def body_composition_by_cohort(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exact body-fat and muscle percentiles by sex and ten-year age band."""
    return S.body_composition_by_cohort(_layers(spark, root, as_of).silver_readings)


def approx_weekly_active_weighers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weekly readings with approximately counted distinct customers."""
    return S.approx_weekly_active_weighers(_layers(spark, root, as_of).silver_readings)


def approx_customer_weight_quartiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate per-customer weight quartiles over weekly-screened readings."""
    return S.approx_customer_weight_quartiles(_layers(spark, root, as_of).weekly_survivors)


def approx_weight_percentiles_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate weight percentiles per sex and month."""
    return S.approx_weight_percentiles_by_month(_layers(spark, root, as_of).silver_readings)


def heavy_weighin_accounts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Owner accounts holding at least ``share`` of all owned readings."""
    L = _layers(spark, root)
    return S.heavy_weighin_accounts(B.shred_weighins(L.raw("raw_weighins"), columns=["owner_id"]), share)


# --- reports ---------------------------------------------------------------


def customer_360(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One profile row per customer with assignment counts and latest kept weight."""
    L = _layers(spark, root, as_of)
    return R.customer_360(L.silver_customer, L.gold_dim_meal_plan, L.gold_dim_medicines, L.gold_dim_objectives, L.fact_with_ids)


def meal_plan_weight_outcomes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weight at the start and end (or now) of each meal-plan assignment."""
    L = _layers(spark, root, as_of)
    return R.meal_plan_weight_outcomes(L.gold_dim_meal_plan, L.fact_with_ids, L.clock)


def objective_progress(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weight at each objective's start and the latest kept weight since."""
    L = _layers(spark, root, as_of)
    return R.objective_progress(L.gold_dim_objectives, L.fact_with_ids, L.clock)


def weighin_treatment_context(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every kept weigh-in with the plan, prescription and objective in force at the time."""
    L = _layers(spark, root, as_of)
    return R.weighin_treatment_context(
        L.fact_with_ids, L.silver_customer_meal_plan, L.silver_customer_medicines_prescriptions, L.silver_customer_objectives
    )


def medicine_cohort_weight_change(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per medicine: prescribed customers and their mean total weight change."""
    L = _layers(spark, root, as_of)
    return R.medicine_cohort_weight_change(L.gold_dim_medicines, S.customer_weight_journey(L.fact_with_ids))


def staff_caseload(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per staff member: assignments made and distinct customers served."""
    L = _layers(spark, root, as_of)
    return R.staff_caseload(
        L.silver_customer_meal_plan, L.silver_customer_medicines_prescriptions, L.silver_customer_objectives
    )


def meal_plan_restriction_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per meal-plan group: assignments carrying each dietary restriction."""
    return R.meal_plan_restriction_summary(_layers(spark, root, as_of).gold_dim_meal_plan)


def top_prescribed_medicines(spark: SparkSession, root: str, as_of=None, k: int = 10) -> DataFrame:
    """The k medicines prescribed to the most distinct customers."""
    return R.top_prescribed_medicines(_layers(spark, root, as_of).gold_dim_medicines, k)


def top_weight_losers(spark: SparkSession, root: str, as_of=None, k: int = 20) -> DataFrame:
    """The k customers with the largest relative weight loss."""
    L = _layers(spark, root, as_of)
    return R.top_weight_losers(S.customer_weight_journey(L.fact_with_ids), k)


def churn_cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly start cohorts and how many remain unchurned after each month."""
    L = _layers(spark, root, as_of)
    return R.churn_cohort_retention(L.silver_customer, L.clock)


def acquisition_funnel_by_channel(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many customers of each acquisition channel start, pay, weigh in and churn."""
    L = _layers(spark, root, as_of)
    return R.acquisition_funnel_by_channel(L.silver_customer, L.silver_readings)


def medicine_dosage_options(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per medicine and offered dosage slot."""
    return R.medicine_dosage_options(_layers(spark, root, as_of).silver_medicines)


def active_meal_plans_on_date(spark: SparkSession, root: str, as_of=None, day=None) -> DataFrame:
    """Customer and plan pairs running on ``day`` (default: the clock's date)."""
    L = _layers(spark, root, as_of)
    when = L.clock.today if day is None else F.lit(str(day)).cast("date")
    return R.active_meal_plans_on_date(L.gold_dim_meal_plan, when)


# --- customer journeys ------------------------------------------------------


def conflicting_meal_plans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Meal plans of one customer that overlap in time."""
    return J.conflicting_meal_plans(_layers(spark, root, as_of).silver_customer_meal_plan)


def weight_plateaus(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """When each customer's weight trend changed and when it stood still."""
    L = _layers(spark, root, as_of)
    return J.weight_plateaus(L.gold_fact_weighins, L.clock)


def churn_survival_curves(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How long customers stay, by plan and by acquisition channel."""
    L = _layers(spark, root, as_of)
    return J.churn_survival_curves(L.silver_customer, L.clock)


def treatment_pathways(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The orders in which customers commonly receive plans, medicines and objectives."""
    L = _layers(spark, root, as_of)
    plans = J.treatment_events(L.silver_customer_meal_plan, L.silver_meal_plans, "meal_plan_id", "plan", "group_name")
    medicines = J.treatment_events(L.silver_customer_medicines_prescriptions, L.silver_medicines, "medicine_id", "medicine", "tipo")
    objectives = J.treatment_events(L.silver_customer_objectives, L.silver_objectives, "objective", "objective", "tipo")
    return J.treatment_pathways(plans.unionByName(medicines).unionByName(objectives))


def medicine_effect_matched(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per medicine, the weight change of customers who start it against similar customers who never took it."""
    L = _layers(spark, root, as_of)
    return matching.medicine_effect_matched(L.silver_customer_medicines_prescriptions, L.silver_customer, L.gold_fact_weighins)


# --- data quality ----------------------------------------------------------


def silver_rejects_quarantine(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every landing row a silver table drops, with the first rule it fails."""
    return _published(spark, root, "silver_rejects_quarantine", Q.silver_rejects_quarantine(_layers(spark, root, as_of)))


def raw_cast_validation(spark: SparkSession, root: str) -> DataFrame:
    """Landing values the silver casts would reject."""
    return Q.raw_cast_validation(_layers(spark, root))


def layer_row_reconciliation(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Row counts per landing table from raw through silver, with rejects, as stored in ``warehouse``.

    Without a warehouse, the two layers are built and stored in one of their own first.
    """
    clock = job_clock(spark, as_of)
    if warehouse is None:
        warehouse = f"{W.default_warehouse(spark, root)}-reconciled"
        W.warehouse_full_rebuild(spark, root, warehouse, clock, named=False, layers=("bronze", "silver"))
    return Q.layer_row_reconciliation(
        Layers.stored(spark, warehouse, "silver", clock, raw_root=root), lambda name: read_table(spark, warehouse, "silver", name)
    )


def gold_key_duplicates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Catalogue ids repeated in the silver catalogues."""
    return Q.gold_key_duplicates(_layers(spark, root, as_of))


def orphan_assignments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Assignments whose catalogue reference matches no catalogue entry."""
    return Q.orphan_assignments(_layers(spark, root, as_of))


def assignments_unknown_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Assignment rows per customer id missing from the customer table."""
    return Q.assignments_unknown_customer(_layers(spark, root, as_of))


def weighins_unknown_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Kept readings per owner missing from the customer dimension."""
    L = _layers(spark, root, as_of)
    return Q.weighins_unknown_customer(L.gold_fact_weighins, L.gold_dim_customer)


def weighin_json_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Document keys the shred does not read, with counts."""
    return Q.weighin_json_key_audit(_layers(spark, root).raw("raw_weighins"))


def weighin_sync_reemissions(spark: SparkSession, root: str) -> DataFrame:
    """Documents synced more than once."""
    return Q.weighin_sync_reemissions(_layers(spark, root).raw("raw_weighins"))


def customer_version_conflicts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers with several landing versions and the winning creation time."""
    return Q.customer_version_conflicts(_layers(spark, root, as_of))


def customer_version_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every distinct customer version with validity intervals."""
    return Q.customer_version_history(_layers(spark, root, as_of))


def late_weighin_report(spark: SparkSession, root: str, lateness_hours: float = 48.0) -> DataFrame:
    """Per week: readings synced late, early, and the worst delay."""
    L = _layers(spark, root)
    return Q.late_weighin_report(B.shred_weighins(L.raw("raw_weighins"), with_sync=True, columns=["created_at"]), lateness_hours)


# --- warehouse -------------------------------------------------------------


def warehouse_full_rebuild(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish all 21 warehouse tables; one row per written table."""
    return W.warehouse_full_rebuild(spark, root, warehouse or W.default_warehouse(spark, root), as_of)


def warehouse_data_dictionary(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Every column of every warehouse table, with its type and how full it is."""
    return W.warehouse_data_dictionary(spark, root, warehouse or W.default_warehouse(spark, root), as_of)


def rebuild_layer(spark: SparkSession, root: str, layer: str = "bronze", as_of=None, warehouse: str | None = None) -> DataFrame:
    """Rebuild one layer from the stored layer below; one row per written table."""
    return W.rebuild_layer(spark, root, warehouse or W.default_warehouse(spark, root), layer, as_of)


def warehouse_changes(spark: SparkSession, root: str, as_of=None, before="2024-07-01", path: str | None = None) -> DataFrame:
    """Rows of the gold tables that were added or removed since ``before``, per table and customer."""
    earlier = Clock.of(before)
    old = Layers(spark, earlier, raw_root=root, synced_until=earlier)
    return changes.warehouse_changes(old, _layers(spark, root, as_of), path or f"{W.default_warehouse(spark, root)}/exports/changes")


def customer_data_erasure(
    spark: SparkSession, root: str, as_of=None, customer_ids: Sequence[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Build a warehouse of its own without the given customers (default: all who churned), and report what went."""
    target = warehouse or f"{W.default_warehouse(spark, root)}-erased"
    W.warehouse_full_rebuild(spark, root, target, as_of, named=False)
    if customer_ids is None:
        customers = read_table(spark, target, "silver", "silver_customer").where("churn_date is not null")
    else:
        customers = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    return changes.erase_customers(spark, target, customers)


def fact_weighins_weekly_export(spark: SparkSession, root: str, as_of=None, path: str | None = None) -> DataFrame:
    """Write the weigh-in fact as week folders, replacing only changed weeks."""
    target = path or f"{W.default_warehouse(spark, root)}/exports/fact_weighins_weekly"
    return I.fact_weighins_weekly_export(spark, _layers(spark, root, as_of).gold_fact_weighins, target)


def research_weighin_export(
    spark: SparkSession, root: str, as_of=None, k: int = 5, secret: str | None = None, path: str | None = None
) -> DataFrame:
    """Write weigh-in histories for research and return them; without a ``secret``, pseudonyms differ in every run."""
    L = _layers(spark, root, as_of)
    target = path or f"{W.default_warehouse(spark, root)}/exports/research_weighins"
    released = research.research_weighins(L.gold_fact_weighins, L.gold_dim_customer, secret or secrets.token_hex(32), k)
    released.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- models ----------------------------------------------------------------


def churn_risk_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """A learned churn probability per customer."""
    L = _layers(spark, root, as_of)
    return M.churn_risk_model(L.silver_customer, L.fact_with_ids, L.clock)


def body_fat_estimation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated body-fat percent for every reading, from its other measures."""
    return M.body_fat_estimation(_layers(spark, root, as_of).silver_readings)


def next_weight_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weight forecast one and four weeks after each customer's latest kept reading."""
    return M.next_weight_forecast(_layers(spark, root, as_of).fact_with_ids)


def body_composition_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers grouped into body-composition segments."""
    return M.body_composition_segments(_layers(spark, root, as_of).silver_readings)


def shared_scale_reading_attribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Readings of shared accounts split into the people who took them."""
    L = _layers(spark, root, as_of)
    return M.shared_scale_reading_attribution(L.silver_readings, L.clock)

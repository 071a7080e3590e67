"""Assignment and catalogue rules on hand-built rows, and independence from partitioning."""

from __future__ import annotations

from collections import Counter

from scalehouse.config import Clock
from scalehouse.plans import silver as S
from scalehouse.plans.layers import Layers
from scalehouse.sources.schemas import (
    CUSTOMER_MEAL_PLAN,
    CUSTOMER_MEDICINES_PRESCRIPTIONS,
    CUSTOMER_OBJECTIVES,
    MEAL_PLANS,
    MEDICINES,
)

from .conftest import data_dir

CLOCK = Clock.of("2024-01-25 12:00:00")


def _rows(schema, *dicts):
    """Landing rows made up for the test, one per dict (missing columns are NULL)."""
    return [tuple(d.get(f.name) for f in schema.fields) for d in dicts]


def test_meal_plan_dates_compare_with_midnight(spark):
    base = {"customerId": "c1", "mealPlanId": "p1", "startDate": "2024-01-01T00:00:00Z"}
    rows = _rows(
        CUSTOMER_MEAL_PLAN,
        {**base, "_id": "today_midnight", "createdAt": "2024-01-25T00:00:00Z"},
        {**base, "_id": "later_today", "createdAt": "2024-01-25T09:00:00Z"},
        {**base, "_id": "blank_created", "createdAt": ""},
        {**base, "_id": "running", "createdAt": "2024-01-02T00:00:00Z", "endDate": "2024-02-01T00:00:00Z"},
        {**base, "_id": "open_ended", "createdAt": "2024-01-02T00:00:00Z", "endDate": ""},
        {**base, "_id": None, "createdAt": "2024-01-02T00:00:00Z"},
    )
    out = {r.customer_meal_plan_id: r for r in S.SILVER_BY_NAME["silver_customer_meal_plan"].build(spark.createDataFrame(rows, CUSTOMER_MEAL_PLAN), CLOCK).collect()}
    assert set(out) == {"today_midnight", "open_ended"}
    assert out["open_ended"].end_date is None and out["open_ended"].restrictions_vegan is False


def test_prescription_placeholders_and_future_updates(spark):
    base = {"customerId": "c1", "medicineId": "m1", "createdAt": "2024-01-02T00:00:00Z"}
    rows = _rows(
        CUSTOMER_MEDICINES_PRESCRIPTIONS,
        {**base, "_id": "a", "description": "Teste"},
        {**base, "_id": "b", "description": "teste"},
        {**base, "_id": "c", "description": ""},
        {**base, "_id": "d", "description": "ok", "updatedAt": "2099-01-01T00:00:00Z"},
    )
    out = {r.customer_medicines_prescriptions_id: r.description for r in S.SILVER_BY_NAME["silver_customer_medicines_prescriptions"].build(spark.createDataFrame(rows, CUSTOMER_MEDICINES_PRESCRIPTIONS), CLOCK).collect()}
    assert out == {"a": None, "b": "teste", "c": ""}


def test_objective_future_times_are_blanked(spark):
    rows = _rows(
        CUSTOMER_OBJECTIVES,
        {"_id": "g1", "customerId": "c1", "objective": "o1", "createdAt": "2024-01-02T00:00:00Z", "startDate": "2099-01-01T00:00:00Z", "updatedAt": "2099-01-01T00:00:00Z"},
    )
    out = S.SILVER_BY_NAME["silver_customer_objectives"].build(spark.createDataFrame(rows, CUSTOMER_OBJECTIVES), CLOCK).collect()
    assert len(out) == 1 and out[0].start_date is None and out[0].updated_at is None


def test_catalogue_rules(spark):
    plans = _rows(
        MEAL_PLANS,
        {"_id": "p1", "name": "A", "group": "Weight Loss", "createdAt": "2024-01-25T00:00:00Z"},
        {"_id": "p2", "name": None, "group": "x", "createdAt": "2024-01-02T00:00:00Z"},
        {"_id": "p3", "name": "C", "group": "x", "createdAt": "2024-01-25T09:00:00Z"},
    )
    kept = [r.meal_plan_id for r in S.SILVER_BY_NAME["silver_meal_plans"].build(spark.createDataFrame(plans, MEAL_PLANS), CLOCK).collect()]
    assert kept == ["p1"]
    medicine = {"_id": "m1", "name": "X", "dosages_0_": "N/A", "dosages_1_": "", "dosages_2_": "n/a", "dosages_3_": " N/A", "dosages_4_": "5 mg", "deletedAt": "2099-01-01T00:00:00Z"}
    med = S.SILVER_BY_NAME["silver_medicines"].build(spark.createDataFrame(_rows(MEDICINES, medicine), MEDICINES), CLOCK).collect()[0]
    assert (med.dosage_0, med.dosage_1, med.dosage_2, med.dosage_3, med.dosage_4) == (None, None, "n/a", " N/A", "5 mg")
    assert med.deleted_at is None


def test_results_do_not_depend_on_partitioning(spark):
    layers = Layers.from_raw(spark, data_dir("odd"))
    spread = Layers(spark, layers.clock, raw_root=data_dir("odd"))
    spread.raw = lambda name: layers.raw(name).repartition(7)
    for name in ("silver_customer", "gold_dim_meal_plan", "gold_dim_medicines", "silver_weighins"):
        assert Counter(layers.table(name).collect()) == Counter(spread.table(name).collect()), name


def test_every_landing_row_is_accounted_for(spark):
    from scalehouse import jobs

    for r in jobs.layer_row_reconciliation(spark, data_dir("odd")).collect():
        assert r.raw_rows == r.bronze_rows == r.silver_rows + r.rejected_rows + r.deduplicated_rows, r.source_table
        if r.source_table != "customer_raw":
            assert r.deduplicated_rows == 0
    quarantine = jobs.silver_rejects_quarantine(spark, data_dir("odd"))
    assert quarantine.filter("rule is null").count() == 0


def test_version_history_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from scalehouse import jobs

    for scale in ("sf0.01", "odd"):
        layers = Layers.from_raw(spark, data_dir(scale))
        typed = S.typed_customer(layers.bronze_customer, layers.clock).filter("customer_id is not null").distinct()
        newest = Window.partitionBy("customer_id").orderBy(*S.customer_version_order())
        start = F.coalesce("customer_created_at", layers.clock.now)
        ranked = typed.withColumn("_r", F.row_number().over(newest)).withColumn(
            "_n", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
        )
        expected = ranked.select(
            "customer_id",
            (F.col("_n") - F.col("_r") + 1).cast("int").alias("version_number"),
            start.alias("valid_from"),
            F.lag(start).over(newest).alias("valid_to"),
            (F.col("_r") == 1).alias("is_current"),
            *[n for n in typed.columns if n != "customer_id"],
        )
        got = jobs.customer_version_history(spark, data_dir(scale))
        assert got.columns == expected.columns
        assert Counter(got.collect()) == Counter(expected.collect())
        current = got.filter("is_current").drop("version_number", "valid_from", "valid_to", "is_current")
        assert Counter(current.collect()) == Counter(jobs.silver_customer(spark, data_dir(scale)).collect())

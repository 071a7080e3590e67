"""What a rebuild changed, and warehouses without some customers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from scalehouse import jobs
from scalehouse.plans.changes import CUSTOMER_KEYS, changed_rows
from scalehouse.plans.layers import LAYER_TABLES, Layers
from scalehouse.sources.tables import read_table, write_table

from .compare import spark_rows
from .conftest import data_dir


def test_repeats_count_as_often_as_they_occur(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("b", None), ("C", 3)], "k string, v int")
    found = Counter(map(tuple, changed_rows(old, new).collect()))
    assert found == Counter({("removed", "a", 1): 1, ("added", "b", None): 2, ("removed", "c", 3): 1, ("added", "C", 3): 1})


def test_changes_explain_the_difference_in_rows(spark, scratch_dir):
    folder, before = data_dir("odd"), "2024-03-01"
    report = jobs.warehouse_changes(spark, folder, before=before, path=scratch_dir).groupBy("table_name").agg(F.sum("added_rows"), F.sum("removed_rows"))
    changed = {name: added - removed for name, added, removed in report.collect()}
    now = Layers.from_raw(spark, folder)
    emitted = now.raw("raw_weighins").where(F.col("_airbyte_emitted_at") <= F.lit(f"{before}T00:00:00Z").cast("timestamp"))
    emitted.write.parquet(f"{scratch_dir}/landing/raw_weighins.parquet")
    for name in ("customer_raw", "customer_meal_plan", "meal_plans"):
        now.raw(name).write.parquet(f"{scratch_dir}/landing/{name}.parquet")
    then = Layers.from_raw(spark, f"{scratch_dir}/landing", before)
    for name in ("gold_dim_customer", "gold_dim_meal_plan", "gold_fact_weighins"):
        assert then.table(name).count() + changed.get(name, 0) == now.table(name).count()
    assert changed["gold_fact_weighins"] != 0


def test_erased_warehouse_equals_one_that_never_knew_the_customers(spark, scratch_dir):
    folder, root = data_dir("odd"), f"{scratch_dir}/warehouse"
    gone = {r.customer_id for r in jobs.silver_customer(spark, folder).where("churn_date is not null").collect()}
    named = spark.table("silver.silver_customer").count()
    report = {r.table_name: r for r in jobs.customer_data_erasure(spark, folder, warehouse=root).collect()}
    assert spark.table("silver.silver_customer").count() == named  # tables read by name belong to other jobs
    landing = f"{scratch_dir}/landing"
    raw = Layers.from_raw(spark, folder)
    keys = {"customer_raw": "CustomerId", "customer_meal_plan": "customerId", "customer_medicines_prescriptions": "customerId", "customer_objectives": "customerId"}
    owner = F.get_json_object("_airbyte_data", "$.owner_id")
    for name in [*keys, "meal_plans", "medicines", "objectives", "raw_weighins"]:
        rows = raw.raw(name)
        key = owner if name == "raw_weighins" else F.col(keys[name]) if name in keys else F.lit(None)
        rows.where(key.isNull() | ~key.isin(list(gone))).write.parquet(f"{landing}/{name}.parquet")
    full = {r.table_name: r.row_count for r in jobs.warehouse_full_rebuild(spark, landing, warehouse=f"{scratch_dir}/never").collect()}
    assert len(report) == 21 and gone
    for layer, names in LAYER_TABLES.items():
        for name in names:
            left = read_table(spark, root, layer, name)
            assert report[name].remaining_rows == full[name] == left.count()
            key = next((k for k in left.columns if k in CUSTOMER_KEYS), None)
            assert key is None or left.where(F.col(key).isin(list(gone))).isEmpty()
    for name in ("gold_fact_weighins", "gold_dim_medicines"):
        assert spark_rows(read_table(spark, root, "gold", name)) == spark_rows(read_table(spark, f"{scratch_dir}/never", "gold", name))
    assert report["bronze_customer"].removed_rows >= len(gone) and report["silver_medicines"].removed_rows == 0
    # ids that nobody has change nothing
    assert not any(r.removed_rows for r in jobs.customer_data_erasure(spark, folder, customer_ids=["nobody"], warehouse=root).collect())


def test_rows_lost_in_storage_show_in_the_reconciliation(spark, scratch_dir):
    folder = data_dir("odd")
    jobs.warehouse_full_rebuild(spark, folder, warehouse=scratch_dir)

    def unequal():
        counts = jobs.layer_row_reconciliation(spark, folder, warehouse=scratch_dir).collect()
        assert len(counts) == 8
        return {r.source_table for r in counts if not r.raw_rows == r.bronze_rows == r.silver_rows + r.rejected_rows + r.deduplicated_rows}

    assert unequal() == set()
    for layer, name in (("silver", "silver_customer"), ("silver", "silver_weighins"), ("bronze", "bronze_medicines")):
        stored = read_table(spark, scratch_dir, layer, name)
        write_table(stored.limit(stored.count() - 1), scratch_dir, layer, name)
    assert unequal() == {"customer_raw", "raw_weighins", "medicines"}

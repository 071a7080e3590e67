"""Publishing, full and single-layer rebuilds, and the weekly export."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scalehouse import jobs
from scalehouse.plans import gold
from scalehouse.plans import incremental as I
from scalehouse.plans.layers import LAYER_TABLES, Layers
from scalehouse.plans.warehouse import default_warehouse
from scalehouse.sources.tables import read_table, table_path, write_table

from .conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_publish_reads_newest_committed(spark, scratch_dir):
    first = spark.range(3)
    write_table(first, scratch_dir, "silver", "t", run="20240101T000000000000-a")
    write_table(spark.range(5), scratch_dir, "silver", "t", run="20240102T000000000000-b")
    # A snapshot folder without the commit marker, as a stopped job leaves it.
    os.makedirs(os.path.join(table_path(scratch_dir, "silver", "t"), "_snapshots", "20240103T000000000000-c"))
    assert read_table(spark, scratch_dir, "silver", "t").count() == 5


def test_full_rebuild_is_repeatable(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = {r.table_name: (r.layer, r.row_count) for r in jobs.warehouse_full_rebuild(spark, folder, warehouse=scratch_dir).collect()}
    assert set(first) == {n for tables in LAYER_TABLES.values() for n in tables}
    fact_once = rows(read_table(spark, scratch_dir, "gold", "gold_fact_weighins"))
    second = {r.table_name: (r.layer, r.row_count) for r in jobs.warehouse_full_rebuild(spark, folder, warehouse=scratch_dir).collect()}
    assert first == second
    assert rows(read_table(spark, scratch_dir, "gold", "gold_fact_weighins")) == fact_once
    assert fact_once == rows(jobs.gold_fact_weighins(spark, folder))
    assert len(read_table(spark, scratch_dir, "silver", "silver_weighins").columns) == 107


def test_rebuild_layer_needs_its_inputs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    with pytest.raises(FileNotFoundError):
        jobs.rebuild_layer(spark, folder, "gold", warehouse=scratch_dir)
    jobs.rebuild_layer(spark, folder, "bronze", warehouse=scratch_dir)
    silver = {r.table_name: r.row_count for r in jobs.rebuild_layer(spark, folder, "silver", warehouse=scratch_dir).collect()}
    assert silver["silver_customer"] == jobs.silver_customer(spark, folder).count()


def test_weekly_export_replaces_changed_and_clears_emptied_weeks(spark, scratch_dir):
    fact = jobs.gold_fact_weighins(spark, data_dir("sf0.001"))
    path = os.path.join(scratch_dir, "export")
    I.fact_weighins_weekly_export(spark, fact, path)
    weeks = sorted(r.week_start_date for r in spark.read.parquet(path).select("week_start_date").distinct().collect())
    dropped, changed = weeks[0], weeks[1]
    smaller = fact.filter(F.trunc(F.to_date("weighin_date"), "week") != F.lit(dropped)).withColumn(
        "weight_kg", F.when(F.trunc(F.to_date("weighin_date"), "week") == F.lit(changed), F.col("weight_kg") + 1).otherwise(F.col("weight_kg"))
    )
    out = I.fact_weighins_weekly_export(spark, smaller, path)
    assert not os.path.exists(os.path.join(path, f"week_start_date={dropped.isoformat()}")) or not [
        f for f in os.listdir(os.path.join(path, f"week_start_date={dropped.isoformat()}")) if f.endswith(".parquet")
    ]
    expected = smaller.withColumn("week_start_date", F.trunc(F.to_date("weighin_date"), "week"))
    assert rows(out.select(*sorted(out.columns))) == rows(expected.select(*sorted(expected.columns)))


def test_table_jobs_write_what_they_return(spark):
    folder = data_dir("sf0.001")
    warehouse = default_warehouse(spark, folder)
    for name, job in (("bronze_weighins", jobs.bronze_weighins), ("silver_customer", jobs.silver_customer), ("silver_rejects_quarantine", jobs.silver_rejects_quarantine)):
        returned = job(spark, folder)
        stored = read_table(spark, warehouse, name.split("_")[0], name)
        assert Counter(stored.select(returned.columns).collect()) == Counter(returned.collect())
    assert len(read_table(spark, warehouse, "bronze", "bronze_weighins").columns) == 107


def test_fact_does_not_depend_on_row_order(spark):
    silver = Layers.from_raw(spark, data_dir("sf0.01")).silver_readings
    kept = [Counter(gold.gold_fact_weighins(rows).collect()) for rows in (silver, silver.repartition(7, "weight_kg"), silver.orderBy(silver.weight_kg.desc()))]
    assert kept[0] == kept[1] == kept[2]

"""How much of a table a merge rewrites, and batches that come twice."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F

from scalehouse.config import Clock
from scalehouse.plans import incremental as I
from scalehouse.sources.tables import read_raw, upsert_by_key
from scalehouse.streaming.weighins import start_dedup_latest

from .conftest import AS_OF, data_dir

CLOCK = Clock.of(AS_OF)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_new_weighins_leave_the_history_as_it_is(spark, scratch_dir):
    raw = read_raw(spark, data_dir("sf0.1"), "raw_weighins").withColumn("_id", F.get_json_object("_airbyte_data", "$._id.$oid"))
    # the newest thousand ids arrive last
    newest = raw.select("_id").where("_id is not null").distinct().orderBy(F.desc("_id")).limit(1_000)
    late = raw.join(newest, "_id", "left_semi").drop("_id")
    path = f"{scratch_dir}/weighins"
    I.merge_weighin_batch(spark, path, raw.join(newest, "_id", "left_anti").drop("_id"), CLOCK)
    before = _files(path)
    I.merge_weighin_batch(spark, path, late, CLOCK)
    assert len(before) > 50 and len(before - _files(path)) < len(before) / 10
    rows = spark.read.parquet(path)
    ids = raw.where("_id is not null").select("_id").distinct().count()
    assert rows.count() == rows.select("id").distinct().count() == ids


def test_a_batch_repeated_after_a_stop_changes_nothing(spark, scratch_dir):
    raw = read_raw(spark, data_dir("odd"), "raw_weighins")
    half = F.pmod(F.xxhash64("_airbyte_data"), F.lit(2))
    first, second = raw.where(half == 0), raw.where(half == 1)
    once = I.fact_incremental_restatement(spark, [first, second], f"{scratch_dir}/once", CLOCK)
    again = I.fact_incremental_restatement(spark, [first, second, first], f"{scratch_dir}/again", CLOCK)
    columns = ["customer_id", "weighin_date", "weight_kg"]
    assert Counter(map(tuple, once.select(columns).collect())) == Counter(map(tuple, again.select(columns).collect()))


def test_a_merge_writes_only_its_table(spark, scratch_dir):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_weighins")
    path = f"{scratch_dir}/weighins"
    I.merge_weighin_batch(spark, path, raw, CLOCK)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(kept)), spark.read.parquet(path).count()
    I.merge_weighin_batch(spark, path, raw, CLOCK)
    assert (set(os.listdir(kept)), spark.read.parquet(path).count()) == before


def _counted(spark, raw):
    """The same rows, and a counter of how many were read."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return raw.mapInArrow(count, raw.schema), seen


def test_a_restatement_reads_its_batch_twice_only(spark, scratch_dir):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_weighins")
    batch, seen = _counted(spark, raw)
    I.fact_incremental_restatement(spark, [batch], scratch_dir, CLOCK)
    assert seen.value <= 2 * raw.count()  # its readings, and its name with its owners


def test_a_restatement_screens_readings_once(spark, scratch_dir, monkeypatch):
    plans = []

    def upsert(spark, updates, *args, **kwargs):
        plans.append(updates._jdf.queryExecution().executedPlan().toString())
        upsert_by_key(spark, updates, *args, **kwargs)

    monkeypatch.setattr(I, "upsert_by_key", upsert)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows reuse only after it ran
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        I.fact_incremental_restatement(spark, [read_raw(spark, data_dir("sf0.001"), "raw_weighins")], scratch_dir, CLOCK)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # weekly statistics, quartiles, and the readings themselves
    assert [p.count("FileScan parquet") for p in plans] == [3]


def test_a_batch_is_named_by_all_its_rows(spark, scratch_dir):
    raw = read_raw(spark, data_dir("odd"), "raw_weighins")
    I.fact_incremental_restatement(spark, [raw, raw.where("false")], scratch_dir, CLOCK)
    total = raw.agg(F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()[0]
    stored = os.listdir(f"{scratch_dir}/silver/gold_fact_weighins_restated_readings")
    name = f"{raw.count()}-rows-{hashlib.sha1(str(total).encode()).hexdigest()[:16]}"
    assert [x for x in stored if x.startswith("_batch=")] == [f"_batch={name}"]


def test_a_merge_reads_its_batch_once(spark, scratch_dir):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_weighins")
    path = f"{scratch_dir}/weighins"
    I.merge_weighin_batch(spark, path, raw, CLOCK)
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    batch, seen = _counted(spark, raw)
    I.merge_weighin_batch(spark, path, batch, CLOCK)
    assert seen.value == raw.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def test_empty_repeated_and_nameless_documents_leave_a_merged_table_as_it_is(spark, scratch_dir):
    raw = read_raw(spark, data_dir("odd"), "raw_weighins")
    path = f"{scratch_dir}/weighins"
    I.merge_weighin_batch(spark, path, raw, CLOCK)
    before = Counter(map(str, spark.read.parquet(path).collect()))
    nameless = raw.withColumn("_airbyte_data", F.lit('{"weight": 80.5}'))
    for batch in (raw.where("false"), nameless, raw.unionAll(raw)):
        I.merge_weighin_batch(spark, path, batch, CLOCK)
        assert Counter(map(str, spark.read.parquet(path).collect())) == before


def test_the_latest_version_stream_reads_each_document_once(spark, scratch_dir):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_weighins")
    raw.repartition(4).write.parquet(f"{scratch_dir}/landing")
    stream = start_dedup_latest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/tables", f"{scratch_dir}/progress", files_per_batch=2)
    stream.awaitTermination()
    assert sum(p["numInputRows"] for p in stream.recentProgress) == raw.count()

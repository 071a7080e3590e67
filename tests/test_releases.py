"""Tables read by name, the research release, version intervals and refused input."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scalehouse import jobs
from scalehouse.functions.calendar import ntz_micros
from scalehouse.functions.casts import cast_blank_as_null, castable
from scalehouse.functions.json import parse_text_fields, shred_json, top_level_keys
from scalehouse.plans.research import research_weighins

from .compare import spark_rows
from .conftest import data_dir


def test_dictionary_describes_tables_as_read_by_name(spark):
    described = jobs.warehouse_data_dictionary(spark, data_dir("odd")).collect()
    by_table = defaultdict(list)
    for row in described:
        by_table[f"{row.layer}.{row.table_name}"].append(row)
    assert len(by_table) == 21
    for name in ("bronze.bronze_weighins", "silver.silver_customer", "gold.gold_fact_weighins"):
        table, rows = spark.table(name), sorted(by_table[name], key=lambda r: r.position)
        assert [(r.column_name, r.data_type) for r in rows] == table.dtypes
        assert {r.row_count for r in rows} == {table.count()}
        for r in rows[:3]:
            assert r.null_rows == table.where(F.col(r.column_name).isNull()).count()
    # another run of one table moves its name to the new rows
    written = jobs.silver_customer(spark, data_dir("sf0.001"))
    assert spark_rows(spark.table("silver.silver_customer")) == spark_rows(written)


def _release(spark, customers, k):
    """customers: (id, gender, age); each has two weigh-ins two days apart."""
    fact = spark.createDataFrame([(i, f"2024-01-0{d} 10:00:00", 70.0, 30.0, 20.0) for i, _, _ in customers for d in (1, 3)], "customer_id string, t string, weight_kg double, skeletal_muscle_kg double, body_fat_percent double")
    dim = spark.createDataFrame(customers, "customer_id string, customer_gender string, customer_age int")
    return research_weighins(fact.withColumn("weighin_date", F.col("t").cast("timestamp_ntz")), dim, "made-up secret", k).collect()


def test_research_release_hides_rare_profiles(spark):
    common = [("a", "female", 31), ("b", " female", 39)]
    rows = _release(spark, [*common, ("c", "male", 50), ("d", None, -1)], 2)
    assert sorted((r.gender, r.age_band) for r in rows if r.gender) == [("female", 30)] * 4
    assert len([r for r in rows if r.gender is None and r.age_band is None]) == 4
    assert {r.day for r in rows} == {0, 2} and len({r.pseudonym for r in rows}) == 4
    # a single masked customer would stand out
    assert len(_release(spark, [*common, ("c", "male", 50)], 2)) == 4


def test_only_current_versions_are_open_ended(spark):
    history = jobs.customer_version_history(spark, data_dir("sf0.01"))
    assert history.where("valid_from is null or (valid_to is null) != is_current or valid_to < valid_from").isEmpty()
    # a past version covers no time only if the next one was created at the same moment
    own = history.alias("own").join(history.alias("next"), F.expr("own.customer_id = next.customer_id and own.version_number + 1 = next.version_number"))
    empty = own.where("own.valid_to = own.valid_from")
    assert empty.where("not (own.customer_created_at <=> next.customer_created_at)").isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        "", "  ", "null", "5", '"text"', "[]", "[1]", '[{"age": 3}]', "{", '{"age": 3} trailing', '{"age":3}{"age":4}', '{"age":3},{"age":4}',
        '{"age":3} oops }', '{"age":3}]', '{"age":3}] [{"age":4}', '{"age":3}, "age": 4}', "{'age': 3}", '{"age": NaN}',
    ],
)
def test_documents_other_than_one_object_fail(spark, text):
    rows = spark.createDataFrame([(text,)], "doc string")
    for parsed in (parse_text_fields(F.col("doc"), ["age"]), top_level_keys(F.col("doc"))):
        with pytest.raises(Exception):
            rows.select(parsed).collect()
    with pytest.raises(Exception):
        shred_json(rows, "doc", [("age", "age", "int")]).collect()


def test_one_object_is_read_as_it_is(spark):
    rows = spark.createDataFrame([(' {"age": "3", "a": {"b": [1, "]}"]}, "w": 8.05e1} \n',), ("{}",), (None,)], "doc string")
    shredded = shred_json(rows, "doc", [("age", "age", "int"), ("a.b", "b", "string"), ("w", "w", "double")])
    assert [tuple(r) for r in shredded.collect()] == [(3, '[1,"]}"]', 80.5), (None, None, None), (None, None, None)]
    assert [r[0] for r in rows.select(top_level_keys(F.col("doc"))).collect()] == [["age", "a", "w"], [], None]


@pytest.mark.parametrize("number", ["80.5d", "80.5F", "NaN", "Infinity", "0x1p3", "", "1,5"])
def test_documents_with_other_number_text_fail(spark, number):
    rows = spark.createDataFrame([(f'{{"w": "{number}"}}',)], "doc string")
    with pytest.raises(Exception):
        shred_json(rows, "doc", [("w", "w", "double")]).collect()


@pytest.mark.parametrize(
    "kind, text", [("date", "2024"), ("date", "2024-01-02Txyz"), ("date", "2024-01-02\n"), ("double", "170\n"), ("double", "170d"), ("double", "NaN"), ("timestamp_ntz", "2024-01"), ("boolean", "yes")]
)
def test_check_and_cast_refuse_the_same_text(spark, kind, text):
    rows = spark.createDataFrame([(text,)], "v string")
    assert not rows.select(castable(F.col("v"), kind)).first()[0]
    with pytest.raises(Exception):
        rows.select(cast_blank_as_null(F.col("v"), kind)).collect()


def test_microseconds_ignore_the_session_zone(spark):
    times = spark.createDataFrame([("2024-11-03 01:30:00.000001",), ("2024-11-03 02:30:00.000001",), ("1969-12-31 23:59:59.5",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [r[0] for r in times.select(ntz_micros(F.col("t").cast("timestamp_ntz"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros[1] - micros[0] == 3_600_000_000 and micros[0] % 1_000_000 == 1 and micros[2] == -500_000


def test_research_export_holds_every_shared_profile_k_times(spark, scratch_dir):
    rows = jobs.research_weighin_export(spark, data_dir("odd"), path=f"{scratch_dir}/release")
    profiles = rows.groupBy("gender", "age_band").agg(F.count_distinct("pseudonym").alias("people"))
    assert rows.columns == ["pseudonym", "gender", "age_band", "day", "weight_kg", "skeletal_muscle_kg", "body_fat_percent"]
    assert not rows.isEmpty() and profiles.where("people < 5").isEmpty() and rows.where("day < 0").isEmpty()

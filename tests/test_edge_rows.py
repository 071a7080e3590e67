"""Hand-built landing rows with known answers for the cleaning and fact rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from scalehouse.config import Clock
from scalehouse.plans import bronze as B
from scalehouse.plans import gold as G
from scalehouse.plans import silver as S
from scalehouse.sources.schemas import CUSTOMER_RAW, RAW_WEIGHINS

CLOCK = Clock.of("2024-01-25 12:00:00")


def _doc(day, weight, muscle, fat, wid, owner="c1", **extra):
    """A made-up weigh-in document for the test."""
    doc = {
        "_id": {"$oid": wid},
        "owner_id": owner,
        "age": 34,
        "height": 170,
        "createdAt": {"$date": f"2024-01-{day:02d}T08:00:00.000Z"},
        "weightkg": weight,
        "skeletalMuscleKg": muscle,
        "bodyFatPercent": fat,
    }
    doc.update(extra)
    return json.dumps(doc)


def _raw(spark, docs):
    emitted = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"r{i}", d, emitted) for i, d in enumerate(docs)], RAW_WEIGHINS)


def test_worked_weighin_series(spark):
    series = [
        (1, 80, 30, 25), (2, 81, 30.5, 20), (3, 79, None, 0), (4, 80, 31, 20), (5, 120, 31, 20),
        (8, 79, 31, 20), (9, 78, 31.5, None), (15, 77, 31, 20), (22, 84, 32, 22), (23, 85, 32, 22),
    ]
    docs = [_doc(d, w, m, f, f"w{d:02d}") for d, w, m, f in series]
    silver = S.silver_weighins(B.bronze_weighins(_raw(spark, docs)), CLOCK)
    fact = {r.weighin_date.day: r for r in G.gold_fact_weighins(silver).collect()}
    assert sorted(fact) == [1, 2, 3, 4, 8, 9, 22]
    assert (fact[1].weight_change, fact[1].weight_pct_change) == (0.0, None)
    assert fact[2].weight_pct_change == pytest.approx(1.25)
    assert fact[3].body_fat_pct_change == pytest.approx(-100.0)
    assert fact[4].body_fat_pct_change is None and fact[4].skeletal_muscle_change == 0.0
    assert fact[8].body_fat_pct_change == 0.0
    assert fact[22].weight_change == 6.0 and fact[22].weight_pct_change == pytest.approx(7.692308, rel=1e-6)


def test_weighin_shred_rules(spark):
    docs = [
        _doc(2, "80.5", 30, 20, "q1"),
        _doc(2, None, 30, 20, "q2", weightKg=80.5),
        _doc(2, 80, 30, 20, "q3", time=123),
        _doc(2, 80, 30, 20, "q4", createdAt={"$date": "2024-01-02T08:00:00-03:00"}),
    ]
    bronze = {r.id: r for r in B.bronze_weighins(_raw(spark, docs)).collect()}
    assert bronze["q1"].weight_kg == 80.5
    assert bronze["q2"].weight_kg is None
    assert bronze["q3"].time is None
    assert bronze["q4"].created_at == dt.datetime(2024, 1, 2, 8, 0)


def test_malformed_document_fails(spark):
    with pytest.raises(Exception):
        B.bronze_weighins(_raw(spark, ['{"age": 30.5, "_id": {"$oid": "x"}}'])).collect()
    with pytest.raises(Exception):
        B.bronze_weighins(_raw(spark, ['{"_id": '])).collect()


def test_silver_weighin_ranges(spark):
    docs = [
        _doc(2, 80, 30, 20, "a1", age=1), _doc(2, 80, 30, 20, "a100", age=100), _doc(2, 80, 30, 20, "a0", age=0),
        _doc(2, 80, 30, 20, "h49", height=49), _doc(2, 80, 30, 20, "h300", height=300),
        _doc(2, 80, 30, 20, "future", createdAt={"$date": "2099-01-01T00:00:00Z"}),
        _doc(2, 80, 30, 20, "del_past", deletedAt={"$date": "2024-01-02T00:00:00Z"}),
        _doc(2, 80, 30, 20, "del_future", deletedAt={"$date": "2099-01-01T00:00:00Z"}),
    ]
    kept = {r.id for r in S.silver_weighins(B.bronze_weighins(_raw(spark, docs)), CLOCK).collect()}
    assert kept == {"a1", "a100", "h300", "future", "del_past"}


def _customer(cid, created="2023-01-01T00:00:00.000Z", **kw):
    row = {f.name: None for f in CUSTOMER_RAW.fields}
    row.update(CustomerId=cid, customerCreatedAt=created, **kw)
    return tuple(row[f.name] for f in CUSTOMER_RAW.fields)


def test_customer_rules(spark):
    rows = [
        _customer("churn_future", churnDate="2099-01-01"),
        _customer("birth_future", customerBirthDate="2030-01-01"),
        _customer("birth_edge", customerBirthDate="1990-01-25"),
        _customer("dup", created="2023-01-01T00:00:00.000Z", customerHeight="170"),
        _customer("dup", created="2023-06-01T00:00:00.000Z", customerHeight="171"),
        _customer("dup", created="", customerHeight="172"),
        _customer("gender", customerGender="FEMALE", customerInOnboarding="t"),
        _customer(None),
        _customer(""),
    ]
    silver = {r.customer_id: r for r in S.silver_customer(spark.createDataFrame(rows, CUSTOMER_RAW), CLOCK).collect()}
    assert set(silver) == {"churn_future", "birth_future", "birth_edge", "dup", "gender", ""}
    assert silver["churn_future"].churn_date is None and silver["churn_future"].churn_status == "churn"
    assert silver["birth_future"].customer_birth_date is None and silver["birth_future"].age == -5
    assert silver["birth_edge"].age == 34
    assert silver["dup"].customer_height == 172.0 and silver["dup"].customer_created_at is None
    assert silver["gender"].customer_gender == "female" and silver["gender"].customer_in_onboarding is True
    assert silver[""].customer_doctor == "desconhecido" and silver[""].active_plan == "false"

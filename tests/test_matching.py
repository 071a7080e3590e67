"""Controls of medicine starts against comparing everyone with everyone."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from scalehouse.plans import matching

START = dt.datetime(2024, 1, 1)


def _weight(readings, customer, at):
    """The last reading of the past 28 days, the least of equal times."""
    own = [(t, -w) for i, t, w in readings if i == customer and at - dt.timedelta(days=28) < t <= at]
    return -max(own)[1] if own else None


def _expected(prescriptions, genders, readings):
    firsts = {}
    for customer, medicine, at in prescriptions:
        if medicine and at:
            firsts[medicine, customer] = min(at, firsts.get((medicine, customer), at))
    took = {(medicine, customer) for customer, medicine, _ in prescriptions}
    effects = {}
    for (medicine, customer), at in firsts.items():
        known = {}
        for other, gender in genders.items():
            now, then = _weight(readings, other, at), _weight(readings, other, at + dt.timedelta(days=84))
            if gender == genders.get(customer) and now is not None and then is not None:
                known[other] = (now, then - now)
        controls = [(round(abs(now - known[customer][0]), 3), o, change) for o, (now, change) in known.items() if customer in known and (medicine, o) not in took]
        if controls:
            effects.setdefault(medicine, []).append((known[customer][1], min(controls)[2]))
    return {m: (len(p), sum(a for a, _ in p) / len(p), sum(b for _, b in p) / len(p)) for m, p in effects.items()}


@pytest.mark.parametrize("group_rows", [100_000, 3])
def test_controls_are_the_nearest_of_all_customers(spark, monkeypatch, group_rows):
    monkeypatch.setattr(matching, "GROUP_ROWS", group_rows)
    pick = random.Random(5)
    people = [f"c{i:02}" for i in range(30)]
    genders = {p: pick.choice("fm") for p in people[1:]}  # the first has no customer record
    # whole half days, so that readings fall on starts, on midnight and on the end of the 28 days
    readings = [(pick.choice(people[:25]), START + dt.timedelta(hours=12 * pick.randrange(300)), pick.choice((60, 60.1, 60.2, 61, 75, 120)) * 1.0) for _ in range(700)]
    readings += [("c03", START + dt.timedelta(days=20, minutes=m), 60 + m / 100) for m in range(0, 1440, 20)]  # one busy account
    prescriptions = [(pick.choice(people), pick.choice(["x", "y", "z", None]), START + dt.timedelta(hours=12 * pick.randrange(120))) for _ in range(40)]
    prescriptions += [("c05", "x", None), *((p, "all", START + dt.timedelta(days=30)) for p in people)]
    got = matching.medicine_effect_matched(
        spark.createDataFrame(prescriptions, "customer_id string, medicine_id string, created_at timestamp_ntz"),
        spark.createDataFrame(list(genders.items()), "customer_id string, customer_gender string"),
        spark.createDataFrame(readings, "customer_id string, weighin_date timestamp_ntz, weight_kg double"),
    ).collect()
    expected = _expected(prescriptions, genders, readings)
    assert set(expected) == {"x", "y", "z"}  # everyone took "all", so it has no controls
    assert {r.medicine_id: (r.pairs, r.mean_change, r.control_change) for r in got} == {
        m: (n, pytest.approx(a, abs=1e-8), pytest.approx(b, abs=1e-8)) for m, (n, a, b) in expected.items()
    }
    assert all(r.effect == pytest.approx(r.mean_change - r.control_change, abs=1e-8) for r in got)


def test_readings_are_passed_on_without_being_shuffled_by_day(spark, capsys):
    fact = spark.createDataFrame([("a", START, 60.0), ("a", START + dt.timedelta(days=84), 58.0)], "customer_id string, weighin_date timestamp_ntz, weight_kg double")
    days = spark.createDataFrame([(START.date(),), (START.date() + dt.timedelta(days=3),)], "day date")
    changes = matching.weight_changes(fact, days)
    assert {(r.day.day, r.weight, r.change) for r in changes.collect()} == {(1, 60.0, -2.0), (4, 60.0, -2.0)}
    capsys.readouterr()
    changes.explain()
    assert "shift" not in "".join(line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line)

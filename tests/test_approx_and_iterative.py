"""Sketch-based queries stay within their error bounds; iterative screening matches a brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from scalehouse.plans import series as S
from scalehouse.plans.layers import Layers

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(spark, request):
    return Layers.from_raw(spark, data_dir(request.param))


def _rank_ok(value, ordered, p):
    n = len(ordered)
    return any(v == value and abs(r - p * n) <= 0.01 * n + 1 for r, v in enumerate(ordered, start=1))


def test_approx_weekly_active_within_five_percent(layers):
    exact = {r.week_start_date: r for r in S.weekly_active_weighers(layers.silver_readings).collect()}
    approx = {r.week_start_date: r for r in S.approx_weekly_active_weighers(layers.silver_readings).collect()}
    assert set(exact) == set(approx)
    for week, e in exact.items():
        assert approx[week].weighins == e.weighins
        assert abs(approx[week].approx_active_customers - e.active_customers) <= math.ceil(0.05 * e.active_customers)


def test_approx_customer_quartiles_are_near_rank_readings(layers):
    values = defaultdict(list)
    for r in layers.weekly_survivors.select("owner_id", "weight_kg").collect():
        values[r.owner_id].append(r.weight_kg)
    for r in S.approx_customer_weight_quartiles(layers.weekly_survivors).collect():
        ordered = sorted(values[r.customer_id])
        assert r.readings == len(ordered)
        assert _rank_ok(r.q1_approx, ordered, 0.25) and _rank_ok(r.q3_approx, ordered, 0.75)


def test_approx_monthly_percentiles_are_near_rank_readings(layers):
    values = defaultdict(list)
    rows = S.dated_readings(layers.silver_readings).filter("weight_kg is not null")
    for r in rows.selectExpr("biological_sex", "trunc(to_date(created_at), 'month') as m", "weight_kg").collect():
        values[(r.biological_sex, r.m)].append(r.weight_kg)
    out = S.approx_weight_percentiles_by_month(layers.silver_readings).collect()
    assert len(out) == len(values)
    for r in out:
        ordered = sorted(values[(r.biological_sex, r.month)])
        assert r.readings == len(ordered)
        assert all(_rank_ok(v, ordered, p) for v, p in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)))


def _screen(weights):
    """One round in exact arithmetic: which readings stay, and whether the call is close to the boundary."""
    known = [Fraction(w) for w in weights if w is not None]
    if len(known) < 2:
        return [False] * len(weights), False
    n = len(known)
    mean = sum(known) / n
    var = sum((w - mean) ** 2 for w in known) / (n - 1)
    keep, close = [], False
    for w in weights:
        if w is None:
            keep.append(False)
            continue
        lhs, rhs = (Fraction(w) - mean) ** 2, Fraction(9, 4) * var
        keep.append(lhs <= rhs)
        close = close or abs(lhs - rhs) <= Fraction(1, 10**9) * (rhs + 1)
    return keep, close


def test_iterative_screen_matches_brute_force(layers):
    got = {(r.weighin_id, r.weighin_date): r.removal_rounds for r in S.iterative_weekly_outlier_removal(layers.silver_readings).collect()}
    weeks = defaultdict(list)
    for r in S.dated_readings(layers.silver_readings).selectExpr(
        "owner_id", "trunc(to_date(created_at), 'week') as w", "id", "created_at", "weight_kg"
    ).collect():
        weeks[(r.owner_id, r.w)].append(r)
    expected, ambiguous = {}, set()
    week_of = {(r.id, r.created_at): key for key, rows in weeks.items() for r in rows}
    for key, rows in weeks.items():
        rounds = 0
        while rows:
            keep, close = _screen([r.weight_kg for r in rows])
            if close:
                ambiguous.add(key)
            if all(keep):
                break
            rounds += 1
            rows = [r for r, k in zip(rows, keep) if k]
        for r in rows:
            expected[(r.id, r.created_at)] = rounds
    differing = {k for k in set(got) ^ set(expected)} | {k for k in set(got) & set(expected) if got[k] != expected[k]}
    # Only weeks where exact arithmetic sits on the boundary may be decided
    # differently in doubles (for example identical repeats whose double mean
    # is off by one unit in the last place).
    assert {week_of[k] for k in differing} <= ambiguous
    assert len(differing) <= len(expected) // 50

"""Weight trends and treatment pathways against trying every possibility."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scalehouse import jobs
from scalehouse.config import Clock
from scalehouse.plans.journeys import conflicting_meal_plans, treatment_pathways, trend_runs, weight_plateaus

from .conftest import AS_OF, data_dir


def _best_cuts(weeks, weights):
    """Every way to cut the weeks; residuals come from numpy's own line fit."""
    n = len(weeks)
    if n < 6:
        return [0, n]

    def residuals(a, b):
        return float(((np.polyval(np.polyfit(weeks[a:b], weights[a:b], 1), weeks[a:b]) - weights[a:b]) ** 2).sum()) + 1

    ways = [[0, *inner, n] for k in range(n // 3) for inner in combinations(range(3, n - 2), k)]
    ways = [w for w in ways if all(b - a >= 3 for a, b in zip(w, w[1:]))]
    sums = [sum(residuals(a, b) for a, b in zip(w, w[1:])) for w in ways]
    equal = [w for w, s in zip(ways, sums) if s <= min(sums) + 1e-6]
    return min(equal, key=lambda w: (len(w), [-x for x in w]))


def test_trends_are_the_best_of_all_cuts():
    pick = random.Random(2)
    for n in [1, 2, 3, 5, 6, 7, *[pick.randrange(8, 15) for _ in range(60)]]:
        weeks = np.cumsum([pick.choice((1, 1, 1, 4)) for _ in range(n)]).astype(float) + 2700
        turns = np.cumsum([pick.choice((0, 0, 1, -1, -2)) if pick.random() < 0.4 else 0 for _ in range(n)])
        weights = 80.0 + np.cumsum(turns) * pick.choice((0, 0.5, 1)) + np.array([pick.choice((0, 0, 0.3)) for _ in range(n)])
        found = trend_runs(weeks, weights)
        assert [a for a, _, _ in found] + [n] == _best_cuts(weeks, weights), (weeks, weights)
        for a, b, slope in found:
            assert slope == (None if a == b else pytest.approx(np.polyfit(weeks[a:b + 1], weights[a:b + 1], 1)[0], abs=1e-7))


def test_plateaus_of_a_known_series(spark):
    start = dt.datetime(2024, 1, 1, 8)
    kilos = [90, 89, 88, 87, 86, 86, 86, 86, 86]
    rows = [("a", start + dt.timedelta(weeks=k, hours=h), k_ + d) for k, k_ in enumerate(kilos) for h, d in ((0, -0.5), (30, 0.5))]
    rows += [("b", start, 70.0), ("a", start + dt.timedelta(weeks=90), 60.0)]
    fact = spark.createDataFrame([(i, t, float(w)) for i, t, w in rows], "customer_id string, weighin_date timestamp_ntz, weight_kg double")
    found = {(r.customer_id, r.start_week): (r.end_week, r.weeks, r.slope_kg_per_week, r.plateau) for r in weight_plateaus(fact, Clock.of("2024-06-01")).collect()}
    monday = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(9)]
    assert found == {("a", monday[0]): (monday[4], 5, -1.0, False), ("a", monday[5]): (monday[8], 4, 0.0, True), ("b", monday[0]): (monday[0], 1, None, False)}


def test_weeks_of_plateaus_add_up(spark):
    runs = jobs.weight_plateaus(spark, data_dir("odd")).groupBy("customer_id").agg({"weeks": "sum"})
    weeks = jobs.gold_fact_weighins(spark, data_dir("odd")).where(f"weighin_date <= '{AS_OF}'").selectExpr("customer_id", "date_trunc('week', weighin_date) w").distinct().groupBy("customer_id").count()
    assert Counter(map(tuple, runs.collect())) == Counter(map(tuple, weeks.collect()))


def test_pathways_are_all_frequent_subsequences(spark):
    pick = random.Random(4)
    rows = [(f"c{pick.randrange(12)}", pick.randrange(6), pick.choice("abc")) for _ in range(70)]
    events = spark.createDataFrame([(i, dt.datetime(2024, 1, 1 + t), e) for i, t, e in rows], "customer_id string, at timestamp_ntz, event string")
    followed = Counter()
    for customer in {i for i, _, _ in rows}:
        own = sorted({(t, e) for i, t, e in rows if i == customer})
        chains = [p for k in range(1, 7) for p in combinations(own, k) if all(x[0] < y[0] for x, y in zip(p, p[1:]))]
        followed.update({tuple(e for _, e in p) for p in chains})
    for share, least in ((50, 2), (3, 2)):
        needed = max(least, -(-len({i for i, _, _ in rows}) // share))
        expected = {(" > ".join(p), len(p), n) for p, n in followed.items() if n >= needed}
        assert {tuple(r) for r in treatment_pathways(events, share, least).collect()} == expected
    assert treatment_pathways(events.limit(0)).collect() == []


def test_plans_that_touch_or_end_early_do_not_conflict(spark):
    def day(n):
        return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    plans = [("1", "p", 0, 100), ("2", "q", 100, 120), ("3", "r", 90, None), ("4", "r", 95, 94), ("5", "p", 0, None), ("6", "s", None, None), ("7", None, 3, 9)]
    rows = [("c", i, p, day(a), day(b)) for i, p, a, b in plans] * 2
    table = spark.createDataFrame(rows, "customer_id string, customer_meal_plan_id string, meal_plan_id string, start_date timestamp_ntz, end_date timestamp_ntz")
    found = {(r.first_assignment, r.second_assignment): r.overlap_end for r in conflicting_meal_plans(table).collect()}
    assert found == {("1", "3"): day(100), ("5", "3"): None, ("3", "2"): day(120), ("5", "2"): day(120)}

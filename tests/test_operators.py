"""Day-bucketed and aggregate operators agree with brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from scalehouse.operators.asof import asof_lookup
from scalehouse.operators.percentiles import exact_percentiles
from scalehouse.operators.rolling import trailing_stats
from scalehouse.operators.sequence import bucketed_lag, bucketed_row_number, dedupe_latest


def _series(spark, seed=3):
    """Invented readings: a hot key, ties on time, NULL values, a NULL key and exact repeats."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        t = base + dt.timedelta(hours=rnd.randrange(0, 24 * 40), minutes=rnd.choice([0, 30]))
        value = None if i % 17 == 0 else float(rnd.randrange(600, 900)) / 10
        rows.append((key, t, f"id{i:04d}", value))
    rows += rows[:10]
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v double")


def test_bucketed_row_number_matches_plain_window(spark):
    df = _series(spark)
    got = bucketed_row_number(df, ["k"], [F.col("t"), F.col("id"), F.col("v")], F.to_date("t"), "n", null_keys=True)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "id", "v")))
    assert Counter(got.select("k", "t", "id", "v", "n").collect()) == Counter(plain.select("k", "t", "id", "v", "n").collect())


def test_bucketed_lag_matches_plain_window(spark):
    df = _series(spark).filter(F.col("k").isNotNull())
    got = bucketed_lag(df, ["k"], ["t", "id", "v"], F.to_date("t"), ["v"])
    w = Window.partitionBy("k").orderBy("t", "id", "v")
    plain = df.withColumn("prev_v", F.lag("v").over(w))
    assert Counter(got.select("k", "t", "id", "v", "prev_v").collect()) == Counter(plain.select("k", "t", "id", "v", "prev_v").collect())


def test_dedupe_latest_keeps_one_row_per_key(spark):
    df = _series(spark)
    got = dedupe_latest(df, ["k"], [F.col("t").desc(), F.col("id").desc()])
    assert got.count() == df.select("k").distinct().count()


def test_asof_lookup_matches_brute_force(spark):
    facts = _series(spark).filter(F.col("k").isNotNull())
    rnd = random.Random(5)
    probes = spark.createDataFrame(
        [(rnd.choice(["hot", "a", "b", "zzz", None]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(-48, 24 * 45))) for _ in range(120)]
        + [("hot", dt.datetime(2024, 1, 1)), (None, None)],
        "k string, pt timestamp_ntz",
    )
    got = asof_lookup(probes, "k", "pt", facts, "k", ["t", "id"], ["v"], "m").select("k", "pt", F.col("m.id").alias("id"))
    fact_rows = facts.collect()
    expected = []
    for p in probes.collect():
        best = None
        for f in fact_rows:
            if p.k is not None and p.pt is not None and f.k == p.k and f.t <= p.pt:
                if best is None or (f.t, f.id) > (best.t, best.id):
                    best = f
        expected.append((p.k, p.pt, best.id if best else None))
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)


def test_trailing_stats_matches_brute_force(spark):
    df = _series(spark).filter(F.col("k").isNotNull())
    got = trailing_stats(df, "k", "t", "v", 7, "n7", "m7").select("k", "t", "n7", "m7").distinct().collect()
    rows = df.collect()
    for r in got:
        inside = [x for x in rows if x.k == r.k and r.t - dt.timedelta(days=7) <= x.t <= r.t]
        values = [x.v for x in inside if x.v is not None]
        assert r.n7 == len(inside)
        if values:
            assert abs(r.m7 - sum(values) / len(values)) < 1e-9
        else:
            assert r.m7 is None


def test_exact_percentiles_match_duckdb_quantile_cont(spark):
    df = _series(spark)
    got = {
        r.k: (r.q1, r.q3, r.n)
        for r in exact_percentiles(df, ["k"], "v", {"q1": 0.25, "q3": 0.75}, count_as="n").collect()
    }
    con = duckdb.connect()
    pdf = df.toPandas()
    con.register("s", pdf)
    for k, q1, q3, n in con.sql("select k, quantile_cont(v, 0.25), quantile_cont(v, 0.75), count(v) from s group by k").fetchall():
        if n:
            assert got[k] == (q1, q3, n)


def test_frame_operators_compose(spark):
    from scalehouse.config import Clock
    from scalehouse.operators import frames

    clock = Clock.of("2024-01-25 12:00:00")
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("a", "2024-01-02", " X ", "", 5), ("b", "2099-01-01", None, "N/A", 0), (None, "", "Y", "7", 101)],
        "id string, d string, cat string, slot string, n int",
    )
    typed = frames.cast_blank_as_null(df, {"d": "date"})
    out = frames.null_sentinels(frames.null_future(frames.normalize_category(typed, ["cat"]), ["d"], clock.today), ["slot"], ["N/A", ""])
    rows = {r.id: r for r in frames.fill_defaults(out, {"slot": "none"}).collect()}
    assert rows["b"].d is None and rows["a"].cat == " x " and rows[None].cat == "y"
    assert rows["a"].slot == "none" and rows["b"].slot == "none" and rows[None].slot == "7"
    assert [r.id for r in frames.filter_range(frames.require_not_null(df, ["id"]), {"n": (1, 100)}).collect()] == ["a"]
    renamed = frames.project_rename(df, {"n": "count", "id": "key"})
    assert renamed.columns == ["count", "key"]


def test_frame_screens_match_the_fact_stages(spark):
    from collections import Counter as C

    from scalehouse.config import Clock
    from scalehouse.operators import frames
    from scalehouse.plans import gold as G
    from scalehouse.plans import series as S
    from scalehouse.plans.layers import Layers

    from .conftest import data_dir

    layers = Layers.from_raw(spark, data_dir("sf0.01"))
    owned = G.owned_readings(layers.silver_readings)
    counts = {(r.owner_id, r.week_start_date): r.num_weighins for r in frames.weekly_counts(owned, "owner_id", "created_at").collect()}
    stats = {(r.customer_id, r.week_start_date): r.num_weighins for r in S.weekly_weight_stats(layers.silver_readings).collect()}
    assert counts == stats
    weekly = frames.filter_weekly_outliers(owned, "owner_id", "created_at", "weight_kg")
    assert C(weekly.collect()) == C(G.weekly_survivors(owned).collect())
    assert frames.filter_weekly_outliers(owned, "owner_id", "created_at", "weight_kg", tolerance=1e-9).count() >= weekly.count()
    kept = frames.filter_iqr_outliers(weekly, "owner_id", "weight_kg")
    assert C(kept.collect()) == C(G.kept_readings(owned).collect())
    fenced = frames.attach_quartiles(weekly, "owner_id", "weight_kg")
    assert {"q1", "q3", "iqr", "lower_bound", "upper_bound"} <= set(fenced.columns) and fenced.count() == weekly.count()
    numbered = frames.sequence_number(
        layers.silver_readings.filter("created_at is not null").select(
            F.col("id").alias("weighin_id"), F.col("owner_id").alias("customer_id"), F.col("created_at").alias("weighin_date")
        ),
        "customer_id",
        ["weighin_date", "weighin_id"],
    )
    assert C(numbered.collect()) == C(S.weighin_sequence_numbers(layers.silver_readings).collect())

    clock = Clock.of("2024-01-25 12:00:00")
    # Made-up rows for the test.
    dates = spark.createDataFrame([("a", "2024-01-25 00:00:00"), ("b", "2024-01-25 09:00:00"), ("c", None)], "id string, t string")
    typed = frames.cast_columns(dates, {"t": "timestamp_ntz"})
    assert sorted(r.id for r in frames.filter_not_future(typed, ["t"], clock.midnight).collect()) == ["a"]
    assert sorted(r.id for r in frames.filter_null_or_not_future(typed, ["t"], clock.midnight).collect()) == ["a", "c"]

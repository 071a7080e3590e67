"""The fact stays exact when one shared account holds a third of all readings."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import numpy as np
import pandas as pd

from scalehouse.config import Clock
from scalehouse.plans import bronze as B
from scalehouse.plans import gold as G
from scalehouse.plans import silver as S
from scalehouse.sources.schemas import RAW_WEIGHINS


def _documents():
    """Made-up weigh-in documents: a hot account with a third of the readings, many small ones."""
    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    docs = []
    for i in range(1800):
        owner = "clinic" if i % 3 == 0 else f"c{rnd.randrange(40)}"
        created = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 90))
        weight = round(rnd.uniform(60, 90) + (40 if rnd.random() < 0.02 else 0), 3) + rnd.random() * 1e-4
        docs.append(
            {
                "_id": {"$oid": f"w{i:05d}"},
                "owner_id": owner,
                "age": 40,
                "height": 170,
                "createdAt": {"$date": created.isoformat(timespec="milliseconds") + "Z"},
                "weightkg": weight,
                "skeletalMuscleKg": round(rnd.uniform(25, 40), 2),
                "bodyFatPercent": round(rnd.uniform(10, 40), 2),
            }
        )
    return docs


def _expected(docs):
    df = pd.DataFrame(
        {
            "owner": [d["owner_id"] for d in docs],
            "t": [pd.Timestamp(d["createdAt"]["$date"][:-1]) for d in docs],
            "id": [d["_id"]["$oid"] for d in docs],
            "w": [d["weightkg"] for d in docs],
            "m": [d["skeletalMuscleKg"] for d in docs],
            "f": [d["bodyFatPercent"] for d in docs],
        }
    )
    df["week"] = (df["t"] - pd.to_timedelta(df["t"].dt.weekday, unit="D")).dt.normalize()
    g = df.groupby(["owner", "week"])["w"]
    df = df[(df["w"] - g.transform("mean")).abs() <= 1.5 * g.transform(lambda s: s.std(ddof=1))]
    q = df.groupby("owner")["w"].quantile([0.25, 0.75]).unstack()
    df = df.join(q, on="owner")
    iqr = df[0.75] - df[0.25]
    df = df[(df["w"] >= df[0.25] - iqr) & (df["w"] <= df[0.75] + iqr)].sort_values(["owner", "t", "id"])
    prev_w = df.groupby("owner")["w"].shift()
    return Counter(
        (o, t.to_pydatetime(), w, round(0.0 if np.isnan(pw) else w - pw, 9))
        for o, t, w, pw in zip(df["owner"], df["t"], df["w"], prev_w)
    )


def test_fact_with_hot_account_matches_pandas(spark):
    docs = _documents()
    emitted = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(d["_id"]["$oid"], json.dumps(d), emitted) for d in docs], RAW_WEIGHINS).repartition(6)
    silver = S.silver_weighins(B.bronze_weighins(raw), Clock.of("2024-12-31 00:00:00"))
    fact = Counter(
        (r.customer_id, r.weighin_date, r.weight_kg, round(r.weight_change, 9)) for r in G.gold_fact_weighins(silver).collect()
    )
    assert fact == _expected(docs)
    assert sum(n for k, n in fact.items() if k[0] == "clinic") > 300

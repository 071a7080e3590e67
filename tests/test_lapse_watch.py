"""A lapse watch that keeps running: open spells, late weigh-ins and a restart."""

from __future__ import annotations

import datetime as dt
import json

from scalehouse.config import Clock
from scalehouse.sources.schemas import RAW_WEIGHINS
from scalehouse.streaming.weighins import start_lapse_watch, weighin_lapses

CLOCK = Clock.of("2024-03-01 00:00:00")


def land(spark, folder, *days):
    """Made-up documents of one customer, one for each date."""
    rows = []
    for day in days:
        document = {"_id": {"$oid": f"id-{day}"}, "owner_id": "ann", "createdAt": {"$date": f"{day}T00:00:00.000Z"}, "age": 40, "height": 170, "weightkg": 70.5}
        rows.append((f"sync-{day}", json.dumps(document), dt.datetime(2024, 3, 1)))
    spark.createDataFrame(rows, RAW_WEIGHINS).coalesce(1).write.mode("append").parquet(folder)


def test_running_watch_corrects_spells(spark, scratch_dir):
    landing, times, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "times", "checkpoint"))

    def spells():
        return sorted((r.last_weighin.day, r.next_weighin and r.next_weighin.day, r.silent_days) for r in weighin_lapses(spark, times, CLOCK).collect())

    land(spark, landing, "2024-01-01", "2024-01-31")
    watch = start_lapse_watch(spark, landing, times, checkpoint, CLOCK, every="1 second")
    try:
        watch.processAllAvailable()
        assert spells() == [(1, 31, 30.0), (31, None, 30.0)]
        land(spark, landing, "2024-01-16")
        watch.processAllAvailable()
        assert watch.isActive
        assert spells() == [(1, 16, 15.0), (16, 31, 15.0), (31, None, 30.0)]
    finally:
        watch.stop()

    land(spark, landing, "2024-02-20")
    start_lapse_watch(spark, landing, times, checkpoint, CLOCK).awaitTermination()
    assert spells() == [(1, 16, 15.0), (16, 31, 15.0), (31, 20, 20.0)]

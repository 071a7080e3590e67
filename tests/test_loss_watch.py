"""The alert report over stored readings."""

from __future__ import annotations

import datetime as dt

from scalehouse.streaming.weighins import rapid_losses


def test_report_screens_stored_readings_once(spark, scratch_dir):
    # made-up readings: three a week, 80 kg for two weeks and then 74 kg
    days = [dt.datetime(2024, 1, day) for day in (1, 2, 3, 8, 9, 10, 15, 16, 17, 22, 23, 24)]
    rows = [("ann", day, f"id-{day.day}", 80.0 if day.day < 15 else 74.0, 30.0, 25.0) for day in days]
    schema = "owner_id string, created_at timestamp_ntz, id string, weight_kg double, skeletal_muscle_kg double, body_fat_percent double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/readings")
    alerts = rapid_losses(spark, f"{scratch_dir}/readings")
    # what is left to do starts from the screened readings
    assert alerts.inputFiles() == []
    assert [tuple(r) for r in alerts.collect()] == [("ann", days[6], days[-1], 7.5)]

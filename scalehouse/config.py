"""Run-wide settings: the job clock and where tables and checkpoints live.

Every rule that compares with "today" or "now" reads one ``Clock``, created
once per job, so all tables of a rebuild agree on what counts as future.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "scalehouse.as_of"
WAREHOUSE_CONF = "scalehouse.warehouse.dir"


@dataclass(frozen=True)
class Clock:
    """A zone-less point in time that stands for 'now' in a job.

    ``now`` is the full timestamp; ``today`` its date; ``midnight`` the start
    of that date, used where a timestamp is compared with the current date.
    """

    as_of: dt.datetime

    @staticmethod
    def of(value: "Clock | dt.datetime | dt.date | str | None" = None) -> "Clock":
        if isinstance(value, Clock):
            return value
        if value is None:
            value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        elif isinstance(value, str):
            value = dt.datetime.fromisoformat(value.replace("Z", ""))
        elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
            value = dt.datetime.combine(value, dt.time())
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return Clock(value)

    @property
    def now(self) -> Column:
        return F.lit(self.as_of.isoformat(sep=" ")).cast("timestamp_ntz")

    @property
    def today(self) -> Column:
        return F.lit(self.as_of.date().isoformat()).cast("date")

    @property
    def midnight(self) -> Column:
        return F.lit(self.as_of.date().isoformat()).cast("timestamp_ntz")


def job_clock(spark: SparkSession, as_of: "Clock | dt.datetime | str | None" = None) -> Clock:
    """The clock for one job: an explicit value, else the session setting, else now."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or None
    return Clock.of(as_of)


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they write.

    ``scalehouse.warehouse.dir`` wins; otherwise the session's SQL warehouse
    directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scalehouse"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set under the warehouse only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{warehouse_root(spark)}/_checkpoints"
    if not spark.sparkContext.master.startswith("local") and not spark.conf.get(WAREHOUSE_CONF, None):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_id() -> str:
    """A sortable, unique name for the outputs of one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"

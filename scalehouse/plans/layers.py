"""Lazily built bronze, silver and gold DataFrames over one set of inputs.

``Layers`` gives every table of the warehouse by name, computed from the
landing tables under one clock. Nothing runs until a table is used; a table
used twice in one job is planned from the same DataFrame. ``Layers.stored``
instead reads the layers below from the tables a previous job published.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Clock, checkpoint_root, job_clock
from ..sources.tables import read_raw, read_table
from . import bronze as B
from . import gold as G
from . import silver as S

BRONZE_TABLES = [
    "bronze_customer",
    "bronze_customer_meal_plan",
    "bronze_customer_medicines_prescriptions",
    "bronze_customer_objectives",
    "bronze_meal_plans",
    "bronze_medicines",
    "bronze_objectives",
    "bronze_weighins",
]
SILVER_TABLES = [
    "silver_customer",
    "silver_customer_meal_plan",
    "silver_customer_medicines_prescriptions",
    "silver_customer_objectives",
    "silver_meal_plans",
    "silver_medicines",
    "silver_objectives",
    "silver_weighins",
]
GOLD_TABLES = [
    "gold_dim_customer",
    "gold_dim_meal_plan",
    "gold_dim_medicines",
    "gold_dim_objectives",
    "gold_fact_weighins",
]
LAYER_TABLES = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
LANDING_TABLES = [*B.BRONZE_COPIES, "raw_weighins"]
BRONZE_FOR_LANDING = {**B.BRONZE_COPIES, "raw_weighins": "bronze_weighins"}


class Layers:
    """Warehouse tables over one source of inputs and one clock."""

    def __init__(
        self,
        spark: SparkSession,
        clock: Clock,
        raw_root: str | None = None,
        stored_root: str | None = None,
        read_stored_from: str | None = None,
        synced_until: Clock | None = None,
    ):
        self.spark = spark
        self.clock = clock
        self.raw_root = raw_root
        self.stored_root = stored_root
        # Layer whose tables (and those above it) are computed; lower ones are read.
        self.read_stored_from = read_stored_from
        # Leaves out weigh-ins that were synced later.
        self.synced_until = synced_until

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_root: str, as_of=None) -> "Layers":
        return cls(spark, job_clock(spark, as_of), raw_root=raw_root)

    @classmethod
    def stored(
        cls, spark: SparkSession, warehouse_root: str, compute_layer: str, as_of=None, raw_root: str | None = None
    ) -> "Layers":
        """Compute ``compute_layer`` from the stored tables of the layer below."""
        clock = job_clock(spark, as_of)
        return cls(spark, clock, raw_root=raw_root, stored_root=warehouse_root, read_stored_from=compute_layer)

    def _stored(self, layer: str) -> bool:
        order = ["bronze", "silver", "gold"]
        return self.read_stored_from is not None and order.index(layer) < order.index(self.read_stored_from)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def raw(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, self.raw_root, name)
        if name == "raw_weighins" and self.synced_until:
            rows = rows.where(F.col("_airbyte_emitted_at") <= F.lit(self.synced_until.as_of.replace(tzinfo=dt.timezone.utc)))
        return rows

    # --- bronze ------------------------------------------------------------

    def _bronze(self, name: str, landing: str) -> DataFrame:
        if self._stored("bronze"):
            return read_table(self.spark, self.stored_root, "bronze", name)
        if name == "bronze_weighins":
            return B.bronze_weighins(self.raw(landing))
        return B.snapshot(self.raw(landing), landing)

    @cached_property
    def bronze_customer(self) -> DataFrame:
        return self._bronze("bronze_customer", "customer_raw")

    @cached_property
    def bronze_customer_meal_plan(self) -> DataFrame:
        return self._bronze("bronze_customer_meal_plan", "customer_meal_plan")

    @cached_property
    def bronze_customer_medicines_prescriptions(self) -> DataFrame:
        return self._bronze("bronze_customer_medicines_prescriptions", "customer_medicines_prescriptions")

    @cached_property
    def bronze_customer_objectives(self) -> DataFrame:
        return self._bronze("bronze_customer_objectives", "customer_objectives")

    @cached_property
    def bronze_meal_plans(self) -> DataFrame:
        return self._bronze("bronze_meal_plans", "meal_plans")

    @cached_property
    def bronze_medicines(self) -> DataFrame:
        return self._bronze("bronze_medicines", "medicines")

    @cached_property
    def bronze_objectives(self) -> DataFrame:
        return self._bronze("bronze_objectives", "objectives")

    @cached_property
    def bronze_weighins(self) -> DataFrame:
        return self._bronze("bronze_weighins", "raw_weighins")

    def bronze_for(self, landing: str) -> DataFrame:
        return self.table(BRONZE_FOR_LANDING[landing])

    def bronze_rows_for(self, landing: str) -> DataFrame:
        """The bronze rows of a landing table, weigh-ins limited to the analytics columns."""
        return self.bronze_readings if landing == "raw_weighins" else self.bronze_for(landing)

    # --- silver ------------------------------------------------------------

    def _silver(self, name: str) -> DataFrame:
        if self._stored("silver"):
            return read_table(self.spark, self.stored_root, "silver", name)
        spec = S.SILVER_BY_NAME[name]
        return spec.build(self.bronze_for(spec.landing), self.clock)

    @cached_property
    def silver_customer(self) -> DataFrame:
        return self._silver("silver_customer")

    @cached_property
    def silver_customer_meal_plan(self) -> DataFrame:
        return self._silver("silver_customer_meal_plan")

    @cached_property
    def silver_customer_medicines_prescriptions(self) -> DataFrame:
        return self._silver("silver_customer_medicines_prescriptions")

    @cached_property
    def silver_customer_objectives(self) -> DataFrame:
        return self._silver("silver_customer_objectives")

    @cached_property
    def silver_meal_plans(self) -> DataFrame:
        return self._silver("silver_meal_plans")

    @cached_property
    def silver_medicines(self) -> DataFrame:
        return self._silver("silver_medicines")

    @cached_property
    def silver_objectives(self) -> DataFrame:
        return self._silver("silver_objectives")

    @cached_property
    def silver_weighins(self) -> DataFrame:
        return self._silver("silver_weighins")

    # --- narrow weigh-in readings for analytics ------------------------------

    @cached_property
    def bronze_readings(self) -> DataFrame:
        """Bronze weigh-ins limited to the columns analytics read."""
        if self._stored("bronze"):
            return self.bronze_weighins.select(*B.READING_COLUMNS)
        return B.shred_weighins(self.raw("raw_weighins"), columns=B.READING_COLUMNS)

    @cached_property
    def silver_readings(self) -> DataFrame:
        """Silver weigh-ins limited to the columns analytics read."""
        if self._stored("silver"):
            return self.silver_weighins.select(*B.READING_COLUMNS)
        return S.silver_weighins(self.bronze_readings, self.clock)

    # --- gold --------------------------------------------------------------

    @cached_property
    def gold_dim_customer(self) -> DataFrame:
        return G.gold_dim_customer(self.silver_customer)

    @cached_property
    def gold_dim_meal_plan(self) -> DataFrame:
        return G.gold_dim_meal_plan(self.silver_meal_plans, self.silver_customer_meal_plan)

    @cached_property
    def gold_dim_medicines(self) -> DataFrame:
        return G.gold_dim_medicines(self.silver_medicines, self.silver_customer_medicines_prescriptions)

    @cached_property
    def gold_dim_objectives(self) -> DataFrame:
        return G.gold_dim_objectives(self.silver_objectives, self.silver_customer_objectives)

    @cached_property
    def owned_readings(self) -> DataFrame:
        """Silver readings with an owner and a time, in six columns.

        The fact joins these readings with several of their own aggregates,
        so a plan reads them once per branch. From stored Parquet that is a
        cheap column-pruned scan; from landing documents each scan would parse
        the JSON again, so the readings are checkpointed once (to the shared
        checkpoint folder) and every branch reads the checkpoint. The
        checkpoint keeps the scan's partitions and row order.
        """
        owned = G.owned_readings(self.silver_readings)
        if self._stored("silver"):
            return owned
        checkpoint_root(self.spark)
        return owned.checkpoint(eager=True)

    @cached_property
    def fact_with_ids(self) -> DataFrame:
        """The fact with weigh-in ids. Reports look it up several times (as-of
        lookups, counts, first and last readings), so when it is computed from
        landing documents it is checkpointed once rather than recomputed per use."""
        fact = G.fact_from_owned(self.owned_readings)
        if self._stored("silver"):
            return fact
        return fact.checkpoint(eager=True)

    @cached_property
    def gold_fact_weighins(self) -> DataFrame:
        return self.fact_with_ids.select(*G.FACT_COLUMNS)

    @cached_property
    def weekly_survivors(self) -> DataFrame:
        return G.weekly_survivors(self.owned_readings)

"""Bronze layer: landing tables as they arrived, plus typed weigh-in documents.

The seven relational landing tables are copied unchanged (every row and
column, repeats and NULLs included). Weigh-in documents are shredded into
the 107 typed columns of ``WEIGHIN_FIELDS``; nothing is filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import shred_json
from ..sources.schemas import RAW_SCHEMAS, WEIGHIN_FIELDS, WEIGHIN_SUMMARY_COLUMNS

# Landing table -> bronze table, for the seven plain copies.
BRONZE_COPIES = {
    "customer_raw": "bronze_customer",
    "customer_meal_plan": "bronze_customer_meal_plan",
    "customer_medicines_prescriptions": "bronze_customer_medicines_prescriptions",
    "customer_objectives": "bronze_customer_objectives",
    "meal_plans": "bronze_meal_plans",
    "medicines": "bronze_medicines",
    "objectives": "bronze_objectives",
}

# Sync metadata carried next to the shredded columns for lateness and
# re-emission jobs; the bronze table itself holds only the 107 columns.
SYNC_COLUMNS = ("_airbyte_ab_id", "_airbyte_emitted_at")


def snapshot(raw: DataFrame, landing_table: str | None = None) -> DataFrame:
    """Every row and column unchanged, in the declared landing order."""
    columns = RAW_SCHEMAS[landing_table].fieldNames() if landing_table else raw.columns
    return raw.select(*[F.col(f"`{c}`") for c in columns])


# The weigh-in columns the analytics and models read: the summary columns
# plus the water, bone and protein measures used by the body-fat model.
READING_COLUMNS = [*WEIGHIN_SUMMARY_COLUMNS, "moisture_percent", "body_water_kg", "bone_mass", "protein_percent"]


def shred_weighins(raw_weighins: DataFrame, with_sync: bool = False, columns=None, keep=()) -> DataFrame:
    """One typed row per synced document; fails on malformed JSON or bad values.

    ``columns`` limits the shred to those weigh-in columns (all 107 by
    default); a narrow shred keeps plans small for jobs that read few fields.
    ``keep`` names further columns of the input to carry along.
    """
    keep = [*SYNC_COLUMNS, *keep] if with_sync else list(keep)
    fields = WEIGHIN_FIELDS if columns is None else [f for f in WEIGHIN_FIELDS if f[1] in set(columns)]
    return shred_json(raw_weighins, "_airbyte_data", fields, keep=keep)


def bronze_weighins(raw_weighins: DataFrame) -> DataFrame:
    """The 107-column bronze weigh-in table."""
    return shred_weighins(raw_weighins)


def summary(weighins: DataFrame) -> DataFrame:
    """The 20 commonly used weigh-in columns, in table order."""
    return weighins.select(*WEIGHIN_SUMMARY_COLUMNS)

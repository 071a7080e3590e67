"""Gold layer: published dimensions and the trustworthy weigh-in fact.

The fact keeps a weigh-in when it survives two screens, then measures change
since the previous kept weigh-in of the same customer:

1. weekly: within 1.5 sample deviations of the customer's mean weight for
   that Monday week (a NULL weight, or a week with under two weights, drops
   the reading);
2. IQR: inside the customer's fences q1 - iqr and q3 + iqr, from exact
   interpolated quartiles of the weekly survivors.

Every stage is keyed by customer; none uses a window over a customer's whole
history (see ``operators.outliers`` and ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_catalogue
from ..operators.outliers import iqr_filter, weekly_filter
from ..operators import frames

c = F.col

MEASURES = ["weight_kg", "skeletal_muscle_kg", "body_fat_percent"]
# Kept readings of one customer are ordered by time, then weigh-in id; the
# measures only break ties between otherwise identical repeats.
FACT_ORDER = ["created_at", "id", *MEASURES]

FACT_COLUMNS = [
    "customer_id",
    "weighin_date",
    "weight_kg",
    "skeletal_muscle_kg",
    "body_fat_percent",
    "weight_change",
    "skeletal_muscle_change",
    "weight_pct_change",
    "body_fat_pct_change",
]


def gold_dim_customer(silver_customer: DataFrame) -> DataFrame:
    return silver_customer.select(
        "customer_id",
        "customer_gender",
        "customer_birth_date",
        "customer_height",
        c("origin_channel_group").alias("customer_origin_channel_group"),
        "is_active",
        "is_active_paid",
        c("age").alias("customer_age"),
    )


def gold_dim_meal_plan(silver_meal_plans: DataFrame, silver_customer_meal_plan: DataFrame) -> DataFrame:
    plans = silver_meal_plans.select(
        "meal_plan_id", c("name").alias("meal_plan_name"), c("group_name").alias("meal_plan_group")
    )
    return join_catalogue(silver_customer_meal_plan, plans, "meal_plan_id").select(
        "meal_plan_id",
        "meal_plan_name",
        "meal_plan_group",
        "customer_id",
        "restrictions_vegan",
        "restrictions_gluten",
        "restrictions_lactose",
        "restrictions_ovolacto",
        "restrictions_high_fod_maps",
        "start_date",
        "end_date",
    )


def gold_dim_medicines(silver_medicines: DataFrame, silver_prescriptions: DataFrame) -> DataFrame:
    medicines = silver_medicines.select(
        "medicine_id",
        c("name").alias("medicine_name"),
        c("tipo").alias("medicine_type"),
        c("label").alias("medicine_label"),
    )
    return join_catalogue(silver_prescriptions, medicines, "medicine_id").select(
        "medicine_id", "medicine_name", "medicine_type", "medicine_label", "customer_id", "description", "dosage"
    )


def gold_dim_objectives(silver_objectives: DataFrame, silver_customer_objectives: DataFrame) -> DataFrame:
    """Assignments hold the catalogue id in ``objective``; a key or name there matches nothing."""
    catalogue = silver_objectives.select(
        c("objectives_id").alias("objective"), "objectives_id", c("description").alias("catalogue_description"), "tipo"
    )
    return join_catalogue(silver_customer_objectives, catalogue, "objective").select(
        "objectives_id",
        c("catalogue_description").alias("description"),
        "tipo",
        "customer_id",
        "start_date",
        "updated_at",
    )


def owned_readings(silver_weighins: DataFrame) -> DataFrame:
    """The readings the fact considers: an owner and a creation time, six columns."""
    return silver_weighins.filter(c("owner_id").isNotNull() & c("created_at").isNotNull()).select(
        "owner_id", "created_at", "id", *MEASURES
    )


def weekly_survivors(owned: DataFrame) -> DataFrame:
    """Owned readings kept by the weekly deviation screen."""
    return weekly_filter(owned, "owner_id", "created_at", "weight_kg")


def kept_readings(owned: DataFrame) -> DataFrame:
    """Owned readings kept by both screens."""
    return iqr_filter(weekly_survivors(owned), "owner_id", "weight_kg")


def fact_with_ids(silver_weighins: DataFrame) -> DataFrame:
    """The fact rows plus ``weighin_id``, which orders ties between equal times."""
    return fact_from_owned(owned_readings(silver_weighins))


def fact_from_owned(owned: DataFrame) -> DataFrame:
    """The fact (with ``weighin_id``) from the owned readings of ``owned_readings``."""
    kept = frames.with_previous(kept_readings(owned), "owner_id", FACT_ORDER, MEASURES)
    deltas = frames.lag_delta(
        kept, "owner_id", FACT_ORDER, {"weight_kg": "weight_change", "skeletal_muscle_kg": "skeletal_muscle_change"}
    )
    changes = frames.lag_pct_change(
        deltas, "owner_id", FACT_ORDER, {"weight_kg": "weight_pct_change", "body_fat_percent": "body_fat_pct_change"}
    )
    return changes.select(
        c("owner_id").alias("customer_id"),
        c("created_at").alias("weighin_date"),
        *MEASURES,
        "weight_change",
        "skeletal_muscle_change",
        "weight_pct_change",
        "body_fat_pct_change",
        c("id").alias("weighin_id"),
    )


def gold_fact_weighins(silver_weighins: DataFrame) -> DataFrame:
    return fact_with_ids(silver_weighins).select(*FACT_COLUMNS)

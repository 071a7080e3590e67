"""Silver layer: typed, cleaned and validated tables.

Each table is built in two steps: ``typed_*`` casts and cleans every bronze
row, and ``*_rules`` lists the checks a row must pass. ``build`` keeps the
rows passing all checks; the quarantine job reports the others with the
first check they fail, from the same rule lists.

Conventions: ``''`` becomes NULL before a date, timestamp, number or flag
cast; a value that still does not cast fails the job. "Future" means later
than the clock's midnight for timestamps compared with the current date,
later than today for dates, and later than ``as_of`` only for the customer
creation time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Clock
from ..functions.casts import cast_blank_as_null
from ..functions.cleaning import (
    PLACEHOLDER_DESCRIPTIONS,
    PLACEHOLDER_DOSAGES,
    UNKNOWN_STAFF,
    age_years,
    fill_default,
    normalize_category,
    null_after,
    null_placeholders,
    presence_status,
)
from ..operators.rules import (
    Rule,
    keep_valid,
    require_in_range,
    require_not_after,
    require_not_null,
    require_null_or_not_after,
)
from ..operators.sequence import dedupe_latest
from ..sources.schemas import WEIGHIN_COLUMNS

c = F.col
TS = "timestamp_ntz"

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_gender",
    "customer_height",
    "customer_birth_date",
    "age",
    "origin_channel_group",
    "customer_plan",
    "active_plan",
    "is_active",
    "is_active_paid",
    "first_start_date",
    "acquired_date",
    "first_payment_date",
    "last_charge_paid_date",
    "churn_date",
    "customer_created_at",
    "churn_status",
    "customer_doctor",
    "customer_nutritionist",
    "customer_besci",
    "customer_in_onboarding",
]

RESTRICTIONS = {
    "restrictions_vegan": "restrictions_vegan",
    "restrictions_gluten": "restrictions_gluten",
    "restrictions_lactose": "restrictions_lactose",
    "restrictions_ovolacto": "restrictions_ovolacto",
    "restrictions_highFodMaps": "restrictions_high_fod_maps",
}


# --- customers -------------------------------------------------------------


def typed_customer(bronze: DataFrame, clock: Clock) -> DataFrame:
    """Cast and clean customer versions, before deduplication.

    Age and churn status read the raw birth and churn dates, before future
    dates are nulled, so a future churn date still marks a churned customer.
    """
    birth = cast_blank_as_null(c("customerBirthDate"), "date")
    churn = cast_blank_as_null(c("churnDate"), "date")

    def past_date(name: str) -> Column:
        return null_after(cast_blank_as_null(c(name), "date"), clock.today)

    return bronze.select(
        c("CustomerId").cast("string").alias("customer_id"),
        normalize_category(c("customerGender")).alias("customer_gender"),
        cast_blank_as_null(c("customerHeight"), "double").alias("customer_height"),
        null_after(birth, clock.today).alias("customer_birth_date"),
        age_years(birth, clock.today).alias("age"),
        normalize_category(c("originChannelGroup")).alias("origin_channel_group"),
        normalize_category(c("customerPlan")).alias("customer_plan"),
        fill_default(c("activePlan").cast("string"), "false").alias("active_plan"),
        c("isActive").cast("boolean").alias("is_active"),
        c("isActivePaid").cast("boolean").alias("is_active_paid"),
        past_date("firstStartDate").alias("first_start_date"),
        past_date("acquiredDate").alias("acquired_date"),
        past_date("firstPaymentDate").alias("first_payment_date"),
        past_date("lastChargePaidDate").alias("last_charge_paid_date"),
        null_after(churn, clock.today).alias("churn_date"),
        null_after(cast_blank_as_null(c("customerCreatedAt"), TS), clock.now).alias("customer_created_at"),
        presence_status(churn).alias("churn_status"),
        fill_default(c("customerDoctor").cast("string"), UNKNOWN_STAFF).alias("customer_doctor"),
        fill_default(c("customerNutritionist").cast("string"), UNKNOWN_STAFF).alias("customer_nutritionist"),
        fill_default(c("customerBesci").cast("string"), UNKNOWN_STAFF).alias("customer_besci"),
        fill_default(cast_blank_as_null(c("customerInOnboarding"), "boolean"), False).alias(
            "customer_in_onboarding"
        ),
    )


def customer_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [require_not_null("missing_id", c("customer_id"))]


def customer_version_order() -> list[Column]:
    """Newest version first: greatest creation time with NULL first (a blank or
    future creation wins), then the remaining columns ascending, NULLs last,
    so the winner does not depend on row order or partitioning."""
    rest = [c(n).asc_nulls_last() for n in CUSTOMER_COLUMNS if n not in ("customer_id", "customer_created_at")]
    return [c("customer_created_at").desc_nulls_first(), *rest]


def silver_customer(bronze: DataFrame, clock: Clock) -> DataFrame:
    typed = typed_customer(bronze, clock)
    valid = keep_valid(typed, customer_rules(typed, clock))
    return dedupe_latest(valid, ["customer_id"], customer_version_order()).select(*CUSTOMER_COLUMNS)


# --- assignments -----------------------------------------------------------


def typed_customer_meal_plan(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").alias("customer_meal_plan_id"),
        c("customerId").alias("customer_id"),
        c("staffId").alias("staff_id"),
        c("mealPlanId").alias("meal_plan_id"),
        cast_blank_as_null(c("createdAt"), TS).alias("created_at"),
        cast_blank_as_null(c("startDate"), TS).alias("start_date"),
        cast_blank_as_null(c("endDate"), TS).alias("end_date"),
        *[fill_default(c(raw).cast("boolean"), False).alias(out) for raw, out in RESTRICTIONS.items()],
    )


def customer_meal_plan_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [
        require_not_null("missing_id", c("customer_meal_plan_id")),
        require_not_null("missing_customer", c("customer_id")),
        require_not_null("missing_created", c("created_at")),
        require_not_after("future_created", c("created_at"), clock.midnight),
        require_null_or_not_after("future_start", c("start_date"), clock.midnight),
        require_null_or_not_after("future_end", c("end_date"), clock.midnight),
    ]


def typed_customer_medicines_prescriptions(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").alias("customer_medicines_prescriptions_id"),
        c("customerId").alias("customer_id"),
        c("staffId").alias("staff_id"),
        c("medicineId").alias("medicine_id"),
        null_placeholders(c("description"), PLACEHOLDER_DESCRIPTIONS).alias("description"),
        c("dosage").alias("dosage"),
        cast_blank_as_null(c("createdAt"), TS).alias("created_at"),
        cast_blank_as_null(c("updatedAt"), TS).alias("updated_at"),
    )


def customer_medicines_prescriptions_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [
        require_not_null("missing_id", c("customer_medicines_prescriptions_id")),
        require_not_null("missing_customer", c("customer_id")),
        require_not_null("missing_created", c("created_at")),
        require_not_after("future_created", c("created_at"), clock.midnight),
        require_null_or_not_after("future_updated", c("updated_at"), clock.midnight),
    ]


def typed_customer_objectives(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").alias("customer_objectives_id"),
        c("customerId").alias("customer_id"),
        c("staffId").alias("staff_id"),
        c("objective").alias("objective"),
        null_after(cast_blank_as_null(c("startDate"), TS), clock.midnight).alias("start_date"),
        null_after(cast_blank_as_null(c("updatedAt"), TS), clock.midnight).alias("updated_at"),
        cast_blank_as_null(c("createdAt"), TS).alias("created_at"),
    )


def customer_objectives_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [
        require_not_null("missing_id", c("customer_objectives_id")),
        require_not_null("missing_customer", c("customer_id")),
        require_not_null("missing_created", c("created_at")),
        require_not_after("future_created", c("created_at"), clock.midnight),
    ]


# --- catalogues ------------------------------------------------------------


def typed_meal_plans(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").alias("meal_plan_id"),
        c("name").alias("name"),
        c("group").alias("group_name"),
        cast_blank_as_null(c("createdAt"), TS).alias("created_at"),
    )


def meal_plans_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [
        require_not_null("missing_id", c("meal_plan_id")),
        require_not_null("missing_name", c("name")),
        require_not_null("missing_created", c("created_at")),
        require_not_after("future_created", c("created_at"), clock.midnight),
    ]


def typed_medicines(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").alias("medicine_id"),
        c("name").alias("name"),
        c("tipo").alias("tipo"),
        c("label").alias("label"),
        *[null_placeholders(c(f"dosages_{i}_"), PLACEHOLDER_DOSAGES).alias(f"dosage_{i}") for i in range(8)],
        null_after(cast_blank_as_null(c("deletedAt"), TS), clock.midnight).alias("deleted_at"),
    )


def medicines_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [require_not_null("missing_id", c("medicine_id")), require_not_null("missing_name", c("name"))]


def typed_objectives(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze.select(
        c("_id").cast("string").alias("objectives_id"),
        *[c(n).cast("string").alias(n) for n in ("key", "tipo", "entity", "display", "objective", "description")],
        c("displayUnit").cast("string").alias("display_unit"),
    )


def objectives_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    return [require_not_null("missing_id", c("objectives_id"))]


# --- weigh-ins -------------------------------------------------------------


def typed_weighins(bronze: DataFrame, clock: Clock) -> DataFrame:
    return bronze


def weighins_rules(typed: DataFrame, clock: Clock) -> list[Rule]:
    """Plausible readings: an id and creation time (a future creation stays),
    age 1-100 and height 50-300 cm, and no deletion after today."""
    return [
        require_not_null("missing_id", c("id")),
        require_not_null("missing_created", c("created_at")),
        require_in_range("age_out_of_range", c("age"), 1, 100),
        require_in_range("height_out_of_range", c("height"), 50, 300),
        require_null_or_not_after("future_deleted", c("deleted_at"), clock.midnight),
    ]


def silver_weighins(bronze: DataFrame, clock: Clock) -> DataFrame:
    """The plausible bronze rows with their weigh-in columns unchanged (all 107 for a full shred)."""
    return keep_valid(bronze, weighins_rules(bronze, clock)).select(*[n for n in WEIGHIN_COLUMNS if n in bronze.columns])


# --- registry --------------------------------------------------------------


@dataclass(frozen=True)
class SilverSpec:
    """How one landing table becomes one silver table."""

    landing: str
    silver: str
    typed: Callable[[DataFrame, Clock], DataFrame]
    rules: Callable[[DataFrame, Clock], list[Rule]]
    record_id: str

    def build(self, bronze: DataFrame, clock: Clock) -> DataFrame:
        if self.silver == "silver_customer":
            return silver_customer(bronze, clock)
        if self.silver == "silver_weighins":
            return silver_weighins(bronze, clock)
        typed = self.typed(bronze, clock)
        return keep_valid(typed, self.rules(typed, clock))


SILVER_SPECS: list[SilverSpec] = [
    SilverSpec("customer_raw", "silver_customer", typed_customer, customer_rules, "customer_id"),
    SilverSpec(
        "customer_meal_plan",
        "silver_customer_meal_plan",
        typed_customer_meal_plan,
        customer_meal_plan_rules,
        "customer_meal_plan_id",
    ),
    SilverSpec(
        "customer_medicines_prescriptions",
        "silver_customer_medicines_prescriptions",
        typed_customer_medicines_prescriptions,
        customer_medicines_prescriptions_rules,
        "customer_medicines_prescriptions_id",
    ),
    SilverSpec(
        "customer_objectives",
        "silver_customer_objectives",
        typed_customer_objectives,
        customer_objectives_rules,
        "customer_objectives_id",
    ),
    SilverSpec("meal_plans", "silver_meal_plans", typed_meal_plans, meal_plans_rules, "meal_plan_id"),
    SilverSpec("medicines", "silver_medicines", typed_medicines, medicines_rules, "medicine_id"),
    SilverSpec("objectives", "silver_objectives", typed_objectives, objectives_rules, "objectives_id"),
    SilverSpec("raw_weighins", "silver_weighins", typed_weighins, weighins_rules, "id"),
]

SILVER_BY_NAME = {s.silver: s for s in SILVER_SPECS}
SILVER_BY_LANDING = {s.landing: s for s in SILVER_SPECS}

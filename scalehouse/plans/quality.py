"""Data-quality reports: rejects, cast checks, reconciliation, keys and orphans."""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MICROS_PER_HOUR, ntz_micros, week_start
from ..functions.casts import blank_as_null, cast_blank_as_null, castable
from ..functions.cleaning import null_after
from ..functions.json import parse_text_fields, top_level_keys, unwrap_extended_json
from ..operators.rules import all_pass, rejected
from ..operators.sequence import bucketed_lag, bucketed_row_number
from ..sources.schemas import RAW_SCHEMAS, expected_json_keys
from .layers import LANDING_TABLES, Layers
from .silver import CUSTOMER_COLUMNS, SILVER_BY_LANDING

c = F.col


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def silver_rejects_quarantine(layers: Layers) -> DataFrame:
    """Every landing row a silver table drops, with the first rule it fails.

    Built from the same typed projections and rule lists as the silver
    tables, so rejected rows plus silver rows always add up to the input
    (customers also lose duplicate versions, which are not rejects).
    """
    frames = []
    for landing in LANDING_TABLES:
        spec = SILVER_BY_LANDING[landing]
        typed = spec.typed(layers.bronze_rows_for(landing), layers.clock)
        frames.append(
            rejected(typed, spec.rules(typed, layers.clock)).select(
                F.lit(landing).alias("source_table"), c(spec.record_id).cast("string").alias("record_id"), "rule"
            )
        )
    return _union(frames)


# Landing text columns the silver casts read: (table, column, target type).
CAST_COLUMNS = [
    ("customer_raw", "customerBirthDate", "date"),
    ("customer_raw", "firstStartDate", "date"),
    ("customer_raw", "acquiredDate", "date"),
    ("customer_raw", "firstPaymentDate", "date"),
    ("customer_raw", "lastChargePaidDate", "date"),
    ("customer_raw", "churnDate", "date"),
    ("customer_raw", "customerCreatedAt", "timestamp_ntz"),
    ("customer_raw", "customerHeight", "double"),
    ("customer_raw", "customerInOnboarding", "boolean"),
    ("customer_meal_plan", "createdAt", "timestamp_ntz"),
    ("customer_meal_plan", "startDate", "timestamp_ntz"),
    ("customer_meal_plan", "endDate", "timestamp_ntz"),
    ("customer_medicines_prescriptions", "createdAt", "timestamp_ntz"),
    ("customer_medicines_prescriptions", "updatedAt", "timestamp_ntz"),
    ("customer_objectives", "createdAt", "timestamp_ntz"),
    ("customer_objectives", "startDate", "timestamp_ntz"),
    ("customer_objectives", "updatedAt", "timestamp_ntz"),
    ("meal_plans", "createdAt", "timestamp_ntz"),
    ("medicines", "deletedAt", "timestamp_ntz"),
]


def raw_cast_validation(layers: Layers) -> DataFrame:
    """Distinct landing values that the silver casts would reject, with counts.

    Each table is scanned once: its checked columns are turned into
    (column, value) rows, filtered to the values that would fail, and counted.
    """
    frames = []
    for table in dict.fromkeys(t for t, _, _ in CAST_COLUMNS):
        checks = [(col, kind) for t, col, kind in CAST_COLUMNS if t == table]
        bad = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.when(blank_as_null(c(col)).isNotNull() & ~castable(c(col), kind), c(col)).alias("bad_value"),
                )
                for col, kind in checks
            ]
        )
        frames.append(
            layers.raw(table)
            .select(F.inline(bad))
            .filter(c("bad_value").isNotNull())
            .groupBy("column_name", "bad_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("source_table"), "column_name", "bad_value", "occurrences")
        )
    return _union(frames)


def layer_row_reconciliation(layers: Layers, stored_silver: Callable[[str], DataFrame]) -> DataFrame:
    """Row counts per landing table through bronze and silver, with rejects and dropped duplicates.

    ``layers`` reads stored bronze tables and ``stored_silver`` gives a stored silver table. Silver rows are counted as they lie in
    storage, while rejected and dropped rows follow from the bronze rows and the silver rules: a row lost on the way
    leaves the counts unequal. Each bronze table is scanned once.
    """
    frames = []
    for landing in LANDING_TABLES:
        spec = SILVER_BY_LANDING[landing]
        typed = spec.typed(layers.bronze_rows_for(landing), layers.clock)
        valid = all_pass(spec.rules(typed, layers.clock))
        raw_rows = layers.raw(landing).select(F.count(F.lit(1))).scalar()
        silver_rows = stored_silver(spec.silver).select(F.count(F.lit(1))).scalar()
        if landing == "customer_raw":
            deduplicated = F.count(F.when(valid, 1)) - F.count_distinct(F.when(valid, c("customer_id")))
        else:
            deduplicated = F.lit(0).cast("long")
        frames.append(
            typed.agg(
                F.lit(landing).alias("source_table"),
                raw_rows.alias("raw_rows"),
                F.count(F.lit(1)).alias("bronze_rows"),
                silver_rows.alias("silver_rows"),
                F.count(F.when(~valid, 1)).alias("rejected_rows"),
                deduplicated.alias("deduplicated_rows"),
            )
        )
    return _union(frames)


# Tables whose repeated ids multiply the rows of a join, with the id each is joined on.
JOIN_KEYS = {
    "silver_meal_plans": "meal_plan_id",
    "silver_medicines": "medicine_id",
    "silver_objectives": "objectives_id",
    "gold_dim_meal_plan": "customer_id",
    "gold_dim_medicines": "customer_id",
    "gold_dim_objectives": "customer_id",
}


def gold_key_duplicates(layers: Layers) -> DataFrame:
    """Ids found in two or more rows of a catalogue (its own id) or an assignment dimension (the customer's id)."""
    ids = _union([layers.table(t).select(F.lit(t).alias("table_name"), c(key).alias("id_value")) for t, key in JOIN_KEYS.items()])
    return (
        ids.filter(c("id_value").isNotNull())
        .groupBy("table_name", "id_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(c("occurrences") >= 2)
    )


def orphan_assignments(layers: Layers) -> DataFrame:
    """Silver assignments whose catalogue reference is NULL or matches no catalogue id."""
    plan_ids = layers.silver_meal_plans.select(c("meal_plan_id").alias("_ref")).distinct()
    medicine_ids = layers.silver_medicines.select(c("medicine_id").alias("_ref")).distinct()
    catalogue = layers.silver_objectives
    objective_ids = catalogue.select(c("objectives_id").alias("_ref")).distinct()
    objective_keys = (
        catalogue.filter(c("key").isNotNull()).select(c("key").alias("_ref"), F.lit(True).alias("_is_key")).distinct()
    )

    def orphans(df: DataFrame, source: str, id_col: str, ref_col: str, ids: DataFrame) -> DataFrame:
        return df.select(
            F.lit(source).alias("source_table"),
            c(id_col).alias("assignment_id"),
            "customer_id",
            c(ref_col).alias("_ref"),
        ).join(ids, "_ref", "left_anti")

    plans = orphans(layers.silver_customer_meal_plan, "customer_meal_plan", "customer_meal_plan_id", "meal_plan_id", plan_ids)
    meds = orphans(
        layers.silver_customer_medicines_prescriptions,
        "customer_medicines_prescriptions",
        "customer_medicines_prescriptions_id",
        "medicine_id",
        medicine_ids,
    )
    objs = orphans(layers.silver_customer_objectives, "customer_objectives", "customer_objectives_id", "objective", objective_ids)
    objs = objs.join(objective_keys, "_ref", "left").withColumn("matches_catalogue_key", F.coalesce(c("_is_key"), F.lit(False)))
    columns = ["source_table", "assignment_id", "customer_id", c("_ref").alias("catalogue_ref"), "matches_catalogue_key"]
    none = F.lit(None).cast("boolean").alias("matches_catalogue_key")
    return (
        plans.select("*", none)
        .select(*columns)
        .unionByName(meds.select("*", none).select(*columns))
        .unionByName(objs.select(*columns))
    )


def assignments_unknown_customer(layers: Layers) -> DataFrame:
    """Per assignment table and customer id missing from silver customers: row counts."""
    known = layers.silver_customer.select("customer_id")
    sources = {
        "customer_meal_plan": layers.silver_customer_meal_plan,
        "customer_medicines_prescriptions": layers.silver_customer_medicines_prescriptions,
        "customer_objectives": layers.silver_customer_objectives,
    }
    counts = _union(
        [
            df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source_table"), "customer_id", "rows")
            for name, df in sources.items()
        ]
    )
    return counts.join(known, "customer_id", "left_anti").select("source_table", "customer_id", "rows")


def weighins_unknown_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Kept readings whose owner is missing from the customer dimension, per owner."""
    per_owner = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("weighin_date").alias("first_weighin"),
        F.max("weighin_date").alias("last_weighin"),
    )
    return per_owner.join(dim_customer.select("customer_id"), "customer_id", "left_anti")


def weighin_json_key_audit(raw_weighins: DataFrame) -> DataFrame:
    """Top-level document keys the shred does not read, with document counts.

    ``close_match`` names the read key equal to it ignoring case, if any.
    """
    expected = expected_json_keys()
    by_lower = {}
    for key in expected:
        by_lower.setdefault(key.lower(), key)
    lookup = F.create_map(*[F.lit(x) for pair in by_lower.items() for x in pair])
    keys = raw_weighins.select(F.explode(top_level_keys(c("_airbyte_data"))).alias("json_key"))
    return (
        keys.filter(~c("json_key").isin(*expected))
        .groupBy("json_key")
        .agg(F.count(F.lit(1)).alias("documents"))
        .select("json_key", "documents", lookup[F.lower(c("json_key"))].alias("close_match"))
    )


def weighin_sync_reemissions(raw_weighins: DataFrame) -> DataFrame:
    """Documents synced more than once: emissions, record ids and distinct contents.

    Contents are compared by SHA-256 of the document text, so the shuffle
    carries 64 characters per row instead of the whole document.
    """
    doc_id = unwrap_extended_json(parse_text_fields(c("_airbyte_data"), ["_id"]).getField("_id"), "$oid")
    rows = raw_weighins.select(
        doc_id.alias("weighin_id"), "_airbyte_ab_id", F.sha2(c("_airbyte_data"), 256).alias("_digest"), "_airbyte_emitted_at"
    ).filter(c("weighin_id").isNotNull())
    return (
        rows.groupBy("weighin_id")
        .agg(
            F.count(F.lit(1)).alias("emissions"),
            F.count_distinct("_airbyte_ab_id").alias("record_ids"),
            F.count_distinct("_digest").alias("distinct_documents"),
            F.min("_airbyte_emitted_at").alias("first_emitted_at"),
            F.max("_airbyte_emitted_at").alias("last_emitted_at"),
        )
        .filter(c("emissions") >= 2)
    )


def customer_version_conflicts(layers: Layers) -> DataFrame:
    """Customers with several landing versions: counts and the winning creation time."""
    raw_cols = RAW_SCHEMAS["customer_raw"].fieldNames()
    created = null_after(cast_blank_as_null(c("customerCreatedAt"), "timestamp_ntz"), layers.clock.now)
    versions = layers.bronze_customer.filter(c("CustomerId").isNotNull()).select(
        c("CustomerId").alias("customer_id"), F.struct(*[c(f"`{n}`") for n in raw_cols]).alias("_row"), created.alias("_created")
    )
    per_customer = versions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_row").alias("distinct_versions"),
        F.count(F.when(c("_created").isNull(), 1)).alias("null_created_versions"),
    )
    winners = layers.silver_customer.select("customer_id", c("customer_created_at").alias("winning_created_at"))
    return (
        per_customer.filter(c("versions") >= 2)
        .join(winners, "customer_id", "left")
        .select("customer_id", "versions", "distinct_versions", "winning_created_at", "null_created_versions")
    )


def _newest_first_keys(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Ascending sort columns that reproduce the deduplication order (newest first).

    NULL creation first, then creation time descending, then every other
    column ascending with NULLs last; spelled as plain ascending columns so
    the day-bucketed operators can use them.
    """
    keys = {
        "_k0": c("customer_created_at").isNotNull(),
        "_k1": F.negative(F.coalesce(ntz_micros(c("customer_created_at")), F.lit(0))),
    }
    rest = [n for n in CUSTOMER_COLUMNS if n not in ("customer_id", "customer_created_at")]
    for i, name in enumerate(rest):
        keys[f"_n{i}"] = c(name).isNull()
        keys[f"_v{i}"] = c(name)
    return typed.withColumns(keys), list(keys)


def customer_version_history(layers: Layers) -> DataFrame:
    """Every distinct customer version as a dated history (slowly changing dimension).

    Versions of a customer are ordered so the one deduplication keeps comes
    last: ``version_number`` counts from 1, ``valid_from`` is the version's
    creation time, ``valid_to`` the next version's, and ``is_current`` marks
    the row equal to the silver customer row. A version without a usable creation
    time starts at the job's clock: until then the dated version before it holds, and a past version covers no time
    only if the next one has the same creation time. Only current versions are open-ended. Ordering runs per customer and
    creation day, so a customer with very many versions is not one task.
    """
    spec = SILVER_BY_LANDING["customer_raw"]
    typed = spec.typed(layers.bronze_customer, layers.clock).filter(c("customer_id").isNotNull()).distinct()
    keyed, order = _newest_first_keys(typed)
    day = F.when(c("customer_created_at").isNull(), F.lit(-(10**9))).otherwise(
        F.negative(F.datediff(F.to_date("customer_created_at"), F.lit("1970-01-01").cast("date")))
    )
    numbered = bucketed_row_number(keyed, ["customer_id"], [c(k) for k in order], day, "_from_newest")
    with_next = bucketed_lag(numbered, ["customer_id"], order, day, ["customer_created_at"], prefix="_newer_")
    versions = typed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_versions"))
    return with_next.join(versions, "customer_id").select(
        "customer_id",
        (c("_versions") - c("_from_newest") + 1).cast("int").alias("version_number"),
        F.coalesce("customer_created_at", layers.clock.now).alias("valid_from"),
        F.when(c("_from_newest") > 1, F.coalesce("_newer_customer_created_at", layers.clock.now)).alias("valid_to"),
        (c("_from_newest") == 1).alias("is_current"),
        *[n for n in typed.columns if n != "customer_id"],
    )


def late_weighin_report(shredded_with_sync: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    """Per Monday week of creation: readings, late and early syncs, and the worst delay."""
    delay = F.unix_micros(c("_airbyte_emitted_at")) - ntz_micros(c("created_at"))
    rows = shredded_with_sync.filter(c("created_at").isNotNull()).select(
        week_start(c("created_at")).alias("week_start_date"), delay.alias("_delay")
    )
    return rows.groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("weighins"),
        F.count(F.when(c("_delay") > F.lit(int(lateness_hours * MICROS_PER_HOUR)), 1)).alias("late_weighins"),
        F.count(F.when(c("_delay") < 0, 1)).alias("early_weighins"),
        (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )

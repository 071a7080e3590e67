"""Declared schemas of the raw landing tables and the weigh-in document.

Landing tables are always read with these schemas, never inferred, so a
column that changes type upstream fails the read instead of silently
changing every downstream table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


RAW_WEIGHINS = T.StructType(
    [
        T.StructField("_airbyte_ab_id", _S, True),
        T.StructField("_airbyte_data", _S, True),
        T.StructField("_airbyte_emitted_at", T.TimestampType(), True),
    ]
)

CUSTOMER_RAW = T.StructType(
    _strings("CustomerId")
    + [T.StructField("isActive", _B, True), T.StructField("isActivePaid", _B, True)]
    + _strings(
        "customerBirthDate",
        "firstStartDate",
        "acquiredDate",
        "firstPaymentDate",
        "lastChargePaidDate",
        "churnDate",
        "customerCreatedAt",
        "customerHeight",
        "activePlan",
        "customerPlan",
        "customerGender",
        "originChannelGroup",
        "customerDoctor",
        "customerNutritionist",
        "customerBesci",
        "customerInOnboarding",
    )
)

CUSTOMER_MEAL_PLAN = T.StructType(
    _strings("_id", "customerId", "staffId", "mealPlanId", "createdAt", "startDate", "endDate")
    + [
        T.StructField(n, _B, True)
        for n in (
            "restrictions_vegan",
            "restrictions_gluten",
            "restrictions_lactose",
            "restrictions_ovolacto",
            "restrictions_highFodMaps",
        )
    ]
)

CUSTOMER_MEDICINES_PRESCRIPTIONS = T.StructType(
    _strings("_id", "customerId", "staffId", "medicineId", "description", "dosage", "createdAt", "updatedAt")
)

CUSTOMER_OBJECTIVES = T.StructType(
    _strings("_id", "customerId", "staffId", "objective", "createdAt", "startDate", "updatedAt")
)

MEAL_PLANS = T.StructType(_strings("_id", "name", "group", "createdAt"))

MEDICINES = T.StructType(
    _strings("_id", "name", "tipo", "label")
    + _strings(*[f"dosages_{i}_" for i in range(8)])
    + _strings("deletedAt")
)

OBJECTIVES = T.StructType(
    _strings("_id", "key", "tipo", "entity", "display", "objective", "description", "displayUnit")
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_weighins": RAW_WEIGHINS,
    "customer_raw": CUSTOMER_RAW,
    "customer_meal_plan": CUSTOMER_MEAL_PLAN,
    "customer_medicines_prescriptions": CUSTOMER_MEDICINES_PRESCRIPTIONS,
    "customer_objectives": CUSTOMER_OBJECTIVES,
    "meal_plans": MEAL_PLANS,
    "medicines": MEDICINES,
    "objectives": OBJECTIVES,
}

# The weigh-in document fields read by the bronze shred: (JSON path, column,
# Spark type), in output column order. Paths with a dot read a value inside an
# Extended-JSON wrapper object such as {"$oid": ...}. Keys are case-sensitive.
WEIGHIN_FIELDS: list[tuple[str, str, str]] = [
    ("hr", "hr", "int"),
    ("__v", "version", "int"),
    ("_id.$oid", "id", "string"),
    ("age", "age", "int"),
    ("bmi", "bmi", "double"),
    ("bmr", "bmr", "double"),
    ("smi", "smi", "double"),
    ("time.$numberLong", "time", "bigint"),
    ("state", "state", "int"),
    ("bfmMax", "bfm_max", "double"),
    ("bfmMin", "bfm_min", "double"),
    ("bfpMax", "bfp_max", "double"),
    ("bfpMin", "bfp_min", "double"),
    ("bmiMax", "bmi_max", "double"),
    ("bmiMin", "bmi_min", "double"),
    ("bmrMax", "bmr_max", "double"),
    ("bmrMin", "bmr_min", "double"),
    ("height", "height", "int"),
    ("smmMax", "smm_max", "double"),
    ("smmMin", "smm_min", "double"),
    ("allBody", "all_body", "double"),
    ("boneMax", "bone_max", "double"),
    ("boneMin", "bone_min", "double"),
    ("handled", "handled", "boolean"),
    ("leftArm", "left_arm", "double"),
    ("leftLeg", "left_leg", "double"),
    ("bodyType", "body_type", "int"),
    ("boneMass", "bone_mass", "double"),
    ("muscleKg", "muscle_kg", "double"),
    ("nickName", "nickname", "string"),
    ("owner_id", "owner_id", "string"),
    ("rightArm", "right_arm", "double"),
    ("rightLeg", "right_leg", "double"),
    ("timezone", "timezone", "string"),
    ("weightkg", "weight_kg", "double"),
    ("weightlb", "weight_lb", "double"),
    ("weightst", "weight_st", "double"),
    ("allBodykg", "all_body_kg", "double"),
    ("bodyScore", "body_score", "int"),
    ("createdAt.$date", "created_at", "timestamp_ntz"),
    ("deletedAt.$date", "deleted_at", "timestamp_ntz"),
    ("electrode", "electrode", "int"),
    ("leftArmkg", "left_arm_kg", "double"),
    ("leftLegkg", "left_leg_kg", "double"),
    ("proteinKg", "protein_kg", "double"),
    ("smPercent", "sm_percent", "double"),
    ("weightMax", "weight_max", "double"),
    ("weightMin", "weight_min", "double"),
    ("bfmControl", "bfm_control", "double"),
    ("ffmControl", "ffm_control", "double"),
    ("rightArmkg", "right_arm_kg", "double"),
    ("rightLegkg", "right_leg_kg", "double"),
    ("bfmStandard", "bfm_standard", "double"),
    ("bfpStandard", "bfp_standard", "double"),
    ("bmiStandard", "bmi_standard", "double"),
    ("bmrStandard", "bmr_standard", "double"),
    ("bodyWaterKg", "body_water_kg", "double"),
    ("ffmStandard", "ffm_standard", "double"),
    ("isSupportHR", "is_support_hr", "boolean"),
    ("physicalAge", "physical_age", "int"),
    ("precisionKg", "precision_kg", "int"),
    ("precisionLb", "precision_lb", "int"),
    ("smmStandard", "smm_standard", "double"),
    ("temperature", "temperature", "double"),
    ("visceralFat", "visceral_fat", "int"),
    ("weightGrama", "weight_grama", "int"),
    ("targetWeight", "target_weight", "double"),
    ("waterMassMax", "water_mass_max", "double"),
    ("waterMassMin", "water_mass_min", "double"),
    ("allBodyMuscle", "all_body_muscle", "double"),
    ("biologicalSex", "biological_sex", "string"),
    ("bmiEvaluation", "bmi_evaluation", "string"),
    ("bodyFatMassKg", "body_fat_mass_kg", "double"),
    ("leftArmmuscle", "left_arm_muscle", "double"),
    ("leftLegMuscle", "left_leg_muscle", "double"),
    ("muscleMassMax", "muscle_mass_max", "double"),
    ("muscleMassMin", "muscle_mass_min", "double"),
    ("musclePercent", "muscle_percent", "double"),
    ("obesityDegree", "obesity_degree", "int"),
    ("precisionStlb", "precision_stlb", "int"),
    ("weightControl", "weight_control", "double"),
    ("bodyFatPercent", "body_fat_percent", "double"),
    ("proteinMassMax", "protein_mass_max", "double"),
    ("proteinMassMin", "protein_mass_min", "double"),
    ("proteinPercent", "protein_percent", "double"),
    ("rightArmMuscle", "right_arm_muscle", "double"),
    ("rightLegMuscle", "right_leg_muscle", "double"),
    ("weightStandard", "weight_standard", "double"),
    ("allBodyMusclekg", "all_body_muscle_kg", "double"),
    ("kgScaleDivision", "kg_scale_division", "int"),
    ("lbScaleDivision", "lb_scale_division", "int"),
    ("leftArmMusclekg", "left_arm_muscle_kg", "double"),
    ("leftLegMusclekg", "left_leg_muscle_kg", "double"),
    ("moisturePercent", "moisture_percent", "double"),
    ("rightArmMusclekg", "right_arm_muscle_kg", "double"),
    ("rightLegMusclekg", "right_leg_muscle_kg", "double"),
    ("skeletalMuscleKg", "skeletal_muscle_kg", "double"),
    ("bodyScoreEvaluation", "body_score_evaluation", "string"),
    ("subcutaneousFatPercent", "subcutaneous_fat_percent", "double"),
    ("muscleFatLeftArmEvaluation", "muscle_fat_left_arm_evaluation", "string"),
    ("muscleFatLeftLegEvaluation", "muscle_fat_left_leg_evaluation", "string"),
    ("muscleFatRightArmEvaluation", "muscle_fat_right_arm_evaluation", "string"),
    ("muscleFatRightLegEvaluation", "muscle_fat_right_leg_evaluation", "string"),
    ("muscleBalanceLeftArmEvaluation", "muscle_balance_left_arm_evaluation", "string"),
    ("muscleBalanceLeftLegEvaluation", "muscle_balance_left_leg_evaluation", "string"),
    ("muscleBalanceRightArmEvaluation", "muscle_balance_right_arm_evaluation", "string"),
    ("muscleBalanceRightLegEvaluation", "muscle_balance_right_leg_evaluation", "string"),
]

# The weigh-in columns most jobs return; the stored tables keep all 107.
WEIGHIN_SUMMARY_COLUMNS: list[str] = [
    "version",
    "id",
    "age",
    "bmi",
    "time",
    "height",
    "handled",
    "muscle_kg",
    "nickname",
    "owner_id",
    "timezone",
    "weight_kg",
    "body_score",
    "created_at",
    "deleted_at",
    "is_support_hr",
    "biological_sex",
    "left_arm_muscle",
    "body_fat_percent",
    "skeletal_muscle_kg",
]

WEIGHIN_COLUMNS: list[str] = [name for _, name, _ in WEIGHIN_FIELDS]


_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(kind: str) -> T.DataType:
    """The Spark type for a type name used in WEIGHIN_FIELDS."""
    return _TYPES[kind]


def weighin_schema() -> T.StructType:
    """The 107-column schema of the bronze and silver weigh-in tables."""
    return T.StructType([T.StructField(name, spark_type(kind), True) for _, name, kind in WEIGHIN_FIELDS])


def expected_json_keys() -> list[str]:
    """Top-level document keys the shred reads, in first-seen order."""
    seen: dict[str, None] = {}
    for path, _, _ in WEIGHIN_FIELDS:
        seen.setdefault(path.split(".", 1)[0], None)
    return list(seen)

"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is one self-contained statement over the landing tables,
registered as views under their table names (``raw_weighins``,
``customer_raw``, ...). The clock is the DuckDB variable ``as_of`` when set
(``SET VARIABLE as_of = TIMESTAMP '...'``), else the current UTC time, which
matches the jobs' default. Tests run these next to the Spark jobs and
compare results; the SQL favours plain, obviously-correct forms over speed.
Shared common table expressions are kept as constants and concatenated.
"""

from __future__ import annotations

from ..sources.schemas import expected_json_keys

CLOCK = """clock AS (
    SELECT CAST(COALESCE(getvariable('as_of'), timezone('UTC', now())) AS TIMESTAMP) AS as_of,
           CAST(CAST(COALESCE(getvariable('as_of'), timezone('UTC', now())) AS TIMESTAMP) AS DATE) AS today,
           CAST(CAST(CAST(COALESCE(getvariable('as_of'), timezone('UTC', now())) AS TIMESTAMP) AS DATE) AS TIMESTAMP) AS midnight
)"""

BRONZE_WEIGHINS = """bronze_w AS (
    SELECT
        CAST(json_extract_string(_airbyte_data, '$.__v') AS INTEGER) AS version,
        json_extract_string(_airbyte_data, '$._id."$oid"') AS id,
        CAST(json_extract_string(_airbyte_data, '$.age') AS INTEGER) AS age,
        CAST(json_extract_string(_airbyte_data, '$.bmi') AS DOUBLE) AS bmi,
        CAST(json_extract_string(_airbyte_data, '$.time."$numberLong"') AS BIGINT) AS time,
        CAST(json_extract_string(_airbyte_data, '$.height') AS INTEGER) AS height,
        CAST(json_extract_string(_airbyte_data, '$.handled') AS BOOLEAN) AS handled,
        CAST(json_extract_string(_airbyte_data, '$.muscleKg') AS DOUBLE) AS muscle_kg,
        json_extract_string(_airbyte_data, '$.nickName') AS nickname,
        json_extract_string(_airbyte_data, '$.owner_id') AS owner_id,
        json_extract_string(_airbyte_data, '$.timezone') AS timezone,
        CAST(json_extract_string(_airbyte_data, '$.weightkg') AS DOUBLE) AS weight_kg,
        CAST(json_extract_string(_airbyte_data, '$.bodyScore') AS INTEGER) AS body_score,
        CAST(json_extract_string(_airbyte_data, '$.createdAt."$date"') AS TIMESTAMP) AS created_at,
        CAST(json_extract_string(_airbyte_data, '$.deletedAt."$date"') AS TIMESTAMP) AS deleted_at,
        CAST(json_extract_string(_airbyte_data, '$.isSupportHR') AS BOOLEAN) AS is_support_hr,
        json_extract_string(_airbyte_data, '$.biologicalSex') AS biological_sex,
        CAST(json_extract_string(_airbyte_data, '$.leftArmmuscle') AS DOUBLE) AS left_arm_muscle,
        CAST(json_extract_string(_airbyte_data, '$.bodyFatPercent') AS DOUBLE) AS body_fat_percent,
        CAST(json_extract_string(_airbyte_data, '$.skeletalMuscleKg') AS DOUBLE) AS skeletal_muscle_kg,
        _airbyte_ab_id,
        _airbyte_emitted_at
    FROM raw_weighins
)"""

SILVER_WEIGHINS = """silver_w AS (
    SELECT b.* EXCLUDE (_airbyte_ab_id, _airbyte_emitted_at)
    FROM bronze_w b, clock
    WHERE b.id IS NOT NULL
      AND b.created_at IS NOT NULL
      AND b.age BETWEEN 1 AND 100
      AND b.height BETWEEN 50 AND 300
      AND (b.deleted_at IS NULL OR b.deleted_at <= clock.midnight)
)"""

WEEKLY_SURVIVORS = """base_w AS (
    SELECT owner_id, created_at, id, weight_kg, skeletal_muscle_kg, body_fat_percent,
           CAST(date_trunc('week', created_at) AS DATE) AS week_start_date
    FROM silver_w WHERE owner_id IS NOT NULL
),
week_stats AS (
    SELECT owner_id, week_start_date, count(*) AS num_weighins,
           avg(weight_kg) AS weekly_avg_weight, stddev_samp(weight_kg) AS weekly_stddev_weight
    FROM base_w GROUP BY owner_id, week_start_date
),
weekly_kept AS (
    SELECT b.* FROM base_w b JOIN week_stats s USING (owner_id, week_start_date)
    WHERE abs(b.weight_kg - s.weekly_avg_weight) <= 1.5 * s.weekly_stddev_weight + 1e-9
)"""

FACT = """quartile_w AS (
    SELECT owner_id, quantile_cont(weight_kg, 0.25) AS q1, quantile_cont(weight_kg, 0.75) AS q3
    FROM weekly_kept GROUP BY owner_id
),
iqr_kept AS (
    SELECT k.* FROM weekly_kept k JOIN quartile_w q USING (owner_id)
    WHERE k.weight_kg >= q.q1 - (q.q3 - q.q1) - 1e-9 AND k.weight_kg <= q.q3 + (q.q3 - q.q1) + 1e-9
),
fact_ids AS (
    SELECT owner_id AS customer_id, created_at AS weighin_date, weight_kg, skeletal_muscle_kg, body_fat_percent,
           coalesce(weight_kg - lag(weight_kg) OVER w, 0) AS weight_change,
           coalesce(skeletal_muscle_kg - lag(skeletal_muscle_kg) OVER w, 0) AS skeletal_muscle_change,
           100 * (weight_kg - lag(weight_kg) OVER w) / nullif(lag(weight_kg) OVER w, 0) AS weight_pct_change,
           100 * (body_fat_percent - lag(body_fat_percent) OVER w) / nullif(lag(body_fat_percent) OVER w, 0) AS body_fat_pct_change,
           id AS weighin_id
    FROM iqr_kept
    WINDOW w AS (PARTITION BY owner_id ORDER BY created_at, id, weight_kg, skeletal_muscle_kg, body_fat_percent)
)"""

SILVER_CUSTOMER = """typed_customer AS (
    SELECT
        CAST("CustomerId" AS VARCHAR) AS customer_id,
        coalesce(lower("customerGender"), 'not specified') AS customer_gender,
        CAST(nullif("customerHeight", '') AS DOUBLE) AS customer_height,
        CASE WHEN CAST(nullif("customerBirthDate", '') AS DATE) <= today THEN CAST(nullif("customerBirthDate", '') AS DATE) END AS customer_birth_date,
        CAST(date_part('year', age(today, CAST(nullif("customerBirthDate", '') AS DATE))) AS INTEGER) AS age,
        coalesce(lower("originChannelGroup"), 'not specified') AS origin_channel_group,
        coalesce(lower("customerPlan"), 'not specified') AS customer_plan,
        coalesce(CAST("activePlan" AS VARCHAR), 'false') AS active_plan,
        CAST("isActive" AS BOOLEAN) AS is_active,
        CAST("isActivePaid" AS BOOLEAN) AS is_active_paid,
        CASE WHEN CAST(nullif("firstStartDate", '') AS DATE) <= today THEN CAST(nullif("firstStartDate", '') AS DATE) END AS first_start_date,
        CASE WHEN CAST(nullif("acquiredDate", '') AS DATE) <= today THEN CAST(nullif("acquiredDate", '') AS DATE) END AS acquired_date,
        CASE WHEN CAST(nullif("firstPaymentDate", '') AS DATE) <= today THEN CAST(nullif("firstPaymentDate", '') AS DATE) END AS first_payment_date,
        CASE WHEN CAST(nullif("lastChargePaidDate", '') AS DATE) <= today THEN CAST(nullif("lastChargePaidDate", '') AS DATE) END AS last_charge_paid_date,
        CASE WHEN CAST(nullif("churnDate", '') AS DATE) <= today THEN CAST(nullif("churnDate", '') AS DATE) END AS churn_date,
        CASE WHEN CAST(nullif("customerCreatedAt", '') AS TIMESTAMP) <= as_of THEN CAST(nullif("customerCreatedAt", '') AS TIMESTAMP) END AS customer_created_at,
        CASE WHEN CAST(nullif("churnDate", '') AS DATE) IS NOT NULL THEN 'churn' ELSE 'ativo' END AS churn_status,
        coalesce("customerDoctor", 'desconhecido') AS customer_doctor,
        coalesce("customerNutritionist", 'desconhecido') AS customer_nutritionist,
        coalesce("customerBesci", 'desconhecido') AS customer_besci,
        coalesce(CAST(nullif("customerInOnboarding", '') AS BOOLEAN), false) AS customer_in_onboarding
    FROM customer_raw, clock
),
ranked_customer AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_created_at DESC NULLS FIRST,
                 customer_gender ASC NULLS LAST, customer_height ASC NULLS LAST, customer_birth_date ASC NULLS LAST,
                 age ASC NULLS LAST, origin_channel_group ASC NULLS LAST, customer_plan ASC NULLS LAST,
                 active_plan ASC NULLS LAST, is_active ASC NULLS LAST, is_active_paid ASC NULLS LAST,
                 first_start_date ASC NULLS LAST, acquired_date ASC NULLS LAST, first_payment_date ASC NULLS LAST,
                 last_charge_paid_date ASC NULLS LAST, churn_date ASC NULLS LAST, churn_status ASC NULLS LAST,
                 customer_doctor ASC NULLS LAST, customer_nutritionist ASC NULLS LAST, customer_besci ASC NULLS LAST,
                 customer_in_onboarding ASC NULLS LAST) AS rn
    FROM typed_customer WHERE customer_id IS NOT NULL
),
silver_c AS (
    SELECT customer_id, customer_gender, customer_height, customer_birth_date, age, origin_channel_group,
           customer_plan, active_plan, is_active, is_active_paid, first_start_date, acquired_date,
           first_payment_date, last_charge_paid_date, churn_date, customer_created_at, churn_status,
           customer_doctor, customer_nutritionist, customer_besci, customer_in_onboarding
    FROM ranked_customer WHERE rn = 1
)"""

SILVER_MEAL_PLAN_ASSIGNMENTS = """silver_cmp AS (
    SELECT "_id" AS customer_meal_plan_id, "customerId" AS customer_id, "staffId" AS staff_id,
           "mealPlanId" AS meal_plan_id,
           CAST(nullif("createdAt", '') AS TIMESTAMP) AS created_at,
           CAST(nullif("startDate", '') AS TIMESTAMP) AS start_date,
           CAST(nullif("endDate", '') AS TIMESTAMP) AS end_date,
           coalesce(restrictions_vegan, false) AS restrictions_vegan,
           coalesce(restrictions_gluten, false) AS restrictions_gluten,
           coalesce(restrictions_lactose, false) AS restrictions_lactose,
           coalesce(restrictions_ovolacto, false) AS restrictions_ovolacto,
           coalesce("restrictions_highFodMaps", false) AS restrictions_high_fod_maps
    FROM customer_meal_plan, clock
    WHERE "_id" IS NOT NULL AND "customerId" IS NOT NULL
      AND CAST(nullif("createdAt", '') AS TIMESTAMP) <= midnight
      AND (CAST(nullif("startDate", '') AS TIMESTAMP) IS NULL OR CAST(nullif("startDate", '') AS TIMESTAMP) <= midnight)
      AND (CAST(nullif("endDate", '') AS TIMESTAMP) IS NULL OR CAST(nullif("endDate", '') AS TIMESTAMP) <= midnight)
)"""

SILVER_PRESCRIPTIONS = """silver_cmed AS (
    SELECT "_id" AS customer_medicines_prescriptions_id, "customerId" AS customer_id, "staffId" AS staff_id,
           "medicineId" AS medicine_id,
           CASE WHEN description IN ('-', 'XXX', 'sad', 'Teste') THEN NULL ELSE description END AS description,
           dosage,
           CAST(nullif("createdAt", '') AS TIMESTAMP) AS created_at,
           CAST(nullif("updatedAt", '') AS TIMESTAMP) AS updated_at
    FROM customer_medicines_prescriptions, clock
    WHERE "_id" IS NOT NULL AND "customerId" IS NOT NULL
      AND CAST(nullif("createdAt", '') AS TIMESTAMP) <= midnight
      AND (CAST(nullif("updatedAt", '') AS TIMESTAMP) IS NULL OR CAST(nullif("updatedAt", '') AS TIMESTAMP) <= midnight)
)"""

SILVER_OBJECTIVE_ASSIGNMENTS = """silver_cobj AS (
    SELECT "_id" AS customer_objectives_id, "customerId" AS customer_id, "staffId" AS staff_id, objective,
           CASE WHEN CAST(nullif("startDate", '') AS TIMESTAMP) <= midnight THEN CAST(nullif("startDate", '') AS TIMESTAMP) END AS start_date,
           CASE WHEN CAST(nullif("updatedAt", '') AS TIMESTAMP) <= midnight THEN CAST(nullif("updatedAt", '') AS TIMESTAMP) END AS updated_at,
           CAST(nullif("createdAt", '') AS TIMESTAMP) AS created_at
    FROM customer_objectives, clock
    WHERE "_id" IS NOT NULL AND "customerId" IS NOT NULL
      AND CAST(nullif("createdAt", '') AS TIMESTAMP) <= midnight
)"""

SILVER_MEAL_PLANS = """silver_mp AS (
    SELECT "_id" AS meal_plan_id, name, "group" AS group_name, CAST(nullif("createdAt", '') AS TIMESTAMP) AS created_at
    FROM meal_plans, clock
    WHERE "_id" IS NOT NULL AND name IS NOT NULL AND CAST(nullif("createdAt", '') AS TIMESTAMP) <= midnight
)"""

SILVER_MEDICINES = """silver_med AS (
    SELECT "_id" AS medicine_id, name, tipo, label,
           CASE WHEN dosages_0_ IN ('N/A', '') THEN NULL ELSE dosages_0_ END AS dosage_0,
           CASE WHEN dosages_1_ IN ('N/A', '') THEN NULL ELSE dosages_1_ END AS dosage_1,
           CASE WHEN dosages_2_ IN ('N/A', '') THEN NULL ELSE dosages_2_ END AS dosage_2,
           CASE WHEN dosages_3_ IN ('N/A', '') THEN NULL ELSE dosages_3_ END AS dosage_3,
           CASE WHEN dosages_4_ IN ('N/A', '') THEN NULL ELSE dosages_4_ END AS dosage_4,
           CASE WHEN dosages_5_ IN ('N/A', '') THEN NULL ELSE dosages_5_ END AS dosage_5,
           CASE WHEN dosages_6_ IN ('N/A', '') THEN NULL ELSE dosages_6_ END AS dosage_6,
           CASE WHEN dosages_7_ IN ('N/A', '') THEN NULL ELSE dosages_7_ END AS dosage_7,
           CASE WHEN CAST(nullif("deletedAt", '') AS TIMESTAMP) <= midnight THEN CAST(nullif("deletedAt", '') AS TIMESTAMP) END AS deleted_at
    FROM medicines, clock
    WHERE "_id" IS NOT NULL AND name IS NOT NULL
)"""

SILVER_OBJECTIVES = """silver_obj AS (
    SELECT "_id" AS objectives_id, key, tipo, entity, display, objective, description, "displayUnit" AS display_unit
    FROM objectives WHERE "_id" IS NOT NULL
)"""

DIM_MEAL_PLAN = """dim_mp AS (
    SELECT p.meal_plan_id, p.name AS meal_plan_name, p.group_name AS meal_plan_group, a.customer_id,
           a.restrictions_vegan, a.restrictions_gluten, a.restrictions_lactose, a.restrictions_ovolacto,
           a.restrictions_high_fod_maps, a.start_date, a.end_date
    FROM silver_cmp a JOIN silver_mp p ON a.meal_plan_id = p.meal_plan_id
)"""

DIM_MEDICINES = """dim_med AS (
    SELECT m.medicine_id, m.name AS medicine_name, m.tipo AS medicine_type, m.label AS medicine_label,
           r.customer_id, r.description, r.dosage
    FROM silver_cmed r JOIN silver_med m ON r.medicine_id = m.medicine_id
)"""

DIM_OBJECTIVES = """dim_obj AS (
    SELECT o.objectives_id, o.description, o.tipo, a.customer_id, a.start_date, a.updated_at
    FROM silver_cobj a JOIN silver_obj o ON a.objective = o.objectives_id
)"""


# The top-level document keys the shred reads, as VALUES rows.
_EXPECTED_KEY_ROWS = ",\n".join(f"    ('{key}')" for key in expected_json_keys())


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BRONZE_CUSTOMER_SQL = "SELECT * FROM customer_raw"
BRONZE_CUSTOMER_MEAL_PLAN_SQL = "SELECT * FROM customer_meal_plan"
BRONZE_CUSTOMER_MEDICINES_PRESCRIPTIONS_SQL = "SELECT * FROM customer_medicines_prescriptions"
BRONZE_CUSTOMER_OBJECTIVES_SQL = "SELECT * FROM customer_objectives"
BRONZE_MEAL_PLANS_SQL = "SELECT * FROM meal_plans"
BRONZE_MEDICINES_SQL = "SELECT * FROM medicines"
BRONZE_OBJECTIVES_SQL = "SELECT * FROM objectives"
BRONZE_WEIGHINS_SQL = _with(BRONZE_WEIGHINS) + "SELECT * EXCLUDE (_airbyte_ab_id, _airbyte_emitted_at) FROM bronze_w"

SILVER_CUSTOMER_SQL = _with(CLOCK, SILVER_CUSTOMER) + "SELECT * FROM silver_c"
SILVER_CUSTOMER_MEAL_PLAN_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS) + "SELECT * FROM silver_cmp"
SILVER_CUSTOMER_MEDICINES_PRESCRIPTIONS_SQL = _with(CLOCK, SILVER_PRESCRIPTIONS) + "SELECT * FROM silver_cmed"
SILVER_CUSTOMER_OBJECTIVES_SQL = _with(CLOCK, SILVER_OBJECTIVE_ASSIGNMENTS) + "SELECT * FROM silver_cobj"
SILVER_MEAL_PLANS_SQL = _with(CLOCK, SILVER_MEAL_PLANS) + "SELECT * FROM silver_mp"
SILVER_MEDICINES_SQL = _with(CLOCK, SILVER_MEDICINES) + "SELECT * FROM silver_med"
SILVER_OBJECTIVES_SQL = _with(SILVER_OBJECTIVES) + "SELECT * FROM silver_obj"
SILVER_WEIGHINS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS) + "SELECT * FROM silver_w"

GOLD_DIM_CUSTOMER_SQL = _with(CLOCK, SILVER_CUSTOMER) + """SELECT customer_id, customer_gender, customer_birth_date,
    customer_height, origin_channel_group AS customer_origin_channel_group, is_active, is_active_paid,
    age AS customer_age FROM silver_c"""
GOLD_DIM_MEAL_PLAN_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, DIM_MEAL_PLAN) + "SELECT * FROM dim_mp"
GOLD_DIM_MEDICINES_SQL = _with(CLOCK, SILVER_PRESCRIPTIONS, SILVER_MEDICINES, DIM_MEDICINES) + "SELECT * FROM dim_med"
GOLD_DIM_OBJECTIVES_SQL = _with(CLOCK, SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_OBJECTIVES, DIM_OBJECTIVES) + "SELECT * FROM dim_obj"
GOLD_FACT_WEIGHINS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + (
    "SELECT * EXCLUDE (weighin_id) FROM fact_ids"
)


DATED = """dated_w AS (SELECT * FROM silver_w WHERE owner_id IS NOT NULL AND created_at IS NOT NULL)"""

JOURNEY = """journey AS (
    SELECT customer_id, count(*) AS kept_weighins,
           arg_min(weighin_date, (weighin_date, weighin_id, weight_kg)) AS first_weighin,
           arg_max(weighin_date, (weighin_date, weighin_id, weight_kg)) AS last_weighin,
           arg_min(weight_kg, (weighin_date, weighin_id, weight_kg)) AS first_weight,
           arg_max(weight_kg, (weighin_date, weighin_id, weight_kg)) AS last_weight
    FROM fact_ids GROUP BY customer_id
),
journey_c AS (
    SELECT *, last_weight - first_weight AS total_change,
           100 * (last_weight - first_weight) / nullif(first_weight, 0) AS total_pct_change
    FROM journey
)"""

WEEKLY_WEIGHT_STATS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, DATED) + """SELECT owner_id AS customer_id,
    CAST(date_trunc('week', created_at) AS DATE) AS week_start_date, count(*) AS num_weighins,
    avg(weight_kg) AS weekly_avg_weight, stddev_samp(weight_kg) AS weekly_stddev_weight
FROM dated_w GROUP BY 1, 2"""

CUSTOMER_WEIGHT_QUARTILES_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS) + """SELECT owner_id AS customer_id,
    count(*) AS readings, q1, q3, q3 - q1 AS iqr, q1 - 1.0 * (q3 - q1) AS lower_bound, q3 + 1.0 * (q3 - q1) AS upper_bound
FROM (SELECT owner_id, quantile_cont(weight_kg, 0.25) AS q1, quantile_cont(weight_kg, 0.75) AS q3, count(*) AS n
      FROM weekly_kept GROUP BY owner_id) q JOIN weekly_kept USING (owner_id)
GROUP BY owner_id, q1, q3"""

WEIGHIN_SEQUENCE_NUMBERS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS) + """SELECT id AS weighin_id, owner_id AS customer_id,
    created_at AS weighin_date,
    CAST(row_number() OVER (PARTITION BY owner_id ORDER BY created_at, id) AS INTEGER) AS weighin_number
FROM silver_w WHERE created_at IS NOT NULL"""

WEIGHIN_OUTLIER_AUDIT_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + """SELECT b.id AS weighin_id,
    b.owner_id AS customer_id, b.created_at AS weighin_date, b.weight_kg,
    s.weekly_avg_weight AS weekly_mean, s.weekly_stddev_weight AS weekly_stddev,
    CASE WHEN NOT coalesce(abs(b.weight_kg - s.weekly_avg_weight) <= 1.5 * s.weekly_stddev_weight + 1e-9, false) THEN 'dropped_weekly'
         WHEN NOT coalesce(b.weight_kg >= q.q1 - (q.q3 - q.q1) - 1e-9 AND b.weight_kg <= q.q3 + (q.q3 - q.q1) + 1e-9, false) THEN 'dropped_iqr'
         ELSE 'kept' END AS outcome
FROM base_w b JOIN week_stats s USING (owner_id, week_start_date) LEFT JOIN quartile_w q USING (owner_id)"""

WEIGHT_MOVING_AVERAGE_7D_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + """SELECT f.customer_id,
    f.weighin_date, f.weight_kg,
    (SELECT count(*) FROM fact_ids g WHERE g.customer_id = f.customer_id
        AND g.weighin_date BETWEEN f.weighin_date - INTERVAL 7 DAY AND f.weighin_date) AS readings_7d,
    (SELECT avg(g.weight_kg) FROM fact_ids g WHERE g.customer_id = f.customer_id
        AND g.weighin_date BETWEEN f.weighin_date - INTERVAL 7 DAY AND f.weighin_date) AS avg_weight_7d
FROM fact_ids f"""

CUSTOMER_WEIGHT_JOURNEY_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT, JOURNEY) + """SELECT customer_id,
    kept_weighins, first_weighin, last_weighin, first_weight, last_weight, total_change, total_pct_change FROM journey_c"""

WEEKLY_ACTIVE_WEIGHERS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, DATED) + """SELECT
    CAST(date_trunc('week', created_at) AS DATE) AS week_start_date, count(DISTINCT owner_id) AS active_customers,
    count(*) AS weighins, count(deleted_at) AS deleted_weighins
FROM dated_w GROUP BY 1"""

WEIGHIN_ENGAGEMENT_STREAKS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, DATED) + """, weeks AS (
    SELECT DISTINCT owner_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM dated_w
), islands AS (
    SELECT owner_id, week, (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY owner_id ORDER BY week) AS island
    FROM weeks
), runs AS (
    SELECT owner_id, count(*) AS len, min(week) AS start FROM islands GROUP BY owner_id, island
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY len DESC, start) AS rn,
           sum(len) OVER (PARTITION BY owner_id) AS active_weeks
    FROM runs
)
SELECT owner_id AS customer_id, CAST(active_weeks AS BIGINT) AS active_weeks,
       CAST(len AS INTEGER) AS longest_streak_weeks, start AS streak_start_week
FROM ranked WHERE rn = 1"""

CUSTOMER_WEIGHT_TREND_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + """, pts AS (
    SELECT customer_id, weight_kg AS y,
           (epoch_us(weighin_date) - min(epoch_us(weighin_date)) OVER (PARTITION BY customer_id)) / 86400000000.0 AS x
    FROM fact_ids WHERE weight_kg IS NOT NULL
)
SELECT customer_id, count(*) AS readings, max(x) AS span_days,
       7 * CASE WHEN var_pop(x) = 0 THEN NULL ELSE covar_pop(y, x) / var_pop(x) END AS slope_kg_per_week
FROM pts GROUP BY customer_id"""

BODY_COMPOSITION_BY_COHORT_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS) + """SELECT biological_sex,
    CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS readings,
    quantile_cont(body_fat_percent, 0.25) AS fat_p25, quantile_cont(body_fat_percent, 0.5) AS fat_p50,
    quantile_cont(body_fat_percent, 0.75) AS fat_p75, quantile_cont(skeletal_muscle_kg, 0.5) AS muscle_p50
FROM silver_w GROUP BY 1, 2"""

CUSTOMER_360_SQL = _with(
    CLOCK, SILVER_CUSTOMER, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, DIM_MEAL_PLAN, SILVER_PRESCRIPTIONS,
    SILVER_MEDICINES, DIM_MEDICINES, SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_OBJECTIVES, DIM_OBJECTIVES, BRONZE_WEIGHINS,
    SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT,
) + """SELECT c.customer_id, c.customer_gender, c.age AS customer_age, c.churn_status,
    coalesce((SELECT count(*) FROM dim_mp d WHERE d.customer_id = c.customer_id), 0) AS meal_plans,
    coalesce((SELECT count(*) FROM dim_med d WHERE d.customer_id = c.customer_id), 0) AS prescriptions,
    coalesce((SELECT count(*) FROM dim_obj d WHERE d.customer_id = c.customer_id), 0) AS objectives,
    coalesce((SELECT count(*) FROM fact_ids f WHERE f.customer_id = c.customer_id), 0) AS kept_weighins,
    (SELECT arg_max(weighin_date, (weighin_date, weighin_id, weight_kg)) FROM fact_ids f WHERE f.customer_id = c.customer_id) AS latest_weighin,
    (SELECT arg_max(weight_kg, (weighin_date, weighin_id, weight_kg)) FROM fact_ids f WHERE f.customer_id = c.customer_id) AS latest_weight
FROM silver_c c"""

MEAL_PLAN_WEIGHT_OUTCOMES_SQL = _with(
    CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, DIM_MEAL_PLAN, BRONZE_WEIGHINS, SILVER_WEIGHINS,
    WEEKLY_SURVIVORS, FACT,
) + """, probes AS (
    SELECT meal_plan_id, meal_plan_group, customer_id, start_date, coalesce(end_date, as_of) AS end_time
    FROM dim_mp, clock WHERE start_date IS NOT NULL
), looked AS (
    SELECT p.*,
        (SELECT arg_max(f.weight_kg, (f.weighin_date, f.weighin_id)) FROM fact_ids f
          WHERE f.customer_id = p.customer_id AND f.weighin_date <= p.start_date) AS start_weight,
        (SELECT arg_max(f.weight_kg, (f.weighin_date, f.weighin_id)) FROM fact_ids f
          WHERE f.customer_id = p.customer_id AND f.weighin_date <= p.end_time) AS end_weight
    FROM probes p
)
SELECT *, end_weight - start_weight AS weight_change FROM looked"""

OBJECTIVE_PROGRESS_SQL = _with(
    CLOCK, SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_OBJECTIVES, DIM_OBJECTIVES, BRONZE_WEIGHINS, SILVER_WEIGHINS,
    WEEKLY_SURVIVORS, FACT,
) + """, looked AS (
    SELECT d.objectives_id, d.tipo, d.customer_id, d.start_date,
        (SELECT arg_max(f.weight_kg, (f.weighin_date, f.weighin_id)) FROM fact_ids f
          WHERE f.customer_id = d.customer_id AND f.weighin_date <= d.start_date) AS baseline_weight,
        (SELECT arg_max(f.weight_kg, (f.weighin_date, f.weighin_id)) FROM fact_ids f
          WHERE f.customer_id = d.customer_id AND f.weighin_date <= clock.as_of) AS latest_weight
    FROM dim_obj d, clock WHERE d.start_date IS NOT NULL
)
SELECT *, latest_weight - baseline_weight AS change FROM looked"""

WEIGHIN_TREATMENT_CONTEXT_SQL = _with(
    CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_PRESCRIPTIONS, SILVER_OBJECTIVE_ASSIGNMENTS, BRONZE_WEIGHINS,
    SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT,
) + """, moments AS (SELECT DISTINCT customer_id, weighin_date FROM fact_ids),
plan AS (
    SELECT m.*, p.meal_plan_id FROM moments m JOIN silver_cmp p USING (customer_id)
    WHERE p.start_date <= m.weighin_date AND (p.end_date IS NULL OR p.end_date >= m.weighin_date)
    QUALIFY row_number() OVER (PARTITION BY customer_id, weighin_date
        ORDER BY p.start_date DESC, p.customer_meal_plan_id DESC, p.meal_plan_id DESC NULLS LAST) = 1
), prescription AS (
    SELECT m.*, p.medicine_id, p.dosage FROM moments m JOIN silver_cmed p USING (customer_id)
    WHERE p.created_at <= m.weighin_date
    QUALIFY row_number() OVER (PARTITION BY customer_id, weighin_date ORDER BY p.created_at DESC,
        p.customer_medicines_prescriptions_id DESC, p.medicine_id DESC NULLS LAST, p.dosage DESC NULLS LAST) = 1
), goal AS (
    SELECT m.*, o.objective FROM moments m JOIN silver_cobj o USING (customer_id)
    WHERE o.start_date <= m.weighin_date
    QUALIFY row_number() OVER (PARTITION BY customer_id, weighin_date
        ORDER BY o.start_date DESC, o.customer_objectives_id DESC, o.objective DESC NULLS LAST) = 1
)
SELECT f.customer_id, f.weighin_date, f.weight_kg, f.weight_change, meal_plan_id, medicine_id, dosage, objective
FROM fact_ids f LEFT JOIN plan USING (customer_id, weighin_date) LEFT JOIN prescription USING (customer_id, weighin_date)
LEFT JOIN goal USING (customer_id, weighin_date)"""

MEDICINE_COHORT_WEIGHT_CHANGE_SQL = _with(
    CLOCK, SILVER_PRESCRIPTIONS, SILVER_MEDICINES, DIM_MEDICINES, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS,
    FACT, JOURNEY,
) + """, pairs AS (SELECT DISTINCT medicine_id, medicine_name, customer_id FROM dim_med)
SELECT p.medicine_id, p.medicine_name, count(p.customer_id) AS customers,
       count(CASE WHEN j.kept_weighins >= 2 THEN p.customer_id END) AS measured_customers,
       avg(CASE WHEN j.kept_weighins >= 2 THEN j.total_change END) AS avg_total_change
FROM pairs p LEFT JOIN journey_c j USING (customer_id)
GROUP BY p.medicine_id, p.medicine_name"""

MEDICINE_EFFECT_MATCHED_SQL = _with(
    CLOCK, SILVER_CUSTOMER, SILVER_PRESCRIPTIONS, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT,
) + """, starts AS (
    SELECT medicine_id, customer_id, min(created_at) AS t FROM silver_cmed WHERE medicine_id IS NOT NULL GROUP BY ALL
), weight_at AS (
    SELECT u, customer_id, (array_agg(weight_kg ORDER BY weighin_date DESC, weight_kg))[1] AS kg
    FROM (SELECT t AS u FROM starts UNION SELECT t + INTERVAL 84 DAY FROM starts)
    JOIN fact_ids ON weighin_date > u - INTERVAL 28 DAY AND weighin_date <= u GROUP BY ALL
), changes AS (
    SELECT a.u AS t, a.customer_id, customer_gender, a.kg, b.kg - a.kg AS change
    FROM weight_at a JOIN weight_at b ON b.customer_id = a.customer_id AND b.u = a.u + INTERVAL 84 DAY
    JOIN silver_c c ON c.customer_id = a.customer_id
), matched AS (
    SELECT s.medicine_id, own.change, other.change AS control_change
    FROM starts s JOIN changes own USING (customer_id, t) JOIN changes other ON other.t = s.t AND other.customer_gender = own.customer_gender
    WHERE (other.customer_id, s.medicine_id) NOT IN (SELECT (customer_id, medicine_id) FROM silver_cmed WHERE medicine_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY s.medicine_id, s.customer_id ORDER BY round(abs(other.kg - own.kg), 3), other.customer_id) = 1
)
SELECT medicine_id, count(*) AS pairs, round(avg(change), 9) AS mean_change, round(avg(control_change), 9) AS control_change,
       round(avg(change) - avg(control_change), 9) AS effect
FROM matched GROUP BY medicine_id"""

STAFF_CASELOAD_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_PRESCRIPTIONS, SILVER_OBJECTIVE_ASSIGNMENTS) + """, tagged AS (
    SELECT staff_id, customer_id, 0 AS src FROM silver_cmp
    UNION ALL SELECT staff_id, customer_id, 1 FROM silver_cmed
    UNION ALL SELECT staff_id, customer_id, 2 FROM silver_cobj
)
SELECT staff_id, count(*) FILTER (WHERE src = 0) AS meal_plan_assignments,
       count(*) FILTER (WHERE src = 1) AS prescriptions, count(*) FILTER (WHERE src = 2) AS objective_assignments,
       count(DISTINCT customer_id) AS distinct_customers
FROM tagged WHERE staff_id IS NOT NULL GROUP BY staff_id"""

MEAL_PLAN_RESTRICTION_SUMMARY_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, DIM_MEAL_PLAN) + """SELECT meal_plan_group,
    count(*) AS assignments, count(DISTINCT customer_id) AS distinct_customers,
    count(*) FILTER (WHERE restrictions_vegan) AS vegan, count(*) FILTER (WHERE restrictions_gluten) AS gluten,
    count(*) FILTER (WHERE restrictions_lactose) AS lactose, count(*) FILTER (WHERE restrictions_ovolacto) AS ovolacto,
    count(*) FILTER (WHERE restrictions_high_fod_maps) AS high_fod_maps
FROM dim_mp GROUP BY meal_plan_group"""

TOP_PRESCRIBED_MEDICINES_SQL = _with(CLOCK, SILVER_PRESCRIPTIONS, SILVER_MEDICINES, DIM_MEDICINES) + """, per AS (
    SELECT medicine_id, min(medicine_name) AS medicine_name, count(DISTINCT customer_id) AS customers
    FROM dim_med GROUP BY medicine_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY customers DESC, medicine_id) AS INTEGER) AS rank, medicine_id, medicine_name, customers
    FROM per) WHERE rank <= 10"""

TOP_WEIGHT_LOSERS_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT, JOURNEY) + """SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_pct_change, customer_id) AS INTEGER) AS rank, customer_id,
           first_weight, last_weight, total_pct_change
    FROM journey_c WHERE kept_weighins >= 2 AND total_pct_change IS NOT NULL) WHERE rank <= 20"""

CHURN_COHORT_RETENTION_SQL = _with(CLOCK, SILVER_CUSTOMER) + """, base AS (
    SELECT CAST(date_trunc('month', first_start_date) AS DATE) AS cohort_month, churn_date FROM silver_c
    WHERE first_start_date IS NOT NULL
), grid AS (
    SELECT DISTINCT cohort_month, CAST(unnest(range(0, (year(today) * 12 + month(today)) - (year(cohort_month) * 12 + month(cohort_month)) + 1)) AS INTEGER) AS months_since
    FROM base, clock
)
SELECT g.cohort_month, g.months_since,
    (SELECT count(*) FROM base b WHERE b.cohort_month = g.cohort_month) AS cohort_size,
    (SELECT count(*) FROM base b WHERE b.cohort_month = g.cohort_month
        AND (b.churn_date IS NULL OR b.churn_date > last_day(g.cohort_month + to_months(g.months_since)))) AS retained
FROM grid g"""

ACQUISITION_FUNNEL_BY_CHANNEL_SQL = _with(CLOCK, SILVER_CUSTOMER, BRONZE_WEIGHINS, SILVER_WEIGHINS) + """SELECT
    origin_channel_group, count(*) AS customers, count(acquired_date) AS acquired, count(first_start_date) AS started,
    count(first_payment_date) AS paid,
    count(*) FILTER (WHERE customer_id IN (SELECT owner_id FROM silver_w WHERE owner_id IS NOT NULL)) AS weighed,
    count(*) FILTER (WHERE churn_status = 'churn') AS churned,
    CAST(quantile_cont(first_payment_date - acquired_date, 0.5) AS DOUBLE) AS median_days_to_payment
FROM silver_c GROUP BY 1"""

MEDICINE_DOSAGE_OPTIONS_SQL = _with(CLOCK, SILVER_MEDICINES) + """SELECT * FROM (
    SELECT medicine_id, name, 0 AS slot, dosage_0 AS dosage FROM silver_med UNION ALL
    SELECT medicine_id, name, 1, dosage_1 FROM silver_med UNION ALL
    SELECT medicine_id, name, 2, dosage_2 FROM silver_med UNION ALL
    SELECT medicine_id, name, 3, dosage_3 FROM silver_med UNION ALL
    SELECT medicine_id, name, 4, dosage_4 FROM silver_med UNION ALL
    SELECT medicine_id, name, 5, dosage_5 FROM silver_med UNION ALL
    SELECT medicine_id, name, 6, dosage_6 FROM silver_med UNION ALL
    SELECT medicine_id, name, 7, dosage_7 FROM silver_med) WHERE dosage IS NOT NULL"""

ACTIVE_MEAL_PLANS_ON_DATE_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, DIM_MEAL_PLAN) + """SELECT customer_id,
    meal_plan_id, min(meal_plan_name) AS meal_plan_name, count(*) AS active_rows
FROM dim_mp, clock
WHERE start_date IS NOT NULL AND CAST(start_date AS DATE) <= today AND (end_date IS NULL OR CAST(end_date AS DATE) >= today)
GROUP BY customer_id, meal_plan_id"""

CONFLICTING_MEAL_PLANS_SQL = _with(CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS) + """, plans AS (
    SELECT DISTINCT * FROM silver_cmp WHERE start_date IS NOT NULL AND meal_plan_id IS NOT NULL
)
SELECT a.customer_id, a.customer_meal_plan_id AS first_assignment, a.meal_plan_id AS first_plan,
    b.customer_meal_plan_id AS second_assignment, b.meal_plan_id AS second_plan,
    b.start_date AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM plans a JOIN plans b ON a.customer_id = b.customer_id AND a.meal_plan_id <> b.meal_plan_id
    AND (a.start_date, a.customer_meal_plan_id, a.meal_plan_id) < (b.start_date, b.customer_meal_plan_id, b.meal_plan_id)
WHERE b.start_date < coalesce(least(a.end_date, b.end_date), 'infinity'::TIMESTAMP)"""

CHURN_SURVIVAL_CURVES_SQL = _with(CLOCK, SILVER_CUSTOMER) + """, stays AS (
    SELECT dimension, value, CAST(date_diff('day', first_start_date, coalesce(churn_date, today)) AS INTEGER) AS days, churn_date IS NOT NULL AS gone
    FROM clock, (SELECT 'customer_plan' AS dimension, customer_plan AS value, first_start_date, churn_date FROM silver_c
          UNION ALL SELECT 'origin_channel_group', origin_channel_group, first_start_date, churn_date FROM silver_c)
    WHERE first_start_date <= coalesce(churn_date, today)
), steps AS (
    SELECT dimension, value, days, (SELECT count(*) FROM stays o WHERE o.dimension = s.dimension AND o.value IS NOT DISTINCT FROM s.value AND o.days >= s.days) AS at_risk,
        count(*) AS churned
    FROM stays s WHERE gone GROUP BY dimension, value, days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY dimension, value ORDER BY days) AS survival FROM steps"""

SILVER_REJECTS_QUARANTINE_SQL = _with(CLOCK, BRONZE_WEIGHINS) + """, cust AS (
    SELECT 'customer_raw' AS source_table, "CustomerId" AS record_id, 'missing_id' AS rule FROM customer_raw WHERE "CustomerId" IS NULL
), cmp AS (
    SELECT 'customer_meal_plan' AS source_table, "_id" AS record_id, CASE
        WHEN "_id" IS NULL THEN 'missing_id' WHEN "customerId" IS NULL THEN 'missing_customer'
        WHEN nullif("createdAt", '') IS NULL THEN 'missing_created'
        WHEN CAST(nullif("createdAt", '') AS TIMESTAMP) > midnight THEN 'future_created'
        WHEN CAST(nullif("startDate", '') AS TIMESTAMP) > midnight THEN 'future_start'
        WHEN CAST(nullif("endDate", '') AS TIMESTAMP) > midnight THEN 'future_end' END AS rule
    FROM customer_meal_plan, clock
), cmed AS (
    SELECT 'customer_medicines_prescriptions', "_id", CASE
        WHEN "_id" IS NULL THEN 'missing_id' WHEN "customerId" IS NULL THEN 'missing_customer'
        WHEN nullif("createdAt", '') IS NULL THEN 'missing_created'
        WHEN CAST(nullif("createdAt", '') AS TIMESTAMP) > midnight THEN 'future_created'
        WHEN CAST(nullif("updatedAt", '') AS TIMESTAMP) > midnight THEN 'future_updated' END
    FROM customer_medicines_prescriptions, clock
), cobj AS (
    SELECT 'customer_objectives', "_id", CASE
        WHEN "_id" IS NULL THEN 'missing_id' WHEN "customerId" IS NULL THEN 'missing_customer'
        WHEN nullif("createdAt", '') IS NULL THEN 'missing_created'
        WHEN CAST(nullif("createdAt", '') AS TIMESTAMP) > midnight THEN 'future_created' END
    FROM customer_objectives, clock
), mp AS (
    SELECT 'meal_plans', "_id", CASE
        WHEN "_id" IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'missing_name'
        WHEN nullif("createdAt", '') IS NULL THEN 'missing_created'
        WHEN CAST(nullif("createdAt", '') AS TIMESTAMP) > midnight THEN 'future_created' END
    FROM meal_plans, clock
), med AS (
    SELECT 'medicines', "_id", CASE WHEN "_id" IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'missing_name' END FROM medicines
), obj AS (
    SELECT 'objectives', "_id", CASE WHEN "_id" IS NULL THEN 'missing_id' END FROM objectives
), w AS (
    SELECT 'raw_weighins', id, CASE
        WHEN id IS NULL THEN 'missing_id' WHEN created_at IS NULL THEN 'missing_created'
        WHEN NOT coalesce(age BETWEEN 1 AND 100, false) THEN 'age_out_of_range'
        WHEN NOT coalesce(height BETWEEN 50 AND 300, false) THEN 'height_out_of_range'
        WHEN deleted_at > midnight THEN 'future_deleted' END
    FROM bronze_w, clock
)
SELECT * FROM (
    SELECT * FROM cust UNION ALL SELECT * FROM cmp UNION ALL SELECT * FROM cmed UNION ALL SELECT * FROM cobj
    UNION ALL SELECT * FROM mp UNION ALL SELECT * FROM med UNION ALL SELECT * FROM obj UNION ALL SELECT * FROM w
) WHERE rule IS NOT NULL"""

GOLD_KEY_DUPLICATES_SQL = _with(
    CLOCK, SILVER_MEAL_PLANS, SILVER_MEDICINES, SILVER_OBJECTIVES, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_PRESCRIPTIONS,
    SILVER_OBJECTIVE_ASSIGNMENTS, DIM_MEAL_PLAN, DIM_MEDICINES, DIM_OBJECTIVES,
) + """SELECT * FROM (
    SELECT 'silver_meal_plans' AS table_name, meal_plan_id AS id_value, count(*) AS occurrences FROM silver_mp GROUP BY 2
    UNION ALL SELECT 'silver_medicines', medicine_id, count(*) FROM silver_med GROUP BY 2
    UNION ALL SELECT 'silver_objectives', objectives_id, count(*) FROM silver_obj GROUP BY 2
    UNION ALL SELECT 'gold_dim_meal_plan', customer_id, count(*) FROM dim_mp GROUP BY 2
    UNION ALL SELECT 'gold_dim_medicines', customer_id, count(*) FROM dim_med GROUP BY 2
    UNION ALL SELECT 'gold_dim_objectives', customer_id, count(*) FROM dim_obj GROUP BY 2
) WHERE occurrences >= 2 AND id_value IS NOT NULL"""

ORPHAN_ASSIGNMENTS_SQL = _with(
    CLOCK, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_MEAL_PLANS, SILVER_PRESCRIPTIONS, SILVER_MEDICINES,
    SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_OBJECTIVES,
) + """SELECT 'customer_meal_plan' AS source_table, customer_meal_plan_id AS assignment_id, customer_id,
    meal_plan_id AS catalogue_ref, CAST(NULL AS BOOLEAN) AS matches_catalogue_key
FROM silver_cmp a WHERE NOT EXISTS (SELECT 1 FROM silver_mp p WHERE p.meal_plan_id = a.meal_plan_id)
UNION ALL
SELECT 'customer_medicines_prescriptions', customer_medicines_prescriptions_id, customer_id, medicine_id, CAST(NULL AS BOOLEAN)
FROM silver_cmed a WHERE NOT EXISTS (SELECT 1 FROM silver_med m WHERE m.medicine_id = a.medicine_id)
UNION ALL
SELECT 'customer_objectives', customer_objectives_id, customer_id, objective,
    EXISTS (SELECT 1 FROM silver_obj o WHERE o.key = a.objective)
FROM silver_cobj a WHERE NOT EXISTS (SELECT 1 FROM silver_obj o WHERE o.objectives_id = a.objective)"""

ASSIGNMENTS_UNKNOWN_CUSTOMER_SQL = _with(
    CLOCK, SILVER_CUSTOMER, SILVER_MEAL_PLAN_ASSIGNMENTS, SILVER_PRESCRIPTIONS, SILVER_OBJECTIVE_ASSIGNMENTS
) + """, tagged AS (
    SELECT 'customer_meal_plan' AS source_table, customer_id FROM silver_cmp
    UNION ALL SELECT 'customer_medicines_prescriptions', customer_id FROM silver_cmed
    UNION ALL SELECT 'customer_objectives', customer_id FROM silver_cobj
)
SELECT source_table, customer_id, count(*) AS rows FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM silver_c c WHERE c.customer_id = t.customer_id)
GROUP BY source_table, customer_id"""

WEIGHINS_UNKNOWN_CUSTOMER_SQL = _with(CLOCK, SILVER_CUSTOMER, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + """SELECT
    customer_id, count(*) AS fact_rows, min(weighin_date) AS first_weighin, max(weighin_date) AS last_weighin
FROM fact_ids f WHERE NOT EXISTS (SELECT 1 FROM silver_c c WHERE c.customer_id = f.customer_id)
GROUP BY customer_id"""

WEIGHIN_SYNC_REEMISSIONS_SQL = """SELECT json_extract_string(_airbyte_data, '$._id."$oid"') AS weighin_id,
    count(*) AS emissions, count(DISTINCT _airbyte_ab_id) AS record_ids, count(DISTINCT _airbyte_data) AS distinct_documents,
    min(_airbyte_emitted_at) AS first_emitted_at, max(_airbyte_emitted_at) AS last_emitted_at
FROM raw_weighins WHERE json_extract_string(_airbyte_data, '$._id."$oid"') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

CUSTOMER_VERSION_CONFLICTS_SQL = _with(CLOCK, SILVER_CUSTOMER) + """, versions AS (
    SELECT "CustomerId" AS customer_id, count(*) AS versions,
           count(*) FILTER (WHERE NOT coalesce(CAST(nullif("customerCreatedAt", '') AS TIMESTAMP) <= as_of, false)) AS null_created_versions
    FROM customer_raw, clock WHERE "CustomerId" IS NOT NULL GROUP BY 1
), distinct_rows AS (
    SELECT "CustomerId" AS customer_id, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * FROM customer_raw) WHERE "CustomerId" IS NOT NULL GROUP BY 1
)
SELECT v.customer_id, v.versions, d.distinct_versions, c.customer_created_at AS winning_created_at, v.null_created_versions
FROM versions v JOIN distinct_rows d USING (customer_id) LEFT JOIN silver_c c USING (customer_id) WHERE v.versions >= 2"""

LATE_WEIGHIN_REPORT_SQL = _with(BRONZE_WEIGHINS) + """, d AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start_date,
           epoch_us(_airbyte_emitted_at) - epoch_us(CAST(created_at AS TIMESTAMP)) AS delay
    FROM bronze_w WHERE created_at IS NOT NULL
)
SELECT week_start_date, count(*) AS weighins, count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_weighins,
       count(*) FILTER (WHERE delay < 0) AS early_weighins, max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1"""


RAW_CAST_VALIDATION_SQL = """WITH checks AS (
    SELECT 'customer_raw' AS source_table, c.column_name, c.value
    FROM customer_raw, LATERAL (VALUES
        ('customerBirthDate', "customerBirthDate", 'date'), ('firstStartDate', "firstStartDate", 'date'),
        ('acquiredDate', "acquiredDate", 'date'), ('firstPaymentDate', "firstPaymentDate", 'date'),
        ('lastChargePaidDate', "lastChargePaidDate", 'date'), ('churnDate', "churnDate", 'date'),
        ('customerCreatedAt', "customerCreatedAt", 'timestamp'), ('customerHeight', "customerHeight", 'double'),
        ('customerInOnboarding', "customerInOnboarding", 'boolean')) AS c(column_name, value, kind)
    WHERE c.value IS NOT NULL AND c.value <> '' AND CASE c.kind
        WHEN 'date' THEN TRY_CAST(c.value AS DATE) IS NULL
        WHEN 'timestamp' THEN TRY_CAST(c.value AS TIMESTAMP) IS NULL
        WHEN 'double' THEN TRY_CAST(c.value AS DOUBLE) IS NULL
        ELSE lower(c.value) NOT IN ('true', 'false', 't', 'f') END
    UNION ALL
    SELECT 'customer_meal_plan', c.column_name, c.value
    FROM customer_meal_plan, LATERAL (VALUES ('createdAt', "createdAt"), ('startDate', "startDate"), ('endDate', "endDate")) AS c(column_name, value)
    WHERE c.value IS NOT NULL AND c.value <> '' AND TRY_CAST(c.value AS TIMESTAMP) IS NULL
    UNION ALL
    SELECT 'customer_medicines_prescriptions', c.column_name, c.value
    FROM customer_medicines_prescriptions, LATERAL (VALUES ('createdAt', "createdAt"), ('updatedAt', "updatedAt")) AS c(column_name, value)
    WHERE c.value IS NOT NULL AND c.value <> '' AND TRY_CAST(c.value AS TIMESTAMP) IS NULL
    UNION ALL
    SELECT 'customer_objectives', c.column_name, c.value
    FROM customer_objectives, LATERAL (VALUES ('createdAt', "createdAt"), ('startDate', "startDate"), ('updatedAt', "updatedAt")) AS c(column_name, value)
    WHERE c.value IS NOT NULL AND c.value <> '' AND TRY_CAST(c.value AS TIMESTAMP) IS NULL
    UNION ALL
    SELECT 'meal_plans', 'createdAt', "createdAt" FROM meal_plans
    WHERE "createdAt" IS NOT NULL AND "createdAt" <> '' AND TRY_CAST("createdAt" AS TIMESTAMP) IS NULL
    UNION ALL
    SELECT 'medicines', 'deletedAt', "deletedAt" FROM medicines
    WHERE "deletedAt" IS NOT NULL AND "deletedAt" <> '' AND TRY_CAST("deletedAt" AS TIMESTAMP) IS NULL
)
SELECT source_table, column_name, value AS bad_value, count(*) AS occurrences FROM checks GROUP BY 1, 2, 3"""

HEAVY_WEIGHIN_ACCOUNTS_SQL = _with(BRONZE_WEIGHINS) + """, owned AS (SELECT owner_id FROM bronze_w WHERE owner_id IS NOT NULL),
counts AS (SELECT owner_id, count(*) AS approx_weighins FROM owned GROUP BY owner_id)
SELECT owner_id, approx_weighins, approx_weighins / (SELECT count(*) FROM owned) AS approx_share
FROM counts WHERE approx_weighins >= 0.01 * (SELECT count(*) FROM owned)"""

FACT_WEIGHINS_WEEKLY_EXPORT_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT) + """SELECT
    CAST(date_trunc('week', weighin_date) AS DATE) AS week_start_date, * EXCLUDE (weighin_id) FROM fact_ids"""

WEIGHIN_JSON_KEY_AUDIT_SQL = """WITH keys AS (
    SELECT DISTINCT r.rowid AS doc, k.key
    FROM (SELECT row_number() OVER () AS rowid, _airbyte_data FROM raw_weighins) r,
         LATERAL (SELECT unnest(json_keys(r._airbyte_data)) AS key) k
), expected(key) AS (VALUES
""" + _EXPECTED_KEY_ROWS + """)
SELECT k.key AS json_key, count(*) AS documents,
       (SELECT min(e.key) FROM expected e WHERE lower(e.key) = lower(k.key)) AS close_match
FROM keys k WHERE k.key NOT IN (SELECT key FROM expected) GROUP BY k.key"""

LAYER_ROW_RECONCILIATION_SQL = _with(CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, SILVER_CUSTOMER, SILVER_MEAL_PLAN_ASSIGNMENTS,
    SILVER_PRESCRIPTIONS, SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_MEAL_PLANS, SILVER_MEDICINES, SILVER_OBJECTIVES) + """SELECT * FROM (VALUES
    ('customer_raw', (SELECT count(*) FROM customer_raw), (SELECT count(*) FROM customer_raw), (SELECT count(*) FROM silver_c),
        (SELECT count(*) FROM customer_raw WHERE "CustomerId" IS NULL),
        (SELECT count(*) FROM customer_raw WHERE "CustomerId" IS NOT NULL) - (SELECT count(*) FROM silver_c)),
    ('customer_meal_plan', (SELECT count(*) FROM customer_meal_plan), (SELECT count(*) FROM customer_meal_plan),
        (SELECT count(*) FROM silver_cmp), (SELECT count(*) FROM customer_meal_plan) - (SELECT count(*) FROM silver_cmp), 0),
    ('customer_medicines_prescriptions', (SELECT count(*) FROM customer_medicines_prescriptions), (SELECT count(*) FROM customer_medicines_prescriptions),
        (SELECT count(*) FROM silver_cmed), (SELECT count(*) FROM customer_medicines_prescriptions) - (SELECT count(*) FROM silver_cmed), 0),
    ('customer_objectives', (SELECT count(*) FROM customer_objectives), (SELECT count(*) FROM customer_objectives),
        (SELECT count(*) FROM silver_cobj), (SELECT count(*) FROM customer_objectives) - (SELECT count(*) FROM silver_cobj), 0),
    ('meal_plans', (SELECT count(*) FROM meal_plans), (SELECT count(*) FROM meal_plans), (SELECT count(*) FROM silver_mp),
        (SELECT count(*) FROM meal_plans) - (SELECT count(*) FROM silver_mp), 0),
    ('medicines', (SELECT count(*) FROM medicines), (SELECT count(*) FROM medicines), (SELECT count(*) FROM silver_med),
        (SELECT count(*) FROM medicines) - (SELECT count(*) FROM silver_med), 0),
    ('objectives', (SELECT count(*) FROM objectives), (SELECT count(*) FROM objectives), (SELECT count(*) FROM silver_obj),
        (SELECT count(*) FROM objectives) - (SELECT count(*) FROM silver_obj), 0),
    ('raw_weighins', (SELECT count(*) FROM raw_weighins), (SELECT count(*) FROM raw_weighins), (SELECT count(*) FROM silver_w),
        (SELECT count(*) FROM raw_weighins) - (SELECT count(*) FROM silver_w), 0)
) AS t(source_table, raw_rows, bronze_rows, silver_rows, rejected_rows, deduplicated_rows)"""


REBUILD_LAYER_SQL = """SELECT * FROM (VALUES
    ('bronze_customer', (SELECT count(*) FROM customer_raw)),
    ('bronze_customer_meal_plan', (SELECT count(*) FROM customer_meal_plan)),
    ('bronze_customer_medicines_prescriptions', (SELECT count(*) FROM customer_medicines_prescriptions)),
    ('bronze_customer_objectives', (SELECT count(*) FROM customer_objectives)),
    ('bronze_meal_plans', (SELECT count(*) FROM meal_plans)),
    ('bronze_medicines', (SELECT count(*) FROM medicines)),
    ('bronze_objectives', (SELECT count(*) FROM objectives)),
    ('bronze_weighins', (SELECT count(*) FROM raw_weighins))
) AS t(table_name, row_count)"""

WAREHOUSE_FULL_REBUILD_SQL = _with(
    CLOCK, BRONZE_WEIGHINS, SILVER_WEIGHINS, WEEKLY_SURVIVORS, FACT, SILVER_CUSTOMER, SILVER_MEAL_PLAN_ASSIGNMENTS,
    SILVER_PRESCRIPTIONS, SILVER_OBJECTIVE_ASSIGNMENTS, SILVER_MEAL_PLANS, SILVER_MEDICINES, SILVER_OBJECTIVES,
    DIM_MEAL_PLAN, DIM_MEDICINES, DIM_OBJECTIVES,
) + """SELECT * FROM (VALUES
    ('bronze', 'bronze_customer', (SELECT count(*) FROM customer_raw)),
    ('bronze', 'bronze_customer_meal_plan', (SELECT count(*) FROM customer_meal_plan)),
    ('bronze', 'bronze_customer_medicines_prescriptions', (SELECT count(*) FROM customer_medicines_prescriptions)),
    ('bronze', 'bronze_customer_objectives', (SELECT count(*) FROM customer_objectives)),
    ('bronze', 'bronze_meal_plans', (SELECT count(*) FROM meal_plans)),
    ('bronze', 'bronze_medicines', (SELECT count(*) FROM medicines)),
    ('bronze', 'bronze_objectives', (SELECT count(*) FROM objectives)),
    ('bronze', 'bronze_weighins', (SELECT count(*) FROM raw_weighins)),
    ('silver', 'silver_customer', (SELECT count(*) FROM silver_c)),
    ('silver', 'silver_customer_meal_plan', (SELECT count(*) FROM silver_cmp)),
    ('silver', 'silver_customer_medicines_prescriptions', (SELECT count(*) FROM silver_cmed)),
    ('silver', 'silver_customer_objectives', (SELECT count(*) FROM silver_cobj)),
    ('silver', 'silver_meal_plans', (SELECT count(*) FROM silver_mp)),
    ('silver', 'silver_medicines', (SELECT count(*) FROM silver_med)),
    ('silver', 'silver_objectives', (SELECT count(*) FROM silver_obj)),
    ('silver', 'silver_weighins', (SELECT count(*) FROM silver_w)),
    ('gold', 'gold_dim_customer', (SELECT count(*) FROM silver_c)),
    ('gold', 'gold_dim_meal_plan', (SELECT count(*) FROM dim_mp)),
    ('gold', 'gold_dim_medicines', (SELECT count(*) FROM dim_med)),
    ('gold', 'gold_dim_objectives', (SELECT count(*) FROM dim_obj)),
    ('gold', 'gold_fact_weighins', (SELECT count(*) FROM fact_ids))
) AS t(layer, table_name, row_count)"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "bronze_customer": BRONZE_CUSTOMER_SQL,
    "bronze_customer_meal_plan": BRONZE_CUSTOMER_MEAL_PLAN_SQL,
    "bronze_customer_medicines_prescriptions": BRONZE_CUSTOMER_MEDICINES_PRESCRIPTIONS_SQL,
    "bronze_customer_objectives": BRONZE_CUSTOMER_OBJECTIVES_SQL,
    "bronze_meal_plans": BRONZE_MEAL_PLANS_SQL,
    "bronze_medicines": BRONZE_MEDICINES_SQL,
    "bronze_objectives": BRONZE_OBJECTIVES_SQL,
    "bronze_weighins": BRONZE_WEIGHINS_SQL,
    "silver_customer": SILVER_CUSTOMER_SQL,
    "silver_customer_meal_plan": SILVER_CUSTOMER_MEAL_PLAN_SQL,
    "silver_customer_medicines_prescriptions": SILVER_CUSTOMER_MEDICINES_PRESCRIPTIONS_SQL,
    "silver_customer_objectives": SILVER_CUSTOMER_OBJECTIVES_SQL,
    "silver_meal_plans": SILVER_MEAL_PLANS_SQL,
    "silver_medicines": SILVER_MEDICINES_SQL,
    "silver_objectives": SILVER_OBJECTIVES_SQL,
    "silver_weighins": SILVER_WEIGHINS_SQL,
    "gold_dim_customer": GOLD_DIM_CUSTOMER_SQL,
    "gold_dim_meal_plan": GOLD_DIM_MEAL_PLAN_SQL,
    "gold_dim_medicines": GOLD_DIM_MEDICINES_SQL,
    "gold_dim_objectives": GOLD_DIM_OBJECTIVES_SQL,
    "gold_fact_weighins": GOLD_FACT_WEIGHINS_SQL,
    "weekly_weight_stats": WEEKLY_WEIGHT_STATS_SQL,
    "customer_weight_quartiles": CUSTOMER_WEIGHT_QUARTILES_SQL,
    "weighin_sequence_numbers": WEIGHIN_SEQUENCE_NUMBERS_SQL,
    "weighin_outlier_audit": WEIGHIN_OUTLIER_AUDIT_SQL,
    "weight_moving_average_7d": WEIGHT_MOVING_AVERAGE_7D_SQL,
    "customer_weight_journey": CUSTOMER_WEIGHT_JOURNEY_SQL,
    "weekly_active_weighers": WEEKLY_ACTIVE_WEIGHERS_SQL,
    "weighin_engagement_streaks": WEIGHIN_ENGAGEMENT_STREAKS_SQL,
    "customer_weight_trend": CUSTOMER_WEIGHT_TREND_SQL,
    "body_composition_by_cohort": BODY_COMPOSITION_BY_COHORT_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "meal_plan_weight_outcomes": MEAL_PLAN_WEIGHT_OUTCOMES_SQL,
    "objective_progress": OBJECTIVE_PROGRESS_SQL,
    "weighin_treatment_context": WEIGHIN_TREATMENT_CONTEXT_SQL,
    "medicine_cohort_weight_change": MEDICINE_COHORT_WEIGHT_CHANGE_SQL,
    "medicine_effect_matched": MEDICINE_EFFECT_MATCHED_SQL,
    "staff_caseload": STAFF_CASELOAD_SQL,
    "meal_plan_restriction_summary": MEAL_PLAN_RESTRICTION_SUMMARY_SQL,
    "top_prescribed_medicines": TOP_PRESCRIBED_MEDICINES_SQL,
    "top_weight_losers": TOP_WEIGHT_LOSERS_SQL,
    "churn_cohort_retention": CHURN_COHORT_RETENTION_SQL,
    "acquisition_funnel_by_channel": ACQUISITION_FUNNEL_BY_CHANNEL_SQL,
    "medicine_dosage_options": MEDICINE_DOSAGE_OPTIONS_SQL,
    "active_meal_plans_on_date": ACTIVE_MEAL_PLANS_ON_DATE_SQL,
    "conflicting_meal_plans": CONFLICTING_MEAL_PLANS_SQL,
    "churn_survival_curves": CHURN_SURVIVAL_CURVES_SQL,
    "silver_rejects_quarantine": SILVER_REJECTS_QUARANTINE_SQL,
    "gold_key_duplicates": GOLD_KEY_DUPLICATES_SQL,
    "orphan_assignments": ORPHAN_ASSIGNMENTS_SQL,
    "assignments_unknown_customer": ASSIGNMENTS_UNKNOWN_CUSTOMER_SQL,
    "weighins_unknown_customer": WEIGHINS_UNKNOWN_CUSTOMER_SQL,
    "weighin_sync_reemissions": WEIGHIN_SYNC_REEMISSIONS_SQL,
    "customer_version_conflicts": CUSTOMER_VERSION_CONFLICTS_SQL,
    "late_weighin_report": LATE_WEIGHIN_REPORT_SQL,
    "raw_cast_validation": RAW_CAST_VALIDATION_SQL,
    "heavy_weighin_accounts": HEAVY_WEIGHIN_ACCOUNTS_SQL,
    "fact_weighins_weekly_export": FACT_WEIGHINS_WEEKLY_EXPORT_SQL,
    "weighin_json_key_audit": WEIGHIN_JSON_KEY_AUDIT_SQL,
    "layer_row_reconciliation": LAYER_ROW_RECONCILIATION_SQL,
    "rebuild_layer": REBUILD_LAYER_SQL,
    "warehouse_full_rebuild": WAREHOUSE_FULL_REBUILD_SQL,
}

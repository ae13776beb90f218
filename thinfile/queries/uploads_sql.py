"""DuckDB reference SQL for the queries in `uploads`."""

from thinfile.queries.common_sql import (
    BILLS,
    DEVICE_LOGS,
    LAND,
    PROFILES,
    SESSIONS,
    TRANSACTIONS,
    round_half_up,
)

_SEGMENTS = (
    "('salaried_urban', 'gig_worker', 'rural_farmer', 'shg_woman', 'small_vendor')"
)

# Per upload: (primary key, cleaning filter applied in addition to the non-null key check, value validation rules).
_UPLOAD_RULES = {
    "user_profiles": (
        "user_id",
        "monthly_income_actual > 0",
        {
            "valid_segment": f"segment IN {_SEGMENTS}",
            "valid_age": "age BETWEEN 18 AND 70",
            "valid_income": "monthly_income_actual > 0",
        },
    ),
    "upi_transactions": (
        "txn_id",
        "amount > 0",
        {"valid_amount": "amount > 0", "valid_type": "txn_type IN ('credit', 'debit')"},
    ),
    "bill_payments": (
        "bill_id",
        "bill_amount > 0",
        {"valid_amount": "bill_amount > 0"},
    ),
    "land_records": ("record_id", "true", {}),
    "device_logs": ("log_id", "true", {}),
    "literacy_engagement": (
        "engagement_id",
        "quiz_score BETWEEN 0 AND 100",
        {"valid_quiz_score": "quiz_score BETWEEN 0 AND 100"},
    ),
}

_VALIDATION_CHECKS = " UNION ALL ".join(
    [
        *(f"""SELECT '{table}' AS dataset, 'unique_key' AS check_name,
                count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS violations
            FROM {table}""" for table, (key, _, _) in _UPLOAD_RULES.items()),
        "SELECT 'user_profiles', 'valid_user_id', count(*) FROM user_profiles WHERE user_id IS NULL",
        *(
            f"SELECT '{table}', '{name}', count(*) FROM {table} WHERE ({rule}) IS NOT TRUE"
            for table, (_, _, rules) in _UPLOAD_RULES.items()
            for name, rule in rules.items()
        ),
    ]
)

VALIDATE_UPLOADS = f"""
SELECT *,
    CASE WHEN max(violations) OVER (PARTITION BY dataset) = 0 THEN 'ok' ELSE 'fail' END AS dataset_status,
    max(violations) OVER () = 0 AS all_valid
FROM ({_VALIDATION_CHECKS})"""

EXPECTATION_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{name}' AS rule,
        count(*) FILTER ({rule}) AS pass_count,
        count(*) FILTER (({rule}) IS NOT TRUE) AS fail_count,
        count(*) FILTER (({rule}) IS NOT TRUE AND {key} IS NOT NULL AND {cleaning_filter}) AS kept_fail_count
    FROM {table}"""
    for table, (key, cleaning_filter, rules) in _UPLOAD_RULES.items()
    for name, rule in {f"valid_{key}": f"{key} IS NOT NULL", **rules}.items()
)

_OWNER_COUNT = "count(*) FILTER (property_type IS DISTINCT FROM 'none')"

DATASET_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, '{metric}' AS metric, ({agg_expr})::DOUBLE AS value FROM {table}"
    for table, metric, agg_expr in [
        *((table, "row_count", "count(*)") for table in _UPLOAD_RULES),
        ("upi_transactions", "distinct_users", "count(DISTINCT user_id)"),
        ("device_logs", "distinct_users", "count(DISTINCT user_id)"),
        ("literacy_engagement", "distinct_users", "count(DISTINCT user_id)"),
        ("bill_payments", "distinct_bill_types", "count(DISTINCT bill_type)"),
        ("user_profiles", "distinct_segments", "count(DISTINCT segment)"),
        ("user_profiles", "default_rate", "avg(default_flag::INT)"),
        ("land_records", "owner_count", _OWNER_COUNT),
        ("land_records", "owner_share", f"{_OWNER_COUNT} / nullif(count(*), 0)"),
    ]
)

TABLE_STATS = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, true AS present, count(*) AS row_count,
                (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count
            FROM {table}"""
            for table in (*_UPLOAD_RULES, "issued_scores", "score_changes")
        ),
        "SELECT 'archived_scores', false, NULL, NULL",
    ]
)

CLEAN_PROFILES = f"""
SELECT *,
    CASE WHEN monthly_income_actual < 10000 THEN 'low' WHEN monthly_income_actual < 25000 THEN 'medium'
        WHEN monthly_income_actual < 50000 THEN 'high' ELSE 'very_high' END AS income_bucket,
    (aadhaar_linked::INT + pan_linked::INT) / 2 AS kyc_completeness
FROM {PROFILES}"""

PROFILE_DIMENSION = f"""
SELECT * EXCLUDE (savings_ratio, bill_payment_timeliness, income_cv, nighttime_txn_ratio) FROM ({CLEAN_PROFILES})"""

CLEAN_TRANSACTIONS = f"""
SELECT *, timestamp::DATE AS txn_date, hour(timestamp)::INT AS hour_of_day,
    (dayofweek(timestamp) + 1)::INT AS day_of_week, month(timestamp)::INT AS month,
    txn_type = 'credit' AS is_credit, hour(timestamp) BETWEEN 0 AND 5 AS is_nighttime,
    CASE WHEN amount < 100 THEN 'micro' WHEN amount < 500 THEN 'small' WHEN amount < 2000 THEN 'medium'
        WHEN amount < 10000 THEN 'large' ELSE 'very_large' END AS amount_bucket
FROM {TRANSACTIONS}"""

CLEAN_BILLS = f"""
SELECT *, payment_date IS NOT NULL AS is_paid,
    (CASE WHEN payment_date IS NULL THEN 999 ELSE payment_date - due_date END)::INT AS days_late,
    CASE WHEN payment_date IS NULL THEN 'unpaid' WHEN days_before_after_due <= -3 THEN 'early'
        WHEN days_before_after_due <= 0 THEN 'on_time' WHEN days_before_after_due <= 7 THEN 'slightly_late'
        ELSE 'very_late' END AS payment_category,
    (sum(is_on_time::INT) OVER (PARTITION BY user_id, bill_type ORDER BY month NULLS FIRST))::BIGINT
        AS on_time_cumsum
FROM {BILLS}"""

CLEAN_LAND_RECORDS = f"""
SELECT *, property_type <> 'none' AS has_property,
    CASE WHEN estimated_value_inr = 0 THEN 'none' WHEN estimated_value_inr < 500000 THEN '0-5L'
        WHEN estimated_value_inr < 1500000 THEN '5-15L' WHEN estimated_value_inr < 5000000 THEN '15-50L'
        ELSE '50L+' END AS value_bucket,
    (CASE ownership_status WHEN 'owned' THEN 1 WHEN 'joint' THEN 0.7 WHEN 'family' THEN 0.4
        WHEN 'leased' THEN 0.2 ELSE 0 END)::DOUBLE AS ownership_score,
    coalesce(2025 - registration_year, 0) AS property_age_years
FROM {LAND}"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

CLEAN_DEVICE_LOGS = f"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(timestamp, '{_TIMESTAMP_PATTERN}') AND timestamp NOT LIKE '0000%'
        THEN try_cast(timestamp AS TIMESTAMP) END AS timestamp)
FROM {DEVICE_LOGS}"""

CLEAN_LITERACY = f"""
SELECT *, session_timestamp::DATE AS session_date,
    CASE WHEN quiz_score >= 80 THEN 'excellent' WHEN quiz_score >= 60 THEN 'good'
        WHEN quiz_score >= 40 THEN 'fair' ELSE 'needs_improvement' END AS score_category,
    {round_half_up("time_spent_seconds / 60", 1)} AS time_spent_minutes
FROM {SESSIONS}"""

_CLEANED_UPLOADS = dict(
    zip(
        _UPLOAD_RULES,
        (PROFILES, TRANSACTIONS, BILLS, LAND, DEVICE_LOGS, SESSIONS),
        strict=True,
    )
)

BUILD_LAYERED_TABLES = " UNION ALL ".join(
    [
        *(
            f"""SELECT 'bronze_{table}' AS table_name, 'bronze' AS layer, count(*) AS row_count,
                count(DISTINCT user_id) AS user_count, NULL::BIGINT AS dropped_count
            FROM {table}
            UNION ALL
            SELECT 'silver_{table}', 'silver', count(*), count(DISTINCT user_id),
                (SELECT count(*) FROM {table}) - count(*)
            FROM {cleaned_relation}"""
            for table, cleaned_relation in _CLEANED_UPLOADS.items()
        ),
        f"SELECT 'gold_user_profiles', 'gold', count(*), count(DISTINCT user_id), NULL FROM {PROFILES}",
        f"""SELECT 'gold_engagement_metrics', 'gold', count(DISTINCT user_id), count(DISTINCT user_id), NULL
        FROM {SESSIONS}""",
        f"""SELECT 'gold_segment_portfolio', 'gold', count(*), NULL, NULL
        FROM (SELECT DISTINCT segment FROM {PROFILES})""",
    ]
)

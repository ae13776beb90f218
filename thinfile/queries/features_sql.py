"""DuckDB reference SQL for the queries in `features`."""

from thinfile.queries.common_sql import (
    BILLS,
    CONFIDENCE,
    DEVICE_LOGS,
    PROFILES,
    SESSIONS,
    TRANSACTIONS,
    round_half_up,
)
from thinfile.queries.uploads_sql import CLEAN_LAND_RECORDS


def _build_stability_sql(expr: str) -> str:
    return (
        f"(1 - least(coalesce(stddev_samp({expr}) / greatest(avg({expr}), 1), 1), 1))"
    )


def _build_ratio_sql(condition: str) -> str:
    return f"(sum(({condition})::INT) / count(*))"


PAYMENT_FEATURES = f"""
WITH bills AS (SELECT * FROM {BILLS} WHERE user_id IS NOT NULL),
debits AS (SELECT * FROM {TRANSACTIONS} WHERE txn_type = 'debit'),
timeliness AS (
    SELECT user_id, {round_half_up(_build_ratio_sql("is_on_time"), 4)} AS bill_payment_timeliness_score FROM bills GROUP BY 1),
regularity AS (
    SELECT user_id, {round_half_up(_build_stability_sql("total"), 4)} AS upi_bill_regularity
    FROM (SELECT user_id, sum(bill_amount) AS total FROM bills WHERE payment_date IS NOT NULL GROUP BY user_id, month)
    GROUP BY 1),
rent AS (
    SELECT user_id, {round_half_up(_build_ratio_sql("is_on_time") + " * " + _build_stability_sql("bill_amount"), 4)} AS rent_payment_consistency
    FROM bills WHERE bill_type = 'rent' GROUP BY 1),
utilities AS (
    SELECT user_id, max(on_time)::BIGINT AS utility_payment_streak
    FROM (SELECT user_id, sum(is_on_time::INT) AS on_time FROM bills
        WHERE bill_type IN ('electricity', 'water', 'gas') GROUP BY user_id, bill_type)
    GROUP BY 1),
diversity AS (
    SELECT user_id, {round_half_up("-sum(p * ln(p))", 4)} AS merchant_diversity_index
    FROM (SELECT user_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS p
        FROM debits GROUP BY user_id, merchant_category)
    GROUP BY 1),
people AS (SELECT user_id, {round_half_up(_build_ratio_sql("is_p2p"), 4)} AS p2p_vs_merchant_ratio FROM debits GROUP BY 1)
SELECT * FROM timeliness LEFT JOIN regularity USING (user_id) LEFT JOIN rent USING (user_id)
    LEFT JOIN utilities USING (user_id) LEFT JOIN diversity USING (user_id) LEFT JOIN people USING (user_id)"""

INFLOW = "coalesce(sum(amount::DECIMAL(28, 6)) FILTER (txn_type = 'credit'), 0)"
OUTFLOW = "coalesce(sum(amount::DECIMAL(28, 6)) FILTER (txn_type <> 'credit'), 0)"

_MONTHLY_TOTALS = f"""(
    SELECT user_id, month(timestamp)::INT AS month, {INFLOW} AS inflow, {OUTFLOW} AS outflow, inflow - outflow AS net
    FROM {TRANSACTIONS} WHERE user_id IS NOT NULL GROUP BY 1, 2)"""

MONTHLY_CASHFLOW = f"""
SELECT user_id, month, inflow::DOUBLE AS monthly_inflow, outflow::DOUBLE AS monthly_outflow,
    net::DOUBLE AS monthly_net
FROM {_MONTHLY_TOTALS}"""

STABILITY_FEATURES = f"""
WITH monthly AS (
    SELECT user_id, {round_half_up(_build_stability_sql("inflow"), 4)} AS income_stability_cv,
        {round_half_up("sum(net) / greatest(sum(inflow), 1)", 4)} AS savings_ratio,
        round(coalesce(12 * sum((2 * x - n - 1) * net) / nullif(2 * max(n * (n * n - 1)), 0), 0)::DECIMAL(38, 7), 2)
            ::DOUBLE AS cashflow_trend,
        {round_half_up("avg(outflow) / greatest(avg(inflow), 1)", 4)} AS expense_to_income_ratio,
        {round_half_up("greatest(sum(net), 0) / greatest(avg(outflow), 1)", 2)} AS emergency_buffer_months
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month NULLS FIRST) AS x,
        count(*) OVER (PARTITION BY user_id) AS n FROM {_MONTHLY_TOTALS})
    GROUP BY 1),
quarterly AS (
    SELECT user_id, {round_half_up(_build_stability_sql("inflow"), 4)} AS seasonal_stability
    FROM (SELECT user_id, sum(inflow) AS inflow FROM {_MONTHLY_TOTALS} GROUP BY user_id, ceil(month / 3))
    GROUP BY 1),
payers AS (
    SELECT user_id, count(DISTINCT merchant_name) AS income_diversification
    FROM {TRANSACTIONS} WHERE txn_type = 'credit' GROUP BY 1)
SELECT user_id, income_stability_cv, savings_ratio, cashflow_trend, expense_to_income_ratio,
    income_diversification, emergency_buffer_months, seasonal_stability
FROM monthly JOIN quarterly USING (user_id) LEFT JOIN payers USING (user_id)"""

_MOST_VALUABLE_PROPERTIES = f"""(
    SELECT * FROM ({CLEAN_LAND_RECORDS}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY estimated_value_inr DESC NULLS LAST, record_id,
        has_property NULLS FIRST, ownership_score, property_age_years, encumbrance_flag NULLS FIRST) = 1)"""

ASSET_FEATURES = f"""
SELECT user_id, has_property AS land_ownership_flag, value_bucket, ownership_score, property_age_years,
    encumbrance_flag, aadhaar_linked AS aadhaar_linked_flag, pan_linked AS pan_verified_flag,
    bank_account_vintage_months, address_stability_years,
    (list_position(['none', '0-5L', '5-15L', '15-50L', '50L+'], value_bucket) - 1) / 4 AS property_value_score
FROM {_MOST_VALUABLE_PROPERTIES} LEFT JOIN {PROFILES} USING (user_id)"""

_LOCATION_SPREAD = "sqrt(var_samp(location_lat) + var_samp(location_lon))"

DIGITAL_FEATURES = f"""
WITH devices AS (
    SELECT user_id, {round_half_up("count(*) FILTER (NOT device_change_flag) / count(*)", 4)} AS device_consistency_score,
        count(DISTINCT device_id) AS unique_devices,
        {round_half_up(f"1 - least(coalesce(100 * {_LOCATION_SPREAD}, 1), 1)", 4)} AS location_stability_score,
        {round_half_up(_build_stability_sql("session_duration_seconds"), 4)} AS app_engagement_regularity
    FROM {DEVICE_LOGS} WHERE user_id IS NOT NULL GROUP BY 1),
nights AS (
    SELECT user_id, {round_half_up(_build_ratio_sql("hour(timestamp) < 6"), 4)} AS nighttime_txn_ratio FROM {TRANSACTIONS} GROUP BY 1),
accounts AS (SELECT user_id, bank_account_vintage_months AS account_age_months FROM {PROFILES})
SELECT * FROM devices LEFT JOIN nights USING (user_id) LEFT JOIN accounts USING (user_id)"""

_QUIZ_MEAN = round_half_up("avg(quiz_score)", 2)
_CREDIT_QUIZ_MEAN = round_half_up(
    "avg(quiz_score) FILTER (topic_category IN ('credit', 'loans', 'interest_rates'))",
    2,
)
_MODULES_COMPLETED = "sum(completion_flag::INT)::BIGINT"
_HOURS_SPENT = round_half_up("sum(time_spent_seconds) / 3600", 2)
_PERFORMANCE_POINTS = "CASE WHEN quiz_score >= 80 THEN 1 WHEN quiz_score >= 60 THEN 0.7 WHEN quiz_score >= 40 THEN 0.4 ELSE 0.1 END"

AWARENESS_FEATURES = f"""
SELECT user_id, {_QUIZ_MEAN} AS overall_literacy_score, {_CREDIT_QUIZ_MEAN} AS credit_topic_mastery,
    {_MODULES_COMPLETED} AS modules_completed_count, {_HOURS_SPENT} AS time_investment_hours,
    {round_half_up("avg(attempts)", 2)} AS avg_attempts, max(quiz_score) - min(quiz_score) AS score_range,
    (CASE WHEN score_range > 20 THEN 1 WHEN score_range > 10 THEN 0.5 ELSE 0 END)::DOUBLE AS improvement_trajectory
FROM {SESSIONS} WHERE user_id IS NOT NULL GROUP BY 1"""


def build_engagement_metrics_sql(sessions_relation: str) -> str:
    """Build a query that aggregates a table or subquery of valid sessions into per-user engagement metrics."""
    return f"""
    SELECT user_id, count(*) AS total_engagements, count(DISTINCT module_id) AS modules_attempted,
        {_MODULES_COMPLETED} AS modules_completed, {_QUIZ_MEAN} AS avg_quiz_score, {_CREDIT_QUIZ_MEAN} AS credit_topic_avg_score,
        {_HOURS_SPENT} AS total_hours_spent, max(session_timestamp)::DATE AS last_session_date,
        {round_half_up(f"avg({_PERFORMANCE_POINTS})", 3)} AS performance_index
    FROM {sessions_relation} WHERE user_id IS NOT NULL GROUP BY 1"""


ENGAGEMENT_METRICS = build_engagement_metrics_sql(SESSIONS)

DATA_COMPLETENESS = f"""
SELECT *,
    (has_upi_data::INT + has_bill_data::INT + has_land_data::INT + has_digital_data::INT + has_literacy_data::INT) / 5
        AS data_completeness,
    {CONFIDENCE} AS confidence
FROM (
    SELECT user_id,
        EXISTS (FROM {BILLS} b WHERE b.user_id = p.user_id AND is_on_time IS NOT NULL) AS has_upi_data,
        EXISTS (FROM {BILLS} b WHERE b.user_id = p.user_id AND payment_date IS NOT NULL) AS has_bill_data,
        EXISTS (FROM {_MOST_VALUABLE_PROPERTIES} r WHERE r.user_id = p.user_id AND property_type IS NOT NULL) AS has_land_data,
        EXISTS (FROM {DEVICE_LOGS} d WHERE d.user_id = p.user_id) AS has_digital_data,
        EXISTS (FROM {SESSIONS} s WHERE s.user_id = p.user_id) AS has_literacy_data
    FROM {PROFILES} p)"""

_ZERO_FILL_COLUMNS = """
    bill_payment_timeliness_score upi_bill_regularity rent_payment_consistency utility_payment_streak
    merchant_diversity_index p2p_vs_merchant_ratio income_stability_cv savings_ratio cashflow_trend
    expense_to_income_ratio income_diversification emergency_buffer_months seasonal_stability ownership_score
    property_value_score device_consistency_score location_stability_score app_engagement_regularity
    nighttime_txn_ratio overall_literacy_score credit_topic_mastery modules_completed_count
    time_investment_hours improvement_trajectory"""
_ZERO_FILL_EXPRESSIONS = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in _ZERO_FILL_COLUMNS.split()
)

BUILD_FEATURE_STORE = f"""
SELECT * EXCLUDE (confidence) REPLACE ({_ZERO_FILL_EXPRESSIONS})
FROM (SELECT user_id, segment, default_flag, default_probability FROM {PROFILES})
    LEFT JOIN ({PAYMENT_FEATURES}) USING (user_id)
    LEFT JOIN ({STABILITY_FEATURES}) USING (user_id)
    LEFT JOIN ({ASSET_FEATURES}) USING (user_id)
    LEFT JOIN ({DIGITAL_FEATURES}) USING (user_id)
    LEFT JOIN ({AWARENESS_FEATURES}) USING (user_id)
    LEFT JOIN ({DATA_COMPLETENESS}) USING (user_id)"""

BILL_PAYMENT_RECORD = f"""
WITH good_months AS (
    SELECT user_id, bill_type, year::BIGINT * 12 + month AS period FROM {BILLS}
    WHERE bill_type IN ('electricity', 'water', 'gas') AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY 1, 2, 3 HAVING bool_and(is_on_time IS TRUE)),
runs AS (
    SELECT user_id, count(*) AS months
    FROM (SELECT *, period - row_number() OVER (PARTITION BY user_id, bill_type ORDER BY period) AS run
        FROM good_months)
    GROUP BY user_id, bill_type, run)
SELECT user_id, count(*) AS total_bills, count(*) FILTER (is_on_time) AS on_time_count,
    count(payment_date) AS paid_count,
    (SELECT coalesce(max(months), 0) FROM runs WHERE runs.user_id = b.user_id) AS longest_on_time_streak
FROM {BILLS} b WHERE user_id IS NOT NULL GROUP BY user_id"""

LEARNING_STREAK = f"""
WITH gaps AS (
    SELECT *, (session_date - lag(session_date) OVER (PARTITION BY user_id ORDER BY session_date, engagement_id))::INT
        AS gap_days
    FROM (SELECT DISTINCT user_id, engagement_id, session_timestamp::DATE AS session_date
        FROM {SESSIONS} WHERE user_id IS NOT NULL AND session_timestamp IS NOT NULL)),
runs AS (
    SELECT *, count(*) FILTER (gap_days > 2) OVER (PARTITION BY user_id ORDER BY session_date, engagement_id) AS run
    FROM gaps)
SELECT * EXCLUDE (run),
    (row_number() OVER (PARTITION BY user_id, run ORDER BY session_date, engagement_id))::INT AS streak
FROM runs"""

"""SQL fragments shared by the DuckDB reference queries.

The reference queries give the tests an independent implementation to compare against. They deliberately
hard-code thresholds and weights, and favour readability over performance.
"""

PROFILES = "(SELECT DISTINCT * FROM user_profiles WHERE user_id IS NOT NULL AND monthly_income_actual > 0)"
TRANSACTIONS = (
    "(SELECT * FROM upi_transactions WHERE txn_id IS NOT NULL AND amount > 0)"
)
BILLS = "(SELECT * FROM bill_payments WHERE bill_id IS NOT NULL AND bill_amount > 0)"
LAND = "(SELECT * FROM land_records WHERE record_id IS NOT NULL)"
DEVICE_LOGS = "(SELECT * FROM device_logs WHERE log_id IS NOT NULL)"
SESSIONS = "(SELECT * FROM literacy_engagement WHERE engagement_id IS NOT NULL AND quiz_score BETWEEN 0 AND 100)"

OUTCOMES = f"""(
    SELECT s.*, p.name, p.default_flag, p.default_probability
    FROM issued_scores s JOIN {PROFILES} p USING (user_id))"""

COMPONENT_MAX_SCORES = {
    "payment_discipline": 250,
    "financial_stability": 250,
    "asset_verification": 150,
    "digital_trust": 100,
    "financial_awareness": 150,
}
COMPONENT_SCORES = ", ".join(f"{name}_score" for name in COMPONENT_MAX_SCORES)
SCORE_VALUE_COLUMNS = f"credit_score, {COMPONENT_SCORES}, segment, data_completeness"

CONFIDENCE = "CASE WHEN data_completeness >= 0.8 THEN 'High' WHEN data_completeness >= 0.6 THEN 'Medium' ELSE 'Low' END"


def band(score_expr: str = "credit_score") -> str:
    """Build a CASE expression that maps a score to its band."""
    return f"""CASE WHEN {score_expr} >= 750 THEN 'Excellent' WHEN {score_expr} >= 650 THEN 'Good'
        WHEN {score_expr} >= 500 THEN 'Fair' WHEN {score_expr} >= 300 THEN 'Needs Improvement'
        ELSE 'Insufficient Data' END"""


def round_half_up(expr: str, scale: int) -> str:
    """Build SQL to round `expr` half up. Casts to DECIMAL first because DuckDB rounds doubles by their binary value."""
    return f"round(CAST({expr} AS DECIMAL(38, {scale + 8})), {scale})::DOUBLE"


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"

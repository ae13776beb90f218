"""DuckDB reference SQL for the queries in `portfolio`."""

from thinfile.queries.common_sql import (
    COMPONENT_MAX_SCORES,
    CONFIDENCE,
    OUTCOMES,
    PROFILES,
    SESSIONS,
    band,
    round_half_up,
)

_MEAN_SCORE = round_half_up("avg(credit_score)", 1)
_DEFAULT_RATE = round_half_up("avg(default_flag::INT)", 4)

SEGMENT_PORTFOLIO = f"""
SELECT segment, count(*) AS user_count, {round_half_up("avg(monthly_income_actual)", 0)} AS avg_income,
    {round_half_up("avg(default_probability)", 4)} AS avg_default_prob, sum(default_flag::INT)::BIGINT AS default_count,
    {round_half_up("avg(aadhaar_linked::INT + pan_linked::INT) / 2", 3)} AS avg_kyc_completeness,
    {round_half_up("avg(bank_account_vintage_months)", 1)} AS avg_bank_vintage,
    {round_half_up("avg(address_stability_years)", 1)} AS avg_address_stability,
    {round_half_up("default_count / user_count", 4)} AS default_rate
FROM {PROFILES} GROUP BY 1"""


def score_portfolio_sql(scores_relation: str) -> str:
    """Build the SQL for the per-segment portfolio summary of `scores_relation`."""
    return f"""
    SELECT segment, count(*) AS user_count, {_MEAN_SCORE} AS avg_score,
        min(credit_score) AS min_score, max(credit_score) AS max_score,
        count(*) FILTER (credit_score >= 750) AS excellent_count,
        count(*) FILTER (credit_score BETWEEN 650 AND 749) AS good_count,
        count(*) FILTER (credit_score BETWEEN 500 AND 649) AS fair_count,
        count(*) FILTER (credit_score BETWEEN 300 AND 499) AS needs_improvement_count,
        count(*) FILTER (credit_score < 300) AS insufficient_count,
        count(*) FILTER (data_completeness >= 0.8) AS high_confidence_count,
        {round_half_up("avg((credit_score >= 500)::INT)", 3)} AS approval_rate_at_600
    FROM {scores_relation} GROUP BY 1"""


SCORE_PORTFOLIO = score_portfolio_sql("issued_scores")

SEGMENT_BAND_CROSSTAB = f"""
SELECT segment, {band()} AS score_band, count(*) AS user_count FROM issued_scores GROUP BY 1, 2"""

BAND_DISTRIBUTION = f"""
SELECT {band()} AS score_band, count(*) AS users, {_MEAN_SCORE} AS avg_score,
    min(credit_score) AS min_score, max(credit_score) AS max_score
FROM issued_scores GROUP BY 1"""

CONFIDENCE_DISTRIBUTION = f"""
SELECT {CONFIDENCE} AS confidence, count(*) AS users, {_MEAN_SCORE} AS avg_score FROM issued_scores GROUP BY 1"""

SCORE_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{name}_score' AS score_name, avg({name}_score) AS avg_score, min({name}_score) AS min_score,
        max({name}_score) AS max_score, stddev_samp({name}_score) AS stddev_score
    FROM issued_scores"""
    for name in ("credit", *COMPONENT_MAX_SCORES)
)

COMPONENT_AVERAGES = " UNION ALL ".join(
    f"SELECT '{name}' AS component, {round_half_up(f'avg({name}_score)', 1)} AS avg_score FROM issued_scores"
    for name in COMPONENT_MAX_SCORES
)

BAND_DEFAULT_RATE = f"""
SELECT {band()} AS score_band, count(*) AS total, sum(default_flag::INT)::BIGINT AS defaults,
    {_DEFAULT_RATE} AS default_rate, {round_half_up("avg(default_probability)", 4)} AS avg_default_probability
FROM {OUTCOMES} GROUP BY 1"""

COMPONENT_SEPARATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS component, {round_half_up(f"avg({name}_score) FILTER (NOT default_flag)", 1)} AS avg_repaid,
        {round_half_up(f"avg({name}_score) FILTER (default_flag)", 1)} AS avg_defaulted,
        round(avg_repaid - avg_defaulted, 1) AS separation
    FROM {OUTCOMES}"""
    for name in COMPONENT_MAX_SCORES
)

APPROVAL_CURVE = f"""
SELECT cutoff::INT AS cutoff, count(user_id) AS approved_count,
    100 * approved_count / (SELECT nullif(count(*), 0) FROM {OUTCOMES}) AS approval_pct,
    coalesce(avg(100 * default_flag::INT), 0) AS default_pct,
    default_pct - (SELECT coalesce(avg(100 * default_flag::INT), 0) FROM {OUTCOMES}) AS default_pct_vs_all
FROM generate_series(300, 775, 25) AS grid(cutoff) LEFT JOIN {OUTCOMES} ON credit_score >= cutoff
GROUP BY 1"""

PORTFOLIO_KPIS = f"""
SELECT count(*) AS users_scored, avg(credit_score) AS avg_score,
    avg(100 * (credit_score >= 500)::INT) AS approval_pct, avg(100 * default_flag::INT) AS default_pct,
    avg(100 * (data_completeness >= 0.8)::INT) AS high_confidence_pct,
    count(*) FILTER (credit_score >= 550) AS approved_at_cutoff,
    avg(100 * (credit_score >= 550)::INT) AS approval_pct_at_cutoff,
    coalesce(avg(100 * default_flag::INT) FILTER (credit_score >= 550), 0) AS default_pct_at_cutoff,
    default_pct_at_cutoff - default_pct AS default_pct_change
FROM {OUTCOMES}"""

SEGMENT_RISK = f"""
SELECT segment, count(*) AS user_count, round_even(1000 * sum(credit_score) / count(*), 0) / 1000 AS avg_score,
    round_even(1000 * sum(default_flag::INT) / count(default_flag), 0) / 10 AS default_pct
FROM {OUTCOMES} WHERE segment IS NOT NULL GROUP BY 1"""

SCORE_LISTING = f"""
SELECT user_id, name, segment, credit_score, {band()} AS score_band, {CONFIDENCE} AS confidence, default_flag
FROM {OUTCOMES} ORDER BY user_id LIMIT 20"""

LITERACY_DEFAULT_EFFECT = f"""
SELECT segment, lessons_completed, count(*) AS user_count, count(*) FILTER (default_flag) AS default_count,
    {_DEFAULT_RATE} AS default_rate, {round_half_up("max(segment_rate)", 4)} AS segment_default_rate
FROM (
    SELECT *, avg(default_flag::INT) OVER (PARTITION BY segment) AS segment_rate,
        (SELECT least(count(*), 6) FROM {SESSIONS} s WHERE s.user_id = p.user_id AND completion_flag)::INT
            AS lessons_completed
    FROM {PROFILES} p)
GROUP BY 1, 2"""

_SCORES_WITH_OUTCOME = f"(SELECT s.*, default_flag FROM issued_scores s LEFT JOIN {PROFILES} USING (user_id))"
_REPORT_SECTIONS = [
    f"""SELECT 'band' AS section, {band()} AS item, count(*)::DOUBLE AS users, {_MEAN_SCORE} AS avg_score,
        min(credit_score) AS min_score, max(credit_score) AS max_score, {_DEFAULT_RATE} AS default_rate
    FROM {_SCORES_WITH_OUTCOME} GROUP BY 2""",
    f"""SELECT 'confidence' AS section, {CONFIDENCE} AS item, count(*)::DOUBLE AS users, {_MEAN_SCORE} AS avg_score
    FROM issued_scores GROUP BY 2""",
    *(
        f"""SELECT 'component' AS section, '{name}_score' AS item, {round_half_up(f"avg({name}_score)", 1)} AS avg_score,
            {round_half_up(f"avg({name}_score) FILTER (NOT default_flag)", 1)} AS avg_repaid,
            {round_half_up(f"avg({name}_score) FILTER (default_flag)", 1)} AS avg_defaulted
        FROM {_SCORES_WITH_OUTCOME}"""
        for name in COMPONENT_MAX_SCORES
    ),
    f"""SELECT 'cutoff' AS section, cutoff::VARCHAR AS item, count(user_id)::DOUBLE AS users,
        coalesce({_DEFAULT_RATE}, 0) AS default_rate
    FROM generate_series(400, 750, 50) AS grid(cutoff) LEFT JOIN {OUTCOMES} ON credit_score >= cutoff GROUP BY 2""",
]

EVALUATION_REPORT = " UNION ALL ".join(
    f"SELECT * FROM ({section}) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (section, item))))"
    for section in _REPORT_SECTIONS
)

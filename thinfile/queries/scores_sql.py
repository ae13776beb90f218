"""DuckDB reference SQL for the queries in `scores`."""

from thinfile.queries.common_sql import (
    COMPONENT_MAX_SCORES,
    CONFIDENCE,
    LAND,
    PROFILES,
    band,
    round_half_up,
)

# Weights are percentages, so each scaling factor is 900 / 100 / the component's maximum score.
_WEIGHTED_SCORES = """(
    SELECT *, 0.036 * w[1] * payment_discipline_score + 0.036 * w[2] * financial_stability_score
        + 0.06 * w[3] * asset_verification_score + 0.09 * w[4] * digital_trust_score
        + 0.06 * w[5] * financial_awareness_score AS weighted
    FROM (
        SELECT *, CASE segment WHEN 'gig_worker' THEN [25, 35, 10, 10, 20] WHEN 'rural_farmer' THEN [20, 20, 30, 5, 25]
            WHEN 'shg_woman' THEN [25, 20, 15, 5, 35] WHEN 'small_vendor' THEN [30, 25, 15, 10, 20]
            ELSE [30, 30, 15, 10, 15] END AS w
        FROM issued_scores))"""

SEGMENT_WEIGHTED_SCORE = f"SELECT user_id, segment, weighted::DOUBLE AS weighted_score FROM {_WEIGHTED_SCORES}"

BLEND_SCORES = f"""
SELECT user_id, weighted::DOUBLE AS weighted_score,
    round(900 * probability::VARCHAR::DECIMAL(28, 20))::INT AS refined_score,
    round(0.6 * weighted + 0.4 * refined_score)::INT AS blended_score,
    {band("blended_score")} AS score_band, {CONFIDENCE} AS confidence
FROM {_WEIGHTED_SCORES}
    LEFT JOIN (SELECT DISTINCT * FROM model_predictions WHERE model_name = 'meta' AND model_version = 2)
    USING (user_id)"""

RULE_DEFAULT_PROBABILITY = f"""
SELECT user_id, owns_land,
    round(CASE WHEN risk < 0.01 THEN 0.01 WHEN risk > 0.60 THEN 0.60 ELSE risk END, 4)::DOUBLE AS rule_probability
FROM (
    SELECT user_id, owns_land,
        CASE segment WHEN 'salaried_urban' THEN 0.08 WHEN 'gig_worker' THEN 0.15 WHEN 'rural_farmer' THEN 0.18
            WHEN 'shg_woman' THEN 0.10 WHEN 'small_vendor' THEN 0.14 END
        * if(savings_ratio > 0.15, 0.7, 1.0) * if(bill_payment_timeliness > 0.85, 0.6, 1.0)
        * if(pan_linked, 0.75, 1.0) * if(owns_land, 0.65, 1.0) * if(income_cv > 0.5, 1.2, 1.0)
        * if(nighttime_txn_ratio > 0.15, 1.3, 1.0) * if(monthly_income_actual < 10000, 1.15, 1.0) AS risk
    FROM (
        SELECT *, EXISTS (FROM {LAND} r WHERE r.user_id = p.user_id AND property_type <> 'none') AS owns_land
        FROM {PROFILES} p))"""

INCOME_RANGE_AUDIT = f"""
SELECT user_id, monthly_income_range AS declared_range,
    CASE WHEN monthly_income_actual < 10000 THEN '5K-10K' WHEN monthly_income_actual < 20000 THEN '10K-20K'
        WHEN monthly_income_actual < 50000 THEN '20K-50K' ELSE '50K+' END AS actual_range,
    declared_range = actual_range AS agrees
FROM {PROFILES}"""

COMPONENT_BREAKDOWN = " UNION ALL ".join(
    f"""SELECT user_id, '{name}' AS component, {name}_score AS score, {max_score} AS max_score,
        100 * score / max_score AS score_pct,
        CASE WHEN 10 * score > 7 * max_score THEN 'green' WHEN 10 * score > 4 * max_score THEN 'amber'
            ELSE 'red' END AS tier
    FROM issued_scores"""
    for name, max_score in COMPONENT_MAX_SCORES.items()
)

_NORMALIZED_COMPONENT_SCORES = (
    "["
    + ", ".join(
        f"{name}_score * {1500 // max_score}"
        for name, max_score in COMPONENT_MAX_SCORES.items()
    )
    + "]"
)
WEAKEST_COMPONENT = f"{list(COMPONENT_MAX_SCORES)}[list_position({_NORMALIZED_COMPONENT_SCORES}, list_min({_NORMALIZED_COMPONENT_SCORES}))]"

BORROWER_REPORT_CARDS = f"""
WITH first_inserts AS (
    SELECT user_id, credit_score AS first_score FROM score_changes WHERE change_type = 'insert'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY commit_version) = 1)
SELECT user_id, name, occupation, state, credit_score, {band()} AS score_band, {CONFIDENCE} AS confidence,
    {WEAKEST_COMPONENT} AS weakest_component,
    first_score, credit_score - first_score AS score_gain
FROM issued_scores JOIN {PROFILES} USING (user_id) LEFT JOIN first_inserts USING (user_id)"""

_LABELLED_PREDICTIONS = f"""(
    SELECT DISTINCT m.*, default_flag FROM model_predictions m JOIN {PROFILES} USING (user_id)
    WHERE probability IS NOT NULL AND default_flag IS NOT NULL)"""


def _model_metrics_sql(predictions_relation: str) -> str:
    """Build the SQL for accuracy and AUC, using the Mann-Whitney rank-sum formula with average ranks for ties."""
    repaid_count = "count(*) FILTER (NOT default_flag)"
    defaulted_count = "count(*) FILTER (default_flag)"
    u_statistic = f"sum(mean_rank) FILTER (NOT default_flag) - {repaid_count} * ({repaid_count} + 1) / 2"
    return f"""(
    SELECT experiment, model_name, model_version, count(*) AS evaluated_count,
        {round_half_up(f"({u_statistic}) / nullif({repaid_count} * {defaulted_count}, 0)", 4)} AS auc,
        {round_half_up("avg(((probability > 0.5) <> default_flag)::INT)", 4)} AS accuracy
    FROM (
        SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank FROM {predictions_relation}
        WINDOW ranking AS (PARTITION BY experiment, model_name, model_version ORDER BY probability))
    GROUP BY 1, 2, 3)"""


COMPARE_MODEL_VERSIONS = f"""
SELECT experiment, model_name, model_version, coalesce(evaluated_count, 0) AS evaluated_count, auc, accuracy,
    count(*) OVER (PARTITION BY experiment) AS runs_in_experiment,
    model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest
FROM (SELECT DISTINCT experiment, model_name, model_version FROM model_predictions)
    LEFT JOIN {_model_metrics_sql(_LABELLED_PREDICTIONS)} USING (experiment, model_name, model_version)"""

_PAIRED_PREDICTIONS = f"""(
    SELECT * REPLACE ('' AS experiment) FROM {_LABELLED_PREDICTIONS} WHERE model_name = 'meta' AND model_version IN (1, 2)
    QUALIFY count(*) OVER (PARTITION BY user_id) = 2)"""

LITERACY_ABLATION = f"""
SELECT *, round(auc_v2 - auc_v1, 4) AS auc_gain,
    CASE WHEN auc_gain > 0.03 THEN 'significant' WHEN auc_gain <= 0.03 THEN 'modest' END AS verdict
FROM (
    SELECT coalesce(max(evaluated_count), 0) AS user_count, max(auc) FILTER (model_version = 1) AS auc_v1,
        max(auc) FILTER (model_version = 2) AS auc_v2
    FROM {_model_metrics_sql(_PAIRED_PREDICTIONS)})"""

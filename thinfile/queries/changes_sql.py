"""DuckDB reference SQL for the queries in `changes`."""

from thinfile.queries.common_sql import CONFIDENCE, SCORE_VALUE_COLUMNS, SESSIONS, band
from thinfile.queries.features_sql import (
    ENGAGEMENT_METRICS,
    build_engagement_metrics_sql,
)
from thinfile.queries.lessons_sql import GRADE_QUIZZES


def build_scores_as_of_sql(version: int | None = None) -> str:
    """Build a subquery for the score table as of `version`, defaulting to the latest version."""
    version_filter = "true" if version is None else f"commit_version <= {version}"
    return f"""(
    SELECT * FROM (
        SELECT * FROM score_changes WHERE change_type <> 'update_preimage' AND {version_filter}
        QUALIFY row_number() OVER (PARTITION BY user_id
            ORDER BY commit_version DESC, list_position(['update_postimage', 'insert', 'delete'], change_type)) = 1)
    WHERE change_type <> 'delete')"""


def _build_awareness_sql(metrics_sql: str) -> str:
    return f"""(
    SELECT user_id,
        round(0.375 * (avg_quiz_score::DECIMAL(9, 2) + coalesce(credit_topic_avg_score, 0)::DECIMAL(9, 2))
            + 5 * least(coalesce(modules_completed, 6), 6)
            + 2.25 * least(coalesce(total_hours_spent, 10), 10)::DECIMAL(15, 2)
            + 22.5 * performance_index::DECIMAL(9, 3))::INT AS awareness
    FROM ({metrics_sql}))"""


def _build_snapshot_diff_sql(old_sql: str, new_sql: str) -> str:
    return f"""(
    WITH earlier AS ({old_sql}), later AS ({new_sql})
    SELECT if(user_id IN (SELECT user_id FROM later), 'update_preimage', 'delete') AS change_type, *
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT if(user_id IN (SELECT user_id FROM earlier), 'update_postimage', 'insert'), *
    FROM (FROM later EXCEPT FROM earlier))"""


_AWARENESS = _build_awareness_sql(ENGAGEMENT_METRICS)
_REFRESHED_SCORE = """round(0.972 * payment_discipline_score + 0.936 * financial_stability_score
    + 1.02 * asset_verification_score + 0.72 * digital_trust_score + 1.32 * awareness)::INT"""

REFRESH_SCORES = f"""
SELECT *, {band()} AS score_band FROM (
    SELECT user_id, awareness IS NOT NULL AS refreshed,
        coalesce(awareness, financial_awareness_score) AS financial_awareness_score,
        coalesce({_REFRESHED_SCORE}, credit_score) AS credit_score
    FROM issued_scores LEFT JOIN {_AWARENESS} USING (user_id))"""

MERGE_AWARENESS = f"""
SELECT user_id, payment_discipline_score, financial_stability_score, asset_verification_score, digital_trust_score,
    if(updated, awareness, financial_awareness_score) AS financial_awareness_score,
    if(updated, TIMESTAMP '2026-01-01 00:00:00', score_timestamp) AS component_timestamp, updated
FROM (
    SELECT *, EXISTS (FROM {SESSIONS} s WHERE s.user_id = i.user_id AND session_timestamp > score_timestamp) AS updated
    FROM issued_scores i)
    LEFT JOIN {_AWARENESS} USING (user_id)"""

QUIZ_TO_SCORE = f"""
WITH graded AS (SELECT * FROM ({GRADE_QUIZZES}) WHERE status = 'graded'),
history AS (FROM {SESSIONS} UNION ALL BY NAME FROM graded),
sheets AS (
    SELECT user_id, count(*) AS sheets_graded, count(*) FILTER (completion_flag) AS sheets_passed
    FROM graded GROUP BY 1)
SELECT user_id, sheets_graded, sheets_passed, credit_score AS old_score, awareness AS new_awareness_score,
    {_REFRESHED_SCORE} AS new_score, new_score - old_score AS score_change, {band("new_score")} AS score_band
FROM issued_scores JOIN sheets USING (user_id) JOIN {_build_awareness_sql(build_engagement_metrics_sql("history"))} USING (user_id)"""

_METRICS_BEFORE_DECEMBER = build_engagement_metrics_sql(
    f"(FROM {SESSIONS} WHERE session_timestamp < '2025-12-01')"
)

ENGAGEMENT_CHANGE_FEED = f"""
SELECT user_id, change_type, 1::BIGINT AS commit_version, * EXCLUDE (user_id, change_type)
FROM {_build_snapshot_diff_sql(_METRICS_BEFORE_DECEMBER, ENGAGEMENT_METRICS)}"""

_RECOMMENDATION_COLUMNS = """
    CASE WHEN coalesce(segment, '') IN ('', 'salaried_urban') THEN 'LIT_001,LIT_006,LIT_002'
        WHEN segment = 'gig_worker' THEN 'LIT_002,LIT_003,LIT_005'
        WHEN segment = 'rural_farmer' THEN 'LIT_003,LIT_001,LIT_004'
        WHEN segment = 'shg_woman' THEN 'LIT_001,LIT_003,LIT_002'
        WHEN segment = 'small_vendor' THEN 'LIT_002,LIT_005,LIT_006'
        ELSE 'LIT_001,LIT_002,LIT_003' END AS recommended_modules,
    financial_awareness_score AS current_awareness_score,
    least(50, 150 - financial_awareness_score) AS estimated_improvement,
    if(financial_awareness_score < 30, 'high', 'medium') AS priority"""

RECOMMEND_MODULES = f"SELECT user_id, {_RECOMMENDATION_COLUMNS} FROM {build_scores_as_of_sql()} WHERE financial_awareness_score < 60"

REPUBLISH_SCORES = f"""
WITH issued AS (SELECT *, {band()} AS score_band, {CONFIDENCE} AS confidence FROM issued_scores),
stored AS (
    SELECT 0 AS version, user_id, {SCORE_VALUE_COLUMNS}, commit_version FROM {build_scores_as_of_sql()}
    UNION ALL BY NAME SELECT 1 AS version, * FROM issued
    UNION ALL BY NAME SELECT 2 AS version, * REPLACE (TIMESTAMP '2026-01-01' AS score_timestamp) FROM issued),
earlier AS (SELECT version + 1 AS version, user_id, ({SCORE_VALUE_COLUMNS}) AS old FROM stored WHERE version < 2),
advice AS (SELECT version, user_id, {_RECOMMENDATION_COLUMNS} FROM stored WHERE financial_awareness_score < 60)
SELECT version, user_id,
    CASE WHEN old IS NULL THEN 'insert' WHEN credit_score IS NULL THEN 'delete'
        WHEN old IS DISTINCT FROM ({SCORE_VALUE_COLUMNS}) THEN 'update' ELSE 'unchanged' END AS change,
    if(version = 0, 10, 12) AS column_count, {SCORE_VALUE_COLUMNS}, commit_version, score_timestamp, score_band, confidence,
    recommended_modules, if(version > 0, priority, NULL) AS priority
FROM stored FULL JOIN earlier USING (version, user_id) LEFT JOIN advice USING (version, user_id)"""

_LATEST_FEED_SCORES = (
    f"SELECT user_id, {SCORE_VALUE_COLUMNS} FROM {build_scores_as_of_sql()}"
)

SCORE_SNAPSHOT_DIFF = f"""
SELECT user_id, change_type, (SELECT coalesce(max(commit_version) + 1, 0) FROM score_changes) AS commit_version,
    {SCORE_VALUE_COLUMNS}
FROM {_build_snapshot_diff_sql(_LATEST_FEED_SCORES, f"SELECT user_id, {SCORE_VALUE_COLUMNS} FROM issued_scores")}"""

CHANGED_USERS = """
SELECT * FROM issued_scores JOIN (
    SELECT user_id, max(commit_version) AS last_changed_version FROM score_changes
    WHERE change_type IN ('insert', 'update_postimage') AND commit_version >= 8 GROUP BY 1) USING (user_id)"""

SCORES_AS_OF = f"""
SELECT user_id, {SCORE_VALUE_COLUMNS}, {band()} AS score_band, {CONFIDENCE} AS confidence, commit_version, commit_timestamp
FROM {build_scores_as_of_sql(7)}"""

VERSION_HISTORY = """
SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
    CASE WHEN bool_or(change_type LIKE 'update%') THEN 'MERGE' WHEN bool_or(change_type = 'insert') THEN 'WRITE'
        ELSE 'DELETE' END AS operation,
    count(*) FILTER (change_type = 'insert') AS rows_inserted,
    count(*) FILTER (change_type = 'update_postimage') AS rows_updated,
    count(*) FILTER (change_type = 'delete') AS rows_deleted
FROM (SELECT DISTINCT * FROM score_changes) GROUP BY 1"""

SCORE_JOURNEY = """
SELECT user_id, commit_version, commit_timestamp, (row_number() OVER journey)::INT AS step,
    credit_score, financial_awareness_score, credit_score - lag(credit_score) OVER journey AS score_change,
    financial_awareness_score - lag(financial_awareness_score) OVER journey AS awareness_change
FROM (
    SELECT * FROM score_changes WHERE change_type IN ('insert', 'update_postimage')
    QUALIFY row_number() OVER (PARTITION BY user_id, commit_version ORDER BY change_type = 'insert') = 1)
WINDOW journey AS (PARTITION BY user_id ORDER BY commit_version)"""

CHANGE_ACTIVITY = f"""
WITH feed AS (SELECT DISTINCT * FROM score_changes)
SELECT 'module_completed' AS event, count(*) AS event_count, max(session_timestamp) AS last_triggered
FROM {SESSIONS} WHERE completion_flag
UNION ALL
SELECT 'score_recalculated', count(*), max(commit_timestamp) FROM feed WHERE change_type = 'update_postimage'
UNION ALL
SELECT 'recommendation_generated', count(*), max(commit_timestamp) FROM feed
WHERE change_type IN ('insert', 'update_postimage') AND financial_awareness_score < 60
UNION ALL
SELECT 'portfolio_refreshed', count(DISTINCT commit_version), max(commit_timestamp) FROM feed"""

BAND_MIGRATION = f"""
SELECT from_band, to_band, count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share_of_from_band, avg(change) AS avg_score_change
FROM (
    SELECT if(o.credit_score IS NULL, 'Unscored', {band("o.credit_score")}) AS from_band,
        if(n.credit_score IS NULL, 'Unscored', {band("n.credit_score")}) AS to_band,
        n.credit_score - o.credit_score AS change
    FROM {build_scores_as_of_sql(3)} o FULL JOIN issued_scores n USING (user_id))
GROUP BY 1, 2"""

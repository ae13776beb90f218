"""Names of the warehouse tables shared between jobs."""

PROFILE_DIMENSION = "gold_user_profiles"
ENGAGEMENT_METRICS = "gold_engagement_metrics"
SEGMENT_PORTFOLIO = "gold_segment_portfolio"
EXPECTATIONS = "expectation_results"
FEATURES = "feature_store"
PORTFOLIO = "score_portfolio"
REFRESHED_ENGAGEMENT = "refreshed_engagement"
PASSAGES = "lesson_chunks"
QUIZ_BANK = "quiz_bank"
QUIZ_SESSIONS = "quiz_sessions"

# Partitioned by `as_of_date`.
FEATURE_HISTORY = "feature_history"
SCORE_HISTORY = "score_history"

# Versioned tables, keyed by user.
SCORES = "credit_scores"
COMPONENTS = "score_components"
RECOMMENDATIONS = "recommendations"
VERSIONED_TABLES = (SCORES, COMPONENTS, RECOMMENDATIONS)
STUDY_TOTALS = "study_totals"


def bronze(dataset: str) -> str:
    """Return the name of a dataset's raw table."""
    return f"bronze_{dataset}"


def silver(dataset: str) -> str:
    """Return the name of a dataset's cleaned table."""
    return f"silver_{dataset}"

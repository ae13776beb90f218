"""Refresh scores from lesson activity between training runs, and recommend lessons to borrowers.

A refresh uses fixed formulas rather than the trained models, so it can change a score even if a borrower's
lesson history has not changed since training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.buckets import lookup
from thinfile.functions.numeric import round_to_int
from thinfile.functions.scores import score_band, weighted_total
from thinfile.operators.features.literacy import (
    aggregate_by_learner,
    build_study_metric_columns,
)

AWARENESS_COLUMN = policy.AWARENESS.column

# Terms of the awareness score, as metric -> (weight, value that earns the full weight).
MASTERY_TERMS = {
    "avg_quiz_score": (0.25, 100),
    "credit_topic_avg_score": (0.25, 100),
    "performance_index": (0.15, 1),
}
EFFORT_TERMS = {"modules_completed": (0.20, 6), "total_hours_spent": (0.15, 10)}

# Borrowers below the first threshold get recommendations; below the second, these are high priority.
LOW_AWARENESS_THRESHOLD = 60
VERY_LOW_AWARENESS_THRESHOLD = 30
MAX_PROJECTED_GAIN = 50

# Recommended lessons per segment, in order, and the fallback for other segments.
SEGMENT_LESSONS = {
    "salaried_urban": ("LIT_001", "LIT_006", "LIT_002"),
    "gig_worker": ("LIT_002", "LIT_003", "LIT_005"),
    "rural_farmer": ("LIT_003", "LIT_001", "LIT_004"),
    "shg_woman": ("LIT_001", "LIT_003", "LIT_002"),
    "small_vendor": ("LIT_002", "LIT_005", "LIT_006"),
}
DEFAULT_LESSONS = ("LIT_001", "LIT_002", "LIT_003")


def awareness_score() -> Column:
    """Compute the awareness component from a learner's study metrics.

    Null mastery metrics contribute zero. Effort metrics are capped, and earn their full weight when null.
    """
    mastery = sum(
        weight * F.zeroifnull(name) / target
        for name, (weight, target) in MASTERY_TERMS.items()
    )
    effort = sum(
        weight * F.least(F.col(name) / target, F.lit(1))
        for name, (weight, target) in EFFORT_TERMS.items()
    )
    return round_to_int(policy.AWARENESS.max_score * (mastery + effort)).alias(
        AWARENESS_COLUMN
    )


def build_rescored_columns() -> dict[str, Column]:
    """Return expressions that recompute `credit_score` and `score_band` from the five components on refresh."""
    score = round_to_int(weighted_total(policy.REFRESH_WEIGHTS))
    return {"credit_score": score, "score_band": score_band(score)}


def compute_awareness_updates(sessions: DataFrame, components: DataFrame) -> DataFrame:
    """Recompute awareness over all sessions for learners with a session after their `component_timestamp`."""
    learners = aggregate_by_learner(
        sessions,
        **build_study_metric_columns(),
        last_session=F.max("session_timestamp"),
    )
    return (
        learners.join(components.select("user_id", "component_timestamp"), "user_id")
        .filter(F.col("last_session") > F.col("component_timestamp"))
        .select("user_id", awareness_score())
    )


def compute_score_impact(
    scores: DataFrame, history: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Compute each scored learner's score change after appending `new_sessions` to the cleaned lesson `history`."""
    is_new = F.col("is_new")
    sessions = history.unionByName(
        new_sessions.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    learners = aggregate_by_learner(
        sessions,
        **build_study_metric_columns(),
        sheets_graded=F.count_if(is_new),
        sheets_passed=F.count_if(is_new & F.col("completion_flag")),
    )
    updates = learners.filter(F.col("sheets_graded") > 0).select(
        "user_id", "sheets_graded", "sheets_passed", awareness_score()
    )
    old_scores = scores.drop(AWARENESS_COLUMN).withColumnRenamed(
        "credit_score", "old_score"
    )
    return (
        old_scores.join(updates, "user_id")
        .withColumns(build_rescored_columns())
        .select(
            "user_id",
            "sheets_graded",
            "sheets_passed",
            "old_score",
            F.col(AWARENESS_COLUMN).alias("new_awareness_score"),
            F.col("credit_score").alias("new_score"),
            (F.col("credit_score") - F.col("old_score")).alias("score_change"),
            "score_band",
        )
    )


def needs_lessons() -> Column:
    """Return whether a row's awareness score is low enough to recommend lessons."""
    return F.col(AWARENESS_COLUMN) < LOW_AWARENESS_THRESHOLD


def recommend_modules(scores: DataFrame) -> DataFrame:
    """Recommend three lessons for each row with a low awareness score."""
    awareness = F.col(AWARENESS_COLUMN)
    segment = F.coalesce(F.nullif("segment", F.lit("")), F.lit(policy.DEFAULT_SEGMENT))
    lessons_by_segment = {
        name: ",".join(modules) for name, modules in SEGMENT_LESSONS.items()
    }
    projected_gain = F.least(
        policy.AWARENESS.max_score - awareness, F.lit(MAX_PROJECTED_GAIN)
    )
    return scores.filter(needs_lessons()).select(
        "user_id",
        lookup(segment, lessons_by_segment, ",".join(DEFAULT_LESSONS)).alias(
            "recommended_modules"
        ),
        awareness.alias("current_awareness_score"),
        projected_gain.alias("estimated_improvement"),
        F.when(awareness < VERY_LOW_AWARENESS_THRESHOLD, "high")
        .otherwise("medium")
        .alias("priority"),
    )

"""What lesson sessions say about a borrower's financial awareness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.buckets import bucket_at_most, lookup
from thinfile.functions.numeric import count_true, round_half_up
from thinfile.operators.frames import (
    HOT_KEY_ROW_THRESHOLD,
    build_hot_key_condition,
    with_range_slice,
)
from thinfile.session import checkpoint

# Lesson topics that count towards credit topic mastery.
CREDIT_TOPICS = ("credit", "loans", "interest_rates")

# Per-session contribution to the performance index by score category, in tenths.
PERFORMANCE_POINTS = {"excellent": 10, "good": 7, "fair": 4, "needs_improvement": 1}

# Maximum quiz score range for each trajectory value; wider ranges map to 1.
TRAJECTORY_RANGES = {0.0: 10, 0.5: 20}

_STREAK_ORDER = ("user_id", "session_date", "engagement_id")


def study_totals() -> dict[str, Column]:
    """Return additive aggregates over a learner's sessions, which can be summed across batches."""
    credit_quiz_score = F.when(
        F.col("topic_category").isin(*CREDIT_TOPICS), F.col("quiz_score")
    )
    return {
        "quizzes": F.count("quiz_score"),
        "quiz_points": F.sum("quiz_score"),
        "credit_quizzes": F.count(credit_quiz_score),
        "credit_points": F.sum(credit_quiz_score),
        "completions": count_true("completion_flag"),
        "seconds": F.sum("time_spent_seconds"),
        "performance_tenths": F.sum(
            lookup(F.col("score_category"), PERFORMANCE_POINTS)
        ),
    }


def build_study_metric_columns(
    totals: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Build the awareness score's input metrics from `totals`, or as session aggregates if it is omitted."""
    totals = totals or study_totals()
    return {
        "modules_completed": totals["completions"],
        "avg_quiz_score": round_half_up(
            F.try_divide(totals["quiz_points"], totals["quizzes"]), 2
        ),
        "credit_topic_avg_score": round_half_up(
            F.try_divide(totals["credit_points"], totals["credit_quizzes"]), 2
        ),
        "total_hours_spent": round_half_up(totals["seconds"] / 3600, 2),
        "performance_index": round_half_up(
            F.try_divide(totals["performance_tenths"], 10 * totals["quizzes"]), 3
        ),
    }


def aggregate_by_learner(sessions: DataFrame, **metrics: Column) -> DataFrame:
    """Compute the named aggregates per learner, excluding sessions with a null `user_id`."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return (
        sessions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*aggregates)
    )


def build_awareness_features(sessions: DataFrame) -> DataFrame:
    """Build awareness features per learner. Retakes are counted, and the trajectory only reflects the score range."""
    metrics = build_study_metric_columns()
    score_range = F.max("quiz_score") - F.min("quiz_score")
    return aggregate_by_learner(
        sessions,
        overall_literacy_score=metrics["avg_quiz_score"],
        credit_topic_mastery=metrics["credit_topic_avg_score"],
        modules_completed_count=metrics["modules_completed"],
        time_investment_hours=metrics["total_hours_spent"],
        avg_attempts=round_half_up(F.avg("attempts"), 2),
        score_range=score_range,
        improvement_trajectory=bucket_at_most(score_range, TRAJECTORY_RANGES, 1.0),
    )


def engagement_metrics(sessions: DataFrame) -> DataFrame:
    """Build the per-learner engagement table whose changes trigger rescoring. Supports streaming input."""
    if sessions.isStreaming:
        # Streaming does not support distinct aggregates, so add one marker row per distinct learner and
        # module. Its other columns are null, so it does not affect the other aggregates.
        new_modules = (
            sessions.select("user_id", F.col("module_id").alias("new_module"))
            .dropna()
            .distinct()
        )
        sessions = sessions.unionByName(new_modules, allowMissingColumns=True)
        modules_attempted = F.count("new_module")
    else:
        modules_attempted = F.count_distinct("module_id")
    metrics = build_study_metric_columns()
    performance_index = metrics.pop("performance_index")
    return aggregate_by_learner(
        sessions,
        total_engagements=F.count("quiz_score"),
        modules_attempted=modules_attempted,
        **metrics,
        last_session_date=F.max("session_date"),
        performance_index=performance_index,
    )


def compute_learning_streaks(
    sessions: DataFrame, max_gap_days: int = 2, hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Compute the days since the learner's previous session and the streak length for each distinct session.

    Sessions are ordered by date, then id. A gap longer than `max_gap_days` starts a new streak.
    """
    session_keys = sessions.select(*_STREAK_ORDER).dropna()
    is_hot = build_hot_key_condition(session_keys, ["user_id"], hot_rows)
    non_hot_sessions = (
        session_keys if is_hot is None else session_keys.filter(~is_hot)
    ).distinct()
    streaks = _compute_block_start_streaks(
        non_hot_sessions.withColumn("size", F.lit(1)), "engagement_id", max_gap_days
    )
    if is_hot is not None:
        streaks = streaks.unionByName(
            _compute_hot_key_streaks(
                session_keys.filter(is_hot).distinct(), max_gap_days
            )
        )
    return streaks.select(
        "user_id",
        "engagement_id",
        "session_date",
        "gap_days",
        F.col("streak").cast("int"),
    )


def _compute_block_start_streaks(
    blocks: DataFrame, tiebreak_column: str, max_gap_days: int
) -> DataFrame:
    """Compute `gap_days` and `streak` for the first session in each block of `size` same-day sessions."""
    user_window = Window.partitionBy("user_id").orderBy("session_date", tiebreak_column)
    prior_count = F.col("earlier")
    streak_offset = F.zeroifnull(
        F.max(F.when(F.col("gap_days") > max_gap_days, prior_count)).over(user_window)
    )
    return (
        blocks.withColumn(
            "gap_days",
            F.datediff("session_date", F.lag("session_date").over(user_window)),
        )
        .withColumn("earlier", F.sum("size").over(user_window) - F.col("size"))
        .withColumn("streak", prior_count - streak_offset + 1)
        .drop("size", "earlier")
    )


def _compute_hot_key_streaks(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Compute streaks for learners with too many sessions for a single task.

    Sessions are grouped into blocks by learner, date and range slice. Streaks are computed per block, and
    each session then adds its offset within the block.
    """
    block_key = ["user_id", "session_date", "slice"]
    sliced = checkpoint(with_range_slice(sessions, *_STREAK_ORDER))
    block_starts = _compute_block_start_streaks(
        sliced.groupBy(*block_key).agg(F.count("*").alias("size")),
        "slice",
        max_gap_days,
    )
    offset = (
        F.row_number().over(Window.partitionBy(*block_key).orderBy("engagement_id")) - 1
    )
    streak_columns = {
        "gap_days": F.when(offset == 0, F.col("gap_days")).otherwise(0),
        "streak": F.col("streak") + offset,
    }
    return (
        sliced.join(block_starts, block_key).withColumns(streak_columns).drop("slice")
    )

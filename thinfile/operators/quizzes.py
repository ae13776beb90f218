"""Grade quiz submissions and track which modules each learner has passed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.operators.frames import broadcast_if_small

# Minimum quiz score, in percent, required to complete a module.
PASS_MARK = 60

GRADED = "graded"
UNKNOWN_MODULE = "unknown_module"


def _grade_submissions(submissions: DataFrame, modules: DataFrame) -> DataFrame:
    """Grade every row of `submissions` without deduplicating."""
    answer_keys = modules.select(
        "module_id",
        F.col("topic").alias("topic_category"),
        F.col("difficulty").alias("difficulty_level"),
        F.zeroifnull(F.array_size("quiz")).alias("question_count"),
        F.col("quiz.answer").alias("answer_key"),
    )
    is_known_module = F.col("question_count").isNotNull()
    matches = F.zip_with(
        "answers", "answer_key", lambda answer, expected: answer == expected
    )
    correct_count = F.zeroifnull(F.array_size(F.filter(matches, lambda match: match)))
    score = F.expr("int(100 * correct_count DIV greatest(question_count, 1))")
    return (
        submissions.join(broadcast_if_small(answer_keys), "module_id", "left")
        .withColumn("correct_count", F.when(is_known_module, correct_count))
        .select(
            "sheet_id",
            "user_id",
            "module_id",
            F.when(is_known_module, GRADED).otherwise(UNKNOWN_MODULE).alias("status"),
            "topic_category",
            "difficulty_level",
            "question_count",
            "correct_count",
            score.alias("quiz_score"),
            (score >= PASS_MARK).alias("completion_flag"),
            "time_spent_seconds",
            F.col("submitted_at").alias("session_timestamp"),
            "language_used",
        )
    )


def grade_quizzes(submissions: DataFrame, modules: DataFrame) -> DataFrame:
    """Deduplicate submissions by `sheet_id` and grade them. Skipped, missing and extra answers score zero.

    Submissions for modules missing from the catalogue are kept, with status `unknown_module` and a null score.
    """
    return _grade_submissions(submissions.dropDuplicates(["sheet_id"]), modules)


def to_lesson_sessions(graded_df: DataFrame) -> DataFrame:
    """Convert graded submissions, including failed quizzes, to the raw lesson session schema."""
    return graded_df.filter(F.col("status") == GRADED).select(
        F.concat(F.lit("SHEET_"), F.col("sheet_id").cast("string")).alias(
            "engagement_id"
        ),
        "user_id",
        "module_id",
        "topic_category",
        "quiz_score",
        "completion_flag",
        "time_spent_seconds",
        F.lit(1).alias("attempts"),
        "difficulty_level",
        "session_timestamp",
        "language_used",
    )


def module_progress(submissions: DataFrame, modules: DataFrame) -> DataFrame:
    """Return each learner's status per module (completed or available) and their overall progress.

    Submissions are aggregated into each learner's set of passed modules, bounded by the catalogue size. Modules
    are then hashed into as many buckets as there are modules, and each learner is replicated to every bucket.
    This replaces a cross join with an equi-join on evenly distributed keys, so it scales to any catalogue size.
    """
    module_count = max(modules.count(), 1)
    learners = (
        _grade_submissions(submissions.filter(F.col("user_id").isNotNull()), modules)
        .groupBy("user_id")
        .agg(
            F.collect_set(F.when(F.col("completion_flag"), F.col("module_id"))).alias(
                "passed"
            )
        )
    )
    module_buckets = modules.select(
        "module_id", F.pmod(F.hash("module_id"), F.lit(module_count)).alias("slot")
    )
    completed_count = F.size("passed").cast("bigint")
    return (
        learners.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(module_count - 1)))
        )
        .join(broadcast_if_small(module_buckets), "slot")
        .select(
            "user_id",
            "module_id",
            F.when(F.array_contains("passed", F.col("module_id")), "completed")
            .otherwise("available")
            .alias("status"),
            completed_count.alias("modules_completed"),
            (completed_count / module_count).alias("progress"),
        )
    )

"""Queries that refresh issued scores from lesson activity and audit score history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.rows import audit_timestamp
from thinfile.functions.scores import confidence, score_band
from thinfile.operators import changes, cleaning, history, quizzes, rescoring
from thinfile.operators.features.literacy import engagement_metrics
from thinfile.operators.frames import union_all
from thinfile.plans import refresh, score_tables, tables
from thinfile.queries.inputs import load_cleaned_dataset
from thinfile.sources.folder import read_table
from thinfile.sources.warehouse import Warehouse

REFRESH_COLUMNS = (
    "user_id",
    "refreshed",
    rescoring.AWARENESS_COLUMN,
    "credit_score",
    "score_band",
)


def refresh_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore borrowers with lesson activity, seeding the score tables from the issued scores if either is missing."""
    warehouse = Warehouse(spark, output)
    if (
        not warehouse.versioned(tables.COMPONENTS).exists()
        or not warehouse.versioned(tables.SCORES).exists()
    ):
        score_tables.write_scores(
            warehouse, read_table(spark, data_dir, "issued_scores")
        )
    metrics_df = engagement_metrics(
        load_cleaned_dataset(spark, data_dir, "literacy_engagement")
    )
    return refresh.refresh_scores(warehouse, metrics_df).select(*REFRESH_COLUMNS)


def merge_awareness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Update the component table for borrowers with lesson activity since their last score, and return all rows."""
    warehouse = Warehouse(spark, output)
    if not warehouse.versioned(tables.COMPONENTS).exists():
        score_tables.write_components(
            warehouse, read_table(spark, data_dir, "issued_scores")
        )
    merged_df = refresh.merge_awareness(
        warehouse,
        load_cleaned_dataset(spark, data_dir, "literacy_engagement"),
        run_time,
    )
    return merged_df.withColumnRenamed("refreshed", "updated")


def quiz_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade new quiz submissions, combine them with lesson history, and return each learner's score change."""
    graded_df = quizzes.grade_quizzes(
        read_table(spark, data_dir, "quiz_sheets"),
        read_table(spark, data_dir, "lesson_modules"),
    )
    return rescoring.compute_score_impact(
        read_table(spark, data_dir, "issued_scores"),
        load_cleaned_dataset(spark, data_dir, "literacy_engagement"),
        cleaning.clean_literacy(quizzes.to_lesson_sessions(graded_df)),
    )


def engagement_change_feed(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Return the engagement table's change records for sessions at or after `since`, or with a null timestamp."""
    sessions_df = load_cleaned_dataset(spark, data_dir, "literacy_engagement")
    baseline_df = engagement_metrics(
        sessions_df.filter(F.col("session_timestamp") < audit_timestamp(since))
    )
    feed_df = changes.diff_snapshots(baseline_df, engagement_metrics(sessions_df))
    return feed_df.select(
        "user_id",
        "change_type",
        F.lit(1).cast("bigint").alias("commit_version"),
        *baseline_df.columns[1:],
    )


def recommend_modules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish lesson recommendations for borrowers whose latest awareness score in the change feed is low."""
    latest_df = changes.get_snapshot_as_of(read_table(spark, data_dir, "score_changes"))
    return score_tables.publish_recommendations(
        Warehouse(spark, output), latest_df
    ).drop("generated_at")


def republish_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    updated_at: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Migrate the score and recommendation tables to new schemas, and return each version with its row-level changes.

    Publishes three versions in order: the latest snapshot of the change feed, the issued scores with band and
    confidence, and the same scores with only the timestamp updated.
    """
    warehouse = Warehouse(spark, output)
    legacy_df = changes.get_snapshot_as_of(read_table(spark, data_dir, "score_changes"))
    issued_df = read_table(spark, data_dir, "issued_scores").select(
        "*", score_band(), confidence()
    )
    snapshots = [
        (
            legacy_df.select("user_id", *history.SCORE_VALUE_COLUMNS, "commit_version"),
            ["priority"],
        ),
        (issued_df, []),
        (issued_df.withColumn("score_timestamp", audit_timestamp(updated_at)), []),
    ]
    scores_table = warehouse.versioned(tables.SCORES)
    version_dfs = []
    for snapshot_df, excluded_columns in snapshots:
        version = score_tables.republish_scores(
            warehouse, snapshot_df, excluded_columns
        )
        recommendations_df = warehouse.versioned(tables.RECOMMENDATIONS).read()
        annotated_df = history.annotate_version_changes(
            scores_table.read(version), scores_table.changes(version, version)
        )
        metadata_columns = {
            "version": F.lit(version),
            "column_count": F.lit(len(scores_table.read(version).columns)),
        }
        version_dfs.append(
            annotated_df.join(recommendations_df, "user_id", "left").withColumns(
                metadata_columns
            )
        )
    return union_all(version_dfs, fill_missing=True).select(
        "version",
        "user_id",
        "change",
        "column_count",
        *history.SCORE_VALUE_COLUMNS,
        "commit_version",
        "score_timestamp",
        "score_band",
        "confidence",
        "recommended_modules",
        "priority",
    )


def score_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the issued scores against the latest version in the change feed, and return the change records."""
    return history.diff_score_snapshot(
        read_table(spark, data_dir, "score_changes"),
        read_table(spark, data_dir, "issued_scores"),
    )


def changed_users(spark: SparkSession, data_dir: str, since: int = 8) -> DataFrame:
    """Return the issued scores of borrowers inserted or updated at version `since` or later."""
    return changes.get_rows_changed_since(
        read_table(spark, data_dir, "issued_scores"),
        read_table(spark, data_dir, "score_changes"),
        since,
    )


def scores_as_of(
    spark: SparkSession,
    data_dir: str,
    version: int | None = 7,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Return the scores as of `version`, or the latest scores if `version` is None."""
    return history.get_scores_as_of(
        read_table(spark, data_dir, "score_changes"), version, users
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit timestamp, operation type and row counts for each version of the score table."""
    return history.version_history(read_table(spark, data_dir, "score_changes"))


def score_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's credit score and awareness score history across versions."""
    return history.score_journey(read_table(spark, data_dir, "score_changes"))


def change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count module completion, rescoring, recommendation and portfolio refresh events by type."""
    return history.change_activity(
        load_cleaned_dataset(spark, data_dir, "literacy_engagement"),
        read_table(spark, data_dir, "score_changes"),
    )


def band_migration(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """Summarize score band transitions between the snapshot at `version` and the issued scores."""
    baseline_df = changes.get_snapshot_as_of(
        read_table(spark, data_dir, "score_changes"), version
    )
    return history.band_migration(
        baseline_df, read_table(spark, data_dir, "issued_scores")
    )

"""Audit views over the score table's change feed. Results are unaffected by replayed rows and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.buckets import case_when
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import confidence, score_band
from thinfile.operators.changes import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    diff_snapshots,
    is_insert_or_postimage,
    get_latest_changes,
    get_snapshot_as_of,
)
from thinfile.operators.rescoring import AWARENESS_COLUMN, needs_lessons

SCORE_VALUE_COLUMNS = (
    "credit_score",
    *policy.COMPONENT_COLUMNS,
    "segment",
    "data_completeness",
)
UNSCORED = "Unscored"


def get_scores_as_of(
    changes: DataFrame, version: int | None = None, users: Sequence[str] | None = None
) -> DataFrame:
    """Return borrower scores as of `version` (the latest by default), optionally filtered to `users`."""
    if users is not None:
        changes = changes.filter(F.col("user_id").isin(list(users)))
    return get_snapshot_as_of(changes, version).select(
        "user_id",
        *SCORE_VALUE_COLUMNS,
        score_band(),
        confidence(),
        "commit_version",
        "commit_timestamp"
    )


def diff_score_snapshot(changes: DataFrame, scores: DataFrame) -> DataFrame:
    """Diff the latest snapshot against `scores` and return the change rows with the next commit version."""
    columns = ["user_id", *SCORE_VALUE_COLUMNS]
    next_version = changes.agg(
        F.coalesce(F.max("commit_version") + 1, F.lit(0))
    ).scalar()
    return diff_snapshots(
        get_snapshot_as_of(changes).select(columns), scores.select(columns)
    ).select(
        "user_id",
        "change_type",
        next_version.alias("commit_version"),
        *SCORE_VALUE_COLUMNS
    )


def _count_changes(changes: DataFrame, *extra_group_columns: Column) -> DataFrame:
    """Return the distinct user count and latest commit timestamp per version and change type."""
    return changes.groupBy("commit_version", "change_type", *extra_group_columns).agg(
        F.count_distinct("user_id").alias("users"),
        F.max("commit_timestamp").alias("commit_timestamp"),
    )


def _sum_users_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("users"))))


def version_history(changes: DataFrame) -> DataFrame:
    """Return each version's timestamp, operation type and counts of inserted, updated and deleted rows."""

    def count_users(*change_types: str) -> Column:
        return _sum_users_where(F.col("change_type").isin(*change_types))

    operations = [
        (count_users(PREIMAGE, POSTIMAGE) > 0, "MERGE"),
        (count_users(INSERT) > 0, "WRITE"),
    ]
    return (
        _count_changes(changes)
        .groupBy("commit_version")
        .agg(
            F.max("commit_timestamp").alias("commit_timestamp"),
            case_when(operations, "DELETE").alias("operation"),
            count_users(INSERT).alias("rows_inserted"),
            count_users(POSTIMAGE).alias("rows_updated"),
            count_users(DELETE).alias("rows_deleted"),
        )
    )


def score_journey(changes: DataFrame) -> DataFrame:
    """Return each borrower's credit and awareness scores at every insert or update, with deltas from the previous one.

    The feed is first deduplicated by borrower and version, which bounds the size of each window partition.
    """
    columns = [
        "user_id",
        "commit_version",
        "change_type",
        "commit_timestamp",
        "credit_score",
        AWARENESS_COLUMN,
    ]
    score_versions = get_latest_changes(
        changes.filter(is_insert_or_postimage()).select(columns),
        key=("user_id", "commit_version"),
    )
    user_window = Window.partitionBy("user_id").orderBy("commit_version")
    return score_versions.select(
        "user_id",
        "commit_version",
        "commit_timestamp",
        F.row_number().over(user_window).alias("step"),
        "credit_score",
        AWARENESS_COLUMN,
        (F.col("credit_score") - F.lag("credit_score").over(user_window)).alias(
            "score_change"
        ),
        (F.col(AWARENESS_COLUMN) - F.lag(AWARENESS_COLUMN).over(user_window)).alias(
            "awareness_change"
        ),
    )


def change_activity(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of each lesson and rescoring event type."""
    lesson_events = sessions.filter("completion_flag").agg(
        F.lit("module_completed").alias("event"),
        F.count("*").alias("event_count"),
        F.max("session_timestamp").alias("last_triggered"),
    )
    is_recalculated = F.col("change_type") == POSTIMAGE
    is_recommended = is_insert_or_postimage() & F.col("needs_lessons")
    commit_timestamp = F.col("commit_timestamp")
    event_aggregates = {
        "score_recalculated": (
            _sum_users_where(is_recalculated),
            F.max(F.when(is_recalculated, commit_timestamp)),
        ),
        "recommendation_generated": (
            _sum_users_where(is_recommended),
            F.max(F.when(is_recommended, commit_timestamp)),
        ),
        "portfolio_refreshed": (
            F.count_distinct("commit_version"),
            F.max(commit_timestamp),
        ),
    }
    rescoring_events = _count_changes(
        changes, needs_lessons().alias("needs_lessons")
    ).agg(
        explode_records(
            {"event": event, "event_count": count, "last_triggered": last_triggered}
            for event, (count, last_triggered) in event_aggregates.items()
        )
    )
    return lesson_events.unionByName(rescoring_events)


def band_migration(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Count borrowers per score band transition, including added and removed borrowers."""
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    score_pairs = old_scores.select(
        "user_id", F.col("credit_score").alias("old_score")
    ).join(
        new_scores.select("user_id", F.col("credit_score").alias("new_score")),
        "user_id",
        "full",
    )
    transitions = score_pairs.groupBy(
        F.when(old_score.isNull(), UNSCORED)
        .otherwise(score_band(old_score))
        .alias("from_band"),
        F.when(new_score.isNull(), UNSCORED)
        .otherwise(score_band(new_score))
        .alias("to_band"),
    ).agg(
        F.count("*").alias("user_count"),
        F.avg(new_score - old_score).alias("avg_score_change"),
    )
    share = F.col("user_count") / F.sum("user_count").over(
        Window.partitionBy("from_band")
    )
    return transitions.select(
        "from_band",
        "to_band",
        "user_count",
        share.alias("share_of_from_band"),
        "avg_score_change",
    )


def annotate_version_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a `change` label from a version's change rows to its snapshot, including rows for deleted borrowers."""
    change_label = F.when(F.col("change_type") == POSTIMAGE, "update").otherwise(
        F.col("change_type")
    )
    user_changes = changes.filter(F.col("change_type") != PREIMAGE).select(
        "user_id", change_label.alias("change")
    )
    return user_changes.join(snapshot, "user_id", "full").fillna(
        {"change": "unchanged"}
    )

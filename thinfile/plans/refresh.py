"""Incrementally refresh stored scores from borrowers' lesson engagement."""

from datetime import datetime

from pyspark.sql import DataFrame

from thinfile.functions.rows import audit_timestamp
from thinfile.operators import changes, rescoring
from thinfile.plans import score_tables, tables
from thinfile.session import checkpoint, run_parallel
from thinfile.sources.warehouse import Warehouse


def get_learners_to_rescore(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Return the engagement metrics that have not yet been applied to the stored scores.

    The first run returns all rows. Later runs return rows that changed since the last successful refresh,
    plus those of borrowers whose scores have since been overwritten by a training run.
    """
    if not warehouse.exists(tables.REFRESHED_ENGAGEMENT):
        return metrics
    refreshed_scores = warehouse.versioned(tables.SCORES).read().filter("refreshed")
    applied_metrics = warehouse.read(tables.REFRESHED_ENGAGEMENT).join(
        refreshed_scores, "user_id", "left_semi"
    )
    return (
        changes.diff_snapshots(applied_metrics, metrics)
        .filter(changes.is_insert_or_postimage())
        .drop("change_type")
    )


def refresh_scores(
    warehouse: Warehouse, metrics: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Rescore borrowers whose engagement `metrics` changed, republish downstream tables, and return the scores.

    The snapshot of applied metrics is written last, so a retry after an interrupted run picks up the same
    borrowers. This is safe because the merges are idempotent.
    """
    metrics = checkpoint(metrics.drop("updated_at"))
    pending_metrics = get_learners_to_rescore(warehouse, metrics)
    awareness = checkpoint(
        pending_metrics.select(
            "user_id",
            rescoring.awareness_score(),
            audit_timestamp(now).alias("rescored_at"),
        )
    )
    score_tables.merge_into_components(warehouse, awareness)
    score_tables.merge_into_scores(warehouse, awareness)
    scores = checkpoint(warehouse.versioned(tables.SCORES).read())
    run_parallel(
        warehouse.spark,
        lambda: score_tables.publish_recommendations(warehouse, scores),
        lambda: score_tables.publish_portfolio(warehouse, scores),
    )
    warehouse.publish(tables.REFRESHED_ENGAGEMENT, metrics)
    return scores


def merge_awareness(
    warehouse: Warehouse, sessions: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Update only the component table, for borrowers with sessions since it was written, and return it."""
    component_table = warehouse.versioned(tables.COMPONENTS)
    awareness = rescoring.compute_awareness_updates(sessions, component_table.read())
    score_tables.merge_into_components(
        warehouse, checkpoint(awareness.withColumn("rescored_at", audit_timestamp(now)))
    )
    return component_table.read()

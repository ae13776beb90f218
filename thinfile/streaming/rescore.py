"""Rescore borrowers as their lesson sessions or quiz sheets arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.rows import audit_timestamp
from thinfile.operators import quizzes
from thinfile.operators.changes import to_upserts, get_latest_changes
from thinfile.operators.cleaning import clean_literacy
from thinfile.operators.features.literacy import (
    aggregate_by_learner,
    build_study_metric_columns,
    study_totals,
)
from thinfile.operators.rescoring import AWARENESS_COLUMN, awareness_score
from thinfile.plans import score_tables, tables
from thinfile.session import checkpoint, run_parallel
from thinfile.sources import files
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming.followers import (
    refresh_portfolio_summary,
    update_recommendations,
)
from thinfile.streaming.runner import (
    BatchOrigin,
    drain_batch,
    start_update_stream,
    is_batch_committed,
)


def stream_rescore(
    sessions_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update the stored components, scores, recommendations and portfolio from a stream of raw lesson sessions.

    The scores table must already exist, and the stream must include each learner's full history. State is
    limited to a few running sums per learner. `rescored_at` is the batch timestamp that Spark logs, so a
    replayed batch produces identical rows and its merges are no-ops.
    """
    _require_scores(warehouse)
    awareness_df = aggregate_by_learner(
        clean_literacy(sessions_df), **build_study_metric_columns()
    ).select("user_id", awareness_score(), audit_timestamp().alias("rescored_at"))
    return start_update_stream(
        awareness_df,
        warehouse,
        "rescore",
        lambda batch_df, _: _merge_awareness_scores(warehouse, batch_df),
        interval,
    )


def stream_quiz_to_score(
    sheets_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    modules: DataFrame,
    history: DataFrame,
) -> StreamingQuery:
    """Grade each quiz sheet once, store it as a lesson session, and rescore the learner.

    The scores table must already exist. The first run initializes per-learner totals from the raw sessions in `history`.
    Each batch then adds its sheets to those totals and merges the affected learners as `stream_rescore` does. All sheet
    IDs are kept in state, so a duplicate sheet is never regraded, even if the answer key has changed.
    """
    _require_scores(warehouse)
    spark = warehouse.spark
    totals_table = warehouse.versioned(tables.STUDY_TOTALS)
    if not totals_table.exists():
        totals_table.overwrite(_aggregate_study_totals(history, are_sheets=False))

    def process_batch(batch_df: DataFrame, origin: BatchOrigin) -> None:
        batch_dir = warehouse.path(
            tables.QUIZ_SESSIONS, *(f"{name}={value}" for name, value in origin.items())
        )
        if files.has_success_marker(spark, batch_dir):
            drain_batch(batch_df)
        else:
            batch_df.write.parquet(batch_dir, mode="overwrite")
        if not is_batch_committed(totals_table, origin):
            batch_totals_df = checkpoint(
                _aggregate_study_totals(
                    spark.read.schema(batch_df.schema).parquet(batch_dir),
                    are_sheets=True,
                )
            )
            previous_totals_df = totals_table.look_up(batch_totals_df)
            sum_exprs = {name: F.sum(name) for name in batch_totals_df.columns[1:]}
            totals_table.commit(
                to_upserts(
                    aggregate_by_learner(
                        previous_totals_df.unionByName(batch_totals_df), **sum_exprs
                    )
                ),
                origin,
            )
        updated_totals_df = totals_table.changes(since=totals_table.latest_version())
        metrics_df = updated_totals_df.withColumns(
            build_study_metric_columns({name: F.col(name) for name in study_totals()})
        )
        _merge_awareness_scores(
            warehouse,
            metrics_df.select(
                "user_id",
                awareness_score(),
                F.col("commit_timestamp").alias("rescored_at"),
            ),
        )

    sessions_df = quizzes.to_lesson_sessions(quizzes.grade_quizzes(sheets_df, modules))
    return start_update_stream(
        sessions_df, warehouse, "quiz_to_score", process_batch, interval
    )


def compute_quiz_score_changes(warehouse: Warehouse) -> DataFrame:
    """Return the score change since the last full overwrite for each scored learner graded by `stream_quiz_to_score`."""
    scores_table = warehouse.versioned(tables.SCORES)
    baseline_df = scores_table.read(scores_table.describe().overwrite).select(
        "user_id", F.col("credit_score").alias("old_score")
    )
    graded_learners_df = (
        warehouse.versioned(tables.STUDY_TOTALS).read().filter("sheets_graded > 0")
    )
    return (
        graded_learners_df.join(baseline_df, "user_id")
        .join(scores_table.read(), "user_id")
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


def _require_scores(warehouse: Warehouse) -> None:
    if not warehouse.versioned(tables.SCORES).exists():
        raise FileNotFoundError(f"{warehouse.location} has no scores to keep current")


def _aggregate_study_totals(sessions_df: DataFrame, are_sheets: bool) -> DataFrame:
    return aggregate_by_learner(
        clean_literacy(sessions_df),
        **study_totals(),
        sheets_graded=F.count_if(F.lit(are_sheets)),
        sheets_passed=F.count_if(F.col("completion_flag") & are_sheets),
    )


def _merge_awareness_scores(warehouse: Warehouse, awareness_df: DataFrame) -> None:
    awareness_df = checkpoint(awareness_df)
    run_parallel(
        warehouse.spark,
        lambda: score_tables.merge_into_components(warehouse, awareness_df),
        lambda: score_tables.merge_into_scores(warehouse, awareness_df),
    )
    scores_table = warehouse.versioned(tables.SCORES)
    refresh_portfolio_summary(
        warehouse,
        scores_table,
        lambda changes_df: update_recommendations(
            warehouse, get_latest_changes(changes_df)
        ),
    )

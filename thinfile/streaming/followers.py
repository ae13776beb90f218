"""Incrementally update the recommendations and the portfolio summary from a score table's change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from thinfile.functions.rows import audit_timestamp
from thinfile.operators import portfolio, rescoring
from thinfile.operators.changes import is_insert_or_postimage
from thinfile.plans import tables
from thinfile.session import checkpoint
from thinfile.sources import files
from thinfile.sources.versioned import VersionedTable
from thinfile.sources.warehouse import Warehouse


def update_recommendations(warehouse: Warehouse, latest_changes_df: DataFrame) -> None:
    """Insert, update or delete the recommendation for each borrower whose score changed.

    This is idempotent: an unchanged recommendation keeps its `generated_at` and produces no change row.
    """
    changes_df = checkpoint(latest_changes_df)
    recommendations_df = rescoring.recommend_modules(
        changes_df.filter(is_insert_or_postimage())
    ).withColumn("generated_at", audit_timestamp())
    warehouse.versioned(tables.RECOMMENDATIONS).replace_rows(
        changes_df, recommendations_df, ignore=["generated_at"]
    )


def refresh_portfolio_summary(
    warehouse: Warehouse,
    scores_table: VersionedTable,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> None:
    """Publish the portfolio summary as of the latest version of `scores_table`, reading only unprocessed changes.

    Each score histogram is stored under the table version it reflects, so every change is counted exactly
    once, regardless of which job wrote it or where a previous attempt failed. `on_changes` is called with the
    same changes before the histogram is written, giving it at-least-once delivery.
    """
    spark = warehouse.spark
    latest_version = scores_table.latest_version()
    histogram_reader = spark.read.schema(portfolio.HISTOGRAM_SCHEMA)

    def get_histogram_path(version: int) -> str:
        return f"{scores_table.path}/histograms/v{version}"

    processed_version = next(
        (
            version
            for version in range(latest_version, -1, -1)
            if files.has_success_marker(spark, get_histogram_path(version))
        ),
        None,
    )
    if processed_version != latest_version:
        changes_df = scores_table.changes(
            0 if processed_version is None else processed_version + 1, latest_version
        )
        if on_changes is not None:
            on_changes(changes_df)
        previous_histogram_df = (
            None
            if processed_version is None
            else histogram_reader.parquet(get_histogram_path(processed_version))
        )
        portfolio.update_score_histogram(
            changes_df, previous_histogram_df
        ).write.parquet(get_histogram_path(latest_version), mode="overwrite")
    summary_df = portfolio.build_portfolio_from_histogram(
        histogram_reader.parquet(get_histogram_path(latest_version))
    )
    warehouse.publish(tables.PORTFOLIO, summary_df, "batch_timestamp")

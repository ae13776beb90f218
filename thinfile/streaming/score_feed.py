"""Consume the change data feed of an external score table.

Streaming state holds the latest change for each borrower, including deletes. Late or replayed rows are
superseded by that state, so they cannot overwrite a newer score or reinsert a deleted borrower.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thinfile.operators.changes import is_insert_or_postimage, get_latest_changes
from thinfile.operators.history import SCORE_VALUE_COLUMNS
from thinfile.operators.rescoring import AWARENESS_COLUMN
from thinfile.session import checkpoint
from thinfile.sources.versioned import VersionedTable
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming.followers import (
    refresh_portfolio_summary,
    update_recommendations,
)
from thinfile.streaming.runner import (
    BatchOrigin,
    start_commit_stream,
    start_update_stream,
)


def _get_latest_values(change_feed: DataFrame, *columns: str) -> DataFrame:
    return get_latest_changes(
        change_feed.select("user_id", *columns, "change_type", "commit_version")
    )


def score_copy(warehouse: Warehouse) -> VersionedTable:
    """Return the replica maintained by `stream_score_table`. `source_version` is a row's commit version in the feed."""
    return warehouse.versioned("score_copy")


def stream_score_table(
    change_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Replicate the score table by applying its change feed as upserts and deletes."""
    latest_changes = _get_latest_values(
        change_feed, *SCORE_VALUE_COLUMNS
    ).withColumnRenamed("commit_version", "source_version")
    return start_commit_stream(
        latest_changes, warehouse, "score_table", score_copy(warehouse), interval
    )


def stream_recommendations(
    change_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Issue lesson recommendations as scores change, and withdraw them when a borrower improves or is deleted."""

    def process_batch(batch_df: DataFrame, _: BatchOrigin) -> None:
        update_recommendations(warehouse, batch_df)

    return start_update_stream(
        _get_latest_values(change_feed, AWARENESS_COLUMN, "segment"),
        warehouse,
        "recommendations",
        process_batch,
        interval,
    )


def stream_score_portfolio(
    change_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Publish the portfolio summary after every micro-batch of score changes.

    Preimages in the source feed may be late or replayed, so the values aggregated for each borrower
    are stored in a narrow table, and the summary is updated from that table's changes instead.
    """
    members_table = warehouse.versioned("portfolio_members")
    value_columns = ("segment", "credit_score", "data_completeness")

    def process_batch(batch_df: DataFrame, _: BatchOrigin) -> None:
        batch_df = checkpoint(batch_df)
        members_table.replace_rows(
            batch_df,
            batch_df.filter(is_insert_or_postimage()).select("user_id", *value_columns),
        )
        refresh_portfolio_summary(warehouse, members_table)

    return start_update_stream(
        _get_latest_values(change_feed, *value_columns),
        warehouse,
        "score_portfolio",
        process_batch,
        interval,
    )

"""Streaming aggregations of borrower activity: lessons, payments and messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.operators import assistant, cleaning
from thinfile.operators.changes import to_upserts
from thinfile.operators.features.literacy import engagement_metrics
from thinfile.operators.features.transactions import monthly_cashflow
from thinfile.sources.versioned import VersionedTable
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming.runner import start_commit_stream


def get_engagement_table(warehouse: Warehouse) -> VersionedTable:
    """Return the target table of `stream_engagement_metrics`."""
    return warehouse.versioned("live_engagement_metrics")


def get_cashflow_table(warehouse: Warehouse) -> VersionedTable:
    """Return the target table of `stream_monthly_cashflow`."""
    return warehouse.versioned("live_monthly_cashflow", key=("user_id", "month_start"))


def get_intent_table(warehouse: Warehouse) -> VersionedTable:
    """Return the target table of `stream_intent_counts`."""
    return warehouse.versioned(
        "live_intent_counts", key=("received_date", "user_language", "intent")
    )


def stream_engagement_metrics(
    sessions_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each learner's engagement metrics as raw lesson sessions arrive."""
    metrics_df = engagement_metrics(cleaning.clean_literacy(sessions_df))
    return start_commit_stream(
        to_upserts(metrics_df),
        warehouse,
        "engagement_metrics",
        get_engagement_table(warehouse),
        interval,
    )


def stream_monthly_cashflow(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each borrower's cash flow per calendar month. Payments with a null timestamp are dropped."""
    valid_df = cleaning.clean_transactions(payments).filter(
        F.col("timestamp").isNotNull()
    )
    cashflow_df = monthly_cashflow(valid_df, year_aware=True)
    return start_commit_stream(
        to_upserts(cashflow_df),
        warehouse,
        "monthly_cashflow",
        get_cashflow_table(warehouse),
        interval,
    )


def stream_intent_counts(
    utterances: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count messages per day, language and intent. All IDs are kept in state, so late duplicates are dropped."""
    table = get_intent_table(warehouse)
    routed_df = assistant.with_routing(utterances).withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    deduplicated_df = routed_df.select("utterance_id", *table.key).dropDuplicates(
        ["utterance_id"]
    )
    counts_df = deduplicated_df.groupBy(*table.key).agg(
        F.count("*").alias("message_count")
    )
    return start_commit_stream(
        to_upserts(counts_df), warehouse, "intent_counts", table, interval
    )

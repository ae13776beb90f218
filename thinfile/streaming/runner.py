"""Helpers for starting streaming queries that write to a warehouse."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thinfile.session import STATE_STORE_DEFAULTS, apply_defaults
from thinfile.sources import files
from thinfile.sources.versioned import VersionedTable
from thinfile.sources.warehouse import Warehouse

# Identifies a micro-batch by query ID and batch ID. Stable across replays, so it serves as an idempotency key.
BatchOrigin = dict[str, Any]


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint in the warehouse under `name`.

    Unless configured otherwise, state is stored in RocksDB rather than on the executor heap.
    """
    apply_defaults(warehouse.spark, STATE_STORE_DEFAULTS)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", _get_checkpoint_path(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, BatchOrigin], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls `apply_batch` with each micro-batch and its origin.

    Spark commits state as the batch is consumed, so `apply_batch` must consume the entire batch exactly once.
    A callback that does more than write the rows should checkpoint the batch first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(
            warehouse.spark, f"{_get_checkpoint_path(warehouse, name)}/metadata"
        )["id"]
        apply_batch(batch_df, {"stream": query_id, "batch": batch_id})

    return start(
        updates_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        interval,
    )


def start_commit_stream(
    changes_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's change rows to `table` exactly once, even if the batch is replayed."""

    def commit_batch(batch_df: DataFrame, origin: BatchOrigin) -> None:
        if is_batch_committed(table, origin):
            drain_batch(batch_df)
        else:
            table.commit(batch_df, origin)

    return start_update_stream(changes_df, warehouse, name, commit_batch, interval)


def is_batch_committed(table: VersionedTable, origin: BatchOrigin) -> bool:
    """Return whether the table's latest version came from this batch. Only a query's last batch is ever replayed."""
    return table.exists() and table.describe().origin == origin


def drain_batch(batch_df: DataFrame) -> None:
    """Write a micro-batch to the no-op sink so that Spark commits its state."""
    batch_df.write.format("noop").mode("overwrite").save()


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("stream_progress", name)

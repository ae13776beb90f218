"""Build the raw (bronze), cleaned (silver) and serving (gold) tables from uploads.

Every table is fully overwritten, so the jobs are idempotent and safe to rerun after an interruption.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.operators import cleaning, portfolio, quality
from thinfile.operators.features.literacy import engagement_metrics
from thinfile.plans import tables
from thinfile.session import parallel_map, run_parallel
from thinfile.sources.folder import read_csv, read_uploads
from thinfile.sources.schemas import UPLOAD_SCHEMAS, UPLOADS
from thinfile.sources.warehouse import Warehouse

# Maps each serving table to its cleaned source dataset and transformation.
SERVING_TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    tables.PROFILE_DIMENSION: ("user_profiles", cleaning.profile_dimension),
    tables.ENGAGEMENT_METRICS: ("literacy_engagement", engagement_metrics),
    tables.SEGMENT_PORTFOLIO: ("user_profiles", portfolio.segment_portfolio),
}


def _publish_all(
    warehouse: Warehouse, dfs_by_table: Mapping[str, DataFrame], stamp: str
) -> list[DataFrame]:
    return parallel_map(
        warehouse.spark,
        lambda name: warehouse.publish(name, dfs_by_table[name], stamp),
        dfs_by_table,
    )


def load_raw_tables(
    warehouse: Warehouse, uploads: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write all uploaded rows to the raw tables with `ingested_at`, and return the tables keyed by dataset."""
    raw_tables = {tables.bronze(dataset): df for dataset, df in uploads.items()}
    return dict(
        zip(uploads, _publish_all(warehouse, raw_tables, "ingested_at"), strict=True)
    )


def ingest_csv_uploads(
    warehouse: Warehouse,
    folder: str,
    schemas: Mapping[str, str] | None = UPLOAD_SCHEMAS,
    multiline: bool | None = None,
) -> dict[str, DataFrame]:
    """Load `<dataset>.csv` for all six uploads into the raw tables, inferring any schema that is not provided."""
    uploads = {
        dataset: read_csv(
            warehouse.spark,
            f"{folder}/{dataset}.csv",
            (schemas or {}).get(dataset),
            multiline,
        )
        for dataset in UPLOADS
    }
    return load_raw_tables(warehouse, uploads)


def build_layers(
    warehouse: Warehouse, folder: str, multiline: bool | None = None
) -> None:
    """Rebuild all three layers from the uploads in `folder`. Failed expectations are counted but are not fatal."""
    raw_tables = load_raw_tables(
        warehouse, read_uploads(warehouse.spark, folder, multiline)
    )

    def publish_cleaned_table(dataset: str) -> None:
        warehouse.publish(
            tables.silver(dataset),
            cleaning.CLEANERS[dataset](raw_tables[dataset]),
            "updated_at",
        )

    run_parallel(
        warehouse.spark,
        lambda: parallel_map(warehouse.spark, publish_cleaned_table, raw_tables),
        lambda: warehouse.publish(
            tables.EXPECTATIONS,
            quality.build_expectation_report(raw_tables),
            "checked_at",
        ),
    )
    serving_tables = {
        name: transform(warehouse.read(tables.silver(dataset)))
        for name, (dataset, transform) in SERVING_TABLES.items()
    }
    _publish_all(warehouse, serving_tables, "updated_at")


def read_cleaned_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six cleaned tables, keyed by dataset."""
    return {dataset: warehouse.read(tables.silver(dataset)) for dataset in UPLOADS}


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Return row and user counts per table, plus the number of rows dropped from each cleaned table."""
    table_names = [
        *map(tables.bronze, UPLOADS),
        *map(tables.silver, UPLOADS),
        *SERVING_TABLES,
    ]
    counts = quality.compute_user_coverage(
        warehouse.spark, {name: warehouse.read(name) for name in table_names}
    )
    name_parts = F.split("table_name", "_", 2)
    layer = name_parts[0]
    row_count = F.col("row_count")
    raw_row_count = F.max(F.when(layer == "bronze", row_count)).over(
        Window.partitionBy(name_parts[1])
    )
    dropped_count = F.when(layer == "silver", raw_row_count - row_count)
    return counts.select(
        "table_name",
        layer.alias("layer"),
        row_count,
        "user_count",
        dropped_count.alias("dropped_count"),
    )

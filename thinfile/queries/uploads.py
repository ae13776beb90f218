"""Queries that validate, profile and clean the uploaded datasets."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators import cleaning, quality
from thinfile.plans import layers, tables, validation
from thinfile.sources.folder import find_table, read_table, read_uploads
from thinfile.sources.schemas import UPLOADS
from thinfile.sources.warehouse import Warehouse

MONITORED_TABLES = (*UPLOADS, "issued_scores", "score_changes", "archived_scores")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key and value check, with per-dataset and overall validation status."""
    return validation.validate_uploads(spark, data_dir).report


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each data quality rule, and the failing rows retained after cleaning."""
    return quality.build_expectation_report(read_uploads(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each raw upload."""
    return quality.dataset_profile(read_uploads(spark, data_dir))


def table_stats(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = MONITORED_TABLES
) -> DataFrame:
    """Return row and column counts for each table in `names`, flagging missing tables instead of raising."""
    return quality.compute_table_stats(
        spark, {name: find_table(spark, data_dir, name) for name in names}
    )


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned borrower profiles."""
    return cleaning.clean_profiles(read_table(spark, data_dir, "user_profiles"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned UPI transactions."""
    return cleaning.clean_transactions(read_table(spark, data_dir, "upi_transactions"))


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned bill payments, with a cumulative on-time count per borrower and bill type."""
    return cleaning.clean_bills(read_table(spark, data_dir, "bill_payments"))


def clean_land_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned land records."""
    return cleaning.clean_land_records(read_table(spark, data_dir, "land_records"))


def clean_device_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned device logs of app sessions."""
    return cleaning.clean_device_logs(read_table(spark, data_dir, "device_logs"))


def clean_literacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned literacy lesson sessions."""
    return cleaning.clean_literacy(read_table(spark, data_dir, "literacy_engagement"))


def profile_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the borrower dimension table that reports join to."""
    dimension_df = cleaning.profile_dimension(clean_profiles(spark, data_dir))
    return (
        Warehouse(spark, output)
        .publish(tables.PROFILE_DIMENSION, dimension_df, "updated_at")
        .drop("updated_at")
    )


def build_layered_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the bronze, silver and gold tables, and return summary counts for each."""
    warehouse = Warehouse(spark, output)
    layers.build_layers(warehouse, data_dir)
    return layers.summarize_layers(warehouse)

"""Queries that build per-borrower feature groups and the combined feature table."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators.features import bills, literacy, store, transactions
from thinfile.plans import features
from thinfile.queries.inputs import load_cleaned_dataset, load_cleaned_uploads
from thinfile.sources.warehouse import Warehouse


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six payment-discipline features for each borrower with bills."""
    return store.build_payment_features(
        load_cleaned_dataset(spark, data_dir, "bill_payments"),
        load_cleaned_dataset(spark, data_dir, "upi_transactions"),
    )


def bill_payment_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's bill counts and longest streak of consecutive months with on-time utility payments."""
    return bills.summarize_bill_payments(
        load_cleaned_dataset(spark, data_dir, "bill_payments")
    )


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflow, outflow and net cash flow by borrower and month of year."""
    return transactions.monthly_cashflow(
        load_cleaned_dataset(spark, data_dir, "upi_transactions")
    ).drop("txn_count")


def stability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven financial-stability features for each borrower with transactions."""
    return store.build_stability_features(
        load_cleaned_dataset(spark, data_dir, "upi_transactions")
    )


def asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asset and identity features for each borrower with a property record."""
    return store.build_asset_features(
        load_cleaned_dataset(spark, data_dir, "land_records"),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
    )


def digital_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digital-trust features for each borrower with app sessions."""
    return store.build_digital_features(
        load_cleaned_dataset(spark, data_dir, "device_logs"),
        load_cleaned_dataset(spark, data_dir, "upi_transactions"),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
    )


def awareness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the financial-awareness features for each learner."""
    return literacy.build_awareness_features(
        load_cleaned_dataset(spark, data_dir, "literacy_engagement")
    )


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each learner's lesson activity into the engagement metrics that drive score refreshes."""
    return literacy.engagement_metrics(
        load_cleaned_dataset(spark, data_dir, "literacy_engagement")
    )


def learning_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's running streak length at every session."""
    return literacy.compute_learning_streaks(
        load_cleaned_dataset(spark, data_dir, "literacy_engagement")
    )


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the data sources available for each borrower and derive the score's confidence level."""
    return store.data_completeness(
        load_cleaned_uploads(spark, data_dir, unused=("upi_transactions",))
    )


def build_feature_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feature table, one row per borrower, and return it."""
    features_df = features.build_feature_store(
        Warehouse(spark, output), load_cleaned_uploads(spark, data_dir)
    )
    return features_df.drop("feature_timestamp")

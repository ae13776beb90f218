"""Join per-borrower summaries into the five feature groups and the wide feature table used by the models.

Every summary ends with an aggregation on `user_id`, so the join inputs are already partitioned by the join key.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.scores import confidence
from thinfile.operators.features.assets import (
    select_most_valuable_property,
    build_identity_features,
)
from thinfile.operators.features.bills import build_bill_features
from thinfile.operators.features.devices import build_device_features
from thinfile.operators.features.literacy import build_awareness_features
from thinfile.operators.features.transactions import (
    build_cashflow_features,
    build_counterparty_features,
    is_debit,
)

OUTCOME_COLUMNS = ("default_flag", "default_probability")

# These three groups include a few descriptive columns in addition to their model features.
ASSET_COLUMNS = (
    "land_ownership_flag",
    "value_bucket",
    "ownership_score",
    "property_age_years",
    "encumbrance_flag",
    "aadhaar_linked_flag",
    "pan_verified_flag",
    "bank_account_vintage_months",
    "address_stability_years",
    "property_value_score",
)
DIGITAL_COLUMNS = (
    "device_consistency_score",
    "unique_devices",
    "location_stability_score",
    "app_engagement_regularity",
    "nighttime_txn_ratio",
    "account_age_months",
)
AWARENESS_COLUMNS = (
    "overall_literacy_score",
    "credit_topic_mastery",
    "modules_completed_count",
    "time_investment_hours",
    "avg_attempts",
    "score_range",
    "improvement_trajectory",
)

# Maps each completeness flag to the feature that must be non-null for it to be true.
COMPLETENESS_FLAG_SOURCES = {
    "has_upi_data": "bill_payment_timeliness_score",
    "has_bill_data": "upi_bill_regularity",
    "has_land_data": "land_ownership_flag",
    "has_digital_data": "device_consistency_score",
    "has_literacy_data": "overall_literacy_score",
}

# Metrics that default to zero when data is missing. Attributes such as flags and account age stay null.
ZERO_FILL_COLUMNS = frozenset(
    {
        *policy.PAYMENT.features,
        *policy.STABILITY.features,
        "ownership_score",
        "property_value_score",
        "device_consistency_score",
        "location_stability_score",
        "app_engagement_regularity",
        "nighttime_txn_ratio",
        *policy.AWARENESS.features,
    }
)


def _join_summaries(borrowers: DataFrame, *summaries: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, "user_id", "left"), summaries, borrowers
    )


def build_payment_features(
    bills: DataFrame, transactions: DataFrame, year_aware: bool = False
) -> DataFrame:
    """Build the six payment-discipline features for each borrower with bills."""
    spending = build_counterparty_features(transactions.filter(is_debit()))
    return _join_summaries(build_bill_features(bills, year_aware), spending).select(
        "user_id", *policy.PAYMENT.features
    )


def build_stability_features(
    transactions: DataFrame, year_aware: bool = False
) -> DataFrame:
    """Build the seven financial-stability features for each borrower with transactions."""
    income = build_counterparty_features(transactions.filter("is_credit"))
    cashflow = build_cashflow_features(transactions, year_aware)
    return _join_summaries(cashflow, income).select(
        "user_id", *policy.STABILITY.features
    )


def build_asset_features(land_records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the asset and identity features for each borrower with a property record."""
    return _join_summaries(
        select_most_valuable_property(land_records), build_identity_features(profiles)
    ).select("user_id", *ASSET_COLUMNS)


def build_digital_features(
    logs: DataFrame, transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the digital-trust features for each borrower with app sessions."""
    joined = _join_summaries(
        build_device_features(logs),
        build_cashflow_features(transactions),
        build_identity_features(profiles),
    )
    return joined.select("user_id", *DIGITAL_COLUMNS)


def _with_data_completeness(
    borrowers: DataFrame, datasets: Mapping[str, DataFrame], year_aware: bool
) -> DataFrame:
    """Join the bill, property, device and literacy summaries, then add the flags and `data_completeness`."""
    joined = _join_summaries(
        borrowers,
        build_bill_features(datasets["bill_payments"], year_aware).withColumn(
            "has_bills", F.lit(True)
        ),
        select_most_valuable_property(datasets["land_records"]).withColumn(
            "has_records", F.lit(True)
        ),
        build_device_features(datasets["device_logs"]),
        build_awareness_features(datasets["literacy_engagement"]),
    )
    flags = {
        flag: F.col(feature).isNotNull()
        for flag, feature in COMPLETENESS_FLAG_SOURCES.items()
    }
    completeness = sum(flag.cast("int") for flag in flags.values()) / len(flags)
    return joined.withColumns({**flags, "data_completeness": completeness})


def data_completeness(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each borrower's completeness flags, ratio and confidence level, without reading transactions."""
    completeness = _with_data_completeness(
        datasets["user_profiles"].select("user_id"), datasets, year_aware=False
    )
    return completeness.select(
        "user_id", *COMPLETENESS_FLAG_SOURCES, "data_completeness", confidence()
    )


def feature_store(
    datasets: Mapping[str, DataFrame], year_aware: bool = False
) -> DataFrame:
    """Build one wide feature row per borrower profile from the six cleaned datasets, keyed by name.

    Equivalent to joining the five feature groups, but each summary is joined only once, so transactions are
    scanned twice and every other dataset once. A group is populated only for borrowers in its primary
    dataset: for example, spending features are also ignored for a borrower without bills.
    """
    transactions = datasets["upi_transactions"]
    borrowers = build_identity_features(
        datasets["user_profiles"], "segment", *OUTCOME_COLUMNS
    )
    joined = _join_summaries(
        _with_data_completeness(borrowers, datasets, year_aware),
        build_cashflow_features(transactions, year_aware),
        build_counterparty_features(transactions),
    )
    feature_groups = (
        (policy.PAYMENT.features, F.col("has_bills")),
        (policy.STABILITY.features, F.lit(True)),
        (ASSET_COLUMNS, F.col("has_records")),
        (DIGITAL_COLUMNS, F.col("has_digital_data")),
        (AWARENESS_COLUMNS, F.lit(True)),
    )
    features = []
    for names, condition in feature_groups:
        for name in names:
            value = F.when(condition, F.col(name))
            features.append(
                (
                    F.zeroifnull(value.cast("double"))
                    if name in ZERO_FILL_COLUMNS
                    else value
                ).alias(name)
            )
    return joined.select(
        "user_id",
        "segment",
        *OUTCOME_COLUMNS,
        *features,
        *COMPLETENESS_FLAG_SOURCES,
        "data_completeness"
    )

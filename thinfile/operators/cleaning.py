"""Clean the six raw datasets: drop invalid rows, keep all source columns, and add derived columns.

Strings are compared exactly and never normalized. Only borrower profiles are deduplicated.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.buckets import (
    bucket_below,
    bucket_at_least,
    bucket_at_most,
    lookup,
)
from thinfile.functions.numeric import count_true, round_half_up
from thinfile.operators.frames import (
    HOT_KEY_ROW_THRESHOLD,
    broadcast_if_small,
    build_hot_key_condition,
)
from thinfile.operators.quality import passes_drop_rules
from thinfile.session import checkpoint

# Upper bound of each bucket, in rupees.
INCOME_BUCKETS = {"low": 10_000, "medium": 25_000, "high": 50_000}
AMOUNT_BUCKETS = {"micro": 100, "small": 500, "medium": 2_000, "large": 10_000}
PROPERTY_BUCKETS = {"0-5L": 500_000, "5-15L": 1_500_000, "15-50L": 5_000_000}

# Maximum days past due for each payment category, and the sentinel `days_late` value for unpaid bills.
PAYMENT_CATEGORIES = {"early": -3, "on_time": 0, "slightly_late": 7}
UNPAID_DAYS_LATE = 999

# Fraction of a property attributed to the borrower, by ownership status.
OWNERSHIP_SCORES = {"owned": 1.0, "joint": 0.7, "family": 0.4, "leased": 0.2}

# Minimum quiz score for each category.
QUIZ_CATEGORIES = {"excellent": 80, "good": 60, "fair": 40}

# Values estimated at sign-up. Reports must not confuse them with the similarly named computed features.
SIGN_UP_ESTIMATES = (
    "savings_ratio",
    "bill_payment_timeliness",
    "income_cv",
    "nighttime_txn_ratio",
)

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Keep one row per borrower with an income, and add the income bucket and KYC completeness."""
    linked_id_count = F.col("aadhaar_linked").cast("int") + F.col("pan_linked").cast(
        "int"
    )
    return (
        profiles.filter(passes_drop_rules("user_profiles"))
        .dropDuplicates(["user_id"])
        .withColumns(
            {
                "income_bucket": bucket_below(
                    F.col("monthly_income_actual"), INCOME_BUCKETS, "very_high"
                ),
                "kyc_completeness": linked_id_count / 2,
            }
        )
    )


def profile_dimension(profiles: DataFrame) -> DataFrame:
    """Build the reporting dimension from cleaned profiles, dropping the sign-up estimates and ingestion time."""
    return profiles.drop(*SIGN_UP_ESTIMATES, "ingested_at")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with an ID and a positive amount, and add date parts, credit/nighttime flags and an amount bucket."""
    timestamp = F.col("timestamp")
    date = timestamp.cast("date")
    hour = F.hour(timestamp)
    return transactions.filter(passes_drop_rules("upi_transactions")).withColumns(
        {
            "txn_date": date,
            "hour_of_day": hour,
            "day_of_week": F.dayofweek(date),
            "month": F.month(date),
            "is_credit": F.col("txn_type") == "credit",
            "is_nighttime": hour <= 5,
            "amount_bucket": bucket_below(
                F.col("amount"), AMOUNT_BUCKETS, "very_large"
            ),
        }
    )


def classify_bills(bills: DataFrame) -> DataFrame:
    """Keep bills with an ID and a positive amount, and add payment status and lateness. Does not shuffle."""
    is_paid = F.col("payment_date").isNotNull()
    lateness_bucket = bucket_at_most(
        F.col("days_before_after_due"), PAYMENT_CATEGORIES, "very_late"
    )
    return bills.filter(passes_drop_rules("bill_payments")).withColumns(
        {
            "is_paid": is_paid,
            "days_late": F.when(
                is_paid, F.datediff("payment_date", "due_date")
            ).otherwise(UNPAID_DAYS_LATE),
            "payment_category": F.when(is_paid, lateness_bucket).otherwise("unpaid"),
        }
    )


def with_on_time_running_count(
    bills: DataFrame, year_aware: bool = False, hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Add `on_time_cumsum`: the running count of on-time bills per borrower and bill type, through the row's month.

    The year is ignored unless `year_aware`. Most keys use a plain window. To avoid skew, hot keys (about `hot_rows`
    bills or more) are pre-aggregated by month before the window, and the counts are joined back, broadcast if small.
    """
    account_cols = ["user_id", "bill_type"]
    period_cols = ["year", "month"] if year_aware else ["month"]
    running_window = Window.partitionBy(*account_cols).orderBy(*period_cols)
    on_time_count = count_true("is_on_time")
    is_hot = build_hot_key_condition(bills, account_cols, hot_rows)
    if is_hot is None:
        return bills.withColumn("on_time_cumsum", on_time_count.over(running_window))
    non_hot_df = bills.filter(~is_hot).withColumn(
        "on_time_cumsum", on_time_count.over(running_window)
    )
    hot_df = bills.filter(is_hot)
    # A struct join key is null-safe on its fields, so bills with a null user, type or month still match.
    join_key = F.struct(*account_cols, *period_cols).alias("account_month")
    monthly_counts = hot_df.groupBy(*account_cols, *period_cols).agg(
        on_time_count.alias("on_time")
    )
    running_counts = checkpoint(
        monthly_counts.select(
            join_key, F.sum("on_time").over(running_window).alias("on_time_cumsum")
        )
    )
    joined_df = hot_df.select("*", join_key).join(
        broadcast_if_small(running_counts), "account_month"
    )
    return non_hot_df.unionByName(joined_df.drop("account_month"))


def clean_bills(bills: DataFrame, year_aware: bool = False) -> DataFrame:
    """Classify bills and add the running on-time count."""
    return with_on_time_running_count(classify_bills(bills), year_aware)


def clean_land_records(records: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Keep property records with an ID, and add a property flag, value bucket, ownership score and property age."""
    value = F.col("estimated_value_inr")
    return records.filter(passes_drop_rules("land_records")).withColumns(
        {
            "has_property": F.col("property_type") != "none",
            "value_bucket": F.when(value == 0, "none").otherwise(
                bucket_below(value, PROPERTY_BUCKETS, "50L+")
            ),
            "ownership_score": lookup(F.col("ownership_status"), OWNERSHIP_SCORES, 0.0),
            "property_age_years": F.zeroifnull(as_of_year - F.col("registration_year")),
        }
    )


def clean_device_logs(logs: DataFrame) -> DataFrame:
    """Keep app sessions with an ID and parse their `timestamp` strings. Invalid timestamps become null."""
    raw_timestamp = F.col("timestamp").cast("string")
    parsed_timestamp = F.when(
        raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN),
        raw_timestamp.try_cast("timestamp_ntz"),
    )
    return logs.filter(passes_drop_rules("device_logs")).withColumn(
        "timestamp", parsed_timestamp
    )


def clean_literacy(sessions: DataFrame) -> DataFrame:
    """Keep lesson sessions with an ID and a valid quiz score, and add the date, score category and minutes spent."""
    return sessions.filter(passes_drop_rules("literacy_engagement")).withColumns(
        {
            "session_date": F.col("session_timestamp").cast("date"),
            "score_category": bucket_at_least(
                F.col("quiz_score"), QUIZ_CATEGORIES, "needs_improvement"
            ),
            "time_spent_minutes": round_half_up(F.col("time_spent_seconds") / 60, 1),
        }
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user_profiles": clean_profiles,
    "upi_transactions": clean_transactions,
    "bill_payments": clean_bills,
    "land_records": clean_land_records,
    "device_logs": clean_device_logs,
    "literacy_engagement": clean_literacy,
}


def clean_for_features(raw_datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each dataset, skipping the running on-time bill count, which costs a join and is unused by features."""
    cleaners = {**CLEANERS, "bill_payments": classify_bills}
    return {name: cleaners[name](df) for name, df in raw_datasets.items()}

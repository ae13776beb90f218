"""Backfill point-in-time features and scores for past month ends, to show how behaviour affected each score."""

import calendar
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.models.scorer import Scorer
from thinfile.operators.cleaning import classify_bills
from thinfile.operators.features.store import feature_store
from thinfile.plans import tables
from thinfile.sources.warehouse import Warehouse

# Event-time column per dataset. Profiles and property records have none, so they are always included.
EVENT_TIME_COLUMNS = {
    "upi_transactions": "timestamp",
    "bill_payments": "due_date",
    "device_logs": "timestamp",
    "literacy_engagement": "session_timestamp",
}

# Features denormalized into the score history so they can be charted with the scores without a join.
SUMMARY_FEATURES = (
    "bill_payment_timeliness_score",
    "upi_bill_regularity",
    "savings_ratio",
    "device_consistency_score",
    "overall_literacy_score",
)


def list_month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the last day of each month from the month of `start_date` to that of `end_date`, inclusive."""
    months = (
        divmod(month, 12)
        for month in range(
            12 * start_date.year + start_date.month - 1,
            12 * end_date.year + end_date.month,
        )
    )
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]


def build_features_as_of(
    cleaned_tables: Mapping[str, DataFrame], as_of_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time features as of the end of each date in `as_of_dates`. Undated records are always included.

    `user_id` is temporarily replaced with a composite (user, date) key, so all dates share the scans and shuffles of
    a single feature table build.
    """
    as_of_date = F.col("as_of_date")

    def build_snapshots(dataset: str, df: DataFrame) -> DataFrame:
        df = df.filter(F.col("user_id").isNotNull()).withColumn(
            "as_of_date", F.explode(F.lit(list(as_of_dates)))
        )
        if dataset in EVENT_TIME_COLUMNS:
            df = df.filter(
                F.coalesce(
                    F.col(EVENT_TIME_COLUMNS[dataset]).cast("date") <= as_of_date,
                    F.lit(True),
                )
            )
        if dataset == "bill_payments":
            is_future_payment = F.col("payment_date") > as_of_date
            on_time = F.when(is_future_payment, False).otherwise(F.col("is_on_time"))
            masked_columns = {
                "payment_date": F.when(~is_future_payment, F.col("payment_date")),
                "is_on_time": on_time,
            }
            df = classify_bills(df.withColumns(masked_columns))
        return df.withColumn("user_id", F.struct("user_id", as_of_date))

    features = feature_store(
        {
            dataset: build_snapshots(dataset, df)
            for dataset, df in cleaned_tables.items()
        }
    )
    return features.select("user_id.*", *features.columns[1:])


def backfill_scores(
    warehouse: Warehouse,
    cleaned_tables: Mapping[str, DataFrame],
    start_date: date,
    end_date: date,
    release: int | None = None,
) -> DataFrame:
    """Backfill month-end features and scores from `start_date` to `end_date` using a single saved release.

    Other partitions of the two history tables are preserved, and the current tables are not modified. Returns the
    backfilled scores with a month-over-month `score_change`, which is null for the first month.
    """
    month_ends = list_month_ends(start_date, end_date)
    if not month_ends:
        raise ValueError(f"{end_date} lies in a month before {start_date}")
    scorer = Scorer.load(warehouse.models, release)
    features = warehouse.replace_partitions(
        tables.FEATURE_HISTORY,
        build_features_as_of(cleaned_tables, month_ends),
        "as_of_date",
        month_ends,
    )
    scores = scorer.score(features, "as_of_date", *SUMMARY_FEATURES)
    scores = warehouse.replace_partitions(
        tables.SCORE_HISTORY, scores, "as_of_date", month_ends
    )
    previous_score = F.lag("credit_score").over(
        Window.partitionBy("user_id").orderBy("as_of_date")
    )
    return scores.withColumn("score_change", F.col("credit_score") - previous_score)

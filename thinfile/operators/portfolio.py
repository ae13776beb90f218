"""Lender-facing portfolio summaries of borrower profiles and scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.numeric import PAISE_PER_RUPEE, count_true, paise, round_half_up
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import confidence, is_high_confidence, score_band
from thinfile.operators.changes import is_insert_or_postimage

# Maps each score band to its count column in the portfolio summary.
BAND_COUNT_COLUMNS = {
    "Excellent": "excellent_count",
    "Good": "good_count",
    "Fair": "fair_count",
    "Needs Improvement": "needs_improvement_count",
    policy.LOWEST_BAND: "insufficient_count",
}
_HISTOGRAM_KEY = ("segment", "credit_score", "high_confidence")
HISTOGRAM_SCHEMA = (
    "segment string, credit_score int, high_confidence boolean, users bigint"
)


def segment_portfolio(profiles: DataFrame) -> DataFrame:
    """Summarise borrower count, income, KYC and defaults per segment. Null outcomes count as non-defaults."""
    return profiles.groupBy("segment").agg(
        F.count("*").alias("user_count"),
        round_half_up(
            F.avg(paise(F.col("monthly_income_actual"))) / PAISE_PER_RUPEE
        ).alias("avg_income"),
        round_half_up(F.avg("default_probability"), 4).alias("avg_default_prob"),
        count_true("default_flag").alias("default_count"),
        round_half_up(F.avg("kyc_completeness"), 3).alias("avg_kyc_completeness"),
        round_half_up(F.avg("bank_account_vintage_months"), 1).alias(
            "avg_bank_vintage"
        ),
        round_half_up(F.avg("address_stability_years"), 1).alias(
            "avg_address_stability"
        ),
        round_half_up(count_true("default_flag") / F.count("*"), 4).alias(
            "default_rate"
        ),
    )


def score_portfolio(scores: DataFrame) -> DataFrame:
    """Summarise the score range, band counts, high-confidence count and approval rate per segment."""
    return build_portfolio_from_histogram(
        scores.withColumns({"high_confidence": is_high_confidence(), "users": F.lit(1)})
    )


def update_score_histogram(
    changes: DataFrame, previous_histogram: DataFrame | None = None
) -> DataFrame:
    """Apply `changes` to `previous_histogram` and return borrower counts per segment, score and confidence.

    New values increment a count and old values decrement it, so the feed must include preimages and have no
    replayed rows. Unlike a running minimum or maximum, a histogram supports retractions.
    """
    deltas = changes.withColumn("high_confidence", is_high_confidence()).select(
        *_HISTOGRAM_KEY,
        F.when(is_insert_or_postimage(), 1).otherwise(-1).alias("users"),
    )
    combined = (
        deltas if previous_histogram is None else previous_histogram.unionByName(deltas)
    )
    return (
        combined.groupBy(*_HISTOGRAM_KEY)
        .agg(F.sum("users").alias("users"))
        .filter(F.col("users") != 0)
    )


def build_portfolio_from_histogram(histogram: DataFrame) -> DataFrame:
    """Build the `score_portfolio` summary from the output of `update_score_histogram`.

    `approval_rate_at_600` keeps its name for dashboard compatibility, but uses `policy.APPROVAL_THRESHOLD`.
    """
    score = F.col("credit_score")
    user_count = F.col("users")

    def sum_users_where(condition: Column) -> Column:
        return F.sum(F.when(condition, user_count).otherwise(0))

    return (
        histogram.withColumn("score_band", score_band())
        .groupBy("segment")
        .agg(
            F.sum(user_count).alias("user_count"),
            round_half_up(F.sum(score * user_count) / F.sum(user_count), 1).alias(
                "avg_score"
            ),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            *(
                sum_users_where(F.col("score_band") == band).alias(name)
                for band, name in BAND_COUNT_COLUMNS.items()
            ),
            sum_users_where(F.col("high_confidence")).alias("high_confidence_count"),
            round_half_up(
                sum_users_where(score >= policy.APPROVAL_THRESHOLD) / F.sum(user_count),
                3,
            ).alias("approval_rate_at_600"),
        )
    )


def segment_band_crosstab(scores: DataFrame) -> DataFrame:
    """Count borrowers for each observed combination of segment and score band."""
    counts = scores.groupBy("segment", score_band()).agg(
        F.count("*").alias("user_count")
    )
    return counts.orderBy("segment", "score_band")


def band_distribution(scores: DataFrame) -> DataFrame:
    """Return the borrower count and mean, minimum and maximum score per band, lowest band first."""
    band_stats = scores.groupBy(score_band()).agg(
        F.count("*").alias("users"),
        round_half_up(F.avg("credit_score"), 1).alias("avg_score"),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
    )
    return band_stats.orderBy("avg_score")


def compute_confidence_distribution(borrowers: DataFrame) -> DataFrame:
    """Count borrowers per confidence level, adding the mean score if there is a `credit_score` column."""
    aggregates = [F.count("*").alias("users")]
    if "credit_score" in borrowers.columns:
        aggregates.append(round_half_up(F.avg("credit_score"), 1).alias("avg_score"))
    return borrowers.groupBy(confidence()).agg(*aggregates)


def score_statistics(scores: DataFrame) -> DataFrame:
    """Compute the mean, range and sample standard deviation of the credit score and each component in one pass."""
    return scores.agg(
        explode_records(
            {
                "score_name": name,
                "avg_score": F.avg(name),
                "min_score": F.min(name),
                "max_score": F.max(name),
                "stddev_score": F.stddev_samp(name),
            }
            for name in ("credit_score", *policy.COMPONENT_COLUMNS)
        )
    )


def component_averages(scores: DataFrame) -> DataFrame:
    """Return the mean of each score component, rounded to one decimal place."""
    return scores.agg(
        explode_records(
            {
                "component": component.name,
                "avg_score": round_half_up(F.avg(component.column), 1),
            }
            for component in policy.COMPONENTS
        )
    )

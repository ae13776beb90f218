"""Combine component scores into a credit score and build borrower-facing score reports."""

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.buckets import bucket_below, bucket_at_most, lookup
from thinfile.functions.numeric import percent, round_half_up
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import (
    blend,
    confidence,
    probability_to_score,
    score_band,
    segment_weighted_total,
    weakest_component,
)
from thinfile.operators.changes import INSERT

# Rule-based scorecard: base default rate per segment, risk multipliers, and the bounds the result is clipped to.
BASE_DEFAULT_RATES = {
    "salaried_urban": 0.08,
    "gig_worker": 0.15,
    "rural_farmer": 0.18,
    "shg_woman": 0.10,
    "small_vendor": 0.14,
}
RISK_FACTORS = {
    "savings_ratio > 0.15": 0.7,
    "bill_payment_timeliness > 0.85": 0.6,
    "pan_linked": 0.75,
    "owns_land": 0.65,
    "income_cv > 0.5": 1.2,
    "nighttime_txn_ratio > 0.15": 1.3,
    "monthly_income_actual < 10000": 1.15,
}
LOWEST_RISK, HIGHEST_RISK = 0.01, 0.60

# Upper bounds, in rupees, of the income ranges that borrowers declare.
INCOME_RANGES = {"5K-10K": 10_000, "10K-20K": 20_000, "20K-50K": 50_000}

# Inclusive upper bound of each tier, as a percentage of the component's maximum. Anything higher is green.
TIER_LIMITS = {"red": 40, "amber": 70}


def with_segment_weighted_score(components: DataFrame) -> DataFrame:
    """Add `weighted_score`, the weighted total of the five components using segment-specific weights."""
    return components.withColumn("weighted_score", segment_weighted_total())


def blend_scores(
    components: DataFrame, probability_col: str = "meta_probability"
) -> DataFrame:
    """Add `weighted_score`, the meta-model's `refined_score`, and `blended_score`, which combines the two."""
    return (
        with_segment_weighted_score(components)
        .withColumn("refined_score", probability_to_score(F.col(probability_col)))
        .withColumn(
            "blended_score", blend(F.col("weighted_score"), F.col("refined_score"))
        )
    )


def compute_rule_based_default_probability(
    profiles: DataFrame, land_records: DataFrame
) -> DataFrame:
    """Compute each borrower's default probability from the rule-based scorecard; null for unknown segments."""
    owners = (
        land_records.filter("has_property")
        .select("user_id")
        .distinct()
        .withColumn("owns_land", F.lit(True))
    )
    factors = (
        F.when(F.expr(condition), factor).otherwise(1.0)
        for condition, factor in RISK_FACTORS.items()
    )
    base_rate = lookup(F.col("segment"), BASE_DEFAULT_RATES)
    clipped = F.least(
        F.greatest(prod(factors, start=base_rate), F.lit(LOWEST_RISK)),
        F.lit(HIGHEST_RISK),
    )
    return (
        profiles.join(owners, "user_id", "left")
        .fillna({"owns_land": False})
        .select(
            "user_id",
            "owns_land",
            F.when(base_rate.isNotNull(), round_half_up(clipped, 4)).alias(
                "rule_probability"
            ),
        )
    )


def income_range_audit(profiles: DataFrame) -> DataFrame:
    """Compare each borrower's declared income range with the range of their actual income."""
    declared = F.col("monthly_income_range")
    actual = bucket_below(F.col("monthly_income_actual"), INCOME_RANGES, "50K+")
    return profiles.select(
        "user_id",
        declared.alias("declared_range"),
        actual.alias("actual_range"),
        (declared == actual).alias("agrees"),
    )


def component_breakdown(scores: DataFrame) -> DataFrame:
    """Unpivot scores to five rows per borrower, with each component's percentage of its maximum and colour tier."""
    components = explode_records(
        {
            "component": component.name,
            "score": F.col(component.column),
            "max_score": component.max_score,
        }
        for component in policy.COMPONENTS
    )
    return (
        scores.select("user_id", components)
        .withColumn("score_pct", percent(F.col("score"), F.col("max_score")))
        .withColumn("tier", bucket_at_most(F.col("score_pct"), TIER_LIMITS, "green"))
    )


def borrower_report_cards(
    scores: DataFrame, profiles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each scored borrower's profile details, score, weakest component and gain since their first score."""
    first_scores = (
        changes.filter(F.col("change_type") == INSERT)
        .groupBy("user_id")
        .agg(F.min_by("credit_score", "commit_version").alias("first_score"))
    )
    return (
        scores.join(
            profiles.select("user_id", "name", "occupation", "state"), "user_id"
        )
        .join(first_scores, "user_id", "left")
        .select(
            "user_id",
            "name",
            "occupation",
            "state",
            "credit_score",
            score_band(),
            confidence(),
            weakest_component(),
            "first_score",
            (F.col("credit_score") - F.col("first_score")).alias("score_gain"),
        )
    )

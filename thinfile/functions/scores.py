"""Column expressions for computing credit scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.buckets import bucket_at_least, lookup
from thinfile.functions.numeric import round_to_int


def score_band(score: Column | str = "credit_score") -> Column:
    """Map a score to its band. Null scores map to the lowest band."""
    score_col = F.col(score) if isinstance(score, str) else score
    return bucket_at_least(score_col, policy.BAND_THRESHOLDS, policy.LOWEST_BAND).alias(
        "score_band"
    )


def confidence() -> Column:
    """Derive the score's confidence level from `data_completeness`."""
    completeness = F.col("data_completeness")
    return bucket_at_least(
        completeness, policy.CONFIDENCE_THRESHOLDS, policy.LOWEST_CONFIDENCE
    ).alias("confidence")


def is_high_confidence() -> Column:
    """Return whether `data_completeness` meets the high-confidence threshold."""
    return F.col("data_completeness") >= policy.CONFIDENCE_THRESHOLDS["High"]


def weakest_component() -> Column:
    """Return the name of the component scoring lowest relative to its maximum, breaking ties by component order."""
    normalized_scores = [
        F.struct(
            (F.col(component.column) / component.max_score).alias("share"),
            F.lit(index).alias("position"),
            F.lit(component.name).alias("name"),
        )
        for index, component in enumerate(policy.COMPONENTS)
    ]
    return F.least(*normalized_scores)["name"].alias("weakest_component")


def weighted_total(weights: Sequence[float]) -> Column:
    """Return the unrounded weighted sum of the five component scores on the 0-900 scale."""
    return sum(
        F.col(component.column) * (policy.MAX_SCORE * weight / component.max_score)
        for component, weight in zip(policy.COMPONENTS, weights, strict=True)
    )


def segment_multiplier(component: policy.ScoreComponent) -> Column:
    """Return the component's score multiplier for the row's `segment`. Unknown segments use the default segment."""
    index = policy.COMPONENTS.index(component)
    multipliers = {
        segment: policy.MAX_SCORE * weights[index] / component.max_score
        for segment, weights in policy.SEGMENT_WEIGHTS.items()
    }
    return lookup(F.col("segment"), multipliers, multipliers[policy.DEFAULT_SEGMENT])


def segment_weighted_total() -> Column:
    """Compute `weighted_total` using the weights for the row's `segment`."""
    return sum(
        F.col(component.column) * segment_multiplier(component)
        for component in policy.COMPONENTS
    )


def probability_to_score(
    probability: Column, max_score: int = policy.MAX_SCORE
) -> Column:
    """Scale a repayment probability to an integer score out of `max_score`, using decimal half-up rounding."""
    return F.round(probability.cast("decimal(26, 25)") * max_score).cast("int")


def blend(weighted_score: Column, meta_score: Column) -> Column:
    """Blend the weighted component score and the meta-model score into the final score; null if either is null."""
    blended = round_to_int(
        weighted_score * (1 - policy.META_MODEL_WEIGHT)
        + meta_score * policy.META_MODEL_WEIGHT
    )
    clamped = F.least(F.greatest(blended, F.lit(0)), F.lit(policy.MAX_SCORE))
    return F.when(weighted_score.isNotNull() & meta_score.isNotNull(), clamped)

"""Evaluate credit scores against observed repayment outcomes.

Default rates exclude borrowers with an unknown outcome; borrower counts include them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.numeric import count_true, percent, round_half_up
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import confidence, is_high_confidence, score_band

# Candidate score cutoffs for loan approval.
CUTOFF_GRID = range(300, 776, 25)

# Reported counts of completed lessons are capped at this value.
FULL_COURSE_MODULE_COUNT = 6


def join_score_outcomes(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join scores to cleaned profiles, adding each borrower's name, outcome and default probability."""
    return scores.join(
        profiles.select("user_id", "name", "default_flag", "default_probability"),
        "user_id",
    )


def _default_pct(defaulted: Column) -> Column:
    return percent(F.count_if(defaulted), F.count(defaulted))


def band_default_rate(outcomes: DataFrame) -> DataFrame:
    """Return each score band's default rate, lowest first, with the mean default probability estimated at sign-up."""
    bands = outcomes.groupBy(score_band()).agg(
        F.count("*").alias("total"),
        count_true("default_flag").alias("defaults"),
        round_half_up(F.avg(F.col("default_flag").cast("int")), 4).alias(
            "default_rate"
        ),
        round_half_up(F.avg("default_probability"), 4).alias("avg_default_probability"),
    )
    return bands.orderBy("default_rate")


def component_separation(outcomes: DataFrame) -> DataFrame:
    """Return each component's mean score for borrowers who repaid and who defaulted, and the difference."""
    defaulted = F.col("default_flag")
    means = explode_records(
        {
            "component": component.name,
            "avg_repaid": round_half_up(
                F.avg(F.when(~defaulted, F.col(component.column))), 1
            ),
            "avg_defaulted": round_half_up(
                F.avg(F.when(defaulted, F.col(component.column))), 1
            ),
        }
        for component in policy.COMPONENTS
    )
    return outcomes.agg(means).withColumn(
        "separation", F.round(F.col("avg_repaid") - F.col("avg_defaulted"), 1)
    )


def approval_curve(
    outcomes: DataFrame, cutoffs: Sequence[int] = CUTOFF_GRID
) -> DataFrame:
    """Return the approval count, approval rate and default rate among approved borrowers at each cutoff.

    Borrowers are pre-aggregated by score, so only the histogram is replicated per cutoff.
    """
    histogram = outcomes.groupBy("credit_score").agg(
        F.count("*").alias("users"),
        F.count("default_flag").alias("known"),
        F.count_if("default_flag").alias("defaults"),
    )
    # A zero-count placeholder row ensures every cutoff appears even if the input is empty.
    placeholder = outcomes.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("users")
    )

    def sum_approved(count_col: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("credit_score") >= F.col("cutoff"), F.col(count_col)))
        )

    default_pct = F.zeroifnull(percent(sum_approved("defaults"), sum_approved("known")))
    overall_default_pct = F.zeroifnull(percent(F.sum("defaults"), F.sum("known")))
    return (
        histogram.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("cutoff", F.explode(F.lit(sorted(set(cutoffs)))))
        .groupBy("cutoff")
        .agg(
            sum_approved("users").alias("approved_count"),
            percent(sum_approved("users"), F.sum("users")).alias("approval_pct"),
            default_pct.alias("default_pct"),
            (default_pct - overall_default_pct).alias("default_pct_vs_all"),
        )
    )


def portfolio_kpis(outcomes: DataFrame, cutoff: int = 550) -> DataFrame:
    """Return one row of portfolio KPIs, including the effect of approving only scores at or above `cutoff`."""
    score = F.col("credit_score")
    defaulted = F.col("default_flag")
    user_count = F.count("*")
    default_pct_at_cutoff = F.zeroifnull(
        _default_pct(F.when(score >= cutoff, defaulted))
    )
    return outcomes.agg(
        user_count.alias("users_scored"),
        F.avg(score).alias("avg_score"),
        percent(F.count_if(score >= policy.APPROVAL_THRESHOLD), user_count).alias(
            "approval_pct"
        ),
        _default_pct(defaulted).alias("default_pct"),
        percent(F.count_if(is_high_confidence()), user_count).alias(
            "high_confidence_pct"
        ),
        F.count_if(score >= cutoff).alias("approved_at_cutoff"),
        percent(F.count_if(score >= cutoff), user_count).alias(
            "approval_pct_at_cutoff"
        ),
        default_pct_at_cutoff.alias("default_pct_at_cutoff"),
        (default_pct_at_cutoff - _default_pct(defaulted)).alias("default_pct_change"),
    )


def compute_segment_risk(outcomes: DataFrame) -> DataFrame:
    """Return the mean score and default percentage of each non-null segment, using half-even rounding."""
    return (
        outcomes.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count("*").alias("user_count"),
            F.bround(F.avg("credit_score"), 3).alias("avg_score"),
            F.bround(_default_pct(F.col("default_flag")), 1).alias("default_pct"),
        )
    )


def paginate_scores(
    outcomes: DataFrame, page_size: int = 20, after: str | None = None
) -> DataFrame:
    """Return a page of scores using keyset pagination on `user_id`. `after` is the previous page's last id."""
    if after is not None:
        outcomes = outcomes.filter(F.col("user_id") > after)
    return (
        outcomes.select(
            "user_id",
            "name",
            "segment",
            "credit_score",
            score_band(),
            confidence(),
            "default_flag",
        )
        .orderBy("user_id")
        .limit(page_size)
    )


def literacy_default_effect(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the default rate by segment and number of lessons completed, with the segment's overall rate."""
    completions = (
        sessions.filter("completion_flag")
        .groupBy("user_id")
        .agg(F.count("*").alias("completed"))
    )
    lessons_completed = F.least(
        F.zeroifnull("completed"), F.lit(FULL_COURSE_MODULE_COUNT)
    ).cast("int")
    cohorts = (
        profiles.join(completions, "user_id", "left")
        .groupBy("segment", lessons_completed.alias("lessons_completed"))
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("default_flag").alias("default_count"),
            F.count("default_flag").alias("known"),
        )
    )
    segment_window = Window.partitionBy("segment")
    segment_rate = F.try_divide(
        F.sum("default_count").over(segment_window), F.sum("known").over(segment_window)
    )
    return cohorts.withColumns(
        {
            "default_rate": round_half_up(F.try_divide("default_count", "known"), 4),
            "segment_default_rate": round_half_up(segment_rate, 4),
        }
    ).drop("known")

"""Lender-facing queries on portfolio composition and how well the issued scores predict default."""

import logging

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators import cleaning, portfolio, risk
from thinfile.plans import report, score_tables
from thinfile.queries.inputs import load_cleaned_dataset
from thinfile.sources.folder import find_table, read_table
from thinfile.sources.schemas import SCHEMAS
from thinfile.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_scores")


def _load_scores_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.join_score_outcomes(
        _read_scores(spark, data_dir),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
    )


def segment_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize borrower count, income, KYC completeness and defaults by segment."""
    return portfolio.segment_portfolio(
        load_cleaned_dataset(spark, data_dir, "user_profiles")
    )


def score_portfolio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the per-segment summary of the issued scores."""
    return score_tables.publish_portfolio(
        Warehouse(spark, output), _read_scores(spark, data_dir)
    ).drop("batch_timestamp")


def segment_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored borrowers by segment and score band."""
    return portfolio.segment_band_crosstab(_read_scores(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower count and the mean, min and max score for each score band."""
    return portfolio.band_distribution(_read_scores(spark, data_dir))


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower count and mean score for each confidence level."""
    return portfolio.compute_confidence_distribution(_read_scores(spark, data_dir))


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max and standard deviation of the credit score and each component score."""
    return portfolio.score_statistics(_read_scores(spark, data_dir))


def component_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each component score."""
    return portfolio.component_averages(_read_scores(spark, data_dir))


def band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score band's observed default rate and mean default probability estimated at sign-up."""
    return risk.band_default_rate(_load_scores_with_outcome(spark, data_dir))


def component_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each component's mean score between borrowers who repaid and those who defaulted."""
    return risk.component_separation(_load_scores_with_outcome(spark, data_dir))


def approval_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval and default rates at each score cutoff."""
    return risk.approval_curve(_load_scores_with_outcome(spark, data_dir)).orderBy(
        "cutoff"
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio KPIs, including approval and default rates at the standard cutoff."""
    return risk.portfolio_kpis(_load_scores_with_outcome(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and default percentage for each segment."""
    return risk.compute_segment_risk(_load_scores_with_outcome(spark, data_dir))


def score_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of scoring results, with borrower names and default outcomes."""
    return risk.paginate_scores(_load_scores_with_outcome(spark, data_dir))


def literacy_default_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate by segment and number of lessons completed."""
    return risk.literacy_default_effect(
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
        load_cleaned_dataset(spark, data_dir, "literacy_engagement"),
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evaluation report for the issued scores. Sections with a missing input table are logged and skipped."""
    scores, profiles = (
        find_table(spark, data_dir, name, SCHEMAS[name])
        for name in ("issued_scores", "user_profiles")
    )
    result = report.evaluation_report(
        spark, scores, None if profiles is None else cleaning.clean_profiles(profiles)
    )
    for section, missing_tables in result.skipped.items():
        logger.warning(
            "The section %s is left out, because %s has no %s",
            section,
            data_dir,
            " or ".join(missing_tables),
        )
    return result.values

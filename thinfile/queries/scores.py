"""Queries for score calculation, rule-based baselines, borrower reports and evaluation of logged models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.scores import confidence, score_band
from thinfile.operators import evaluation, scoring
from thinfile.queries.inputs import load_cleaned_dataset
from thinfile.sources.folder import read_table


def segment_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each borrower's issued component scores using their segment's weights."""
    weighted_scores = scoring.with_segment_weighted_score(
        read_table(spark, data_dir, "issued_scores")
    )
    return weighted_scores.select("user_id", "segment", "weighted_score")


def blend_scores(
    spark: SparkSession, data_dir: str, model_version: int = 2
) -> DataFrame:
    """Blend the issued component scores with the meta-model's logged probability; null if none was logged."""
    probabilities = (
        read_table(spark, data_dir, "model_predictions")
        .filter(
            (F.col("model_name") == evaluation.META_MODEL)
            & (F.col("model_version") == model_version)
        )
        .select("user_id", "probability")
        .distinct()
    )
    scores = read_table(spark, data_dir, "issued_scores").join(
        probabilities, "user_id", "left"
    )
    return scoring.blend_scores(scores, "probability").select(
        "user_id",
        "weighted_score",
        "refined_score",
        "blended_score",
        score_band("blended_score"),
        confidence(),
    )


def rule_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borrower's default probability with the rule-based scorecard."""
    return scoring.compute_rule_based_default_probability(
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
        load_cleaned_dataset(spark, data_dir, "land_records"),
    )


def income_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each borrower's declared income range matches their actual income."""
    return scoring.income_range_audit(
        load_cleaned_dataset(spark, data_dir, "user_profiles")
    )


def component_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued component score as a percentage of its maximum, with a red/amber/green tier."""
    return scoring.component_breakdown(read_table(spark, data_dir, "issued_scores"))


def borrower_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary record displayed on each scored borrower's portal page."""
    return scoring.borrower_report_cards(
        read_table(spark, data_dir, "issued_scores"),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "score_changes"),
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_prediction_labels(
        read_table(spark, data_dir, "model_predictions"),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and accuracy of each logged model version."""
    return evaluation.compare_model_versions(
        _load_labelled_predictions(spark, data_dir)
    )


def model_auc_approx(
    spark: SparkSession, data_dir: str, error: float = 0.005
) -> DataFrame:
    """Approximate each logged model version's AUC to within `error`, without sorting the predictions."""
    return evaluation.approximate_auc(
        _load_labelled_predictions(spark, data_dir),
        ["model_name", "model_version"],
        error,
    )


def literacy_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the meta-model's AUC gain from the literacy feature, using logged predictions with and without it."""
    return evaluation.literacy_ablation(
        read_table(spark, data_dir, "model_predictions"),
        load_cleaned_dataset(spark, data_dir, "user_profiles"),
    )

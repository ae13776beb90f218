"""Queries that train, apply and explain the models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.models import actions, attribution, clusters, components, meta
from thinfile.models.meta import DEFAULT_BOOSTING_PARAMS, Boosting
from thinfile.models.scorer import RELEASE_MODEL_NAME
from thinfile.models.training_data import is_holdout, with_label_and_split
from thinfile.operators import evaluation
from thinfile.operators.features.store import OUTCOME_COLUMNS, feature_store
from thinfile.plans import backfill, explanations, features, training, workflow
from thinfile.queries.inputs import load_cleaned_dataset, load_cleaned_uploads
from thinfile.session import checkpoint, create_small_df
from thinfile.sources.folder import read_table
from thinfile.sources.warehouse import Warehouse

_COEFFICIENT_SCHEMA = """
    component string, feature string, max_score int, coefficient double, intercept double,
    auc double, accuracy double"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's label and the holdout flag shared by both training stages."""
    return with_label_and_split(
        load_cleaned_dataset(spark, data_dir, "user_profiles")
    ).select("user_id", "label", "held_out")


def segment_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a frequency-ordered segment indexer, and return each borrower's segment index."""
    borrowers = load_cleaned_dataset(spark, data_dir, "user_profiles").select(
        "user_id", "segment"
    )
    segment_indexer = meta.fit_segment_indexer(borrowers)
    training.save_segment_indexer(Warehouse(spark, output).models, segment_indexer)
    return segment_indexer.transform(borrowers).withColumn(
        "segment_idx", F.col("segment_idx").cast("int")
    )


def _cluster_borrowers(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    cleaned_uploads = load_cleaned_uploads(
        spark, data_dir, unused=("land_records", "device_logs")
    )
    borrowers = checkpoint(
        feature_store(cleaned_uploads).select(
            "user_id", "segment", *clusters.CLUSTER_FEATURES
        )
    )
    return clusters.with_cluster(
        borrowers, training.train_clusters(Warehouse(spark, output).models, borrowers)
    )


def borrower_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the clustering model, and assign each borrower to one of five behavioural clusters."""
    return _cluster_borrowers(spark, data_dir, output).drop("segment")


def cluster_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down each fitted cluster by the borrowers' declared segment."""
    return clusters.cluster_profile(_cluster_borrowers(spark, data_dir, output))


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = with_label_and_split(
        feature_store(load_cleaned_uploads(spark, data_dir))
    )
    return checkpoint(
        labelled_df.select(
            "user_id", "segment", "label", "held_out", *components.MODEL_INPUTS
        )
    )


def component_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the five component models, and return their coefficients and holdout metrics."""
    labelled_df = _build_labelled_features(spark, data_dir)
    models = components.fit_component_models(labelled_df)
    model_cards = training.save_component_models(
        Warehouse(spark, output).models, labelled_df, models
    )
    rows = []
    for (component, model), model_card in zip(models.items(), model_cards, strict=True):
        model_stats = (
            model.intercept,
            model_card.metrics.get("auc"),
            model_card.metrics.get("accuracy"),
        )
        for feature, coefficient in zip(
            component.features, model.coefficients.toArray().tolist(), strict=True
        ):
            rows.append(
                (
                    component.name,
                    feature,
                    component.max_score,
                    coefficient,
                    *model_stats,
                )
            )
    return create_small_df(spark, rows, _COEFFICIENT_SCHEMA)


def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the component models and return each borrower's five component scores."""
    labelled_df = _build_labelled_features(spark, data_dir)
    scored_df = components.with_component_scores(
        labelled_df, components.fit_component_models(labelled_df)
    )
    return scored_df.select("user_id", "label", "held_out", *policy.COMPONENT_COLUMNS)


def improvement_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the component models and return the three actions that would raise each borrower's score the most."""
    labelled_df = _build_labelled_features(spark, data_dir)
    return actions.improvement_actions(
        labelled_df, components.fit_component_models(labelled_df)
    )


def _build_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = load_cleaned_dataset(spark, data_dir, "user_profiles").select(
        "user_id", "default_flag"
    )
    scores = read_table(spark, data_dir, "issued_scores").select(
        "user_id", *meta.INPUTS_WITH_LITERACY
    )
    return checkpoint(with_label_and_split(scores.join(outcomes, "user_id", "left")))


def meta_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Fit and save meta-models on the issued scores, without and with the literacy feature, and predict with both."""
    labelled_df = _build_labelled_scores(spark, data_dir)
    baseline_model, literacy_model = training.train_meta_models(
        Warehouse(spark, output).models, labelled_df, boosting, explain=False
    )
    models_by_column = {
        "probability_v1": baseline_model,
        "probability_v2": literacy_model,
    }
    return meta.with_probabilities(labelled_df, models_by_column).select(
        "user_id", "label", "held_out", *models_by_column
    )


def _explain_scores(
    spark: SparkSession, data_dir: str, boosting: Boosting
) -> DataFrame:
    (model,) = meta.fit_meta_models(
        _build_labelled_scores(spark, data_dir), [meta.INPUTS_WITH_LITERACY], boosting
    )
    return attribution.explain_predictions(
        read_table(spark, data_dir, "issued_scores"), model
    )


def score_attributions(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Decompose each scored borrower's meta-model prediction into additive feature contributions."""
    return attribution.explode_attributions(_explain_scores(spark, data_dir, boosting))


def attribution_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Rank the meta-model's features by mean absolute contribution across all scored borrowers."""
    return attribution.attribution_importance(
        _explain_scores(spark, data_dir, boosting)
    )


def top_factors(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Return the four features that contribute most to each scored borrower's prediction."""
    return attribution.top_factors(_explain_scores(spark, data_dir, boosting))


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Build the features, train and save every model, and publish a score for every borrower."""
    warehouse = Warehouse(spark, output)
    features.build_feature_store(warehouse, load_cleaned_uploads(spark, data_dir))
    return (
        training.train_and_score(warehouse, boosting)
        .drop("refreshed", "score_timestamp")
        .select("*", is_holdout())
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Score every borrower with the models saved in `output`, training them first if no release exists."""
    warehouse = Warehouse(spark, output)
    features_df = features.build_feature_store(
        warehouse, load_cleaned_uploads(spark, data_dir)
    )
    if not warehouse.models.versions(RELEASE_MODEL_NAME):
        training.train_models(warehouse.models, features_df, boosting)
    scores = training.score_with_saved_models(
        warehouse, features_df.drop(*OUTCOME_COLUMNS)
    )
    return scores.drop("refreshed", "score_timestamp")


def run_scoring_workflow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run or resume the end-to-end workflow from uploads to refreshed scores, and return the final score table."""
    scores = workflow.run_scoring_workflow(Warehouse(spark, output), data_dir, boosting)
    return scores.drop("meta_probability", "score_timestamp")


def _ensure_release(
    spark: SparkSession, data_dir: str, output: str | None, boosting: Boosting
) -> Warehouse:
    """Return the warehouse at `output`, training a full model release first if none exists."""
    warehouse = Warehouse(spark, output)
    if not warehouse.models.versions(RELEASE_MODEL_NAME):
        training.train_models(
            warehouse.models,
            checkpoint(feature_store(load_cleaned_uploads(spark, data_dir))),
            boosting,
        )
    return warehouse


def saved_model_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """List every model version saved in `output` (clustering, component and meta-models) with its metrics."""
    return evaluation.compare_saved_models(
        _ensure_release(spark, data_dir, output, boosting).models.cards()
    )


def explain_published_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Return the seven factors of each score published in `output`, training and publishing first if none exist."""
    warehouse = Warehouse(spark, output)
    if explanations.get_published_release(warehouse) is None:
        train_and_score(spark, data_dir, warehouse.location, boosting)
    return explanations.explain_published_scores(warehouse)


def behaviour_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attribute each borrower's component scores to the 30 features, using the component models saved in `output`."""
    warehouse = Warehouse(spark, output)
    labelled_df = _build_labelled_features(spark, data_dir)
    if not all(
        warehouse.models.versions(component.name) for component in policy.COMPONENTS
    ):
        training.save_component_models(
            warehouse.models, labelled_df, components.fit_component_models(labelled_df)
        )
    return explanations.explain_component_scores(warehouse, labelled_df)


def backfill_score_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    first: date = date(2025, 7, 1),
    last: date = date(2025, 12, 1),
) -> DataFrame:
    """Backfill each borrower's month-end features and score from `first` to `last`, using the models in `output`."""
    warehouse = _ensure_release(spark, data_dir, output, boosting)
    return backfill.backfill_scores(
        warehouse, load_cleaned_uploads(spark, data_dir), first, last
    ).select(
        "user_id",
        "as_of_date",
        "segment",
        *backfill.SUMMARY_FEATURES,
        "data_completeness",
        *policy.COMPONENT_COLUMNS,
        "meta_probability",
        "credit_score",
        "score_change",
    )

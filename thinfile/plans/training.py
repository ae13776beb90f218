"""Train the models, evaluate them on the holdout set, save them to the registry, and score borrowers."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame

from thinfile import policy
from thinfile.models import attribution, clusters, components, meta
from thinfile.models.components import ComponentModels
from thinfile.models.meta import DEFAULT_BOOSTING_PARAMS, Boosting, MetaModel
from thinfile.models.scorer import RELEASE_MODEL_NAME, SEGMENT_INDEXER_NAME, Scorer
from thinfile.models.training_data import SEED, with_label_and_split
from thinfile.operators.evaluation import META_MODEL
from thinfile.plans import score_tables, tables
from thinfile.session import parallel_map, run_parallel
from thinfile.sources.registry import ModelCard, ModelRegistry
from thinfile.sources.warehouse import Warehouse

CLUSTER_MODEL_NAME = "borrower_clusters"


def _collect_metrics_by_model(
    metrics_df: DataFrame,
) -> dict[str, dict[str, float | None]]:
    """Collect one row of AUC and accuracy per model into a dict, keyed by the model name in the first column."""
    return {
        row[0]: {"auc": row["auc"], "accuracy": row["accuracy"]}
        for row in metrics_df.collect()
    }


def train_clusters(
    registry: ModelRegistry, features: DataFrame, k: int = 5, seed: int = SEED
) -> PipelineModel:
    """Fit and save the scaling and clustering pipeline, recording the size of each cluster."""
    model = clusters.fit_clusters(features, k, seed)
    sizes = {
        f"cluster_{cluster_id}_size": size
        for cluster_id, size in enumerate(model.stages[-1].summary.clusterSizes)
    }
    registry.save(
        "clusters",
        CLUSTER_MODEL_NAME,
        model,
        {"inputs": clusters.CLUSTER_FEATURES, "k": k, "seed": seed},
        sizes,
    )
    return model


def save_component_models(
    registry: ModelRegistry, labelled_df: DataFrame, models: ComponentModels
) -> list[ModelCard]:
    """Save the five component models, recording their AUC and accuracy on the holdout set."""
    metrics, means = run_parallel(
        registry.spark,
        lambda: _collect_metrics_by_model(
            components.evaluate_component_models(labelled_df, models)
        ),
        lambda: components.training_means(labelled_df),
    )

    def save_model(component: policy.ScoreComponent) -> ModelCard:
        parameters = {
            "inputs": component.features,
            "max_score": component.max_score,
            **components.REGRESSION_SETTINGS,
        }
        parameters["training_means"] = {
            feature: means[feature] for feature in component.features
        }
        return registry.save(
            "components",
            component.name,
            models[component],
            parameters,
            metrics.get(component.name),
        )

    return parallel_map(registry.spark, save_model, models)


def save_segment_indexer(registry: ModelRegistry, indexer: StringIndexerModel) -> None:
    """Save the fitted segment indexer so that later batches are encoded consistently."""
    registry.save(
        "encodings", SEGMENT_INDEXER_NAME, indexer, {"segments": len(indexer.labels)}
    )


def train_meta_models(
    registry: ModelRegistry,
    labelled_df: DataFrame,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    explain: bool = True,
) -> tuple[MetaModel, MetaModel]:
    """Fit a baseline meta-model without literacy inputs and a full one with them, and save both as consecutive versions.

    The full model also records its AUC gain and, if `explain` is true, each input's mean absolute attribution.
    """
    baseline_model, full_model = meta.fit_meta_models(
        labelled_df, (meta.INPUTS_WITHOUT_LITERACY, meta.INPUTS_WITH_LITERACY), boosting
    )
    metrics, importance, _ = run_parallel(
        registry.spark,
        lambda: _collect_metrics_by_model(
            meta.evaluate_meta_models(
                labelled_df, {"basic": baseline_model, "full": full_model}
            )
        ),
        lambda: _compute_feature_importance(labelled_df, full_model) if explain else {},
        lambda: save_segment_indexer(registry, full_model.segments),
    )
    baseline_metrics = metrics.get("basic", {})
    full_metrics = metrics.get("full", {})
    auc_gain = (
        None
        if full_metrics.get("auc") is None
        else round(full_metrics["auc"] - baseline_metrics["auc"], 4)
    )
    for model, model_metrics in (
        (baseline_model, baseline_metrics),
        (full_model, {**full_metrics, "auc_gain": auc_gain, **importance}),
    ):
        parameters = {"inputs": model.inputs, "cuts": model.cuts, **asdict(boosting)}
        registry.save("meta", META_MODEL, model.trees, parameters, model_metrics)
    return baseline_model, full_model


def _compute_feature_importance(
    scores: DataFrame, model: MetaModel
) -> Mapping[str, float]:
    importance_df = attribution.attribution_importance(
        attribution.explain_predictions(scores, model)
    )
    return {
        f"attribution_{row['feature']}": row["mean_abs_attribution"]
        for row in importance_df.collect()
    }


def train_models(
    registry: ModelRegistry,
    features: DataFrame,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> Scorer:
    """Fit and save all models from a feature table, using the same holdout set for both stages.

    The release that pins the new model versions is saved last, so scoring never loads an incomplete training run.
    """
    labelled_df = with_label_and_split(features)
    component_models = components.fit_component_models(labelled_df)
    (_, meta_model), _, _ = run_parallel(
        registry.spark,
        lambda: train_meta_models(
            registry,
            components.with_component_scores(labelled_df, component_models),
            boosting,
        ),
        lambda: save_component_models(registry, labelled_df, component_models),
        lambda: train_clusters(registry, features),
    )
    model_names = (
        CLUSTER_MODEL_NAME,
        *(component.name for component in policy.COMPONENTS),
        SEGMENT_INDEXER_NAME,
        META_MODEL,
    )
    registry.save(
        "releases",
        RELEASE_MODEL_NAME,
        None,
        {name: registry.versions(name)[-1] for name in model_names},
    )
    return Scorer(component_models, meta_model)


def train_and_score(
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    complete_only: bool = False,
) -> DataFrame:
    """Train on the stored feature table, score all its borrowers, and return the stored score table.

    If `complete_only` is true, borrowers with a missing model input are excluded from training and scoring.
    """
    features = warehouse.read(tables.FEATURES)
    if complete_only:
        features = components.filter_complete_inputs(features)
    scorer = train_models(warehouse.models, features, boosting)
    return score_tables.write_scores(
        warehouse,
        scorer.score(features),
        warehouse.models.versions(RELEASE_MODEL_NAME)[-1],
    )


def score_with_saved_models(
    warehouse: Warehouse, features: DataFrame, release: int | None = None
) -> DataFrame:
    """Score a feature table with a saved release, the latest by default, and return the stored score table."""
    release = warehouse.models.card(RELEASE_MODEL_NAME, release).model_version
    return score_tables.write_scores(
        warehouse, Scorer.load(warehouse.models, release).score(features), release
    )

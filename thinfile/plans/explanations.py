"""Explain stored scores using saved models. These jobs are read-only and do not fit any models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from thinfile import policy
from thinfile.models import factors
from thinfile.models.scorer import RELEASE_MODEL_NAME, Scorer
from thinfile.plans import tables
from thinfile.session import parallel_map
from thinfile.sources.warehouse import Warehouse


def get_published_release(warehouse: Warehouse) -> int | None:
    """Return the release that produced the published scores, or None if they are missing or externally sourced."""
    score_table = warehouse.versioned(tables.SCORES)
    origin = (
        score_table.describe(score_table.describe().overwrite).origin
        if score_table.exists()
        else None
    )
    return (origin or {}).get("release")


def explain_published_scores(warehouse: Warehouse) -> DataFrame:
    """Compute the factors of each score as published, before any refresh, using the release that produced it."""
    release = get_published_release(warehouse)
    if release is None:
        raise FileNotFoundError(
            f"{warehouse.location} has no scores that a saved release made"
        )
    score_table = warehouse.versioned(tables.SCORES)
    return factors.score_factors(
        score_table.read(score_table.describe().overwrite),
        Scorer.load(warehouse.models, release).meta,
    )


def explain_component_scores(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Compute each feature's contribution to its component, using the published release or else the latest models."""
    registry = warehouse.models
    release = get_published_release(warehouse)
    versions = (
        {} if release is None else registry.card(RELEASE_MODEL_NAME, release).parameters
    )

    def load_model(component: policy.ScoreComponent) -> LogisticRegressionModel:
        return registry.load(
            LogisticRegressionModel, component.name, versions.get(component.name)
        )

    models = dict(
        zip(
            policy.COMPONENTS,
            parallel_map(warehouse.spark, load_model, policy.COMPONENTS),
            strict=True,
        )
    )
    training_means = {}
    for component in policy.COMPONENTS:
        training_means |= registry.card(
            component.name, versions.get(component.name)
        ).parameters["training_means"]
    return factors.behaviour_factors(features, models, training_means)

"""Compute the feature attributions behind each borrower's score, for both stages of the model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.scores import segment_multiplier
from thinfile.models.attribution import sort_by_abs_attribution, explain_predictions
from thinfile.models.components import (
    ComponentModels,
    model_input,
    with_component_scores,
)
from thinfile.models.meta import MetaModel


def _rank_factors(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `factors` into one row per entry with its `factor_rank`. Sorting within the row avoids a shuffle."""
    rows = df.select(
        "user_id",
        *extra_cols,
        F.posexplode(sort_by_abs_attribution("factors")).alias("position", "factor")
    )
    return rows.select(
        "user_id", *extra_cols, "factor.*", (F.col("position") + 1).alias("factor_rank")
    )


def score_factors(scores: DataFrame, model: MetaModel) -> DataFrame:
    """Return each meta-model input's contribution to both parts of the score, per borrower.

    `model` must be the meta-model that produced `scores`. `base_value` and a borrower's attributions sum to the
    log-odds of their `meta_probability`. `weighted_points` is a component's direct contribution to the score,
    using the weights of the borrower's segment.
    """
    passthrough_cols = ("segment", "credit_score", "meta_probability")
    direct_weight = 1 - policy.META_MODEL_WEIGHT
    weighted_points = {
        c.column: direct_weight * F.col(c.column) * segment_multiplier(c)
        for c in policy.COMPONENTS
    }
    factors = (
        F.struct(
            F.lit(name).alias("feature"),
            (F.lit(None) if name == "segment" else F.col(name))
            .cast("double")
            .alias("feature_value"),
            F.col("factors")[position]["attribution"].alias("attribution"),
            "base_value",
            weighted_points.get(name, F.lit(0.0)).alias("weighted_points"),
        )
        for position, name in enumerate(model.inputs)
    )
    explanations = explain_predictions(
        scores, model, *dict.fromkeys([*passthrough_cols, *model.inputs])
    )
    ranked = _rank_factors(
        explanations.withColumn("factors", F.array(*factors)), *passthrough_cols
    )
    return ranked.select(*dict.fromkeys(["user_id", "feature", *ranked.columns]))


def behaviour_factors(
    features: DataFrame, models: ComponentModels, means: Mapping[str, float]
) -> DataFrame:
    """Return each feature's log-odds contribution to its component, per borrower, relative to the training `means`.

    The models are linear, so these are exact Shapley values: together with a component's `base_value`, they sum to
    the log-odds underlying its score.
    """
    factors = []
    for component, model in models.items():
        weights = dict(
            zip(component.features, model.coefficients.toArray().tolist(), strict=True)
        )
        base_value = model.intercept + sum(
            weight * means[name] for name, weight in weights.items()
        )
        factors += [
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(component.name).alias("component"),
                model_input(name).alias("feature_value"),
                F.lit(means[name]).alias("training_mean"),
                (weight * (model_input(name) - means[name]) + 0.0).alias("attribution"),
                F.lit(base_value).alias("base_value"),
                F.col(component.column).alias("component_score"),
            )
            for name, weight in weights.items()
        ]
    return _rank_factors(
        with_component_scores(features, models).withColumn("factors", F.array(*factors))
    )

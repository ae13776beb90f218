"""First-stage scoring models: one logistic regression per score component, each predicting repayment."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.numeric import sigmoid
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import probability_to_score
from thinfile.models.training_data import repartition_deterministically, is_training
from thinfile.operators.evaluation import compute_classification_metrics
from thinfile.policy import COMPONENTS, ScoreComponent
from thinfile.session import parallel_map

ComponentModels = Mapping[ScoreComponent, LogisticRegressionModel]

# Iteration limit and L2 regularization strength shared by all component models.
REGRESSION_SETTINGS = {"maxIter": 100, "regParam": 0.01}
MODEL_INPUTS = tuple(
    feature for component in COMPONENTS for feature in component.features
)


def model_input(feature: str) -> Column:
    """Cast a feature to double, imputing nulls as 0 so that borrowers with sparse data are still scored."""
    return F.zeroifnull(F.col(feature).cast("double"))


def filter_complete_inputs(features: DataFrame) -> DataFrame:
    """Drop borrowers with any missing model input, for lenders that prefer not to score incomplete records."""
    return features.dropna(subset=list(MODEL_INPUTS))


def fit_component_models(labelled_df: DataFrame) -> ComponentModels:
    """Fit the five component models in parallel on the training split of a labelled feature table.

    MLlib standardizes the inputs for regularization, but reports coefficients on the original feature scale.
    """
    vector_cols = [
        array_to_vector(F.array(*map(model_input, component.features))).alias(
            component.name
        )
        for component in COMPONENTS
    ]
    train_df = repartition_deterministically(
        labelled_df.filter(is_training()).select("user_id", "label", *vector_cols)
    )

    def fit(component: ScoreComponent) -> LogisticRegressionModel:
        return LogisticRegression(
            featuresCol=component.name, family="binomial", **REGRESSION_SETTINGS
        ).fit(train_df)

    return dict(
        zip(
            COMPONENTS,
            parallel_map(labelled_df.sparkSession, fit, COMPONENTS),
            strict=True,
        )
    )


def training_means(labelled_df: DataFrame) -> dict[str, float]:
    """Return the mean of each model input over the training split."""
    means = (F.avg(model_input(feature)).alias(feature) for feature in MODEL_INPUTS)
    return labelled_df.filter(is_training()).agg(*means).first().asDict()


def repayment_log_odds(
    component: ScoreComponent, model: LogisticRegressionModel
) -> Column:
    """Return the model's log-odds as a column expression, so scoring needs no ML vectors and runs in one stage."""
    terms = zip(component.features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (model_input(feature) * weight for feature, weight in terms),
        F.lit(model.intercept),
    )


def with_component_scores(features: DataFrame, models: ComponentModels) -> DataFrame:
    """Add the five component scores: each model's repayment probability scaled to the component's maximum score."""
    return features.withColumns(
        {
            component.column: probability_to_score(
                sigmoid(repayment_log_odds(component, model)), component.max_score
            )
            for component, model in models.items()
        }
    )


def evaluate_component_models(
    labelled_df: DataFrame, models: ComponentModels
) -> DataFrame:
    """Compute each component model's AUC and accuracy on the holdout set."""
    predictions = explode_records(
        {
            "component": component.name,
            "probability": sigmoid(repayment_log_odds(component, model)),
        }
        for component, model in models.items()
    )
    return compute_classification_metrics(
        labelled_df.filter("held_out").select("label", predictions), ["component"]
    )

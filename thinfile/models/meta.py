"""Second-stage meta-model: gradient-boosted trees that learn interactions between the component scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.rows import explode_records
from thinfile.models.training_data import (
    SEED,
    repartition_deterministically,
    is_training,
)
from thinfile.operators.evaluation import compute_classification_metrics
from thinfile.session import parallel_map

INPUTS_WITH_LITERACY = (*policy.COMPONENT_COLUMNS, "segment", "data_completeness")
INPUTS_WITHOUT_LITERACY = tuple(
    name
    for name in INPUTS_WITH_LITERACY
    if name not in (policy.AWARENESS.column, "data_completeness")
)

# Maximum number of bins per numeric input.
_MAX_BINS = 32

# Maps each numeric input to its bin split points, in ascending order.
BinSplits = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters for a meta-model."""

    trees: int = 100
    depth: int = 5
    seed: int = SEED


DEFAULT_BOOSTING_PARAMS = Boosting()


def fit_segment_indexer(borrowers: DataFrame) -> StringIndexerModel:
    """Fit an indexer that orders segments by descending frequency. Null and unseen segments share one extra index."""
    return StringIndexer(
        inputCol="segment", outputCol="segment_idx", handleInvalid="keep"
    ).fit(borrowers)


def fit_quantile_splits(borrowers: DataFrame, input_cols: Sequence[str]) -> BinSplits:
    """Compute approximately equal-frequency bin splits for each numeric input from an exact histogram.

    MLlib would otherwise sample its own splits, using more bins if there are many segments. With pre-binned inputs it
    finds every bin regardless of sampling, because each holds at least half the target number of borrowers.
    """
    values = explode_records(
        {"input": name, "value": F.round(F.col(name).cast("double"), 3)}
        for name in input_cols
    )
    histogram = sorted(
        borrowers.select(values).groupBy("input", "value").count().collect()
    )
    splits = {name: [] for name in input_cols}
    for name in input_cols:
        value_counts = [
            (value, count)
            for input_name, value, count in histogram
            if input_name == name
        ]
        remaining = sum(count for _, count in value_counts)
        bin_size = 0
        target_size = remaining / (_MAX_BINS - 1)
        for (value, count), (next_value, _) in pairwise(value_counts):
            remaining = remaining - count
            bin_size = bin_size + count
            if bin_size >= target_size and remaining >= target_size / 2:
                splits[name].append((value + next_value) / 2)
                bin_size = 0
    return splits


def _assemble_features(
    scores: DataFrame,
    input_cols: Sequence[str],
    indexer: StringIndexerModel,
    splits: BinSplits,
) -> DataFrame:
    def bin_index(name: str) -> Column:
        return F.size(
            F.filter(
                F.lit(np.array(splits[name], float)), lambda split: split < F.col(name)
            )
        )

    bin_cols = {
        f"{name}_range": bin_index(name) for name in input_cols if name != "segment"
    }
    feature_cols = [
        indexer.getOutputCol() if name == "segment" else f"{name}_range"
        for name in input_cols
    ]
    indexed_df = indexer.transform(scores.withColumns(bin_cols))
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        indexed_df
    )


@dataclass(frozen=True)
class MetaModel:
    """A fitted GBT model with the input columns, segment indexer and bin splits used to train it."""

    inputs: tuple[str, ...]
    segments: StringIndexerModel
    cuts: BinSplits
    trees: GBTClassificationModel

    def predict(self, scores: DataFrame) -> DataFrame:
        """Add `model_inputs` (the encoded features) and `probability` (the predicted probability of no default)."""
        return self.trees.transform(
            _assemble_features(scores, self.inputs, self.segments, self.cuts)
        ).select(
            *scores.columns,
            vector_to_array("features").alias("model_inputs"),
            vector_to_array("probability")[1].alias("probability"),
        )

    def with_probability(
        self, scores: DataFrame, output_col: str = "meta_probability"
    ) -> DataFrame:
        """Add only the predicted probability of no default, as `output_col`."""
        return (
            self.predict(scores)
            .drop("model_inputs")
            .withColumnRenamed("probability", output_col)
        )


def fit_meta_models(
    labelled_df: DataFrame,
    variants: Sequence[Sequence[str]],
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> list[MetaModel]:
    """Fit one meta-model per list of input columns, in parallel and on the same training set."""
    columns = dict.fromkeys(
        [
            "user_id",
            "label",
            "segment",
            *(name for input_cols in variants for name in input_cols),
        ]
    )
    train_df = repartition_deterministically(
        labelled_df.filter(is_training()).select(*columns)
    )
    indexer = fit_segment_indexer(train_df)
    splits = fit_quantile_splits(train_df, list(columns)[3:])
    max_bins = max(_MAX_BINS, len(indexer.labels) + 1)

    def fit_variant(input_cols: Sequence[str]) -> MetaModel:
        gbt = GBTClassifier(
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            seed=boosting.seed,
            maxBins=max_bins,
        )
        gbt_model = gbt.fit(_assemble_features(train_df, input_cols, indexer, splits))
        return MetaModel(tuple(input_cols), indexer, splits, gbt_model)

    return parallel_map(labelled_df.sparkSession, fit_variant, variants)


def with_probabilities(scores: DataFrame, models: Mapping[str, MetaModel]) -> DataFrame:
    """Add each model's predicted probability of no default, in a column named after its key in `models`."""
    for name, model in models.items():
        scores = model.with_probability(scores, name)
    return scores


def evaluate_meta_models(
    labelled_df: DataFrame, models: Mapping[str, MetaModel]
) -> DataFrame:
    """Compute the AUC and accuracy of each `variant` on the holdout set."""
    probabilities = explode_records(
        {"variant": name, "probability": F.col(name)} for name in models
    )
    predictions = with_probabilities(labelled_df.filter("held_out"), models).select(
        "label", probabilities
    )
    return compute_classification_metrics(predictions, ["variant"])

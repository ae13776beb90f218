"""Compute credit scores from a feature table by running both model stages."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.scores import confidence, score_band
from thinfile.models.components import (
    MODEL_INPUTS,
    ComponentModels,
    with_component_scores,
)
from thinfile.models.meta import MetaModel
from thinfile.operators.evaluation import META_MODEL
from thinfile.operators.scoring import blend_scores
from thinfile.session import parallel_map
from thinfile.sources.registry import ModelRegistry

# Model registry names. A release has no model artifact: its model card pins a set of compatible model versions.
RELEASE_MODEL_NAME = "credit_score"
SEGMENT_INDEXER_NAME = "segment_index"


@dataclass(frozen=True)
class Scorer:
    """The five component models and the meta-model that was fitted on their scores."""

    components: ComponentModels
    meta: MetaModel

    @classmethod
    def load(cls, registry: ModelRegistry, release: int | None = None) -> "Scorer":
        """Load a release's models from the registry, defaulting to the latest release."""
        versions = registry.card(RELEASE_MODEL_NAME, release).parameters
        model_types = {
            **{
                component.name: LogisticRegressionModel
                for component in policy.COMPONENTS
            },
            SEGMENT_INDEXER_NAME: StringIndexerModel,
            META_MODEL: GBTClassificationModel,
        }
        loaded = parallel_map(
            registry.spark,
            lambda name: registry.load(model_types[name], name, versions[name]),
            model_types,
        )
        models = dict(zip(model_types, loaded, strict=True))
        meta_params = registry.card(META_MODEL, versions[META_MODEL]).parameters
        return cls(
            {component: models[component.name] for component in policy.COMPONENTS},
            MetaModel(
                tuple(meta_params["inputs"]),
                models[SEGMENT_INDEXER_NAME],
                meta_params["cuts"],
                models[META_MODEL],
            ),
        )

    def score(self, features: DataFrame, *extra_cols: str) -> DataFrame:
        """Score each row independently, passing `extra_cols` through. Does not read labels or trigger a shuffle."""
        inputs = features.select(
            "user_id", *extra_cols, "segment", "data_completeness", *MODEL_INPUTS
        )
        blended = blend_scores(
            self.meta.with_probability(with_component_scores(inputs, self.components))
        )
        return blended.select(
            "user_id",
            *extra_cols,
            F.col("blended_score").alias("credit_score"),
            score_band("blended_score"),
            confidence(),
            *policy.COMPONENT_COLUMNS,
            "segment",
            "data_completeness",
            "meta_probability",
        )

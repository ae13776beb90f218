"""Model registry that stores fitted models by name and version, with their parameters and metrics."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from thinfile.sources import files

Loaded = TypeVar("Loaded", bound=MLReadable)

_CARD_FILE = "card.json"
_CARD_SCHEMA = """
    experiment string, model_name string, model_version int,
    parameters map<string, string>, metrics map<string, double>"""


@dataclass(frozen=True)
class ModelCard:
    """Metadata for one saved model version."""

    experiment: str
    model_name: str
    model_version: int
    parameters: Mapping[str, Any]
    metrics: Mapping[str, float | None]


class ModelRegistry:
    """Stores MLlib models in `<path>/<name>/v<version>`. The model card is written last and commits the version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, name: str) -> list[int]:
        """Return a model's committed versions in ascending order, starting at 1."""
        return files.list_committed_versions(
            self.spark, f"{self.path}/{name}", _CARD_FILE
        )

    def save(
        self,
        experiment: str,
        name: str,
        model: MLWritable | None,
        parameters: Mapping[str, Any],
        metrics: Mapping[str, float | None] | None = None,
    ) -> ModelCard:
        """Save the next version of `name`. If `model` is None, only the model card is written."""
        card = ModelCard(
            experiment,
            name,
            max(self.versions(name), default=0) + 1,
            parameters,
            metrics or {},
        )
        version_dir = self._folder(name, card.model_version)
        if model is not None:
            model.write().overwrite().save(f"{version_dir}/model")
        files.write_json(self.spark, f"{version_dir}/{_CARD_FILE}", asdict(card))
        return card

    def card(self, name: str, version: int | None = None) -> ModelCard:
        """Return the model card for `version`, the latest by default."""
        return ModelCard(
            **files.read_json(
                self.spark, f"{self._saved_folder(name, version)}/{_CARD_FILE}"
            )
        )

    def load(
        self, model_class: type[Loaded], name: str, version: int | None = None
    ) -> Loaded:
        """Load the model for `version`, the latest by default."""
        return model_class.load(f"{self._saved_folder(name, version)}/model")

    def cards(self) -> DataFrame:
        """Return all model cards, one row per model version."""
        return self.spark.read.json(
            f"{self.path}/*/v*/{_CARD_FILE}", schema=_CARD_SCHEMA
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/v{version}"

    def _saved_folder(self, name: str, version: int | None) -> str:
        matching_versions = [v for v in self.versions(name) if version in (None, v)]
        if not matching_versions:
            requested_model = name if version is None else f"{name} version {version}"
            raise FileNotFoundError(f"{self.path} has no model {requested_model}")
        return self._folder(name, matching_versions[-1])

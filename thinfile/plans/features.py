"""Publish the feature table that every model reads."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from thinfile.operators.features.store import feature_store
from thinfile.operators.portfolio import compute_confidence_distribution
from thinfile.plans import tables
from thinfile.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def build_feature_store(
    warehouse: Warehouse,
    cleaned_tables: Mapping[str, DataFrame],
    year_aware: bool = False,
) -> DataFrame:
    """Overwrite the feature table from the six cleaned datasets, log its confidence distribution, and return it."""
    features = warehouse.publish(
        tables.FEATURES, feature_store(cleaned_tables, year_aware), "feature_timestamp"
    )
    logger.info(
        "Borrowers per confidence level: %s",
        dict(compute_confidence_distribution(features).collect()),
    )
    return features

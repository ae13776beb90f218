"""Input loaders shared across queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators.cleaning import clean_for_features
from thinfile.session import create_small_df
from thinfile.sources.folder import read_table
from thinfile.sources.schemas import UPLOAD_SCHEMAS


def load_cleaned_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and clean a single uploaded dataset."""
    return clean_for_features({name: read_table(spark, data_dir, name)})[name]


def load_cleaned_uploads(
    spark: SparkSession, data_dir: str, unused: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read and clean the six uploaded datasets. Those listed in `unused` are returned empty and need not exist."""
    return clean_for_features(
        {
            name: (
                create_small_df(spark, [], schema)
                if name in unused
                else read_table(spark, data_dir, name)
            )
            for name, schema in UPLOAD_SCHEMAS.items()
        }
    )

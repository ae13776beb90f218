"""Labels, the train/holdout split, and deterministic partitioning for iterative training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.operators.evaluation import label
from thinfile.session import checkpoint

SEED = 42
HOLDOUT_FRACTION = 0.2

# Training makes hundreds of passes over the data. Below the minimum, task startup overhead dominates; above
# the maximum, each pass waits too long for stragglers. In between, task size and count grow at the same rate.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000


def is_holdout(
    key: str = "user_id", fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a row belongs to the holdout set.

    The split depends only on the key and the seed, so it is stable across stages and runs.
    MD5 is used so that other tools can reproduce it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
    ).alias("held_out")


def with_label_and_split(
    borrowers: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `label` (1 if the borrower did not default) and the `held_out` flag."""
    return borrowers.select("*", label(), is_holdout("user_id", holdout_fraction, seed))


def is_training() -> Column:
    """Return whether a row belongs to the training set: labelled and not held out."""
    return F.col("label").isNotNull() & ~F.col("held_out")


def repartition_deterministically(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Repartition, sort and checkpoint `df` so that its partitioning and row order depend only on its keys.

    MLlib seeds its sampling per partition, so without this the same data and seed could give different
    models on another cluster. The checkpoint also truncates the lineage, keeping it out of every iteration.
    """
    row_count = df.count()
    if row_count == 0:
        raise ValueError("There are no rows to fit a model on")
    num_partitions = math.ceil(
        max(math.sqrt(row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK)
    )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))

"""Generic DataFrame helpers for unions, joins, partitioning and skew handling."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20

# Keys with this many rows get a separate plan. No key outside the top 1,000 can hold over 0.1% of the rows.
HOT_KEY_ROW_THRESHOLD = 25_000
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate for the total JSON size of the rows, a conservative estimate of their memory use."""
    return F.sum(
        F.octet_length(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is within `BROADCAST_BYTES`, computing its size unless `size_bytes` is given.

    Larger DataFrames are returned unchanged for a shuffle join.
    """
    if size_bytes is None:
        size_bytes = df.agg(size_in_bytes(df)).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def build_hot_key_condition(
    df: DataFrame, key_columns: Sequence[str], hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> Column | None:
    """Return a condition matching keys with roughly `hot_rows` rows or more, or None if there are none.

    Counts are estimated from a sample. This is safe because the condition only chooses between two exact plans.
    """
    key_hash = F.xxhash64(*key_columns)
    fraction = min(_SAMPLES_PER_HOT_KEY / hot_rows, 1.0)
    key_counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    hot_keys = (
        key_counts.filter(F.col("count") >= fraction * hot_rows)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row["key_hash"] for row in hot_keys]) if hot_keys else None


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left-join `df` to a lookup table of any size that is unique on `join_key`.

    Lookup rows for hot keys (at most 1,000) are broadcast if small enough, to avoid shuffling the skewed rows.
    """
    is_hot = build_hot_key_condition(df, [join_key], hot_rows)
    if is_hot is None:
        return df.join(lookup_df, join_key, "left")
    hot_joined = df.filter(is_hot).join(
        broadcast_if_small(lookup_df.filter(is_hot)), join_key, "left"
    )
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup_df, join_key, "left"))


def spread(df: DataFrame, partition_key: str, rows_per_task: int) -> DataFrame:
    """Repartition before work that costs far more than the data size suggests. Never reduces the partition count."""
    num_partitions = math.ceil(df.count() / rows_per_task)
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions > df.rdd.getNumPartitions()
        else df
    )


def with_range_slice(df: DataFrame, *order_columns: str) -> DataFrame:
    """Range-partition by `order_columns` into roughly equal partitions and add the partition ID as `slice`.

    A window over a group of any size can then run per group and slice, adding offsets from earlier
    slices. Range boundaries are resampled each time the plan runs, so checkpoint the result before
    reusing it.
    """
    return df.repartitionByRange(*order_columns).withColumn(
        "slice", F.spark_partition_id()
    )

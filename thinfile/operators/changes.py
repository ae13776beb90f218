"""Change data capture (CDC) for keyed tables: generate, compact and apply change feeds.

A feed has the table's columns plus `change_type` and, once committed, `commit_version` and
`commit_timestamp`. Deletes and preimages hold a row's old values; inserts and postimages hold its new values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import lookup
from thinfile.operators.frames import broadcast_if_small, size_in_bytes

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
FEED_COLUMNS = ("change_type", "commit_version", "commit_timestamp")
USER_KEY = ("user_id",)

# The order in which changes to one row take effect within a version. An overwrite deletes, then inserts.
_CHANGE_TYPE_ORDER = {DELETE: 0, INSERT: 1, POSTIMAGE: 2}


def is_insert_or_postimage() -> Column:
    """Return whether a change row holds post-change values."""
    return F.col("change_type").isin(INSERT, POSTIMAGE)


def to_upserts(df: DataFrame) -> DataFrame:
    """Convert `df` to upserts: postimage change rows with no matching preimages."""
    return df.withColumn("change_type", F.lit(POSTIMAGE))


def get_latest_changes(changes: DataFrame, key: Sequence[str] = USER_KEY) -> DataFrame:
    """Return the latest change for each key, which may be a delete.

    Uses an aggregate rather than a window so that replayed changes and hot keys are reduced before the
    shuffle, and so that it also works on streaming DataFrames.
    """
    values = F.struct(*(name for name in changes.columns if name not in key))
    ordering = F.struct(
        "commit_version", lookup(F.col("change_type"), _CHANGE_TYPE_ORDER)
    )
    return (
        changes.filter(F.col("change_type") != PREIMAGE)
        .groupBy(*key)
        .agg(F.max_by(values, ordering).alias("last"))
        .select(*key, "last.*")
    )


def get_snapshot_as_of(
    changes: DataFrame, version: int | None = None, key: Sequence[str] = USER_KEY
) -> DataFrame:
    """Reconstruct the table as of `version` (the latest by default), keeping each row's commit metadata."""
    if version is not None:
        changes = changes.filter(F.col("commit_version") <= version)
    return (
        get_latest_changes(changes, key)
        .filter(is_insert_or_postimage())
        .drop("change_type")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str] = USER_KEY
) -> DataFrame:
    """Apply `changes` to `target`. Anti-joins on only the changed keys, so a small feed does not shuffle the target."""
    changed_keys = (
        changes.filter(F.col("change_type") != PREIMAGE).select(*key).distinct()
    )
    unchanged_df = target.join(changed_keys, list(key), "left_anti")
    return unchanged_df.select(target.columns).unionByName(
        get_snapshot_as_of(changes, key=key).select(target.columns)
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str] = USER_KEY,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the change rows that turn the snapshot `old_df` into `new_df`.

    The output has the columns of `new_df`, and comparisons are null-safe. Columns missing from `old_df` and
    those in `ignore`, such as audit timestamps, are passed through but not compared.
    """
    added_cols = [name for name in new_df.columns if name not in old_df.columns]
    changed_types = {
        name: dtype
        for name, dtype in new_df.dtypes
        if (name, dtype) not in old_df.dtypes
    }
    old_df = old_df.withColumns({name: F.lit(None) for name in added_cols})
    old_df = old_df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in changed_types.items()}
    )
    values = F.struct(*(name for name in new_df.columns if name not in key))
    pairs = old_df.select(*key, values.alias("old")).join(
        new_df.select(*key, values.alias("new")), list(key), "full"
    )
    return _pairs_to_change_rows(pairs, key, [*ignore, *added_cols])


def build_update_changes(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str] = USER_KEY,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the change rows that update matched rows of `target` with the columns in `updates`.

    `derived_cols` are then recomputed from each updated row. Updates whose key is not in the target
    are ignored. A duplicate key in `updates` is ambiguous and raises ValueError.
    """
    value_cols = [name for name in target.columns if name not in key]
    update_cols = [name for name in updates.columns if name not in key]
    if unknown_cols := {*update_cols, *(derived_cols or {})} - set(value_cols):
        raise ValueError(f"The target has no columns {sorted(unknown_cols)}")
    key_stats = updates.groupBy(*key).agg(
        F.count("*").alias("updates"), size_in_bytes(updates).alias("size")
    )
    min_duplicate_key = F.min(F.when(F.col("updates") > 1, F.struct(*key)))
    size_bytes, duplicate_key = key_stats.agg(
        F.zeroifnull(F.sum("size")), min_duplicate_key
    ).first()
    if duplicate_key is not None:
        raise ValueError(f"The updates hold {duplicate_key.asDict()} more than once")
    base_df = target.withColumn("old", F.struct(*value_cols)).drop(*update_cols)
    merged_df = base_df.join(broadcast_if_small(updates, size_bytes), list(key))
    return _pairs_to_change_rows(
        merged_df.withColumns(dict(derived_cols or {})).withColumn(
            "new", F.struct(*value_cols)
        ),
        key,
    )


def get_rows_changed_since(
    snapshot: DataFrame,
    changes: DataFrame,
    start_version: int = 0,
    key: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Return the rows of `snapshot` that were inserted or updated at or after `start_version`."""
    recent_changes = changes.filter(
        is_insert_or_postimage() & (F.col("commit_version") >= start_version)
    )
    last_versions = recent_changes.groupBy(*key).agg(
        F.max("commit_version").alias("last_changed_version")
    )
    return snapshot.join(last_versions, list(key))


def _pairs_to_change_rows(
    pairs: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Convert `old`/`new` struct pairs to change rows. A null struct means the key is missing on that side."""
    old, new = F.col("old"), F.col("new")

    def build_changes(*images: tuple[str, Column]) -> Column:
        return F.array(
            *(
                F.struct(F.lit(change_type).alias("change_type"), row.alias("row"))
                for change_type, row in images
            )
        )

    comparisons = (
        old[name].eqNullSafe(new[name])
        for name in pairs.schema["new"].dataType.names
        if name not in ignore
    )
    is_unchanged = reduce(and_, comparisons, old.isNotNull() & new.isNotNull())
    change_rows = (
        F.when(old.isNull(), build_changes((INSERT, new)))
        .when(new.isNull(), build_changes((DELETE, old)))
        .otherwise(build_changes((PREIMAGE, old), (POSTIMAGE, new)))
    )
    return (
        pairs.filter(~is_unchanged)
        .select(*key, F.inline(change_rows))
        .select(*key, "change_type", "row.*")
    )

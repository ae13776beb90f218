"""Keyed, merge-on-read tables stored as a change feed, with one plain Parquet directory per version.

A merge writes only the changed rows rather than the whole table, and committed versions are immutable.
Earlier versions therefore remain readable, and an interrupted write leaves the table unchanged.
Large tables are hash-partitioned by key, so a merge also reads only the affected buckets.
Concurrent writers are not supported.
"""

import math
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thinfile.functions.rows import audit_timestamp
from thinfile.operators import changes as feed
from thinfile.operators.frames import broadcast_if_small, union_all
from thinfile.session import create_small_df
from thinfile.sources import files

ROWS_PER_BUCKET = 100_000

_METADATA_FILE = "_version.json"
_BUCKET_COLUMN = "key_bucket"
_FEED_TYPES = ("string", "bigint", "timestamp_ntz")

# Table columns that collide with change feed columns use these names in storage and in the change feed.
_STORED_COLUMN_NAMES = {name: f"row_{name}" for name in feed.FEED_COLUMNS}


@dataclass(frozen=True)
class VersionMetadata:
    """Metadata for one table version. It is written last to the version's directory and commits the version."""

    number: int
    columns: dict[str, Any]  # table schema, as JSON
    buckets: int
    snapshot: int  # version of the base snapshot that later changes apply to
    overwrite: int  # version of the most recent full overwrite
    origin: Mapping[str, Any] | None  # provenance metadata supplied by the writer


class VersionedTable:
    """A versioned table with one row per `key`. Key columns must not be null.

    A full snapshot is written every `snapshot_every` versions, which limits how many versions a read must
    replay. Each snapshot recomputes the bucket count, and each overwrite replaces the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 20,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self.path = path
        self.key = list(key)
        self._spark = spark
        self._snapshot_every = snapshot_every
        self._rows_per_bucket = rows_per_bucket

    def latest_version(self) -> int | None:
        """Return the latest version number, or None if nothing has been committed."""
        # Versions are contiguous, so use exponential search to find the first unused number.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        num_versions = bisect_left(
            range(upper_bound), True, key=lambda version: not self._has(version)
        )
        return num_versions - 1 if num_versions else None

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._has(0)

    def describe(self, version: int | None = None) -> VersionMetadata:
        """Return the metadata for `version`, the latest by default."""
        latest = self.latest_version()
        if latest is None:
            raise FileNotFoundError(f"{self.path} has no versions")
        if version is not None and not 0 <= version <= latest:
            raise ValueError(f"{self.path} has versions 0 to {latest}, not {version}")
        return self._note(latest if version is None else version)

    def changes(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Return the change feed for versions `since` through `until` (inclusive, the latest by default).

        Columns missing from a version's schema are filled with null.
        """
        end_metadata = self.describe(until)
        dfs = [self._scan([], end_metadata, with_feed=True)]
        for _, schema_group in groupby(
            map(self._note, range(since, end_metadata.number + 1)),
            lambda metadata: metadata.columns,
        ):
            versions = list(schema_group)
            dfs.append(
                self._scan(
                    [self._folder(v.number) for v in versions],
                    versions[0],
                    with_feed=True,
                )
            )
        return union_all(dfs, fill_missing=True)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, the latest by default."""
        return self._read(self.describe(version)).withColumnsRenamed(
            {stored: original for original, stored in _STORED_COLUMN_NAMES.items()}
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest version, pruned to the buckets that the keys in `keys_df` hash to."""
        metadata = self.describe()
        if metadata.buckets == 1:
            return self._read(metadata)
        return self._read(
            metadata,
            {
                row[0]
                for row in keys_df.select(self._bucket(metadata)).distinct().collect()
            },
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys_df`."""
        keys_df = keys_df.select(*self.key)
        return self.read_around(keys_df).join(
            broadcast_if_small(keys_df), self.key, "left_semi"
        )

    def commit(
        self, changes_df: DataFrame, origin: Mapping[str, Any] | None = None
    ) -> int:
        """Commit rows tagged with a `change_type` as the next version and return its number.

        `changes_df` must have at most one change per key. An update's preimage and postimage count as one change.
        """
        if self.exists():
            latest_metadata = self.describe()
            metadata = replace(
                latest_metadata, number=latest_metadata.number + 1, origin=origin
            )
        else:
            metadata = VersionMetadata(
                0,
                changes_df.drop(*feed.FEED_COLUMNS).schema.jsonValue(),
                1,
                0,
                0,
                origin,
            )
        self._write_changes(changes_df, metadata)
        if metadata.number - metadata.snapshot >= self._snapshot_every:
            snapshot_df = self._read(metadata)
            metadata = replace(
                metadata,
                snapshot=metadata.number,
                buckets=self._buckets_for(snapshot_df),
            )
            self._write(
                snapshot_df, self._folder(metadata.number, "snapshots"), metadata
            )
        return self._finish(metadata)

    def overwrite(
        self,
        df: DataFrame,
        ignore: Sequence[str] = (),
        origin: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the table's data and schema with `df`, recording the diff against the previous version.

        The diff compares only columns present in both versions, excluding those in `ignore`, such as audit timestamps.
        """
        df = df.withColumnsRenamed(_STORED_COLUMN_NAMES)
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        metadata = VersionMetadata(
            version,
            df.schema.jsonValue(),
            self._buckets_for(df),
            version,
            version,
            origin,
        )
        if latest is None:
            changes_df = df.withColumn("change_type", F.lit(feed.INSERT))
        else:
            self._write(df, self._folder(version, "snapshots"), metadata)
            changes_df = feed.diff_snapshots(
                self._read(self._note(latest)), self._read(metadata), self.key, ignore
            )
        self._write_changes(changes_df, metadata)
        return self._finish(metadata)

    def update(
        self, updates_df: DataFrame, derived_columns: Mapping[str, Column] | None = None
    ) -> int:
        """Update matched rows with the columns in `updates_df`, then recompute `derived_columns`.

        No rows are inserted or deleted. Duplicate keys in `updates_df` raise an error.
        """
        return self.commit(
            feed.build_update_changes(
                self.read_around(updates_df), updates_df, self.key, derived_columns
            )
        )

    def replace_rows(
        self, keys_df: DataFrame, df: DataFrame, ignore: Sequence[str] = ()
    ) -> int:
        """Replace the rows matching `keys_df` with `df`. Rows that differ only in `ignore` columns are left as is."""
        if not self.exists():
            return self.overwrite(df)
        return self.commit(
            feed.diff_snapshots(self.look_up(keys_df), df, self.key, ignore)
        )

    def upsert(self, df: DataFrame) -> int:
        """Insert or replace whole rows without reading the table, so no preimages are recorded."""
        return self.commit(feed.to_upserts(df))

    def _folder(self, version: int, subdir: str = "changes") -> str:
        """Return a version's directory. Version 0's changes contain the full table and also serve as its snapshot."""
        return f"{self.path}/{subdir if version else 'changes'}/v{version}"

    def _has(self, version: int) -> bool:
        return files.exists(self._spark, f"{self._folder(version)}/{_METADATA_FILE}")

    def _note(self, version: int) -> VersionMetadata:
        return VersionMetadata(
            **files.read_json(self._spark, f"{self._folder(version)}/{_METADATA_FILE}")
        )

    def _finish(self, metadata: VersionMetadata) -> int:
        files.write_json(
            self._spark,
            f"{self._folder(metadata.number)}/{_METADATA_FILE}",
            asdict(metadata),
        )
        return metadata.number

    def _buckets_for(self, df: DataFrame) -> int:
        return max(math.ceil(df.count() / self._rows_per_bucket), 1)

    def _bucket(self, metadata: VersionMetadata) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(name).cast("string") for name in self.key)),
            F.lit(metadata.buckets),
        )

    def _write_changes(self, changes_df: DataFrame, metadata: VersionMetadata) -> None:
        commit_columns = {
            "commit_version": F.lit(metadata.number).cast("bigint"),
            "commit_timestamp": audit_timestamp(),
        }
        self._write(
            changes_df.withColumns(commit_columns),
            self._folder(metadata.number),
            metadata,
        )

    def _write(self, df: DataFrame, directory: str, metadata: VersionMetadata) -> None:
        """Write `df` to `directory`, overwriting any partial output from an interrupted attempt."""
        writer = df.write
        if metadata.buckets > 1:
            writer = (
                df.withColumn(_BUCKET_COLUMN, self._bucket(metadata))
                .repartition(_BUCKET_COLUMN)
                .write.partitionBy(_BUCKET_COLUMN)
            )
        writer.option("partitionOverwriteMode", "static").parquet(
            directory, mode="overwrite"
        )

    def _read(
        self, metadata: VersionMetadata, buckets: Collection[int] | None = None
    ) -> DataFrame:
        def get_scan_paths(directory: str) -> list[str]:
            if buckets is None:
                return [directory]
            bucket_paths = files.glob_paths(
                self._spark, f"{directory}/{_BUCKET_COLUMN}=*"
            )
            return [
                path for path in bucket_paths if int(path.rpartition("=")[2]) in buckets
            ]

        snapshot_df = self._scan(
            get_scan_paths(self._folder(metadata.snapshot, "snapshots")),
            metadata,
            with_feed=not metadata.snapshot,
        )
        if not metadata.snapshot:
            snapshot_df = snapshot_df.filter(feed.is_insert_or_postimage()).drop(
                *feed.FEED_COLUMNS
            )
        change_paths = [
            path
            for v in range(metadata.snapshot + 1, metadata.number + 1)
            for path in get_scan_paths(self._folder(v))
        ]
        return (
            feed.apply_changes(
                snapshot_df,
                self._scan(change_paths, metadata, with_feed=True),
                self.key,
            )
            if change_paths
            else snapshot_df
        )

    def _scan(
        self, paths: Sequence[str], metadata: VersionMetadata, with_feed: bool
    ) -> DataFrame:
        feed_columns = (
            map(" ".join, zip(feed.FEED_COLUMNS, _FEED_TYPES, strict=True))
            if with_feed
            else ()
        )
        schema = ", ".join(
            [StructType.fromJson(metadata.columns).toNullable().toDDL(), *feed_columns]
        )
        if not paths:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

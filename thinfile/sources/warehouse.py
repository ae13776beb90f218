"""Job output storage: named tables under a single root directory."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.rows import audit_timestamp
from thinfile.session import new_scratch_path
from thinfile.sources import files
from thinfile.sources.registry import ModelRegistry
from thinfile.sources.versioned import ROWS_PER_BUCKET, VersionedTable


class Warehouse:
    """Tables under `location`, registered in the Spark catalog as `<database>.<name>`.

    The files are the source of truth, so a new session can read the tables even if its catalog is empty.
    `location` defaults to a new scratch directory under the session's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
        table_format: str = "parquet",
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location or new_scratch_path(spark))
        self.database = (
            database
            or f"thinfile_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.table_format = table_format
        self.rows_per_bucket = rows_per_bucket

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse location."""
        return "/".join((self.location, *parts))

    def exists(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return files.has_success_marker(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored table.

        If given, `stamp` is the name of an audit column to add with the write timestamp.
        """
        output_df = df.withColumn(stamp, audit_timestamp()) if stamp else df
        qualified_name = self._catalog_name(name)
        output_df.write.saveAsTable(
            qualified_name, self.table_format, mode="overwrite", path=self.path(name)
        )
        return self._current(qualified_name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Sequence,
    ) -> DataFrame:
        """Write `df` using dynamic partition overwrite and return the stored partitions for `partition_values`."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(
            self.path(name),
            self.table_format,
            mode="overwrite",
            partitionBy=partition_column,
        )
        return self.spark.read.load(
            self.path(name), self.table_format, df.schema
        ).filter(F.col(partition_column).isin(*partition_values))

    def read(self, name: str) -> DataFrame:
        """Read the table `name`, registering it in the catalog if needed."""
        if not self.exists(name):
            raise FileNotFoundError(f"{self.location} has no table {name}")
        qualified_name = self._catalog_name(name)
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(
                qualified_name, self.path(name), self.table_format
            )
        return self._current(qualified_name)

    def _catalog_name(self, name: str) -> str:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, self.location],
        )
        return f"{self.database}.{name}"

    def _current(self, qualified_name: str) -> DataFrame:
        # The cached file listing may be stale if another session, such as a streaming query's, overwrote the table.
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def versioned(self, name: str, key: Sequence[str] = ("user_id",)) -> VersionedTable:
        """Return the versioned table `name`, which supports row-level changes and time travel."""
        return VersionedTable(
            self.spark, self.path(name), key, rows_per_bucket=self.rows_per_bucket
        )

    @property
    def models(self) -> ModelRegistry:
        """The model registry for this warehouse."""
        return ModelRegistry(self.spark, self.path("models"))

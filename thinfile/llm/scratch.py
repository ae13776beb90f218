"""Materialize intermediate tables to the cluster's shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from thinfile.session import new_scratch_path

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written, so clean them up to free executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def _override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` defaults to a new scratch path in shared storage."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _override_conf(spark, _WRITE_SETTINGS):
        df.write.option("parquet.block.size", 16 * 2**20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDir:
    """Temporary directory for the intermediate tables of one operator run, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in this directory, computing it once and truncating its lineage."""
        self._tables += 1
        return materialize(df, f"{self._folder}/{self._tables}")

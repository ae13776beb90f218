"""Read input tables from a directory containing one `<name>.parquet` or `<name>.csv` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from thinfile.sources import files
from thinfile.sources.schemas import SCHEMAS, UPLOADS

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

INVALID_INTEGER_MESSAGE = "A CSV value is no integer"

_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any CSV value may contain a line break. Unlike multiline parsing, this scan is splittable."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .where(line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema if none is given.

    A header that does not match the schema, or a malformed value, raises an error instead of producing
    nulls. Large files are split across tasks unless `multiline` is true, meaning that a value contains a
    line break. If `multiline` is None, it is detected with a quick scan of the lines.
    """
    multiline = has_multiline_values(spark, path) if multiline is None else multiline
    reader = spark.read.options(
        enforceSchema=False, mode="FAILFAST", multiLine=multiline, **CSV_OPTIONS
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    # Tools such as pandas write 29 as 29.0 in a column that has nulls, which Spark would reject as an int.
    declared_schema = StructType.fromDDL(schema)
    int_columns = [
        field.name for field in declared_schema if field.dataType == IntegerType()
    ]
    widened_fields = [
        StructField(field.name, DoubleType()) if field.name in int_columns else field
        for field in declared_schema
    ]
    return reader.csv(path, StructType(widened_fields)).withColumns(
        {name: _cast_int_strict(name) for name in int_columns}
    )


def _cast_int_strict(column_name: str) -> Column:
    value = F.col(column_name)
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{INVALID_INTEGER_MESSAGE}: {column_name} is "), value.cast("string")
        )
    )
    return F.when(
        value.eqNullSafe(value.try_cast("int")), value.try_cast("int")
    ).otherwise(cast_error)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new CSV directory. Values round-trip through `read_csv`, except empty strings become null."""
    df.write.options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **CSV_OPTIONS
    ).csv(path)


def _find_table_path(spark: SparkSession, input_dir: str, name: str) -> str | None:
    paths = (f"{input_dir}/{name}.parquet", f"{input_dir}/{name}.csv")
    return next((path for path in paths if files.exists(spark, path)), None)


def find_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    schema: str | None = None,
    multiline: bool | None = None,
) -> DataFrame | None:
    """Read the table `name`, or return None if it does not exist. The schema is inferred if omitted."""
    path = _find_table_path(spark, input_dir, name)
    if path is None:
        return None
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, multiline)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_table(
    spark: SparkSession, input_dir: str, name: str, multiline: bool | None = None
) -> DataFrame:
    """Read the input table `name` with its declared schema."""
    df = find_table(spark, input_dir, name, SCHEMAS[name], multiline)
    if df is None:
        raise FileNotFoundError(
            f"{input_dir} holds neither {name}.parquet nor {name}.csv"
        )
    return df


def find_missing_columns(spark: SparkSession, input_dir: str, name: str) -> list[str]:
    """Return the declared columns missing from the table's files. Parquet would silently read them as null."""
    path = _find_table_path(spark, input_dir, name)
    if path is None:
        actual_columns = []
    else:
        actual_columns = (
            spark.read.csv(path, **CSV_OPTIONS)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        ).columns
    return [
        column
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in actual_columns
    ]


def read_uploads(
    spark: SparkSession, input_dir: str, multiline: bool | None = None
) -> dict[str, DataFrame]:
    """Read the six uploaded datasets, keyed by table name."""
    return {name: read_table(spark, input_dir, name, multiline) for name in UPLOADS}


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table `name` as a stream of Parquet files arriving in `path`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

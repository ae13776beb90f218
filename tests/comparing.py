"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Each is a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that `result` has the same schema and rows as `sql` run against the tables in `data_dir`."""
    expected = run_sql(data_dir, sql)
    expected_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), result.dtypes
    assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Unlike `explain`, this prints nothing, so it is safe to use from threads."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF, or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)", plan
    ), plan


def index_by_key(df: DataFrame, key: str = "user_id") -> dict:
    """Collect the rows into a dict indexed by the `key` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def column(df: DataFrame, name: str, order: str) -> list:
    """Collect the values of column `name`, sorted by column `order`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing every pair of a positive (label 1) and a negative (label 0) example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )

"""Helpers for building small input tables from synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thinfile.operators.cleaning import clean_for_features
from thinfile.policy import COMPONENT_COLUMNS
from thinfile.sources.schemas import SCHEMAS, UPLOADS

DEFAULT_TIMESTAMP = datetime(2025, 7, 1, 12)

_DEFAULT_SCORE_ROW = {
    "user_id": "u",
    "credit_score": 600,
    **dict(zip(COMPONENT_COLUMNS, (145, 120, 30, 65, 20), strict=True)),
    "segment": "gig_worker",
    "data_completeness": 1.0,
}

# A valid default row per table, so tests only specify the values they care about. Unlisted columns are null.
DEFAULT_ROWS = {
    "user_profiles": {
        "user_id": "u",
        "age": 30,
        "segment": "gig_worker",
        "monthly_income_actual": 15000.0,
    },
    "upi_transactions": {
        "txn_id": "t",
        "user_id": "u",
        "amount": 100.0,
        "txn_type": "debit",
        "timestamp": DEFAULT_TIMESTAMP,
    },
    "bill_payments": {
        "bill_id": "b",
        "user_id": "u",
        "bill_type": "electricity",
        "bill_amount": 500.0,
        "due_date": date(2025, 1, 10),
        "payment_date": date(2025, 1, 10),
        "is_on_time": True,
        "month": 1,
        "year": 2025,
    },
    "land_records": {
        "record_id": "r",
        "user_id": "u",
        "property_type": "house",
        "estimated_value_inr": 1.0,
    },
    "device_logs": {"log_id": "l", "user_id": "u", "device_change_flag": False},
    "literacy_engagement": {
        "engagement_id": "e",
        "user_id": "u",
        "quiz_score": 70,
        "completion_flag": True,
        "time_spent_seconds": 600,
        "session_timestamp": DEFAULT_TIMESTAMP,
    },
    "lesson_modules": {"module_id": "M"},
    "quiz_sheets": {
        "sheet_id": 1,
        "user_id": "u",
        "module_id": "M",
        "submitted_at": DEFAULT_TIMESTAMP,
    },
    "utterances": {"utterance_id": 1, "received_at": DEFAULT_TIMESTAMP},
    "issued_scores": {**_DEFAULT_SCORE_ROW, "score_timestamp": datetime(2025, 6, 1)},
    "score_changes": {
        **_DEFAULT_SCORE_ROW,
        "change_type": "insert",
        "commit_version": 0,
        "commit_timestamp": DEFAULT_TIMESTAMP,
    },
    "model_predictions": {
        "user_id": "u",
        "experiment": "meta",
        "model_name": "meta",
        "model_version": 2,
    },
    "embeddings": {},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist([{**DEFAULT_ROWS[name], **row} for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create an input DataFrame, applying each dict in `rows` as overrides to the table's default row."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_input_df(spark: SparkSession, name: str, **columns: list) -> DataFrame:
    """Create an input DataFrame from equal-length lists of column values."""
    rows = [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    return table(spark, name, rows)


def make_cleaned_tables(
    spark: SparkSession, **rows_by_table: list[dict]
) -> dict[str, DataFrame]:
    """Create and clean all six upload tables. A table is empty unless rows are provided for it."""
    return clean_for_features(
        {name: table(spark, name, rows_by_table.get(name, [])) for name in UPLOADS}
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)

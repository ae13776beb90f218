from datetime import datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.awkward import generate_edge_case_tables
from tests.building import make_arrow_table, table, make_input_df, write_tables
from tests.comparing import assert_same_rows
from thinfile.operators import quality
from thinfile.plans import layers, tables
from thinfile.plans.validation import validate_uploads
from thinfile.sources.folder import read_csv, read_table, write_csv
from thinfile.sources.schemas import UPLOADS


def test_valid_uploads_pass_validation(spark, tmp_path):
    result = validate_uploads(
        spark, write_tables(tmp_path, {name: [{}] for name in UPLOADS})
    )
    assert result.all_valid
    assert {tuple(row)[2:] for row in result.report.collect()} == {(0, "ok", True)}


def test_validation_continues_after_missing_or_unreadable_upload(spark, tmp_path):
    uploads = {
        "user_profiles": [{"age": 17}, {"age": 17}],
        "upi_transactions": [{}],
        "literacy_engagement": [],
    }
    input_dir = write_tables(tmp_path, uploads)
    # Deliberately corrupted test files.
    (tmp_path / "land_records.parquet").write_bytes(b"this is no Parquet file")
    (tmp_path / "device_logs.csv").write_text("other,columns\n1,2\n")
    result = validate_uploads(spark, input_dir)
    rows = result.report.collect()
    assert not result.all_valid
    assert len(rows) == 14
    assert {row["dataset"]: row["dataset_status"] for row in rows} == {
        "user_profiles": "fail",
        "upi_transactions": "ok",
        "bill_payments": "missing",
        "land_records": "missing",
        "device_logs": "missing",
        "literacy_engagement": "ok",
    }
    violations = {
        row["check_name"]: row["violations"] for row in rows if row["violations"]
    }
    assert violations == {"unique_key": 1, "valid_age": 2}
    assert all(
        row["violations"] is None for row in rows if row["dataset_status"] == "missing"
    )


def test_upload_with_missing_or_mismatched_schema_is_reported_as_missing(
    spark, tmp_path
):
    (tmp_path / "user_profiles.parquet").mkdir()
    (tmp_path / "upi_transactions.parquet").touch()
    (tmp_path / "bill_payments.csv").touch()
    pq.write_table(
        make_arrow_table("land_records", [{}]).drop_columns("user_id"),
        tmp_path / "land_records.parquet",
    )
    pq.write_table(
        make_arrow_table("device_logs", [{}]).set_column(0, "log_id", [[1]]),
        tmp_path / "device_logs.parquet",
    )
    sessions_pdf = (
        make_arrow_table("literacy_engagement", [{}])
        .to_pandas()
        .assign(quiz_score=70.5)
    )
    sessions_pdf.to_csv(tmp_path / "literacy_engagement.csv", index=False)
    report_df = validate_uploads(spark, str(tmp_path)).report
    assert dict(
        report_df.select("dataset", "dataset_status").collect()
    ) == dict.fromkeys(UPLOADS, "missing")


def test_csv_round_trip_preserves_special_characters_and_microseconds(spark, tmp_path):
    names = [
        "a,b",
        '"q"',
        "back\\",
        '\\"',
        " x ",
        "a\r\nb",
        "\n",
        "#c",
        "null",
        "दुकान \U0001f64f",
        "x" * 20_000,
        None,
    ]
    timestamps = [datetime(2025, 3, 9, 2, 30, 1, 123456)] * len(names)
    df = make_input_df(
        spark,
        "upi_transactions",
        txn_id=names,
        merchant_name=names,
        timestamp=timestamps,
    )
    write_csv(df, str(tmp_path / "upi_transactions.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), "upi_transactions"), df)


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,amount\na,ten\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(
            spark, str(tmp_path / "rows.csv"), "id string, amount double"
        ).collect()


def test_csv_integer_columns_accept_whole_floats_and_reject_fractions(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("id,age\na,29.0\nb,\nc,-3\n")
    df = read_csv(spark, str(tmp_path / "whole.csv"), "id string, age int")
    assert df.dtypes[1] == ("age", "int")
    assert_same_rows(df, [("a", 29), ("b", None), ("c", -3)])
    (tmp_path / "fraction.csv").write_text("id,age\na,29.5\n")
    with pytest.raises(PySparkException, match="age is 29.5"):
        read_csv(spark, str(tmp_path / "fraction.csv"), "id string, age int").collect()


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"id,days,paid\r\na,-3.0,True\r\n")
    df = read_csv(spark, str(tmp_path / "rows.csv"))
    assert df.dtypes == [("id", "string"), ("days", "double"), ("paid", "boolean")]


def test_csv_ingestion_is_idempotent(spark, tmp_path, warehouse):
    source_dfs = {
        name: table(spark, name, rows)
        for name, rows in generate_edge_case_tables().items()
        if name in UPLOADS
    }
    for name, df in source_dfs.items():
        write_csv(df.coalesce(2), str(tmp_path / f"{name}.csv"))
    layers.ingest_csv_uploads(warehouse, str(tmp_path), schemas=None)
    ingested_dfs = layers.ingest_csv_uploads(warehouse, str(tmp_path))
    for name, df in source_dfs.items():
        assert ingested_dfs[name].dtypes == [
            *df.dtypes,
            ("ingested_at", "timestamp_ntz"),
        ]
        assert_same_rows(ingested_dfs[name].drop("ingested_at"), df.replace("", None))


def test_column_profile(spark):
    payments_df = make_input_df(
        spark,
        "upi_transactions",
        merchant_name=["é", "é", "", None],
        amount=[0.0, -0.0, 1.0, None],
    )
    dfs = {
        "some": payments_df.select("merchant_name", "amount"),
        "none": payments_df.select("txn_id").limit(0),
    }
    assert_same_rows(
        quality.profile_columns(spark, dfs),
        [
            ("some", "merchant_name", 4, 2, 1, 2),
            ("some", "amount", 4, 3, 2, None),
            ("none", "txn_id", 0, 0, 0, 0),
        ],
    )


def test_rebuilding_layers_overwrites_tables_and_records_expectations(
    spark, tmp_path, warehouse
):
    layers.build_layers(
        warehouse, write_tables(tmp_path / "first", generate_edge_case_tables())
    )
    uploads = {name: [{}] for name in UPLOADS} | {
        "user_profiles": [{"age": 99}, {"user_id": None}]
    }
    layers.build_layers(warehouse, write_tables(tmp_path / "second", uploads))
    row_counts = dict(
        layers.summarize_layers(warehouse).select("table_name", "row_count").collect()
    )
    assert len(row_counts) == 15
    assert {name: count for name, count in row_counts.items() if count != 1} == {
        "bronze_user_profiles": 2
    }
    failures_df = (
        warehouse.read(tables.EXPECTATIONS)
        .where("fail_count > 0")
        .select("rule", "kept_fail_count")
    )
    assert dict(failures_df.collect()) == {"valid_user_id": 0, "valid_age": 1}
    assert warehouse.read("silver_bill_payments").columns[-2:] == [
        "on_time_cumsum",
        "updated_at",
    ]
    assert len(warehouse.read(tables.PROFILE_DIMENSION).columns) == 25


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="utterances.parquet"):
        read_table(spark, str(tmp_path), "utterances")

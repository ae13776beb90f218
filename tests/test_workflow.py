import logging
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import make_cleaned_tables, table, write_tables
from tests.comparing import assert_same_rows, index_by_key
from thinfile import cli
from thinfile.models.meta import Boosting
from thinfile.models.scorer import RELEASE_MODEL_NAME
from thinfile.operators import rescoring
from thinfile.plans import (
    backfill,
    features,
    layers,
    refresh,
    report,
    score_tables,
    tables,
)
from thinfile.queries import training
from thinfile.sources.schemas import UPLOADS
from thinfile.sources.warehouse import Warehouse

FAST_BOOSTING = Boosting(trees=3)


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def uploads(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("uploads"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def step_by_step(spark, uploads, tmp_path_factory):
    """Return a warehouse built by running the four workflow tasks individually through the CLI."""
    location = str(tmp_path_factory.mktemp("steps"))
    for command in (
        ["layers", "--input", uploads],
        ["features"],
        ["train", "--trees", "3"],
        ["refresh"],
    ):
        assert cli.main([*command, "--warehouse", location]) == 0
    return Warehouse(spark, location)


def test_resumed_workflow_matches_uninterrupted_run(
    spark, uploads, warehouse, step_by_step, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "refresh_scores", stop)
        training.run_scoring_workflow(spark, uploads, warehouse.location, FAST_BOOSTING)
    assert not warehouse.exists(tables.PORTFOLIO)

    monkeypatch.setattr(layers, "build_layers", stop)
    scores_df = training.run_scoring_workflow(
        spark, uploads, warehouse.location, FAST_BOOSTING
    )
    assert warehouse.models.versions(RELEASE_MODEL_NAME) == [1]
    assert warehouse.exists(tables.PORTFOLIO)
    assert warehouse.versioned(tables.RECOMMENDATIONS).exists()
    assert_same_rows(
        scores_df,
        step_by_step.versioned(tables.SCORES).read().select(scores_df.columns),
    )

    with pytest.raises(InterruptedError):
        training.run_scoring_workflow(spark, uploads, warehouse.location, FAST_BOOSTING)


def test_refresh_rescores_only_borrowers_with_literacy_data(step_by_step):
    scores_df = step_by_step.versioned(tables.SCORES).read()
    features_df = step_by_step.read(tables.FEATURES)
    assert_same_rows(
        scores_df.select("user_id", "refreshed"),
        features_df.select("user_id", "has_literacy_data"),
    )
    refreshed_df = scores_df.where("refreshed")
    assert_same_rows(
        refreshed_df, refreshed_df.withColumns(rescoring.build_rescored_columns())
    )


def test_saved_models_reproduce_scores_without_retraining(
    spark, uploads, step_by_step, tmp_path
):
    trained_df = step_by_step.versioned(tables.SCORES).read(0)
    (tmp_path / "models").symlink_to(step_by_step.models.path.removeprefix("file:"))
    scores_df = training.score_with_saved_models(spark, uploads, str(tmp_path))
    assert_same_rows(scores_df, trained_df.select(scores_df.columns))
    assert step_by_step.models.versions(RELEASE_MODEL_NAME) == [1]


def test_explanations_match_published_scores_before_refresh(
    spark, uploads, step_by_step
):
    score_table = step_by_step.versioned(tables.SCORES)
    card_count = step_by_step.models.cards().count()
    factors_pdf = (
        training.explain_published_scores(spark, uploads, step_by_step.location)
        .toArrow()
        .to_pandas()
    )
    scores_by_user = index_by_key(score_table.read(0))
    assert set(factors_pdf["user_id"]) == set(scores_by_user)
    for user_id, user_pdf in factors_pdf.sort_values("factor_rank").groupby("user_id"):
        probability = scores_by_user[user_id]["meta_probability"]
        score = scores_by_user[user_id]["credit_score"]
        assert (
            list(user_pdf["factor_rank"]) == [1, 2, 3, 4, 5, 6, 7]
            and user_pdf["attribution"].abs().is_monotonic_decreasing
        )
        assert user_pdf["base_value"].iloc[0] + user_pdf[
            "attribution"
        ].sum() == pytest.approx(np.log(probability / (1 - probability)))
        assert user_pdf["weighted_points"].sum() + 0.4 * round(
            900 * probability
        ) == pytest.approx(score, abs=0.5001)
    assert (
        training.saved_model_summary(spark, uploads, step_by_step.location).count()
        == card_count
    )
    assert score_table.latest_version() == 1


def test_backfill_overwrites_date_partitions_and_converges_to_trained_scores(
    spark, uploads, step_by_step
):
    date_args = ["--first", "2025-07-15", "--last", "2025-08-15"]
    assert cli.main(["backfill", "--warehouse", step_by_step.location, *date_args]) == 0
    run_backfill = partial(
        training.backfill_score_history, spark, uploads, step_by_step.location
    )
    history_pdf = (
        run_backfill(first=date(2025, 8, 1), last=date(2025, 9, 1))
        .toArrow()
        .to_pandas()
        .sort_values("as_of_date")
    )
    assert (
        history_pdf.groupby("user_id")["credit_score"]
        .diff()
        .equals(history_pdf["score_change"])
    )

    trained_df = (
        step_by_step.versioned(tables.SCORES)
        .read(0)
        .select("user_id", "credit_score", "meta_probability")
    )
    assert_same_rows(
        run_backfill(first=date(2099, 12, 1), last=date(2099, 12, 1)).select(
            trained_df.columns
        ),
        trained_df,
    )
    as_of_dates = [
        date(2025, 7, 31),
        date(2025, 8, 31),
        date(2025, 9, 30),
        date(2099, 12, 31),
    ]
    for table_name in (tables.FEATURE_HISTORY, tables.SCORE_HISTORY):
        counts_df = (
            spark.read.parquet(step_by_step.path(table_name))
            .groupBy("as_of_date")
            .count()
        )
        assert dict(counts_df.collect()) == dict.fromkeys(
            as_of_dates, trained_df.count()
        )


def test_point_in_time_features_exclude_future_records_and_payments(spark):
    timestamps = [datetime(2025, 1, 31, 23, 59), datetime(2025, 2, 1), None]
    cleaned_tables = make_cleaned_tables(
        spark,
        user_profiles=[{}],
        bill_payments=[
            {"payment_date": date(2025, 2, 2)},
            {"due_date": date(2025, 2, 10), "is_on_time": False},
        ],
        literacy_engagement=[
            {"session_timestamp": ts, "quiz_score": 10 * 2**i}
            for i, ts in enumerate(timestamps)
        ],
    )
    features_df = backfill.build_features_as_of(
        cleaned_tables, backfill.list_month_ends(date(2024, 12, 5), date(2025, 2, 1))
    )
    assert_same_rows(
        features_df.select(
            "as_of_date",
            "bill_payment_timeliness_score",
            "has_bill_data",
            "overall_literacy_score",
        ),
        [
            (date(2024, 12, 31), 0.0, False, 40.0),
            (date(2025, 1, 31), 0.0, False, 25.0),
            (date(2025, 2, 28), 0.5, True, 23.33),
        ],
    )


def test_cli_prints_report_models_history_and_explanations(step_by_step, capsys):
    expected_output = {
        "report": "cutoff",
        "models": "payment_discipline",
        "history": "MERGE",
        "explain": "factor_rank",
    }
    for command, expected in expected_output.items():
        assert cli.main([command, "--warehouse", step_by_step.location]) == 0
        assert expected in capsys.readouterr().out


def test_table_stats_include_unpublished_tables(uploads, warehouse):
    assert (
        cli.main(["lessons", "--input", uploads, "--warehouse", warehouse.location])
        == 0
    )
    stats = index_by_key(report.compute_serving_table_stats(warehouse), "table_name")
    assert tuple(stats[tables.QUIZ_BANK])[1:] == (True, 9, 5)
    assert tuple(stats[tables.SCORES])[1:] == (False, None, None)


def test_build_feature_store_logs_confidence_levels(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "thinfile")
    features_df = features.build_feature_store(
        warehouse, make_cleaned_tables(spark, user_profiles=[{}])
    )
    assert len(features_df.columns) == 47
    assert "{'Low': 1}" in caplog.text


def test_report_lists_sections_skipped_for_missing_tables(spark, warehouse, capsys):
    assert set(report.evaluate_warehouse(warehouse).skipped) == {
        "band",
        "confidence",
        "component",
        "cutoff",
    }
    score_tables.write_scores(warehouse, table(spark, "issued_scores", [{}]))
    partial_report = report.evaluate_warehouse(warehouse)
    assert_same_rows(
        partial_report.values,
        [
            ("confidence", "High", "users", 1.0),
            ("confidence", "High", "avg_score", 600.0),
        ],
    )
    partial_report.show()
    assert (
        "cutoff is left out, because there is no table of profiles"
        in capsys.readouterr().out
    )


def test_cli_exit_code_reflects_validation_result(spark, uploads, tmp_path):
    valid_dir = write_tables(tmp_path, {name: [{}] for name in UPLOADS})
    assert [
        cli.main(["validate", "--input", input_dir])
        for input_dir in (valid_dir, uploads)
    ] == [0, 1]


def test_cli_saves_query_result_as_parquet(spark, uploads, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "approval_curve",
                "--input",
                uploads,
                "--save",
                str(tmp_path / "curve"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "curve")).count() == 20

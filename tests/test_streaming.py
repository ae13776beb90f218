"""Check that every stream matches its batch equivalent despite out-of-order data, replays, a crash and a restart."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.building import make_arrow_table, table, make_input_df
from tests.comparing import assert_same_rows, index_by_key
from thinfile.operators import (
    assistant,
    changes,
    cleaning,
    history,
    portfolio,
    quizzes,
    rescoring,
)
from thinfile.operators.features.literacy import engagement_metrics
from thinfile.operators.features.transactions import monthly_cashflow
from thinfile.plans import refresh, score_tables, tables
from thinfile.sources.folder import stream_table
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming import activity, grading, rescore, score_feed

ROWS = generate_edge_case_tables()
AUDIT_COLUMNS = (
    "score_timestamp",
    "component_timestamp",
    "generated_at",
    "batch_timestamp",
)


def write_input_batch(base_dir: Path, table_name: str, rows: list[dict]) -> None:
    input_dir = base_dir / "inbox"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def run(spark, base_dir: Path, table_name: str, job) -> Warehouse:
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    job(
        stream_table(spark, str(base_dir / "inbox"), table_name, files_per_batch=1),
        warehouse,
    ).awaitTermination()
    return warehouse


def run_with_crash_recovery(spark, base_dir: Path, table_name: str, job) -> Warehouse:
    """Stream a table in three micro-batches, deleting the second's checkpoint commit so it is replayed on restart."""
    write_input_batch(base_dir, table_name, ROWS[table_name][0::3])
    write_input_batch(base_dir, table_name, ROWS[table_name][1::3])
    run(spark, base_dir, table_name, job)
    (commits_dir,) = base_dir.glob("warehouse/stream_progress/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    write_input_batch(base_dir, table_name, ROWS[table_name][2::3])
    return run(spark, base_dir, table_name, job)


def whole(spark, table_name: str):
    return table(spark, table_name, ROWS[table_name])


def check_engagement_metrics(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "literacy_engagement", activity.stream_engagement_metrics
    )
    expected = engagement_metrics(
        cleaning.clean_literacy(whole(spark, "literacy_engagement"))
    )
    assert_same_rows(activity.get_engagement_table(warehouse).read(), expected)


def check_monthly_cashflow(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "upi_transactions", activity.stream_monthly_cashflow
    )
    expected = monthly_cashflow(
        cleaning.clean_transactions(whole(spark, "upi_transactions")), year_aware=True
    )
    assert_same_rows(activity.get_cashflow_table(warehouse).read(), expected.dropna())
    assert (
        activity.get_cashflow_table(warehouse).latest_version() == 2
    ), "the replayed batch is not committed again"


def check_intent_counts(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "utterances", activity.stream_intent_counts
    )
    routed = assistant.with_routing(
        assistant.deduplicate_messages(whole(spark, "utterances"))
    )
    expected = routed.groupBy(
        F.to_date("received_at"), "user_language", "intent"
    ).count()
    assert_same_rows(activity.get_intent_table(warehouse).read(), expected)


def check_score_table(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "score_changes", score_feed.stream_score_table
    )
    scores = changes.get_snapshot_as_of(whole(spark, "score_changes"))
    expected = scores.select("user_id", *history.SCORE_VALUE_COLUMNS, "commit_version")
    assert_same_rows(score_feed.score_copy(warehouse).read(), expected)


def check_recommendations(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "score_changes", score_feed.stream_recommendations
    )
    expected = rescoring.recommend_modules(
        changes.get_snapshot_as_of(whole(spark, "score_changes"))
    )
    recommendations_table = warehouse.versioned(tables.RECOMMENDATIONS)
    assert_same_rows(recommendations_table.read().drop(*AUDIT_COLUMNS), expected)
    assert recommendations_table.changes(
        2, 2
    ).isEmpty(), "version 2 is the replayed batch"


def check_score_portfolio(spark, base_dir):
    warehouse = run_with_crash_recovery(
        spark, base_dir, "score_changes", score_feed.stream_score_portfolio
    )
    expected = portfolio.score_portfolio(
        changes.get_snapshot_as_of(whole(spark, "score_changes"))
    )
    assert_same_rows(warehouse.read(tables.PORTFOLIO).drop(*AUDIT_COLUMNS), expected)


def check_rescore(spark, base_dir):
    score_tables.write_scores(
        Warehouse(spark, str(base_dir / "warehouse")), whole(spark, "issued_scores")
    )
    streamed = run_with_crash_recovery(
        spark, base_dir, "literacy_engagement", rescore.stream_rescore
    )
    batch = Warehouse(spark, str(base_dir / "batch"))
    score_tables.write_scores(batch, whole(spark, "issued_scores"))
    refresh.refresh_scores(
        batch,
        engagement_metrics(
            cleaning.clean_literacy(whole(spark, "literacy_engagement"))
        ),
    )
    for name in (tables.SCORES, tables.COMPONENTS, tables.RECOMMENDATIONS):
        assert_same_rows(
            *(
                warehouse.versioned(name).read().drop(*AUDIT_COLUMNS)
                for warehouse in (streamed, batch)
            )
        )
    assert_same_rows(
        *(
            warehouse.read(tables.PORTFOLIO).drop(*AUDIT_COLUMNS)
            for warehouse in (streamed, batch)
        )
    )
    versions_with_changes = {
        row["commit_version"]
        for row in streamed.versioned(tables.SCORES).changes().collect()
    }
    assert versions_with_changes == {0, 1, 2, 4}, "version 3 is the replayed batch"


def check_grading(spark, base_dir):
    sheets = whole(spark, "quiz_sheets")
    modules = whole(spark, "lesson_modules")
    warehouse = run_with_crash_recovery(
        spark,
        base_dir,
        "quiz_sheets",
        partial(grading.stream_quiz_grading, modules=modules),
    )
    sessions = quizzes.to_lesson_sessions(quizzes.grade_quizzes(sheets, modules))
    assert_same_rows(
        spark.read.parquet(grading.get_graded_sessions_path(warehouse)), sessions
    )


def check_quiz_to_score(spark, base_dir):
    table_names = (
        "quiz_sheets",
        "lesson_modules",
        "literacy_engagement",
        "issued_scores",
    )
    sheets, modules, lessons, scores = (whole(spark, name) for name in table_names)
    score_tables.write_scores(Warehouse(spark, str(base_dir / "warehouse")), scores)
    job = partial(rescore.stream_quiz_to_score, modules=modules, history=lessons)
    warehouse = run_with_crash_recovery(spark, base_dir, "quiz_sheets", job)

    sessions = quizzes.to_lesson_sessions(quizzes.grade_quizzes(sheets, modules))
    assert_same_rows(
        spark.read.parquet(warehouse.path(tables.QUIZ_SESSIONS)).select(
            sessions.columns
        ),
        sessions,
    )
    expected = rescoring.compute_score_impact(
        scores, cleaning.clean_literacy(lessons), cleaning.clean_literacy(sessions)
    )
    assert_same_rows(rescore.compute_quiz_score_changes(warehouse), expected)
    scores_table = warehouse.versioned(tables.SCORES)
    recommendations = warehouse.versioned(tables.RECOMMENDATIONS).read()
    assert scores_table.changes(3, 3).isEmpty(), "version 3 is the replayed batch"
    assert_same_rows(
        recommendations.drop(*AUDIT_COLUMNS),
        rescoring.recommend_modules(scores_table.read()),
    )
    assert_same_rows(
        warehouse.read(tables.PORTFOLIO).drop(*AUDIT_COLUMNS),
        portfolio.score_portfolio(scores_table.read()),
    )


CHECKS = [
    check_rescore,
    check_quiz_to_score,
    check_grading,
    check_score_portfolio,
    check_engagement_metrics,
    check_monthly_cashflow,
    check_intent_counts,
    check_score_table,
    check_recommendations,
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the streaming checks concurrently, since a single one leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        return {
            check: pool.submit(check, spark, tmp_path_factory.mktemp("stream"))
            for check in CHECKS
        }


@pytest.mark.parametrize("check", CHECKS)
def test_stream_equals_batch(outcomes, check):
    outcomes[check].result()


def test_downstream_tables_recover_after_mid_batch_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    score_tables.write_scores(
        warehouse, make_input_df(spark, "issued_scores", user_id=["u", "idle"])
    )
    write_input_batch(
        tmp_path,
        "literacy_engagement",
        [{"quiz_score": 100, "topic_category": "credit"}],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(rescore, "update_recommendations", raise_interrupted)
        run(spark, tmp_path, "literacy_engagement", rescore.stream_rescore)
    run(spark, tmp_path, "literacy_engagement", rescore.stream_rescore)
    assert set(index_by_key(warehouse.versioned(tables.RECOMMENDATIONS).read())) == {
        "idle"
    }
    expected = portfolio.score_portfolio(warehouse.versioned(tables.SCORES).read())
    assert_same_rows(warehouse.read(tables.PORTFOLIO).drop(*AUDIT_COLUMNS), expected)


def test_duplicate_quiz_sheet_is_not_regraded_after_answer_key_changes(
    spark, tmp_path, warehouse
):
    score_tables.write_scores(warehouse, table(spark, "issued_scores", [{}]))
    lessons = table(spark, "literacy_engagement", [{"quiz_score": 60}])
    for correct_answer in (0, 1):
        modules = table(
            spark, "lesson_modules", [{"quiz": [{"answer": correct_answer}]}]
        )
        write_input_batch(tmp_path, "quiz_sheets", [{"answers": [0]}])
        run(
            spark,
            tmp_path,
            "quiz_sheets",
            partial(rescore.stream_quiz_to_score, modules=modules, history=lessons),
        )
    # Awareness is 0.375 * 80 + 5 * 2 + 2.25 * 0.17 + 22.5 * 0.85, and the other components add 330.66.
    assert_same_rows(
        rescore.compute_quiz_score_changes(warehouse),
        [("u", 1, 1, 600, 60, 410, -190, "Needs Improvement")],
    )


@pytest.mark.parametrize(
    ("name", "job", "row"),
    [
        ("literacy_engagement", rescore.stream_rescore, {"quiz_score": 100}),
        (
            "score_changes",
            score_feed.stream_score_portfolio,
            {"commit_version": 1, "credit_score": 900},
        ),
    ],
)
def test_single_user_batch_does_not_read_other_buckets(spark, tmp_path, name, job, row):
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path / "warehouse"), rows_per_bucket=50)
    user_ids = ["u", *map(str, range(399))]
    score_tables.write_scores(
        warehouse, make_input_df(session, "issued_scores", user_id=user_ids)
    )

    def run_batch_and_get_max_score(rows: list[dict]) -> int:
        write_input_batch(tmp_path, name, rows)
        query = job(stream_table(session, str(tmp_path / "inbox"), name), warehouse)
        query.awaitTermination()
        assert (
            "rocksdb" in query.lastProgress.json
        ), "the state settings apply in a caller's own session"
        return warehouse.read(tables.PORTFOLIO).first()["max_score"]

    initial_max_score = run_batch_and_get_max_score(
        [{"user_id": user_id} for user_id in user_ids]
    )
    target_file = (
        warehouse.versioned(tables.SCORES)
        .read_around(table(session, name, [row]))
        .inputFiles()[0]
    )
    other_files = [
        path
        for path in tmp_path.rglob("key_bucket=*/*.parquet")
        if path.parent.name != Path(target_file).parent.name
    ]
    for path in other_files:
        path.write_bytes(
            b"deliberately corrupted for the test, so that reading it would fail"
        )
    assert (
        len(other_files) >= 21
        and run_batch_and_get_max_score([row]) > initial_max_score
    )

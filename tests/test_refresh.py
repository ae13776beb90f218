from datetime import datetime

import pytest

from tests.building import table, make_input_df
from tests.comparing import assert_same_rows, index_by_key
from thinfile.operators import changes, rescoring
from thinfile.operators.cleaning import clean_literacy
from thinfile.operators.features.literacy import engagement_metrics
from thinfile.plans import refresh, score_tables, tables
from thinfile.session import create_small_df

FIRST_RUN = datetime(2026, 1, 1)
SECOND_RUN = datetime(2026, 1, 2)
HIGH_ENGAGEMENT_SESSION = {
    "quiz_score": 100,
    "topic_category": "credit",
    "time_spent_seconds": 36000,
}


def metrics(spark, sessions):
    return engagement_metrics(
        clean_literacy(table(spark, "literacy_engagement", sessions))
    )


@pytest.fixture
def scored(spark, warehouse):
    score_tables.write_scores(
        warehouse, make_input_df(spark, "issued_scores", user_id=["a", "b", "idle"])
    )
    return warehouse


def test_awareness_score_gives_zero_points_for_null_mastery_and_full_points_for_null_effort(
    spark,
):
    schema = """avg_quiz_score double, credit_topic_avg_score double, modules_completed bigint,
        total_hours_spent double, performance_index double"""
    metrics_df = create_small_df(
        spark,
        [(80.0, None, 3, 5.0, 0.7), (None,) * 5, (100.0, 100.0, 60, 99.0, 1.0)],
        schema,
    )
    assert [
        row[0] for row in metrics_df.select(rescoring.awareness_score()).collect()
    ] == [72, 53, 150]


def test_refresh_uses_fixed_weights_without_a_model(spark):
    rescored = (
        table(spark, "issued_scores", [{}])
        .withColumns(rescoring.build_rescored_columns())
        .first()
    )
    assert (rescored["credit_score"], rescored["score_band"]) == (
        357,
        "Needs Improvement",
    )


def test_incremental_refresh_updates_only_users_with_changed_engagement(spark, scored):
    sessions = [{"user_id": "a"}, {"user_id": "b"}, {"user_id": "unscored"}]
    first = index_by_key(
        refresh.refresh_scores(scored, metrics(spark, sessions), FIRST_RUN)
    )
    assert {user_id: row["refreshed"] for user_id, row in first.items()} == {
        "a": True,
        "b": True,
        "idle": False,
    }
    assert first["idle"]["credit_score"] == 600

    sessions.append({"user_id": "a", **HIGH_ENGAGEMENT_SESSION})
    second = index_by_key(
        refresh.refresh_scores(scored, metrics(spark, sessions), SECOND_RUN)
    )
    assert second["b"] == first["b"]
    assert second["a"]["credit_score"] > first["a"]["credit_score"]
    assert (second["a"]["score_timestamp"], second["a"]["confidence"]) == (
        SECOND_RUN,
        "High",
    )

    scores_table = scored.versioned(tables.SCORES)
    assert index_by_key(scores_table.read(1)) == first
    assert {row["user_id"] for row in scores_table.changes(since=2).collect()} == {"a"}
    assert (
        index_by_key(scored.versioned(tables.COMPONENTS).read())["a"][
            "component_timestamp"
        ]
        == SECOND_RUN
    )
    assert set(index_by_key(scored.versioned(tables.RECOMMENDATIONS).read())) == {
        "b",
        "idle",
    }
    assert (
        scored.read(tables.PORTFOLIO).first()["min_score"] == first["b"]["credit_score"]
    )


def test_refresh_recovers_from_failure_between_merges(spark, scored, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    metrics_df = metrics(spark, [{"user_id": "a", **HIGH_ENGAGEMENT_SESSION}])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(score_tables, "merge_into_scores", raise_interrupted)
        refresh.refresh_scores(scored, metrics_df)
    scores = refresh.refresh_scores(scored, metrics_df).select(
        "user_id", rescoring.AWARENESS_COLUMN, "credit_score"
    )
    assert_same_rows(scores, [("a", 125, 496), ("b", 20, 600), ("idle", 20, 600)])
    assert (
        index_by_key(scored.versioned(tables.COMPONENTS).read())["a"][
            rescoring.AWARENESS_COLUMN
        ]
        == 125
    )


def test_retrained_scores_are_refreshed_even_if_engagement_is_unchanged(spark, scored):
    metrics_df = metrics(spark, [{"user_id": "a"}])
    refresh.refresh_scores(scored, metrics_df)
    assert refresh.get_learners_to_rescore(scored, metrics_df).isEmpty()
    score_tables.write_scores(
        scored, make_input_df(spark, "issued_scores", user_id=["a"])
    )
    assert_same_rows(refresh.get_learners_to_rescore(scored, metrics_df), metrics_df)


def test_merge_awareness_is_idempotent(spark, scored):
    timestamps = [datetime(2025, 6, 2), datetime(2025, 6, 1), None]
    sessions = clean_literacy(
        make_input_df(
            spark,
            "literacy_engagement",
            user_id=["a", "b", "b"],
            session_timestamp=timestamps,
        )
    )
    merged = index_by_key(refresh.merge_awareness(scored, sessions, FIRST_RUN))
    assert [user_id for user_id, row in merged.items() if row["refreshed"]] == ["a"]
    assert index_by_key(refresh.merge_awareness(scored, sessions, SECOND_RUN)) == merged


def test_recommendations_reflect_latest_score_and_can_become_empty(spark, warehouse):
    change_feed = make_input_df(
        spark,
        "score_changes",
        commit_version=[0, 1],
        change_type=["insert", "update_postimage"],
        financial_awareness_score=[29, 60],
    )
    published = score_tables.publish_recommendations(
        warehouse, changes.get_snapshot_as_of(change_feed, 0)
    )
    assert_same_rows(
        published.drop("generated_at"),
        [("u", "LIT_002,LIT_003,LIT_005", 29, 50, "high")],
    )
    assert_same_rows(
        score_tables.publish_recommendations(
            warehouse, changes.get_snapshot_as_of(change_feed, 0)
        ),
        published,
    )
    assert score_tables.publish_recommendations(
        warehouse, changes.get_snapshot_as_of(change_feed)
    ).isEmpty()

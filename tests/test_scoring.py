import pytest
from pyspark.sql import functions as F

from tests.building import make_cleaned_tables, table, make_input_df
from tests.comparing import assert_same_rows, column
from thinfile.functions.scores import confidence, score_band
from thinfile.operators import history, portfolio, risk, scoring
from thinfile.policy import COMPONENT_COLUMNS


def make_score_row(user_id, segment, *components):
    return {
        "user_id": user_id,
        "segment": segment,
        **dict(zip(COMPONENT_COLUMNS, components, strict=True)),
    }


def test_weighted_score_uses_segment_weights_with_default_fallback(spark):
    rows = [
        make_score_row("a", "gig_worker", 145, 120, 30, 65, 20),
        make_score_row("b", "shg_woman", 180, 130, 60, 45, 105),
        make_score_row("c", "rural_farmer", 130, 90, 120, 30, 60),
        make_score_row("d", None, 250, 0, 0, 0, 0),
    ]
    weighted = scoring.with_segment_weighted_score(table(spark, "issued_scores", rows))
    assert column(weighted, "weighted_score", order="user_id") == pytest.approx(
        [382.2, 550.35, 477.9, 270]
    )


def test_null_probability_gives_null_blended_score_instead_of_max_score(spark):
    scores = make_input_df(spark, "issued_scores", user_id=["a", "b"])
    blended = scoring.blend_scores(
        scores.withColumn("meta_probability", F.when(F.col("user_id") == "a", 0.8))
    )
    assert column(blended, "blended_score", order="user_id") == [517, None]


def test_score_band_and_confidence_lower_bounds_are_inclusive(spark):
    scores = make_input_df(
        spark,
        "issued_scores",
        credit_score=[750, 650, 500, 300, 0],
        data_completeness=[1.0, 0.8, 0.6, 0.4, 0.0],
    )
    assert [
        tuple(row) for row in scores.select(score_band(), confidence()).collect()
    ] == [
        ("Excellent", "High"),
        ("Good", "High"),
        ("Fair", "Medium"),
        ("Needs Improvement", "Low"),
        ("Insufficient Data", "Low"),
    ]


def test_rule_based_default_probability_multiplies_risk_factors(spark):
    tables = make_cleaned_tables(
        spark,
        user_profiles=[
            {"pan_linked": True, "income_cv": 0.6},
            {"user_id": "student", "segment": "student"},
        ],
        land_records=[{}, {}, {"user_id": "student", "property_type": "none"}],
    )
    probabilities = scoring.compute_rule_based_default_probability(
        tables["user_profiles"], tables["land_records"]
    )
    assert_same_rows(probabilities, [("u", True, 0.0878), ("student", False, None)])


def test_portfolio_approval_threshold_is_500(spark):
    scores = make_input_df(spark, "issued_scores", credit_score=[499, 500, 599])
    assert portfolio.score_portfolio(scores).first()["approval_rate_at_600"] == 0.667


def test_segment_risk_rounds_half_to_even(spark):
    outcomes = make_input_df(
        spark, "issued_scores", credit_score=[1] + [0] * 15
    ).withColumn("default_flag", F.col("credit_score") == 1)
    assert_same_rows(
        risk.compute_segment_risk(outcomes), [("gig_worker", 16, 0.062, 6.2)]
    )


def test_pagination_resumes_after_cursor(spark):
    users = [{"user_id": user_id} for user_id in "edcba"]
    profiles = make_cleaned_tables(spark, user_profiles=users)["user_profiles"]
    outcomes = risk.join_score_outcomes(table(spark, "issued_scores", users), profiles)
    assert [
        row["user_id"]
        for row in risk.paginate_scores(outcomes, page_size=2, after="b").collect()
    ] == ["c", "d"]


def test_get_scores_as_of_filters_by_version_and_users(spark):
    change_feed = make_input_df(
        spark,
        "score_changes",
        user_id=["a", "a", "a", "b", "b"],
        commit_version=[1, 1, 0, 2, 0],
        change_type=["insert", "delete", "insert", "delete", "insert"],
        credit_score=[700, 600, 600, 400, 400],
    )

    def collect_scores(**kwargs):
        return dict(
            history.get_scores_as_of(change_feed, **kwargs)
            .select("user_id", "credit_score")
            .collect()
        )

    assert collect_scores() == {"a": 700}
    assert collect_scores(version=0) == {"a": 600, "b": 400}
    assert collect_scores(version=1, users=["b"]) == {"b": 400}

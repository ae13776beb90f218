"""Cross-check the model-fitting queries on the edge-case tables, since they have no reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_scalable_plan, run_sql
from thinfile.cli import QUERIES
from thinfile.models.meta import Boosting
from thinfile.operators import tutoring
from thinfile.queries import assistant_sql, features_sql, lessons_sql, portfolio_sql
from thinfile.sources.schemas import SCHEMAS

BOOSTED_MODEL_QUERIES = (
    "meta_model_predictions",
    "score_attributions",
    "attribution_importance",
    "top_factors",
)
SAVED_MODEL_QUERIES = ("saved_model_summary",)
TEXT_QUERIES = (
    "retrieve_top_chunks_probed",
    "retrieve_by_text",
    "compose_lesson_answers",
    "localize_replies",
)
FEATURE_QUERIES = (
    "cluster_profile",
    "component_models",
    "component_scores",
    "improvement_actions",
    "behaviour_factors",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a function that looks up a query's result, as a pandas DataFrame, by query name.

    The queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name: str) -> pd.DataFrame:
        query = (
            partial(QUERIES[name], boosting=Boosting(trees=3))
            if name in BOOSTED_MODEL_QUERIES + SAVED_MODEL_QUERIES
            else QUERIES[name]
        )
        df = query(spark, folder)
        assert_scalable_plan(df)
        return df.toArrow().to_pandas()

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in (
                *SAVED_MODEL_QUERIES,
                *FEATURE_QUERIES,
                *BOOSTED_MODEL_QUERIES,
                *TEXT_QUERIES,
            )
        }
    return lambda name: futures[name].result()


def test_cluster_profile_counts_every_borrower_once(result, folder):
    def count_users_by_segment(pdf):
        return (
            pdf.fillna({"segment": "none"})
            .groupby("segment")["user_count"]
            .sum()
            .to_dict()
        )

    assert count_users_by_segment(result("cluster_profile")) == count_users_by_segment(
        run_sql(folder, portfolio_sql.SEGMENT_PORTFOLIO).df()
    )


def test_component_scores_match_reported_coefficients(result, folder):
    features = (
        run_sql(folder, features_sql.BUILD_FEATURE_STORE).df().set_index("user_id")
    )
    scores = result("component_scores").set_index("user_id").loc[features.index]
    for component, model in result("component_models").groupby("component"):
        inputs = features[model["feature"]].astype("Float64").fillna(0).to_numpy(float)
        probabilities = 1 / (
            1
            + np.exp(
                -inputs @ model["coefficient"].to_numpy() - model["intercept"].iloc[0]
            )
        )
        assert list(scores[f"{component}_score"]) == list(
            np.floor(probabilities * model["max_score"].iloc[0] + 0.5)
        )


def test_saved_model_summary_matches_reported_metrics(result):
    reported_accuracy = (
        result("component_models").groupby("component")["accuracy"].first()
    )
    summary = result("saved_model_summary").set_index("model_name")
    assert (
        summary.query("experiment == 'components'")["accuracy"].to_dict()
        == reported_accuracy.to_dict()
    )
    assert summary.loc["meta"].set_index("model_version")["is_latest"].to_dict() == {
        1: False,
        2: True,
    }
    assert summary.loc["borrower_clusters", "is_latest"]


def test_behaviour_factors_reconcile_with_component_scores(result):
    factors = result("behaviour_factors").merge(
        result("component_models"), on=["component", "feature"]
    )
    scores = result("component_scores").set_index("user_id")
    assert factors.groupby("user_id").size().to_dict() == dict.fromkeys(
        scores.index, 30
    )
    assert np.allclose(
        factors["attribution"],
        factors.eval("coefficient * (feature_value - training_mean)"),
    )
    for (user_id, component), group in factors.groupby(["user_id", "component"]):
        probability = 1 / (
            1 + np.exp(-group["base_value"].iloc[0] - group["attribution"].sum())
        )
        expected_score = np.floor(probability * group["max_score"].iloc[0] + 0.5)
        assert {expected_score, *group["component_score"]} == {
            scores.loc[user_id, f"{component}_score"]
        }
    training_factors = factors[
        factors["user_id"].isin(scores.dropna().query("not held_out").index)
    ]
    assert np.allclose(training_factors.groupby("feature")["attribution"].mean(), 0)
    ranked = factors.assign(order=-factors["attribution"].abs()).sort_values(
        ["order", "feature"]
    )
    assert (ranked.groupby("user_id").cumcount() + 1 == ranked["factor_rank"]).all()


def test_link_id_actions_are_not_recommended_when_flag_is_true_or_null(result, folder):
    recommendations = result("improvement_actions").merge(
        run_sql(folder, features_sql.BUILD_FEATURE_STORE).df(), on="user_id"
    )
    assert len(recommendations) > 0
    for action, flag in [
        ("link_tax_id", "pan_verified_flag"),
        ("link_national_id", "aadhaar_linked_flag"),
    ]:
        assert set(recommendations[recommendations["action"] == action][flag]) <= {
            False
        }


def test_attribution_queries_are_consistent_with_meta_model_predictions(result):
    attributions = result("score_attributions")
    probabilities = (
        result("meta_model_predictions")
        .set_index("user_id")["probability_v2"]
        .sort_index()
    )
    log_odds = (
        attributions.groupby("user_id")["attribution"].sum()
        + attributions["base_value"].iloc[0]
    )
    assert log_odds.to_dict() == pytest.approx(
        np.log(probabilities / (1 - probabilities)).to_dict()
    )

    abs_attributions = attributions["attribution"].abs()
    importance = result("attribution_importance").set_index("feature")[
        "mean_abs_attribution"
    ]
    assert importance.to_dict() == pytest.approx(
        abs_attributions.groupby(attributions["feature"]).mean().to_dict(), abs=1e-6
    )
    top_attributions = (
        result("top_factors")
        .query("factor_rank == 1")
        .set_index("user_id")["attribution"]
        .abs()
    )
    assert (
        top_attributions.to_dict()
        == abs_attributions.groupby(attributions["user_id"]).max().to_dict()
    )


def test_approximate_search_covers_every_question_and_never_outscores_exact_search(
    result, folder
):
    exact_hits = run_sql(folder, lessons_sql.RETRIEVE_TOP_CHUNKS).df()
    joined = exact_hits.merge(
        result("retrieve_top_chunks_probed"),
        on=["utterance_id", "hit_rank"],
        how="outer",
    )
    assert (joined["similarity_score_y"] <= joined["similarity_score_x"] + 1e-12).all()


def test_search_by_text_returns_hits_only_for_literacy_intents(result, folder):
    intents = run_sql(folder, assistant_sql.CLASSIFY_INTENT).df()
    literacy_ids = intents[intents["intent"].str.startswith("literacy_")][
        "utterance_id"
    ]
    hits = result("retrieve_by_text")
    assert set() < set(hits["utterance_id"]) <= set(literacy_ids)
    assert (
        hits["hit_rank"].max() == 3
        and hits["similarity_score"].between(0, 1, "right").all()
    )


def test_answers_use_only_words_from_retrieved_context(result, folder):
    prompts = run_sql(folder, lessons_sql.BUILD_PROMPTS).df()
    answers = result("compose_lesson_answers").merge(
        prompts, on=["utterance_id", "question"]
    )
    assert len(answers) == len(prompts)
    for answer, context in zip(answers["answer"], answers["context"], strict=True):
        body = (
            ""
            if answer == tutoring.FALLBACK_ANSWER
            else answer.split(tutoring.ANSWER_TIP_PREFIX)[0]
        )
        assert set(body.replace(".", " ").split()) <= set(
            context.replace(".", " ").split()
        )


def test_localization_preserves_all_messages_and_supplied_translations(result, folder):
    messages = run_sql(
        folder, "SELECT DISTINCT utterance_id, english_text AS supplied FROM utterances"
    ).df()
    replies = result("localize_replies").merge(
        messages, on="utterance_id", how="outer", validate="one_to_one"
    )
    assert replies["local_reply"].notna().all()
    assert (
        replies["english_text"].isna()
        == (replies["translation_source"] == "untranslated")
    ).all()
    assert replies.dropna().eval("english_text == supplied").all()


@pytest.mark.parametrize(
    ("defaulted", "band"), [(False, "Excellent"), (True, "Insufficient Data")]
)
def test_training_handles_single_borrower_without_segment_or_activity(
    spark, tmp_path, defaulted, band
):
    borrower = {"user_id": "a", "segment": None, "default_flag": defaulted}
    data_dir = write_tables(
        tmp_path, {table: [] for table in SCHEMAS} | {"user_profiles": [borrower]}
    )
    (score,) = QUERIES["score_with_saved_models"](
        spark, data_dir, boosting=Boosting(trees=2)
    ).collect()
    assert (score["score_band"], score["confidence"]) == (band, "Low")


@pytest.mark.parametrize("name", [*TEXT_QUERIES, "embed_texts"])
def test_text_queries_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert (
        QUERIES[name](
            spark, write_tables(tmp_path, {table: [] for table in SCHEMAS})
        ).collect()
        == []
    )

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.building import make_input_df
from tests.comparing import assert_same_rows, index_by_key, column, pairwise_auc
from thinfile import policy
from thinfile.models import actions, attribution, cells, clusters, components, meta
from thinfile.models.scorer import RELEASE_MODEL_NAME, Scorer
from thinfile.models.training_data import is_holdout, is_training, with_label_and_split
from thinfile.operators.evaluation import compare_saved_models
from thinfile.operators.scoring import with_segment_weighted_score
from thinfile.plans import training
from thinfile.session import checkpoint
from thinfile.sources.warehouse import Warehouse

FAST_BOOSTING = meta.Boosting(trees=4)
NUM_BORROWERS = 1500


@pytest.fixture(scope="module")
def features(spark):
    """Generate synthetic borrowers with features on very different scales, driven by one latent reliability factor."""
    rng = np.random.default_rng(11)
    reliability = rng.normal(size=NUM_BORROWERS)
    pdf = pd.DataFrame(
        {
            "user_id": [f"U{i}" for i in range(NUM_BORROWERS)],
            "segment": rng.choice([*policy.SEGMENTS, "", None], NUM_BORROWERS),
            "data_completeness": 0.8,
            **{
                name: (reliability + rng.normal(scale=3, size=NUM_BORROWERS))
                * 10.0 ** (i % 4 - 1)
                for i, name in enumerate(components.MODEL_INPUTS)
            },
        }
    )
    pdf["pan_verified_flag"] = pdf["pan_verified_flag"] > 0
    pdf["seasonal_stability"] = 0.3
    pdf.loc[::7, "account_age_months"] = None
    default_probability = 1 / (
        1 + np.exp(1.5 + 2 * reliability - 2 * (pdf["segment"] == "gig_worker"))
    )
    pdf["default_flag"] = (
        (rng.random(NUM_BORROWERS) < default_probability)
        .astype("boolean")
        .mask(pdf.index % 19 == 0)
    )
    return checkpoint(spark.createDataFrame(pa.Table.from_pandas(pdf)))


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("models"))).models


@pytest.fixture(scope="module")
def scorer(registry, features):
    return training.train_models(registry, features, FAST_BOOSTING)


@pytest.fixture(scope="module")
def component_scores(features, scorer):
    return checkpoint(
        components.with_component_scores(
            with_label_and_split(features), scorer.components
        )
    )


def test_holdout_split_is_20_percent_and_depends_on_seed(spark):
    users_df = spark.range(20_000).select(F.col("id").cast("string").alias("user_id"))
    fractions_df = users_df.agg(
        F.avg(is_holdout().cast("int")),
        F.avg((is_holdout() & is_holdout(seed=1)).cast("int")),
    )
    assert tuple(fractions_df.first()) == pytest.approx((0.2, 0.04), abs=0.01)


def test_segments_are_indexed_by_frequency_then_code_point(spark):
    train_segments = ["b", "b", "\U0001f600", "Ａ", "", None]
    indexer = meta.fit_segment_indexer(
        make_input_df(spark, "user_profiles", segment=train_segments)
    )
    test_df = make_input_df(
        spark,
        "user_profiles",
        age=list(range(6)),
        segment=[*train_segments[1:], "unseen"],
    )
    assert column(indexer.transform(test_df), "segment_idx", order="age") == [
        0,
        3,
        2,
        1,
        4,
        4,
    ]


def fit_reference_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the component models' L2-regularised log loss using Newton's method.

    Return the coefficients followed by the intercept.
    """
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([*(0.01 * inputs.var(axis=0, ddof=1)), 0])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (probabilities * (1 - probabilities)) @ design / len(labels)
            + penalty,
            gradient,
        )
    return weights


@pytest.mark.parametrize(
    "component", policy.COMPONENTS, ids=lambda component: component.name
)
def test_component_model_matches_reference_fit_on_training_set(
    component_scores, scorer, registry, component
):
    borrowers_pdf = component_scores.toArrow().to_pandas()
    model = scorer.components[component]
    coefficients = dict(zip(component.features, model.coefficients, strict=True))
    assert coefficients.pop("seasonal_stability", 0) == 0
    inputs = borrowers_pdf[list(coefficients)].astype(float).fillna(0).to_numpy()
    labels = borrowers_pdf["label"].to_numpy()
    held_out = borrowers_pdf["held_out"].to_numpy()
    train_mask = ~np.isnan(labels) & ~held_out
    test_mask = ~np.isnan(labels) & held_out
    expected_weights = fit_reference_logistic(inputs[train_mask], labels[train_mask])
    assert [*coefficients.values(), model.intercept] == pytest.approx(
        expected_weights, rel=1e-3
    )

    probabilities = 1 / (
        1 + np.exp(-inputs @ expected_weights[:-1] - expected_weights[-1])
    )
    assert (
        np.abs(
            borrowers_pdf[component.column] - probabilities * component.max_score
        ).max()
        < 0.51
    )
    auc = pairwise_auc(labels[test_mask], probabilities[test_mask])
    accuracy = np.mean((probabilities[test_mask] > 0.5) == labels[test_mask])
    assert registry.card(component.name).metrics == pytest.approx(
        {"auc": auc, "accuracy": accuracy}, abs=2e-4
    )


def test_models_do_not_depend_on_holdout_labels_or_row_order(features, scorer):
    flipped_df = features.withColumn(
        "default_flag", F.col("default_flag") != is_holdout()
    )
    labelled_df = with_label_and_split(flipped_df.repartition(3, "savings_ratio"))
    component_models = components.fit_component_models(labelled_df)
    scores_df = components.with_component_scores(labelled_df, component_models)
    (meta_model,) = meta.fit_meta_models(
        scores_df, [meta.INPUTS_WITH_LITERACY], FAST_BOOSTING
    )
    assert_same_rows(
        Scorer(component_models, meta_model).score(features), scorer.score(features)
    )


def test_meta_model_supports_high_cardinality_segments(component_scores):
    high_cardinality_df = component_scores.withColumn(
        "segment", F.pmod(F.hash("user_id"), F.lit(90)).cast("string")
    )
    (model,) = meta.fit_meta_models(
        high_cardinality_df, [meta.INPUTS_WITHOUT_LITERACY], meta.Boosting(trees=1)
    )
    assert (
        model.with_probability(component_scores).where("meta_probability > 0").count()
        == NUM_BORROWERS
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate enough synthetic borrowers that fitting spans several partitions and triggers MLlib's sampling."""

    def pseudo_random_int(salt: str):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(100))

    columns = {
        name: pseudo_random_int(name)
        for name in (*policy.COMPONENT_COLUMNS, *clusters.CLUSTER_FEATURES)
    }
    columns |= {
        "user_id": F.col("id").cast("string"),
        "segment": (pseudo_random_int("segment") % 5).cast("string"),
        "embedding": F.array(*(pseudo_random_int(axis) - 49.5 for axis in "xyz")),
        "default_flag": pseudo_random_int(policy.PAYMENT.column)
        + pseudo_random_int(policy.ASSETS.column)
        < pseudo_random_int("luck"),
    }
    return checkpoint(with_label_and_split(spark.range(80_000).withColumns(columns)))


def test_models_do_not_depend_on_parallelism(crowd, monkeypatch):
    def fit_with_parallelism(num_cores: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        borrowers_df = crowd.repartition(num_cores)
        (model,) = meta.fit_meta_models(
            borrowers_df, [meta.INPUTS_WITHOUT_LITERACY], meta.Boosting(trees=2)
        )
        probabilities = column(
            model.with_probability(crowd.where("id < 500")),
            "meta_probability",
            order="id",
        )
        centroids = clusters.fit_clusters(borrowers_df).stages[-1].clusterCenters()
        return np.concatenate(
            [probabilities, *centroids, *cells.fit_centroids(borrowers_df, "user_id")]
        )

    assert fit_with_parallelism(2) == pytest.approx(fit_with_parallelism(7), abs=1e-9)


def test_invalid_segments_do_not_change_numeric_bin_edges(crowd):
    noisy_df = crowd.withColumn(
        "segment",
        F.when(F.col("id") < 200, F.col("user_id")).otherwise(F.col("segment")),
    )
    fitted_models = (
        meta.fit_meta_models(df, [policy.COMPONENT_COLUMNS], meta.Boosting(trees=2))
        for df in (crowd, noisy_df)
    )
    (clean_model,), (noisy_model,) = fitted_models
    assert (
        len(noisy_model.segments.labels) > 100 and noisy_model.cuts == clean_model.cuts
    )
    assert_same_rows(
        *(
            model.with_probability(crowd.where("id < 500")).drop("embedding")
            for model in (clean_model, noisy_model)
        )
    )


def test_fitting_without_labels_raises_value_error(features):
    with pytest.raises(ValueError, match="no rows"):
        components.fit_component_models(
            with_label_and_split(features.where("default_flag IS NULL"))
        )


def test_scores_every_borrower_and_meets_holdout_auc_threshold(features, scorer):
    labels_df = with_label_and_split(features).select("user_id", "label", "held_out")
    scores_pdf = scorer.score(features).join(labels_df, "user_id").toArrow().to_pandas()
    assert len(scores_pdf) == NUM_BORROWERS
    assert scores_pdf["credit_score"].between(0, 900).all()
    holdout_pdf = scores_pdf[scores_pdf["held_out"]]
    assert pairwise_auc(holdout_pdf["label"], holdout_pdf["credit_score"]) > 0.75
    assert components.filter_complete_inputs(
        features
    ).count() == NUM_BORROWERS - math.ceil(NUM_BORROWERS / 7)


def test_reloaded_models_produce_same_scores_regardless_of_batch(
    features, scorer, registry
):
    applicants_df = features.withColumn(
        "segment", F.coalesce("segment", F.lit("never seen"))
    ).drop("default_flag")
    all_scores = index_by_key(scorer.score(applicants_df))
    subset_scores = index_by_key(
        Scorer.load(registry).score(applicants_df.where("savings_ratio > 1"))
    )
    assert 0 < len(subset_scores) < NUM_BORROWERS
    assert subset_scores == {user_id: all_scores[user_id] for user_id in subset_scores}


def test_training_registers_every_model_and_one_release(scorer, registry):
    baseline_card = registry.card("meta", 1)
    full_card = registry.card("meta", 2)
    added_inputs = set(full_card.parameters["inputs"]) - set(
        baseline_card.parameters["inputs"]
    )
    assert added_inputs == {policy.AWARENESS.column, "data_completeness"}
    assert full_card.metrics["auc_gain"] == pytest.approx(
        full_card.metrics["auc"] - baseline_card.metrics["auc"]
    )
    assert {f"attribution_{name}" for name in scorer.meta.inputs} < set(
        full_card.metrics
    )
    assert (
        sum(registry.card(training.CLUSTER_MODEL_NAME).metrics.values())
        == NUM_BORROWERS
    )
    assert registry.card(RELEASE_MODEL_NAME).parameters["meta"] == 2
    summary_df = compare_saved_models(registry.cards(), ["auc"]).where(
        "experiment = 'meta'"
    )
    expected = [
        ("meta", "meta", 1, baseline_card.metrics["auc"], 2, False),
        ("meta", "meta", 2, full_card.metrics["auc"], 2, True),
    ]
    assert_same_rows(summary_df, expected)


def test_action_gain_matches_actual_change_in_weighted_score(features, scorer):
    def compute_weighted_scores(borrowers_df):
        return index_by_key(
            with_segment_weighted_score(
                components.with_component_scores(borrowers_df, scorer.components)
            )
        )

    before = compute_weighted_scores(features)
    after = compute_weighted_scores(
        features.withColumn("pan_verified_flag", F.lit(True))
    )
    actions_pdf = (
        actions.improvement_actions(features, scorer.components).toArrow().to_pandas()
    )
    link_tax_id_pdf = actions_pdf[actions_pdf["action"] == "link_tax_id"]
    assert len(link_tax_id_pdf) > 100
    for user_id, gain in zip(
        link_tax_id_pdf["user_id"], link_tax_id_pdf["weighted_score_gain"], strict=True
    ):
        assert not before[user_id]["pan_verified_flag"]
        # Allow for rounding: component scores are integers, and one asset point adds up to 1.8 to the weighted score.
        assert gain == pytest.approx(
            after[user_id]["weighted_score"] - before[user_id]["weighted_score"],
            abs=2.3,
        )
    ranked_gains = actions_pdf.sort_values("action_rank").groupby("user_id")[
        "weighted_score_gain"
    ]
    assert ranked_gains.size().max() == 3
    assert ranked_gains.is_monotonic_decreasing.all()
    assert actions_pdf["weighted_score_gain"].min() >= 1


def test_clustering_recovers_known_groups_regardless_of_feature_scale_and_row_order(
    spark,
):
    rng = np.random.default_rng(5)
    group_ids = np.arange(500) % 5
    values = (
        np.eye(5, 7)[group_ids]
        + rng.normal(scale=0.02, size=(500, 7)) * (np.arange(7) < 5)
    ) * 10.0 ** np.arange(7)
    pdf = pd.DataFrame(values, columns=clusters.CLUSTER_FEATURES).assign(
        user_id=[f"U{i}" for i in range(500)],
        segment=[f"group {group_id}" for group_id in group_ids],
    )
    borrowers_df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    clustered_df = clusters.with_cluster(
        borrowers_df, clusters.fit_clusters(borrowers_df)
    )
    assert [
        tuple(row)[2:] for row in clusters.cluster_profile(clustered_df).collect()
    ] == [(100, 100, 1)] * 5
    assert_same_rows(
        clusters.with_cluster(
            borrowers_df, clusters.fit_clusters(borrowers_df.repartition(3))
        ),
        clustered_df,
    )


@pytest.fixture(scope="module")
def explained(component_scores, scorer):
    return checkpoint(attribution.explain_predictions(component_scores, scorer.meta))


def test_attributions_sum_to_log_odds(explained, component_scores):
    rows = index_by_key(explained)
    log_odds = {
        user_id: math.log(row["probability"] / (1 - row["probability"]))
        for user_id, row in rows.items()
    }
    assert len(rows) == NUM_BORROWERS
    for user_id, row in rows.items():
        factors = dict(row["factors"])
        assert row["base_value"] + sum(factors.values()) == pytest.approx(
            log_odds[user_id], abs=1e-9
        )
        assert factors["data_completeness"] == 0, "no tree can use a constant"
    training_rows = index_by_key(component_scores.where(is_training()))
    assert rows["U1"]["base_value"] == pytest.approx(
        np.mean([log_odds[user_id] for user_id in training_rows])
    )


def test_attributions_equal_shapley_values_over_all_coalitions(
    spark, explained, component_scores, scorer, tmp_path
):
    scorer.meta.trees.save(str(tmp_path / "trees"))
    nodes = {
        (tree_id, node["id"]): node
        for tree_id, node in spark.read.parquet(
            str(tmp_path / "trees" / "data")
        ).collect()
    }

    def compute_expectation(tree_id, node, known_features):
        if node["leftChild"] < 0:
            return node["prediction"]
        left = nodes[tree_id, node["leftChild"]]
        right = nodes[tree_id, node["rightChild"]]
        feature_index, split_values, num_categories = node["split"]
        if feature_index not in known_features:
            weighted_sum = sum(
                child["rawCount"] * compute_expectation(tree_id, child, known_features)
                for child in (left, right)
            )
            return weighted_sum / node["rawCount"]
        goes_left = (
            known_features[feature_index] in split_values
            if num_categories >= 0
            else known_features[feature_index] <= split_values[0]
        )
        return compute_expectation(
            tree_id, left if goes_left else right, known_features
        )

    weights = scorer.meta.trees.treeWeights
    segments = scorer.meta.segments.labels
    num_features = len(scorer.meta.inputs)
    coalitions = [
        frozenset(coalition)
        for size in range(num_features + 1)
        for coalition in combinations(range(num_features), size)
    ]
    actual = index_by_key(explained)
    for borrower in component_scores.dropDuplicates(["segment"]).collect():
        encoded_features = {
            name: np.searchsorted(bin_edges, borrower[name])
            for name, bin_edges in scorer.meta.cuts.items()
        }
        encoded_features["segment"] = [*segments, None].index(borrower["segment"])
        inputs = [encoded_features[name] for name in scorer.meta.inputs]
        coalition_values = {
            coalition: sum(
                2
                * weight
                * compute_expectation(
                    tree_id, nodes[tree_id, 0], {i: inputs[i] for i in coalition}
                )
                for tree_id, weight in enumerate(weights)
            )
            for coalition in coalitions
        }
        shapley_values = [
            sum(
                (coalition_values[coalition | {i}] - coalition_values[coalition])
                / (num_features * math.comb(num_features - 1, len(coalition)))
                for coalition in coalitions
                if i not in coalition
            )
            for i in range(num_features)
        ]
        assert [
            value for _, value in actual[borrower["user_id"]]["factors"]
        ] == pytest.approx(shapley_values, abs=1e-10)
        assert dict(actual[borrower["user_id"]]["factors"])["segment"] != 0


def test_grouped_leaves_match_per_leaf_values_with_fewer_lookups(spark, scorer):
    leaves = attribution.read_leaves(spark, scorer.meta.trees)
    rng = np.random.default_rng(0)
    bins = [rng.integers(len(edges), size=500) for edges in leaves.edges]
    bitmasks = sum(
        passes[:, bin_indices] * 2**i
        for i, (passes, bin_indices) in enumerate(zip(leaves.passes, bins, strict=True))
    )
    expected = sum(
        table[bitmask]
        for table, bitmask in zip(leaves.shapley_tables(), bitmasks, strict=True)
    )
    inputs = np.column_stack(
        [
            edges[bin_indices]
            for edges, bin_indices in zip(leaves.edges, bins, strict=True)
        ]
    )
    lookups = leaves.lookups(leaves.runs())
    assert len(lookups) < len(leaves.values) / 5
    assert leaves.explain(inputs, lookups) == pytest.approx(expected, abs=1e-12)


def test_attribution_partition_count_scales_with_rows_and_never_decreases(
    component_scores, scorer, monkeypatch
):
    monkeypatch.setattr(attribution, "ROWS_PER_TASK", 100)
    for input_partitions, expected_partitions in [(2, 15), (40, 40)]:
        scores_df = component_scores.repartition(input_partitions)
        assert (
            attribution.explain_predictions(
                scores_df, scorer.meta
            ).rdd.getNumPartitions()
            == expected_partitions
        )


def test_importance_and_top_factors_match_attributions(explained):
    attributions_pdf = (
        attribution.explode_attributions(explained)
        .toArrow()
        .to_pandas()
        .assign(size=lambda pdf: pdf["attribution"].abs())
    )
    means = (
        attributions_pdf.groupby("feature")["size"]
        .mean()
        .round(6)
        .sort_values(ascending=False)
    )
    assert_same_rows(
        attribution.attribution_importance(explained),
        [
            (feature, float(mean), NUM_BORROWERS, rank)
            for rank, (feature, mean) in enumerate(means.items(), 1)
        ],
    )
    top_pdf = (
        attributions_pdf.sort_values(["size", "feature"], ascending=[False, True])
        .groupby("user_id")
        .head(4)
    )
    top_pdf = top_pdf.assign(
        rank=top_pdf.groupby("user_id").cumcount() + 1,
        negative=top_pdf["attribution"] < 0,
    )
    expected = top_pdf[
        ["user_id", "rank", "feature", "attribution", "negative"]
    ].itertuples(index=False)
    assert_same_rows(attribution.top_factors(explained), list(expected))

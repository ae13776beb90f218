import numpy as np
import pytest

from tests.comparing import index_by_key, pairwise_auc
from thinfile.operators import evaluation
from thinfile.session import create_small_df

SCHEMA = "model string, label int, probability double"


@pytest.fixture(scope="module")
def samples():
    """Return labels and per-model probabilities covering well-spread, tied, tightly clustered and inverted predictions."""
    rng = np.random.default_rng(3)
    labels = (rng.random(6000) < 0.8).astype(int)
    base_probabilities = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    probabilities_by_model = {
        "spread": base_probabilities,
        "tied": base_probabilities.round(1),
        "crowded": 0.999 + base_probabilities * 1e-9,
        "mostly one value": np.where(rng.random(6000) < 0.6, 0.5, base_probabilities),
        "backwards": 1 - base_probabilities,
    }
    return labels, probabilities_by_model


def make_predictions_df(spark, samples):
    labels, probabilities_by_model = samples
    rows = [
        (model, *pair)
        for model, probabilities in probabilities_by_model.items()
        for pair in zip(labels.tolist(), probabilities.tolist(), strict=True)
    ]
    rows_with_nulls = [
        ("spread", None, 0.1),
        ("spread", 1, None),
        ("unlabelled", None, 0.3),
    ]
    return create_small_df(
        spark, [*rows, *rows_with_nulls, ("one class", 1, 0.9)], SCHEMA
    ).repartition(5)


def test_exact_metrics_match_pairwise_reference_across_many_partitions(spark, samples):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    metrics = index_by_key(
        evaluation.compute_classification_metrics(
            make_predictions_df(session, samples), ["model"]
        ),
        "model",
    )
    labels, probabilities_by_model = samples
    for model, probabilities in probabilities_by_model.items():
        assert metrics[model]["evaluated_count"] == len(labels)
        assert metrics[model]["auc"] == pytest.approx(
            pairwise_auc(labels, probabilities), abs=5e-5
        )
        assert metrics[model]["accuracy"] == pytest.approx(
            np.mean((probabilities > 0.5) == labels), abs=5e-5
        )
    assert tuple(metrics["one class"])[1:] == (1, None, 1.0)
    assert tuple(metrics["unlabelled"])[1:] == (0, None, None)


@pytest.mark.parametrize("error", [0.005, 0.05])
def test_approximate_auc_is_within_error_bound(spark, samples, error):
    estimates = index_by_key(
        evaluation.approximate_auc(
            make_predictions_df(spark, samples), ["model"], error
        ),
        "model",
    )
    labels, probabilities_by_model = samples
    for model, probabilities in probabilities_by_model.items():
        assert tuple(estimates[model])[1:3] == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert estimates[model]["auc_estimate"] == pytest.approx(
            pairwise_auc(labels, probabilities), abs=error
        )
    assert tuple(estimates["one class"])[1:] == (1, 0, None)
    assert tuple(estimates["unlabelled"])[1:] == (0, 0, None)

"""Test co-training on documents with held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, pairwise_auc
from tests.llm.corpora import documents, load_texts_by_id, with_extra_columns
from thinfile.llm import queries
from thinfile.llm.cotraining import CoTrainingConfig, exchange_labels, score_quality
from thinfile.session import create_small_df


def test_held_out_documents_get_accurate_and_calibrated_scores(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    is_train = F.col("doc_id") % 2 == 0
    scores = score_quality(
        queries.read_documents(spark, sf_dir),
        labels.where(is_train),
        ["source", "lang"],
    )
    held_out = scores.join(labels.where(~is_train), "doc_id").toPandas()
    assert (held_out["kept"] == held_out["label"]).mean() > 0.97
    assert ((held_out["quality_score"] - held_out["label"]) ** 2).mean() < 0.02
    assert (
        min(
            pairwise_auc(held_out["label"], held_out[score_col])
            for score_col in ("text_score", "page_score")
        )
        > 0.95
    )


def test_text_view_learns_unseen_words_from_page_view_pseudo_labels(spark):
    rng = random.Random(0)

    def make_page(doc_id: int) -> tuple:
        word_prefix = f"{'ab'[doc_id % 2]}{'old' if doc_id < 200 else 'new'}"
        source = (
            ("spam.example", "news.example")[doc_id % 2]
            if doc_id < 500
            else "unknown.example"
        )
        return (
            doc_id,
            " ".join(
                f"{word_prefix}{number}" for number in rng.sample(range(10, 60), 30)
            ),
            source,
        )

    docs = create_small_df(
        spark,
        [make_page(doc_id) for doc_id in range(540)],
        "doc_id long, text string, source string",
    )
    labels = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], "doc_id long, label int"
    )

    def compute_accuracy(rounds: int) -> float:
        scores = score_quality(
            docs, labels, ["source"], CoTrainingConfig(rounds, confidence=0.9)
        ).where("doc_id >= 500")
        return np.mean([row["kept"] == row["doc_id"] % 2 for row in scores.collect()])

    assert compute_accuracy(0) < 0.75 and compute_accuracy(1) == 1


def test_exchanges_only_confident_non_conflicting_labels():
    log_odds = np.array([[9.0, -9.0], [5.0, 0.0], [1.0, -5.0], [5.0, -8.0], [1.0, 1.0]])
    pseudo_labels = exchange_labels(
        np.array([0, -1, -1, -1, -1]), log_odds, confidence=0.98
    )
    assert pseudo_labels.tolist() == [[0, 0], [-1, 1], [0, -1], [0, -1], [-1, -1]]


def test_scores_every_document(spark, corpus):
    rows = queries.quality_scores(spark, corpus).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(
        load_texts_by_id(spark, corpus)
    )
    assert all(0 <= row["quality_score"] <= 1 for row in rows)


def test_scores_default_to_half_when_a_class_is_missing(spark):
    docs = with_extra_columns(
        documents(spark, [(None, None), (1, "a"), (1, "a"), (2, ""), (3, "b")]),
        "label",
        "page",
        "kept",
    )
    labels = create_small_df(
        spark, [(1, 1), (2, None), (3, 0), (3, 1), (None, 0)], "doc_id long, label int"
    )
    scores = score_quality(docs, labels, ["page"], CoTrainingConfig(rounds=1))
    assert_same_rows(
        scores, [(doc_id, 0.5, 0.5, 0.5, True) for doc_id in (None, 1, 1, 2, 3)]
    )
    assert (
        score_quality(
            documents(spark, []), labels, training=CoTrainingConfig(rounds=1)
        ).collect()
        == []
    )

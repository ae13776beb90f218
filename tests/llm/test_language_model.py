"""Test the unigram and PPM models against reference implementations that score one symbol at a time."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, index_by_key
from tests.llm.brute_force import ReferencePPM, tokenize_lowercase
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import queries
from thinfile.llm.language_model import score_texts


def assert_scores_match_reference(
    rows_by_id: dict, texts: dict, train_ids: set, order: int
) -> None:
    tokens_by_id = {
        doc_id: [*tokenize_lowercase(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_id[doc_id])
    ppm = ReferencePPM([texts[doc_id] for doc_id in train_ids], order)
    total = counts.total()
    assert rows_by_id.keys() == texts.keys()
    for doc_id, tokens in tokens_by_id.items():
        unigram_log_prob = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert rows_by_id[doc_id][1:5] == (
            doc_id not in train_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert rows_by_id[doc_id][5:7] == pytest.approx(
            (unigram_log_prob, ppm.score(texts[doc_id])), rel=1e-9
        )


def test_corpus_scores_match_reference(spark, corpus):
    texts = load_texts_by_id(spark, corpus)
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert_scores_match_reference(
        index_by_key(queries.language_model_scores(spark, corpus), "doc_id"),
        texts,
        train_ids,
        4,
    )


@pytest.mark.parametrize("order", [0, 6])
def test_scores_match_reference_when_most_events_are_joined(spark, order):
    texts = dict(
        enumerate(
            [generate_text(seed % 15, 30 + seed) for seed in range(24)]
            + EDGE_CASE_TEXTS
        )
    )
    scores = score_texts(
        documents(spark, texts.items()), F.col("doc_id") < 12, order, frequent=5
    )
    assert_scores_match_reference(
        index_by_key(scores, "doc_id"), texts, set(range(12)), order
    )


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zb", b"zz"])
def test_ppm_probabilities_sum_to_one_with_exclusion(context):
    ppm = ReferencePPM(["abracadabra"], order=2)
    assert sum(ppm.chance(context, symbol) for symbol in range(256)) == pytest.approx(1)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    docs = with_extra_columns(
        documents(spark, [(None, None), (1, "ab"), (1, "ab")]), "row", "trains", "score"
    )
    scores = score_texts(docs, F.lit(None).cast("boolean"), order=1).drop("score")
    assert_same_rows(
        scores, [(None, True, 1, 0, 0, 0.0, 8.0)] + [(1, True, 2, 0, 0, 0.0, 8.0)] * 2
    )
    assert score_texts(documents(spark, []), F.lit(True), order=1).collect() == []

import json
import re
from collections import Counter

import numpy as np
import pytest

from tests.building import table, make_input_df
from tests.comparing import assert_same_rows, index_by_key, column, get_physical_plan
from thinfile.models import answers, embedding, word_search
from thinfile.operators import catalogue, quizzes, tutoring

# The lesson texts and questions in this module are synthetic test data.
TEXTS = [
    "A loan has a tenure. Interest is the price of a loan. Compare the interest of two lenders.",
    "Savings cover bad months. Save a little every week",
    "A budget lists spending.\n Track 100% of {it} . ",
]
EMBEDDINGS = [[1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]


@pytest.fixture(scope="module")
def chunks(spark):
    passages = [
        {"text": text, "embedding": vector}
        for text, vector in zip(TEXTS, EMBEDDINGS, strict=True)
    ]
    return catalogue.lesson_chunks(
        table(spark, "lesson_modules", [{"chunks": [*passages, None]}])
    )


@pytest.fixture(scope="module")
def questions(spark):
    return make_input_df(
        spark,
        "utterances",
        utterance_id=[1, 1, 2, 3, 4],
        embedding=[[1.0, 0.0], [1.0, 0.0], [-1.0, -1.0], [0.0, 0.0], None],
        text=["what is the price or tenure of a loan?"] * 2
        + ["%s savings budget", "zero", "no question"],
        literacy_level=["low", "low", "expert", None, None],
    )


def test_quiz_bank_options_round_trip_through_json(spark):
    options = ['a "quoted" one', None, "₹ 5\n"]
    quiz_bank_df = catalogue.quiz_bank(
        table(spark, "lesson_modules", [{"quiz": [{"options": options}, None]}])
    )
    first, second = column(quiz_bank_df, "options", order="quiz_id")
    assert (json.loads(first), second) == (options, None)


def test_quiz_sheets_are_graded_by_position_and_scores_are_truncated(spark):
    quiz = [{"answer": answer} for answer in (0, 1, 2)]
    modules_df = table(spark, "lesson_modules", [{"quiz": quiz}, {"module_id": "N"}])
    sheets_df = make_input_df(
        spark,
        "quiz_sheets",
        sheet_id=[1, 1, 2, 3, 4, 5],
        module_id=["M", "M", "M", "M", "N", "m"],
        answers=[[0, 1, None], [0, 1, None], [1, 2, 0, 0], None, [0], [0, 1, 2]],
    )
    failed_rows = [(sheet_id, "graded", 0, False) for sheet_id in (2, 3, 4)]
    assert_same_rows(
        quizzes.grade_quizzes(sheets_df, modules_df).select(
            "sheet_id", "status", "quiz_score", "completion_flag"
        ),
        [(1, "graded", 66, True), *failed_rows, (5, "unknown_module", None, None)],
    )
    assert_same_rows(
        quizzes.module_progress(sheets_df, modules_df),
        [("u", "M", "completed", 1, 0.5), ("u", "N", "available", 1, 0.5)],
    )


def test_prompts_contain_guidance_context_and_question_verbatim(questions, chunks):
    prompts = index_by_key(
        tutoring.build_prompts(questions, chunks, dimension=2), "utterance_id"
    )
    assert {utterance_id: row["level"] for utterance_id, row in prompts.items()} == {
        1: "low",
        2: "medium",
    }
    assert prompts[1]["context"] == "\n\n".join(TEXTS)
    for row in prompts.values():
        parts = (tutoring.LEVEL_GUIDANCE[row["level"]], row["context"], row["question"])
        offsets = [row["prompt"].index(part) for part in parts]
        assert offsets == sorted(offsets)


def test_extractive_answers(questions, chunks):
    results = index_by_key(
        tutoring.build_extractive_answers(questions, chunks, dimension=2),
        "utterance_id",
    )
    assert set(results) == {1, 2, 3}
    assert (results[1]["passage"], results[1]["tip"]) == (
        TEXTS[0],
        "Track 100% of {it}",
    )
    assert results[1]["answer"].index(TEXTS[0]) < results[1]["answer"].index(
        "Track 100%"
    )
    assert (results[2]["chunk_ids"][-1], results[2]["tip"]) == (
        "M_chunk_01",
        "Savings cover bad months",
    )
    assert tuple(results[3])[1:] == ([], None, None, tutoring.FALLBACK_ANSWER)


def test_composed_answer_contains_top_ranked_sentences_and_tip(questions, chunks):
    results = index_by_key(
        answers.compose_answers(questions, chunks, dimension=2), "utterance_id"
    )
    body, tip = results[1]["answer"].split(tutoring.ANSWER_TIP_PREFIX)
    assert body == "Interest is the price of a loan. A loan has a tenure."
    assert tip == "Compare the interest of two lenders."
    assert results[2]["answer"].startswith(
        "A budget lists spending. Savings cover bad months."
    )


def test_embeddings_have_unit_norm_and_do_not_truncate_text(spark, chunks):
    padding = "the " * 5000
    texts = [
        f"  {TEXTS[1].upper()}\n",
        "मेरी बचत",
        "7",
        f"{padding}loan",
        f"{padding}budget",
        "?! \U0001f64f",
        "",
        None,
    ]
    utterances_df = make_input_df(
        spark, "utterances", utterance_id=list(range(len(texts))), text=texts
    )
    vectors = dict(
        embedding.embed_texts(chunks, utterances_df)
        .select("source_id", "vector")
        .collect()
    )
    assert {source_id for source_id, vector in vectors.items() if vector is None} == {
        "M_chunk_03",
        "5",
        "6",
        "7",
    }
    for vector in filter(None, vectors.values()):
        assert (len(vector), np.linalg.norm(vector)) == pytest.approx((384, 1))
    assert vectors["0"] == vectors["M_chunk_01"]
    assert vectors["3"] != vectors["4"]


def test_single_document_corpus_yields_nonzero_embedding(spark):
    texts_df = table(spark, "utterances", [{"text": "loan"}])
    assert (
        max(embedding.TextEncoder.fit(texts_df).with_vector(texts_df).first()["vector"])
        == 1
    )


def test_search_by_text_ranks_by_cosine_similarity_of_unhashed_tf_idf(spark, chunks):
    texts = [
        "teach me a budget",
        "explain interest, INTEREST and savings",
        "a loan every week",
        "?",
        "unheard",
        None,
    ]
    passages = [Counter(re.findall(r"\w+", text.lower())) for text in TEXTS]
    doc_freqs = Counter(word for passage in passages for word in passage)

    def compute_unit_tf_idf(term_counts: Counter) -> np.ndarray:
        weights = np.array(
            [
                term_counts[word] * np.log((1 + len(passages)) / doc_freq)
                for word, doc_freq in doc_freqs.items()
            ]
        )
        return weights / (np.linalg.norm(weights) or 1)

    expected = []
    for utterance_id, text in enumerate(texts):
        query_vector = compute_unit_tf_idf(
            Counter(re.findall(r"\w+", (text or "").lower()))
        )
        similarities = {
            f"M_chunk_0{i}": float(query_vector @ compute_unit_tf_idf(passage))
            for i, passage in enumerate(passages)
        }
        top_chunk_ids = sorted(
            filter(similarities.get, similarities), key=similarities.get, reverse=True
        )[:2]
        expected += [
            (utterance_id, rank, chunk_id, similarities[chunk_id])
            for rank, chunk_id in enumerate(top_chunk_ids, 1)
        ]
    queries_df = make_input_df(
        spark, "utterances", utterance_id=list(range(len(texts))), text=texts
    )
    assert len(expected) == 6
    assert_same_rows(word_search.search_by_text(queries_df, chunks, k=2), expected)


@pytest.mark.parametrize("tile_words", [25, word_search.WORDS_PER_TILE])
def test_search_by_text_avoids_pairwise_row_explosion_on_common_words(
    spark, tile_words
):
    chunks_df = spark.range(40).selectExpr(
        "format_string('c%02d', id) AS chunk_id", "concat('the w', id % 20) AS text"
    )
    queries_df = make_input_df(
        spark,
        "utterances",
        utterance_id=list(range(20)),
        text=[f"the w{n}" for n in range(20)],
    )
    common_idf_sq = np.log(41 / 40) ** 2
    rare_idf_sq = np.log(41 / 2) ** 2
    expected = [
        (n, rank, f"c{chunk_index:02d}", similarity)
        for n in range(20)
        for rank, chunk_index, similarity in (
            (1, n, 1.0),
            (2, n + 20, 1.0),
            (3, int(n == 0), float(common_idf_sq / (common_idf_sq + rare_idf_sq))),
        )
    ]
    hits_df = word_search.search_by_text(queries_df, chunks_df, tile_words=tile_words)
    assert not re.search(r"keys=\[utterance_id\S* chunk_id", get_physical_plan(hits_df))
    assert_same_rows(hits_df, expected)


def test_search_by_text_returns_no_rows_for_empty_queries_or_chunks(spark, chunks):
    queries_df = make_input_df(
        spark, "utterances", utterance_id=[1], text=["teach me a budget"]
    )
    assert word_search.search_by_text(queries_df.limit(0), chunks).collect() == []
    assert word_search.search_by_text(queries_df, chunks.limit(0)).collect() == []

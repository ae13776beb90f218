"""Test the effect of each pipeline stage on a small corpus, including edge-case rows."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from thinfile.llm import bpe
from thinfile.llm.scratch import ScratchDir
from thinfile.session import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Thanks for reading this page, and do come back tomorrow, for there is always so much more to read here."

# The password is fake test data.
PAGES = {
    1: f"{generate_text(1, 120)}.",
    2: f"{replace_random_words(generate_text(1, 120), 2, 1)}.",
    3: f"{generate_text(3, 40)} password = made-up-value then.",
    4: f"Home | News | Contact\n{generate_text(4, 40)}.",
    5: f"{generate_text(5, 9000)}.",
    6: "!! ".join(generate_text(6, 90).split()),
}
EXPECTED_CLEAN_TEXTS = {
    1: PAGES[1],
    3: PAGES[3].replace("made-up-value", "[REDACTED]"),
    4: f"{generate_text(4, 40)}.",
    5: PAGES[5],
}
ROWS = [
    (doc_id, f"{text}\n{FOOTER}", "en", "site", 0) for doc_id, text in PAGES.items()
] + [(7, FOOTER, "en", "site", 0)]


def test_packed_sequences_contain_exactly_the_cleaned_documents(
    spark, tmp_path, vocabulary
):
    create_small_df(spark, ROWS, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    encoded = bpe.encode_texts(
        vocabulary, pa.array(EXPECTED_CLEAN_TEXTS.values())
    ).to_pylist()
    assert tokens_by_doc == {
        doc_id: [*tokens, 2]
        for doc_id, tokens in zip(EXPECTED_CLEAN_TEXTS, encoded, strict=True)
    }


def test_each_stage_preserves_schema_and_handles_edge_case_rows(spark):
    edge_case_rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    colliding_cols = "kept", "clean_text", "document", "n_words", "secrets", "site"
    edge_case_df = with_extra_columns(
        create_small_df(spark, edge_case_rows, SCHEMA), *colliding_cols
    )
    docs_df, retained_per_stage = (
        with_extra_columns(
            create_small_df(spark, [*ROWS, ROWS[3]], SCHEMA), *colliding_cols
        ),
        [],
    )
    with ScratchDir(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result_df = scratch.keep(stage(spark, docs_df.union(edge_case_df), ""))
            assert result_df.dtypes == docs_df.dtypes
            assert {row[-len(colliding_cols) - 1 :] for row in result_df.collect()} == {
                ("extra",) * (len(colliding_cols) + 1)
            }
            docs_df = result_df.filter("doc_id IS NOT NULL")
            retained_per_stage.append(
                (
                    sorted(row["doc_id"] for row in docs_df.collect()),
                    result_df.count() - docs_df.count(),
                )
            )
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [
                (doc_id, text, len(text))
                for doc_id, text in EXPECTED_CLEAN_TEXTS.items()
            ],
        )
    assert retained_per_stage == [
        ([1, 2, 3, 4, 4, 5, 7], 0),
        ([1, 2, 3, 4, 4, 5], 8),
        ([1, 3, 4, 5], 8),
        ([1, 3, 4, 5], 8),
    ]


def test_keeps_one_copy_of_document_that_dominates_its_source(spark):
    duplicates = [(doc_id, *ROWS[0][1:]) for doc_id in range(100, 130)]
    docs_df = corpus_pipeline.remove_site_boilerplate(
        spark, create_small_df(spark, ROWS + duplicates, SCHEMA), ""
    )
    deduplicated_rows = corpus_pipeline.remove_near_duplicates(
        spark, docs_df, ""
    ).collect()
    assert [row["doc_id"] for row in deduplicated_rows if row["text"] == PAGES[1]] == [
        1
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

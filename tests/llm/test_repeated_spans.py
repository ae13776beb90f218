"""Test repeated span removal against a brute-force reference, and de Bruijn graph compaction on a small example."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, index_by_key
from tests.llm.brute_force import remove_repeated_windows, sha256, tokenize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import de_bruijn, queries
from thinfile.llm.repeated_spans import remove_repeated_spans


def test_removes_exactly_the_words_in_previously_seen_windows(spark, corpus):
    texts = load_texts_by_id(spark, corpus)
    word_counts = {doc_id: len(tokenize(text)) for doc_id, text in texts.items()}
    retained_words = remove_repeated_windows(texts, 13)
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            sha256(" ".join(words)),
        )
        for doc_id, words in retained_words.items()
    ]
    assert_same_rows(queries.repeated_spans(spark, corpus), expected)


@pytest.mark.parametrize("window", [1, 5])
def test_overlapping_and_frequent_spans_across_many_slices_and_buckets(spark, window):
    rng = random.Random(window)
    passage = generate_text(1, 600)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(100)]
    texts += [replace_random_words(passage, seed, seed % 4) for seed in range(40)] + [
        "la " * 90,
        "la " * 70 + "di da " * 20,
    ] * 2
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    rows = remove_repeated_spans(
        documents(spark, texts.items()), window, bucket_bytes=9000
    ).collect()
    assert {
        row["doc_id"]: tokenize(row["clean_text"]) for row in rows
    } == remove_repeated_windows(texts, window)


def test_paths_are_compacted_between_nodes_where_documents_enter_or_exit(spark):
    docs_df = documents(
        spark, [(1, "a b c d e f g h i"), (2, "x a b c d e f y"), (3, "c d e f g h")]
    )
    walks_df = de_bruijn.find_shared_walks(docs_df, window=3)
    assert_same_rows(walks_df, [(2, 1, 4, 1, 0), (3, 0, 4, 1, 2)])
    assert_same_rows(
        de_bruijn.compact_paths(walks_df), [(1, 0, 2, 1), (1, 2, 2, 2), (1, 4, 2, 1)]
    )


def test_hash_collisions_do_not_remove_unique_words(spark, monkeypatch):
    monkeypatch.setattr(
        de_bruijn, "window_hashes", lambda hashes, *_: np.zeros(len(hashes), np.uint64)
    )
    result_df = remove_repeated_spans(
        documents(spark, [(1, "a b"), (2, "c d"), (3, "a b")]), window=2
    )
    assert_same_rows(result_df.select("doc_id", "n_removed"), [(1, 0), (2, 0), (3, 2)])


def test_preserves_whitespace_around_removed_span(spark):
    docs_df = documents(
        spark, [(1, "é b c"), (2, " Title\n\nfirst é\tb\nc  last\nÉ b c")]
    )
    row = index_by_key(remove_repeated_spans(docs_df, window=3), "doc_id")[2]
    assert (row["clean_text"], row["removed_spans"]) == (
        " Title\n\nfirst last\nÉ b c",
        [(2, 5)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "a b c"),
        (None, "a b"),
        (3, None),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "claims", "claimed_id", "n_words"
    )
    result_df = remove_repeated_spans(docs_df, window=2).select(
        "doc_id", "n_words", "clean_text", "claims"
    )
    expected = [
        (1, 2, "a b"),
        (1, 2, "a b"),
        (2, 3, "c"),
        (2, 3, "c"),
        (None, 2, "a b"),
        (3, 0, ""),
    ]
    assert_same_rows(result_df, [(*row, "extra") for row in expected])
    assert remove_repeated_spans(documents(spark, [])).collect() == []

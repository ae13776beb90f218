"""Test that sequence packing is lossless and that Karmarkar-Karp differencing matches a reference implementation."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import queries
from thinfile.llm.packing import (
    MAX_PADDING,
    split_to_fit,
    partition_by_differencing,
    assign_windows,
    pack_documents,
)
from thinfile.llm.vocabulary import DEFAULT_VOCABULARY_FILE


def sum_contiguous_lengths(chunks, group_col: str, position_col: str) -> dict[int, int]:
    """Return the total length of each group, asserting that its chunks are contiguous from position 0."""
    totals = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_col]):
        assert chunk[position_col] == totals[chunk[group_col]]
        totals[chunk[group_col]] += chunk["length"]
    return totals


def test_every_corpus_token_is_packed_exactly_once(spark, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
    )
    texts = load_texts_by_id(spark, corpus)
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, corpus).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(tokens_by_doc[doc_id])
    assert sum_contiguous_lengths(chunks, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sum_contiguous_lengths(chunks, "sequence_id", "offset").values()
    assert max(lengths) <= 4096 and sum(lengths) > 0.97 * 4096 * len(lengths)
    assert 4096 * len(lengths) - sum(lengths) < 4096


def test_documents_just_over_half_capacity_are_split_unless_padding_is_allowed(
    spark, vocabulary
):
    docs_df = documents(spark, [(doc_id, "a b c " * 11) for doc_id in range(64)])
    unpadded = (
        pack_documents(docs_df, vocabulary, 2, capacity=64).orderBy("start").collect()
    )
    assert (
        list(sum_contiguous_lengths(unpadded, "sequence_id", "offset").values())
        == [64] * 34
    )
    assert sum_contiguous_lengths(unpadded, "doc_id", "start") == dict.fromkeys(
        range(64), 34
    )
    padded = pack_documents(
        docs_df, vocabulary, 2, capacity=64, max_padding=0.5
    ).collect()
    assert len(padded) == 64
    for doc in padded:
        assert (
            b"".join(
                chunk["ids"] for chunk in unpadded if chunk["doc_id"] == doc["doc_id"]
            )
            == doc["ids"]
        )


def test_result_is_independent_of_partitioning(spark, vocabulary):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)]
    )
    first, second = (
        pack_documents(docs_df.repartition(n), vocabulary, 2, 64, 20_000).collect()
        for n in (1, 4)
    )
    assert_same_rows(first, second)
    assert max(sum_contiguous_lengths(first, "sequence_id", "offset").values()) <= 64


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = with_extra_columns(
        documents(spark, [(None, None), (1, "a"), (1, "a"), (2, "")]),
        "block",
        "ids",
        "length",
    )
    chunks = pack_documents(docs_df, vocabulary, end_id=7, capacity=3).collect()
    actual = [
        (chunk["doc_id"], np.frombuffer(chunk["ids"], "<u4").tolist())
        for chunk in chunks
    ]
    assert_same_rows(actual, [(None, [7]), (1, [320, 7]), (1, [320, 7]), (2, [7])])
    assert list(sum_contiguous_lengths(chunks, "sequence_id", "offset").values()) == [
        3,
        3,
    ]
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


@pytest.mark.parametrize("count", [1, 2, 5, 16, 70])
def test_differencing_matches_karmarkar_karp_reference(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    partitions = [[length] + [0] * (count - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: max(sums) - min(sums))
        first, second = sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
        partitions.append([a + b for a, b in zip(first, second, strict=True)])
    actual_sums = np.bincount(
        partition_by_differencing(np.array(lengths), count), lengths, count
    )
    assert sorted(actual_sums) == sorted(partitions[0])


def test_window_count_increases_until_all_windows_fit_capacity():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(assign_windows(lengths, 16), lengths)) == [14, 16]
    assert sorted(np.bincount(assign_windows(lengths, 15), lengths)) == [8, 11, 11]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 50), min_size=1, max_size=200),
    st.sampled_from([0, MAX_PADDING, 0.1]),
)
def test_padding_is_bounded_for_any_lengths(lengths, max_padding):
    chunk_lengths, window_ids = split_to_fit(np.array(lengths), 50, max_padding)
    assert (
        chunk_lengths.min() > 0
        and chunk_lengths.sum() == sum(lengths)
        and set(np.cumsum(lengths)) <= set(np.cumsum(chunk_lengths))
    )
    padding = 50 - np.bincount(window_ids, chunk_lengths)
    assert 0 <= padding.min() and padding.max() < 50
    assert padding.sum() < 50 or padding.sum() <= max_padding * 50 * len(padding)

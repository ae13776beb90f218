"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import bpe, queries
from thinfile.llm.vocabulary import DEFAULT_VOCABULARY_FILE, load_vocabulary

TRICKY_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
    "It's we'LL ''s 'tis don’t 1234 ½² x_y...!!",
    "a" * 5001 + " " + "ab" * 3000 + " " + "!" * 777,
    "\u212b \u2000x\u2001 \u1100\u1161\u11a8 Ǆǅ ẞ ﬁ <\u0338",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY_FILE))


def assert_encoding_matches_library(vocabulary, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert (
        bpe.encode_texts(vocabulary, pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_corpus_round_trip_matches_library(spark, corpus, library):
    expected = []
    for doc_id, text in load_texts_by_id(spark, corpus).items():
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    result = queries.bpe_round_trip(spark, corpus)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "texts", [TRICKY_TEXTS + EDGE_CASE_TEXTS, [None], ["a"], ["日"], ["<|endoftext|>"]]
)
def test_encodes_added_tokens_repeated_characters_and_unicode(
    vocabulary, library, texts
):
    assert_encoding_matches_library(vocabulary, library, texts)


def test_encodes_code_points_up_to_cjk_between_letters_digits_and_punctuation(
    vocabulary, library
):
    assert_encoding_matches_library(
        vocabulary,
        library,
        [f"a{c}b {c}{c} 1{c}2 !{c}! '{c}" for c in map(chr, range(0x3100))],
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("aeinrst '.\n"), min_size=1))
def test_encoding_matches_library_for_arbitrary_text(vocabulary, library, texts):
    assert_encoding_matches_library(vocabulary, library, texts)


def test_whitespace_preserving_vocabulary_round_trips_losslessly(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = TRICKY_TEXTS + EDGE_CASE_TEXTS
    vocabulary = load_vocabulary(path)
    assert_encoding_matches_library(vocabulary, Tokenizer.from_file(path), texts)
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in texts * 2]), "ids"
    )
    decoded_df = docs.select(
        bpe.decode(bpe.encode(F.col("text"), vocabulary), vocabulary), "ids"
    )
    assert_same_rows(decoded_df, [(text or "", "extra") for text in texts * 2])


def test_decoding_skips_invalid_token_ids(vocabulary):
    token_ids = pa.array(
        [None, [], [320, None, 99_999, -1, 49_407]], pa.list_(pa.int32())
    )
    assert bpe.decode_ids(vocabulary, token_ids).to_pylist() == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        documents(spark, []).select(bpe.encode(F.col("text"), vocabulary)).collect()
        == []
    )


def test_rejects_unsupported_vocabulary(tmp_path):
    config = json.loads(Path(get_tokenizer_path(DEFAULT_VOCABULARY_FILE)).read_bytes())
    for override in ({"dropout": 0.1}, {"merges": config["model"]["merges"][::-1]}):
        (tmp_path / "changed.json").write_text(
            json.dumps(config | {"model": config["model"] | override})
        )
        with pytest.raises(ValueError):
            load_vocabulary(str(tmp_path / "changed.json"))

"""Test fixed secret patterns against a reference implementation, and learned formats on unseen credentials.

All credentials here are fake test data.
"""

import math
import random
import string
from itertools import product

import pytest

from tests.comparing import assert_same_rows, index_by_key
from tests.llm.brute_force import pattern_spans, sha256
from tests.llm.corpora import (
    documents,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import queries
from thinfile.llm.automata import infer_automaton
from thinfile.llm.secret_scan import learn_grammar, scan_secrets
from thinfile.session import create_small_df


def make_fake_key(
    seed: int,
    prefix: str = "demo_",
    alphabet: str = string.ascii_letters + string.digits,
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=24))


@pytest.fixture(scope="module")
def no_formats(spark):
    return learn_grammar(documents(spark, []))


def test_corpus_spans_match_brute_force_without_false_positives(spark, corpus):
    expected = []
    for doc_id, text in load_texts_by_id(spark, corpus).items():
        spans = pattern_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_same_rows(queries.secret_spans(spark, corpus), expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "🙂 Password = 'abc123' token=12345": (1, 0, 0, "assign:2:20"),
        f'"API_KEY": "AKIA{"Z" * 16}"': (1, 1, 0, "assign:1:32,access:12:32"),
        f"{'0' * 23}apikey={'f' * 24}": (1, 0, 2, "hex:0:24,assign:23:54,hex:30:54"),
    }
    documents(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, sha256(serialized_spans), serialized_spans)
        for doc_id, (*counts, serialized_spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_patterns_match_brute_force_on_edge_cases(spark, no_formats):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "toKen",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "🙂",
    ]
    fragments += ["AKIA", "ABCD1234", "abc123", "0123456789ab"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "f" * 200_000,
        "token=12345",
        "secret=token=abcdef",
    ]
    rows = scan_secrets(documents(spark, enumerate(texts)), no_formats).collect()
    assert {row["doc_id"]: row["secrets"] for row in rows} == dict(
        enumerate(map(pattern_spans, texts))
    )


def test_learned_formats_detect_unseen_credentials_and_ignore_long_words(spark):
    upper_alnum = string.ascii_uppercase + string.digits
    secrets = [make_fake_key(seed) for seed in range(1000, 1100)] + [
        make_fake_key(7, "ASIA", upper_alnum)
    ]
    non_secrets = [
        separator.join(generate_text(seed, 6).split())
        for seed in range(300)
        for separator in ("", "_", "/")
    ]
    non_secrets += [word.upper() for word in non_secrets[:200]] + [
        "demo_of_the_new_reading_room_opens"
    ]
    access_keys = [make_fake_key(seed, "AKIA", upper_alnum) for seed in range(200)]
    docs_df = documents(
        spark,
        enumerate(f"See {token}." for token in secrets + non_secrets + access_keys),
    )
    examples = [("demo", make_fake_key(seed)) for seed in range(200)]
    examples_df = create_small_df(
        spark, [*examples, (None, "x")], "kind string, value string"
    )

    flagged_rows = (
        scan_secrets(docs_df, learn_grammar(docs_df, examples_df))
        .filter("get(secrets, 0).kind = 'format'")
        .collect()
    )
    assert {row["doc_id"] for row in flagged_rows} == set(range(len(secrets)))
    assert {row["clean_text"] for row in flagged_rows} == {"See [REDACTED]."}


def test_state_merging_recovers_fixed_prefix_and_loop():
    rng = random.Random(0)
    examples = [
        "ab" + "".join(rng.choices("01", k=int(rng.expovariate(0.4))))
        for _ in range(2000)
    ]
    automaton = infer_automaton(examples, alphabet_size=4)
    assert len(automaton.seen) == 3
    assert automaton.log_likelihood("ab0110") > automaton.log_likelihood("ba0110") + 15
    suffixes = (
        "".join(digits)
        for length in range(13)
        for digits in product("01", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood("ab" + suffix)) for suffix in suffixes
    ) == pytest.approx(1, abs=0.01)


def test_overlapping_spans_are_redacted_once(spark, no_formats):
    text = f"é token = '{'ab' * 15}X' and {'0' * 24}"
    row = index_by_key(
        scan_secrets(documents(spark, [(1, text)]), no_formats, placeholder="?"),
        "doc_id",
    )[1]
    assert row["secrets"] == [("assign", 2, 42), ("hex", 11, 41), ("hex", 48, 72)]
    assert row["clean_text"] == "é token = '?' and ?"


def test_handles_edge_case_rows_and_column_name_collisions(spark, no_formats):
    docs_df = with_extra_columns(
        documents(spark, [(None, None), (1, ""), (1, "")]), "secrets", "kind", "value"
    )
    scanned_df = scan_secrets(docs_df, learn_grammar(docs_df)).select(
        "doc_id", "secrets", "clean_text", "kind"
    )
    assert_same_rows(scanned_df, [(doc_id, [], "", "extra") for doc_id in (None, 1, 1)])
    assert scan_secrets(documents(spark, []), no_formats).collect() == []

"""Test near-duplicate grouping against an all-pairs reference, and its building blocks on small examples."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import near_duplicates, queries
from thinfile.llm.components import connected_components
from thinfile.llm.minhash import MinHashConfig
from thinfile.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from thinfile.llm.scratch import ScratchDir
from thinfile.llm.words import hash_words
from thinfile.session import create_small_df


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force.near_duplicate_groups(
        load_texts_by_id(spark, corpus), 3, "0.85"
    )
    assert_same_rows(queries.near_duplicates(spark, corpus), expected)


def test_no_edges_are_lost_in_skewed_buckets_spanning_many_tiles(spark):
    base_text = generate_text(1, 100)
    passage = generate_text(2, 80)
    texts = [replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(90)]
    texts += [
        f"{passage} {generate_text(seed, 8 + seed % 25)}" for seed in range(100, 160)
    ]
    texts += [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(texts[::5])
    ] + [base_text] * 60
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), tile_weight=8000
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(dict(enumerate(texts)), 5, "0.8")
    )


def test_finds_pair_that_matches_no_pivot(spark):
    passage = generate_text(3, 80)
    non_duplicates = [f"{passage} {generate_text(seed, 14)}" for seed in range(10, 30)]
    texts = [
        *non_duplicates,
        f"{passage} {generate_text(4, 10)}",
        f"{passage} {generate_text(5, 10)}",
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), MinHashConfig(shingle_words=1)
    )
    assert_same_rows(groups_df.filter("NOT kept"), [(21, 90, 20, False)])


def test_template_variants_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    template = generate_text(6, 150)
    original_compare = near_duplicates._compare
    input_row_counts = []
    texts = [
        *(
            template + "".join(f" field{n}={doc_id}" for n in range(6))
            for doc_id in range(1500)
        ),
        template,
    ]

    def compare_spy(candidates_df, *args):
        input_row_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    minhash = MinHashConfig(shingle_words=1, similarity=0.95)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), minhash, tile_weight=10_000
    )
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, len(texts))])
    assert len(input_row_counts) == 2 and max(
        input_row_counts
    ) < 2 * minhash.bands * len(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(1, 40)
    rows = [
        (5, text),
        (5, text),
        (9, text.upper()),
        (None, text),
        (None, None),
        (7, None),
        (8, ""),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "kept", "kept_id", "node", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (5, None, None, 7, 8)],
    )


def test_drop_shuffles_only_texts_of_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, generate_text(doc_id % 30, 40)) for doc_id in [*range(40), 7, 35]]
    deduplicated_df = drop_near_duplicates(documents(session, rows))
    assert set(re.findall(r"\w+Join", get_physical_plan(deduplicated_df))) == {
        "BroadcastHashJoin"
    }
    assert_same_rows(deduplicated_df, rows[:30])


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(documents(spark, []))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (999, 100),
        (None, 3),
    ]
    with ScratchDir(spark) as scratch:
        components = connected_components(
            create_small_df(spark, edges, "left long, right long"), scratch
        ).collect()
    assert dict(components) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [999, *range(101, 400)], 100
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHashConfig(shingle_words=1, similarity=0.5)
    words = generate_text(1, 3000).split()
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:2000]), " ".join(words[1000:])])
    )
    first, second = minhash.signatures(shingle_sets)
    assert (first == second).mean() == pytest.approx(1 / 3, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    minhash = MinHashConfig()
    batch = minhash.shingle_sets(
        pa.array(
            [
                None,
                generate_text(1, 30),
                generate_text(2, 70_000),
                "",
                generate_text(3, 2),
                None,
            ]
        )
    )
    assert minhash.signatures(batch).tolist() == [
        minhash.signatures([shingles])[0].tolist() for shingles in batch
    ]


def test_band_collisions_are_independent_at_similarity_threshold():
    minhash = MinHashConfig()
    shingles = np.random.default_rng(0).integers(0, 2**64, (4000, 100), np.uint64)
    matches = minhash.signatures(list(shingles[:, :90])) == minhash.signatures(
        list(shingles[:, 10:])
    )
    collisions = (
        matches.reshape(len(matches), minhash.bands, -1).all(axis=2).sum(axis=1)
    )
    probability = 0.8**minhash.band_rows
    assert collisions.mean() == pytest.approx(minhash.bands * probability, rel=0.02)
    assert collisions.var() == pytest.approx(
        minhash.bands * probability * (1 - probability), rel=0.1
    )


def test_word_hashes_match_only_for_identical_bytes():
    words = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(40)
        for suffix_len in range(12)
        for char in "ab\0é"
    ]
    hashes = hash_words(pa.array(words + words[::-1])).tolist()
    assert (
        len(set(zip(words + words[::-1], hashes, strict=True)))
        == len(set(words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_band_count_satisfies_miss_rate(similarity):
    minhash = MinHashConfig(similarity=similarity)
    assert (1 - similarity**minhash.band_rows) ** minhash.bands <= minhash.miss_rate
    assert 0 < minhash.least_agreement <= similarity * minhash.bands * minhash.band_rows

"""Test site boilerplate removal against line counts computed in plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import with_extra_columns
from thinfile.llm import boilerplate, queries
from thinfile.llm.boilerplate import extract_host, remove_boilerplate
from thinfile.session import create_small_df


def pages(spark, rows):
    return create_small_df(spark, rows, "source string, text string")


def test_removes_lines_repeated_within_source_from_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = (
        queries.read_documents(spark, sf_dir)
        .select("doc_id", "source", "text")
        .collect()
    )
    docs_per_source = Counter(source for _, source, _ in docs)
    doc_freq = Counter(
        (source, line)
        for _, source, text in docs
        for line in {raw_line.strip() for raw_line in text.split("\n")}
    )
    boilerplate_lines = {
        key
        for key, count in doc_freq.items()
        if key[1] and count >= 5 and count / docs_per_source[key[0]] > 0.02
    }
    expected = []
    for doc_id, source, text in docs:
        lines = text.split("\n")
        kept_lines = [
            line for line in lines if (source, line.strip()) not in boilerplate_lines
        ]
        expected.append(
            (
                doc_id,
                source,
                len(lines),
                len(lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    result = queries.site_boilerplate(spark, sf_dir)
    assert (
        boilerplate_lines
        and "Python" not in get_physical_plan(result)
        and "hashpartitioning" not in get_physical_plan(result)
    )
    assert_same_rows(result, expected)


def test_detects_boilerplate_per_site_with_and_without_broadcast(spark, monkeypatch):
    rows = [
        ("small", "menu\r\n\none\n menu"),
        ("small", "menu\n\ntwo"),
        ("small", "three\nthree\nthree"),
    ]
    rows += [
        ("large", "menu\nfour"),
        ("large", "menu\nfive"),
        ("large", "six"),
        ("large", None),
        ("single", "menu"),
    ]
    expected = [
        "\none",
        "\ntwo",
        "three\nthree\nthree",
        "menu\nfour",
        "menu\nfive",
        "six",
        "",
        "menu",
    ]
    for broadcast_threshold in (boilerplate.BROADCAST_BYTES, -1):
        monkeypatch.setattr(boilerplate, "BROADCAST_BYTES", broadcast_threshold)
        cleaned_df = remove_boilerplate(
            pages(spark, rows), F.col("source"), max_share=0.5, min_pages=2
        )
        assert_same_rows(
            cleaned_df.select("clean_text"), [(text,) for text in expected]
        )


def test_handles_long_duplicate_pages_with_null_source(spark):
    text = "\n".join(map(str, range(20_000)))
    docs = with_extra_columns(
        pages(spark, [(None, text), (None, text), (None, f"{text}\nown")]),
        "site",
        "banned",
        "n_lines",
    )
    cleaned_df = remove_boilerplate(docs, F.col("source"), min_pages=2)
    expected = [("", 20_000, 20_000, "extra")] * 2 + [("own", 20_001, 20_000, "extra")]
    assert_same_rows(
        cleaned_df.select("clean_text", "n_lines", "n_removed", "site"), expected
    )


def test_preserves_duplicated_article_when_copies_count_once(spark):
    docs = pages(
        spark,
        [
            ("site", text)
            for text in ["menu\narticle"] * 8 + ["menu\none", "menu\ntwo", None]
        ],
    )
    for count_copies, expected_text in ((True, ""), (False, "article")):
        cleaned_df = remove_boilerplate(
            docs, F.col("source"), max_share=0.5, min_pages=2, count_copies=count_copies
        )
        assert_same_rows(
            cleaned_df.select("clean_text"),
            [(expected_text,)] * 8 + [("one",), ("two",), ("",)],
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(pages(spark, []), F.col("source")).collect() == []


def test_extracts_host_from_urls_and_plain_names(spark):
    sources = [
        "https://user:pw@WWW.Example.org:8080/a@b?c",
        "http://blog.example.org#top",
        "src7",
        "",
        None,
    ]
    hosts = (
        pages(spark, [(source, "") for source in sources])
        .select(extract_host(F.col("source")))
        .collect()
    )
    assert [row[0] for row in hosts] == [
        "example.org",
        "blog.example.org",
        "src7",
        "",
        "",
    ]

"""Test text quality metrics against a reference implementation, and line filters on small examples."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, index_by_key, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_text,
    load_texts_by_id,
    with_extra_columns,
)
from thinfile.llm import queries
from thinfile.llm.quality_rules import judge_documents


def test_metrics_match_brute_force(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus)
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in load_texts_by_id(spark, corpus).items()
    ]
    assert_same_rows(result_df.drop("kept", "lost_share"), expected)
    assert result_df.filter("base_failed AND kept").count() == 0
    assert "Exchange" not in get_physical_plan(result_df)


def test_each_rule_removes_only_matching_lines(spark):
    valid_lines = [
        f"{generate_text(1, 60)}.",
        "",
        "Call +1 (555) 555-0100 or a@example.com. thanks",
        "これは文です。",
    ]
    junk_lines = [
        "Home | About | Contact us.",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big### today.",
        "Next page",
        "We use cookies.",
    ]
    row = judge_documents(
        documents(
            spark, [(1, "\n".join([*junk_lines[:2], *valid_lines, *junk_lines[2:]]))]
        )
    ).first()
    assert row["clean_text"] == "\n".join(valid_lines)
    expected_counts = {
        "navigation": 1,
        "excess_punctuation": 2,
        "missing_punctuation": 1,
        "boilerplate": 1,
    }
    assert row["removed_lines"] == expected_counts and row["kept"]


def test_document_is_kept_when_at_most_half_its_text_is_removed(spark):
    valid_line = f"{generate_text(1, 30)}."
    rows = [
        (extra_chars, f"{valid_line}\n{'x' * (len(valid_line) - 1 + extra_chars)}")
        for extra_chars in (0, 1)
    ]
    result_df = judge_documents(documents(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(result_df, [(0, False, True), (1, False, False)])


def test_filter_results_agree_with_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = index_by_key(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int"))),
        "quality",
    )
    assert pass_rates[1][1] > 0.99 and pass_rates[0][1] < 0.1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, [(None, None), (1, ""), (1, "")]), "KEPT", "fields", "n_words"
    )
    result_df = judge_documents(docs_df).select(
        "doc_id", "kept", "n_words", "clean_text", "lost_share", "fields"
    )
    assert_same_rows(
        result_df, [(doc_id, False, 0, "", 0.0, "extra") for doc_id in (None, 1, 1)]
    )
    assert judge_documents(documents(spark, [])).collect() == []


def test_accepts_custom_rules(spark):
    rules = {"own": lambda line: line.contains("drop")}
    result_df = judge_documents(documents(spark, [(1, "keep\ndrop me")]), rules=rules)
    assert tuple(result_df.select("clean_text", "removed_lines").first()) == (
        "keep",
        {"own": 1},
    )

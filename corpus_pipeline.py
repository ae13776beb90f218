"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Every stage except the last preserves the input schema and keeps
`text` and `n_chars` up to date, so extra columns pass through regardless of their names. Empty input produces empty
output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.boilerplate import extract_host, remove_boilerplate
from thinfile.llm.near_duplicates import drop_near_duplicates
from thinfile.llm.packing import pack_documents
from thinfile.llm.quality_rules import judge_documents
from thinfile.llm.queries import EOS_TOKEN_ID, SEQUENCE_LENGTH, read_documents
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.llm.secret_scan import learn_grammar, scan_secrets
from thinfile.llm.vocabulary import load_vocabulary
from thinfile.session import build_session


def _clean_and_filter(
    docs: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    condition: Column,
    *input_cols: str
) -> DataFrame:
    """Apply `clean_fn`, keep the rows matching `condition`, and replace `text` with the resulting `clean_text`.

    `clean_fn` sees only `text` and `input_cols`, so the columns it adds cannot overwrite the original columns.
    """
    cleaned_df = clean_fn(
        docs.select("text", *input_cols, F.struct("*").alias("document"))
    )
    # Filter with explode: Spark would push a regular filter below the cleaning step and clean every text twice.
    filtered_df = cleaned_df.select(
        "document", F.explode(F.when(condition, F.array("clean_text"))).alias("text")
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return filtered_df.select(
        [
            updates.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including documents with null or empty text."""
    return _clean_and_filter(docs, judge_documents, F.col("kept"))


def remove_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and drop boilerplate-only documents. Null text becomes an empty string.

    Duplicate documents are counted once. Otherwise a heavily duplicated document would be removed as boilerplate
    before the deduplication stage could keep one copy.
    """
    has_content = (F.col("n_removed") == 0) | F.col("clean_text").rlike(r"\S")
    clean_fn = partial(
        remove_boilerplate, host=extract_host(F.col("source")), count_copies=False
    )
    return _clean_and_filter(docs, clean_fn, has_content, "source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id or no words are always kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null text becomes an empty string."""
    return _clean_and_filter(
        docs, lambda df: scan_secrets(df, learn_grammar(df)), F.lit(True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return chunks of token ids with their sequence positions. Null text yields only the EOS token."""
    return pack_documents(docs, load_vocabulary(), EOS_TOKEN_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_site_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's result is materialized as Parquet in the shared directory and read back. The final result is written
    to `output` if provided.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)

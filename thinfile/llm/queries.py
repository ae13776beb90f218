"""Queries that run each corpus operator on a full table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm import bpe
from thinfile.llm.boilerplate import extract_host, remove_boilerplate
from thinfile.llm.cotraining import score_quality
from thinfile.llm.language_model import score_texts
from thinfile.llm.minhash import MinHashConfig
from thinfile.llm.near_duplicates import find_near_duplicate_groups
from thinfile.llm.packing import pack_documents
from thinfile.llm.quality_rules import judge_documents
from thinfile.llm.repeated_spans import remove_repeated_spans
from thinfile.llm.secret_scan import PATTERNS, learn_grammar, scan_secrets
from thinfile.llm.threshold_search import quantize, top_k
from thinfile.llm.vocabulary import load_vocabulary

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=3, similarity=0.85)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    vocabulary = load_vocabulary()
    encoded = read_documents(spark, data_dir).select(
        "doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantizing components in steps of 1/64."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the fraction of text removed by line rules, and whether it is kept."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = judge_documents(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "lost_share")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_documents(spark, data_dir),
        load_vocabulary(),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality by co-training from the labelled documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(
        read_documents(spark, data_dir), labels, metadata=["source", "lang"]
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and return word counts with a digest of the remaining words."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir), window=13)
    normalized_text = F.trim(F.regexp_replace("clean_text", r"\s\s+|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the fixed-pattern matches."""
    docs = read_documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs, learn_grammar(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear on too many pages from the same source."""
    cleaned = remove_boilerplate(
        read_documents(spark, data_dir), extract_host(F.col("source"))
    )
    return cleaned.select(
        "doc_id", "source", "n_lines", "n_removed", F.col("clean_text").alias("text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six sevenths of the corpus."""
    return score_texts(
        read_documents(spark, data_dir),
        trains=F.crc32(F.col("doc_id").cast("string")) % 7 != 2,
    )

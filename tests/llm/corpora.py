"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "\n leading\u00a0and\u2003trailing\x1f \x85 space\r\n",
    "ÉTÉ İstanbul ΟΔΟΣ straße e\u0301 日本語 🙂🙂 \x00 \ud7ff \U0010ffff",
    "same " * 60,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread across three partitions."""
    return create_small_df(spark, list(rows), "doc_id long, text string").repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting, all set to the literal "extra"."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], F.lit("extra")))


def load_texts_by_id(spark: SparkSession, data_dir: str) -> dict[int, str | None]:
    """Load the document texts in `data_dir`, keyed by doc_id."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

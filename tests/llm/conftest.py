import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text
from thinfile.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def corpus(spark, data_root, tmp_path_factory) -> str:
    """Return a directory with the sf0.001 tables, plus two copies of each edge-case text and two very long documents."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    long_text = generate_text(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 40),
    ]
    sample_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    edge_case_df = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts, 1000)],
        sample_df.schema,
    )
    sample_df.union(edge_case_df.coalesce(2)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    for name in ("labels.parquet", "embeddings.parquet"):
        (corpus_dir / name).symlink_to(data_root / "sf0.001" / name)
    return str(corpus_dir)

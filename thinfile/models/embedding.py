"""Embed lesson passages and messages in a shared vector space using hashed TF-IDF, with no external encoder."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.text import words
from thinfile.operators.assistant import deduplicate_messages, english_text
from thinfile.session import create_small_df

DIMENSION = 384


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text as an L2-normalized, hashed TF-IDF vector."""

    steps: PipelineModel

    @classmethod
    def fit(cls, texts: DataFrame, dimension: int = DIMENSION) -> "TextEncoder":
        """Fit the IDF weight of each hash bucket in a single pass over the `text` column."""
        hashing_tf = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=dimension
        )
        # Add one empty document so that an empty corpus can be fitted. It has little effect on the weights.
        corpus = texts.select("text").union(
            create_small_df(texts.sparkSession, [("",)], "text string")
        )
        term_counts = hashing_tf.transform(
            corpus.select(words(F.col("text")).alias("words"))
        )
        idf = (
            IDF(inputCol="counts", outputCol="weighted").fit(term_counts).idf.toArray()
        )
        # Words that occur in every document have an IDF near 0. Add 1 so a text of only such words has a nonzero vector.
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(idf + 1), inputCol="counts", outputCol="weighted"
        )
        return cls(
            PipelineModel(
                [
                    hashing_tf,
                    idf_scaler,
                    Normalizer(inputCol="weighted", outputCol="unit"),
                ]
            )
        )

    def with_vector(self, texts: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add the unit-length embedding of `text` as `output_col`, or null if the text has no letters or digits."""
        encoded = self.steps.transform(texts.withColumn("words", words(F.col("text"))))
        vector = F.when(F.size("words") > 0, vector_to_array("unit", "float32"))
        return encoded.select(*texts.columns, vector.alias(output_col))


def embed_texts(
    chunks: DataFrame, utterances: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Embed all passages and messages with a single encoder fitted on both."""
    passages = chunks.select(
        F.lit("chunk").alias("source_kind"),
        F.col("chunk_id").alias("source_id"),
        "text",
    )
    messages = deduplicate_messages(utterances).select(
        F.lit("utterance").alias("source_kind"),
        F.col("utterance_id").cast("string").alias("source_id"),
        english_text().alias("text"),
    )
    texts = passages.unionByName(messages)
    return TextEncoder.fit(texts, dimension).with_vector(texts).drop("text")

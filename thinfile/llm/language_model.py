"""Score documents by their code length under a PPM model pretrained on the corpus, alongside a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.events import (
    MAX_FREQUENT_EVENTS,
    count_events,
    sum_frequent_events,
    sum_rare_events,
)
from thinfile.llm.ppm import MAX_ORDER, byte_events, with_log_probabilities
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.llm.words import dictionary_encode_words

ORDER = 4

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = ORDER,
    frequent: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Train on the documents where `trains` is true, then score every document.

    Each text is normalized to its ASCII-lowercased words followed by an end token. Returns one row per input row, with
    `doc_id` and:

    - `held_out`: whether the row was excluded from training;
    - `score`: the log10 probability under PPM with contexts of up to `order` bytes, also expressed as `bits_per_byte`;
    - `base_score`: the log10 probability under a unigram model with add-one smoothing, along with `n_tokens`, `n_known`
      (tokens seen in training) and `train_tokens`. The end token is counted, and words are identified by a 64-bit hash.

    At most `frequent` entries of each model are broadcast. A null or empty text consists of the end token only. Rows
    where `trains` is null are held out; with no training data, all bytes are equally likely. Duplicate rows are counted
    and scored once per occurrence, as are rows with a null id. Other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    extract_ngrams = partial(byte_events, order)
    with ScratchDir(docs.sparkSession) as scratch:
        ppm = scratch.keep(
            with_log_probabilities(
                scratch.keep(count_events(docs, F.col("trains"), extract_ngrams)), order
            )
        )
        unigrams = scratch.keep(count_events(docs, F.col("trains"), word_events))
        train_tokens, vocab_size = unigrams.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()
        unigrams = unigrams.withColumns(
            {
                "base": F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1)),
                "known": (F.col("count") > 0).cast("byte"),
            }
        )

        partial_scores = docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "trains",
            sum_frequent_events(
                F.col("text"), ppm, ["log_chance"], extract_ngrams, frequent
            ).alias("bytes"),
            sum_frequent_events(
                F.col("text"), unigrams, ["base", "known"], word_events, frequent
            ).alias("words"),
        )
        partial_scores = scratch.keep(partial_scores)
        rare_byte_sums = sum_rare_events(
            partial_scores, "row", F.col("bytes.rare"), ppm, ["log_chance"]
        )
        rare_word_sums = sum_rare_events(
            partial_scores, "row", F.col("words.rare"), unigrams, ["base", "known"]
        )

        def combine_sums(struct_col: str, value_col: str) -> Column:
            return F.col(struct_col)[value_col] + F.coalesce(value_col, F.lit(0))

        scored = partial_scores.join(rare_byte_sums, "row", "left").join(
            rare_word_sums, "row", "left"
        )
        return materialize(
            scored.select(
                "doc_id",
                (~F.col("trains")).alias("held_out"),
                F.col("words.events").alias("n_tokens"),
                combine_sums("words", "known").cast("long").alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                combine_sums("words", "base").alias("base_score"),
                combine_sums("bytes", "log_chance").alias("score"),
                (
                    -combine_sums("bytes", "log_chance")
                    * math.log2(10)
                    / F.col("bytes.events")
                ).alias("bits_per_byte"),
            )
        )


def word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each lowercased word and each text's end token, along with per-text offsets."""
    words = dictionary_encode_words(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))

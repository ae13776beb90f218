"""Compose a short answer with one practical tip for each lesson question.

Answers are extractive: they consist of sentences from the retrieved passages. Each sentence is treated as
a unigram language model, smoothed with the model of the whole catalogue, and sentences are ranked by
query likelihood (Zhai and Lafferty, 2001, "A study of smoothing methods for language models").
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.text import strip, words
from thinfile.operators import tutoring
from thinfile.operators.assistant import english_text
from thinfile.operators.frames import look_up
from thinfile.session import checkpoint

SENTENCES_PER_ANSWER = 2

# Jelinek-Mercer smoothing weight of the catalogue model in each sentence's language model.
CATALOGUE_WEIGHT = 0.7

# A sentence that starts with one of these words is treated as an imperative and can be used as a tip.
ADVICE_OPENERS = (
    "always",
    "ask",
    "avoid",
    "check",
    "compare",
    "keep",
    "never",
    "pay",
    "read",
    "save",
    "set",
    "start",
    "track",
    "use",
    "write",
)
GENERAL_TIP = "Take this lesson's quiz to check what you have learned."


def with_sentence_models(passages: DataFrame) -> DataFrame:
    """Add a `sentences` array with each sentence's `text`, `is_advice` flag and per-word `gains`.

    A word's gain is the log ratio of its smoothed probability in the sentence to the catalogue's contribution alone.
    """
    punctuated_text = F.regexp_replace(strip(F.col("text")), r"([^.!?।])\z", "$1.")
    sentences = F.explode(
        F.array_distinct(F.split(punctuated_text, r"(?U)(?<=[.!?।])\s+"))
    )
    tokens = (
        passages.select("chunk_id", sentences.alias("text"))
        .withColumn("words", words(F.col("text")))
        .select(
            "chunk_id",
            "text",
            F.get("words", 0).isin(*ADVICE_OPENERS).alias("is_advice"),
            F.size("words").alias("length"),
            F.explode("words").alias("word"),
        )
    )
    total_tokens = tokens.agg(F.count("*")).scalar()
    catalogue_freqs = (
        tokens.groupBy("word")
        .count()
        .select("word", (F.col("count") / total_tokens).alias("usual"))
    )
    sentence_keys = ["chunk_id", "text", "is_advice"]
    gain = F.log1p(
        (1 - CATALOGUE_WEIGHT) * F.col("share") / (CATALOGUE_WEIGHT * F.col("usual"))
    )
    sentence_freqs = tokens.groupBy(*sentence_keys, "word").agg(
        (F.count("*") / F.max("length")).alias("share")
    )
    sentence_models = (
        look_up(sentence_freqs, catalogue_freqs, "word")
        .groupBy(*sentence_keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("word", gain))).alias("gains"))
        .groupBy("chunk_id")
        .agg(F.collect_list(F.struct("text", "is_advice", "gains")).alias("sentences"))
    )
    return passages.join(sentence_models, "chunk_id", "left")


def _rank_sentences() -> Column:
    """Return the distinct sentences of the `found` passages, sorted by descending likelihood of `question_words`."""

    def score_sentence(sentence: Column) -> Column:
        log_likelihood = F.aggregate(
            "question_words",
            F.lit(0.0),
            lambda acc, word: acc
            + F.coalesce(F.try_element_at(sentence["gains"], word), F.lit(0.0)),
        )
        return F.struct(
            -log_likelihood,
            sentence["text"].alias("text"),
            sentence["is_advice"].alias("is_advice"),
        )

    return F.sort_array(
        F.array_distinct(
            F.transform(F.flatten(F.array_compact("found.sentences")), score_sentence)
        )
    )


def compose_answers(
    utterances: DataFrame,
    chunks: DataFrame,
    k: int = 3,
    dimension: int = tutoring.EMBEDDING_DIMENSION,
) -> DataFrame:
    """Return an `answer` for each searchable question, with the IDs of the retrieved passages."""
    questions = tutoring.filter_searchable_questions(utterances, dimension)
    passages = checkpoint(
        with_sentence_models(tutoring.filter_searchable_passages(chunks, dimension))
    )
    body = F.slice("ranked.text", 1, SENTENCES_PER_ANSWER)
    tip_candidates = F.filter(
        "ranked",
        lambda sentence, rank: sentence["is_advice"] & (rank >= SENTENCES_PER_ANSWER),
    )
    tip = F.coalesce(F.get(tip_candidates, 0)["text"], F.lit(GENERAL_TIP))
    composed = F.when(
        F.size("ranked") > 0,
        F.concat(F.array_join(body, " "), F.lit(tutoring.ANSWER_TIP_PREFIX), tip),
    )
    answer = F.coalesce(composed, F.lit(tutoring.FALLBACK_ANSWER))
    return (
        tutoring.with_retrieved_passages(questions, passages, k, "sentences")
        .withColumn("question", F.coalesce(english_text(), F.lit("")))
        .withColumn("question_words", words(F.col("question")))
        .withColumn("ranked", _rank_sentences())
        .select(
            "utterance_id",
            "question",
            F.col("found.chunk_id").alias("chunk_ids"),
            answer.alias("answer"),
        )
    )

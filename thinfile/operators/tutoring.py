"""Retrieve lesson passages for questions and build ranked hits, prompts and extractive answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import lookup
from thinfile.functions.text import strip
from thinfile.functions.vectors import is_valid_vector
from thinfile.operators.assistant import deduplicate_messages, english_text
from thinfile.operators.frames import broadcast_if_small
from thinfile.operators.search import with_hits

EMBEDDING_DIMENSION = 32

DEFAULT_LEVEL = "medium"
LEVEL_GUIDANCE = {
    "low": "The learner is new to money matters. Keep to everyday words and one idea per sentence.",
    "medium": "The learner knows the basics. Name a financial term where it helps, and say what it means.",
    "high": "The learner is at home with finance. Be precise, and work through any figures.",
}
PROMPT_PREFIX = "You tutor borrowers in personal finance. "
PROMPT_PASSAGES_HEADER = "\n\nLesson passages:\n"
PROMPT_QUESTION_HEADER = "\n\nThe learner asks:\n"
PROMPT_SUFFIX = "\n\nReply briefly, state nothing that the passages do not support, and end with one practical tip."

ANSWER_PREFIX = "Here is what our lessons say:\n\n"
ANSWER_TIP_PREFIX = "\n\nTry this: "
FALLBACK_ANSWER = "Our lessons do not cover that question yet."


def filter_searchable_passages(
    chunks: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Return the passages that have non-null text and a valid embedding."""
    return chunks.filter(
        F.col("text").isNotNull() & is_valid_vector(F.col("embedding"), dimension)
    )


def filter_searchable_questions(
    utterances: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Return the deduplicated messages that have a valid embedding."""
    return deduplicate_messages(
        utterances.filter(is_valid_vector(F.col("embedding"), dimension))
    )


def explode_hits(search_results: DataFrame) -> DataFrame:
    """Explode `hits` into one row per question and hit, with a 1-based `hit_rank`."""
    return search_results.select(
        "utterance_id", F.posexplode("hits").alias("position", "hit")
    ).select("utterance_id", (F.col("position") + 1).alias("hit_rank"), "hit.*")


def join_hit_metadata(search_results: DataFrame, passages: DataFrame) -> DataFrame:
    """Join the output of `explode_hits` to each passage's module metadata."""
    metadata = passages.select(
        "chunk_id",
        F.col("doc_id").alias("module_id"),
        "title",
        "topic",
        "difficulty",
        "chunk_index",
    )
    hits = explode_hits(search_results).join(broadcast_if_small(metadata), "chunk_id")
    return hits.select(
        "utterance_id", "hit_rank", *metadata.columns, "similarity_score"
    )


def with_retrieved_passages(
    questions: DataFrame, passages: DataFrame, k: int, *extra_columns: str
) -> DataFrame:
    """Add `found`, an array of the top `k` passages' `chunk_id`, `text` and `extra_columns`, in rank order.

    Joining once per rank keeps each question in a single row, which avoids a groupBy over the passage text.
    """
    df = with_hits(questions, passages, k)
    hit_columns = [f"hit_{rank}" for rank in range(k)]
    contents = broadcast_if_small(
        passages.select(
            "chunk_id", F.struct("chunk_id", "text", *extra_columns).alias("content")
        )
    )
    for rank, name in enumerate(hit_columns):
        keyed_df = df.withColumn("chunk_id", F.get("hits", rank)["chunk_id"])
        df = keyed_df.join(
            contents.withColumnRenamed("content", name), "chunk_id", "left"
        )
    return df.select(
        *questions.columns, F.array_compact(F.array(*hit_columns)).alias("found")
    )


def build_prompt_columns() -> dict[str, Column]:
    """Build the question, level, context and prompt expressions from a message and its passages in `found`."""
    question = F.coalesce(english_text(), F.lit(""))
    declared_level = F.col("literacy_level")
    level = F.when(declared_level.isin(*LEVEL_GUIDANCE), declared_level).otherwise(
        DEFAULT_LEVEL
    )
    context = F.array_join("found.text", "\n\n")
    guidance = lookup(level, LEVEL_GUIDANCE)
    parts = (
        PROMPT_PREFIX,
        guidance,
        PROMPT_PASSAGES_HEADER,
        context,
        PROMPT_QUESTION_HEADER,
        question,
        PROMPT_SUFFIX,
    )
    return {
        "question": question,
        "level": level,
        "context": context,
        "prompt": F.concat(*map(F.lit, parts)),
    }


def _build_answer_columns() -> dict[str, Column]:
    """Build the answer expressions from the top passage and a tip (the last passage's final complete sentence)."""
    passage = F.get("found.text", 0)
    tip = strip(
        F.try_element_at(
            F.split(F.try_element_at("found.text", F.lit(-1)), r"\."), F.lit(-2)
        )
    )
    tip_suffix = F.coalesce(
        F.concat(F.lit(ANSWER_TIP_PREFIX), F.nullif(tip, F.lit("")), F.lit(".")),
        F.lit(""),
    )
    answer = F.coalesce(
        F.concat(F.lit(ANSWER_PREFIX), passage, tip_suffix), F.lit(FALLBACK_ANSWER)
    )
    return {
        "chunk_ids": F.col("found.chunk_id"),
        "passage": passage,
        "tip": tip,
        "answer": answer,
    }


def build_prompts(
    utterances: DataFrame,
    chunks: DataFrame,
    k: int = 3,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Build a prompt for each question with hits, from literacy-level guidance, the passages and the question."""
    questions = filter_searchable_questions(utterances, dimension)
    passages = filter_searchable_passages(chunks, dimension)
    columns = build_prompt_columns()
    questions_with_hits = with_retrieved_passages(questions, passages, k).filter(
        F.size("found") > 0
    )
    return questions_with_hits.withColumns(columns).select("utterance_id", *columns)


def build_extractive_answers(
    utterances: DataFrame,
    chunks: DataFrame,
    k: int = 3,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Answer each message that has an embedding with its top passage and a tip, without calling a model.

    Questions with a non-null but invalid embedding have no hits and get the fallback answer.
    """
    questions = filter_searchable_questions(utterances, dimension)
    passages = filter_searchable_passages(chunks, dimension)
    search_results = with_retrieved_passages(questions, passages, k).select(
        "utterance_id", "found"
    )
    embedding = F.col("embedding")
    invalid_questions = (
        utterances.filter(
            embedding.isNotNull() & ~is_valid_vector(embedding, dimension)
        )
        .select("utterance_id")
        .distinct()
        .withColumn("found", F.array().cast(search_results.schema["found"].dataType))
    )
    return (
        search_results.unionByName(invalid_questions)
        .withColumns(_build_answer_columns())
        .drop("found")
    )

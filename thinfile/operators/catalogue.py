"""Flatten the nested lesson catalogue into text chunks and quiz questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lesson_chunks(modules: DataFrame) -> DataFrame:
    """Return one row per chunk, with its `embedding` and its module's title, topic and difficulty."""
    return modules.select(
        "*", F.posexplode("chunks").alias("chunk_index", "chunk")
    ).select(
        F.format_string("%s_chunk_%02d", "module_id", "chunk_index").alias("chunk_id"),
        F.col("module_id").alias("doc_id"),
        "title",
        "topic",
        "difficulty",
        "chunk.text",
        "chunk_index",
        "chunk.embedding",
    )


def quiz_bank(modules: DataFrame) -> DataFrame:
    """Return one row per quiz question, with its options as JSON and the zero-based index of the correct answer."""
    return modules.select(
        "module_id", F.posexplode("quiz").alias("position", "item")
    ).select(
        F.format_string("%s_quiz_%02d", "module_id", "position").alias("quiz_id"),
        "module_id",
        "item.question",
        F.to_json("item.options").alias("options"),
        F.col("item.answer").alias("correct_answer_index"),
    )

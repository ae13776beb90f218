"""Publish the lesson catalogue as flat tables, and answer questions from it."""

from pyspark.sql import DataFrame

from thinfile.operators import catalogue, tutoring
from thinfile.plans import tables
from thinfile.session import run_parallel
from thinfile.sources.warehouse import Warehouse


def publish_passages(warehouse: Warehouse, modules: DataFrame) -> DataFrame:
    """Overwrite the passage table with the lesson chunks, excluding their embeddings."""
    return warehouse.publish(
        tables.PASSAGES, catalogue.lesson_chunks(modules).drop("embedding")
    )


def publish_quiz_bank(warehouse: Warehouse, modules: DataFrame) -> DataFrame:
    """Overwrite the quiz bank table."""
    return warehouse.publish(tables.QUIZ_BANK, catalogue.quiz_bank(modules))


def answer_lesson_questions(
    warehouse: Warehouse, utterances: DataFrame, modules: DataFrame
) -> DataFrame:
    """Publish the passages and quiz bank for `modules`, and answer each lesson question from the passages."""
    answers, _, _ = run_parallel(
        warehouse.spark,
        lambda: tutoring.build_extractive_answers(
            utterances, catalogue.lesson_chunks(modules)
        ),
        lambda: publish_passages(warehouse, modules),
        lambda: publish_quiz_bank(warehouse, modules),
    )
    return answers

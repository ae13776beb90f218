"""Queries that classify, route and answer borrower messages to the assistant."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.models import language
from thinfile.operators import assistant, catalogue
from thinfile.plans import conversations
from thinfile.sources.folder import read_table


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message's intent using ordered keyword rules."""
    return assistant.classify_intent(read_table(spark, data_dir, "utterances"))


def route_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language, intent and reply for each message."""
    return assistant.route_utterances(read_table(spark, data_dir, "utterances"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each message's language with a classifier trained on the labelled messages."""
    return language.detect_language(read_table(spark, data_dir, "utterances"))


def localize_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reply's translation in the sender's language, detecting the language if it is unlabelled."""
    return conversations.localize_replies(read_table(spark, data_dir, "utterances"))


def answer_assistant_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer score questions from the sender's issued score, and lesson requests from the catalogue."""
    return conversations.answer_messages(
        read_table(spark, data_dir, "utterances"),
        read_table(spark, data_dir, "issued_scores"),
        catalogue.lesson_chunks(read_table(spark, data_dir, "lesson_modules")),
    )

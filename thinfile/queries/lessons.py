"""Lesson catalogue queries: publishing, retrieval, question answering and quiz grading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.vectors import is_valid_vector
from thinfile.models import answers, cells, embedding, word_search
from thinfile.operators import assistant, catalogue, quizzes, search, tutoring
from thinfile.plans import lessons
from thinfile.sources.folder import read_table
from thinfile.sources.warehouse import Warehouse


def _read_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesson_modules")


def _build_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.lesson_chunks(_read_modules(spark, data_dir))


def _read_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "utterances")


def publish_lesson_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalogue as a table of passages, and return it."""
    return lessons.publish_passages(
        Warehouse(spark, output), _read_modules(spark, data_dir)
    )


def publish_quiz_bank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the lesson quizzes as a question bank, and return it."""
    return lessons.publish_quiz_bank(
        Warehouse(spark, output), _read_modules(spark, data_dir)
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each passage and message as a unit vector in a shared embedding space."""
    return embedding.embed_texts(
        _build_chunks(spark, data_dir), _read_utterances(spark, data_dir)
    )


def vector_index_cells(
    spark: SparkSession, data_dir: str, cell_count: int = 4, dimension: int = 64
) -> DataFrame:
    """Fit vector index centroids on the `embeddings` table, and assign each valid vector to a cell."""
    vectors_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"), dimension)
    )
    return cells.assign_cells(
        vectors_df, "vec_id", cells.fit_centroids(vectors_df, "vec_id", cell_count)
    )


def retrieve_top_chunks(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Retrieve the top `k` passages for each question using exact nearest-neighbour search."""
    passages_df = tutoring.filter_searchable_passages(_build_chunks(spark, data_dir))
    questions_df = tutoring.filter_searchable_questions(
        _read_utterances(spark, data_dir)
    )
    return tutoring.join_hit_metadata(
        search.with_hits(questions_df, passages_df, k), passages_df
    )


def retrieve_top_chunks_probed(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    cell_count: int = 4,
    probe_count: int = 2,
) -> DataFrame:
    """Retrieve approximate top-`k` passages per question, searching the nearest `probe_count` of `cell_count` cells."""
    passages_df = tutoring.filter_searchable_passages(_build_chunks(spark, data_dir))
    questions_df = tutoring.filter_searchable_questions(
        _read_utterances(spark, data_dir)
    )
    centroids = cells.fit_centroids(passages_df, "chunk_id", cell_count)
    return tutoring.explode_hits(
        search.with_hits(questions_df, passages_df, k, centroids, probe_count)
    )


def retrieve_by_text(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Retrieve the top `k` passages for each lesson request by lexical similarity, without stored embeddings."""
    requests_df = assistant.get_lesson_requests(_read_utterances(spark, data_dir))
    return word_search.search_by_text(requests_df, _build_chunks(spark, data_dir), k)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grounded prompt for each lesson question, tailored to the user's literacy level."""
    return tutoring.build_prompts(
        _read_utterances(spark, data_dir), _build_chunks(spark, data_dir)
    )


def answer_lesson_questions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalogue, and answer each lesson question with its top-ranked passage and a tip."""
    return lessons.answer_lesson_questions(
        Warehouse(spark, output),
        _read_utterances(spark, data_dir),
        _read_modules(spark, data_dir),
    )


def compose_lesson_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compose a short answer with one tip for each lesson question from the most relevant lesson sentences."""
    return answers.compose_answers(
        _read_utterances(spark, data_dir), _build_chunks(spark, data_dir)
    )


def grade_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each quiz submission."""
    return quizzes.grade_quizzes(
        read_table(spark, data_dir, "quiz_sheets"), _read_modules(spark, data_dir)
    )


def module_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passed and remaining modules for each learner."""
    return quizzes.module_progress(
        read_table(spark, data_dir, "quiz_sheets"), _read_modules(spark, data_dir)
    )

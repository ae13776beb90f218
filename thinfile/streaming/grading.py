"""Grade quiz sheets as they arrive so that a completed quiz can update a score within minutes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thinfile.operators import quizzes
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming.runner import start


def get_graded_sessions_path(warehouse: Warehouse) -> str:
    """Return the Parquet directory that `stream_quiz_grading` appends to."""
    return warehouse.path("graded_sessions")


def stream_quiz_grading(
    sheets_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    modules: DataFrame
) -> StreamingQuery:
    """Deduplicate and grade quiz sheets, appending one lesson session per sheet whose module is in `modules`.

    The output has the same columns as uploaded sessions, so it can be loaded the same way. To rescore learners
    immediately, use `stream_quiz_to_score` instead.
    """
    sessions_df = quizzes.to_lesson_sessions(quizzes.grade_quizzes(sheets_df, modules))
    writer = sessions_df.writeStream.format("parquet").option(
        "path", get_graded_sessions_path(warehouse)
    )
    return start(writer, warehouse, "quiz_grading", interval)

"""Run the jobs from the command line, or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thinfile.models.meta import DEFAULT_BOOSTING_PARAMS, Boosting
from thinfile.operators.evaluation import compare_saved_models
from thinfile.operators.history import version_history
from thinfile.plans import (
    backfill,
    explanations,
    features,
    layers,
    refresh,
    report,
    tables,
    training,
    validation,
    workflow,
)
from thinfile.queries import assistant, changes, lessons, portfolio, scores, uploads
from thinfile.queries import features as feature_queries
from thinfile.queries import training as training_queries
from thinfile.session import build_session
from thinfile.sources.folder import read_table, stream_table
from thinfile.sources.schemas import UPLOAD_SCHEMAS
from thinfile.sources.warehouse import Warehouse
from thinfile.streaming import activity, grading, rescore, score_feed

QUERIES = {
    name: query
    for module in (
        uploads,
        feature_queries,
        training_queries,
        scores,
        changes,
        portfolio,
        lessons,
        assistant,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to its source table and entry point.
STREAMS = {
    "rescore": ("literacy_engagement", rescore.stream_rescore),
    "engagement-metrics": ("literacy_engagement", activity.stream_engagement_metrics),
    "monthly-cashflow": ("upi_transactions", activity.stream_monthly_cashflow),
    "intent-counts": ("utterances", activity.stream_intent_counts),
    "score-table": ("score_changes", score_feed.stream_score_table),
    "recommendations": ("score_changes", score_feed.stream_recommendations),
    "score-portfolio": ("score_changes", score_feed.stream_score_portfolio),
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "folder to read"},
    "--warehouse": {"required": True, "help": "folder of the stored tables and models"},
    "--catalogue": {
        "required": True,
        "help": "folder that holds the table lesson_modules",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "infer column types instead of using the declared ones",
    },
    "--single-line": {
        "dest": "multiline",
        "action": "store_const",
        "const": False,
        "help": "no value spans lines",
    },
    "--year-aware": {
        "action": "store_true",
        "help": "keep the same month of different years apart",
    },
    "--trees": {
        "type": int,
        "default": DEFAULT_BOOSTING_PARAMS.trees,
        "help": "trees of the meta-model",
    },
    "--complete-only": {
        "action": "store_true",
        "help": "leave out borrowers who lack a model input",
    },
    "--release": {"type": int, "help": "release of the models; the latest by default"},
    "--by-feature": {
        "action": "store_true",
        "help": "explain the components by features, not the score by components",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day in the first month, such as 2025-07-01",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day in the last month",
    },
    "--start-over": {"action": "store_true", "help": "do not resume an unfinished run"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one batch"},
    "--save": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "job": {"choices": STREAMS},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}
_MAX_DISPLAY_ROWS = 100


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """validate the six uploads; exit with code 1 unless all are valid"""
    result = validation.validate_uploads(spark, args.input, args.multiline)
    result.report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if result.all_valid else 1


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the CSV uploads into the raw tables"""
    schemas = None if args.infer_types else UPLOAD_SCHEMAS
    layers.ingest_csv_uploads(
        Warehouse(spark, args.warehouse), args.input, schemas, args.multiline
    )


def _layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild the raw, cleaned and serving tables"""
    warehouse = Warehouse(spark, args.warehouse)
    layers.build_layers(warehouse, args.input, args.multiline)
    layers.summarize_layers(warehouse).orderBy("table_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild the feature table from the cleaned tables"""
    warehouse = Warehouse(spark, args.warehouse)
    features.build_feature_store(
        warehouse, layers.read_cleaned_tables(warehouse), args.year_aware
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """train and save the models, and score every borrower"""
    training.train_and_score(
        Warehouse(spark, args.warehouse), Boosting(trees=args.trees), args.complete_only
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """score the feature table with saved models"""
    warehouse = Warehouse(spark, args.warehouse)
    training.score_with_saved_models(
        warehouse, warehouse.read(tables.FEATURES), args.release
    )


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """explain every published score using the saved models that produced it"""
    warehouse = Warehouse(spark, args.warehouse)
    if args.by_feature:
        _write_or_show(
            explanations.explain_component_scores(
                warehouse, warehouse.read(tables.FEATURES)
            ),
            args.save,
        )
    else:
        _write_or_show(explanations.explain_published_scores(warehouse), args.save)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """backfill point-in-time features and scores for past month ends"""
    warehouse = Warehouse(spark, args.warehouse)
    backfill.backfill_scores(
        warehouse,
        layers.read_cleaned_tables(warehouse),
        args.first,
        args.last,
        args.release,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """rescore borrowers whose lesson activity changed"""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.refresh_scores(warehouse, warehouse.read(tables.ENGAGEMENT_METRICS))


def _workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """run or resume the layers, features, train and refresh tasks"""
    warehouse = Warehouse(spark, args.warehouse)
    boosting_params = Boosting(trees=args.trees)
    workflow.run_scoring_workflow(
        warehouse, args.input, boosting_params, not args.start_over, args.multiline
    )


def _lessons(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish the lesson catalogue as text chunks and a quiz bank"""
    lessons.publish_lesson_chunks(spark, args.input, args.warehouse)
    lessons.publish_quiz_bank(spark, args.input, args.warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """evaluate the published scores"""
    report.evaluate_warehouse(Warehouse(spark, args.warehouse)).show()


def _models(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the saved models with their metrics"""
    models_df = compare_saved_models(
        Warehouse(spark, args.warehouse).models.cards(), ("auc", "accuracy", "auc_gain")
    )
    models_df.orderBy(
        models_df["is_latest"].desc(), "model_name", "model_version"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the serving tables with their sizes"""
    report.compute_serving_table_stats(Warehouse(spark, args.warehouse)).orderBy(
        "table_name"
    ).show(truncate=False)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the versions of the score table"""
    versions_df = version_history(
        Warehouse(spark, args.warehouse).versioned(tables.SCORES).changes()
    )
    versions_df.orderBy("commit_version", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """update tables incrementally by streaming Parquet files from a folder"""
    source_table, start_stream = STREAMS[args.job]
    stream_df = stream_table(spark, args.input, source_table, args.files_per_batch)
    start_stream(
        stream_df, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _grade(spark: SparkSession, args: argparse.Namespace) -> None:
    """stream quiz sheets from a folder, grade them and record the lesson sessions"""
    sheets_df = stream_table(spark, args.input, "quiz_sheets", args.files_per_batch)
    warehouse = Warehouse(spark, args.warehouse)
    modules_df = read_table(spark, args.catalogue, "lesson_modules")
    grading.stream_quiz_grading(
        sheets_df, warehouse, args.interval, modules=modules_df
    ).awaitTermination()


def _quiz_to_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """stream quiz sheets from a folder, grade them and rescore each learner using their full lesson history"""
    sheets_df = stream_table(spark, args.input, "quiz_sheets", args.files_per_batch)
    warehouse = Warehouse(spark, args.warehouse)
    modules_df = read_table(spark, args.catalogue, "lesson_modules")
    history_df = warehouse.read(tables.bronze("literacy_engagement"))
    rescore.stream_quiz_to_score(
        sheets_df, warehouse, args.interval, modules=modules_df, history=history_df
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a predefined query over a folder of input tables"""
    _write_or_show(QUERIES[args.name](spark, args.input), args.save)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS)


_COMMANDS: dict[
    str,
    tuple[Callable[[SparkSession, argparse.Namespace], int | None], tuple[str, ...]],
] = {
    "validate": (_validate, ("--input", "--single-line")),
    "ingest": (_ingest, ("--input", "--warehouse", "--infer-types", "--single-line")),
    "layers": (_layers, ("--input", "--warehouse", "--single-line")),
    "features": (_features, ("--warehouse", "--year-aware")),
    "train": (_train, ("--warehouse", "--trees", "--complete-only")),
    "score": (_score, ("--warehouse", "--release")),
    "explain": (_explain, ("--warehouse", "--by-feature", "--save")),
    "backfill": (_backfill, ("--warehouse", "--first", "--last", "--release")),
    "refresh": (_refresh, ("--warehouse",)),
    "workflow": (
        _workflow,
        ("--input", "--warehouse", "--trees", "--start-over", "--single-line"),
    ),
    "lessons": (_lessons, ("--input", "--warehouse")),
    "report": (_report, ("--warehouse",)),
    "models": (_models, ("--warehouse",)),
    "tables": (_tables, ("--warehouse",)),
    "history": (_history, ("--warehouse",)),
    "stream": (
        _stream,
        ("job", "--input", "--warehouse", "--interval", "--files-per-batch"),
    ),
    "grade": (
        _grade,
        ("--input", "--catalogue", "--warehouse", "--interval", "--files-per-batch"),
    ),
    "quiz-to-score": (
        _quiz_to_score,
        ("--input", "--catalogue", "--warehouse", "--interval", "--files-per-batch"),
    ),
    "query": (_query, ("name", "--input", "--save")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="thinfile", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("thinfile").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0

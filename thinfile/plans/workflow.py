"""Run the end-to-end pipeline from uploads to refreshed scores as a single resumable job."""

import logging

from pyspark.sql import DataFrame

from thinfile.models.meta import DEFAULT_BOOSTING_PARAMS, Boosting
from thinfile.plans import features, layers, refresh, tables, training
from thinfile.sources import files
from thinfile.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STARTED = "started.json"
_FINISHED = "finished.json"


def run_scoring_workflow(
    warehouse: Warehouse,
    folder: str,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    resume: bool = True,
    multiline: bool | None = None,
) -> DataFrame:
    """Clean the uploads in `folder`, build features, train models, refresh scores, and return the score table.

    Tasks share data only through stored tables, and each writes a marker file on success. Task errors
    propagate to the caller. If the latest run used this folder and did not finish, the next call resumes
    from the first task without a marker, unless `resume` is false.
    """
    tasks = {
        "layers": lambda: layers.build_layers(warehouse, folder, multiline),
        "features": lambda: features.build_feature_store(
            warehouse, layers.read_cleaned_tables(warehouse)
        ),
        "training": lambda: training.train_and_score(warehouse, boosting),
        "refresh": lambda: refresh.refresh_scores(
            warehouse, warehouse.read(tables.ENGAGEMENT_METRICS)
        ),
    }
    spark = warehouse.spark
    run_folder = _resolve_run_folder(warehouse, folder, resume)
    for name, task in tasks.items():
        marker_path = f"{run_folder}/{name}.json"
        if files.exists(spark, marker_path):
            logger.info("Skipping the task %s, which this run has finished", name)
            continue
        logger.info("Running the task %s", name)
        task()
        files.write_json(spark, marker_path, {})
    files.write_json(spark, f"{run_folder}/{_FINISHED}", {})
    return warehouse.versioned(tables.SCORES).read()


def _resolve_run_folder(warehouse: Warehouse, folder: str, resume: bool) -> str:
    """Return the folder for this run's marker files, reusing the unfinished run's if resuming or else creating one."""
    spark = warehouse.spark
    runs_root = warehouse.path("workflow_runs")
    run_metadata = {"uploads": files.qualify_path(spark, folder)}
    latest_version = max(
        files.list_committed_versions(spark, runs_root, _STARTED), default=0
    )
    is_unfinished = latest_version > 0 and not files.exists(
        spark, f"{runs_root}/v{latest_version}/{_FINISHED}"
    )
    if (
        resume
        and is_unfinished
        and files.read_json(spark, f"{runs_root}/v{latest_version}/{_STARTED}")
        == run_metadata
    ):
        return f"{runs_root}/v{latest_version}"
    files.write_json(
        spark, f"{runs_root}/v{latest_version + 1}/{_STARTED}", run_metadata
    )
    return f"{runs_root}/v{latest_version + 1}"

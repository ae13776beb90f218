"""Validate that the six uploads exist, are readable and pass their data quality rules before loading."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from thinfile.operators.quality import get_validation_rules, gate_violations
from thinfile.session import parallel_map, create_small_df
from thinfile.sources.folder import (
    INVALID_INTEGER_MESSAGE,
    find_missing_columns,
    read_table,
)
from thinfile.sources.schemas import UPLOADS

logger = logging.getLogger(__name__)

OK, FAIL, MISSING = "ok", "fail", "missing"
_REPORT_SCHEMA = "dataset string, check_name string, violations bigint, dataset_status string, all_valid boolean"

# Error message substrings indicating that a file cannot be opened or decoded.
_READ_ERROR_CLASSES = (
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
    INVALID_INTEGER_MESSAGE,
)


@dataclass(frozen=True)
class ValidationResult:
    """The overall pass/fail status and a report with one row per dataset and check."""

    all_valid: bool
    report: DataFrame


def validate_uploads(
    spark: SparkSession, folder: str, multiline: bool | None = None
) -> ValidationResult:
    """Validate every upload in `folder` without modifying it.

    Each dataset runs as a separate Spark job, so an absent or unreadable one is reported as missing without
    affecting the results for the others. Errors not caused by the upload itself are re-raised.
    """

    def count_violations(dataset: str) -> dict[str, int] | None:
        try:
            df = read_table(spark, folder, dataset, multiline)
            missing_columns = find_missing_columns(spark, folder, dataset)
            if not missing_columns:
                return gate_violations(dataset, df).first().asDict()
            logger.warning(
                "The upload %s lacks the columns %s",
                dataset,
                ", ".join(missing_columns),
            )
        except FileNotFoundError:
            logger.warning("The upload %s is absent from %s", dataset, folder)
        except (Py4JJavaError, PySparkException) as error:
            message = str(error)
            if not any(error_class in message for error_class in _READ_ERROR_CLASSES):
                raise
            root_cause = message.rpartition("Caused by: ")[2].splitlines()[0]
            logger.warning("The upload %s cannot be read: %s", dataset, root_cause)
        return None

    results = dict(
        zip(UPLOADS, parallel_map(spark, count_violations, UPLOADS), strict=True)
    )
    statuses = {
        dataset: MISSING if counts is None else FAIL if any(counts.values()) else OK
        for dataset, counts in results.items()
    }
    all_valid = all(status == OK for status in statuses.values())
    rows = [
        (dataset, check, (counts or {}).get(check), statuses[dataset], all_valid)
        for dataset, counts in results.items()
        for check in (
            "unique_key",
            *(rule.name for rule in get_validation_rules(dataset)),
        )
    ]
    return ValidationResult(all_valid, create_small_df(spark, rows, _REPORT_SCHEMA))

"""Build the evaluation report for published scores in long format: one row per section, item and metric."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.numeric import round_half_up
from thinfile.functions.rows import explode_records
from thinfile.functions.scores import confidence, score_band
from thinfile.operators import quality
from thinfile.operators.frames import union_all
from thinfile.plans import tables
from thinfile.plans.layers import SERVING_TABLES
from thinfile.session import create_small_df
from thinfile.sources.warehouse import Warehouse

REPORT_CUTOFFS = range(400, 751, 50)
_SCHEMA = "section string, item string, metric string, value double"
_MAX_REPORT_ROWS = 100

# Maps each section to its required inputs and reported metrics.
_SECTIONS = {
    "band": (
        ("scores", "profiles"),
        ("users", "avg_score", "min_score", "max_score", "default_rate"),
    ),
    "confidence": (("scores",), ("users", "avg_score")),
    "component": (("scores", "profiles"), ("avg_score", "avg_repaid", "avg_defaulted")),
    "cutoff": (("scores", "profiles"), ("users", "default_rate")),
}


@dataclass(frozen=True)
class Report:
    """Computed metric values and the missing inputs for each skipped section."""

    values: DataFrame
    skipped: dict[str, list[str]]

    def show(self) -> None:
        """Print the report."""
        self.values.orderBy("section", "item", "metric").show(
            _MAX_REPORT_ROWS, truncate=False
        )
        for section, missing_inputs in self.skipped.items():
            print(
                f"The section {section} is left out, because there is no table of {' or '.join(missing_inputs)}."
            )


def _aggregate_scores(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count borrowers and sum components by score, confidence and outcome, yielding at most about 10,000 rows."""
    outcomes = profiles.select(
        "user_id", "default_flag", F.lit(True).alias("has_profile")
    )
    joined = scores.join(outcomes, "user_id", "left")
    grouped = joined.groupBy(
        "credit_score", confidence(), "has_profile", "default_flag"
    )
    return grouped.agg(
        F.count("*").alias("users"),
        *(F.sum(name).alias(name) for name in policy.COMPONENT_COLUMNS),
    )


def _explode_report_items(aggregates: DataFrame) -> DataFrame:
    """Explode each aggregate into one row per report item, with the `users` and `points` it contributes."""
    score = F.col("credit_score")
    users = F.col("users")
    approved_by_cutoff = {
        cutoff: F.when(F.col("has_profile") & (score >= cutoff), users)
        for cutoff in REPORT_CUTOFFS
    }
    entries = [
        ("band", F.when(users > 0, score_band()), users, score * users),
        ("confidence", F.col("confidence"), users, score * users),
        *(("component", name, users, F.col(name)) for name in policy.COMPONENT_COLUMNS),
        *(
            ("cutoff", str(cutoff), approved, score * approved)
            for cutoff, approved in approved_by_cutoff.items()
        ),
    ]
    exploded_items = explode_records(
        dict(zip(("section", "item", "users", "points"), entry, strict=True))
        for entry in entries
    )
    # A zero-user placeholder row ensures every component and cutoff is reported even when there are no borrowers.
    placeholder = aggregates.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("users")
    )
    return (
        union_all([aggregates, placeholder], fill_missing=True)
        .select(score, "default_flag", exploded_items)
        .dropna(subset=["item"])
    )


def _compute_section_metrics(
    report_items: DataFrame, sections: Sequence[str]
) -> DataFrame:
    users = F.col("users")
    points = F.col("points")
    defaulted = F.col("default_flag")

    def mean_per_user(total: Column, condition: Column, decimals: int) -> Column:
        return round_half_up(
            F.try_divide(
                F.sum(F.when(condition, total)), F.sum(F.when(condition, users))
            ),
            decimals,
        )

    default_rate = mean_per_user(
        users * defaulted.cast("int"), defaulted.isNotNull(), 4
    )
    metrics = {
        "users": F.zeroifnull(F.sum(users)),
        "avg_score": mean_per_user(points, F.lit(True), 1),
        "min_score": F.min("credit_score"),
        "max_score": F.max("credit_score"),
        "default_rate": F.coalesce(
            default_rate, F.when(F.col("section") == "cutoff", 0.0)
        ),
        "avg_repaid": mean_per_user(points, ~defaulted, 1),
        "avg_defaulted": mean_per_user(points, defaulted, 1),
    }
    values = explode_records(
        {"metric": name, "value": value.cast("double")}
        for name, value in metrics.items()
    )
    included_metrics = [
        f"{section} {metric}"
        for section in sections
        for metric in _SECTIONS[section][1]
    ]
    return (
        report_items.groupBy("section", "item")
        .agg(values)
        .filter(F.concat_ws(" ", "section", "metric").isin(included_metrics))
    )


def evaluation_report(
    spark: SparkSession, scores: DataFrame | None, profiles: DataFrame | None
) -> Report:
    """Evaluate `scores` against the cleaned `profiles` in one join, skipping sections that need a None input."""
    inputs = {"scores": scores, "profiles": profiles}
    missing_inputs = {
        section: [name for name in required if inputs[name] is None]
        for section, (required, _) in _SECTIONS.items()
    }
    skipped = {section: names for section, names in missing_inputs.items() if names}
    if scores is None:
        return Report(create_small_df(spark, [], _SCHEMA), skipped)
    if profiles is None:
        profiles = create_small_df(spark, [], "user_id string, default_flag boolean")
    return Report(
        _compute_section_metrics(
            _explode_report_items(_aggregate_scores(scores, profiles)),
            [section for section in _SECTIONS if section not in skipped],
        ),
        skipped,
    )


def _read_if_exists(warehouse: Warehouse, table_name: str) -> DataFrame | None:
    if table_name in tables.VERSIONED_TABLES:
        return (
            warehouse.versioned(table_name).read()
            if warehouse.versioned(table_name).exists()
            else None
        )
    return warehouse.read(table_name) if warehouse.exists(table_name) else None


def evaluate_warehouse(warehouse: Warehouse) -> Report:
    """Build the evaluation report from the warehouse's published score table and profile dimension."""
    scores = _read_if_exists(warehouse, tables.SCORES)
    profiles = _read_if_exists(warehouse, tables.PROFILE_DIMENSION)
    return evaluation_report(warehouse.spark, scores, profiles)


def compute_serving_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return row and column counts for the warehouse's serving tables, flagging any that do not exist yet."""
    table_names = (
        *SERVING_TABLES,
        tables.FEATURES,
        *tables.VERSIONED_TABLES,
        tables.PORTFOLIO,
        tables.PASSAGES,
        tables.QUIZ_BANK,
    )
    return quality.compute_table_stats(
        warehouse.spark,
        {name: _read_if_exists(warehouse, name) for name in table_names},
    )

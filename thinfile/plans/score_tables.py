"""Write the score and component tables and the downstream recommendation and portfolio tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile import policy
from thinfile.functions.rows import audit_timestamp
from thinfile.functions.scores import confidence, score_band
from thinfile.operators import portfolio, rescoring
from thinfile.plans import tables
from thinfile.sources.warehouse import Warehouse


def write_scores(
    warehouse: Warehouse, scores: DataFrame, release: int | None = None
) -> DataFrame:
    """Overwrite the score and component tables, record the source `release`, and return the stored scores.

    Externally sourced scores keep their `score_timestamp`, and `meta_probability` defaults to null.
    `refreshed` stays false until a refresh updates the row. Change tracking ignores timestamp-only changes.
    """
    defaults = {
        "meta_probability": F.lit(None).cast("double"),
        "score_timestamp": audit_timestamp(),
    }
    scores_with_defaults = scores.withColumns(
        {name: value for name, value in defaults.items() if name not in scores.columns}
    )
    table = warehouse.versioned(tables.SCORES)
    table.overwrite(
        scores_with_defaults.select(
            "user_id",
            "credit_score",
            score_band(),
            confidence(),
            *policy.COMPONENT_COLUMNS,
            "segment",
            "data_completeness",
            "meta_probability",
            F.lit(False).alias("refreshed"),
            "score_timestamp",
        ),
        ignore=["score_timestamp"],
        origin={"release": release},
    )
    stored_scores = table.read()
    write_components(warehouse, stored_scores)
    return stored_scores


def write_components(warehouse: Warehouse, scores: DataFrame) -> None:
    """Overwrite the component table with the component columns and timestamp from `scores`."""
    warehouse.versioned(tables.COMPONENTS).overwrite(
        scores.select(
            "user_id",
            *policy.COMPONENT_COLUMNS,
            F.col("score_timestamp").alias("component_timestamp"),
            F.lit(False).alias("refreshed"),
        ),
        ignore=["component_timestamp"],
    )


def _build_awareness_updates(awareness: DataFrame, timestamp_column: str) -> DataFrame:
    return awareness.select(
        "user_id",
        rescoring.AWARENESS_COLUMN,
        F.lit(True).alias("refreshed"),
        F.col("rescored_at").alias(timestamp_column),
    )


def merge_into_components(warehouse: Warehouse, awareness: DataFrame) -> None:
    """Update the awareness score of matched borrowers, using `rescored_at` as the component timestamp."""
    warehouse.versioned(tables.COMPONENTS).update(
        _build_awareness_updates(awareness, "component_timestamp")
    )


def merge_into_scores(warehouse: Warehouse, awareness: DataFrame) -> None:
    """Update the awareness score of matched borrowers and recompute their credit score and band."""
    warehouse.versioned(tables.SCORES).update(
        _build_awareness_updates(awareness, "score_timestamp"),
        rescoring.build_rescored_columns(),
    )


def publish_recommendations(
    warehouse: Warehouse, scores: DataFrame, exclude_columns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the recommendation table from `scores`, leaving it empty if no borrower needs lessons.

    Unchanged recommendations keep their `generated_at` so that they are not sent again.
    Columns listed in `exclude_columns` are dropped.
    """
    table = warehouse.versioned(tables.RECOMMENDATIONS)
    recommendations = rescoring.recommend_modules(scores).drop(*exclude_columns)
    generated_at = audit_timestamp()
    columns = recommendations.columns
    if table.exists():
        existing_df = table.read()
        recommendations = recommendations.join(
            existing_df,
            [name for name in columns if name in existing_df.columns],
            "left",
        )
        generated_at = F.coalesce("generated_at", generated_at)
    table.overwrite(
        recommendations.select(*columns, generated_at.alias("generated_at"))
    )
    return table.read()


def republish_scores(
    warehouse: Warehouse,
    scores: DataFrame,
    exclude_recommendation_columns: Sequence[str] = (),
) -> int:
    """Publish `scores` with their schema as is, rebuild the recommendations, and return the score table version."""
    table = warehouse.versioned(tables.SCORES)
    version = table.overwrite(scores, ignore=["score_timestamp"])
    publish_recommendations(warehouse, table.read(), exclude_recommendation_columns)
    return version


def publish_portfolio(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Overwrite the portfolio summary from `scores`."""
    return warehouse.publish(
        tables.PORTFOLIO, portfolio.score_portfolio(scores), "batch_timestamp"
    )

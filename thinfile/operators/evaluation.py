"""Compute model evaluation metrics from predictions.

`probability` is the predicted probability of no default. `label` is 1 for a borrower who repaid and 0 for one
who defaulted. Predictions missing either are ignored. The AUC is the fraction of (repaid, defaulted) pairs
that are ranked correctly, with ties counting half. It is computed from counts, without materializing the pairs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.numeric import round_half_up
from thinfile.functions.rows import explode_records
from thinfile.operators.frames import with_range_slice

META_MODEL = "meta"

# An AUC gain above this threshold is reported as significant. This is a heuristic, not a statistical test.
AUC_GAIN_THRESHOLD = 0.03


def label() -> Column:
    """Derive the training label from a profile's `default_flag`; null if the outcome is unknown."""
    return (~F.col("default_flag")).cast("int").alias("label")


def join_prediction_labels(predictions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate logged predictions and left-join each borrower's label."""
    return predictions.distinct().join(
        profiles.select("user_id", label()), "user_id", "left"
    )


def _count_outcomes_by_probability(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    has_probability = F.col("probability").isNotNull()
    return predictions.groupBy(*group_cols, "probability").agg(
        F.count_if(has_probability & (F.col("label") == 1)).alias("repaid"),
        F.count_if(has_probability & (F.col("label") == 0)).alias("defaulted"),
    )


def _merge_ranked_counts(
    partial_counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum partial counts per group, adding to `wins` the concordant pairs formed with defaulters in lower-ranked rows."""
    defaults_below = F.sum("defaulted").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("defaulted")
    pair_counts = partial_counts.withColumn(
        "wins", F.col("wins") + F.col("repaid").cast("double") * defaults_below
    )
    return pair_counts.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in (*group_cols, order_col)
        )
    )


def _tied_pair_credit() -> Column:
    return F.col("repaid") / 2 * F.col("defaulted")


def _auc() -> Column:
    return F.try_divide("wins", F.col("repaid").cast("double") * F.col("defaulted"))


def compute_classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact `auc` and `accuracy` of each model identified by `group_cols`, to four decimal places.

    Each model's ranking is range-partitioned into slices that are aggregated in parallel and then merged, so
    neither a large prediction set nor skewed probabilities force the sort into a single task.
    """
    correct_count = F.when(F.col("probability") > 0.5, F.col("repaid")).otherwise(
        F.col("defaulted")
    )
    counts = _count_outcomes_by_probability(predictions, group_cols)
    sliced = with_range_slice(counts, *group_cols, "probability").withColumns(
        {"wins": _tied_pair_credit(), "right": correct_count}
    )
    totals = _merge_ranked_counts(
        _merge_ranked_counts(sliced, [*group_cols, "slice"], "probability"),
        group_cols,
        "slice",
    )
    evaluated_count = F.col("repaid") + F.col("defaulted")
    return totals.select(
        *group_cols,
        evaluated_count.alias("evaluated_count"),
        round_half_up(_auc(), 4).alias("auc"),
        round_half_up(F.try_divide("right", evaluated_count), 4).alias("accuracy"),
    )


def approximate_auc(
    predictions: DataFrame, group_cols: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate each model's AUC to within `max_error` from two quantile sketches, without sorting the predictions.

    Each class is approximated by `num_quantiles` evenly spaced quantiles. Discretization and sketch error together
    shift its CDF by less than `1 / num_quantiles`, and the AUC error is at most the sum over both classes.
    """
    num_quantiles = int(2 / max_error) + 1
    levels = F.lit((np.arange(num_quantiles) + 0.5) / num_quantiles)
    repaid, defaulted = (
        F.when(F.col("label") == value, F.col("probability")) for value in (1, 0)
    )
    sketches = predictions.groupBy(*group_cols).agg(
        F.count(repaid).alias("repaid_count"),
        F.count(defaulted).alias("default_count"),
        F.array(
            F.percentile_approx(defaulted, levels, 10 * num_quantiles),
            F.percentile_approx(repaid, levels, 10 * num_quantiles),
        ).alias("quantiles_by_label"),
    )
    model_cols = [*group_cols, "repaid_count", "default_count"]
    quantiles_df = sketches.select(
        *model_cols, F.posexplode("quantiles_by_label").alias("label", "quantiles")
    ).select(*model_cols, "label", F.explode_outer("quantiles").alias("probability"))
    counts = _count_outcomes_by_probability(quantiles_df, model_cols).withColumn(
        "wins", _tied_pair_credit()
    )
    return _merge_ranked_counts(counts, model_cols, "probability").select(
        *model_cols, _auc().alias("auc_estimate")
    )


def _with_version_metadata(versions: DataFrame) -> DataFrame:
    latest_version = F.max("model_version").over(Window.partitionBy("model_name"))
    return versions.withColumns(
        {
            "runs_in_experiment": F.count("*").over(Window.partitionBy("experiment")),
            "is_latest": F.col("model_version") == latest_version,
        }
    )


def compare_model_versions(predictions: DataFrame) -> DataFrame:
    """Return the AUC and accuracy of every logged model version, flagging the latest version of each model."""
    return _with_version_metadata(
        compute_classification_metrics(
            predictions, ["experiment", "model_name", "model_version"]
        )
    )


def compare_saved_models(
    model_cards: DataFrame, metrics: Sequence[str] = ("auc", "accuracy")
) -> DataFrame:
    """Return the recorded `metrics` of every saved model version, flagging the latest version of each model."""
    metric_cols = (
        F.try_element_at("metrics", F.lit(name)).alias(name) for name in metrics
    )
    return _with_version_metadata(
        model_cards.select("experiment", "model_name", "model_version", *metric_cols)
    )


def literacy_ablation(
    predictions: DataFrame, profiles: DataFrame, versions: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Return one row with the AUC of the meta-model `versions` without and with literacy features, and the gain.

    Both versions are evaluated on the same borrowers: those with a label and a prediction from each.
    """
    version_col = F.col("model_version")
    variants = dict(zip(("v1", "v2"), versions, strict=True))
    borrowers = (
        predictions.filter(
            (F.col("model_name") == META_MODEL) & version_col.isin(*versions)
        )
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(version_col == version, F.col("probability"))).alias(name)
                for name, version in variants.items()
            )
        )
        .join(profiles.select("user_id", label()), "user_id")
        .dropna()
    )
    unpivoted = borrowers.select(
        "label",
        explode_records(
            {"variant": name, "probability": F.col(name)} for name in variants
        ),
    )
    gain = F.col("auc_gain")
    return (
        compute_classification_metrics(unpivoted, ["variant"])
        .agg(
            F.zeroifnull(F.max("evaluated_count")).alias("user_count"),
            *(
                F.max(F.when(F.col("variant") == name, F.col("auc"))).alias(
                    f"auc_{name}"
                )
                for name in variants
            ),
        )
        .withColumn("auc_gain", F.round(F.col("auc_v2") - F.col("auc_v1"), 4))
        .withColumn(
            "verdict",
            F.when(gain > AUC_GAIN_THRESHOLD, "significant").when(
                gain.isNotNull(), "modest"
            ),
        )
    )

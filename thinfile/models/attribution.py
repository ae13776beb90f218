"""Explain the meta-model's prediction for every borrower with exact Shapley values.

Uses the path-dependent TreeSHAP formulation of Lundberg et al. (2020), "From local explanations to global
understanding with explainable AI for trees": when a feature is absent, each split on it follows both
branches in proportion to their training row counts. A leaf contributes its value times one factor per feature.
For an absent feature, the factor is the cover fraction (the share of training rows that satisfy the leaf's
splits on it); for a present feature, it is whether the borrower satisfies them. A leaf therefore depends on one
bit per feature, and its Shapley values can be precomputed for every bitmask. Adjacent leaves share most of their
splits, so their tables are summed in advance, and explaining a borrower takes one lookup per leaf group.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numeric import round_half_up
from thinfile.models.meta import MetaModel
from thinfile.operators.frames import spread
from thinfile.session import new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on the feature count, since each leaf's table has 2**num_features rows.
MAX_INPUTS = 10

# Maximum rows in a leaf group's lookup table. Large enough for any single leaf.
_RUN_ROWS = 2**MAX_INPUTS

# With full-size trees, a task explains this many borrowers in a few seconds.
ROWS_PER_TASK = 20_000

# The margin of MLlib's gradient-boosted trees is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2

# Maps node ID to the node's fields, as persisted by MLlib. The root is node 0.
Tree = dict[int, dict]

# A range of leaves and, per feature, each bin's equivalence class. Bins share a class if no leaf distinguishes them.
LeafGroup = tuple[range, list[np.ndarray]]

# Per feature, each bin's row index offset, followed by the leaf group's Shapley values for each row index.
LookupTable = tuple[list[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class EnsembleLeaves:
    """All leaves of a tree ensemble.

    `edges[i]` holds the bin edges that the splits define for feature i. `passes[i][leaf, bin]` indicates
    whether a bin satisfies all of the leaf's splits on that feature, and `shares[leaf, i]` is the fraction of
    training rows that satisfied them. `values` are in log-odds.
    """

    edges: list[np.ndarray]
    passes: list[np.ndarray]
    shares: np.ndarray
    values: np.ndarray

    @property
    def base_value(self) -> float:
        """The prediction with all features absent, which equals the mean log-odds over the training rows."""
        return float(self.values @ self.shares.prod(axis=1))

    def shapley_tables(self) -> np.ndarray:
        """Return `tables[leaf, mask, i]`, the leaf's Shapley value for feature i given a bitmask of satisfied features.

        A Shapley value is a feature's marginal contribution, integrated over the probability t in [0, 1] that
        each other feature is present (Owen, 1972). The integrand is a polynomial in t, so quadrature is exact.
        """
        num_features = len(self.edges)
        bits = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
        cover_fractions = self.shares[:, None, :]
        nodes, weights = np.polynomial.legendre.leggauss(num_features // 2 + 1)
        integral = 0.0
        for t, weight in zip((nodes + 1) / 2, weights / 2, strict=True):
            factors = t * bits + (1 - t) * cover_fractions
            integral += weight * factors.prod(axis=2, keepdims=True) / factors
        return self.values[:, None, None] * (bits - cover_fractions) * integral

    def runs(self) -> list[LeafGroup]:
        """Greedily group consecutive leaves, keeping each group's lookup table within `_RUN_ROWS` rows."""

        def refine_classes(bin_classes: list, leaf: int) -> list[np.ndarray]:
            keys = (
                2 * classes + passes[leaf]
                for classes, passes in zip(bin_classes, self.passes, strict=True)
            )
            return [np.unique(key, return_inverse=True)[1] for key in keys]

        initial_classes = [0] * len(self.edges)
        groups = [(range(0), initial_classes)]
        for leaf in range(len(self.values)):
            leaf_ids, bin_classes = groups[-1][0], refine_classes(groups[-1][1], leaf)
            if (
                math.prod(int(classes.max()) + 1 for classes in bin_classes)
                <= _RUN_ROWS
            ):
                groups[-1] = (range(leaf_ids.start, leaf + 1), bin_classes)
            else:
                groups.append(
                    (range(leaf, leaf + 1), refine_classes(initial_classes, leaf))
                )
        return groups

    def lookups(self, groups: list[LeafGroup]) -> list[LookupTable]:
        """Build a lookup table per leaf group, summing its Shapley values for every combination of bin classes."""
        tables, lookups = self.shapley_tables(), []
        bit_values = [
            passes.astype(np.uint16) << i for i, passes in enumerate(self.passes)
        ]
        for leaf_ids, bin_classes in groups:
            grid = np.ix_(
                *(np.unique(classes, return_index=True)[1] for classes in bin_classes)
            )
            masks = sum(
                bit[leaf_ids][:, bins]
                for bit, bins in zip(bit_values, grid, strict=True)
            )
            table = tables[
                np.array(leaf_ids)[:, None], masks.reshape(len(leaf_ids), -1)
            ].sum(axis=0)
            lookups.append(
                (
                    [
                        classes * math.prod(masks.shape[i + 2 :])
                        for i, classes in enumerate(bin_classes)
                    ],
                    table,
                )
            )
        return lookups

    def explain(self, inputs: np.ndarray, lookups: list[LookupTable]) -> np.ndarray:
        """Return the Shapley values for each row of `inputs`."""
        bins = [
            np.searchsorted(edges, inputs[:, i]) for i, edges in enumerate(self.edges)
        ]
        total = np.zeros(inputs.shape)
        for offsets, table in lookups:
            total += table.take(
                sum(
                    offset.take(idx) for offset, idx in zip(offsets, bins, strict=True)
                ),
                axis=0,
            )
        return total


def _read_trees(spark: SparkSession, model: GBTClassificationModel) -> list[Tree]:
    """Read each tree's nodes from a saved copy of the model, the only place that exposes their training row counts."""
    model_path = new_scratch_path(spark)
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    trees = [{} for _ in model.treeWeights]
    for node in nodes_df.toArrow().to_pylist():
        trees[node["treeID"]][node["id"]] = node
    return trees


def _is_leaf(node: dict) -> bool:
    return node["leftChild"] < 0


def _is_categorical_split(node: dict) -> bool:
    return node["numCategories"] >= 0


def _compute_bin_edges(trees: list[Tree], num_features: int) -> list[np.ndarray]:
    """Return the upper bin edges for each feature, such that no split separates values within a bin."""
    edges = [{np.inf} for _ in range(num_features)]
    for split in (
        node for tree in trees for node in tree.values() if not _is_leaf(node)
    ):
        bounds = (
            range(split["numCategories"])
            if _is_categorical_split(split)
            else split["leftCategoriesOrThreshold"]
        )
        edges[split["featureIndex"]].update(bounds)
    return [np.array(sorted(bounds), dtype=float) for bounds in edges]


def _iter_leaves(
    tree: Tree, edges: list[np.ndarray]
) -> Iterator[tuple[list[np.ndarray], np.ndarray, float]]:
    """Yield the per-feature bin masks, cover fractions and prediction of each leaf in a tree."""
    stack = [
        (
            tree[0],
            [np.ones(len(bounds), dtype=bool) for bounds in edges],
            np.ones(len(edges)),
        )
    ]
    while stack:
        node, bin_masks, cover_fractions = stack.pop()
        if _is_leaf(node):
            yield bin_masks, cover_fractions, node["prediction"]
            continue
        i = node["featureIndex"]
        split_values = node["leftCategoriesOrThreshold"]
        goes_left = (
            np.isin(edges[i], split_values)
            if _is_categorical_split(node)
            else edges[i] <= split_values[0]
        )
        for child, branch_mask in (
            (tree[node["leftChild"]], goes_left),
            (tree[node["rightChild"]], ~goes_left),
        ):
            child_masks = bin_masks.copy()
            child_fractions = cover_fractions.copy()
            child_masks[i] = bin_masks[i] & branch_mask
            child_fractions[i] *= child["rawCount"] / node["rawCount"]
            stack.append((child, child_masks, child_fractions))


def read_leaves(spark: SparkSession, model: GBTClassificationModel) -> EnsembleLeaves:
    """Extract the leaves of a fitted model."""
    if model.numFeatures > MAX_INPUTS:
        raise ValueError(
            f"Attribution handles up to {MAX_INPUTS} inputs, not {model.numFeatures}"
        )
    trees = _read_trees(spark, model)
    edges = _compute_bin_edges(trees, model.numFeatures)
    bin_masks, cover_fractions, values = [], [], []
    for tree, weight in zip(trees, model.treeWeights, strict=True):
        for leaf_masks, leaf_fractions, prediction in _iter_leaves(tree, edges):
            bin_masks.append(leaf_masks)
            cover_fractions.append(leaf_fractions)
            values.append(prediction * weight * _LOG_ODDS_PER_MARGIN)
    masks_by_feature = [np.stack(masks) for masks in zip(*bin_masks, strict=True)]
    return EnsembleLeaves(
        edges, masks_by_feature, np.stack(cover_fractions), np.array(values)
    )


def explain_predictions(
    scores: DataFrame, model: MetaModel, *extra_cols: str
) -> DataFrame:
    """Return each borrower's `probability`, `base_value` and `factors` array of (feature, attribution).

    The base value and the attributions sum to the log-odds of the probability. `extra_cols` are passed through.
    """
    leaves = read_leaves(scores.sparkSession, model.trees)
    leaf_groups = leaves.runs()

    @F.arrow_udf("array<double>")
    def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookups = leaves.lookups(leaf_groups)
        for batch in batches:
            values = leaves.explain(
                batch.flatten().to_numpy().reshape(len(batch), -1), lookups
            )
            yield pa.FixedSizeListArray.from_arrays(
                values.ravel(), values.shape[1]
            ).cast(pa.list_(pa.float64()))

    borrowers = spread(
        scores.select(*dict.fromkeys(["user_id", *model.inputs, *extra_cols])),
        "user_id",
        ROWS_PER_TASK,
    )
    return (
        model.predict(borrowers)
        .withColumns(
            {
                "feature": F.lit(list(model.inputs)),
                "attribution": shapley_values("model_inputs"),
            }
        )
        .select(
            "user_id",
            F.arrays_zip("feature", "attribution").alias("factors"),
            F.lit(leaves.base_value).alias("base_value"),
            "probability",
            *extra_cols,
        )
    )


def explode_attributions(explanations: DataFrame) -> DataFrame:
    """Explode `factors` into one row per borrower and feature."""
    return explanations.select(
        "user_id", F.inline_outer("factors"), "base_value", "probability"
    )


def attribution_importance(explanations: DataFrame) -> DataFrame:
    """Rank features by mean absolute attribution across all borrowers."""
    mean_abs = round_half_up(F.avg(F.abs("attribution")), 6)
    entry = F.struct(
        (-mean_abs).alias("order"),
        "feature",
        mean_abs.alias("mean_abs_attribution"),
        F.count("*").alias("user_count"),
    )
    entries = (
        explode_attributions(explanations).groupBy("feature").agg(entry.alias("entry"))
    )
    ranked = entries.agg(
        F.posexplode(F.sort_array(F.collect_list("entry"))).alias("position", "ranked")
    )
    return ranked.select(
        "ranked.*", (F.col("position") + 1).alias("importance_rank")
    ).drop("order")


def sort_by_abs_attribution(factors_col: str) -> Column:
    """Sort an array of factors by descending absolute attribution, breaking ties on the first field (the feature)."""
    keyed = F.transform(
        factors_col,
        lambda x: F.struct(
            (-F.abs(x["attribution"])).alias("order"), x.alias("factor")
        ),
    )
    return F.sort_array(keyed)["factor"]


def top_factors(explanations: DataFrame, k: int = 4) -> DataFrame:
    """Return each borrower's top `k` features by absolute attribution, sorting within the row.

    Negative attributions are flagged as `needs_improvement`.
    """
    top_k = F.slice(sort_by_abs_attribution("factors"), 1, k)
    return explanations.select(
        "user_id", F.posexplode(top_k).alias("position", "factor")
    ).select(
        "user_id",
        (F.col("position") + 1).alias("factor_rank"),
        "factor.*",
        (F.col("factor.attribution") < 0).alias("needs_improvement"),
    )

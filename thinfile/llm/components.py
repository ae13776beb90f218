"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.salting import with_group_totals
from thinfile.llm.scratch import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. The smallest node itself is omitted.

    `input_edges` has the columns `left` and `right`. Duplicate edges, self-loops and edges with a null endpoint are
    ignored. High-degree nodes are salted, and the number of iterations grows logarithmically with component size.
    """
    edges = input_edges.select(
        F.greatest("left", "right").alias("larger"),
        F.least("left", "right").alias("smaller"),
    )
    edges = scratch.keep(edges.filter("larger != smaller").distinct())
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, larger, smaller, smaller, larger) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", F.min("neighbour").alias("least")
    )
    new_edges = edges_with_min.filter("neighbour > node").select(
        "neighbour", F.least("node", "least")
    )
    return new_edges.toDF("larger", "smaller").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_totals(
        edges, "larger", "smaller", F.min("smaller").alias("least")
    )
    new_edges = edges_with_min.selectExpr(
        "if(smaller = least, larger, smaller)", "least"
    )
    return new_edges.toDF("larger", "smaller").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1, in which case neither step changes the graph."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0

"""Group near-duplicate documents with MinHash LSH, verifying every match against the full shingle sets.

Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost as much as one document.
2. Each bucket's members are compared with its pivot, the node with the smallest id. This connects nearly every group.
3. If the other members still span several components, they are compared with each other in tiles of bounded size. The
   bucket's heaviest component is never compared with itself. Comparisons are also pruned when the nodes' unique
   shingles rule out a match, as with pages that only share a passage or a template.
"""

from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import SLICE_BYTES, Batches, sliced_udf, slices
from thinfile.llm.columns import unique_column_name
from thinfile.llm.components import connected_components
from thinfile.llm.minhash import MinHashConfig
from thinfile.llm.salting import with_group_totals
from thinfile.llm.scratch import ScratchDir, materialize
from thinfile.operators.frames import broadcast_if_small, look_up

# Target weight of one side of a tile. A node's weight is its shingle count plus an overhead that bounds nodes per tile.
TILE_WEIGHT = 2**19
_NODE_WEIGHT = 512

# Pivot tiles are smaller by this factor, since each extra tile costs only one more copy of the pivot.
_PIVOT_SPLIT = 16

# A bucket has four chunk types: far and near nodes outside its heaviest component, then near and far nodes inside it.
# Each type is compared with the types from its first partner (inclusive) to its last partner (exclusive).
_FIRST_PARTNER = [1, 0, 0, 1]
_LAST_PARTNER = [3, 4, 2, 2]


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether the row has that id).

    A text that is null or has no words has an empty shingle set and matches nothing. Duplicate rows each get the same
    result. A row with a null id matches nothing, has a null component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketch_udf = sliced_udf(
        minhash.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    shingle_set_udf = sliced_udf(minhash.evidence, "signature binary, shingles binary")
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.keep(
            docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        doc_nodes = with_group_totals(
            sketches.filter(is_matchable),
            "digest",
            "doc_id",
            F.min("doc_id").alias("node"),
        )
        doc_nodes = scratch.keep(doc_nodes.drop("digest"))
        members = scratch.keep(
            _get_bucket_members(doc_nodes.filter("doc_id = node"), tile_weight, scratch)
        )

        texts = docs.toDF("node", "text").join(
            broadcast_if_small(members.select("node").distinct()), "node", "semi"
        )
        shingle_sets = texts.dropDuplicates(["node"]).select(
            "node", shingle_set_udf("text").alias("evidence")
        )
        shingle_sets = scratch.keep(shingle_sets.select("node", "evidence.*"))

        components = connected_components(
            _compare(_build_pivot_tiles(members), shingle_sets, minhash), scratch
        )
        labelled = _relabel_components(
            doc_nodes.select("doc_id", "n_shingles", F.col("node").alias("component")),
            components,
        )
        unresolved = _find_unresolved_members(
            members, components, shingle_sets, minhash, scratch
        )
        if not unresolved.isEmpty():
            edges = _compare(
                _build_cross_tiles(unresolved, tile_weight, scratch),
                shingle_sets,
                minhash,
            )
            labelled = _relabel_components(
                scratch.keep(labelled), connected_components(edges, scratch)
            )

        singletons = sketches.filter(~is_matchable).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component")
        )
        groups = singletons.unionByName(labelled).withColumnRenamed(
            "component", "component_id"
        )
        return materialize(
            groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id and documents without words are all kept. As long as the ids
    of the dropped rows are small enough to broadcast, only the texts of duplicate rows are shuffled.
    """
    join_key = unique_column_name(docs, "listed_id")
    groups = find_near_duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    id_stats = groups.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )

    def filter_by_ids(condition: str, how: str) -> DataFrame:
        matching_ids = broadcast_if_small(id_stats.filter(condition).select(join_key))
        return docs.filter("doc_id IS NOT NULL").join(
            matching_ids, F.col("doc_id") == F.col(join_key), how
        )

    deduplicated = filter_by_ids("kept AND copies > 1", "semi").dropDuplicates(
        ["doc_id"]
    )
    return (
        filter_by_ids("NOT kept OR copies > 1", "anti")
        .union(deduplicated)
        .union(docs.filter("doc_id IS NULL"))
    )


def _num_chunks(weight: Column, tile_weight: int) -> Column:
    return F.ceil(weight / tile_weight)


def _get_bucket_members(
    nodes: DataFrame, tile_weight: int, scratch: ScratchDir
) -> DataFrame:
    """Return the members of every multi-node bucket, along with the bucket's pivot and chunk count."""
    memberships = nodes.selectExpr(
        "node", f"n_shingles + {_NODE_WEIGHT} AS weight", "explode(buckets) AS bucket"
    )
    num_chunks = _num_chunks(_PIVOT_SPLIT * F.sum("weight"), tile_weight).alias(
        "chunks"
    )
    agg_exprs = F.min("node").alias("pivot"), F.max("node").alias("last"), num_chunks
    # Nearly all buckets have one node, so aggregate only scalars. Materializing them lets Spark split a skewed bucket.
    shared_buckets = scratch.keep(
        memberships.groupBy("bucket")
        .agg(*agg_exprs)
        .filter(F.col("pivot") < F.col("last"))
        .drop("last")
    )
    return memberships.join(shared_buckets, "bucket")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot with each chunk of the nodes that share a bucket with it."""
    pairs = (
        members.filter("node != pivot")
        .groupBy("pivot", "node")
        .agg(F.max("chunks").alias("chunks"))
    )
    pairs = pairs.withColumn(
        "tile", F.xxhash64("pivot", F.pmod(F.xxhash64("node"), F.col("chunks")))
    )
    tile_members = pairs.selectExpr(
        "tile", "stack(2, pivot, true, node, false) AS (node, ask)"
    ).distinct()
    return tile_members.withColumns(
        {"answer": ~F.col("ask"), "component": F.col("node")}
    )


def _compare(
    tile_members: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Compare the nodes within each tile and return the edges between matching components."""
    min_matches = minhash.least_agreement

    def find_edges(batches: Batches) -> Batches:
        parts = (
            batch[part]
            for batch in batches
            for part in slices(batch["shingles"], SLICE_BYTES)
        )
        tiles = groupby(
            (row for part in parts for row in part.to_pylist()), itemgetter("tile")
        )
        edges = (
            edge
            for _, members in tiles
            for edge in minhash.link(list(members), min_matches)
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), names=["left", "right"]
            )

    partitioned = (
        tile_members.join(shingle_sets, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return partitioned.mapInArrow(find_edges, "left long, right long")


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    merged = look_up(df, components.toDF("component", "merged"), "component")
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    is_multi_component = (F.min("component") < F.max("component")).alias("mixed")
    return with_group_totals(
        members, "bucket", "node", is_multi_component, having=F.col("mixed")
    ).drop("mixed")


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHashConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the bucket members that could still match a member of another component.

    A shingle is unique (`private`) if no other candidate has it. The similarity threshold limits how many unshared
    shingles a match can have. Nodes with more unique shingles than that are pruned. Nodes with over half the limit are
    flagged `far`, and two `far` nodes cannot match.
    """
    candidates = members.filter("node != pivot").join(components, "node", "left")
    candidates = candidates.select(
        "bucket", "node", "weight", F.coalesce("component", "node").alias("component")
    )
    candidates = scratch.keep(_filter_multi_component_buckets(candidates))

    unpack_udf = sliced_udf(_unpack_int64_lists, "array<long>")
    shingles = shingle_sets.join(candidates, "node", "semi").select(
        "node", unpack_udf("shingles").alias("shingles")
    )
    by_shingle = shingles.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = candidates.join(
        unique_shingles.groupBy("node").agg(F.count("*").alias("private")),
        "node",
        "left",
    )
    numerator, denominator = minhash.threshold.as_integer_ratio()
    mismatch = numerator * F.zeroifnull("private")
    max_mismatch = (denominator - numerator) * (
        F.col("weight") - _NODE_WEIGHT - F.zeroifnull("private")
    )
    return scratch.keep(
        with_counts.filter(mismatch <= max_mismatch)
        .withColumn("far", 2 * mismatch > max_mismatch)
        .drop("private")
    )


def _unpack_int64_lists(packed: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(value, np.int64) for value in packed.to_pylist()],
        pa.list_(pa.int64()),
    )


def _build_cross_tiles(
    members: DataFrame, tile_weight: int, scratch: ScratchDir
) -> DataFrame:
    """Hash each bucket's members into chunks, and build a tile for every pair of chunks that could contain a match."""
    is_far = F.col("far")
    chunk_offsets = F.col("starts")
    weights = members.groupBy("bucket", "component").agg(
        F.sum(F.col("weight") * (~is_far).cast("int")).alias("near"),
        F.sum(F.col("weight") * is_far.cast("int")).alias("far"),
    )
    heaviest = F.max(F.struct("near", "far", "component"))
    type_weights = [
        F.sum("far") - heaviest["far"],
        F.sum("near") - heaviest["near"],
        heaviest["near"],
        heaviest["far"],
    ]
    offsets_expr = F.array(
        *accumulate(
            (_num_chunks(weight, tile_weight) for weight in type_weights),
            initial=F.lit(0),
        )
    )
    layouts = weights.groupBy("bucket").agg(
        heaviest["component"].alias("heaviest"), offsets_expr.alias("starts")
    )

    chunk_type = F.when(
        F.col("component") == F.col("heaviest"), 2 + is_far.cast("int")
    ).otherwise(1 - is_far.cast("int"))
    partner_start = chunk_offsets[F.lit(_FIRST_PARTNER)[chunk_type]]
    partner_end = chunk_offsets[F.lit(_LAST_PARTNER)[chunk_type]]
    chunk_pairs = look_up(members, scratch.keep(layouts), "bucket").select(
        "bucket",
        "node",
        "component",
        (
            chunk_offsets[chunk_type]
            + F.pmod(
                F.xxhash64("node"),
                chunk_offsets[chunk_type + 1] - chunk_offsets[chunk_type],
            )
        ).alias("own"),
        F.explode(
            F.when(
                partner_start < partner_end, F.sequence(partner_start, partner_end - 1)
            )
        ).alias("other"),
    )
    return chunk_pairs.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        "node",
        "component",
        (F.col("own") <= F.col("other")).alias("ask"),
        (F.col("own") >= F.col("other")).alias("answer"),
    )

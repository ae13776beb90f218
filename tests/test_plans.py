"""Check that physical plans and partitioning scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import make_input_df, write_tables
from tests.comparing import assert_same_rows, get_physical_plan
from thinfile.cli import QUERIES
from thinfile.operators import cleaning, frames
from thinfile.operators.features.literacy import compute_learning_streaks
from thinfile.operators.features.store import feature_store
from thinfile.plans import layers
from thinfile.queries.inputs import load_cleaned_uploads
from thinfile.sources.folder import read_table, read_uploads, write_csv
from thinfile.sources.schemas import UPLOADS
from thinfile.sources.warehouse import Warehouse

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def skewed(cluster_like):
    """Return a skewed DataFrame in which one user_id accounts for a third of the rows."""
    user_id = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    return cluster_like.range(0, NUM_ROWS, 1, 16).withColumn("user_id", user_id)


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


def test_feature_store_scans_transactions_twice_and_joins_without_extra_shuffles(
    cluster_like, folder
):
    plan = get_physical_plan(feature_store(load_cleaned_uploads(cluster_like, folder)))
    scan_keys = re.findall(r"FileScan parquet \[(\w+)", plan)
    assert sorted(scan_keys) == [
        "bill_id",
        "engagement_id",
        "log_id",
        "record_id",
        "txn_id",
        "txn_id",
        "user_id",
    ]
    exchange_children = re.findall(r"Exchange.*\n(?:\W*Project.*\n)*\W*(\w+)", plan)
    assert set(exchange_children) <= {"HashAggregate", "SortAggregate"}


def test_evaluation_report_scans_each_table_once_and_joins_once(cluster_like, folder):
    plan = get_physical_plan(QUERIES["evaluation_report"](cluster_like, folder))
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


@pytest.mark.parametrize(
    ("name", "is_split"),
    [('a "quoted", name', True), ("two\nlines", False), ("a\rb", False)],
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, name, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    profiles = make_input_df(
        session,
        "user_profiles",
        user_id=list(map(str, range(1000))),
        state=["plain"] * 999 + [name],
    )
    uploads_dir = write_tables(
        tmp_path, {dataset: [{}] for dataset in UPLOADS if dataset != "user_profiles"}
    )
    write_csv(profiles.coalesce(1), f"{uploads_dir}/user_profiles.csv")
    assert (
        read_table(session, uploads_dir, "user_profiles").rdd.getNumPartitions() > 1
    ) == is_split
    raw_df = layers.load_raw_tables(
        Warehouse(session), read_uploads(session, uploads_dir)
    )["user_profiles"]
    assert (len(raw_df.inputFiles()) > 1) == is_split
    assert_same_rows(raw_df.drop("ingested_at"), profiles)


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster_like, folder):
    plan = get_physical_plan(QUERIES["monthly_cashflow"](cluster_like, folder))
    assert "GreaterThan(amount,0.0)" in plan
    assert "merchant" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "clean_device_logs",
        "clean_literacy",
        "component_breakdown",
    ],
)
def test_row_level_queries_do_not_shuffle(cluster_like, folder, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](cluster_like, folder))


def test_on_time_running_count_avoids_partition_skew(skewed):
    bills = skewed.withColumns(
        {"bill_type": F.lit("gas"), "month": F.lit(3), "is_on_time": F.lit(True)}
    )
    running_counts = cleaning.with_on_time_running_count(bills)
    assert max_partition_share(running_counts) < 0.1
    assert (
        running_counts.filter("user_id = 'hot'").first()["on_time_cumsum"]
        == NUM_ROWS / 3
    )


def test_learning_streaks_avoid_partition_skew(skewed):
    sessions = skewed.selectExpr(
        "user_id", "string(id) AS engagement_id", "DATE '2025-07-01' AS session_date"
    )
    streaks = compute_learning_streaks(sessions)
    assert max_partition_share(streaks) < 0.3
    streak_stats = streaks.filter("user_id = 'hot'").agg(
        F.count_distinct("streak"), F.max("streak")
    )
    assert tuple(streak_stats.first()) == (NUM_ROWS // 3, NUM_ROWS // 3)


def test_lookup_join_avoids_partition_skew(skewed):
    lookup_df = (
        skewed.select("user_id")
        .distinct()
        .filter("user_id != '1'")
        .withColumn("entry", F.col("user_id"))
    )
    joined_df = frames.look_up(skewed, lookup_df, "user_id")
    assert max_partition_share(joined_df) < 0.1
    assert_same_rows(
        joined_df.filter("entry IS DISTINCT FROM user_id")
        .select("user_id", "entry")
        .distinct(),
        [("1", None)],
    )


@pytest.mark.parametrize(
    ("text_length", "is_broadcast"),
    [(10, True), (frames.BROADCAST_BYTES // 1000, False)],
)
def test_broadcast_join_depends_on_measured_size(
    cluster_like, skewed, text_length, is_broadcast
):
    texts = cluster_like.range(1000).withColumn(
        "text", F.repeat(F.lit("x"), text_length)
    )
    assert (
        "Broadcast"
        in get_physical_plan(skewed.join(frames.broadcast_if_small(texts), "id"))
    ) == is_broadcast


@pytest.mark.parametrize(
    "name", ["grade_quizzes", "module_progress", "retrieve_top_chunks", "build_prompts"]
)
def test_queries_do_not_shuffle_on_low_cardinality_lookup_keys(
    cluster_like, folder, name
):
    (shuffle_keys,) = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(QUERIES[name](cluster_like, folder)),
    )
    assert re.search("sheet_id|user_id|utterance_id", shuffle_keys)

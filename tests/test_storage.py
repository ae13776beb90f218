from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from thinfile.operators import changes
from thinfile.session import get_shared_dir, create_small_df
from thinfile.sources.versioned import VersionedTable
from thinfile.sources.warehouse import Warehouse


def rows(spark, **values):
    return create_small_df(spark, list(values.items()), "user_id string, value int")


def test_scratch_space_is_inside_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(urlparse(Warehouse(spark).location).path).is_relative_to(checkpoint_dir)
    assert get_shared_dir(spark) == get_shared_dir(spark)


def test_shared_dir_does_not_fall_back_to_local_temp_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_overwrites_rows_and_schema(spark, warehouse):
    warehouse.publish("things", spark.range(5))
    published = warehouse.publish("things", rows(spark, a=1), stamp="written_at")
    assert published.columns == ["user_id", "value", "written_at"]
    assert_same_rows(
        spark.table(f"{warehouse.database}.things").drop("written_at"), [("a", 1)]
    )


def test_table_missing_from_catalog_is_read_from_its_path(spark, tmp_path):
    location = str(tmp_path / "a lender's tables")
    Warehouse(spark, location).publish("things", rows(spark, a=1))
    reopened = Warehouse(spark, location, database="later_catalog")
    assert_same_rows(reopened.read("things"), [("a", 1)])
    with pytest.raises(FileNotFoundError):
        reopened.read("others")


@pytest.mark.parametrize("rows_per_bucket", [1, 100])
def test_time_travel_reads_every_version_across_snapshots(
    spark, tmp_path, rows_per_bucket
):
    table = VersionedTable(
        spark,
        str(tmp_path),
        ["user_id"],
        snapshot_every=2,
        rows_per_bucket=rows_per_bucket,
    )
    table.overwrite(rows(spark, a=1, b=2))
    table.update(rows(spark, a=None, stranger=9))
    table.upsert(rows(spark, b=3, c=4))
    table.overwrite(rows(spark, c=4, d=5))
    table.upsert(rows(spark, a=6))
    expected_states = [
        {"a": 1, "b": 2},
        {"a": None, "b": 2},
        {"a": None, "b": 3, "c": 4},
        {"c": 4, "d": 5},
        {"a": 6, "c": 4, "d": 5},
    ]
    reopened = VersionedTable(spark, str(tmp_path), ["user_id"])
    for version, state in enumerate(expected_states):
        assert_same_rows(reopened.read(version), list(state.items()))
    assert_same_rows(
        changes.get_snapshot_as_of(reopened.changes()).select("user_id", "value"),
        list(expected_states[-1].items()),
    )
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "v2",
        "v3",
    ]
    with pytest.raises(ValueError, match="versions 0 to 4"):
        reopened.read(5)


def test_update_writes_only_changed_rows(spark, warehouse):
    table = warehouse.versioned("things")
    table.overwrite(rows(spark, a=1, b=2, c=3))
    table.update(rows(spark, a=1, b=5))
    assert_same_rows(
        table.changes(since=1).select("user_id", "change_type", "value"),
        [("b", changes.PREIMAGE, 2), ("b", changes.POSTIMAGE, 5)],
    )


def test_key_lookup_prunes_other_buckets_in_every_version(spark, tmp_path):
    all_users = spark.range(4000).selectExpr("concat('u', id) AS user_id", "0 AS value")
    table = VersionedTable(spark, str(tmp_path), ["user_id"], rows_per_bucket=200)
    table.overwrite(all_users)
    table.update(all_users.withColumn("value", F.lit(1)))
    table.update(rows(spark, u7=2))
    bucket_df = table.read_around(rows(spark, u7=None))
    assert (len(bucket_df.inputFiles()), len(table.read().inputFiles())) == (3, 41)
    assert bucket_df.count() < 400 and dict(bucket_df.collect())["u7"] == 2


def test_overwrite_updates_ignored_columns_without_recording_changes(spark, warehouse):
    table = warehouse.versioned("things")
    for timestamp in (1, 2):
        table.overwrite(
            rows(spark, a=1, b=None).withColumn("time", F.lit(timestamp)),
            ignore=["time"],
        )
    assert table.changes(since=1).isEmpty()
    assert_same_rows(table.read(), [("a", 1, 2), ("b", None, 2)])
    assert_same_rows(table.read(0), [("a", 1, 1), ("b", None, 1)])


def test_overwrite_supports_schema_evolution(spark, warehouse):
    table = warehouse.versioned("things")
    table.overwrite(rows(spark, a=1, b=2).withColumn("old", F.lit("x")))
    table.overwrite(
        rows(spark, a=1, b=3).selectExpr(
            "user_id", "bigint(value) AS value", "true AS new"
        )
    )
    table.update(rows(spark, a=0).selectExpr("user_id", "false AS new"))
    assert_same_rows(
        table.read(0).select("user_id", "value", "old"), [("a", 1, "x"), ("b", 2, "x")]
    )
    assert_same_rows(table.read(), [("a", 1, False), ("b", 3, True)])
    change_feed = (
        table.changes(until=1)
        .filter("user_id = 'b' OR commit_version = 1")
        .select("change_type", "value", "new")
    )
    assert_same_rows(
        change_feed,
        [
            (changes.INSERT, 2, None),
            (changes.PREIMAGE, 2, None),
            (changes.POSTIMAGE, 3, True),
        ],
    )


def test_snapshot_of_uncommitted_overwrite_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["user_id"])
    table.overwrite(rows(spark, a=1))
    table.overwrite(rows(spark, lost=2))
    (tmp_path / "changes" / "v1" / "_version.json").unlink()
    table.upsert(rows(spark, b=3))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_update_rejects_duplicate_keys_and_unknown_columns(spark, warehouse):
    table = warehouse.versioned("things")
    table.overwrite(rows(spark, a=1))
    with pytest.raises(ValueError, match="more than once"):
        table.update(rows(spark, a=2).union(rows(spark, a=3)))
    with pytest.raises(ValueError, match="no columns"):
        table.update(rows(spark, a=2).withColumnRenamed("value", "other"))
    assert table.latest_version() == 0


def test_uncommitted_version_is_ignored_and_then_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["user_id"])
    table.overwrite(rows(spark, a=1))
    table.upsert(rows(spark, a=2, b=2))
    (tmp_path / "changes" / "v1" / "_version.json").unlink()
    assert_same_rows(table.read(), [("a", 1)])
    assert table.upsert(rows(spark, a=3)) == 1
    assert_same_rows(table.read(), [("a", 3)])


def test_applying_change_feed_reproduces_new_snapshot(spark):
    old_df = rows(spark, same=None, gone=1, changed=None).withColumn("seen", F.lit(1))
    new_df = rows(spark, same=None, added=2, changed=3).withColumn("seen", F.lit(2))
    change_feed = changes.diff_snapshots(old_df, new_df, ignore=["seen"]).withColumn(
        "commit_version", F.lit(1)
    )
    assert sorted(row["user_id"] for row in change_feed.collect()) == [
        "added",
        "changed",
        "changed",
        "gone",
    ]
    assert_same_rows(
        changes.apply_changes(old_df, change_feed).drop("seen"), new_df.drop("seen")
    )


def test_registry_saves_consecutive_versions_with_model_cards(warehouse):
    registry = warehouse.models
    registry.save("trial", "model", None, {"inputs": ["a"]}, {"auc": 0.5})
    registry.save("trial", "model", None, {"inputs": ["a", "b"]}, {"auc": None})
    assert registry.versions("model") == [1, 2]
    assert registry.card("model").parameters == {"inputs": ["a", "b"]}
    assert registry.card("model", 1).metrics == {"auc": 0.5}
    with pytest.raises(FileNotFoundError, match="version 3"):
        registry.card("model", 3)

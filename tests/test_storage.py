"""Tests for streaming sink tables, scratch storage and scoped Spark configuration."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, explode, floor, lit

from routetally.operators.counts import sum_by
from routetally.session import settings
from routetally.sinks import upsert_table
from routetally.sinks.batch_table import BatchTable
from routetally.sinks.upsert_table import (
    MergeOnReadTable,
    UpsertTable,
    find_obsolete_paths,
)
from routetally.storage import (
    Location,
    ScratchFolder,
    materialize,
    passing_scratch,
    release_materialized,
    shared_folder,
)
from routetally.streaming import state
from tests.support import to_multiset, tuples

TABLE_DDL = "key long, n long"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: UpsertTable(
        spark, str(tmp_path), TABLE_DDL, floor(col("key") / 10), **options
    )


def add(table, keys, batch_id=None):
    changes_df = table.spark.range(1).select(
        explode(lit(keys)).alias("key"), lit(1).alias("n")
    )
    table.merge(
        changes_df,
        lambda existing_df, updates_df: sum_by(
            existing_df.unionByName(updates_df), ["key"], "n"
        ),
        batch_id,
    )


def test_merge_rewrites_only_affected_partitions(open_table):
    table = open_table()
    assert not table.exists() and tuples(table.read()) == []
    add(table, [-1, 11])
    files_before = set(table.read().inputFiles())
    add(table, [11, 12])
    assert dict(tuples(table.read())) == {-1: 1, 11: 2, 12: 1}
    assert [
        path.split("/")[-2] for path in files_before & set(table.read().inputFiles())
    ] == ["slice=-1"]


def test_batch_merge_is_idempotent_after_repair_and_restart(open_table):
    add(open_table(), [1], batch_id=0)
    add(open_table(), [1])
    add(open_table(), [1], batch_id=0)
    add(open_table(), [2], batch_id=1)
    assert dict(tuples(open_table().read())) == {1: 2, 2: 1}


def test_failed_merge_preserves_last_committed_version(open_table, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    add(open_table(), [1], batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "move_to", simulate_crash)
        add(open_table(), [1, 25], batch_id=1)
    assert dict(tuples(open_table().read())) == {1: 1}
    add(open_table(), [1, 25], batch_id=1)
    assert dict(tuples(open_table().read())) == {1: 2, 25: 1}


def test_run_deletes_own_obsolete_paths_and_lists_those_from_earlier_runs(
    spark, open_table, tmp_path
):
    add(open_table(), [1])
    upsert_table._MADE.clear()
    table = open_table(versions_kept=2)
    for keys in ([50], [1], [1], [1]):
        add(table, keys)
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("v*")) == [
        "v1",
        "v2",
        "v4",
        "v5",
    ]
    assert sorted(int(path.stem) for path in tmp_path.glob("_versions/*.json")) == [
        1,
        4,
        5,
    ]
    assert dict(tuples(table.read())) == {1: 4, 50: 1}
    obsolete_paths = [tmp_path / "_versions" / f"{1:012d}.json", *tmp_path.glob("v1-*")]
    assert find_obsolete_paths(spark, str(tmp_path)) == list(map(str, obsolete_paths))


def test_sequential_writers_respect_version_retention(open_table, tmp_path):
    for batch_id in range(10):
        add(open_table(versions_kept=2), [1], batch_id)
    assert (
        len(list(tmp_path.glob("v*")))
        == len(list(tmp_path.glob("_versions/*.json")))
        == 2
    )


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        TABLE_DDL,
        ["key"],
        lambda df: sum_by(df, ["key"], "n"),
        buckets=2,
    )
    table.append(spark.range(20_000).selectExpr("id AS key", "1 AS n"))
    base_files = set(table.read().inputFiles())
    delta_df = spark.range(1).selectExpr("7L AS key", "1 AS n")
    for batch_id in [*range(10), 9]:
        table.append(delta_df, batch_id)
    assert base_files < set(table.read().inputFiles()) and sorted(
        map(len, table.parts().values())
    ) == [1, 4]
    assert (
        tuples(table.with_keys_of(delta_df))
        == tuples(table.read().filter("n > 1"))
        == [(7, 11)]
    )
    assert (
        len(base_files & set(table.with_keys_of(delta_df).inputFiles()))
        == len(base_files) // 2
    )


def test_upsert_replaces_rows_by_key_including_null_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TABLE_DDL, lit(0))
    for rows in ([(None, 1), (1, 1), (2, 1)], [(None, 5), (2, 5), (3, 5)], []):
        table.upsert(spark.createDataFrame(rows, TABLE_DDL), ["key"])
    assert to_multiset(table.read()) == to_multiset([(None, 5), (1, 1), (2, 5), (3, 5)])


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    with pytest.raises(Exception, match="power cut"):
        table.append(
            spark.range(8).filter(assert_true(col("id") < 7, "power cut").isNull()), 0
        )
    assert tuples(table.read()) == []
    table.append(spark.range(2), 0)
    files = table.read().inputFiles()
    table.append(spark.range(5), 0)
    assert table.read().inputFiles() == files
    assert sorted(tuples(table.read())) == [(0,), (1,)]


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = Location(spark, shared_folder(spark))
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(shared_dir.holds(Location(spark, path)) for path in files)


def test_scratch_directory_is_deleted_on_context_exit(spark):
    with ScratchFolder(spark, "test") as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir.path}/rows")
    assert not scratch_dir.exists()


def test_scratch_tables_can_be_released_early(spark):
    released_df, retained_df = (materialize(spark.range(3), "test") for _ in range(2))
    with passing_scratch():
        scoped_df = materialize(spark.range(3), "test")
    release_materialized(released_df)
    assert [
        Location(spark, df.inputFiles()[0]).exists()
        for df in (released_df, scoped_df, retained_df)
    ] == [0, 0, 1]


def test_shared_directory_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_state_store_defaults_to_rocksdb_unless_configured(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert state.state_defaults(spark) == state.ROCKSDB_STATE_CONF
    with settings(spark, {provider_key: spark.conf.get(provider_key)}):
        assert state.state_defaults(spark) == {}


def test_local_mode_uses_one_state_partition_per_core_unless_configured(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    default_session = spark.newSession()
    default_session.conf.unset(partitions_key)
    assert state.state_defaults(default_session)[partitions_key] == "4"
    assert partitions_key not in state.state_defaults(spark)


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": 77, "spark.sql.cbo.enabled": True}
    with pytest.raises(RuntimeError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise RuntimeError
    assert spark.conf.getAll == original_conf

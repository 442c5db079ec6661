"""Tests that warehouse table writes are atomic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger import session
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import (
    BatchPosition,
    ConcurrentWriteError,
    MissingTableError,
)
from tests.builders import sorted_rows
from tests.faults import unreadable


def ids(df) -> list[int]:
    return [id_ for (id_,) in sorted_rows(df, "id")]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.table("t").replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.table("t").append(failing_df)
    warehouse.table("t").stage(spark.range(50, 60))
    assert ids(warehouse.table("t").append(spark.range(3, 4)).read()) == [0, 1, 2, 3]


def test_reader_has_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.table("t").replace(spark.range(2)).read()
    warehouse.table("t").replace(spark.range(0))
    assert (ids(snapshot_df), ids(warehouse.read("t"))) == ([0, 1], [])


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5, 6))
    assert ids(warehouse.read("t")) == [0]


def test_batch_append_is_idempotent_per_feed(spark, warehouse):
    for start, batch in enumerate(
        [
            BatchPosition("a", 0),
            BatchPosition("a", 0),
            BatchPosition("b", 0),
            BatchPosition("a", 1),
            BatchPosition("a", 0),
        ]
    ):
        warehouse.table("t").append(spark.range(start, start + 1), batch)
    assert ids(warehouse.read("t")) == [0, 2, 3]


def test_only_specified_partitions_are_replaced(spark, warehouse):
    def create_df(*rows):
        return spark.createDataFrame(rows, "part int, id long")

    warehouse.table("t", partition_by="part").append(
        create_df((1, 1), (11, 2), (None, 3))
    )
    warehouse.table("t").replace_partitions(create_df((11, 4), (None, 5)), [1, None])
    assert sorted_rows(warehouse.read("t")) == [(None, 5), (11, 2), (11, 4)]


def test_replace_keys_preserves_unaffected_rows_and_files(spark, warehouse):
    table = warehouse.table("t").append(spark.range(0, 9, numPartitions=3))
    original_files = set(table.read().inputFiles())
    for replaced_id in (4, 8):
        warehouse.table("t").replace_keys(
            spark.range(10 * replaced_id, 10 * replaced_id + 1),
            spark.range(replaced_id, replaced_id + 1),
        )
    assert ids(warehouse.read("t")) == [0, 1, 2, 3, 5, 6, 7, 40, 80]
    assert len(original_files & set(warehouse.read("t").inputFiles())) == 1


def test_compaction_preserves_rows_and_batch_positions(spark, warehouse):
    for batch_id in range(3):
        warehouse.table("t").append(
            spark.range(batch_id, batch_id + 1), BatchPosition("feed", batch_id)
        )
    compacted = warehouse.table("t").compact()
    assert (ids(compacted.read()), len(compacted.read().inputFiles())) == ([0, 1, 2], 1)
    assert warehouse.table("t").has(BatchPosition("feed", 2))
    assert len(compacted.unused_folders()) == 3


@pytest.mark.parametrize("partition_by", [None, "hidden"])
def test_small_feed_writes_are_auto_compacted(
    spark, warehouse, monkeypatch, partition_by
):
    monkeypatch.setattr("skyledger.sources.warehouse.WRITES_PER_MERGE", 3)
    for batch_id in range(10):
        table = warehouse.table("t", partition_by)
        df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        table.append(table.stage(df, df.id % 2), BatchPosition("feed", batch_id))
    assert ids(warehouse.read("t")) == list(range(10)) and len(table.paths) == 2 + bool(
        partition_by
    )
    assert not partition_by or ids(table.read_partitions("1".__eq__)) == [1, 3, 5, 7, 9]


def test_max_id_lookup_scans_only_new_writes(spark, warehouse):
    table = warehouse.table("t").append(spark.range(50, 52))
    scanned_files = table.read().inputFiles()
    assert table.highest("id") == 51
    table.append(spark.range(3))
    with unreadable(scanned_files):
        assert warehouse.table("t").highest("id") == 51
        assert warehouse.table("t").append(spark.range(70, 71)).highest("id") == 70
    assert warehouse.table("t").replace(spark.range(2)).highest("id") == 1


def test_large_writes_are_not_auto_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("skyledger.sources.warehouse.WRITES_PER_MERGE", 2)
    monkeypatch.setattr("skyledger.sources.warehouse.SMALL_WRITE_BYTES", 5000)
    [large_write_path] = (
        warehouse.table("t").append(spark.range(9000), BatchPosition("feed", 0)).paths
    )
    for batch_id in (1, 2):
        table = warehouse.table("t").append(
            spark.range(1, numPartitions=1), BatchPosition("feed", batch_id)
        )
    assert large_write_path in table.paths and (
        len(table.paths),
        table.read().count(),
    ) == (2, 9002)


def test_multi_table_transaction_is_visible_only_after_commit_and_fails_on_conflict(
    spark, warehouse
):
    def run_transaction(num_rows: int, before_commit) -> None:
        tables = warehouse.snapshot("ab")
        with warehouse.together(tables):
            for table in tables:
                table.replace(spark.range(num_rows))
            before_commit()

    exists_before_commit = []
    run_transaction(1, lambda: exists_before_commit.append(warehouse.table("a").exists))
    with pytest.raises(ConcurrentWriteError):
        run_transaction(3, lambda: warehouse.table("a").append(spark.range(7, 8)))
    assert (
        exists_before_commit,
        ids(warehouse.read("a")),
        ids(warehouse.read("b")),
    ) == ([False], [0, 7], [0])


def test_read_and_checkpoint_do_not_modify_session_config(spark, sample_tables):
    caller_session = spark.newSession()
    original_conf = caller_session.conf.getAll
    session.checkpoint(Inputs(caller_session, sample_tables).labels)
    assert caller_session.conf.getAll == original_conf


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("t").append(spark.range(1))
    with pytest.raises(ValueError, match="struct<id:bigint>"):
        table.append(spark.range(1).toDF("other"))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("nothing")


def make_mock_session(master: str, shared_folder: str | None) -> mock.Mock:
    return_values = {
        "conf.get.return_value": shared_folder,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return mock.Mock(**return_values, **{"sparkContext.master": master})


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_checkpoints_use_configured_shared_folder(master):
    mock_session = make_mock_session(master, "hdfs:///shared")
    assert session.new_scratch_path(mock_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    mock_session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_CONF_KEY):
        session.get_shared_folder(make_mock_session(master, None))

"""Tests for atomic multi-table transactions on a target."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfledger.sources.scratch import materialize, staging_folder
from shelfledger.sources.target import ConcurrentWriteError, MissingTableError, Target
from tests.support import SimulatedJobFailure, column, get_query_plan, stopping_at


def test_writes_are_visible_only_after_commit(spark, target):
    with target.change() as draft:
        draft.replace("a", spark.range(2))
        draft.append("b", draft.read("a"))
        assert target.latest().tables == []
    assert Target(spark, target.root).latest().row_counts("a", "b", "c") == {
        "a": 2,
        "b": 2,
        "c": 0,
    }
    with pytest.raises(MissingTableError):
        target.read("c")


def test_failed_transaction_rolls_back_rows_state_and_files(spark, target):
    target.replace("a", spark.range(1))
    with stopping_at("b"), target.change() as draft:
        draft.replace("a", spark.range(5))
        draft.state["marker"] = "new"
        draft.replace("b", spark.range(5))
    assert column(target.read("a"), "id") == [0]
    assert target.latest().state == {}
    assert target.unused_folders() == []


def test_readers_have_snapshot_isolation(spark, target):
    target.replace("a", spark.range(1))
    previous_version = target.latest()
    target.replace("a", spark.range(5))
    assert previous_version.read("a").count() == 1
    assert target.unused_folders() == previous_version.paths("a")


def test_only_first_concurrent_commit_succeeds(spark, target):
    with pytest.raises(ConcurrentWriteError), target.change() as draft:
        draft.replace("a", spark.range(1))
        Target(spark, target.root).replace("a", spark.range(2))
    assert target.read("a").count() == 2


def test_partition_overwrite_preserves_files_in_other_partitions(spark, target):
    partition_expr = (col("id") / 10).cast("int")
    target.replace("a", spark.range(0, 30, 10), partition_expr)
    untouched_files = target.latest().read("a", [0]).inputFiles()
    with target.change() as draft:
        draft.replace("a", spark.range(11, 12), partition_expr, only=[1, 2])
    assert column(target.read("a"), "id") == [0, 11]
    assert target.latest().read("a", [0]).inputFiles() == untouched_files
    assert [Path(path).name for path in target.unused_folders()] == ["part=1", "part=2"]

    target.latest().register_views()
    partition_df = spark.sql("SELECT * FROM a WHERE part = 1")
    assert partition_df.collect() == [(11, 1)]
    assert "PartitionFilters: [isnotnull(part" in get_query_plan(partition_df)


def test_append_rejects_schema_mismatch(spark, target):
    target.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="holds"), target.change() as draft:
        draft.append("a", spark.range(1).toDF("other"))


def test_tables_are_readable_by_name_in_sql(spark, target):
    target.replace("numbers", spark.range(4))
    target.latest().register_views()
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 6


def test_staging_files_use_checkpoint_dir_and_are_deleted_on_failure(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with pytest.raises(SimulatedJobFailure), staging_folder(session) as staging_dir:
        (staged_file,) = materialize(
            session.range(0, 1, numPartitions=1), staging_dir
        ).inputFiles()
        raise SimulatedJobFailure
    assert str(tmp_path) in staged_file
    assert not Path(staging_dir.removeprefix("file:")).exists()

"""Tests that outputs are replaced atomically and read back unchanged."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from creditloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    ensure_checkpoint_folder,
)
from creditloom.sources.small import broadcast_if_small
from creditloom.sources.versions import new_version, publish, read_published
from tests.support import get_physical_plan


def test_interrupted_write_keeps_previous_version_published(spark, folder):
    previous_df = publish(spark.range(3), folder)
    with pytest.raises(InterruptedError), new_version(folder) as version_dir:
        spark.range(100).write.parquet(str(version_dir))
        raise InterruptedError
    assert read_published(folder).count() == 3

    publish(spark.range(5), folder)
    assert read_published(folder).count() == 5
    assert previous_df.count() == 3


def test_publish_preserves_unrelated_files(spark, folder):
    (folder / "notes.txt").write_text("keep me")
    publish(spark.range(1), folder)
    assert (folder / "notes.txt").read_text() == "keep me"


def test_read_published_raises_on_missing_output(folder):
    with pytest.raises(FileNotFoundError):
        read_published(folder)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert str(first_dir).startswith(ensure_checkpoint_folder(spark)) and str(
        first_dir
    ) != str(second_dir)
    with pytest.raises(FileExistsError):
        first_dir.make_temporary_folder()


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(5)).rdd.toDebugString()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    joined_df = spark.range(10**9).join(broadcast_if_small(df, max_rows=10), "id")
    plan = get_physical_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "LocalTableScan" in plan

"""Tests for output publishing and the checkpoint directory shared by executors."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows
from tillsift.errors import InputError, SetupError
from tillsift.sources import storage
from tillsift.sources.versions import AppendOnlyTable, VersionedTable, write_parquet
from tillsift.streaming.sinks import RunningSums


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    with pytest.raises(KeyboardInterrupt), table.publish() as version_dir:
        write_parquet(spark.range(5, 9), version_dir)
        raise KeyboardInterrupt
    assert_rows(table.read(), [(0,)])
    table.write(spark.range(7, 8))
    assert_rows(table.read(), [(7,)])
    first_dir, interrupted_dir = sorted(table.superseded() + [version_dir])
    assert_rows(spark.read.parquet(first_dir), [(0,)])
    assert interrupted_dir == version_dir


def test_parquet_readers_see_only_current_version(spark, tmp_path):
    for n_rows in (5, 3):
        VersionedTable(spark, str(tmp_path)).write(spark.range(n_rows))
    assert spark.read.parquet(f"{tmp_path}/current").count() == 3
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    assert pq.read_table(tmp_path).num_rows == 3


@pytest.mark.parametrize(("step", "survivor"), [("write_text", 1), ("rename", 2)])
def test_interrupted_version_swap_loses_no_data(
    spark, tmp_path, monkeypatch, step, survivor
):
    table = VersionedTable(spark, str(tmp_path))
    original_fn = getattr(storage, step)

    def interrupt(spark, path, argument):
        if not path.endswith("/current"):
            raise KeyboardInterrupt
        original_fn(spark, path, argument)

    table.write(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, step, interrupt)
        table.write(spark.range(2))
    assert table.read().count() == survivor
    table.write(spark.range(3))
    assert pq.read_table(tmp_path).num_rows == 3


def test_previous_batch_is_found_without_listing_all_batches(
    spark, tmp_path, monkeypatch
):
    sums = RunningSums(spark, str(tmp_path))
    list_names = storage.list_names
    listed_dirs = []
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: listed_dirs.append(args[1]) or list_names(*args),
    )
    for batch_id in range(3):
        sums.add(spark.range(1).selectExpr("id", "1L AS n"), ["id"], batch_id)
    assert listed_dirs and not any(
        path.endswith(("_published", "_versions")) for path in listed_dirs
    )
    assert_rows(sums.read(), [(0, 3)])


def test_write_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert [Path(path).name[:8] for path in table.superseded()] == ["00000001"]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="nothing has been published"):
        VersionedTable(spark, str(tmp_path)).read()


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_failure(spark):
    with pytest.raises(KeyboardInterrupt), storage.scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        storage.write_text(spark, f"{scratch_dir}/note", "가")
        assert storage.read_text(spark, f"{scratch_dir}/note") == "가"
        raise KeyboardInterrupt
    assert not Path(scratch_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error, substring

from larder.sources import files, store, workspace
from larder.sources.store import StoredTable
from larder.sources.tables import create_small_table
from tests.helpers import collect_by_key


@pytest.fixture
def pairs(spark):
    return lambda entries: create_small_table(
        spark, entries.items(), "key string, value int"
    )


def content(table):
    return collect_by_key(table.read(), "key", "value")


def test_replace_overwrites_table_without_affecting_existing_readers(
    spark, output, pairs
):
    table = StoredTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(pairs({"a": 1}))
    table.replace(pairs({"b": 2}))
    assert content(table) == {"b": 2}
    assert collect_by_key(snapshot_df, "key", "value") == {"a": 1}


def test_failed_write_preserves_previous_version(spark, output, pairs):
    table = StoredTable(spark, output, ["key"])
    table.upsert(pairs({"a": 1}))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).select(raise_error("stopped").cast("string").alias("key"))
        )
    pairs({"a": 99}).write.parquet(f"{output}/00000007")
    assert content(table) == {"a": 1}
    table.upsert(pairs({"b": 2}))
    assert content(table) == {"a": 1, "b": 2}


def test_upserts_replace_by_key_and_are_compacted(spark, output, pairs, monkeypatch):
    monkeypatch.setattr(store, "LAYERS_PER_FOLD", 3)
    table = StoredTable(spark, output, ["key"])
    expected = {}
    for step in range(6):
        updates = {None: step, f"key {step % 4}": step}
        table.upsert(pairs(updates))
        expected |= updates
        assert content(StoredTable(spark, output)) == expected
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3


def test_rejects_mixing_appends_and_upserts(spark, output, pairs):
    table = StoredTable(spark, output, ["key"])
    for allowed_write, rejected_write in (table.upsert, table.append), (
        table.append,
        table.upsert,
    ):
        table.replace(pairs({"a": 1}))
        allowed_write(pairs({"b": 2}))
        with pytest.raises(ValueError, match="not both"):
            rejected_write(pairs({"a": 3}))
        assert content(table) == {"a": 1, "b": 2}


def test_append_compaction_skips_already_compacted_layers(
    spark, output, pairs, monkeypatch
):
    monkeypatch.setattr(store, "LAYERS_PER_FOLD", 3)
    table = StoredTable(spark, output, sole_writer=True)
    monkeypatch.delattr(files, "child_names")
    for step in [*range(7), 1]:
        table.append(pairs({str(step): step}), f"batch-{step}")
    assert content(table) == {str(step): step for step in range(7)}
    layers = {Path(name).parent.name for name in table.read().inputFiles()}
    assert layers == {"00000004", "00000008", "00000009-batch-6"}


def test_write_reads_and_compacts_only_affected_partition(spark, output, pairs):
    table = StoredTable(
        spark, output, ["key"], part=substring("key", 1, 1), sole_writer=True
    )
    expected = {}
    for step in range(48):
        updates = {f"{'abc'[step % 3]}{step % 4}": step}
        table.upsert(pairs(updates))
        expected |= updates
    assert content(StoredTable(spark, output)) == expected
    *_, last_write, last_compaction = sorted(Path(output).iterdir())
    for version in last_write, last_compaction:
        assert [partition.name for partition in version.glob("part=*")] == ["part=c"]
    affected_df = table.read_parts_of(pairs({"c9": 0}))
    scanned_dirs = {
        Path(urlparse(name).path).parent for name in affected_df.inputFiles()
    }
    assert scanned_dirs == {last_compaction / "part=c"}
    assert (
        table.read_parts_of(pairs({"z": 0})).isEmpty()
        and table.upsert(pairs({})).isEmpty()
    )


def test_tagged_write_is_idempotent(spark, output, pairs):
    table = StoredTable(spark, output)
    for key, tag in [("a", "batch-0"), ("b", "batch-1"), ("c", "batch-0")]:
        table.append(pairs({key: 1}), tag)
    assert content(table) == {"a": 1, "b": 1}
    with pytest.raises(ValueError, match="a tag holds"):
        table.append(pairs({}), "../elsewhere")


def test_scratch_tables_use_shared_folder_and_cleanup_is_scoped(spark, pairs):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_first_input_file(workspace.materialize(pairs({"a": 1})))
    with workspace.temporary_scratch(spark):
        scoped_path = get_first_input_file(workspace.materialize(pairs({"b": 2})))
        assert scoped_path.exists()
    assert outer_path.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
    assert outer_path.exists() and not scoped_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

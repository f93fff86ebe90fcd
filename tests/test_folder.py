"""Output folders and scratch space: atomic writes, safe reruns and no deletion of existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal
from workhorizon import execution
from workhorizon.sources import folder as folder_module
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableFolder(spark, str(tmp_path / "saved tables"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


def test_interrupted_transaction_rolls_back(reopen, rows):
    with reopen().transaction() as tables:
        tables.replace("first", rows(("a", 1)), note="kept")
    with pytest.raises(KeyboardInterrupt), tables.transaction():
        tables.replace("first", rows(("a", 2)))
        tables.replace("second", rows())
        tables.progress["step"] = 2
        raise KeyboardInterrupt
    for reader in (tables, reopen()):
        assert (list(reader), reader.progress) == (["first"], {})
        assert reader.properties("first") == {"note": "kept"}
        assert_rows_equal(reader.read("first"), [("a", 1)])


def test_rerun_replaces_tables_without_deleting_files(reopen, rows, tmp_path):
    with reopen().transaction() as tables:
        tables.replace("old", rows(("a", 1)))
    Path(tmp_path, "saved tables", "notes.txt").write_text("not ours")
    paths_before = set(tmp_path.rglob("*"))
    with tables.transaction(replace_all=True):
        tables.replace("empty", rows())
    assert paths_before < set(tmp_path.rglob("*"))
    assert reopen().read("empty").dtypes == [("key", "string"), ("value", "int")]
    assert [name[:8] for name in tables.superseded()] == ["00000001"]
    with pytest.raises(InputError, match="no saved table old"):
        reopen().read("old")


def test_second_concurrent_writer_fails(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    with first_writer.transaction():
        first_writer.replace("table", rows(("a", 1)))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.replace("table", rows(("a", 2)))
    assert_rows_equal(reopen().read("table"), [("a", 1)])


def test_upserts_overwrite_by_key_and_survive_compaction(reopen, rows, monkeypatch):
    monkeypatch.setattr(folder_module, "MAX_CHANGE_SETS", 2)
    with reopen().transaction() as tables:
        tables.replace("latest", rows(("a", 0), ("b", 0), (None, 0)))
    for batch in ([("a", 9), (None, 1)], [("a", 3)], [("c", 1)], [("c", 0), (None, 2)]):
        with reopen().transaction() as tables:
            tables.upsert("latest", rows(*batch), ["key"])
            tables.upsert("largest", rows(*batch), ["key"], newest=["value"])
    assert_rows_equal(
        reopen().read("latest"), [("a", 3), ("b", 0), ("c", 0), (None, 2)]
    )
    assert_rows_equal(reopen().read("largest"), [("a", 9), ("c", 1), (None, 2)])
    keys_df = rows(("b", 0), (None, 0)).select("key")
    assert_rows_equal(reopen().read("latest", only=keys_df), [("b", 0), (None, 2)])


def test_small_appends_are_compacted_and_not_reread_as_new_rows(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(folder_module, "PARTS_PER_MERGE", 2)
    for row_id in range(5):
        with reopen().transaction() as tables:
            tables.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    assert len(reopen().read("log").inputFiles()) == 2
    assert_rows_equal(
        tables.read_stacked(["log"]), [("log", row_id) for row_id in range(5)]
    )
    assert_rows_equal(tables.read_stacked(["log"], tables.version), [("log", 4)])
    assert len(tables.superseded()) == 4


@pytest.mark.parametrize(("split", "lists_files"), [("256b", False), ("128m", True)])
def test_large_appends_and_file_listings_are_not_compacted(
    spark, reopen, monkeypatch, configure, writes, split, lists_files
):
    monkeypatch.setattr(folder_module, "PARTS_PER_MERGE", 2)
    configure("spark.sql.files.maxPartitionBytes", split)
    for _ in range(4):
        with reopen().transaction() as tables:
            tables.append(
                "log", spark.range(0, 100, numPartitions=1), lists_files=lists_files
            )
    assert (len(writes), tables.superseded(), tables.read("log").count()) == (
        4,
        [],
        400,
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = execution.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with execution.scratch_scope(spark):
        execution.run_concurrently(
            lambda size: execution.materialize(spark.range(size)), [1, 2]
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_stale_upserts_do_not_overwrite_compacted_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_module, "MAX_CHANGE_SETS", 1)
    tables = TableFolder(spark, str(tmp_path))
    schema = "key int, made int"
    with tables.transaction():
        tables.replace(
            "cells", spark.createDataFrame([(1, None), (2, None), (3, None)], schema)
        )

    def upsert_and_read(*rows):
        with tables.transaction():
            tables.upsert(
                "cells", spark.createDataFrame(rows, schema), ["key"], ["made"]
            )
        return tables.read("cells")

    upsert_and_read((1, 5))
    assert all("cells-folded" in file for file in upsert_and_read((2, 5)).inputFiles())
    assert_rows_equal(upsert_and_read((1, 4), (2, 6), (3, 1)), [(1, 5), (2, 6), (3, 1)])

"""Test atomic writes to dataset directories, keyed tables and catalog tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from reviewlake import scratch
from reviewlake.schemas import INT, STRING, make_schema
from reviewlake.session import settings
from reviewlake.sources import catalog, folders
from reviewlake.sources.dataset import Dataset
from reviewlake.sources.filesystem import FileSystem
from reviewlake.sources.keyed_table import KeyedTable
from tests.support import (
    assert_rows,
    list_data_files,
    make_failing_df,
    read_file_contents,
    count_scanned_rows,
    table,
)

SCHEMA = make_schema(value=INT, key=STRING)
ROWS = [(1, "a"), (2, "b"), (3, "c")]


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing ``except Exception`` cleanup handlers."""


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "dataset")


def inject_rename_failure(monkeypatch, fail_on_call: int, error: type[BaseException]):
    """Patch ``FileSystem.move`` to raise ``error`` on call number ``fail_on_call`` (1-based)."""
    original_move, calls = FileSystem.move, []

    def failing_move(fs, source, target):
        calls.append(source)
        if len(calls) == fail_on_call:
            raise error
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", failing_move)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_replace_in_place_overwrites_source_dataset_and_keeps_backup(spark, path, fmt):
    folders.write_gold(table(spark, ROWS, SCHEMA), path, fmt)
    original_contents = read_file_contents(path)
    assert_rows(
        folders.replace_in_place(
            folders.read_gold(spark, path, fmt).filter("value > 1"), path, fmt
        ),
        ROWS[1:],
    )
    (backup_dir,) = (Path(path).parent / "_retired" / "dataset").iterdir()
    assert read_file_contents(backup_dir) == original_contents


def test_failed_write_preserves_existing_rows(spark, path):
    folders.write_parquet(table(spark, ROWS, SCHEMA), path)
    with pytest.raises(Exception, match="made to fail"):
        folders.replace_in_place(
            make_failing_df(folders.read_parquet(spark, path)), path
        )
    assert_rows(folders.read_parquet(spark, path), ROWS)


def test_failed_rename_rolls_back_overwrite(spark, path, monkeypatch):
    folders.write_parquet(table(spark, ROWS, SCHEMA), path)
    inject_rename_failure(monkeypatch, 3, OSError)
    with pytest.raises(OSError):
        folders.write_parquet(table(spark, [], SCHEMA), path)
    assert_rows(folders.read_parquet(spark, path), ROWS)


@pytest.mark.parametrize(
    ("fatal_move", "survivors"), [(1, ROWS), (2, ROWS[:1]), (3, ROWS[:1])]
)
def test_overwrite_is_atomic_on_crash_between_renames(
    spark, path, monkeypatch, fatal_move, survivors
):
    folders.write_parquet(table(spark, ROWS, SCHEMA), path)
    inject_rename_failure(monkeypatch, fatal_move, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        folders.write_parquet(table(spark, ROWS[:1], SCHEMA), path)
    assert folders.dataset_exists(spark, path)
    assert_rows(folders.read_parquet(spark, path), survivors)


def test_recovery_does_not_restore_stale_rows(spark, path, monkeypatch):
    folders.write_parquet(table(spark, ROWS, SCHEMA), path, ["key"])
    inject_rename_failure(monkeypatch, 2, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        folders.replace_partitions(table(spark, [(0, "a")], SCHEMA), path, "key", "a")
    folders.write_parquet(table(spark, ROWS[1:], SCHEMA), path, ["key"])
    folders.recover_pending_writes(spark, path)
    assert_rows(folders.read_parquet(spark, path), ROWS[1:])
    folders.retire(spark, path)
    assert not folders.dataset_exists(spark, path)


def test_unknown_format_raises_without_fallback(spark, path):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        folders.write_gold(table(spark, ROWS, SCHEMA), path, "no-such-format")
    assert not Path(path).exists()


@pytest.mark.parametrize("fatal_move", [None, 2, 3, 4, 5, 6])
def test_only_listed_partitions_are_replaced_even_after_crash(
    spark, path, monkeypatch, fatal_move
):
    folders.write_parquet(table(spark, ROWS, SCHEMA), path, ["key"])
    untouched_contents = read_file_contents(f"{path}/key=c")
    new_rows = [(10, "a"), (4, "d")]
    if fatal_move:
        inject_rename_failure(monkeypatch, fatal_move, SimulatedCrash)
        with pytest.raises(SimulatedCrash):
            folders.replace_partitions(
                table(spark, new_rows, SCHEMA), path, "key", "abd"
            )
        folders.recover_pending_writes(spark, path)
    else:
        folders.replace_partitions(table(spark, new_rows, SCHEMA), path, "key", "abd")
    assert_rows(folders.read_parquet(spark, path), [*new_rows, (3, "c")])
    assert read_file_contents(f"{path}/key=c") == untouched_contents


@pytest.mark.parametrize(
    ("more_rows", "compacted"), [(0, "snapshot=4"), (20_000, "merged=4")]
)
def test_upsert_replaces_all_rows_per_key_without_rewriting_large_snapshot(
    spark, path, more_rows, compacted
):
    keyed_table = KeyedTable(spark, path, SCHEMA, ["key"], max_updates=2)
    assert keyed_table.version() is None
    assert_rows(keyed_table.read(), [])
    expected_states = [ROWS + [(index, str(index)) for index in range(more_rows)]]
    keyed_table.create(table(spark, expected_states[0], SCHEMA))
    for batch in (
        [(4, "a"), (5, "a")],
        [(6, "d")],
        [(7, "a"), (8, "b")],
        [],
        [(9, "b"), (9, "b")],
    ):
        keyed_table.upsert(table(spark, batch, SCHEMA))
        expected_states.append(
            batch
            + [
                row
                for row in expected_states[-1]
                if row[1] not in {key for _, key in batch}
            ]
        )
    assert Path(path, compacted).exists()
    for version, state in enumerate(expected_states):
        assert_rows(keyed_table.read(version), state)
        assert_rows(
            keyed_table.rows_for(table(spark, ROWS * 2, SCHEMA), version),
            [row for row in state if row[1] in "abc"],
        )


def test_small_key_lookup_avoids_full_table_scan(spark, path):
    keyed_table = KeyedTable(spark, path, SCHEMA, ["key"])
    df = spark.range(200_000).selectExpr("int(id) AS value", "md5(string(id)) AS key")
    keyed_table.create(df)
    few_keys_df, many_keys_df = (df.filter(f"value < {count}") for count in (2, 300))
    assert count_scanned_rows(keyed_table.rows_for(few_keys_df)) <= 50_000
    assert_rows(keyed_table.rows_for(few_keys_df), few_keys_df)
    assert_rows(keyed_table.rows_for(many_keys_df), many_keys_df)


@pytest.mark.parametrize("fatal_move", [1, 2, 3, 4])
def test_replace_rows_is_atomic_on_crash(spark, path, monkeypatch, fatal_move):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        folders.write_parquet(table(spark, ROWS, SCHEMA).coalesce(1), path)
    dataset = Dataset(spark, path, SCHEMA)
    updates_df = table(spark, [(10, "a")], SCHEMA)
    inject_rename_failure(monkeypatch, fatal_move, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        dataset.replace_rows(updates_df, "key", updates_df)
    assert_rows(dataset.read(), ROWS if fatal_move == 1 else [(10, "a"), *ROWS[1:]])


def test_small_files_are_compacted(spark, path):
    folders.write_parquet(table(spark, ROWS, SCHEMA).coalesce(1), path)
    dataset = Dataset(spark, path, SCHEMA, max_small_files=2)
    file_counts = []
    for key in "xyz":
        inserts_df = table(spark, [(0, key)], SCHEMA)
        dataset.replace_rows(inserts_df, "key", inserts_df)
        file_counts.append(len(list_data_files(path)))
    assert file_counts == [2, 3, 1]
    assert_rows(spark.read.parquet(path), ROWS + [(0, key) for key in "xyz"])


def test_transactional_format_is_written_without_staging(spark, path, monkeypatch):
    df, calls = table(spark, ROWS, SCHEMA), []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, target, **options: calls.append(
            (target, options["format"], options["mode"])
        ),
    )
    monkeypatch.setattr(
        DataFrameReader,
        "format",
        lambda _, fmt: SimpleNamespace(load=lambda source: (source, fmt)),
    )
    assert folders.replace_in_place(df, path, "delta") == (path, "delta")
    assert calls == [(path, "delta", "overwrite")]


def test_upsert_is_idempotent_and_atomic(spark, path):
    keyed_table = KeyedTable(spark, path, SCHEMA, ["key"])
    keyed_table.upsert(table(spark, ROWS, SCHEMA), version=2)
    keyed_table.upsert(table(spark, [(0, "a")], SCHEMA), version=2)
    with pytest.raises(Exception, match="made to fail"):
        keyed_table.upsert(make_failing_df(table(spark, ROWS, SCHEMA)))
    with pytest.raises(ValueError, match="checkpoint"):
        keyed_table.upsert(table(spark, ROWS, SCHEMA), version=1)
    with pytest.raises(FileExistsError):
        keyed_table.create(table(spark, [], SCHEMA))
    assert keyed_table.version() == 2
    assert_rows(keyed_table.read(), ROWS)


def test_publish_copies_data_and_replaces_table_atomically(
    spark, path, tmp_path, monkeypatch
):
    catalog.create_database(spark, "publishing", str(tmp_path / "it's a warehouse"))
    (tmp_path / "it's a warehouse" / "shown").mkdir()
    (tmp_path / "it's a warehouse" / "shown" / "left-by-an-earlier-catalog").write_text(
        "x"
    )
    for rows in (ROWS[:1], ROWS):
        folders.write_gold(table(spark, rows, SCHEMA), path)
        catalog.publish_table(spark, path, "publishing.shown")
    with pytest.raises(Exception, match="made to fail"):
        catalog.publish_dataframe(
            make_failing_df(table(spark, ROWS, SCHEMA)), "publishing.shown"
        )

    assert [
        (entry.name, entry.tableType)
        for entry in spark.catalog.listTables("publishing")
    ] == [("shown", "MANAGED")]
    monkeypatch.setattr(catalog, "retire", Mock(side_effect=OSError("made to fail")))
    with pytest.raises(OSError, match="made to fail"):
        catalog.publish_dataframe(table(spark, [], SCHEMA), "publishing.shown")
    assert_rows(
        catalog.query_table(
            spark, "SELECT * FROM publishing.shown WHERE value > :low", {"low": 1}
        ),
        ROWS[1:],
    )
    spark.sql("DROP TABLE publishing.shown")
    assert_rows(folders.read_gold(spark, path), ROWS)


def test_materialize_writes_to_scratch_dir(spark):
    (materialized_file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.get_scratch_dir(spark).removeprefix("file:") in materialized_file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))

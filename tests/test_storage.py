"""Test table storage, the shared workspace and archive replay."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.sources.archive import export_id, restore_exports
from riskloom.sources.csv_exports import CsvExports
from riskloom.sources.files import Folder
from riskloom.sources.keys import KeySet
from riskloom.sources.tables import KeyedTable, Table, open_table
from riskloom.sources.workspace import (
    checkpoint,
    columnar_checkpoint,
    shared_folder,
    transient_checkpoints,
)
from tests.support import (
    assert_same_rows,
    session_settings,
    get_shuffle_columns,
    stop_before_writing,
    collect_sorted_tuples,
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_interrupted_write_preserves_previous_table(spark, output):
    table = Table(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, (1, "old")))
    with stop_before_writing("full"):
        table.replace(pairs(spark, (1, "lost")))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
    assert collect_sorted_tuples(table.replace(pairs(spark, (1, "new")))) == [
        (1, "new")
    ]
    assert collect_sorted_tuples(spark.read.parquet(*table.folders())) == [(1, "new")]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    Table(spark, str(tmp_path)).replace(pairs(spark, (1, "a")))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_batch_append_is_idempotent_even_after_compaction(spark, output):
    table = Table(spark, output)
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, (batch_id, "a")), batch_id)
    table.compact()
    table.append(pairs(spark, (0, "again")), 0)
    assert collect_sorted_tuples(table.read()) == [(0, "a"), (1, "a")]
    assert len(table.folders()) == 1


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upserts_insert_replace_and_delete(spark, output, compact_after):
    table = KeyedTable(spark, output, ["key"], compact_after)
    table.replace(
        pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (5, "untouched"))
    )
    table.upsert(
        pairs(spark, (1, "e"), (4, "f")),
        0,
        cleared=pairs(spark, (1, None), (2, None), (3, None)),
    )
    table.upsert(pairs(spark, (2, "g"), (2, "h")), 1, cleared=pairs(spark, (4, None)))
    table.upsert(pairs(spark, (1, "replayed")), 0)
    table.upsert(pairs(spark), 2)
    assert collect_sorted_tuples(open_table(spark, output).read()) == [
        (1, "e"),
        (2, "g"),
        (2, "h"),
        (5, "untouched"),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_mock_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session({}))


def test_restored_exports_contain_archived_lines_in_order(spark, awkward_tables):
    archive_path = f"{awkward_tables}/transaction_lines.parquet"
    export_dir = Path(
        restore_exports(spark.read.parquet(archive_path)).removeprefix("file:")
    )
    for file_id, lines in (
        pd.read_parquet(archive_path).sort_values("line_no").groupby("file_id")
    ):
        (restored_file,) = export_dir.glob(f"**/file_id={file_id}/*/part-*")
        assert (
            restored_file.read_text("utf-8").split("\n")[:-1]
            == lines.line_text.tolist()
        )


def test_records_do_not_depend_on_file_splits(spark, awkward_tables):
    lines_df = spark.read.parquet(f"{awkward_tables}/transaction_lines.parquet")
    unsplit_exports = CsvExports.read(spark, restore_exports(lines_df))
    split_dir = restore_exports(lines_df, lines_per_part=70)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        split_exports = CsvExports.read(spark, split_dir)
        records = split_exports.transactions().toArrow()
        inferred_types = split_exports.infer_types(export_id(F.col("file"))).toArrow()
    assert_same_rows(records, unsplit_exports.transactions())
    assert_same_rows(
        inferred_types, unsplit_exports.infer_types(export_id(F.col("file")))
    )


def test_lines_are_not_shuffled_regardless_of_file_count(
    spark, awkward_tables, as_if_large
):
    exports = CsvExports.read(
        spark,
        restore_exports(
            spark.read.parquet(f"{awkward_tables}/transaction_lines.parquet")
        ),
    )
    for result_df in (
        exports.transactions(),
        exports.malformed(),
        exports.infer_types(),
    ):
        assert not any(
            {"line_text", "fields"} & columns
            for columns in get_shuffle_columns(result_df)
        )


def test_reads_repeated_headers_and_bare_carriage_returns_as_data_and_reports_hidden_files(
    spark, tmp_path
):
    # Synthetic exports: the first repeats its header twice and has a carriage return inside a field.
    header = "TransactionId,CustomerId,ProductId,Amount\r\n"
    (tmp_path / "a.csv").write_bytes(
        f'{header}1,1,"a\rb",5\r\n{header}{header}'.encode()
    )
    (tmp_path / "late").mkdir()
    (tmp_path / "late" / "_x.csv").write_text(f"{header}2,2,c,6")
    exports = CsvExports.read(spark, str(tmp_path))
    records = collect_sorted_tuples(
        exports.transactions(), "CustomerId", "ProductId", "Amount"
    )
    assert records == [(None, "ProductId", None)] * 2 + [(1, "a\rb", 5)]
    assert exports.malformed().count() == 0
    assert [path.rpartition("/")[2] for path in exports.skipped] == ["_x.csv"]


def test_committed_batch_ids_are_preserved_when_only_active_folders_are_copied(
    spark, output, tmp_path
):
    table = Table(spark, output)
    for batch_id in (7, "day_1", 8, 3):
        table.append(pairs(spark, (1, str(batch_id))), batch_id)
    table.compact()
    for folder in table.folders():
        shutil.copytree(folder, tmp_path / "kept" / Path(folder).name)
    copied_table = Table(spark, str(tmp_path / "kept"))
    for batch_id in (7, "day_1", 8, 3, 5):
        copied_table.append(pairs(spark, (2, str(batch_id))), batch_id)
    assert collect_sorted_tuples(copied_table.read()) == [
        (1, "3"),
        (1, "7"),
        (1, "8"),
        (1, "day_1"),
        (2, "5"),
    ]


def test_append_avoids_listing_commits_and_reads_tolerate_corrupt_hint_file(
    spark, output, monkeypatch
):
    table = Table(spark, output)
    for batch_id in range(2):
        table.append(pairs(spark, (batch_id, "a")), batch_id)
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "glob")
        table.append(pairs(spark, (2, "a")), 2)
        assert table.has_batch(0) and not table.has_batch(3)
    Path(output, "_newest.json").write_text('["0000')
    assert table.has_batch(2) and table.read().count() == 3


def test_transient_checkpoint_cleanup_preserves_existing_checkpoints(spark):
    def list_checkpoint_files():
        return set(Path(shared_folder(spark).removeprefix("file:")).rglob("part-*"))

    checkpointed_df = checkpoint(spark.range(3))
    initial_files = list_checkpoint_files()
    with transient_checkpoints():
        run_concurrently(
            spark,
            lambda: checkpoint(checkpointed_df),
            lambda: columnar_checkpoint(checkpointed_df),
        )
        assert list_checkpoint_files() > initial_files
    assert list_checkpoint_files() == initial_files and checkpointed_df.count() == 3


@pytest.mark.parametrize(
    ("pushed", "pushed_filter"), [(100, r"In\(key"), (1, r"LessThanOrEqual\(key,9\)")]
)
def test_key_lookup_on_large_table_uses_predicate_pushdown(
    spark, output, as_if_large, monkeypatch, capsys, pushed, pushed_filter
):
    monkeypatch.setattr("riskloom.sources.keys.MAX_PUSHED_KEYS", pushed)
    table = KeyedTable(spark, output, ["key"], sorted_by=["key"])
    table.replace(
        spark.range(100_000).selectExpr(
            "int(id * 7919 % 100000) AS key", "'stored' AS value"
        )
    )
    table.upsert(pairs(spark, (5, "new"), (70_000, "new")), 0)
    result_df = table.read(
        only=KeySet(pairs(spark, (5, None), (9, None), (9, None), (None, None)), "key")
    )
    result_df.explain("formatted")
    assert all(
        re.search(pushed_filter, line)
        for line in re.findall("PushedFilters.*", capsys.readouterr().out)
    )
    assert not any(
        "value" in columns and "_sequence" not in columns
        for columns in get_shuffle_columns(result_df)
    )
    assert collect_sorted_tuples(result_df) == [(5, "new"), (9, "stored")]
    assert (
        sum(
            pd.read_parquet(file).key.min() <= 9
            for file in Path(table.folders()[0]).glob("part-*")
        )
        == 1
    )

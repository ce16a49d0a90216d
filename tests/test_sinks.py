"""Tests for exports and for tables that must survive an interrupted run."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from remitmill.operators.final_table import DECLARED_HEADINGS
from remitmill.plans.ledger import deliveries
from remitmill.schemas import FINAL_FIELDS, FINAL_SCHEMA, HEADINGS
from remitmill.sinks.exports import write_csv
from remitmill.sinks.file_table import FileTable
from remitmill.sinks.ledger import Ledger
from remitmill.sinks.run_folder import RunFolder, get_shared_folder
from tests.support import (
    read_csv_rows,
    make_df,
    read_json_records,
    write_files,
    collect_sorted_rows,
    count_input_rows,
    write_tables,
)

EDGE_CASE_ROW = (
    1,
    1,
    " 7 ",
    "",
    None,
    'A "B", C',
    "two\r\nlines",
    "lone\rreturn",
    Decimal("-12345678.50"),
    "é😀",
    "a\\",
)


def test_csv_export_is_portable_and_replaces_previous_export(spark, tmp_path, folder):
    deliveries.export_entries_csv(
        spark,
        write_tables(tmp_path / "old", settled_entries=[(9, 9, "old")]),
        folder.root,
    )
    rows = [(2, 1, "last"), EDGE_CASE_ROW, (1, 10, "second"), EDGE_CASE_ROW]
    deliveries.export_entries_csv(
        spark, write_tables(tmp_path / "new", settled_entries=rows), folder.root
    )
    headers, csv_rows = read_csv_rows(folder.current("entries_csv"))
    assert headers == {tuple(HEADINGS.values())}
    assert csv_rows == [
        [str(value or "") for value in EDGE_CASE_ROW[2:]],
        ["second"] + [""] * 8,
        ["last"] + [""] * 8,
    ]


def test_amounts_are_written_as_plain_decimals(spark, folder):
    expected_amounts = [
        "12345678.9",
        "0.0005",
        "-0.00012345",
        "-10000000.0",
        "1" + "0" * 40 + ".0",
        "12345678.0",
        "0.001",
        "7.5",
        "0.0",
    ]
    rows = [
        {"doc_id": 1, "row_no": row_no, "amount_settled": float(text)}
        for row_no, text in enumerate(expected_amounts)
    ]
    path = write_csv(
        make_df(
            spark, f"doc_id bigint, row_no int, {FINAL_SCHEMA}", [*rows, {"doc_id": 2}]
        ),
        folder,
    )
    assert [row[6] for row in read_csv_rows(path)[1]] == [*expected_amounts, ""]


def test_json_records_have_nine_fields_in_order(spark, tmp_path, folder):
    deliveries.export_entries_json(
        spark, write_tables(tmp_path, settled_entries=[EDGE_CASE_ROW]), folder.root
    )
    (record,) = read_json_records(folder.current("entries_json"))
    assert list(record.items()) == list(
        zip(HEADINGS.values(), EDGE_CASE_ROW[2:], strict=True)
    )


def test_declared_export_has_exactly_thirteen_columns_in_order(spark, tmp_path, folder):
    deliveries.declared_thirteen_column_export(
        spark, write_tables(tmp_path, settled_entries=[(1, 1)]), folder.root
    )
    columns = spark.read.parquet(folder.current("declared_entries")).columns
    assert len(columns) == 13 and columns == list(DECLARED_HEADINGS.values())


def test_overwrite_preserves_existing_files_and_failed_write_keeps_current_version(
    spark, tmp_path
):
    def fail_midway(path):
        write_files(Path(path), {"part": b"half"})
        raise InterruptedError

    folder = RunFolder(spark, write_files(tmp_path, {"numbers/notes.txt": b"mine"}))
    folder.save("numbers", spark.range(1))
    with pytest.raises(InterruptedError):
        folder.write("numbers", fail_midway)
    assert spark.read.parquet(folder.current("numbers")).count() == 1
    folder.save("numbers", spark.range(2))
    assert spark.read.parquet(folder.current("numbers")).count() == 2
    names = sorted(path.name for path in (tmp_path / "numbers").glob("[!.]*"))
    assert names == ["_CURRENT", "notes.txt", "v00001", "v00002", "v00003"]
    assert (tmp_path / "numbers" / "_CURRENT").read_text() == "v00003\n"


def test_run_folders_default_to_unique_paths_under_shared_folder(spark):
    first_root = RunFolder(spark).root
    second_root = RunFolder(spark).root
    assert first_root != second_root and first_root.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def load(spark, *rows):
    fields = ("doc_id", "row_no", "payment_advice_number", "processed_at")
    values = [
        (doc_id, row_no, advice_number, datetime(2026, month, 1))
        for doc_id, row_no, advice_number, month in rows
    ]
    records = [
        dict(zip(fields, row, strict=True), customer_name="Acme") for row in values
    ]
    return make_df(spark, "settled_entries", records)


def test_ledger_returns_latest_version_regardless_of_load_order(spark, folder):
    ledger = Ledger(spark, folder.root)
    correction_df = load(spark, (2, 1, "7", 2))
    original_df = load(spark, (1, 1, "7", 1), (1, 2, "7", 1), (1, 3, "", 1))
    for batch_df in (correction_df, original_df, correction_df):
        ledger.merge(batch_df)
    assert collect_sorted_rows(ledger.entries(), "doc_id", "row_no") == [(1, 3), (2, 1)]
    ledger.merge(load(spark, (1, 4, "7", 3)))
    assert collect_sorted_rows(ledger.entries(), "doc_id", "row_no") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
    ]


def test_merge_does_not_scan_rows_from_other_dates(spark, folder):
    ledger = Ledger(spark, folder.root)
    ledger.merge(load(spark, *((1, row_no, "7", 1) for row_no in range(1_000))))
    assert (
        count_input_rows(spark, lambda: ledger.merge(load(spark, (2, 1, "7", 2)))) < 100
    )
    assert collect_sorted_rows(ledger.entries(), "doc_id", "row_no") == [(2, 1)]


@pytest.mark.parametrize("first", range(3))
def test_ledger_handles_empty_batches_null_keys_and_duplicate_ids(spark, folder, first):
    edge_case_rows = [
        (1, 1, "7", 1),
        (1, 1, "7", 1),
        (2, 1, None, 1),
        (2, 1, "", 1),
        (None, None, None, 1),
        (3, 1, "8", 1),
    ]
    batches = [
        load(spark),
        load(spark, *edge_case_rows),
        make_df(spark, "settled_entries", [(4, 1)]),
    ]
    ledger = Ledger(spark, folder.root)
    for batch_df in batches[first:] + batches[:first]:
        ledger.merge(batch_df)
    assert collect_sorted_rows(ledger.entries(), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    # A row with an existing key is not reinserted, but still makes its document the current version.
    ledger.merge(load(spark, (3, 1, "7", 1)))
    assert collect_sorted_rows(ledger.entries(), "doc_id") == [
        (None,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def file_table(spark, folder, run_label, use_cache=True):
    """Build a FileTable that emits one row tagged with run_label per file with doc_id < 9 and fails on doc_id 13."""

    def process(files):
        if not files.filter("doc_id = 13").isEmpty():
            raise InterruptedError
        columns = dict.fromkeys(FINAL_FIELDS, F.lit(run_label)) | {
            "row_no": F.lit(1),
            "amount_settled": F.lit(1.0),
        }
        return files.filter("doc_id < 9").withColumns(columns)

    return FileTable(spark, folder.root, process, use_cache)


def make_files_df(spark, *files):
    return make_df(
        spark,
        "advice_files",
        [(doc_id, path, datetime(2026, 1, doc_id)) for doc_id, path in files],
    )


def read_stored_rows(spark, folder):
    return collect_sorted_rows(
        file_table(spark, folder, "unused").entries(),
        "doc_id",
        "path",
        "invoice_number",
    )


def test_merge_skips_processed_files_and_upserts_newer_versions(spark, folder):
    file_table(spark, folder, "stopped").prepare(make_files_df(spark, (2, "a")))
    assert read_stored_rows(spark, folder) == []
    file_table(spark, folder, "first").merge([make_files_df(spark, (2, "a"))] * 2)
    file_table(spark, folder, "second").merge(
        [make_files_df(spark, (1, "a"), (2, "a"), (3, "b"))]
    )
    assert read_stored_rows(spark, folder) == [(2, "a", "first"), (3, "b", "second")]
    file_table(spark, folder, "uncached", use_cache=False).merge(
        [make_files_df(spark, (2, "a"), (9, "b"))]
    )
    assert read_stored_rows(spark, folder) == [(2, "a", "uncached")]


def test_batches_are_committed_in_order_until_first_failure(spark, folder):
    batches = [make_files_df(spark, file) for file in ((1, "a"), (13, "b"), (3, "c"))]
    with pytest.raises(InterruptedError):
        file_table(spark, folder, "first").merge(batches)
    assert read_stored_rows(spark, folder) == [(1, "a", "first")]

"""Tests for detecting unreadable uploads. All files, including the corrupt ones, are synthetic."""

from remitmill.plans.runs.uploads import uploaded_files_to_entries
from tests.samples import build_workbook_from_xml
from tests.support import collect_sorted_rows, count_input_rows, write_tables

FILES_SCHEMA = "doc_id bigint, content binary"
DAMAGED = "A part is damaged."
EMPTY = "The file is empty."


def test_unreadable_file_detection_does_not_scan_valid_cells(spark, tmp_path, folder):
    header_xml = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    row_xml = f"<row>{'<c><v>7</v></c>' * 100}</row>"
    content = build_workbook_from_xml(
        [header_xml + row_xml * 100], ["Doc No", "Amount"]
    )
    data_dir = write_tables(
        tmp_path, workbook_files=[{"doc_id": 1, "content": content}]
    )
    input_row_count = count_input_rows(
        spark,
        lambda: uploaded_files_to_entries(spark, data_dir, folder.root, lambda _: []),
    )
    # Expect two scans: one to group the 10,000 cells into rows and one to list the non-empty sheets.
    assert 2 <= input_row_count / 10_000 < 3
    assert collect_sorted_rows(
        spark.read.parquet(folder.current("outcomes")), "outcome", "record_count"
    ) == [("read", 100)]

"""Tests for parsing spreadsheets with unknown column headers. The sheets defined here are synthetic."""

from collections import Counter
from remitmill.plans.documents.sheets import any_layout_sheets_to_entries
from remitmill.plans.expected import load_expected_sql
from remitmill.plans.runs.uploads import (
    any_layout_workbooks_to_entries,
    extract_worksheet_entries,
    workbook_cell_rows,
)
from tests.support import read_json_records, collect_sorted_rows, run_sql, write_tables

SHEETS = {
    "titled": [
        ["Zahlungsavis"],
        ["Payee:", "Acme GmbH"],
        ["Advice No", "77"],
        ["Kunde", "Rhein AG"],
        ["Skonto", "2,00"],
        None,
        [None, "Pos", "Beleg", "Filiale", "Text", "Brutto", "Netto"],
        [None, "Rechnungen"],
        [
            None,
            "1",
            "4711",
            "Hauptlager an der Mosel",
            "Lieferung",
            "1.250,00",
            "1.202,50",
        ],
        [None, "2", "4712", "Hauptlager an der Mosel", "Return", "4,00", "4,00-"],
        [None, "Grand total", None, None, None, None, "1.198,50"],
    ],
    "two tables": [
        ["Payment amount: 9.00"],
        ["Key", "Paid"],
        ["K-1", "10.00"],
        ["Total", "10.00"],
        ["Held", "Note", "Against"],
        ["(1.00)", "Tax", "K-1-TDS-1"],
        [" ", "07.04.2026", ""],
    ],
    "wrong total": [["Doc No", "Amount"], ["A/1", "5.00"], ["Total", "7.00"]],
    "no total": [
        ["Customer Name", "Key", "Paid"],
        ["Coop Stores Ltd", "K-1", "5.00"],
        ["Total", "K-2", "6.00"],
    ],
    "summary": [["Gross", "5.00"], ["Paid in", "INR"], ["Net", "4.00"]],
    "headings only": [["Doc No", "Amount"]],
    "long": [
        ["Key", "Paid"],
        *([f"K-{row_no}", "1,50"] for row_no in range(9_000)),
        ["Total", "13.500,00"],
    ],
}
UNKNOWN_HEADINGS = {"Voucher": "Doc No", "Narration": "Description", "Value": "Amount"}


def test_unknown_headers_produce_same_entries_as_known_headers(
    spark, sample_tables, tmp_path
):
    _, sample_rows = run_sql(
        sample_tables, "SELECT doc_id, row_no, cells FROM sheet_rows"
    )
    assert any("Voucher" in (cells or []) for *_, cells in sample_rows)
    normalized_rows = [
        (*key, cells and [UNKNOWN_HEADINGS.get(cell, cell) for cell in cells])
        for *key, cells in sample_rows
    ]
    query = f"""SELECT * FROM ({load_expected_sql("sheets_to_entries")})
        WHERE amount_settled IS NOT NULL OR coalesce(invoice_number, other_document_number) IS NOT NULL"""
    expected = Counter(
        run_sql(write_tables(tmp_path / "listed", sheet_rows=normalized_rows), query)[1]
    )
    actual = Counter(
        collect_sorted_rows(
            any_layout_sheets_to_entries(spark, sample_tables).drop("is_proven")
        )
    )
    assert (list(actual - expected), list(expected - actual)) == ([], [])


def test_workbook_parsing_preserves_entries_and_adds_those_with_unknown_headers(
    spark, sample_tables, folder
):
    columns = (
        "doc_id",
        "sheet_no",
        "row_no",
        "entry_type",
        "amount_settled",
        "invoice_number",
        "other_document_number",
    )
    baseline_df = extract_worksheet_entries(
        workbook_cell_rows(spark, sample_tables), folder.subfolder("listed")
    )
    baseline = set(
        collect_sorted_rows(baseline_df.dropna(subset="amount_settled"), *columns)
    )
    actual = set(
        collect_sorted_rows(
            any_layout_workbooks_to_entries(spark, sample_tables, folder.root), *columns
        )
    )
    assert not baseline - actual

    def read_sheet_keys(report):
        return {
            (sheet["doc_id"], sheet["sheet_no"])
            for sheet in read_json_records(folder.current(report))
        }

    added_sheets = {row[:2] for row in actual} - {row[:2] for row in baseline}
    assert (
        added_sheets
        and read_sheet_keys("listed/without_headings")
        - read_sheet_keys("without_entries")
        == added_sheets
    )


def test_empty_input_returns_no_entries(spark, tmp_path):
    assert (
        any_layout_sheets_to_entries(spark, write_tables(tmp_path / "empty")).count()
        == 0
    )

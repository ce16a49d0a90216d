"""Tests for parsing whitespace-aligned tables. All sample texts are synthetic."""

import itertools
import random
import textwrap
from remitmill.operators.texts import extract_spaced_cells
from remitmill.plans.runs.files import extract_by_rules
from tests.samples import build_pdf
from tests.support import make_df, read_json_records, write_files, collect_sorted_rows

ADVICE = """\
Payee:  Acme Ltd        Advice No. 7
Dear supplier.  We settled the following.

Doc No      Description              Amount
------      -----------              ------
A/1         Café order  7F     1,234,567.89
A/1-TDS-1                            (1.50)
Thank you for your trust.  Goodbye.
Page 1 of 2
--- PAGE 2 ---
            Rebate 😀                 2.00-\r
A/2         Figure to follow
A/3 and its very long remark that runs on and on  9.00
Total                          1,234,564.39
"""


def test_large_table_is_fully_parsed_without_shuffle(spark):
    text = "Doc No     Amount\n" + "".join(
        f"A/{number:<7}  {number:>6}\n" for number in range(1, 30_001)
    )
    cells_df = extract_spaced_cells(
        make_df(spark, "doc_id bigint, text string", [(1, text)])
    )
    expected_last_row = [
        (1, 30_000, 1, "Doc No", "A/30000"),
        (1, 30_000, 2, "Amount", "30000"),
    ]
    assert collect_sorted_rows(cells_df.filter("row_no >= 30000")) == expected_last_row
    assert "Exchange" not in cells_df._jdf.queryExecution().executedPlan().toString()


def test_pdf_columns_are_inferred_from_word_positions(spark, tmp_path, folder):
    def render_row(y, *cells):
        return b" ".join(
            b"1 0 0 1 %.1f %d Tm (%b) Tj " % (x, y, text) for x, text in cells
        )

    # In this proportional font, the amounts and their header are right-aligned at 400 points.
    first_page = render_row(
        800, (40, b"Doc No"), (150, b"Description"), (369.0, b"Amount")
    )
    first_page += render_row(
        786,
        (40, b"Bill 1/1"),
        (150, b"Wall mirror, illuminated"),
        (347.5, b"1,234,567.89"),
    )
    second_page = render_row(800, (40, b"Bill 1/1-TDS-1"), (379.5, b"-5.00"))
    entries_df = extract_by_rules(
        write_files(
            tmp_path / "in", {"advice.pdf": build_pdf(first_page, second_page)}
        ),
        "pdf",
        folder,
    )
    assert collect_sorted_rows(
        entries_df,
        "row_no",
        "invoice_number",
        "other_document_number",
        "amount_settled",
    ) == [
        (1, "Bill 1/1", None, 1234567.89),
        (2, None, "Bill 1/1-TDS-1", -5.0),
    ]
    assert read_json_records(folder.current("stray_lines")) == []

"""Tests for parsing PDFs and workbooks from bytes. All files built here, including the corrupt ones, are synthetic."""

import base64
import io
import time
import zipfile
import zlib

import pyarrow.parquet as pq

from remitmill.functions.layouts import ALL_LAYOUTS
from remitmill.operators.pages import concat_pages
from remitmill.operators.reconciliation import check_balances
from remitmill.operators.texts import texts_to_advices
from remitmill.plans.runs.uploads import (
    pdf_page_text,
    uploaded_files_to_entries,
    workbook_cell_rows,
)
from remitmill.schemas import ENTRY_FIELDS
from remitmill.sources.tables import read_table
from tests.samples import (
    LETTER_ADVICE,
    PRINTED_MAIL,
    PRINTED_MAIL_ENTRIES,
    build_pdf,
    build_text_pdf,
    build_workbook,
)
from tests.support import (
    read_csv_rows,
    read_json_records,
    collect_sorted_rows,
    write_tables,
)

UNICODE_MAP = b"""2 beginbfchar <0001> <20B9> <0002> <D83DDE00> endbfchar
2 beginbfrange <0010> <0012> <0041> <0020> <0021> [<00660069> <0021>] endbfrange"""
# A later revision that packs a new page tree and a new catalog into an object stream.
OBJECT_STREAM_REVISION = b"""
9 0 obj << /Type /ObjStm /N 2 /First 9 >> stream
1 0 2 17 <</Pages 2 0 R>> <</Kids [99 0 R] /Resources 5 0 R>>
endstream endobj %%EOF"""
SINGLE_ROW_STREAM = b"BT /F1 9 Tf 20 800 Td (A/1 5.00) Tj ET"
DOUBLE_ENCODED_STREAM = (
    base64.a85encode(zlib.compress(SINGLE_ROW_STREAM), wrapcol=9) + b"~>"
)
MAC_ROMAN_RUPEE_ENCODING = b"<</BaseEncoding/MacRomanEncoding/Differences[65/uni20B9]>>"
ROTATED_ROWS = b" ".join(
    b"0 1 -1 0 %d %d Tm (%b) Tj" % cell
    for cell in [
        (50, 300, b"5.00"),
        (50, 40, b"A/1"),
        (64, 40, b"B/2"),
        (64, 300, b"7.00"),
    ]
)


def build_pdf_with_stream(data, dict_entries=b""):
    """Build a single-page PDF with the given bytes as its raw content stream."""
    return build_pdf(
        b"",
        replaced={
            200: b"<< /Length %d %b >>\nstream\n%b\nendstream"
            % (len(data), dict_entries, data)
        },
    )


def build_pdf_with_font(commands, font_name, dict_entries=b"", **kwargs):
    return build_pdf(
        commands,
        font=b"/Subtype /Type1 /BaseFont /%b %b" % (font_name, dict_entries),
        **kwargs,
    )


PDF_CASES = [
    (
        build_pdf(
            rb"(Caf\351 \(1.50\) (net) a\\b \200) Tj 0 -12 Td [(To) 20 (tal:)] TJ 30 0 Td <37> Tj",
            b"",
            b"(last) Tj",
        ),
        ["Café (1.50) (net) a\\b €\nTotal: 7", "", "last"],
    ),
    (
        build_pdf(
            b"[(A/1) -3000 (5.00)] TJ (A/2   6.00) ' 1 2 (A/3) \" 0 -20 TD (A/4) Tj T* (A/5) Tj"
        ),
        ["A/1 5.00\nA/2 6.00\nA/3\nA/4\nA/5"],
    ),
    (
        build_pdf(
            b"1 0 0 1 90 788.5 Tm (6.00) Tj 1 0 0 1 29 788 Tm (2) Tj -9 0 Td (A/) Tj ET BT 90 800 Td (5.00) Tj"
        ),
        ["5.00\nA/2 6.00"],
    ),
    (
        build_pdf(b"<0002 0001> Tj <001000120020 0021> Tj", character_map=UNICODE_MAP),
        ["😀₹ACfi!"],
    ),
    (
        build_pdf(
            b"(top) Tj ET q 1 0 0 1 0 -700 cm /X1 Do Q BT 20 400 Td (middle) Tj",
            form=b"(bottom) Tj",
        ),
        ["top\nmiddle\nbottom"],
    ),
    (
        build_pdf(
            b"<0010> Tj 2.25 0 Td <0011> Tj 9 0 Td <0012> Tj",
            character_map=UNICODE_MAP,
            font=b"/W [16 [250] 17 18 500]",
        ),
        ["AB C"],
    ),
    (build_pdf(b"(dropped) Tj", b"(kept) Tj") + OBJECT_STREAM_REVISION, ["kept"]),
    (None, "The file is missing."),
    (b"", "The file is empty."),
    (b"hello", "The file is no PDF."),
    (build_text_pdf("x")[:200], "The file is cut off."),
    (build_pdf(b"(x) Tj", trailer=b"/Encrypt 9 0 R"), "The file needs a password."),
    (build_pdf(), "The file has no pages."),
    (build_text_pdf("x").replace(b"200 0 obj", b"201 0 obj"), "An object is missing."),
    (
        build_text_pdf("x").replace(b"/FlateDecode", b"/LZWDecode"),
        "A stream can't be decoded.",
    ),
    (
        build_pdf(b"<0001> Tj", character_map=b"nothing"),
        "A font's characters are unknown.",
    ),
    (build_text_pdf("x").replace(b"/Kids [", b"/Kids [2 0 R "), ["x"]),
    # Standard font widths: in Helvetica, "Bill 1/1" is 27 points and "WMé" is 21; in Times-Bold, "Wide" is 20.5.
    (
        build_pdf(b"(Bill 1/1) Tj 33 0 Td (5.00) Tj T* (WM\xe9) Tj 21.5 0 Td (1) Tj"),
        ["Bill 1/1 5.00\nWMé1"],
    ),
    (
        build_pdf_with_font(
            b"(Wide) Tj 23.4 0 Td (r) Tj -23.4 -12 Td (Wide) Tj 23.6 0 Td (r's) Tj",
            b"Times-Bold",
        ),
        ["Wider\nWide r’s"],
    ),
    (
        build_pdf_with_font(b"(A) Tj", b"Elsewhere", b"/Encoding /WinAnsiEncoding"),
        "A font's widths are unknown.",
    ),
    # Rotated and flipped pages.
    (
        build_pdf(ROTATED_ROWS).replace(b"/Type /Page ", b"/Type /Page /Rotate 90 "),
        ["A/1 5.00\nB/2 7.00"],
    ),
    (
        build_pdf_with_stream(
            b"1 0 0 -1 0 842 cm BT /F1 9 Tf 1 0 0 -1 9 9 Tm (top) Tj 0 -12 Td (next) Tj ET"
        ),
        ["top\nnext"],
    ),
    (
        build_pdf(b"(upright) Tj " + ROTATED_ROWS),
        "A page's text runs in several directions.",
    ),
    (build_pdf(b"-1 0 0 1 90 700 Tm (51) Tj"), "Some text is mirrored."),
    # Encodings.
    (
        build_pdf_with_font(
            b"(ABCC D) Tj",
            b"Helvetica",
            b"/Encoding <</Differences [65/five/period/zero 68 /Eacute]>>",
        ),
        ["5.00 É"],
    ),
    (
        build_pdf_with_font(
            b"(\x8eA) Tj",
            b"Courier",
            b"/Encoding 7 0 R",
            replaced={7: MAC_ROMAN_RUPEE_ENCODING},
        ),
        ["é₹"],
    ),
    (
        build_pdf_with_font(
            b"(A) Tj", b"Courier", b"/Encoding <</Differences [65 /g17]>>"
        ),
        "A font's characters are unknown.",
    ),
    (
        build_pdf_with_font(b"(A) Tj", b"Symbol", b"/FirstChar 65 /Widths [700]"),
        "A font's characters are unknown.",
    ),
    (
        build_pdf(b"<0010 0099> Tj", character_map=UNICODE_MAP),
        "A font's characters are unknown.",
    ),
    (build_pdf(b"/F7 9 Tf (A) Tj"), "A font's characters are unknown."),
    # Streams.
    (
        build_pdf(
            b"(A/1) Tj",
            replaced={100: b"<< /Type /Page /Contents 7 0 R >>", 7: b"[200 0 R]"},
        ),
        ["A/1"],
    ),
    (
        build_pdf_with_stream(b"BT /F1 9 Tf (endobj) Tj 0 -12 Td (endstream 5) Tj ET"),
        ["endobj\nendstream 5"],
    ),
    (
        build_pdf_with_stream(
            SINGLE_ROW_STREAM + b" % endstream endobj\n" + SINGLE_ROW_STREAM
        ),
        "A stream is shorter than it says.",
    ),
    (
        build_pdf_with_stream(
            DOUBLE_ENCODED_STREAM, b"/Filter [/ASCII85Decode /FlateDecode]"
        ),
        ["A/1 5.00"],
    ),
    (
        build_pdf_with_stream(
            SINGLE_ROW_STREAM.hex(" ").encode() + b">", b"/Filter /ASCIIHexDecode"
        ),
        ["A/1 5.00"],
    ),
    (
        build_pdf_with_stream(
            zlib.compress(SINGLE_ROW_STREAM),
            b"/Filter /FlateDecode /DecodeParms <</Predictor 12>>",
        ),
        "A stream can't be decoded.",
    ),
    (build_pdf(b" " * 2_000), "A stream inflates to more than 1000 bytes."),
    # Text state and non-text content.
    (
        build_pdf(
            b"(1) Tj (2) Tj 11 0 Td (3) Tj T* 4 Tc (45) Tj 0 Tc T* 50 Tz (67) Tj 9 0 Td (8) Tj"
        ),
        ["123\n4 5\n67 8"],
    ),
    (
        build_pdf(b"40 Tw (A C) Tj 20 0 Td (B) Tj 0 -3 Td 50 0 Td (D) Tj -4 Ts (E) Tj"),
        ["A B C D\nE"],
    ),
    (build_pdf(b"ET q /F1 90 Tf 9 Tc Q BT (1) Tj 9 0 Td (2) Tj"), ["1 2"]),
    (
        build_pdf(
            b"% (no) Tj\n/P <</Alt (q) /On true>> BDC (yes) Tj EMC ET BI /W 1 ID (\xff Tj\nEI BT"
        ),
        ["yes"],
    ),
    (
        build_pdf(b"(1,000.00) Tj 5 0 Td (7) Tj"),
        "Some text is printed over other text.",
    ),
    (build_pdf(b"(open Tj"), "A page's content is malformed."),
    (build_pdf(b"1 2 3 Td (x) Tj"), "A page's content is malformed."),
    (build_pdf(b"(x) Tj /X9 Do"), "An object is missing."),
]


def make_upload_rows(contents):
    return [(doc_id, f"_{doc_id}", content) for doc_id, content in enumerate(contents)]


def test_page_with_many_saved_graphics_states_parses_in_linear_time(spark, tmp_path):
    graphics_commands = (
        b"q 1 0 0 1 1 1 cm 0 0 9 9 re f Q " * 40_000 + b"q " * 40_000 + b"Q " * 40_000
    )
    start_time = time.monotonic()
    pages_df = pdf_page_text(
        spark,
        write_tables(
            tmp_path,
            pdf_files=make_upload_rows(
                [build_pdf_with_stream(graphics_commands + SINGLE_ROW_STREAM)]
            ),
        ),
    )
    assert collect_sorted_rows(pages_df) == [(0, 1, "A/1 5.00", None)]
    assert time.monotonic() - start_time < 90


def test_pdf_page_text_accepts_custom_decoder(spark, tmp_path):
    data_dir = write_tables(tmp_path, pdf_files=make_upload_rows([b"a,b", b"\xff"]))
    pages_df = pdf_page_text(
        spark, data_dir, decoder=lambda data: data.decode().split(",")
    )
    assert [(*row[:3], bool(row[3])) for row in collect_sorted_rows(pages_df)] == [
        (0, 1, "a", False),
        (0, 2, "b", False),
        (1, 0, None, True),
    ]


def test_every_upload_produces_entries_or_reports_a_reason(spark, tmp_path, folder):
    advice_sheet = [
        ["Remittance"],
        [],
        ["Payee", " doc no ", "Amount"],
        ["Acme", "A/1", 12345678.9],
    ]
    data_dir = write_tables(
        tmp_path,
        pdf_files=make_upload_rows(
            [
                build_text_pdf(PRINTED_MAIL),
                build_text_pdf(LETTER_ADVICE.replace("₹", "")),
                build_text_pdf("A notice."),
                b"junk",
            ]
        ),
        workbook_files=make_upload_rows(
            [build_workbook([["Total", 5]], advice_sheet), build_workbook([]), b""]
        ),
    )
    entries_df = uploaded_files_to_entries(spark, data_dir, folder.root)
    assert (
        collect_sorted_rows(
            entries_df.filter("file_kind = 'pdf' and doc_id = 0"),
            "row_no",
            *ENTRY_FIELDS,
        )
        == PRINTED_MAIL_ENTRIES
    )
    workbook_rows = collect_sorted_rows(
        entries_df.filter("file_kind = 'workbook'"),
        "sheet_no",
        "row_no",
        "vendor_name",
        "invoice_number",
    )
    assert workbook_rows == [(2, 4, "Acme", "A/1")]
    assert collect_sorted_rows(
        spark.read.parquet(folder.current("outcomes")),
        "file_kind",
        "doc_id",
        "outcome",
        "record_count",
    ) == [
        ("pdf", 0, "read", 7),
        ("pdf", 1, "read", 4),
        ("pdf", 2, "without_entries", 0),
        ("pdf", 3, "unreadable", 0),
        ("workbook", 0, "read", 1),
        ("workbook", 1, "without_entries", 0),
        ("workbook", 2, "unreadable", 0),
    ]
    assert [
        (sheet["doc_id"], sheet["sheet_no"])
        for sheet in read_json_records(folder.current("without_headings"))
    ] == [(0, 1)]
    assert read_csv_rows(folder.current("entries_csv"))[1][-1][6] == "12345678.9"
    assert read_json_records(folder.current("totals"))[0]["total_records"] == 12


def test_sample_pdfs_from_all_producers_reconcile_about_as_often_as_plain_text(
    spark, sample_tables
):
    pages_df = pdf_page_text(spark, sample_tables)
    pdf_files = pq.read_table(f"{sample_tables}/pdf_files.parquet").to_pylist()
    readable_doc_ids = {
        file["doc_id"]
        for file in pdf_files
        if b"%%EOF" in (file["content"] or b"") and b"/Encrypt" not in file["content"]
    }
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            pages_df.filter("read_error is null"), "doc_id"
        )
    } == readable_doc_ids

    def compute_balanced_ratio(texts_df):
        advices_df = texts_to_advices(texts_df, ALL_LAYOUTS)
        statuses = [
            row.status
            for row in check_balances(
                advices_df, advices_df["entries.amount"], advices_df.payment_amount
            ).collect()
        ]
        return statuses.count("balanced") / len(statuses)

    # Both tables include notices, as well as advices with incorrect or missing totals.
    assert compute_balanced_ratio(
        concat_pages(pages_df)
    ) > 0.95 * compute_balanced_ratio(read_table(spark, sample_tables, "advice_texts"))

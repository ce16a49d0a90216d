"""Tests for rule-based parsing of pages, texts and sheets against hand-computed results."""

import random
from decimal import Decimal

from remitmill.functions.layouts import ALL_LAYOUTS, block_items, wrapped_items
from remitmill.operators import pages, texts
from remitmill.operators.normalization import build_final_rows
from remitmill.plans.documents.texts import text_advices_to_entries, text_balance_check
from remitmill.schemas import ADVICE_FIELDS, BANK_RECEIPT, ENTRY_FIELDS, HEADINGS
from tests.samples import (
    LETTER_ADVICE,
    PIPED_ADVICE,
    PRINTED_MAIL,
    PRINTED_MAIL_ENTRIES,
)
from tests.support import make_df, collect_sorted_rows, write_tables


def documents(spark, *contents):
    return make_df(spark, "doc_id bigint, text string", enumerate(contents))


def test_parses_printed_email_into_final_rows(spark):
    entries_df = build_final_rows(
        texts.texts_to_advices(documents(spark, PRINTED_MAIL))
    )
    assert (
        collect_sorted_rows(entries_df, "row_no", *ENTRY_FIELDS) == PRINTED_MAIL_ENTRIES
    )
    assert set(collect_sorted_rows(entries_df, *ADVICE_FIELDS)) == {
        (
            "100200300",
            "vendors@acme.example",
            "noreply@sample.example",
            "ACME LIVING LTD(9ZZ9Z)",
            "Sample Retail Limited",
        )
    }


def test_reassembles_all_three_wrapped_formats_with_crlf_line_endings(spark):
    items_df = texts.extract_line_items(
        documents(spark, PRINTED_MAIL.replace("\n", "\r\n")), wrapped_items
    )
    assert collect_sorted_rows(
        items_df, "line_no", "document_number", "invoice_date", "description"
    )[1:4] == [
        (2, "AC/1-TDS-W1", "07-APR-2026", "Tax withheld"),
        (3, "AC/1", "11-APR-2026", "Order 7F"),
        (4, "ACME-2001-XY1", "14-MAY-2026", "RTV ACME-2001-XY1"),
    ]


def test_block_layout_uses_first_occurrence_of_each_label(spark):
    text = "Date: 1\nInvoice Number: A/1\nDate:\nDate: 2\nAmount Paid: 2-\nInvoice Number: two words\nDescription: x"
    items_df = texts.extract_line_items(documents(spark, text), block_items)
    assert collect_sorted_rows(items_df) == [
        (0, 1, "A/1", None, "x", Decimal(-2), None)
    ]


def test_parses_letters_only_when_letter_layout_is_enabled(spark):
    letter_df = documents(spark, LETTER_ADVICE)
    assert build_final_rows(texts.texts_to_advices(letter_df)).isEmpty()
    entries_df = build_final_rows(
        texts.texts_to_advices(letter_df, ALL_LAYOUTS), payment_type=BANK_RECEIPT
    )
    assert collect_sorted_rows(entries_df, "row_no", *ENTRY_FIELDS) == [
        (1, "Invoice", 1202.5, None, "C/1"),
        (2, "TDS", -1.2, "C/1-TDS-2", None),
        (3, "Invoice", None, None, "C/2"),
        (4, "Bank receipt", 1201.3, "8", None),
    ]


def test_parses_very_long_texts_without_truncation(spark, tmp_path):
    entry_count = 30_000
    layout_samples = [
        "07-APR-\nA/1 Order 1.00 0.00\n2026\n" * entry_count,
        "Doc No | Amount\n" + "A/1 | 1.00\n" * entry_count,
        "Invoice Number: A/1\nAmount Paid: 1.00\n" * entry_count,
        "For Invoice A/1 (Order), paid 1.00.\n" * entry_count,
    ]
    rows = [
        (doc_id, None, f"{text}Total: {entry_count}")
        for doc_id, text in enumerate(layout_samples)
    ]
    balances_df = text_balance_check(spark, write_tables(tmp_path, advice_texts=rows))
    expected = [(name, entry_count, "balanced") for name in sorted(ALL_LAYOUTS)]
    assert (
        collect_sorted_rows(balances_df, "layout", "entry_count", "status") == expected
    )


def test_text_job_publishes_with_output_headers_and_reports_unparsed_documents(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path,
        advice_texts=[(1, None, PIPED_ADVICE), (2, None, "Holiday notice"), (3,)],
    )
    text_advices_to_entries(spark, data_dir, folder.root)
    published_df = spark.read.parquet(folder.current("entries"))
    assert published_df.columns == [
        "doc_id",
        "row_no",
        "is_payment",
        *HEADINGS.values(),
    ]
    assert collect_sorted_rows(published_df, "row_no", "Amount settled") == [
        (1, 10),
        (2, -1),
        (3, 9),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(folder.current("without_entries")), "doc_id"
    ) == [(2,), (3,)]


def test_concat_and_split_pages_round_trip(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            page_no,
            "".join(
                rng.choices(
                    ["a", " ", "\n", "\r", "%s", "😀", "--- PAGE"], k=rng.randint(0, 6)
                )
            ),
        )
        for doc_id in range(30)
        for page_no in rng.sample(range(1, 20), rng.randint(0, 12))
    ]
    pages_df = make_df(spark, "advice_pages", rows + rows[::3]).repartition(5)
    split_df = pages.split_pages(pages.concat_pages(pages_df))
    assert collect_sorted_rows(split_df, "doc_id", "page_no", "page_text") == sorted(
        row for row in rows if row[2]
    )

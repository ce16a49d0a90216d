"""Test jobs against hand-computed results on small inputs with ties, nulls and duplicates. All replies are synthetic."""

import json
import math
from datetime import datetime
from decimal import Decimal

import pytest

from remitmill.plans.catalog import all_jobs
from tests.support import collect_sorted_rows, write_tables

NOON = datetime(2026, 5, 1, 12)
EVENING = datetime(2026, 5, 1, 18)
JOBS = all_jobs()


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_rows(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def items(count):
    return "[" + ",".join(["{}"] * count) + "]"


def extraction(doc_id, try_no, content):
    return doc_id, try_no, "one", NOON, content


def batch(doc_id, batch_no, attempt, sent_count, content):
    return doc_id, 0, batch_no, attempt, sent_count, NOON, content


def make_structure_row(doc_id, entries, header=None, **metadata):
    return doc_id, NOON, header, metadata or None, entries


def test_sheet_rows_inherit_first_non_blank_advice_fields(run):
    rows = [
        (1, 3, [" doc no ", "Amount", "PAYEE", "Payee", None]),
        (1, 4, [" ", None]),
        *[(1, 5, ["A/1-TDS-2", "(1.50)", "", " Second ", "x"])] * 2,
        (1, 6, ["A/1", "10", "Later"]),
        (1, 7, None),
        (1, 8, [None] * 5 + ["beyond the headings"]),
        (2, 1, ["Doc No", "Amount"]),
    ]
    advice_fields = (None, None, None, "Second", None)
    assert run("sheets_to_entries", sheet_rows=rows) == [
        (1, 5, *advice_fields, "TDS", -1.5, "A/1-TDS-2", None),
        (1, 6, *advice_fields, "Invoice", 10.0, None, "A/1"),
        (1, 8, *advice_fields, "Invoice", None, None, None),
    ]


def test_retry_queue_includes_only_pending_batches_with_attempts_remaining(run):
    replies = [
        batch(1, 1, 0, 5, items(5)),
        batch(1, 1, 1, 5, None),
        *[batch(1, 2, 1, 5, items(4))] * 2,
        batch(1, 3, 2, 5, None),
        batch(1, 5, 0, 5, None),
    ]
    extractions = [
        *[extraction(1, 0, items(17))] * 2,
        extraction(1, 1, items(1)),
        extraction(2, 0, None),
    ]
    assert run(
        "batch_retry_queue", extraction_replies=extractions, batch_replies=replies
    ) == [
        (1, 0, 2, 2, 5, False, True),
        (1, 0, 4, 0, 2, False, False),
        (1, 1, 1, 0, 1, True, False),
    ]


def test_each_retry_round_requests_batches_unresolved_by_previous_round(run):
    replies = [
        *[batch(1, 1, 0, 2, items(2))] * 2,
        batch(1, 1, 1, 2, items(2)),
        batch(1, 2, 0, 2, None),
        batch(1, 2, 2, 2, items(3)),
        batch(1, 3, 0, 2, items(1)),
        batch(2, 1, 1, 2, items(2)),
    ]
    assert run("batch_retry_rounds", batch_replies=replies) == [
        (0, 4, 1, 1, 3, 2),
        (1, 3, 2, 1, 2, 1),
        (2, 2, 1, 1, 1, 1),
    ]


def test_replies_are_classified_by_item_count(run):
    replies = [
        *[batch(1, 1, 0, 1, '{"Entry type": "Bank receipt"}')] * 2,
        batch(
            1, 1, 1, 1, '{"data": [1], "items": [{"Entry type": "bank receipt"}, 7]}'
        ),
        batch(1, 2, 0, 1, items(3)),
        batch(1, 3, 0, 1, None),
    ]
    assert run("batch_count_audit", batch_replies=replies) == [
        (1, 0, 1, 0, 1, "exact", True, True, False),
        (1, 0, 1, 1, 2, "plus_one", False, True, True),
        (1, 0, 2, 0, 3, "over", False, False, False),
        (1, 0, 3, 0, 0, "short", False, False, False),
    ]


def test_model_call_count_is_compared_with_min_and_max_budget(run):
    extractions = [*[extraction(1, 0, None)] * 2, extraction(1, 1, items(6))]
    replies = [
        batch(1, 1, 0, 5, "😀"),
        *[batch(1, 9, 1, 5, "[]")] * 2,
        batch(1, 9, 2, 5, None),
        batch(2, 1, 0, 5, "[]"),
    ]
    assert run(
        "model_call_budget", extraction_replies=extractions, batch_replies=replies
    ) == [(1, 2, 2, 4, 8, 5, 3, 22)]


def test_runs_are_compared_with_best_run_per_document(run):
    def make_timing_rows(run_id, doc_id, durations, record_count):
        stages = zip(
            ("pdf_extraction", "table_extraction", "normalize", "other"),
            durations,
            strict=False,
        )
        return [
            (run_id, doc_id, "one", stage, NOON, duration, record_count)
            for stage, duration in stages
        ]

    rows = (
        make_timing_rows(1, 1, [1, 2, 1, 50], 7) * 2
        + make_timing_rows(2, 1, [2, 4, 4], None)
        + make_timing_rows(3, 1, [-1, math.inf], 9)
    )
    assert run(
        "provider_comparison_run",
        stage_timings=rows + make_timing_rows(4, 2, [0, 0, 0], 1),
    ) == [
        (1, 1, "one", 1, 2, 1, 4, 7, 0, 1),
        (2, 1, "one", 2, 4, 4, 10, 0, 7, 2.5),
        (3, 1, "one", None, None, None, None, 0, 7, None),
        (4, 2, "one", 0, 0, 0, 0, 1, 0, None),
    ]


def test_original_advice_is_selected_by_earliest_timestamp_then_lowest_id(run):
    texts = [
        (1, EVENING, "Pay\nA/1"),
        (2, NOON, "Pay\nA/1"),
        (3, NOON, "--- PAGE 1 ---\n Pay\r\nPage 1 of 2\n\nA/1"),
        (4, NOON, "pay\nA/1"),
        *(
            (doc_id, NOON, text)
            for doc_id, text in (
                (5, None),
                (6, None),
                (7, "https://a"),
                (8, "https://a"),
            )
        ),
    ]
    assert run("reprinted_advices", advice_texts=texts) == [
        (1, 2, "copy", 3),
        (3, 2, "reprint", 3),
    ]


def test_serial_numbers_are_compared_numerically(run):
    entries_with_gaps = [
        {"#": "1"},
        {"ROW": " 04 "},
        {"#": "0", "Line": "4"},
        {"#": "x"},
        None,
        {"Sr No.": "10", "#": "2"},
    ]
    structures = [
        make_structure_row(1, entries_with_gaps),
        make_structure_row(2, [{"#": "2"}, {"#": "1"}]),
        make_structure_row(3, [{}]),
        make_structure_row(4, None),
    ]
    assert run("serial_sequence_check", saved_structures=structures) == [
        (1, 10, 7, 2, 1, 2),
        (2, 2, 0, None, 0, 0),
    ]


def test_balanced_status_takes_precedence_over_unread_amounts(run):
    entries = [{"Amount": "5.00"}, {"Amount": "5.00"}, {"Amount": "(1.50)"}]
    structures = [
        make_structure_row(1, [*entries, None], payment_amount="INR -8.50"),
        make_structure_row(2, [*entries, {"Amount": "n/a"}], payment_amount="9"),
        make_structure_row(3, entries, payment_amount="8"),
        make_structure_row(4, [None]),
        make_structure_row(5, [], payment_amount="1"),
    ]
    assert run("payment_balance_check", saved_structures=structures) == [
        (1, 4, 1, 8.5, 8.5, 0, "balanced"),
        (2, 4, 1, 8.5, 9, -0.5, "unread_amounts"),
        (3, 3, 0, 8.5, 8, 0.5, "unbalanced"),
        (4, 1, 1, 0, None, None, "no_stated_amount"),
    ]


@pytest.mark.parametrize(
    ("currencies", "shown"),
    [(("USD", "INR"), "USD"), ((None, "INR"), None), ((None, None), "")],
)
def test_summary_uses_currency_of_first_row(run, currencies, shown):
    fields = (
        "doc_id",
        "row_no",
        "entry_type",
        "amount_settled",
        "invoice_number",
        "currency",
    )
    rows = [
        *[(2, 1, "Invoice", Decimal(10), "A/1", currencies[1])] * 2,
        (1, 9, "BDPO", Decimal(-2), "", currencies[1]),
        (1, 3, "BDPO", Decimal(8), None, currencies[0]),
        (2, 2, None, None, "A/1", None),
    ]
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    assert run("extraction_summary", settled_entries=records) == [
        (4, 2, 2, 16, 8, shown)
    ]


def test_missing_blank_and_extra_pages_are_counted_once(run):
    files = [
        (1, "a.pdf", NOON, 1, 4),
        (2, "b.pdf", NOON, 1, 1),
        (3, "c.pdf", NOON, 1, 2),
        (4, "d.pdf", NOON, 1, None),
    ]
    files += [(5, "e.pdf", NOON, 1, 2, "corrupt"), (6, "f.xlsx", NOON, 1, 2)]
    pages = [
        (1, 1, "text"),
        (1, 2, " \n"),
        (1, 2, " \n"),
        (1, 3, None),
        (1, 5, ""),
        (2, 1, "text"),
        (4, 1, ""),
    ]
    assert run("page_gap_report", advice_files=files, advice_pages=pages) == [
        (1, "a.pdf", 4, 1, 2, 1),
        (3, "c.pdf", 2, 2, 0, 0),
    ]


def test_one_step_agreement_compares_distinct_document_numbers_excluding_payment(run):
    def make_direct_reply(call_id, doc_id, *invoice_numbers):
        content = json.dumps(
            {"invoices": [{"invoice_number": number} for number in invoice_numbers]}
        )
        return (
            call_id,
            doc_id,
            NOON,
            200,
            json.dumps({"choices": [{"message": {"content": content}}]}),
        )

    payment = {
        "Entry type": "BDPO",
        "Amount settled": 9,
        "Other document number": "UTR",
    }
    normalized_entries = [
        {"Invoice number": "A"},
        {"Other document number": "B"},
        {"Invoice number": "C"},
        payment,
    ]
    assert run(
        "one_step_agreement",
        advice_files=[(1, "a.pdf", NOON), (2, "b.pdf", NOON)],
        extraction_replies=[extraction(1, 0, items(3))],
        batch_replies=[batch(1, 1, 0, 3, json.dumps(normalized_entries))],
        direct_replies=[
            make_direct_reply(1, 1, " A ", "B", None),
            make_direct_reply(2, 1, "A", "D"),
            make_direct_reply(3, 2, "E"),
        ],
    ) == [(1, 2, 1, 1, 0.5)]


def test_typed_items_fall_back_to_header_and_report_missing_fields(run):
    header = {
        "payment_advice_no": " 7 ",
        "payment_date": "01/02/2026",
        "customer_name": "Payee",
        "currency": "INR",
    }
    entries = [
        {"Doc No": "A/1", "Doc Date": " ", "DATE": "24-may-2026", "Amount": "5"},
        {"Doc No": "A/1-TDS-1", "Date": "31-04-2026"},
    ]
    structures = [
        make_structure_row(
            1, entries, header, payment_advice_number=" ", customer_name="Acme"
        ),
        make_structure_row(2, [None]),
    ]
    advice_fields = ("01-02-2026", "7", "INR", "Acme")
    missing_fields = "invoice_number,invoice_date,amount_paid,payment_date,payment_advice_number,currency,customer_name"
    assert run("typed_normalized_items", saved_structures=structures) == [
        (1, 1, "A/1", "24-05-2026", 5, "Invoice", *advice_fields, "", True),
        (
            1,
            2,
            "A/1-TDS-1",
            None,
            None,
            "Deduction",
            *advice_fields,
            "invoice_date,amount_paid",
            False,
        ),
        (
            2,
            1,
            None,
            None,
            None,
            "Invoice",
            None,
            None,
            None,
            None,
            missing_fields,
            False,
        ),
    ]

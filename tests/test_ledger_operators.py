"""Tests for deduplication, reconciliation and reports against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from remitmill.operators import audits, dedup, reconciliation, settlement, versions
from remitmill.operators.final_table import fill_from_header
from remitmill.operators.normalization import build_final_rows, structures_to_advices
from tests.support import make_df, collect_sorted_rows


def entry(doc_id, row_no, entry_type, amount, document_number, **overrides):
    return {
        "doc_id": doc_id,
        "row_no": row_no,
        "entry_type": entry_type,
        "amount_settled": Decimal(amount),
        (
            "invoice_number" if entry_type == "Invoice" else "other_document_number"
        ): document_number,
        "vendor_name": "Acme",
        "customer_name": "Sample Retail",
        "payment_advice_number": "7",
        "processed_at": datetime(2026, 1, doc_id),
        **overrides,
    }


def ledger(spark, *entries):
    return make_df(spark, "settled_entries", entries * 2)


@pytest.fixture(scope="module")
def doubled_advice(spark):
    return ledger(
        spark,
        entry(1, 1, "Invoice", 10, "A/1"),
        entry(1, 2, "Invoice", 10, "A/1", sendor_mail="richer, but equal"),
        entry(1, 3, "TDS", -1, "A/1-TDS-1"),
        entry(1, 4, "TDS", -1, "A/2-TDS-1"),
        entry(1, 5, "TDS", -2, None),
        entry(1, 6, "Invoice", 11, "A/1", sendor_mail=""),
    )


@pytest.mark.parametrize(
    ("deduplicate", "measure", "kept"),
    [
        (dedup.exact_entries, "group_size", [(1, 2), (3, 2), (5, 1), (6, 1)]),
        (dedup.richest_per_invoice, "output_no", [(3, 2), (6, 1)]),
        (
            dedup.richest_per_document_number,
            "dropped_rows",
            [(2, 2), (3, 0), (4, 0), (5, 0)],
        ),
    ],
)
def test_deduplication_keeps_expected_rows_and_is_idempotent(
    doubled_advice, deduplicate, measure, kept
):
    deduplicated_df = deduplicate(doubled_advice)
    assert collect_sorted_rows(deduplicated_df, "row_no", measure) == kept
    assert collect_sorted_rows(
        deduplicate(deduplicated_df), "row_no"
    ) == collect_sorted_rows(deduplicated_df, "row_no")


def test_tds_in_later_advice_is_matched_to_invoice(spark):
    rows = [
        entry(1, 1, "Invoice", 10, "A/1"),
        entry(2, 1, "TDS", -1, "A/1-TDS-9"),
        entry(2, 2, "TDS", -3, "B-TDS-"),
    ]
    assert collect_sorted_rows(settlement.invoice_history(ledger(spark, *rows))) == [
        ("Acme", "A/1", 1, 1, 2, 10, 1, "matched"),
        ("Acme", "B", 0, 1, 1, 0, 3, "tds_only"),
    ]


def test_resent_advice_is_not_flagged_as_duplicate_payment(spark):
    rows = [entry(doc_id, 1, "Invoice", 10, "A/1") for doc_id in (1, 2)]
    rows.append(entry(9, 1, "Invoice", 10, "A/1", payment_advice_number="8"))
    duplicates_df = settlement.find_duplicate_payments(ledger(spark, *rows))
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "first_doc_id", "days_later"
    ) == [(9, 1, 8)]


def test_running_net_excludes_payments_and_undated_rows(spark):
    rows = [
        entry(1, 1, "Invoice", 10, "A/1", payment_date="31-JAN-2026"),
        entry(1, 2, "BDPO", 10, "7", payment_date="31-JAN-2026"),
        entry(2, 1, "BDPO", -4, "C/1", payment_date="01/02/2026"),
        entry(3, 1, "Invoice", 99, "A/2", payment_date="30/02/2026"),
    ]
    statement_df = settlement.monthly_statement(ledger(spark, *rows))
    assert collect_sorted_rows(
        statement_df, "payment_month", "net", "payments", "running_net"
    ) == [
        (None, 99, 0, None),
        ("2026-01", 10, 10, 10),
        ("2026-02", -4, 0, 6),
    ]


def test_correction_is_compared_with_previous_version(spark):
    amounts_by_doc_id = {
        1: {"old": 1},
        2: {"same": 1, "gone": 2, "changed": 3},
        3: {"same": 1, "changed": 4, "new": 5},
    }
    rows = [
        entry(doc_id, row_no, "Invoice", amount, invoice_number)
        for doc_id, amounts in amounts_by_doc_id.items()
        for row_no, (invoice_number, amount) in enumerate(amounts.items())
    ]
    changes_df = versions.find_corrections(ledger(spark, *rows))
    assert collect_sorted_rows(
        changes_df, "document_number", "previous_amount", "current_amount", "change"
    ) == [
        ("changed", 3, 4, "amount_changed"),
        ("gone", 2, 0, "removed"),
        ("new", 0, 5, "added"),
    ]


def make_structure_df(spark, entries, header=None):
    return make_df(
        spark,
        "saved_structures",
        [{"doc_id": 1, "header": header, "financial_entries": entries}],
    )


def items(spark, *contents):
    return make_df(
        spark,
        "saved_items",
        [(1, item_no, item) for item_no, item in enumerate(contents, start=1)],
    )


def test_header_advice_number_fills_rows_without_adding_payment_row(spark):
    advices_df = structures_to_advices(
        make_structure_df(spark, [None], header={"payment_advice_no": "7"})
    )
    assert collect_sorted_rows(
        build_final_rows(advices_df), "is_payment", "payment_advice_number"
    ) == [(False, "7")]


def test_fill_from_header_accepts_any_field_and_preserves_empty_strings(spark):
    schema = "currency string, header struct<currency string>"
    df = make_df(
        spark,
        schema,
        [(None, {"currency": "INR"}), ("", {"currency": "INR"}), (None, None)],
    )
    assert collect_sorted_rows(fill_from_header(df, {"currency": "currency"})) == [
        (None,),
        ("",),
        ("INR",),
    ]


def test_missing_identifiers_are_listed_in_lexicographic_order(spark):
    structures_df = make_structure_df(
        spark,
        [{"Sr No.": serial, "Doc No": "A/1"} for serial in ("1", "2", " 3", "10")],
    )
    items_df = items(
        spark, {"Invoice number": "3 "}, {"LINE": "1", "Invoice number": "2"}
    )
    assert collect_sorted_rows(
        reconciliation.find_missing_identifiers(structures_df, items_df)
    ) == [(1, "Sr No.", 2, "1, 10")]
    assert collect_sorted_rows(
        reconciliation.missing_serials(structures_df, items_df)
    ) == [(1, "Sr No.", 3, " 3, 10, 2")]


def test_amount_within_half_cent_of_any_source_is_unchanged(spark):
    structures_df = make_structure_df(
        spark, [{"Doc No": "A/1", "Amount": amount} for amount in ("2.50", "(7.00)")]
    )
    amounts = ["2.504", "2.496", "-7.004", "2.506", "7", None]
    items_df = items(
        spark,
        *(
            {"Entry type": "Invoice", "Invoice number": "A/1", "Amount settled": a}
            for a in amounts
        )
    )
    errors_df = audits.find_item_errors(items_df, structures_df)
    assert collect_sorted_rows(errors_df, "item_no", "amount_changed") == [
        (4, True),
        (5, True),
        (6, True),
    ]

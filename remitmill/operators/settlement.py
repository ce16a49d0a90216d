"""Analyze ledger entries by invoice and customer across advices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitmill.functions.amounts import TOTAL_TYPE, total
from remitmill.functions.dates import format_year_month, parse_printed_date
from remitmill.functions.entries import get_related_invoice, is_payment_row
from remitmill.functions.strings import ascii_upper
from remitmill.operators.relational import skew_safe_join, deduplicate_document_rows
from remitmill.schemas import BDPO, DEBIT_NOTE, INVOICE, ROW_KEY, TDS

STATEMENT_COLUMNS = {
    INVOICE: "invoiced",
    TDS: "tds",
    BDPO: "bdpo",
    DEBIT_NOTE: "debit_notes",
}


def _invoice_rows(entries: DataFrame) -> DataFrame:
    """Return invoice payment and tax withholding rows, with the related invoice as ``invoice_number``."""
    invoice_and_tds = entries.filter(F.col("entry_type").isin(INVOICE, TDS))
    return invoice_and_tds.withColumn("invoice_number", get_related_invoice()).filter(
        F.isnotnull("invoice_number")
    )


def invoice_history(entries: DataFrame) -> DataFrame:
    """Aggregate paid and withheld amounts per vendor and invoice across all advices."""
    is_tds = F.col("is_tds")
    amount = F.col("amount_settled")
    rows = deduplicate_document_rows(
        _invoice_rows(entries),
        "vendor_name",
        "invoice_number",
        amount,
        (F.col("entry_type") == TDS).alias("is_tds"),
    )
    history = rows.groupBy("vendor_name", "invoice_number").agg(
        F.count_if(~is_tds).alias("invoice_rows"),
        F.count_if(is_tds).alias("tds_rows"),
        F.count_distinct("doc_id").alias("document_count"),
        total(F.when(~is_tds, amount)).alias("amount_paid"),
        total(F.when(is_tds, -amount)).alias("tds_deducted"),
    )
    status = (
        F.when(F.col("invoice_rows") == 0, "tds_only")
        .when(F.col("tds_rows") == 0, "no_tds")
        .otherwise("matched")
    )
    return history.withColumn("status", status)


def monthly_statement(entries: DataFrame) -> DataFrame:
    """Sum invoiced, deducted and paid amounts per customer, currency and payment month, with a running net.

    The running net window processes one row per month, regardless of how many entries a customer has.
    """
    rows = deduplicate_document_rows(
        entries,
        "customer_name",
        "currency",
        "payment_date",
        "entry_type",
        "amount_settled",
    )
    entry_type = F.col("entry_type")
    amount = F.col("amount_settled")
    settled = F.when(~is_payment_row(), amount)
    measures = {
        **{
            column: F.when(entry_type == name, settled)
            for name, column in STATEMENT_COLUMNS.items()
        },
        "other_amount": F.when(entry_type.isin(*STATEMENT_COLUMNS), None).otherwise(
            settled
        ),
        "net": settled,
        "payments": F.when(is_payment_row(), amount),
    }
    # Pre-aggregate by document so that the date is parsed once per advice, not once per entry.
    per_document = rows.groupBy(
        "doc_id", "customer_name", "currency", "payment_date"
    ).agg(*(F.sum(value).alias(column) for column, value in measures.items()))
    per_month = per_document.groupBy(
        "customer_name",
        ascii_upper("currency").alias("currency"),
        format_year_month(parse_printed_date(F.col("payment_date"))).alias(
            "payment_month"
        ),
    ).agg(
        F.count_distinct("doc_id").alias("document_count"),
        *(total(column).alias(column) for column in measures),
    )
    running_window = Window.partitionBy("customer_name", "currency").orderBy(
        "payment_month"
    )
    dated_net = F.when(F.isnotnull("payment_month"), F.col("net"))
    return per_month.withColumn(
        "running_net", F.sum(dated_net).over(running_window).cast(TOTAL_TYPE)
    )


def find_duplicate_payments(entries: DataFrame) -> DataFrame:
    """Find repeat payments of the same invoice and amount in a different document with a different advice number."""
    payment_key = ["vendor_name", "invoice_number", "amount_settled"]
    has_identifiers = (
        F.least("vendor_name", "invoice_number", "payment_advice_number") != ""
    )
    payments = (
        entries.filter(
            (F.col("entry_type") == INVOICE)
            & (F.col("amount_settled") > 0)
            & has_identifiers
        )
        .select(*ROW_KEY, *payment_key, "payment_advice_number", "processed_at")
        .dropna()
    )
    groups = payments.groupBy(*payment_key).agg(
        F.min(F.struct("processed_at", *ROW_KEY, "payment_advice_number")).alias(
            "first"
        ),
        (F.min("doc_id") < F.max("doc_id")).alias("spans_documents"),
    )
    duplicates = skew_safe_join(
        payments, groups.filter("spans_documents"), payment_key
    ).filter(
        (F.col("doc_id") != F.col("first.doc_id"))
        & (F.col("payment_advice_number") != F.col("first.payment_advice_number"))
    )
    return deduplicate_document_rows(
        duplicates,
        *payment_key,
        "payment_advice_number",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.payment_advice_number").alias("first_advice_number"),
        F.date_diff("processed_at", "first.processed_at").alias("days_later"),
    )


def build_document_edges(entries: DataFrame) -> DataFrame:
    """Build edges with ``node > parent`` between documents that reference the same vendor and invoice.

    Each document links only to the invoice's minimum ``doc_id``, so n documents produce n - 1 edges, not all pairs.
    """
    invoice_key = ["vendor_name", "invoice_number"]
    refs = _invoice_rows(entries.filter(F.col("vendor_name") != "")).select(
        *invoice_key, F.col("doc_id").alias("node")
    )
    shared = (
        refs.groupBy(*invoice_key)
        .agg(F.min("node").alias("parent"), F.max("node").alias("highest"))
        .filter(F.col("parent") < F.col("highest"))
    )
    return (
        skew_safe_join(refs, shared, invoice_key)
        .filter(F.col("node") > F.col("parent"))
        .select("node", "parent")
        .distinct()
    )

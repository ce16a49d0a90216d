"""Summary statistics and data profiles for a table of final rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitmill.functions.amounts import total
from remitmill.functions.entries import is_payment_row
from remitmill.operators.dedup import info_count
from remitmill.operators.relational import (
    select_deduplicated,
    deduplicate_document_rows,
    union_by_name,
)
from remitmill.schemas import (
    BANK_RECEIPT,
    BDPO,
    DEBIT_NOTE,
    ENTRY_TYPES,
    FINAL_FIELDS,
    INVOICE,
    ROW_KEY,
    TDS,
)

TYPE_COUNT_COLUMNS = {
    INVOICE: "invoice_rows",
    TDS: "tds_rows",
    BDPO: "bdpo_rows",
    DEBIT_NOTE: "debit_note_rows",
    BANK_RECEIPT: "bank_receipt_rows",
}


def run_totals(entries: DataFrame) -> DataFrame:
    """Return one row with a run's record count, distinct invoice count and total amount."""
    return entries.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("invoice_number").alias("unique_invoices"),
        F.round(F.coalesce(F.sum("amount_settled"), F.lit(0)), 2).alias("total_amount"),
    )


def document_profiles(entries: DataFrame) -> DataFrame:
    """Count each document's total rows, rows by entry type, and nulls across the nine final fields."""
    entry_type = F.col("entry_type")
    return entries.groupBy("doc_id").agg(
        F.count("*").alias("record_count"),
        *(
            F.count_if(entry_type == name).alias(column)
            for name, column in TYPE_COUNT_COLUMNS.items()
        ),
        (F.count("*") - F.count_if(entry_type.isin(*ENTRY_TYPES))).alias("other_rows"),
        F.sum(len(FINAL_FIELDS) - info_count()).alias("null_cells"),
    )


def ledger_summary(entries: DataFrame) -> DataFrame:
    """Return one row of totals for the whole ledger, with the currency of its first row.

    Multiple distinct counts in one aggregation would expand the rows before the shuffle. Instead, one scan counts
    distinct invoices, another aggregates by document, and the two result rows are merged.
    """
    rows = deduplicate_document_rows(
        entries, "amount_settled", "currency", is_payment_row().alias("is_payment")
    )
    per_document = rows.groupBy("doc_id").agg(
        F.count("*").alias("records"),
        F.sum("amount_settled").alias("amount"),
        F.sum(F.when(~F.col("is_payment"), F.col("amount_settled"))).alias(
            "without_payments"
        ),
        F.count("currency").alias("currencies"),
        F.min_by("currency", "row_no").alias("currency"),
    )
    first_currency = F.when(
        F.sum("currencies") > 0, F.min_by("currency", "doc_id")
    ).otherwise("")
    partial_summaries = [
        per_document.agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
            F.count("*").alias("document_count"),
            total("amount").alias("total_amount"),
            total("without_payments").alias("total_without_payments"),
            first_currency.alias("currency"),
        ),
        entries.agg(F.count_distinct("invoice_number").alias("unique_invoices")),
    ]
    names = (
        "total_records",
        "document_count",
        "unique_invoices",
        "total_amount",
        "total_without_payments",
        "currency",
    )
    return union_by_name(partial_summaries).agg(
        *(F.max(name).alias(name) for name in names)
    )


def type_counts(entries: DataFrame) -> DataFrame:
    """Count rows per entry type and rank by frequency. The unpartitioned window has only one row per type."""
    typed = deduplicate_document_rows(
        entries.filter(F.isnotnull("entry_type")), "entry_type"
    )
    counts = typed.groupBy("entry_type").agg(F.count("*").alias("entry_count"))
    return counts.withColumn(
        "frequency_rank",
        F.row_number().over(Window.orderBy(F.desc("entry_count"), "entry_type")),
    )


def null_counts(entries: DataFrame) -> DataFrame:
    """Return the null count of each of the nine final fields, one row per field."""
    null_flags = deduplicate_document_rows(
        entries, *(F.isnull(field).alias(field) for field in FINAL_FIELDS)
    )
    column_stats = (
        F.struct(
            F.lit(field).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.count_if(field).alias("null_count"),
            F.count("*").alias("row_count"),
        )
        for column_no, field in enumerate(FINAL_FIELDS, start=1)
    )
    return null_flags.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def preview(entries: DataFrame, size: int = 5) -> DataFrame:
    """Return the first rows in document order. Only keys are sorted, and at most ``size`` of them are broadcast."""
    first_keys = select_deduplicated(entries, key=ROW_KEY).orderBy(*ROW_KEY).limit(size)
    first_rows = entries.join(F.broadcast(first_keys), list(ROW_KEY), "left_semi")
    return (
        deduplicate_document_rows(first_rows, *FINAL_FIELDS)
        .orderBy(*ROW_KEY)
        .limit(size)
    )

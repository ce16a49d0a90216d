"""Validate, deduplicate and profile the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators import dedup, summary, validation
from remitmill.operators.relational import deduplicate_document_rows
from remitmill.sources.tables import read_table


def _read_settled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "settled_entries")


def validate_advices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run four checks on each advice and report its first failure. With ``strict``, any failure aborts the job."""
    rows = deduplicate_document_rows(
        _read_settled_entries(spark, data_dir),
        "invoice_number",
        "payment_advice_number",
        "amount_settled",
    )
    results = validation.validate(rows, validation.invoice_checks())
    if strict:
        validation.require_valid(results)
    return results


def dedup_exact_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each advice's rows by invoice number, type and amount, keeping the first occurrence."""
    return dedup.exact_entries(_read_settled_entries(spark, data_dir))


def dedup_richest_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete row per invoice number in each advice, numbering rows by descending completeness."""
    return dedup.richest_per_invoice(_read_settled_entries(spark, data_dir))


def dedup_by_document_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete row per document number in each advice.

    Unlike the other two deduplication strategies, this preserves all deductions.
    """
    return dedup.richest_per_document_number(_read_settled_entries(spark, data_dir))


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of record, document and distinct invoice counts, plus totals with and without payment rows."""
    return summary.ledger_summary(_read_settled_entries(spark, data_dir))


def entry_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by type and rank the types by count."""
    return summary.type_counts(_read_settled_entries(spark, data_dir))


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the nine columns."""
    return summary.null_counts(_read_settled_entries(spark, data_dir))


def first_entries_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in document order."""
    return summary.preview(_read_settled_entries(spark, data_dir))

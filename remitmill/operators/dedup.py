"""Three strategies for deduplicating the entries of an advice. Each advice is deduplicated independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.entries import document_number
from remitmill.operators.relational import (
    best_per_group,
    deduplicate_document_rows,
    with_running_total,
)
from remitmill.schemas import FINAL_FIELDS, ROW_KEY

ENTRY_DEDUP_KEY = ("doc_id", "invoice_number", "entry_type", "amount_settled")


def info_count() -> Column:
    """Count the non-null values among a row's nine fields."""
    return sum(F.isnotnull(field).cast("int") for field in FINAL_FIELDS)


def _completeness_rank() -> Column:
    return F.struct(-F.col("info_count"), "row_no")


def deduplicate_entries(entries: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Keep each document's first row per invoice number, entry type and amount. Nulls compare as equal."""
    return best_per_group(entries, ENTRY_DEDUP_KEY, order_col).select(*entries.columns)


def exact_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_entries``, adding the row count of each duplicate group as ``group_size``."""
    deduplicated = best_per_group(
        deduplicate_document_rows(entries, *FINAL_FIELDS),
        ENTRY_DEDUP_KEY,
        "row_no",
        F.count("*").alias("group_size"),
    )
    return deduplicated.select(*ROW_KEY, *FINAL_FIELDS, "group_size")


def richest_per_invoice(entries: DataFrame) -> DataFrame:
    """Drop exact duplicates, then keep the most complete row per invoice number, ranked by completeness in ``output_no``.

    All rows without an invoice number form one group, so only one deduction is retained.
    Use ``richest_per_document_number`` to keep them.
    """
    deduplicated = deduplicate_entries(
        entries.select(*ROW_KEY, *FINAL_FIELDS)
    ).withColumn("info_count", info_count())
    most_complete = best_per_group(
        deduplicated, ["doc_id", "invoice_number"], _completeness_rank()
    ).select(*deduplicated.columns)
    ranked = with_running_total(
        most_complete,
        "output_no",
        F.lit(1),
        ["doc_id"],
        "row_no",
        tier=-F.col("info_count"),
    )
    return ranked.withColumn("output_no", F.col("output_no").cast("int"))


def richest_per_document_number(entries: DataFrame) -> DataFrame:
    """Keep the most complete row per document number, whichever field holds it. All rows without a number are kept."""
    rows = deduplicate_document_rows(entries, *FINAL_FIELDS).withColumns(
        {"document_number": document_number(), "info_count": info_count()}
    )
    keyed_rows = rows.withColumn(
        "unnumbered_row", F.when(F.isnull("document_number"), F.col("row_no"))
    )
    dropped_count = (F.count("*") - 1).alias("dropped_rows")
    most_complete = best_per_group(
        keyed_rows,
        ["doc_id", "document_number", "unnumbered_row"],
        _completeness_rank(),
        dropped_count,
    )
    return most_complete.select(*rows.columns, "dropped_rows")

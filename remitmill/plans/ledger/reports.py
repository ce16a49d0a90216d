"""Accounting reports built from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators import components, matching, settlement, sketches, versions
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def _read_settled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "settled_entries")


def invoice_settlement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount paid and tax withheld for each invoice across all advices."""
    return settlement.invoice_history(_read_settled_entries(spark, data_dir))


def monthly_settlement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoiced, deducted and paid amounts by customer, currency and month, with a running net total."""
    return settlement.monthly_statement(_read_settled_entries(spark, data_dir))


def invoices_settled_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments across advices, which per-advice deduplication cannot detect."""
    return settlement.find_duplicate_payments(_read_settled_entries(spark, data_dir))


def advice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each corrected advice against the version it supersedes so that bookings can be adjusted."""
    return versions.find_corrections(_read_settled_entries(spark, data_dir))


def linked_advice_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the connected components of advices linked by shared invoices, so they can be reconciled together."""
    entries = _read_settled_entries(spark, data_dir)
    nodes = entries.select("doc_id").distinct().toDF("node")
    groups = components.label_components(
        nodes, settlement.build_document_edges(entries), RunFolder(spark, output)
    )
    return groups.withColumnRenamed("node", "doc_id")


def match_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match raw customer names to accounts, ignoring case and whitespace and allowing up to two typos."""
    return matching.match_accounts(
        _read_settled_entries(spark, data_dir),
        read_table(spark, data_dir, "customer_accounts"),
    )


def approx_unique_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a compact sketch per customer and month, then estimate distinct invoice counts from the sketches."""
    saved_sketches = RunFolder(spark, output).save(
        "sketches",
        sketches.monthly_invoice_sketches(_read_settled_entries(spark, data_dir)),
    )
    return sketches.estimate_invoices(saved_sketches)

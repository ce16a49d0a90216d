"""Load the ledger and export it to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators.final_table import DECLARED_HEADINGS, to_declared_schema
from remitmill.operators.relational import deduplicate_document_rows
from remitmill.schemas import FINAL_FIELDS, ROW_KEY
from remitmill.sinks import exports
from remitmill.sinks.ledger import Ledger
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import split_by_month, read_table


def _read_final_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_document_rows(
        read_table(spark, data_dir, "settled_entries"), *FINAL_FIELDS
    )


def export_entries_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as CSV with the nine column headers and return the rows read back from the files."""
    return exports.read_csv(
        spark,
        exports.write_csv(
            _read_final_entries(spark, data_dir), RunFolder(spark, output)
        ),
    )


def export_entries_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as JSON records with explicit nulls and return the rows read back from the files."""
    return exports.read_json(
        spark,
        exports.write_json(
            _read_final_entries(spark, data_dir), RunFolder(spark, output)
        ),
    )


def declared_thirteen_column_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger in the accounting system's thirteen-column schema and return the rows with their keys."""
    folder = RunFolder(spark, output)
    entries, accounts = (
        read_table(spark, data_dir, name)
        for name in ("settled_entries", "customer_accounts")
    )
    export_rows = folder.save(
        "declared_with_keys", to_declared_schema(entries, accounts)
    )
    folder.save(
        "declared_entries",
        export_rows.select(*DECLARED_HEADINGS).toDF(*DECLARED_HEADINGS.values()),
    )
    return export_rows


def ledger_upsert_resent_advices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert entries in monthly batches into a stored ledger that exposes only the latest version of each advice."""
    ledger = Ledger(spark, RunFolder(spark, output).path("ledger"))
    ledger.merge(
        *split_by_month(read_table(spark, data_dir, "settled_entries"), "processed_at")
    )
    return ledger.entries().select(*ROW_KEY, *FINAL_FIELDS)

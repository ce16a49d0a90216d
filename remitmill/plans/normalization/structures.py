"""Jobs that process saved extraction results: document metadata and entries keyed by their original headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators import (
    audits,
    normalization,
    reconciliation,
    regional_amounts,
    row_models,
)
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.structures import read_structures, write_structures
from remitmill.sources.tables import read_table


def _read_saved_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_structures")


def structures_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply rule-based normalization, publish the final table, and fail if any entry is missing from it."""
    advices = normalization.structures_to_advices(
        _read_saved_structures(spark, data_dir)
    )
    entries = publish_entries(
        normalization.build_final_rows(advices), RunFolder(spark, output)
    )
    reconciliation.require_row_per_entry(
        _read_saved_structures(spark, data_dir), entries
    )
    return entries


def classify_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each entry's type, signed amount and number, regardless of the source column names."""
    return normalization.classify_entries(_read_saved_structures(spark, data_dir))


def classify_regional_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify entries as in ``classify_entries``, inferring each document's regional number format from its amounts.

    Documents whose amounts match no single format get null amounts and are listed in the ``doubtful_formats`` report.
    """
    return regional_amounts.regional_entries(
        _read_saved_structures(spark, data_dir), RunFolder(spark, output)
    )


def typed_normalized_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entry to the eight-field item schema, normalizing dates and listing missing required fields."""
    return row_models.build_typed_items(_read_saved_structures(spark, data_dir))


def flag_bdpo_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's description, flagging those that indicate a marketing claim (BDPO)."""
    return normalization.flag_bdpo(_read_saved_structures(spark, data_dir))


def resolve_payment_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's payment reference and amount, and flag whether a payment row can be built."""
    return normalization.structures_to_advices(
        _read_saved_structures(spark, data_dir)
    ).select(
        "doc_id",
        "payment_reference",
        "reference_source",
        "payment_amount",
        "has_payment_info",
    )


def serial_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and duplicate rows using the serial numbers in the source tables."""
    return reconciliation.count_serial_gaps(_read_saved_structures(spark, data_dir))


def payment_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extraction's signed entry amounts sum to the stated payment amount."""
    return reconciliation.check_structure_balances(
        _read_saved_structures(spark, data_dir)
    )


def heading_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column headers in use and their fill rates to identify which ones need rules."""
    return audits.heading_inventory(_read_saved_structures(spark, data_dir))


def header_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between header patterns and the model, to decide if one can be a fallback for the other."""
    return audits.header_agreement(_read_saved_structures(spark, data_dir))


def save_and_reload_structures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the structures through a JSON archive and summarize each reloaded document.

    Files that can't be read are listed in the ``unreadable_files`` report.
    """
    folder = RunFolder(spark, output)
    return audits.structure_sizes(
        read_structures(
            write_structures(_read_saved_structures(spark, data_dir), folder), folder
        )
    )

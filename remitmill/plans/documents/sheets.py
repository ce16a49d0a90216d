"""Jobs that process spreadsheet remittance advices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators import sheets
from remitmill.operators.any_sheets import SheetReading, read_any_sheets
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def sheets_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each sheet's rows using its own column headers and publish them as the final table."""
    entries = sheets.sheet_entries(read_table(spark, data_dir, "sheet_rows"))
    return publish_entries(entries, RunFolder(spark, output))


def publish_sheet_entries(parsed_sheets: SheetReading, folder: RunFolder) -> DataFrame:
    """Publish parsed sheet entries and write the ``unproven`` and ``unread_rows`` reports."""
    return run_concurrently(
        folder.spark,
        lambda: publish_entries(parsed_sheets.entries, folder),
        lambda: folder.report("unproven", parsed_sheets.unproven),
        lambda: folder.report("unread_rows", parsed_sheets.unread_rows),
    )[0]


def any_layout_sheets_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish final rows, with a reconciliation flag, for sheets with arbitrary headers and number formats."""
    folder = RunFolder(spark, output)
    return publish_sheet_entries(
        read_any_sheets(read_table(spark, data_dir, "sheet_rows"), folder), folder
    )


def render_sheet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each sheet as aligned plain text for use as model input."""
    return sheets.render_sheets(read_table(spark, data_dir, "sheet_rows"))

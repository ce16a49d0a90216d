"""Pipelines for uploaded advices, stored as binary content in the ``pdf_files`` and ``workbook_files`` tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.functions.layouts import ALL_LAYOUTS
from remitmill.operators.any_sheets import read_any_worksheets
from remitmill.operators.mixed_documents import DocumentReader
from remitmill.operators.normalization import build_final_rows
from remitmill.operators.pages import concat_pages
from remitmill.operators.relational import union_by_name
from remitmill.operators.sheets import SHEET_KEY, from_heading_row, worksheet_entries
from remitmill.operators.texts import texts_to_advices
from remitmill.plans.documents.sheets import publish_sheet_entries
from remitmill.plans.runs.stages import deliver
from remitmill.schemas import FINAL_FIELDS
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources import pdf, workbooks
from remitmill.sources.limits import USUAL_LIMITS, SizeLimits
from remitmill.sources.tables import read_table

FILE_KINDS = ("pdf", "workbook")
FILE_KEY = ["file_kind", "doc_id"]
UPLOADED_ROW_KEY = (*FILE_KEY, "sheet_no", "row_no")


def pdf_page_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: pdf.Decoder | None = None,
    limits: SizeLimits = USUAL_LIMITS,
) -> DataFrame:
    """Extract the text of each page of every uploaded PDF. An unreadable file produces one row with the error."""
    return pdf.page_rows(
        read_table(spark, data_dir, "pdf_files"),
        RunFolder(spark, output),
        decoder,
        limits.pdf_stream,
    )


def workbook_cell_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: SizeLimits = USUAL_LIMITS,
) -> DataFrame:
    """Extract the non-empty cells of all uploaded workbooks as text. An unreadable file produces one error row."""
    files = read_table(spark, data_dir, "workbook_files")
    return workbooks.workbook_cells(
        files, RunFolder(spark, output), limits.unzipped_workbook
    )


def extract_worksheet_entries(cells: DataFrame, folder: RunFolder) -> DataFrame:
    """Return the final rows of all worksheets. Reports non-empty sheets with no heading row in ``without_headings``."""
    sheet_rows = folder.save("sheet_rows", from_heading_row(workbooks.cell_rows(cells)))
    sheets = (
        cells.filter(F.isnull("read_error")).select(*SHEET_KEY, "sheet_name").distinct()
    )
    folder.report(
        "without_headings",
        sheets.join(sheet_rows.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_anti"),
    )
    return worksheet_entries(sheet_rows)


def extract_any_layout_worksheet_entries(
    cells: DataFrame, folder: RunFolder
) -> DataFrame:
    """Publish the final rows of worksheets with any headings. Reports sheets that yield none in ``without_entries``."""
    entries = publish_sheet_entries(
        read_any_worksheets(workbooks.cell_rows(cells), folder), folder
    )
    sheets = (
        cells.filter(F.isnull("read_error")).select(*SHEET_KEY, "sheet_name").distinct()
    )
    folder.report(
        "without_entries",
        sheets.join(entries.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_anti"),
    )
    return entries


def any_layout_workbooks_to_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: SizeLimits = USUAL_LIMITS,
) -> DataFrame:
    """Return the final rows of all uploaded worksheets, regardless of headings, with their reconciliation status.

    The ``unreadable_files`` report lists the workbooks that can't be opened.
    """
    folder = RunFolder(spark, output)
    cells = workbook_cell_rows(spark, data_dir, folder.path("workbooks"), limits)
    folder.report("unreadable_files", cells.select("doc_id", "read_error").dropna())
    return extract_any_layout_worksheet_entries(cells, folder)


def _union_file_kinds(*tables: DataFrame) -> DataFrame:
    return union_by_name(
        df.withColumn("file_kind", F.lit(kind))
        for kind, df in zip(FILE_KINDS, tables, strict=True)
    )


def _build_file_outcomes(
    spark: SparkSession, data_dir: str, entries: DataFrame, decoded: DataFrame
) -> DataFrame:
    files = _union_file_kinds(
        *(read_table(spark, data_dir, f"{kind}_files") for kind in FILE_KINDS)
    )
    # Unlike ``dropna``, this predicate lets Spark skip scanning the stored cells, none of which has an error.
    errors = decoded.filter(F.isnotnull("read_error")).select(*FILE_KEY, "read_error")
    file_status = files.join(errors, FILE_KEY, "left")
    outcome = (
        F.when(F.col("count") > 0, "read")
        .when(F.isnull("read_error"), "without_entries")
        .otherwise("unreadable")
    )
    return file_status.join(
        entries.groupBy(*FILE_KEY).count(), FILE_KEY, "left"
    ).select(
        *FILE_KEY,
        "path",
        outcome.alias("outcome"),
        "read_error",
        F.coalesce("count", F.lit(0)).alias("record_count"),
    )


def uploaded_files_to_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: pdf.Decoder | None = None,
    limits: SizeLimits = USUAL_LIMITS,
) -> DataFrame:
    """Run the job end to end: decode all uploaded PDFs and workbooks and export their final rows as CSV.

    The ``outcomes`` table marks each file as ``read``, ``without_entries`` or ``unreadable``.
    """
    folder = RunFolder(spark, output)

    def process_pdfs() -> tuple[DataFrame, DataFrame]:
        pages = pdf_page_text(spark, data_dir, folder.path("pdf"), decoder, limits)
        return pages, build_final_rows(
            texts_to_advices(concat_pages(pages), ALL_LAYOUTS)
        ).withColumn("sheet_no", F.lit(0))

    def process_workbooks() -> tuple[DataFrame, DataFrame]:
        cells = workbook_cell_rows(spark, data_dir, folder.path("workbooks"), limits)
        return cells, extract_worksheet_entries(cells, folder)

    decoded, extracted_rows = map(
        _union_file_kinds, *run_concurrently(spark, process_pdfs, process_workbooks)
    )
    entries = publish_entries(
        extracted_rows.select(*UPLOADED_ROW_KEY, "is_payment", *FINAL_FIELDS), folder
    )
    outcomes = _build_file_outcomes(spark, data_dir, entries, decoded)
    run_concurrently(
        spark,
        lambda: folder.save("outcomes", outcomes),
        lambda: deliver(entries, folder, UPLOADED_ROW_KEY),
    )
    return entries


def any_layout_uploads_to_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reader: DocumentReader | None = None,
) -> DataFrame:
    """Run the job end to end on PDFs and workbooks of any layout. Each row flags whether its advice reconciles.

    Writes the ``unproven`` and ``unread_lines`` reports in addition to the CSV and the ``outcomes`` table.
    """
    folder, reader = RunFolder(spark, output), reader or DocumentReader()
    read_actions = (
        partial(
            read_fn,
            read_table(spark, data_dir, f"{kind}_files"),
            folder.subfolder(kind),
        )
        for kind, read_fn in zip(
            FILE_KINDS, (reader.pdfs, reader.workbooks), strict=True
        )
    )
    extracted_rows, unreconciled, unparsed_lines, unreadable_files = map(
        _union_file_kinds, *run_concurrently(spark, *read_actions)
    )
    entries = publish_entries(
        extracted_rows.select(
            *UPLOADED_ROW_KEY, "is_payment", "is_proven", *FINAL_FIELDS
        ),
        folder,
    )
    run_concurrently(
        spark,
        lambda: deliver(entries, folder, UPLOADED_ROW_KEY),
        lambda: folder.save(
            "outcomes", _build_file_outcomes(spark, data_dir, entries, unreadable_files)
        ),
        lambda: folder.report("unproven", unreconciled),
        lambda: folder.report("unread_lines", unparsed_lines),
    )
    return entries

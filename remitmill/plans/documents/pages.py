"""Jobs that assemble, split and audit document pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmill.operators import pages
from remitmill.sources.tables import read_table


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each file's pages into one text with page markers, the input format for downstream stages."""
    files = read_table(spark, data_dir, "advice_files")
    return pages.assemble_documents(files, read_table(spark, data_dir, "advice_pages"))


def split_marked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split saved texts into pages and flag texts with any sign of pagination."""
    return pages.split_pages(read_table(spark, data_dir, "advice_texts"))


def first_page_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lightweight document index from each first page and its header fields."""
    return pages.first_page_headers(read_table(spark, data_dir, "advice_pages"))


def page_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readable PDFs whose source text is incomplete because pages are missing or blank (e.g. scans)."""
    files = pages.filter_readable_pdfs(read_table(spark, data_dir, "advice_files"))
    return pages.find_page_gaps(files, read_table(spark, data_dir, "advice_pages"))

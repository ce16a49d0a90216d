"""Assemble pages into documents and split documents into pages. A ``--- PAGE n ---`` line precedes each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import size_or_zero
from remitmill.functions.metadata import extract_header_fields
from remitmill.functions.strings import regex_any_of, non_blank, null_to_empty
from remitmill.operators.relational import select_deduplicated

PAGE_FORMAT = "--- PAGE %d ---\n%s\n\n"
PAGE_MARKER_PATTERN = r"(?md)^--- PAGE (\d{1,9}) ---\n"
# Substrings that indicate paginated text, with or without well-formed markers.
PAGE_HINTS = ("--- PAGE ", "Page ", "page ")


def is_pdf() -> Column:
    """Return whether ``path`` has the ``.pdf`` extension that a folder run requires."""
    return F.col("path").endswith(".pdf")


def filter_readable_pdfs(files: DataFrame) -> DataFrame:
    """Return the files that a folder run processes: PDFs without a read error."""
    return files.filter(is_pdf() & F.isnull("read_error"))


def build_marked_text(pages: Column | str) -> Column:
    """Build document text with page markers from an unordered array of ``struct<page_no, page_text>``."""
    marked = F.transform(
        F.sort_array(pages),
        lambda page: F.format_string(PAGE_FORMAT, page["page_no"], page["page_text"]),
    )
    return null_to_empty(F.array_join(marked, ""))


def collect_pages(pages: DataFrame) -> DataFrame:
    """Return ``doc_id, pages`` for each document with at least one non-empty page.

    Empty pages are dropped without renumbering the rest. Pages are deduplicated before the shuffle, so
    each group is bounded by the text of one file, which its output row has to hold anyway.
    """
    non_empty_pages = pages.filter(F.col("page_text") != "")
    return non_empty_pages.groupBy("doc_id").agg(
        F.collect_set(F.struct("page_no", "page_text")).alias("pages")
    )


def concat_pages(pages: DataFrame) -> DataFrame:
    """Return ``doc_id, text, pages_used`` for each document with at least one non-empty page."""
    collected = collect_pages(pages)
    return collected.select(
        "doc_id",
        build_marked_text("pages").alias("text"),
        size_or_zero("pages").alias("pages_used"),
    )


def assemble_documents(
    files: DataFrame, pages: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id, text, pages_used`` for every file. The text is empty for files without usable pages."""
    documents = files.select("doc_id", *passthrough_cols).join(
        concat_pages(pages), "doc_id", "left"
    )
    return documents.fillna({"text": "", "pages_used": 0})


def assemble_layout_documents(pages: DataFrame) -> DataFrame:
    """Return ``doc_id, text, pages_used, as_printed`` from pages whose ``page_layout`` keeps the original spacing."""
    texts = assemble_documents(pages.select("doc_id").distinct(), pages)
    layouts = concat_pages(pages.withColumn("page_text", F.col("page_layout")))
    return texts.join(
        layouts.select("doc_id", F.col("text").alias("as_printed")), "doc_id", "left"
    )


def split_pages(texts: DataFrame) -> DataFrame:
    """Split texts on page markers. Text before the first marker has ``piece_no`` 0 and a null page number."""
    pieces = F.zip_with(
        F.array_prepend(
            F.regexp_extract_all("text", F.lit(PAGE_MARKER_PATTERN), 1), None
        ),
        F.split("text", PAGE_MARKER_PATTERN),
        lambda number, text: F.struct(
            number.cast("int").alias("page_no"), text.alias("text")
        ),
    )
    flagged = texts.withColumn(
        "has_page_markers", F.col("text").rlike(regex_any_of(PAGE_HINTS))
    )
    exploded = flagged.select(
        "doc_id", "has_page_markers", F.posexplode(pieces).alias("piece_no", "piece")
    )
    is_page = F.col("piece_no") > 0
    text = F.col("piece.text")
    page_text = F.when(is_page, F.regexp_replace(text, r"\n\n\z", "")).otherwise(text)
    return exploded.filter(is_page | (text != "")).select(
        "doc_id",
        "piece_no",
        "piece.page_no",
        page_text.alias("page_text"),
        "has_page_markers",
    )


def first_page_headers(pages: DataFrame) -> DataFrame:
    """Return page 1 of each document with its extracted header fields. There is no fallback to other pages."""
    first_pages = (
        pages.filter(F.col("page_no") == 1).select("doc_id", "page_text").distinct()
    )
    return first_pages.select(
        "doc_id", "page_text", *extract_header_fields("page_text")
    )


def find_page_gaps(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the files that declare a page count and have missing, blank or out-of-range pages."""
    actual_pages = select_deduplicated(
        pages,
        F.isnull(non_blank("page_text")).alias("is_blank"),
        key=["doc_id", "page_no"],
    )
    file_pages = files.filter(F.col("page_count") >= 0).join(
        actual_pages, "doc_id", "left"
    )
    is_expected = F.col("page_no").between(1, F.col("page_count"))
    gaps = file_pages.groupBy("doc_id", "path", "page_count").agg(
        (F.col("page_count") - F.count_if(is_expected)).alias("lost_pages"),
        F.count_if(is_expected & F.col("is_blank")).alias("blank_pages"),
        F.count_if(~is_expected).alias("surplus_pages"),
    )
    return gaps.filter(F.greatest("lost_pages", "blank_pages", "surplus_pages") > 0)

"""Split documents into lines and remove the page artifacts added by printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page markers, URL footers, and print headers such as "5/27/26, 7:57 PM".
PAGE_ARTIFACT_PATTERN = r"^(?:--- PAGE|https://|\d+/\d+/\d+,)"
PAGE_NUMBER_PATTERN = r"^[Pp]age \d+(?: of |/)\d+\z"


def split_lines(text: Column | str) -> Column:
    """Split text into non-empty lines, trimming spaces, tabs and CR. Only LF ends a line."""
    return F.regexp_extract_all(text, F.lit(r"(?d)[^ \t\r\n].*(?<![ \t\r])"), 0)


def remove_page_artifacts(lines: Column) -> Column:
    """Remove the lines inserted at page breaks, so that a table row can span pages."""
    return F.filter(lines, lambda line: ~line.rlike(PAGE_ARTIFACT_PATTERN))


def normalize_printed_text(text: Column | str) -> Column:
    """Normalize text so that all printouts of a payment advice are equal, regardless of pagination."""
    lines = remove_page_artifacts(split_lines(text))
    return F.array_join(
        F.filter(lines, lambda line: ~line.rlike(PAGE_NUMBER_PATTERN)), "\n"
    )

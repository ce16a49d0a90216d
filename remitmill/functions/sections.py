"""Extract the section of a document to send to a model. Offsets are zero-based and count code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.strings import regex_any_of, trim

# Maximum text length per extraction call, the keywords that mark a table's start, and the context kept before them.
WINDOW_CHARS = 16_000
WINDOW_MARKERS = (
    "Invoice Number",
    "Document No",
    "Ref No",
    "Item",
    "Description",
    "Amount",
)
WINDOW_LEAD_CHARS = 300

# Keywords that mark an invoice table, and the context kept before them.
TABLE_MARKERS = (
    "Invoice Number",
    "Invoice #",
    "Invoice Date",
    "Amount Paid",
    "Remaining",
)
TABLE_LEAD_CHARS = 500

# Start and end markers of the invoice table in a printed email, and the lengths of the truncated sections.
INVOICE_START_MARKER = "Invoice Number:"
INVOICE_HEADING = "Invoice description"
MAIL_FOOTER = "https://mail."
INVOICE_END_MARKERS = (MAIL_FOOTER, "CONFIDENTIAL", "Email Footer")
SHORT_SECTION_CHARS = 1_500
UNMARKED_SECTION_CHARS = 2_000


def marker_offset(
    text: Column, markers: Sequence[str], ignore_case: bool = False
) -> Column:
    """Return the offset of the earliest marker, or null if none occurs.

    ``regexp_instr`` counts an emoji as two characters, so this measures the text before the marker instead.
    """
    prefix = F.regexp_replace(
        text, f"(?{'is' if ignore_case else 's'}){regex_any_of(markers)}.*", ""
    )
    return F.length(F.nullif(prefix, text))


def find_window_start(text: Column, size: int = WINDOW_CHARS) -> Column:
    """Return the focus window's start offset: shortly before the first table marker of a long text, otherwise 0."""
    offset = F.when(
        F.length(text) > size, marker_offset(text, WINDOW_MARKERS, ignore_case=True)
    )
    return F.greatest(offset - WINDOW_LEAD_CHARS, F.lit(0))


def extract_focus_window(text: Column, size: int = WINDOW_CHARS) -> Column:
    """Extract at most ``size`` characters around the first table marker. Shorter texts are returned unchanged."""
    # Fast path: most texts fit even by byte length, which is available without counting characters.
    return F.when(F.octet_length(text) <= size, text).otherwise(
        F.substring(text, find_window_start(text, size) + 1, size)
    )


def extract_table_section(text: Column) -> Column:
    """Extract from shortly before the first table marker to the end, or the whole text if there is no marker."""
    start = F.greatest(marker_offset(text, TABLE_MARKERS) - TABLE_LEAD_CHARS, F.lit(0))
    return F.substr(text, start + 1)


def _from_invoice_start(text: Column) -> Column:
    return F.regexp_extract(text, f"(?s){regex_any_of([INVOICE_START_MARKER])}.*", 0)


def extract_invoice_section(
    text: Column, end_markers: Sequence[str] = INVOICE_END_MARKERS
) -> Column:
    """Extract the trimmed invoice table up to the first end marker, or the whole text if it has no start marker."""
    section = F.regexp_replace(
        _from_invoice_start(text), f"(?s){regex_any_of(end_markers)}.*", ""
    )
    return F.when(text.contains(INVOICE_START_MARKER), trim(section)).otherwise(text)


def footer_section(text: Column) -> Column:
    """Extract the invoice table up to the email's URL footer, or the start of the text if either is missing."""
    section = _from_invoice_start(text)
    return F.when(
        section.contains(MAIL_FOOTER), trim(F.substring_index(section, MAIL_FOOTER, 1))
    ).otherwise(F.substring(text, 1, SHORT_SECTION_CHARS))


def fixed_section(text: Column) -> Column:
    """Extract a fixed-length prefix of the invoice table, or of the text if the start marker or heading is missing."""
    has_table = text.contains(INVOICE_START_MARKER) & text.contains(INVOICE_HEADING)
    return F.when(
        has_table, F.substring(_from_invoice_start(text), 1, SHORT_SECTION_CHARS)
    ).otherwise(F.substring(text, 1, UNMARKED_SECTION_CHARS))

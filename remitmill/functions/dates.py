"""Parse and format remittance advice dates, and compute durations independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.strings import ascii_upper

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
DATE_PATTERN = r"^\d\d[-/](\d\d|[A-Za-z]{3})[-/](?!0000)\d{4}\z"


def parse_printed_date(text: Column) -> Column:
    """Parse a date such as ``24-MAY-2026``, ``24/May/2026``, ``24/05/2026`` or ``24-05-2026``; null if invalid."""
    month = F.regexp_extract(text, DATE_PATTERN, 1)
    month_from_name = F.nullif(
        F.array_position(F.lit(list(MONTH_NAMES)), ascii_upper(month)), F.lit(0)
    )
    month_number = F.coalesce(month_from_name.cast("string"), month)
    iso_date = F.concat_ws(
        "-", F.substring(text, -4, 4), month_number, F.substring(text, 1, 2)
    )
    return F.when(month != "", iso_date.try_cast("date"))


def uniform_date(text: Column) -> Column:
    """Normalize a date accepted by ``parse_printed_date`` to ``DD-MM-YYYY``."""
    return F.date_format(parse_printed_date(text), "dd-MM-yyyy")


def format_year_month(date_col: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring(date_col.cast("date").cast("string"), 1, 7)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")

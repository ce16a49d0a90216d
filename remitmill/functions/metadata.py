"""Extract document-level metadata from a payment advice using regex patterns and line labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.amounts import signed_amount
from remitmill.functions.arrays import find_first
from remitmill.functions.number_formats import DEDUCTION
from remitmill.functions.strings import non_blank, non_empty, starts_with_any, trim

# Header patterns per field, in priority order. The first matching pattern is used, wherever it matches in the text.
HEADER_PATTERNS = {
    "payment_advice_no": (
        r"Payment[#\s]*(\d+)",
        r"Payment[- ]?Advice[- ]?(?:No|Number)[.:\s]*(\d+)",
        r"Advice[- ]?(?:No|Number)[.:\s]*(\d+)",
        r"PA[- ]?(?:No|Number)[.:\s]*(\d+)",
    ),
    "payment_date": (
        r"Payment date:\s*(\d{2}-[A-Z]{3}-\d{4})",
        r"Payment date:\s*(\d{2}/\d{2}/\d{4})",
        r"Date:\s*(\d{2}[/-][A-Z]{3}[/-]\d{4})",
        r"Date:\s*(\d{2}[/-]\d{2}[/-]\d{4})",
    ),
    "customer_name": (
        r"Remittance Advice - (.+?) Payment#",
        r"(?:Customer|Client)[- ]?(?:Name|ID):\s*(.+?)(?:\n|$)",
        r"(?:Paid to|Payee):\s*(.+?)(?:\n|$)",
    ),
    "currency": (
        r"Payment currency:\s*([A-Z]{3})",
        r"Currency:\s*([A-Z]{3})",
        r"Amount \(([A-Z]{3})\)",
    ),
}
HEADER_FIELDS = tuple(HEADER_PATTERNS)

METADATA_FIELDS = (
    "payment_advice_number",
    "sendor_mail",
    "original_sendor_mail",
    "vendor_name",
    "customer_name",
    "payment_date",
    "payment_amount",
    "payment_utr",
    "payment_number",
)

# Line prefixes that identify each document-level field. Each label ends with its only colon.
LINE_LABELS = {
    "sendor_mail": ("From:",),
    "original_sendor_mail": ("Reply-To:",),
    "vendor_name": ("Payment made to:", "Paid to:", "Payee:"),
    "customer_name": ("Customer Name:", "Client Name:"),
    "payment_amount": ("Payment amount:", "Total:", "Net Amount:"),
    "payment_utr": (
        "Payment number:",
        "Payment No.:",
        "Payment Reference:",
        "UTR:",
        "Bank Ref:",
    ),
    "payment_number": ("Payment number:", "Payment No.:"),
}
FORWARDED_BY_MARKER = " via "
ISSUED_BY_MARKER = " issued "
EMAIL_ADDRESS_PATTERN = "<([!-;=?-~]+@[!-;=?-~]+)>"


def extract_header_field(text: Column | str, field: str) -> Column:
    """Extract a header field's raw value, or null. ASCII case is ignored and only LF ends a line."""
    candidates = (
        non_empty(F.regexp_extract(text, f"(?id){pattern}", 1))
        for pattern in HEADER_PATTERNS[field]
    )
    return trim(F.coalesce(*candidates))


def extract_header_fields(text: Column | str) -> list[Column]:
    """Extract all four header fields as columns aliased by field name."""
    return [extract_header_field(text, field).alias(field) for field in HEADER_FIELDS]


def prepend_header_fields(text: Column, header: Column) -> Column:
    """Prepend the header fields to the text as context for a model."""
    lines = (
        F.concat(F.lit(f"{field}: "), F.coalesce(header[field], F.lit("None")))
        for field in HEADER_FIELDS
    )
    return F.concat_ws(
        "\n", F.lit("METADATA:"), *lines, F.lit(""), F.lit("CONTENT:"), text
    )


def filter_metadata_lines(lines: Column) -> Column:
    """Keep only the lines that the extractors below need, so that a long table is scanned only once."""
    labels = dict.fromkeys(label for labels in LINE_LABELS.values() for label in labels)
    return F.filter(
        lines,
        lambda line: starts_with_any(line, labels)
        | line.contains(FORWARDED_BY_MARKER)
        | line.contains(ISSUED_BY_MARKER),
    )


def _extract_label_values(lines: Column, labels: Sequence[str]) -> Column:
    labelled_lines = F.filter(lines, lambda line: starts_with_any(line, labels))
    return F.transform(
        labelled_lines, lambda line: F.regexp_extract(line, "(?s):(.*)", 1)
    )


def extract_labelled_value(lines: Column, field: str) -> Column:
    """Extract the value from the first line starting with one of the field's labels, or null if missing or blank."""
    return non_blank(F.get(_extract_label_values(lines, LINE_LABELS[field]), 0))


def extract_sender_email(lines: Column) -> Column:
    """Extract the first email address in angle brackets on a ``From:`` line or a forwarding line."""
    sender_lines = F.filter(
        lines,
        lambda line: starts_with_any(line, LINE_LABELS["sendor_mail"])
        | line.contains(FORWARDED_BY_MARKER),
    )
    return non_empty(
        F.regexp_extract(F.array_join(sender_lines, "\n"), EMAIL_ADDRESS_PATTERN, 1)
    )


def extract_customer_name(lines: Column) -> Column:
    """Extract the labelled customer name, falling back to the payment issuer."""
    issuer_line = find_first(lines, lambda line: line.contains(ISSUED_BY_MARKER))
    return F.coalesce(
        extract_labelled_value(lines, "customer_name"),
        trim(F.substring_index(issuer_line, ISSUED_BY_MARKER, 1)),
    )


def extract_total_amount(lines: Column) -> Column:
    """Return the largest positive amount on the lines labelled as a total."""
    amounts = F.transform(
        _extract_label_values(lines, LINE_LABELS["payment_amount"]), signed_amount
    )
    return F.array_max(F.filter(amounts, lambda amount: amount > 0))


def extract_raw_total(lines: Column) -> Column:
    """Like ``extract_total_amount``, but return the raw string, for when the number format isn't known yet."""

    def with_sort_key(value: Column) -> Column:
        number = F.regexp_extract(value, r"\d(?:[\d.,'’\h]*\d)?", 0)
        key = F.regexp_replace(number, r"\D", "").try_cast("double")
        return F.when(
            (key > 0) & ~value.rlike(DEDUCTION),
            F.struct(key.alias("size"), number.alias("figures")),
        )

    return F.array_max(
        F.transform(
            _extract_label_values(lines, LINE_LABELS["payment_amount"]), with_sort_key
        )
    )["figures"]


def extract_metadata_fields(
    text: Column | str, metadata_lines: Column
) -> dict[str, Column]:
    """Extract the ``METADATA_FIELDS`` from a text and its ``filter_metadata_lines`` output."""
    overrides = {
        "payment_advice_number": extract_header_field(text, "payment_advice_no"),
        "payment_date": extract_header_field(text, "payment_date"),
        "sendor_mail": extract_sender_email(metadata_lines),
        "customer_name": extract_customer_name(metadata_lines),
        "payment_amount": extract_total_amount(metadata_lines),
    }
    return {
        field: (
            overrides[field]
            if field in overrides
            else extract_labelled_value(metadata_lines, field)
        )
        for field in METADATA_FIELDS
    }

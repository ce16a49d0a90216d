"""Regex fallback for when no table can be parsed: extract each invoice number and the amount that follows it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.strings import non_empty

AMOUNT_SEARCH_CHARS = 200


@dataclass(frozen=True)
class ScanMode:
    """Regex patterns for an invoice scan.

    Each pattern has one capture group and ignores ASCII case. A ``number`` match must start with "inv".
    """

    number: str
    amount: str
    needs_digit: bool


# "original" reproduces legacy results, including their bugs: it captures "oice" as the number in "Invoice No 7"
# and misses dollar amounts. Prefer "repaired".
SCAN_MODES = {
    "original": ScanMode(
        number=r"(?:INV|Invoice)[- ]?(?:No|Number)?[:\s]*([A-Z0-9/-]+)",
        amount=r"(?:Amount|Paid|Total)[:\s]*(?:Rs\.|₹|€|£)?\s*([0-9,.]+)",
        needs_digit=False,
    ),
    "repaired": ScanMode(
        number=r"(?:Invoice|INV)[- ]?(?:No|Number)?[:\s]*([A-Z0-9/-]+)",
        amount=r"(?:Amount|Paid|Total)[:\s]*(?:Rs\.|₹|\$|€|£)?\s*([0-9,.]+)",
        needs_digit=True,
    ),
}


def find_invoice_matches(
    text: Column | str, mode: ScanMode = SCAN_MODES["repaired"]
) -> Column:
    """Return all matches in text order as ``struct<invoice_number, amount_paid>``. Amounts remain strings."""
    # A lookahead captures each match's context without consuming it, so contexts may overlap.
    # The context extends to the end of an invoice number that runs past ``AMOUNT_SEARCH_CHARS``.
    context_pattern = rf"(?is)(?=inv)(?=(.{{0,{AMOUNT_SEARCH_CHARS}}}[:\s]*+[A-Z0-9/-]*+)){mode.number}"

    def parse_match(context: Column) -> Column:
        amount = F.regexp_extract(
            F.substring(context, 1, AMOUNT_SEARCH_CHARS), f"(?i){mode.amount}", 1
        )
        return F.struct(
            F.regexp_extract(context, f"(?i){mode.number}", 1).alias("invoice_number"),
            F.replace(non_empty(amount), F.lit(",")).alias("amount_paid"),
        )

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(context_pattern), 1), parse_match
    )
    if mode.needs_digit:
        return F.filter(matches, lambda match: match["invoice_number"].rlike(r"\d"))
    return matches

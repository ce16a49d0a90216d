"""Map entry columns to a common schema, classify entries, and derive their output fields.

Regardless of the advice layout, each entry is first converted to a *canonical entry*,
``struct<number, description, amount>``. All downstream rules operate on that struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.amounts import signed_amount
from remitmill.functions.arrays import find_first, let
from remitmill.functions.strings import contains_any, equals_any, non_empty, trim
from remitmill.schemas import BANK_RECEIPT, BDPO, DEBIT_NOTE, INVOICE, TDS

# Column headings that payers use for each canonical field, and for dates, line numbers and outstanding balances.
ROLE_HEADINGS = {
    "number": (
        "Invoice Number",
        "Invoice #",
        "Doc No",
        "Document No",
        "Document",
        "Ref No",
    ),
    "description": ("Invoice description", "Description", "Type of Document"),
    "amount": ("Amount Paid", "Amount", "Net Amount"),
}
DATE_HEADINGS = ("Invoice Date", "Doc Date", "Date")
SERIAL_HEADINGS = ("sr no.", "sr.no", "sno", "s.no", "#", "row", "line")
BALANCE_HEADINGS = ("Amount Remaining", "Remaining", "Balance")

# Keywords used to classify entries by type.
BDPO_KEYWORDS = ("bdpo", "co-op", "coop", "marketing")
TDS_MARKER = "-TDS-"
DEBIT_KEYWORDS = ("debit", "return", "damage", "rtv")
RECEIPT_KEYWORDS = ("payment", "receipt")


def get_cell_by_heading(
    headings: Column, cells: Column, aliases: tuple[str, ...]
) -> Column:
    """Return the first non-blank cell whose heading matches one of ``aliases``, trimmed.

    ``headings`` and ``cells`` are aligned by position.
    """
    return trim(
        find_first(
            cells,
            lambda cell, i: equals_any(F.get(headings, i), aliases)
            & (trim(cell) != ""),
        )
    )


def build_entry(number: Column, description: Column, amount: Column) -> Column:
    """Build a canonical, layout-independent entry struct."""
    return F.named_struct(
        F.lit("number"),
        number,
        F.lit("description"),
        description,
        F.lit("amount"),
        amount,
    )


def entry_from_cells(headings: Column, cells: Column) -> Column:
    """Build a canonical entry from a table row and the document's column headings."""
    number, description, amount = (
        get_cell_by_heading(headings, cells, aliases)
        for aliases in ROLE_HEADINGS.values()
    )
    return build_entry(number, description, let(amount, signed_amount))


def entry_from_map(entry: Column) -> Column:
    """Build a canonical entry from a heading-to-value map."""
    return entry_from_cells(F.map_keys(entry), F.map_values(entry))


def entry_from_reply(entry: Column) -> Column:
    """Build a canonical entry from an extractor's map, keyed by either canonical field names or document headings."""
    canonical_entry = build_entry(
        entry["number"], entry["description"], signed_amount(entry["amount"])
    )
    return F.when(F.map_contains_key(entry, "number"), canonical_entry).otherwise(
        entry_from_map(entry)
    )


def serial_of(entry: Column) -> Column:
    """Extract the positive line number from a heading-to-value map, or null if there is none."""
    serial = find_first(
        F.map_entries(entry),
        lambda cell: equals_any(cell["key"], SERIAL_HEADINGS)
        & trim(cell["value"]).rlike(r"^(?!0+\z)\d{1,9}\z"),
    )
    return trim(serial["value"]).cast("bigint")


def entry_type(entry: Column) -> Column:
    """Classify a canonical entry by the first matching rule, defaulting to invoice."""
    number = entry["number"]
    description = entry["description"]
    return (
        F.when(
            contains_any(number, BDPO_KEYWORDS)
            | contains_any(description, BDPO_KEYWORDS),
            BDPO,
        )
        .when(contains_any(number, [TDS_MARKER]), TDS)
        .when(contains_any(description, DEBIT_KEYWORDS), DEBIT_NOTE)
        .when(contains_any(description, RECEIPT_KEYWORDS), BANK_RECEIPT)
        .otherwise(INVOICE)
    )


def derive_output_fields(
    entry: Column, type_col: Column | None = None
) -> dict[str, Column]:
    """Derive a canonical entry's four output fields. Pass ``type_col`` if its ``entry_type`` is already known."""
    type_col = entry_type(entry) if type_col is None else type_col
    return {
        "entry_type": type_col,
        "amount_settled": entry["amount"],
        "other_document_number": F.when(type_col != INVOICE, entry["number"]),
        "invoice_number": F.when(type_col == INVOICE, entry["number"]),
    }


def document_number() -> Column:
    """Return an output row's ``invoice_number``, falling back to ``other_document_number``."""
    return F.coalesce(non_empty("invoice_number"), non_empty("other_document_number"))


def get_related_invoice() -> Column:
    """Return the number of the invoice that an output row pays or withholds tax on, or null if there is none.

    A TDS document number is prefixed with its invoice number.
    """
    number = document_number()
    type_col = F.col("entry_type")
    return F.when(type_col == INVOICE, number).when(
        (type_col == TDS) & number.contains(TDS_MARKER),
        non_empty(F.substring_index(number, TDS_MARKER, 1)),
    )


def is_payment_row() -> Column:
    """Return whether an output row is the payment itself rather than an item it settles; never null."""
    return F.coalesce(
        F.col("entry_type").isin(BDPO, BANK_RECEIPT) & (F.col("amount_settled") > 0),
        F.lit(False),
    )

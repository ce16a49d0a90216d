"""Validate semi-structured JSON rows or typed extracted entries against a declared row model."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import let
from remitmill.functions.dates import uniform_date
from remitmill.functions.entries import (
    DATE_HEADINGS,
    get_cell_by_heading,
    entry_from_map,
    entry_type,
)
from remitmill.functions.json_values import as_number, as_string, is_object, get_member
from remitmill.functions.metadata import HEADER_FIELDS
from remitmill.functions.strings import non_blank
from remitmill.operators.final_table import fill_by_name, fill_from_header
from remitmill.operators.relational import explode_numbered
from remitmill.schemas import BDPO, DEBIT_NOTE, INVOICE

# Maps each field name to a parser for its JSON member. Parsers return null for invalid values.
RowModel = Mapping[str, Callable[[Column], Column]]


def optional_string(value: Column) -> Column:
    """Parse a JSON string, defaulting to the empty string if the member is missing."""
    return F.when(F.isnull(value), "").otherwise(as_string(value))


# A row of an extracted table: six optional string fields.
TABLE_ROW: RowModel = dict.fromkeys(
    (
        "invoice_number",
        "invoice_date",
        "description",
        "amount",
        "amount_paid",
        "currency",
    ),
    optional_string,
)

# A normalized item: eight required fields.
NORMALIZED_ITEM: RowModel = {
    "invoice_number": as_string,
    "invoice_date": as_string,
    "amount_paid": as_number,
    "doc_type": as_string,
    "payment_date": as_string,
    "payment_advice_number": as_string,
    "currency": as_string,
    "customer_name": as_string,
}
# Maps entry types to an item's ``doc_type``. Unlisted types default to a deduction.
DOC_TYPES = {INVOICE: "Invoice", DEBIT_NOTE: "Return", BDPO: "Chargeback"}


def _with_validity(df: DataFrame, model: RowModel) -> DataFrame:
    bad_fields = F.concat_ws(",", *(F.when(F.isnull(name), name) for name in model))
    return df.withColumn("bad_fields", bad_fields).withColumn(
        "is_valid", F.col("bad_fields") == ""
    )


def apply_row_model(df: DataFrame, column: str, model: RowModel) -> DataFrame:
    """Replace a JSON column with the model's fields. Invalid fields are null and listed in ``bad_fields``."""
    value = F.col(column)
    fields = {
        name: F.when(is_object(value), parse(get_member(value, name)))
        for name, parse in model.items()
    }
    return _with_validity(df.withColumns(fields).drop(column), model)


def build_typed_items(structures: DataFrame) -> DataFrame:
    """Convert each extracted entry to a ``NORMALIZED_ITEM`` with normalized dates, and flag missing fields."""

    def trim_fields(struct: str, *fields: str) -> list[Column]:
        return [non_blank(f"{struct}.{field}").alias(field) for field in fields]

    def parse_entry(entry: Column) -> Column:
        raw_date = get_cell_by_heading(
            F.map_keys(entry), F.map_values(entry), DATE_HEADINGS
        )
        return entry_from_map(entry).withField("date", let(raw_date, uniform_date))

    metadata_cols = trim_fields(
        "global_metadata", "payment_date", "payment_advice_number", "customer_name"
    )
    header = F.struct(*trim_fields("header", *HEADER_FIELDS)).alias("header")
    filled = fill_from_header(
        fill_by_name(
            structures.select("doc_id", "financial_entries", *metadata_cols, header)
        )
    )
    advices = filled.withColumn("payment_date", uniform_date(F.col("payment_date")))
    parsed = F.transform("financial_entries", parse_entry)
    entries = explode_numbered(
        advices, advices.drop("financial_entries").columns, parsed, "entry_no", "entry"
    )
    entry = F.col("entry")
    doc_types = F.create_map(
        *(F.lit(name) for pair in DOC_TYPES.items() for name in pair)
    )
    item_cols = {
        "invoice_number": entry["number"],
        "invoice_date": entry["date"],
        "amount_paid": entry["amount"].cast("double"),
        "doc_type": F.coalesce(doc_types[entry_type(entry)], F.lit("Deduction")),
    }
    return _with_validity(
        entries.withColumns(item_cols).select("doc_id", "entry_no", *NORMALIZED_ITEM),
        NORMALIZED_ITEM,
    )

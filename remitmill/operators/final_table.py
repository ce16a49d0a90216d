"""Conform semi-structured items to the final table schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import coerced_amount
from remitmill.functions.dates import uniform_date
from remitmill.functions.json_values import as_number, as_string, as_text, get_member
from remitmill.functions.strings import non_blank
from remitmill.operators.relational import skew_safe_join, deduplicate_document_rows
from remitmill.schemas import HEADINGS, ROW_KEY, TDS

# Maps final fields to the header fields used as their fallbacks.
HEADER_FILLS = {
    "payment_advice_number": "payment_advice_no",
    "customer_name": "customer_name",
}

# The wider output schema: thirteen fields and their headings, in column order.
DECLARED_HEADINGS = {
    "payment_date": "Payment date",
    "payment_advice_number": "Payment advice number",
    "invoice_number": "Invoice number",
    "invoice_date": "Invoice date",
    "customer_name": "Customer name",
    "customer_id": "Customer id (SAP id)",
    "utr": "UTR",
    "doc_type": "Doc type",
    "doc_number": "Doc number",
    "amount_paid": "Amount paid",
    "tds_deducted": "TDS deducted",
    "currency": "Currency",
    "pa_link": "PA link",
}


def fields_from_map(item: Column) -> dict[str, Column]:
    """Extract the nine final fields from a heading-to-text map. Missing headings yield null; extra ones are dropped."""
    fields = {field: item[heading] for field, heading in HEADINGS.items()}
    return fields | {"amount_settled": coerced_amount(fields["amount_settled"])}


def fields_from_json(item: Column) -> dict[str, Column]:
    """Extract the nine final fields from a JSON item. Booleans, nested values and non-object items yield null."""
    members = {field: get_member(item, heading) for field, heading in HEADINGS.items()}
    amount = F.coalesce(
        as_number(members["amount_settled"]),
        coerced_amount(as_string(members["amount_settled"])),
    )
    return {
        field: amount if field == "amount_settled" else as_text(value)
        for field, value in members.items()
    }


def item_number() -> Column:
    """Return the trimmed ``document_number`` of the ``item`` map: the invoice number, else the other document number."""
    numbers = (
        non_blank(F.col("item")[HEADINGS[field]])
        for field in ("invoice_number", "other_document_number")
    )
    return F.coalesce(*numbers).alias("document_number")


def select_item_fields(
    items: DataFrame, fields: tuple[str, ...] = tuple(HEADINGS)
) -> DataFrame:
    """Deduplicate saved items and select the requested final fields, as returned by the model."""
    values = fields_from_map(F.col("item"))
    return deduplicate_document_rows(
        items, *(values[field].alias(field) for field in fields), position="item_no"
    )


def fill_from_header(
    rows: DataFrame, field_mapping: dict[str, str] = HEADER_FILLS
) -> DataFrame:
    """Fill null fields from the ``header`` struct column, then drop it. Empty strings are preserved."""
    filled = {
        field: F.coalesce(field, f"header.{source}")
        for field, source in field_mapping.items()
    }
    return rows.withColumns(filled).drop("header")


def fill_by_name(rows: DataFrame) -> DataFrame:
    """Fill nulls from the ``header`` struct fields of the same name, adding any columns that don't exist yet."""
    header_fields = {
        field: F.col(f"header.{field}")
        for field in rows.schema["header"].dataType.names
    }
    return rows.withColumns(
        {
            field: F.coalesce(field, value) if field in rows.columns else value
            for field, value in header_fields.items()
        }
    )


def fill_from_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Fill null fields from the ``header`` of each row's document, if there is one."""
    pruned_header = F.struct(*(f"header.{source}" for source in HEADER_FILLS.values()))
    return fill_from_header(
        skew_safe_join(
            rows,
            documents.select("doc_id", pruned_header.alias("header")),
            ["doc_id"],
            "left",
        )
    )


def enforce_schema(items: DataFrame, structures: DataFrame) -> DataFrame:
    """Convert saved items to final rows: nine ordered fields, with numeric amounts and nulls filled from the header."""
    return fill_from_documents(select_item_fields(items), structures)


def to_declared_schema(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map ledger rows to the thirteen declared fields, with normalized dates, customer ids and tax withheld."""
    named_accounts = accounts.filter(F.col("customer_name") != "")
    account_ids = named_accounts.groupBy("customer_name").agg(
        F.min("customer_id").alias("customer_id")
    )
    rows = deduplicate_document_rows(
        entries,
        "payment_date",
        "payment_advice_number",
        "invoice_number",
        "customer_name",
        "currency",
        F.col("entry_type").alias("doc_type"),
        F.col("other_document_number").alias("doc_number"),
        F.col("amount_settled").alias("amount_paid"),
    )
    derived = {
        "payment_date": uniform_date(F.col("payment_date")),
        "tds_deducted": F.when(F.col("doc_type") == TDS, -F.col("amount_paid")),
        **dict.fromkeys(("invoice_date", "utr", "pa_link"), F.lit(None).cast("string")),
    }
    with_ids = skew_safe_join(
        rows.withColumns(derived), account_ids, ["customer_name"], "left"
    )
    return with_ids.select(*ROW_KEY, *DECLARED_HEADINGS)

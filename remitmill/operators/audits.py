"""Data quality checks for model-based and regex-based document extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import coerced_amount, signed_amount
from remitmill.functions.arrays import size_or_zero
from remitmill.functions.strings import ascii_upper, non_blank, null_to_empty
from remitmill.operators.final_table import select_item_fields
from remitmill.operators.normalization import structures_to_advices
from remitmill.operators.relational import (
    skew_safe_join,
    select_deduplicated,
    explode_numbered,
    union_by_name,
)
from remitmill.schemas import ENTRY_FIELDS, ENTRY_TYPES, HEADINGS, INVOICE, ITEM_KEY

HALF_CENT = 0.005
# Two parses of the same amount may differ due to rounding to cents, plus a small floating-point error.
ROUNDING_TOLERANCE = 0.006

# Comparison name -> (header field, metadata field). The customer in the header is often actually the payee.
HEADER_COMPARISONS = {
    "advice_number": ("payment_advice_no", "payment_advice_number"),
    "payment_date": ("payment_date", "payment_date"),
    "customer": ("customer_name", "customer_name"),
    "customer_as_vendor": ("customer_name", "vendor_name"),
}


def _item_text(field: str) -> Column:
    return F.col("item")[HEADINGS[field]]


def presence_checks() -> dict[str, Column]:
    """Return checks for whether the ``item`` map column has a document number, an amount and an entry type."""
    has_invoice_number, has_other_number, has_entry_type = (
        F.isnotnull(non_blank(_item_text(field)))
        for field in ("invoice_number", "other_document_number", "entry_type")
    )
    has_amount = F.isnotnull(_item_text("amount_settled"))
    return {
        "has_document_number": has_invoice_number | has_other_number,
        "has_amount": has_amount,
        "has_entry_type": has_entry_type,
    }


def presence_flags(items: DataFrame) -> DataFrame:
    """Evaluate ``presence_checks`` for each item."""
    return select_deduplicated(
        items,
        *(check.alias(name) for name, check in presence_checks().items()),
        key=ITEM_KEY,
    )


def find_coercion_problems(items: DataFrame) -> DataFrame:
    """Find and classify items whose amount is unparseable or whose accounting value changes in the final coercion."""
    text = F.col("amount_text")
    coerced = F.col("coerced_amount")
    signed = F.col("signed_amount")
    problem = (
        F.when(F.isnull(signed), "unreadable")
        .when(F.isnull(coerced), "value_lost")
        .when(F.abs(coerced - signed) < ROUNDING_TOLERANCE, None)
        .when(F.abs(coerced + signed) < ROUNDING_TOLERANCE, "sign_lost")
        .otherwise("value_changed")
    )
    return (
        items.select(*ITEM_KEY, _item_text("amount_settled").alias("amount_text"))
        .withColumns(
            {
                "coerced_amount": coerced_amount(text),
                "signed_amount": signed_amount(text),
            }
        )
        .withColumn("problem", problem)
        .filter(F.isnotnull(text) & F.isnotnull("problem"))
        .distinct()
    )


def find_item_errors(items: DataFrame, structures: DataFrame) -> DataFrame:
    """Find items with an unknown type, a number in the wrong field, or a number or amount not found in the source.

    Source amounts are bucketed by the whole units that a matching amount could round to. Each item is checked only
    against its own bucket, which holds at most about a hundred values regardless of how often a number repeats.
    """
    advices = structures_to_advices(structures)
    source_entries = explode_numbered(
        advices, ["doc_id"], "entries", "entry_no", "entry"
    ).select(
        "doc_id",
        F.col("entry.number").alias("document_number"),
        F.col("entry.amount").cast("double").alias("amount"),
    )
    payments = advices.select(
        "doc_id", F.col("payment_reference").alias("document_number")
    )
    source_records = (
        union_by_name([source_entries, payments])
        .filter(F.isnotnull("document_number"))
        .distinct()
    )
    number_key = ["doc_id", "document_number"]
    amount_counts = source_records.groupBy(*number_key).agg(
        F.count("amount").alias("source_amounts")
    )
    buckets = F.array_distinct(
        F.array(
            F.rint(F.col("amount") - HALF_CENT), F.rint(F.col("amount") + HALF_CENT)
        )
    )
    bucketed_amounts = (
        source_records.withColumn("unit", F.explode(F.array_compact(buckets)))
        .groupBy(*number_key, "unit")
        .agg(F.collect_set("amount").alias("near_amounts"))
    )

    keyed_items = (
        select_item_fields(items, ENTRY_FIELDS)
        .withColumns(
            {
                field: non_blank(field)
                for field in ("invoice_number", "other_document_number")
            }
        )
        .withColumn(
            "document_number", F.coalesce("invoice_number", "other_document_number")
        )
        .withColumn("unit", F.rint("amount_settled"))
    )
    joined = skew_safe_join(
        skew_safe_join(keyed_items, amount_counts, number_key, "left"),
        bucketed_amounts,
        [*number_key, "unit"],
        "left",
    )
    flags = _item_error_flags()
    return (
        joined.withColumns(flags)
        .filter(F.greatest(*flags))
        .select(*ITEM_KEY, "document_number", *flags)
    )


def _item_error_flags() -> dict[str, Column]:
    entry_type = F.col("entry_type")
    is_known_type = F.coalesce(entry_type.isin(*ENTRY_TYPES), F.lit(False))
    misrouted_number = F.when(
        entry_type == INVOICE, F.col("other_document_number")
    ).otherwise(F.col("invoice_number"))
    has_matching_amount = F.exists(
        "near_amounts",
        lambda amount: F.abs(F.col("amount_settled") - amount) < HALF_CENT,
    )
    return {
        "unknown_type": ~is_known_type,
        "misrouted": is_known_type & F.isnotnull(misrouted_number),
        "unknown_number": F.isnotnull("document_number") & F.isnull("source_amounts"),
        "amount_changed": (F.coalesce("source_amounts", F.lit(0)) > 0)
        & ~F.coalesce(has_matching_amount, F.lit(False)),
    }


def explode_entry_cells(structures: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the extracted entries into one ``heading, value`` row per cell."""
    entries = structures.select(
        "doc_id", *passthrough_cols, F.explode("financial_entries").alias("entry")
    )
    return entries.select(
        "doc_id", *passthrough_cols, F.explode("entry").alias("heading", "value")
    )


def heading_inventory(structures: DataFrame) -> DataFrame:
    """Return each heading's document, entry and non-blank value counts, and the first document it appeared in."""
    per_document = (
        explode_entry_cells(structures, "saved_at")
        .groupBy("heading", "doc_id", "saved_at")
        .agg(F.count("*").alias("entries"), F.count(non_blank("value")).alias("filled"))
    )
    return per_document.groupBy("heading").agg(
        F.count("*").alias("document_count"),
        F.sum("entries").alias("entry_count"),
        F.sum("filled").alias("filled_count"),
        F.min(F.struct("saved_at", "doc_id"))["doc_id"].alias("first_doc_id"),
    )


def structure_sizes(structures: DataFrame) -> DataFrame:
    """Return selected fields and the entry, cell and character counts of each structure, to reconcile two copies."""
    values = F.flatten(F.array_compact(F.transform("financial_entries", F.map_values)))
    return structures.withColumn("values", values).select(
        "doc_id",
        "header.payment_advice_no",
        *(
            f"global_metadata.{field}"
            for field in ("vendor_name", "payment_amount", "total_row_count")
        ),
        F.array_size("financial_entries").cast("bigint").alias("entry_count"),
        size_or_zero("values").cast("bigint").alias("cell_count"),
        F.length(null_to_empty(F.array_join("values", "")))
        .cast("bigint")
        .alias("value_chars"),
    )


def _agreement_counts(comparison: str, header_field: str, model_field: str) -> Column:
    header_value = non_blank(f"header.{header_field}")
    model_value = non_blank(f"global_metadata.{model_field}")
    is_match = ascii_upper(header_value) == ascii_upper(model_value)
    return F.struct(
        F.lit(comparison).alias("comparison"),
        F.count_if(is_match).alias("agree_count"),
        F.count_if(~is_match).alias("differ_count"),
        F.count_if(F.isnotnull(header_value) & F.isnull(model_value)).alias(
            "header_only_count"
        ),
        F.count_if(F.isnull(header_value) & F.isnotnull(model_value)).alias(
            "model_only_count"
        ),
        F.count_if(F.isnull(header_value) & F.isnull(model_value)).alias(
            "neither_count"
        ),
    )


def header_agreement(structures: DataFrame) -> DataFrame:
    """Count how often regex-extracted headers match the model's output, in a single pass with one row per comparison."""
    comparisons = F.array(
        *(
            _agreement_counts(name, *fields)
            for name, fields in HEADER_COMPARISONS.items()
        )
    )
    return structures.agg(comparisons.alias("comparisons")).select(
        F.inline("comparisons")
    )

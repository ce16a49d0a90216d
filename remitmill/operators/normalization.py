"""Rule-based normalization: classify entries, map their document numbers to final fields and add the payment row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import parse_unsigned_amount
from remitmill.functions.entries import (
    BDPO_KEYWORDS,
    entry_from_map,
    entry_type,
    derive_output_fields,
)
from remitmill.functions.strings import contains_any, non_empty
from remitmill.operators.final_table import fill_from_header
from remitmill.operators.relational import explode_numbered
from remitmill.schemas import (
    ADVICE_FIELDS,
    BATCH_SIZE,
    BDPO,
    ENTRY_FIELDS,
    FINAL_FIELDS,
)

# Metadata fields that can identify a payment, in priority order.
PAYMENT_REFERENCE_FIELDS = ("payment_utr", "payment_number", "payment_advice_number")


def with_payment_info(advices: DataFrame) -> DataFrame:
    """Add ``payment_reference``, ``reference_source`` and ``has_payment_info`` to advices with a numeric amount."""
    reference = F.coalesce(*map(non_empty, PAYMENT_REFERENCE_FIELDS))
    source = F.coalesce(
        *(F.when(F.col(field) != "", field) for field in PAYMENT_REFERENCE_FIELDS)
    )
    has_amount = F.coalesce("payment_amount", F.lit(0)) != 0
    return advices.withColumns(
        {
            "payment_reference": reference,
            "reference_source": source,
            "has_payment_info": F.isnotnull(reference) | has_amount,
        }
    )


def structures_to_advices(
    structures: DataFrame, entries: Column | None = None
) -> DataFrame:
    """Convert each structure to an advice row for ``build_final_rows``, optionally using pre-parsed ``entries``."""
    entries = (
        F.transform("financial_entries", entry_from_map) if entries is None else entries
    )
    advices = structures.select(
        "doc_id", "header", "global_metadata.*", entries.alias("entries")
    )
    with_amount = advices.withColumn(
        "payment_amount", parse_unsigned_amount(F.col("payment_amount"))
    )
    # Resolve the payment first: an advice number found only in the header must not become the payment reference.
    return fill_from_header(with_payment_info(with_amount))


def classify_rows(rows: DataFrame) -> DataFrame:
    """Replace the parsed ``entry`` column with its type, amount and the appropriate document number field."""
    entry = F.col("entry")
    classified = rows.withColumn("entry_type", entry_type(entry))
    return classified.withColumns(
        derive_output_fields(entry, F.col("entry_type"))
    ).drop("entry")


def classify_entries(structures: DataFrame) -> DataFrame:
    """Return one classified row per extracted entry, numbered by ``entry_no``."""
    entries = F.transform("financial_entries", entry_from_map)
    return classify_rows(
        explode_numbered(structures, ["doc_id"], entries, "entry_no", "entry")
    )


def flag_bdpo(structures: DataFrame, heading: str = "Invoice description") -> DataFrame:
    """Set ``is_bdpo`` to true for entries with a marketing claim keyword under ``heading``, and to null otherwise."""
    descriptions = F.transform("financial_entries", lambda entry: entry[heading])
    exploded = explode_numbered(
        structures, ["doc_id"], descriptions, "entry_no", "description"
    )
    return exploded.withColumn(
        "is_bdpo", F.when(contains_any(F.col("description"), BDPO_KEYWORDS), True)
    )


def build_final_rows(
    advices: DataFrame,
    *passthrough_cols: str,
    payment_type: str = BDPO,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode advices into final rows: one per entry, plus a payment row after the first batch of entries.

    Each advice must have the five advice fields, parsed ``entries`` and payment info. Row numbers come from
    array positions, which avoids a shuffle and works for both batch and streaming DataFrames.
    With ``keep_empty``, an advice without entries yields one row with a null ``row_no``.
    """
    entry_count = F.array_size("entries")
    payment_row = F.when(
        F.col("has_payment_info") & (entry_count > 0),
        F.least(entry_count, F.lit(BATCH_SIZE)) + 1,
    )
    entries_with_placeholder = F.coalesce(
        F.array_insert("entries", F.col("payment_row"), None), "entries"
    )
    advice_cols = [
        "doc_id",
        *passthrough_cols,
        *ADVICE_FIELDS,
        "payment_row",
        "payment_reference",
        "payment_amount",
    ]
    rows = (
        advices.withColumn("payment_row", payment_row)
        .select(
            *advice_cols,
            F.posexplode_outer(entries_with_placeholder).alias("position", "entry"),
        )
        .withColumn("row_no", F.col("position") + 1)
        .withColumn(
            "is_payment",
            F.coalesce(F.col("row_no") == F.col("payment_row"), F.lit(False)),
        )
    )
    if not keep_empty:
        rows = rows.filter(F.isnotnull("row_no"))
    final_rows = classify_rows(rows).withColumns(_payment_fields(payment_type))
    return final_rows.select(
        "doc_id", "row_no", *passthrough_cols, "is_payment", *FINAL_FIELDS
    )


def _payment_fields(payment_type: str) -> dict[str, Column]:
    payment_values = (
        F.lit(payment_type),
        F.col("payment_amount").cast("double"),
        F.col("payment_reference"),
        F.lit(None),
    )
    return {
        field: F.when(F.col("is_payment"), value).otherwise(F.col(field))
        for field, value in zip(ENTRY_FIELDS, payment_values, strict=True)
    }

"""Repair normalized output so that each document has exactly one row per entry, in source order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.functions.subsequences import KEPT, MOVED
from remitmill.operators.alignment import PAYMENT, align_items
from remitmill.operators.final_table import select_item_fields
from remitmill.operators.inferred_columns import advices_by_content
from remitmill.operators.normalization import build_final_rows
from remitmill.operators.relational import skew_safe_join, best_per_group
from remitmill.schemas import BATCH_SIZE, FINAL_FIELDS, ITEM_KEY, ROW_KEY
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder

REBUILT = "rebuilt"
# The payment row has no source entry, so it is keyed by a null ``entry_no``.
ENTRY_KEY = ["doc_id", "entry_no"]


def _build_rule_based_rows(structures: DataFrame, folder: RunFolder) -> DataFrame:
    """Build final rows from the entries alone, regardless of their headings, and add ``entry_no``."""
    rows = build_final_rows(advices_by_content(structures, folder), "has_payment_info")
    follows_payment = F.col("has_payment_info") & (F.col("row_no") > BATCH_SIZE)
    return rows.withColumn(
        "entry_no",
        F.when(~F.col("is_payment"), F.col("row_no") - follows_payment.cast("int")),
    )


def restore_order(
    structures: DataFrame, items: DataFrame, folder: RunFolder
) -> DataFrame:
    """Publish one final row per entry plus the payment row, with ``entry_no, item_no, source, amount_corrected``.

    Each row takes its fields from the matching ``kept`` or ``moved`` item, or from the first ``payment`` item.
    Unmatched rows are ``rebuilt`` from their entries by rules. A parseable entry amount overrides the item's. The
    ``dropped_items`` report lists the items that produced no row because they are duplicates or have no source.
    """
    aligned, rule_rows = run_concurrently(
        folder.spark,
        lambda: folder.save("alignment", align_items(structures, items, folder)),
        lambda: folder.save("rule_rows", _build_rule_based_rows(structures, folder)),
    )
    matches = best_per_group(
        aligned.filter(F.col("status").isin(KEPT, MOVED, PAYMENT)), ENTRY_KEY, "item_no"
    )
    enriched = matches.join(select_item_fields(items), list(ITEM_KEY)).withColumn(
        "item", F.struct(*FINAL_FIELDS)
    )
    joined = skew_safe_join(
        rule_rows,
        enriched.select(*ENTRY_KEY, "item_no", "status", "item"),
        ENTRY_KEY,
        "left",
    )

    item = F.col("item")
    has_item = F.isnotnull("item_no")
    fields = {field: F.coalesce(item[field], field) for field in FINAL_FIELDS}
    for field in ("invoice_number", "other_document_number"):
        fields[field] = F.when(has_item, item[field]).otherwise(F.col(field))
    fields["amount_settled"] = F.coalesce("amount_settled", item.amount_settled)
    restored = joined.select(
        *ROW_KEY,
        "entry_no",
        "item_no",
        F.coalesce("status", F.lit(REBUILT)).alias("source"),
        (has_item & ~fields["amount_settled"].eqNullSafe(item.amount_settled)).alias(
            "amount_corrected"
        ),
        *(value.alias(field) for field, value in fields.items()),
    )
    entries = publish_entries(restored, folder)
    folder.report(
        "dropped_items",
        aligned.dropna(subset="item_no").join(entries, list(ITEM_KEY), "left_anti"),
    )
    return entries

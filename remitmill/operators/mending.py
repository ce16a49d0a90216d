"""Apply the fixes that explain a mismatched total, but only if the document's source entries confirm them.

Totals can match by coincidence, so an explanation is *confirmed* only if, once applied, every affected document number
and amount occurs with the same frequency and signs in the items as in the source entries.
Items are weighted +1 and entries -1 in one partial aggregate, avoiding per-document collection and pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import AMOUNT_TYPE, coerced_amount
from remitmill.functions.entries import entry_from_map
from remitmill.operators.final_table import enforce_schema, item_number
from remitmill.operators.relational import (
    skew_safe_join,
    deduplicate_document_rows,
    union_by_name,
)
from remitmill.schemas import FINAL_FIELDS, HEADINGS, ITEM_KEY
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder


def _is_item_listed(list_column: str) -> Column:
    return F.find_in_set(F.col("item_no").cast("string"), F.col(list_column)) > 0


def _apply_sign_flips(amount: Column) -> Column:
    return F.when(_is_item_listed("flipped_items"), -amount).otherwise(amount)


def _verify_explanations(
    explanations: DataFrame, structures: DataFrame, items: DataFrame
) -> DataFrame:
    """Check each explanation against the source entries and return ``doc_id, is_confirmed``."""
    amount, weight = F.col("amount"), F.col("weight")
    item_amount = coerced_amount(
        F.col("item")[HEADINGS["amount_settled"]], AMOUNT_TYPE
    ).alias("amount")
    candidate_items = skew_safe_join(items, explanations, ["doc_id"], "left_semi")
    rows = deduplicate_document_rows(
        candidate_items, item_number(), item_amount, position="item_no"
    )
    repaired = skew_safe_join(rows, explanations, ["doc_id"]).select(
        "doc_id",
        F.col("document_number").alias("number"),
        _apply_sign_flips(amount).alias("amount"),
        F.when(_is_item_listed("dropped_items"), 0).otherwise(1).alias("weight"),
        (_is_item_listed("dropped_items") | _is_item_listed("flipped_items")).alias(
            "is_touched"
        ),
    )
    sources = structures.join(explanations, "doc_id", "left_semi")
    entries = sources.select(
        "doc_id", F.inline_outer(F.transform("financial_entries", entry_from_map))
    )

    matches_source = (
        F.isnotnull("number")
        & (F.sum(weight) == 0)
        & (F.sum(weight * F.signum(amount)) == 0)
    )
    grouped = union_by_name(
        [repaired, entries.withColumn("weight", F.lit(-1))]
    ).groupBy("doc_id", "number", F.abs(amount))
    compared = grouped.agg(
        matches_source.alias("agrees"), F.bool_or("is_touched").alias("is_touched")
    )
    return (
        compared.filter("is_touched")
        .groupBy("doc_id")
        .agg(F.bool_and("agrees").alias("is_confirmed"))
    )


def repair_totals(
    explanations: DataFrame, structures: DataFrame, items: DataFrame, folder: RunFolder
) -> DataFrame:
    """Publish ``doc_id, item_no, is_flipped`` and the nine final fields for advices with a confirmed explanation.

    ``explanations`` is the output of ``explain_mismatches``. Duplicate rows are dropped and signs corrected, so each
    repaired advice sums to its payment. The ``unmended`` report lists the other advices, with their explanation if any.
    """
    confirmations = _verify_explanations(
        explanations.dropna(subset="fix_count"), structures, items
    )
    evaluated = folder.save(
        "judged_explanations",
        explanations.join(confirmations, "doc_id", "left").fillna(False),
    )
    folder.report(
        "unmended", evaluated.filter(~F.col("is_confirmed")).drop("is_confirmed")
    )

    confirmed = evaluated.filter("is_confirmed")
    rows = skew_safe_join(
        enforce_schema(
            skew_safe_join(items, confirmed, ["doc_id"], "left_semi"), structures
        ),
        confirmed,
        ["doc_id"],
    )
    repaired = rows.filter(~_is_item_listed("dropped_items")).withColumn(
        "amount_settled", _apply_sign_flips(F.col("amount_settled"))
    )
    return publish_entries(
        repaired.select(
            *ITEM_KEY,
            _is_item_listed("flipped_items").alias("is_flipped"),
            *FINAL_FIELDS,
        ),
        folder,
    )

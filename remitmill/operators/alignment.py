"""Validate that normalization preserved all rows and their order by aligning each document's items with its entries.

An item's *candidates* are the entries that contain its document number. A document can be split wherever all
candidates of earlier items precede all candidates of later items, since the two sides then align independently. Most
resulting segments are a single item, an *anchor*, which is resolved by a join. Only multi-item segments need sequence
alignment. Each is aligned separately, and a task receives only its positions and document numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.functions.arrays import size_or_zero, sequence_up_to
from remitmill.functions.strings import non_blank
from remitmill.functions.subsequences import KEPT, MOVED, align_items_column
from remitmill.operators.final_table import item_number
from remitmill.operators.normalization import structures_to_advices
from remitmill.operators.relational import (
    BLOCK_BITS,
    skew_safe_join,
    deduplicate_document_rows,
    explode_numbered,
    with_running_total,
    union_by_name,
)
from remitmill.sinks.run_folder import RunFolder

PAYMENT = "payment"
UNMATCHED = "unmatched"
LOST = "lost"
NUMBER_KEY = ["doc_id", "document_number"]
ALIGNMENT_COLUMNS = ["doc_id", "entry_no", "item_no", "document_number", "status"]


def _find_candidate_entries(structures: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``doc_id, document_number, entries``: the entries with any value matching an item's document number."""
    entries = explode_numbered(
        structures, ["doc_id"], "financial_entries", "entry_no", "entry"
    )
    values = F.array_distinct(
        F.array_compact(F.transform(F.map_values("entry"), non_blank))
    )
    entry_values = entries.select(
        "doc_id", "entry_no", F.explode(values).alias("document_number")
    )
    matched = entry_values.join(
        items.select("doc_id", item_number()).distinct(), NUMBER_KEY, "left_semi"
    )
    return matched.groupBy(*NUMBER_KEY).agg(
        F.sort_array(F.collect_list("entry_no")).alias("entries")
    )


def _candidate_bounds(
    partition_cols: list[str], order_col: str
) -> tuple[Column, Column]:
    """Return the highest candidate entry of the partition's preceding rows and the lowest of its following rows."""
    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy(order_col)
    following = window.orderBy(F.desc(order_col))
    return F.max("highest").over(preceding), F.min("lowest").over(following)


def _with_segment_boundaries(items: DataFrame) -> DataFrame:
    """Add the segment boundary flags ``starts`` and ``ends``. Windows span one block of items or per-block bounds."""
    block_key = ["doc_id", "block"]
    bucketed = items.withColumn("block", F.shiftright("item_no", BLOCK_BITS))
    block_bounds = bucketed.groupBy(*block_key).agg(
        F.max("highest").alias("highest"), F.min("lowest").alias("lowest")
    )
    cross_block_bounds = block_bounds.select(
        *block_key, *_candidate_bounds(["doc_id"], "block")
    ).toDF(*block_key, "before_block", "after_block")
    in_block_bounds = bucketed.withColumns(
        dict(
            zip(
                ("before", "after"),
                _candidate_bounds(block_key, "item_no"),
                strict=True,
            )
        )
    )

    def is_boundary(left_max: Column, right_min: Column) -> Column:
        return F.coalesce(left_max < right_min, F.lit(True))

    max_before = F.greatest("before", "before_block")
    min_after = F.least("after", "after_block")
    return in_block_bounds.join(cross_block_bounds, block_key).select(
        *items.columns,
        is_boundary(max_before, F.least("lowest", min_after)).alias("starts"),
        is_boundary(F.greatest(max_before, "highest"), min_after).alias("ends"),
    )


def _align_multi_item_segments(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Align the items of each multi-item segment, returning rows with ``ALIGNMENT_COLUMNS``."""
    segmented = with_running_total(
        items, "stretch", F.col("starts").cast("int"), ["doc_id"], "item_no"
    )
    by_number = segmented.groupBy(*NUMBER_KEY, "stretch").agg(
        F.collect_list("item_no").alias("items")
    )
    numbers = F.collect_list(F.struct("document_number", "entries", "items")).alias(
        "numbers"
    )
    segments = (
        by_number.join(candidates, NUMBER_KEY).groupBy("doc_id", "stretch").agg(numbers)
    )
    return segments.select(
        "doc_id", F.inline_outer(align_items_column(F.col("numbers")))
    )


def align_items(
    structures: DataFrame, items: DataFrame, folder: RunFolder
) -> DataFrame:
    """Return one row with ``ALIGNMENT_COLUMNS`` per item, plus a ``lost`` row for each entry without an item.

    The ``kept`` pairs are the longest sequence increasing in both entry and item; ties go to the smallest sequence.
    Each remaining item, in order, is ``moved`` from its lowest unpaired candidate, or else ``doubled`` from its lowest
    candidate. An item without candidates is ``payment`` if it has the payment reference, and ``unmatched`` otherwise.
    """
    candidates = folder.save("fits", _find_candidate_entries(structures, items))
    bounds = candidates.select(
        *NUMBER_KEY,
        F.array_min("entries").alias("lowest"),
        F.array_max("entries").alias("highest"),
    )
    item_numbers = deduplicate_document_rows(items, item_number(), position="item_no")
    item_bounds = folder.save(
        "item_spans", skew_safe_join(item_numbers, bounds, NUMBER_KEY, "left")
    )
    segmented = folder.save(
        "stretches", _with_segment_boundaries(item_bounds.filter(F.isnotnull("lowest")))
    )

    is_anchor = F.col("starts") & F.col("ends")
    anchors = segmented.filter(is_anchor).withColumns(
        {"entry_no": F.col("lowest"), "status": F.lit(KEPT)}
    )
    aligned_segments = folder.save(
        "untangled",
        _align_multi_item_segments(segmented.filter(~is_anchor), candidates),
    )
    matched = union_by_name([anchors.select(*ALIGNMENT_COLUMNS), aligned_segments])

    payments = structures_to_advices(structures).select("doc_id", "payment_reference")
    unmatched_status = F.when(
        F.col("document_number") == F.col("payment_reference"), PAYMENT
    ).otherwise(UNMATCHED)
    items_without_candidates = skew_safe_join(
        item_bounds.filter(F.isnull("lowest")), payments, ["doc_id"], "left"
    )
    unmatched = items_without_candidates.withColumn("status", unmatched_status)
    entries = structures.select(
        "doc_id",
        F.explode(sequence_up_to(size_or_zero("financial_entries"))).alias("entry_no"),
    )
    lost = entries.join(
        matched.filter(F.col("status").isin(KEPT, MOVED)),
        ["doc_id", "entry_no"],
        "left_anti",
    )
    return union_by_name(
        [matched, unmatched, lost.withColumn("status", F.lit(LOST))]
    ).select(*ALIGNMENT_COLUMNS)

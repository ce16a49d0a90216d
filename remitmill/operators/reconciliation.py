"""Reconcile documents, extracted structures and normalized items to detect missing entries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import TOTAL_TYPE, sum_amounts, signed_amount
from remitmill.functions.arrays import find_first, size_or_zero, let
from remitmill.functions.entries import SERIAL_HEADINGS, entry_from_map, serial_of
from remitmill.functions.strings import equals_any, trim
from remitmill.operators.relational import explode_numbered, select_where_not_null
from remitmill.schemas import HEADINGS

# Headings that can identify an entry, in priority order.
IDENTIFIER_HEADINGS = (
    "Sr No.",
    "Sr.No",
    "Line",
    "Doc No",
    "Invoice Number",
    "Document",
)


class RowsLostError(RuntimeError):
    """Raised when rule-based normalization doesn't produce exactly one row per entry."""


def _item_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("doc_id").agg(F.count_distinct("item_no").alias("final_count"))


def _entry_count() -> Column:
    return size_or_zero("financial_entries").cast("bigint").alias("original_count")


def count_status() -> Column:
    """Compare ``final_count`` with ``original_count``: ``short``, ``ok`` or ``extra``, allowing for one payment row."""
    original = F.col("original_count")
    final = F.col("final_count")
    return (
        F.when(final < original, "short")
        .when(final > original + 1, "extra")
        .otherwise("ok")
    )


def reconcile_row_counts(structures: DataFrame, items: DataFrame) -> DataFrame:
    """Return each document's entry count, item count, stated row count and ``count_status``."""
    extracted = structures.select(
        "doc_id", _entry_count(), "global_metadata.total_row_count"
    )
    counts = extracted.join(_item_counts(items), "doc_id", "full").fillna(
        0, ["original_count", "final_count"]
    )
    stated_count = F.coalesce("total_row_count", "original_count").alias("stated_count")
    return counts.select(
        "doc_id",
        "original_count",
        "final_count",
        stated_count,
        count_status().alias("status"),
    )


def require_row_per_entry(structures: DataFrame, rows: DataFrame) -> None:
    """Raise ``RowsLostError`` if any document's non-payment row count differs from its entry count."""
    row_counts = rows.filter(~F.col("is_payment")).groupBy("doc_id").count()
    counts = (
        structures.select("doc_id", _entry_count())
        .join(row_counts, "doc_id", "full")
        .fillna(0)
    )
    mismatch = (
        counts.filter(F.col("count") != F.col("original_count"))
        .orderBy("doc_id")
        .first()
    )
    if mismatch:
        raise RowsLostError(
            "Document {doc_id} has {original_count} entries but {count} rows".format_map(
                mismatch
            )
        )


@dataclass(frozen=True)
class TraceStrategy:
    """Strategy for finding missing entries in documents with fewer items than entries, but at least ``fewest_items``.

    ``heading`` takes an entry array and a flag for whether it starts the document, and returns
    ``struct<rank, heading>``; the lowest rank takes precedence. ``values`` extracts the entries' values under
    that heading, and ``shown`` extracts the corresponding values from an item.
    """

    heading_column: str
    missing_column: str
    fewest_items: int
    heading: Callable[[Column, Column], Column]
    values: Callable[[Column, Column], Column]
    shown: Callable[[Column], Column]


def _ranked_heading(rank: int, heading: Column | str) -> Column:
    return F.struct(F.lit(rank).alias("rank"), F.lit(heading).alias("heading"))


def _identifier_heading(entries: Column, _: Column) -> Column:
    def is_used(candidate: Column) -> Column:
        return F.exists(
            entries, lambda entry: F.map_contains_key(entry, candidate.heading)
        )

    return find_first(
        F.array(
            *(
                _ranked_heading(*rank_and_heading)
                for rank_and_heading in enumerate(IDENTIFIER_HEADINGS)
            )
        ),
        is_used,
    )


def _serial_heading(entries: Column, are_first: Column) -> Column:
    heading = find_first(
        F.map_keys(F.get(entries, 0)), lambda name: equals_any(name, SERIAL_HEADINGS)
    )
    return F.when(are_first, _ranked_heading(0, heading))


def _item_document_numbers(item: Column) -> Column:
    return F.array(
        *(
            trim(item[HEADINGS[field]])
            for field in ("invoice_number", "other_document_number")
        )
    )


def _item_serial(item: Column) -> Column:
    candidate_headings = (*SERIAL_HEADINGS, HEADINGS["invoice_number"])
    serial_cell = find_first(
        F.map_entries(item),
        lambda cell: equals_any(cell["key"], candidate_headings)
        & (cell["value"] != ""),
    )
    return F.array(serial_cell["value"])


def _heading_values(entries: Column, heading: Column) -> Column:
    return F.transform(entries, lambda entry: entry[heading])


def _trimmed_heading_values(entries: Column, heading: Column) -> Column:
    return F.transform(_heading_values(entries, heading), trim)


IDENTIFIER_TRACE = TraceStrategy(
    "identifier_heading",
    "missing_ids",
    1,
    _identifier_heading,
    _trimmed_heading_values,
    _item_document_numbers,
)
SERIAL_TRACE = TraceStrategy(
    "serial_heading",
    "missing_serials",
    0,
    _serial_heading,
    _heading_values,
    _item_serial,
)


def _find_missing_values(
    structures: DataFrame, items: DataFrame, strategy: TraceStrategy
) -> DataFrame:
    """Return the non-empty entry values that match no item, for documents with fewer items than entries.

    The values collected per document all come from its single structure row, so the aggregation is bounded.
    """
    entries = F.col("financial_entries")
    with_heading = structures.withColumn(
        "heading", strategy.heading(entries, F.lit(True))["heading"]
    )
    values = F.array_distinct(strategy.values(entries, F.col("heading")))
    source_values = with_heading.select(
        "doc_id", "heading", _entry_count(), values.alias("values")
    )
    item_count = F.coalesce("final_count", F.lit(0))
    incomplete_docs = source_values.join(_item_counts(items), "doc_id", "left").filter(
        item_count.between(strategy.fewest_items, F.col("original_count") - 1)
    )
    expected = explode_numbered(
        incomplete_docs, ["doc_id", "heading"], "values", "position", "value"
    )
    actual = items.select(
        "doc_id",
        F.explode(F.array_compact(strategy.shown(F.col("item")))).alias("value"),
    ).distinct()
    missing = expected.filter(F.col("value") != "").join(
        actual, ["doc_id", "value"], "left_anti"
    )
    return missing.groupBy(
        "doc_id", F.col("heading").alias(strategy.heading_column)
    ).agg(
        F.count("*").alias("missing_count"),
        F.array_join(F.sort_array(F.collect_list("value")), ", ").alias(
            strategy.missing_column
        ),
    )


def find_missing_identifiers(structures: DataFrame, items: DataFrame) -> DataFrame:
    """Return the identifiers that match no item's document number, for documents missing some but not all rows."""
    return _find_missing_values(structures, items, IDENTIFIER_TRACE)


def missing_serials(structures: DataFrame, items: DataFrame) -> DataFrame:
    """Return the line numbers that match no item, for documents missing rows. The first entry sets the heading."""
    return _find_missing_values(structures, items, SERIAL_TRACE)


def count_serial_gaps(structures: DataFrame) -> DataFrame:
    """Count missing and duplicate line numbers in documents with numbered lines."""
    serials = F.array_compact(F.transform("financial_entries", serial_of))
    serials_or_null = let(serials, lambda values: F.when(F.size(values) > 0, values))
    with_count = structures.withColumn("entry_count", F.size("financial_entries"))
    numbered = select_where_not_null(
        with_count, ["doc_id", "entry_count"], serials_or_null, "serials"
    )
    max_serial = F.array_max("distinct")
    distinct_count = F.size("distinct")
    contiguous_prefix_length = F.size(
        F.filter("distinct", lambda serial, position: serial == position + 1)
    )
    return numbered.withColumn(
        "distinct", F.sort_array(F.array_distinct("serials"))
    ).select(
        "doc_id",
        max_serial.alias("highest_serial"),
        (max_serial - distinct_count).alias("missing_count"),
        F.when(max_serial > distinct_count, contiguous_prefix_length + 1)
        .cast("bigint")
        .alias("first_missing"),
        (F.size("serials") - distinct_count).cast("bigint").alias("repeated_count"),
        (F.col("entry_count") - F.size("serials"))
        .cast("bigint")
        .alias("unnumbered_count"),
    )


def check_balances(
    advices: DataFrame, amounts: Column, stated_amount: Column, *passthrough_cols: str
) -> DataFrame:
    """Compare the sum of each advice's array of signed ``amounts`` with its stated payment amount."""
    totals = advices.withColumn("amounts", amounts).select(
        "doc_id",
        *passthrough_cols,
        F.size("amounts").cast("bigint").alias("entry_count"),
        (F.size("amounts") - F.size(F.array_compact("amounts")))
        .cast("bigint")
        .alias("unread_count"),
        sum_amounts("amounts").alias("entries_total"),
        stated_amount.alias("stated_amount"),
    )
    difference = (F.col("entries_total") - F.col("stated_amount")).cast(TOTAL_TYPE)
    status = (
        F.when(F.isnull("stated_amount"), "no_stated_amount")
        .when(difference == 0, "balanced")
        .when(F.col("unread_count") > 0, "unread_amounts")
        .otherwise("unbalanced")
    )
    return totals.withColumns({"difference": difference, "status": status})


def check_structure_balances(structures: DataFrame) -> DataFrame:
    """Run ``check_balances`` on the extracted structures that have entries."""
    amounts = F.transform(
        "financial_entries", lambda entry: entry_from_map(entry)["amount"]
    )
    stated_amount = F.abs(signed_amount(F.col("global_metadata.payment_amount")))
    return check_balances(
        structures.filter(F.size("financial_entries") > 0), amounts, stated_amount
    )

"""Rule-based parsing of plain-text advices. All transformations run per document and require no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions import metadata
from remitmill.functions.amounts import sum_amounts, signed_amount
from remitmill.functions.arrays import size_or_zero, let
from remitmill.functions.delimited_tables import delimited_tables
from remitmill.functions.invoice_scan import SCAN_MODES, find_invoice_matches
from remitmill.functions.layouts import (
    TABLE_LAYOUTS,
    Layout,
    parse_piped_rows,
    read_layout,
)
from remitmill.functions.lines import split_lines
from remitmill.functions.sections import WINDOW_CHARS, extract_focus_window
from remitmill.functions.spaced_tables import rows_of_tables, spaced_tables
from remitmill.operators.normalization import with_payment_info
from remitmill.operators.relational import explode_numbered
from remitmill.schemas import INVOICE


def with_header(texts: DataFrame) -> DataFrame:
    """Add a ``header`` struct with the four fields extracted by pattern matching."""
    return texts.withColumn("header", F.struct(*metadata.extract_header_fields("text")))


def with_metadata(texts: DataFrame) -> DataFrame:
    """Add the document's ``lines`` and the ``METADATA_FIELDS`` parsed from them."""
    return (
        texts.withColumn("lines", split_lines("text"))
        .withColumn("labelled", metadata.filter_metadata_lines(F.col("lines")))
        .withColumns(metadata.extract_metadata_fields("text", F.col("labelled")))
        .drop("labelled")
    )


def texts_to_advices(
    texts: DataFrame, layouts: Mapping[str, Layout] = TABLE_LAYOUTS
) -> DataFrame:
    """Parse each text into a row for ``build_final_rows``. ``layout`` is the first that yields entries, or null."""
    advices = with_payment_info(with_metadata(texts))
    parsed_cols = F.inline(F.array(read_layout(F.col("lines"), layouts)))
    return advices.select(*advices.drop("text", "lines").columns, parsed_cols)


def is_proven() -> Column:
    """Check that a ``texts_to_advices`` row has entries, each with a number and amount, that sum to its payment."""
    all_complete = F.forall(
        "entries", lambda entry: (entry["number"] != "") & entry["amount"].isNotNull()
    )
    return F.coalesce(
        all_complete & (sum_amounts("entries.amount") == F.col("payment_amount")),
        F.lit(False),
    )


def extract_line_items(texts: DataFrame, parse_items: Layout) -> DataFrame:
    """Extract numbered line items with signed amounts, using ``wrapped_items`` or ``block_items``."""
    items = explode_numbered(
        texts, ["doc_id"], parse_items(split_lines("text")), "line_no", "item"
    )
    amounts = {
        name: signed_amount(F.col(name)) for name in ("amount_paid", "amount_remaining")
    }
    return items.select("doc_id", "line_no", "item.*").withColumns(amounts)


def extract_piped_cells(texts: DataFrame) -> DataFrame:
    """Return one row per cell of all pipe-delimited tables. Short rows are padded with nulls."""
    return _extract_table_cells(texts, parse_piped_rows(split_lines("text")))


def extract_spaced_cells(texts: DataFrame) -> DataFrame:
    """Return one row per cell of all whitespace-aligned tables. Cells are never null."""
    return _extract_table_cells(texts, rows_of_tables(spaced_tables("text")))


def extract_delimited_cells(texts: DataFrame) -> DataFrame:
    """Return one row per cell of all tab-, semicolon- or comma-delimited tables. Cells are never null."""
    return _extract_table_cells(texts, rows_of_tables(delimited_tables("text").tables))


def _extract_table_cells(texts: DataFrame, table_rows: Column) -> DataFrame:
    rows = explode_numbered(texts, ["doc_id"], table_rows, "row_no", "row")
    pairs = F.transform(
        "row.headings",
        lambda heading, i: F.struct(
            heading.alias("heading"), F.get("row.cells", i).alias("cell_text")
        ),
    )
    cells = explode_numbered(rows, ["doc_id", "row_no"], pairs, "column_no", "cell")
    return cells.select("doc_id", "row_no", "column_no", "cell.*")


def scan_invoices(texts: DataFrame) -> DataFrame:
    """Find invoice pattern matches for all scan modes in a single pass, numbered per document and mode."""
    scans = F.map_from_arrays(
        F.lit(list(SCAN_MODES)),
        F.array(*(find_invoice_matches("text", mode) for mode in SCAN_MODES.values())),
    )
    by_mode = texts.select("doc_id", F.explode(scans).alias("scan_mode", "matches"))
    matches = explode_numbered(
        by_mode, ["doc_id", "scan_mode"], "matches", "match_no", "match"
    )
    return matches.select(
        "doc_id", "scan_mode", "match_no", "match.*", F.lit(INVOICE).alias("doc_type")
    )


def extract_fallback_items(texts: DataFrame) -> DataFrame:
    """Build partial final rows from pattern matches, each with an invoice number and an amount."""
    return explode_numbered(
        texts, ["doc_id"], find_invoice_matches("text"), "row_no", "match"
    ).select(
        "doc_id",
        "row_no",
        F.lit(INVOICE).alias("entry_type"),
        F.col("match.amount_paid").try_cast("double").alias("amount_settled"),
        "match.invoice_number",
    )


def measure_window_losses(texts: DataFrame) -> DataFrame:
    """Compare entry counts and totals between the full text and the focus window, for texts that exceed it."""
    variants = {"full": F.col("text"), "window": extract_focus_window(F.col("text"))}
    amounts = texts.filter(F.length("text") > WINDOW_CHARS).withColumns(
        {
            name: let(split_lines(text), read_layout)["entries"]["amount"]
            for name, text in variants.items()
        }
    )
    full_entries, window_entries = (
        size_or_zero(name).cast("bigint") for name in variants
    )
    return amounts.select(
        "doc_id",
        F.length("text").cast("bigint").alias("text_chars"),
        full_entries.alias("full_entries"),
        window_entries.alias("window_entries"),
        (full_entries - window_entries).alias("lost_entries"),
        *(
            sum_amounts(F.coalesce(name, F.array())).alias(f"{name}_total")
            for name in variants
        ),
    )

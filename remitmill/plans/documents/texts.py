"""Jobs that process plain-text remittance advices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.functions import layouts, metadata, sections
from remitmill.functions.arrays import size_or_zero
from remitmill.learning.metadata_labels import read_labels, with_learned_fields
from remitmill.operators import reprints, texts
from remitmill.operators.any_layout import any_layout_advices, unproven_advices
from remitmill.operators.normalization import build_final_rows
from remitmill.operators.reconciliation import check_balances
from remitmill.operators.relational import explode_numbered
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advice_texts")


def _read_texts_null_as_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_texts(spark, data_dir).fillna({"text": ""})


def header_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text's raw advice number, payment date, customer and currency by pattern matching."""
    return _read_texts(spark, data_dir).select(
        "doc_id", *metadata.extract_header_fields("text")
    )


def global_metadata_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract document-level metadata from labelled lines instead of calling a model."""
    return texts.with_metadata(_read_texts(spark, data_dir)).select(
        "doc_id", *metadata.METADATA_FIELDS
    )


def metadata_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the header fields to each text as context for a model."""
    documents = texts.with_header(_read_texts(spark, data_dir).fillna({"text": ""}))
    return documents.select(
        "doc_id",
        metadata.prepend_header_fields(F.col("text"), F.col("header")).alias(
            "prefixed_text"
        ),
    )


def focus_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text window that fits in one model call, with its start offset and dropped character count."""
    text = F.col("text")
    window = sections.extract_focus_window(text)
    return _read_texts_null_as_empty(spark, data_dir).select(
        "doc_id",
        sections.find_window_start(text).alias("start_offset"),
        window.alias("window_text"),
        (F.length(text) - F.length(window)).alias("dropped_chars"),
    )


def table_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text's table section, dropping any long preamble."""
    text = F.col("text")
    return _read_texts_null_as_empty(spark, data_dir).select(
        "doc_id",
        sections.marker_offset(text, sections.TABLE_MARKERS).alias("marker_offset"),
        sections.extract_table_section(text).alias("section"),
    )


def invoice_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text's invoice table with the three slicing strategies used by one-step model calls."""
    text = F.col("text")
    return _read_texts_null_as_empty(spark, data_dir).select(
        "doc_id",
        sections.extract_invoice_section(text).alias("section"),
        sections.footer_section(text).alias("footer_section"),
        sections.fixed_section(text).alias("fixed_section"),
    )


def wrapped_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble table rows that wrap over three or five lines, including across page breaks."""
    return texts.extract_line_items(_read_texts(spark, data_dir), layouts.wrapped_items)


def labelled_invoice_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entries from advices that list each invoice as a block of labelled lines."""
    return texts.extract_line_items(_read_texts(spark, data_dir), layouts.block_items)


def piped_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cells from pipe-delimited tables, with their original column headers."""
    return texts.extract_piped_cells(_read_texts(spark, data_dir))


def fallback_invoice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers and nearby amounts by pattern, in both scan modes, for when no table can be read."""
    return texts.scan_invoices(_read_texts(spark, data_dir))


def text_advices_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the rule-based pipeline from texts to the final table, including payment rows.

    Documents with no extracted entries are saved to the ``without_entries`` table.
    """
    documents = _read_texts(spark, data_dir)
    folder = RunFolder(spark, output)
    entries = publish_entries(
        build_final_rows(texts.texts_to_advices(documents)), folder
    )
    first_rows = entries.filter(F.col("row_no") == 1)
    folder.save(
        "without_entries",
        documents.drop("text").join(first_rows, "doc_id", "left_anti"),
    )
    return entries


def publish_any_layout_entries(
    documents: DataFrame, folder: RunFolder, labels: str | None = None
) -> DataFrame:
    """Publish the final rows for the texts and write ``without_entries``, ``unproven`` and ``stray_lines``."""
    if labels:
        documents = with_learned_fields(documents, read_labels(folder.spark, labels))
    advices = any_layout_advices(documents, folder)
    metadata_columns = documents.drop("text", "as_printed", "learned").columns
    return run_concurrently(
        folder.spark,
        lambda: publish_entries(
            build_final_rows(advices, "layout", "is_proven"), folder
        ),
        lambda: folder.save(
            "without_entries",
            advices.filter(size_or_zero("entries") == 0).select(metadata_columns),
        ),
        lambda: folder.report("unproven", unproven_advices(advices)),
        lambda: folder.report(
            "stray_lines",
            explode_numbered(advices, ["doc_id"], "stray_lines", "stray_no", "line"),
        ),
    )[0]


def any_layout_advices_to_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Publish final rows, with a reconciliation flag, for texts with arbitrary table headers and number formats.

    ``labels`` is the folder written by ``learn_metadata_labels``, used to fill fields that built-in labels miss.
    """
    return publish_any_layout_entries(
        _read_texts(spark, data_dir), RunFolder(spark, output), labels
    )


def letter_advices_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final rows for letter-style advices, which have no table for ``text_advices_to_entries`` to parse."""
    advices = texts.texts_to_advices(_read_texts(spark, data_dir), layouts.ALL_LAYOUTS)
    return build_final_rows(advices.filter(F.col("layout") == "letter"))


def text_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that rule-based extraction is complete by reconciling each text's entries against its stated total."""
    advices = texts.texts_to_advices(
        _read_texts(spark, data_dir), layouts.ALL_LAYOUTS
    ).filter(F.isnotnull("layout"))
    return check_balances(
        advices, F.col("entries.amount"), F.col("payment_amount"), "layout"
    )


def window_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entries and amounts lost to truncation for each text too long for one model call."""
    return texts.measure_window_losses(_read_texts(spark, data_dir))


def reprinted_advices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find duplicate advices, whether identical or repaginated, so that they aren't booked twice."""
    fingerprints = RunFolder(spark, output).save(
        "fingerprints", reprints.fingerprints(_read_texts(spark, data_dir))
    )
    return reprints.find_duplicate_documents(fingerprints)

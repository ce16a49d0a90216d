"""Pipelines over the stored inbox files and pages that replay recorded replies instead of calling a model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors.models import RecordedModel
from remitmill.operators.file_outcomes import NON_FAILURE_OUTCOMES, file_outcomes
from remitmill.operators.pages import (
    assemble_documents,
    concat_pages,
    filter_readable_pdfs,
)
from remitmill.operators.relational import in_range_of
from remitmill.operators.texts import with_header
from remitmill.operators.timings import TIME_LIMITS
from remitmill.plans.runs import stages
from remitmill.sinks.file_table import FileTable
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import split_by_month, read_table


def _load_inbox_texts(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    files = filter_readable_pdfs(read_table(spark, data_dir, "advice_files"))
    pages = read_table(spark, data_dir, "advice_pages")
    if source:
        files = files.filter(
            (F.col("path") == source)
            | F.col("path").startswith(source.rstrip("/") + "/")
        )
        pages = pages.join(files, "doc_id", "left_semi")
    return assemble_documents(files, pages, "received_at")


def folder_to_csv_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Run the main job: convert every readable PDF into rows of the final table and export them as CSV.

    ``source`` restricts the run to one file or folder in the inbox.
    """
    texts = _load_inbox_texts(spark, data_dir, source)
    return stages.plain_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def audited_run_with_artifacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job, save every stage's output, and return the per-document processing summary."""
    texts = _load_inbox_texts(spark, data_dir)
    return stages.audited_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def retry_then_fallback_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job with up to three tries per document, falling back to pattern matching if all of them fail."""
    texts = _load_inbox_texts(spark, data_dir)
    return stages.run_with_fallback(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def rules_first_hybrid_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job at lower cost: parse every advice with rules and send only unreconciled ones to the model."""
    texts = _load_inbox_texts(spark, data_dir)
    return stages.hybrid_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def any_layout_hybrid_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the hybrid job with fewer calls: advices with unknown headings also skip the model if they reconcile."""
    texts = _load_inbox_texts(spark, data_dir)
    return stages.any_layout_hybrid_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def folder_run_loss_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job and return a per-document comparison of items and entries, including the missing entries."""
    texts = _load_inbox_texts(spark, data_dir)
    return stages.checked_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output)
    )


def document_time_limit_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Mapping[str, float] = TIME_LIMITS,
) -> DataFrame:
    """Run the main job with per-stage time limits, in seconds, for each document.

    Returns which documents met the limits and the cost of enforcing them.
    """
    texts = _load_inbox_texts(spark, data_dir)
    return stages.limited_run(
        texts, RecordedModel.load(spark, data_dir), RunFolder(spark, output), limits
    )


def file_outcome_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each file's outcome or point of failure in the main job, and save failed files to a quarantine table."""
    folder = RunFolder(spark, output)
    files = read_table(spark, data_dir, "advice_files")
    pages = read_table(spark, data_dir, "advice_pages")
    model = RecordedModel.load(spark, data_dir)
    outcomes = folder.save(
        "outcomes",
        file_outcomes(files, pages, model.extraction_replies, model.batch_replies),
    )
    folder.save(
        "quarantine", outcomes.filter(~F.col("outcome").isin(*NON_FAILURE_OUTCOMES))
    )
    return outcomes


def _build_entries_for_files(
    pages: DataFrame, model: RecordedModel, files: DataFrame
) -> DataFrame:
    """Build the main job's rows for a subset of the inbox.

    IDs mostly increase with arrival time, so filtering on the subset's ID range lets scans skip other months' data.
    """
    in_id_range = in_range_of(files, "doc_id")
    documents = with_header(
        concat_pages(pages.filter(in_id_range).join(files, "doc_id", "left_semi"))
    )
    filtered_model = RecordedModel(
        model.extraction_replies.filter(in_id_range),
        model.batch_replies.filter(in_id_range),
    )
    return stages.final_rows(
        stages.extract_model_items(files, filtered_model), documents
    )


def resumable_folder_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    use_cache: bool = True,
    rehearse_stop: bool = False,
) -> DataFrame:
    """Run the main job in monthly increments, merging into a table that exposes the rows of each path's latest file.

    A rerun with the same output processes only new files, unless ``use_cache`` is false.
    ``rehearse_stop`` simulates a crash in the first increment at the worst point, after the rows are written
    but before the files are recorded, and then restarts from the stored state.
    """
    table_path = RunFolder(spark, output).path("file_table")
    process_files = partial(
        _build_entries_for_files,
        read_table(spark, data_dir, "advice_pages"),
        RecordedModel.load(spark, data_dir),
    )
    inbox = filter_readable_pdfs(read_table(spark, data_dir, "advice_files"))

    table = FileTable(spark, table_path, process_files, use_cache)
    increments = split_by_month(table.due(inbox), "received_at")
    if rehearse_stop and increments:
        table.prepare(increments[0])
        table = FileTable(spark, table_path, process_files, use_cache)
    table.merge(increments)
    return table.entries()


def recovery_drill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash in the resumable job to show that a restart on your storage loses and duplicates no rows."""
    return resumable_folder_run(spark, data_dir, output, rehearse_stop=True)

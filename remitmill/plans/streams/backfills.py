"""Backfill streaming jobs from stored tables in several increments, restarting the job between increments.

Each function returns the job's final stored output. ``output`` must be a new folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.sinks.increments import IncrementStore
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table
from remitmill.streaming import (
    batch_progress,
    inbox,
    ledger_feed,
    page_assembly,
    timeouts,
)
from remitmill.streaming.backfill import backfill


def _create_folder_and_store(
    spark: SparkSession, output: str | None
) -> tuple[RunFolder, IncrementStore]:
    folder = RunFolder(spark, output)
    return folder, IncrementStore(spark, folder.path("store"))


def stream_inbox_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the final rows of each text advice exactly once on arrival. Texts without entries are quarantined."""
    folder = RunFolder(spark, output)
    backfill(
        spark,
        data_dir,
        ["advice_texts"],
        folder,
        partial(inbox.settle_texts, folder=folder),
    )
    return inbox.settled_entries(folder)


def stream_page_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the documents whose pages have all arrived. The ``incomplete`` report lists the rest."""
    folder, store = _create_folder_and_store(spark, output)
    files = read_table(spark, data_dir, "advice_files")
    job = partial(page_assembly.assemble_pages, files=files, store=store)
    backfill(
        spark,
        data_dir,
        ["advice_pages"],
        folder,
        job,
        together=F.col("read_at").cast("date"),
    )
    folder.report("incomplete", page_assembly.find_incomplete_documents(files, store))
    return page_assembly.read_complete_documents(store)


def stream_batch_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the completed, abandoned and pending batches per document and try."""
    folder, store = _create_folder_and_store(spark, output)
    backfill(
        spark,
        data_dir,
        ["batch_replies"],
        folder,
        partial(batch_progress.track_batches, store=store),
    )
    return batch_progress.read_batch_progress(store)


def stream_entry_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate settled entries across repeated deliveries of the same advice."""
    folder, store = _create_folder_and_store(spark, output)
    backfill(
        spark,
        data_dir,
        ["settled_entries"],
        folder,
        partial(ledger_feed.pass_on_new_entries, store=store),
    )
    return ledger_feed.read_deduplicated_entries(store)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate record counts, amounts and missing values by day, currency and entry type."""
    folder, store = _create_folder_and_store(spark, output)
    job = partial(ledger_feed.summarize_days, store=store)
    backfill(
        spark,
        data_dir,
        ["settled_entries"],
        folder,
        job,
        together=F.col("processed_at").cast("date"),
    )
    return ledger_feed.read_daily_summary(store)


def stream_extraction_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each readable PDF's first extraction call received a reply within the time limit."""
    folder, store = _create_folder_and_store(spark, output)
    tables = ["advice_files", "extraction_replies"]
    backfill(
        spark, data_dir, tables, folder, partial(timeouts.match_replies, store=store)
    )
    return folder.save("outcomes", timeouts.read_final_outcomes(store))

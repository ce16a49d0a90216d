"""Report the processing outcome of every file in a folder run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.operators.batch_replies import choose_attempts, filter_expected_replies
from remitmill.operators.extraction_replies import reply_sizes
from remitmill.operators.pages import is_pdf

# Outcomes that require no follow-up.
NON_FAILURE_OUTCOMES = ("ok", "skipped")


def file_outcomes(
    files: DataFrame,
    pages: DataFrame,
    extraction_replies: DataFrame,
    batch_replies: DataFrame,
) -> DataFrame:
    """Return each file's first-try outcome, identifying the failed stage if any. Only counts are shuffled."""
    is_first_try = F.col("try_no") == 0
    extracted = reply_sizes(extraction_replies.filter(is_first_try))
    batches = filter_expected_replies(
        choose_attempts(batch_replies.filter(is_first_try)), extracted
    )
    record_counts = batches.groupBy("doc_id").agg(
        F.sum("item_count").alias("record_count")
    )
    page_counts = pages.groupBy("doc_id").agg(
        F.count_if(F.col("page_text") != "").alias("pages_used")
    )

    outcome = (
        F.when(~is_pdf(), "skipped")
        .when(F.isnotnull("read_error"), "unreadable")
        .when(F.col("record_count") > 0, "ok")
        .when(F.coalesce("pages_used", F.lit(0)) == 0, "no_text")
        .when(F.isnull("shape"), "no_reply")
        .when(F.col("shape") == "invalid", "extraction_failed")
        .when(F.col("entry_count") == 0, "no_entries")
        .otherwise("normalization_failed")
    )
    was_processed = is_pdf() & F.isnull("read_error")
    counts = (
        F.coalesce(F.when(was_processed, F.col(name)), F.lit(0)).alias(name)
        for name in ("entry_count", "record_count")
    )
    file_stats = (
        files.join(page_counts, "doc_id", "left")
        .join(extracted, "doc_id", "left")
        .join(record_counts, "doc_id", "left")
    )
    return file_stats.select("doc_id", "path", outcome.alias("outcome"), *counts)

"""Jobs that process recorded batch normalization replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors.deadlines import simulate_deadline
from remitmill.extractors.retries import retry_until_complete, summarize_attempts
from remitmill.operators import batch_replies
from remitmill.operators.relational import select_deduplicated
from remitmill.operators.timings import NORMALIZATION, TIME_LIMITS, batch_durations
from remitmill.schemas import BATCH_KEY
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_replies")


def unwrap_batch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reply into its items, regardless of the wrapper the model used."""
    return batch_replies.explode_reply_items(_replies(spark, data_dir))


def pick_batch_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each batch's first attempt with enough items, falling back to its last attempt."""
    return batch_replies.choose_attempts(_replies(spark, data_dir))


def batch_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reply's item count with its request, flagging retries and replies that contain a bank receipt."""
    return batch_replies.audit_item_counts(_replies(spark, data_dir))


def batch_retry_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an interrupted run's pending calls to avoid paying for completed batches again."""
    extractions = read_table(spark, data_dir, "extraction_replies")
    queue = batch_replies.retry_queue(extractions, _replies(spark, data_dir))
    return RunFolder(spark, output).save("retry_queue", queue)


def batch_retry_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the retry loop against recorded replies and summarize the gain from the first call and each retry."""
    recorded = read_table(spark, data_dir, "batch_replies")

    def fetch_replies(pending_batches: DataFrame, attempt: int) -> DataFrame:
        replies = select_deduplicated(
            recorded.filter(F.col("attempt") == attempt),
            "entries_sent",
            "content",
            key=BATCH_KEY,
        )
        return pending_batches.join(replies, list(BATCH_KEY), "left")

    batches = select_deduplicated(recorded, key=BATCH_KEY)
    return summarize_attempts(
        retry_until_complete(batches, fetch_replies, RunFolder(spark, output))
    )


def model_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's actual model call count with the minimum and maximum it could require."""
    return batch_replies.call_budget(
        read_table(spark, data_dir, "extraction_replies"),
        read_table(spark, data_dir, "batch_replies"),
    )


def deadline_call_savings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seconds: float = TIME_LIMITS[NORMALIZATION],
) -> DataFrame:
    """Replay recorded batches under a per-document deadline and report the cancelled calls and resulting savings."""
    batches = batch_durations(
        read_table(spark, data_dir, "extraction_replies"), _replies(spark, data_dir)
    )
    return simulate_deadline(
        batches.withColumnRenamed("batch_no", "position"),
        seconds,
        RunFolder(spark, output),
    )

"""Retry only the batches whose responses are incomplete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.operators.batch_replies import LAST_ATTEMPT, unwrap_replies
from remitmill.operators.relational import union_by_name
from remitmill.schemas import BATCH_KEY, MAX_ATTEMPTS
from remitmill.sinks.run_folder import RunFolder

# Takes the pending batch keys and the attempt number. Returns one row per batch with
# ``entries_sent`` and the response ``content``; both are null if no response was received.
BatchRequestFn = Callable[[DataFrame, int], DataFrame]


def retry_until_complete(
    batches: DataFrame, request_fn: BatchRequestFn, folder: RunFolder
) -> DataFrame:
    """Retry incomplete batches and return one row per batch and attempt, with an ``is_complete`` flag.

    Each attempt is saved before the next one starts.
    """
    attempt_dfs = []
    pending_keys = batches.select(*BATCH_KEY)
    for attempt in range(MAX_ATTEMPTS):
        responses = unwrap_replies(request_fn(pending_keys, attempt)).select(
            *BATCH_KEY,
            "entries_sent",
            "content",
            F.coalesce("is_complete", F.lit(False)).alias("is_complete"),
        )
        saved_responses = folder.save(f"attempt_{attempt}", responses)
        attempt_dfs.append(saved_responses.withColumn("attempt", F.lit(attempt)))
        pending_keys = saved_responses.filter(~F.col("is_complete")).select(*BATCH_KEY)
        if attempt == LAST_ATTEMPT or pending_keys.isEmpty():
            break
    return union_by_name(attempt_dfs)


def summarize_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate ``retry_until_complete`` output into counts per attempt, with zeros for unused attempts."""
    is_incomplete = ~F.col("is_complete")
    attempt_counts = attempts.groupBy(F.col("attempt").alias("round_no")).agg(
        F.count("*").alias("asked"),
        F.count_if(F.isnull("entries_sent")).alias("unanswered"),
        F.count_if(~is_incomplete).alias("completed"),
        F.count_if(is_incomplete).alias("still_open"),
        F.count_distinct(F.when(is_incomplete, F.col("doc_id"))).alias(
            "open_documents"
        ),
    )
    attempt_numbers = attempts.sparkSession.range(0, MAX_ATTEMPTS, numPartitions=1)
    return (
        attempt_numbers.select(F.col("id").cast("int").alias("round_no"))
        .join(attempt_counts, "round_no", "left")
        .fillna(0)
    )

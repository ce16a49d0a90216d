"""Match incoming files with their extraction replies and flag the files that time out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill.functions.dates import micros_between
from remitmill.operators.pages import filter_readable_pdfs
from remitmill.operators.relational import union_by_name
from remitmill.operators.timings import TIME_LIMITS
from remitmill.sinks.increments import IncrementStore
from remitmill.streaming.runtime import write_stream_to_store, read_latest_rows

OUTCOMES_SCHEMA = "doc_id bigint, status string, provider string, wait_micros bigint"


def match_replies(
    files: DataFrame,
    replies: DataFrame,
    store: IncrementStore,
    limit_seconds: int = TIME_LIMITS["table_extraction"],
) -> DataStreamWriter:
    """Update each file's outcome from the ``advice_files`` and ``extraction_replies`` streams.

    A stream-stream outer join would require a watermark, which would drop on-time replies that are delivered late.
    Instead, both streams are aggregated into one small state row per document, and timeouts depend only on event time.
    """
    first_replies = replies.filter(F.col("try_no") == 0).select(
        "doc_id", "replied_at", "provider", F.isnotnull("content").alias("has_content")
    )
    events = union_by_name(
        [filter_readable_pdfs(files).select("doc_id", "received_at"), first_replies]
    )
    documents = events.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in events.columns if name != "doc_id")
    )

    wait_micros = micros_between(F.col("received_at"), F.col("replied_at"))
    is_on_time = wait_micros.between(0, limit_seconds * 1_000_000)
    status = (
        F.when(wait_micros.isNull(), "waiting")
        .when(~is_on_time, "timed_out")
        .when(F.col("has_content"), "answered")
        .otherwise("failed")
    )
    outcomes = documents.filter(F.isnotnull("received_at")).select(
        "doc_id",
        status.alias("status"),
        F.when(is_on_time, F.col("provider")).alias("provider"),
        F.when(is_on_time, wait_micros).alias("wait_micros"),
    )
    return write_stream_to_store(
        outcomes,
        store,
        lambda batch_df, increment: increment.write("outcomes", batch_df),
    )


def read_current_outcomes(store: IncrementStore) -> DataFrame:
    """Return each file's outcome: ``answered``, ``failed``, ``timed_out`` (by reply timestamp) or ``waiting``."""
    return read_latest_rows(store, "outcomes", OUTCOMES_SCHEMA, ["doc_id"])


def read_final_outcomes(store: IncrementStore) -> DataFrame:
    """Return the outcomes after both streams have ended, marking files still ``waiting`` as ``timed_out``."""
    return read_current_outcomes(store).replace(
        "waiting", "timed_out", subset=["status"]
    )

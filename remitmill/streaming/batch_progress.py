"""Streaming counts of complete, abandoned and open batches per document and try."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill.operators.batch_replies import (
    LAST_ATTEMPT,
    filter_allowed_attempts,
    attempt_rank,
    unwrap_replies,
)
from remitmill.schemas import TRY_KEY
from remitmill.sinks.increments import IncrementStore
from remitmill.streaming.runtime import write_stream_to_store, read_latest_rows

# State is keyed by spans of 2 ** 8 batches, which bounds the size of each state row regardless of document length.
SPAN_BITS = 8
SPAN_KEY = (*TRY_KEY, "span")
COUNT_COLUMNS = (
    "batches_seen",
    "batches_complete",
    "batches_given_up",
    "batches_open",
    "item_count",
)
PROGRESS_SCHEMA = "doc_id bigint, try_no int, span int, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)


def _aggregate_span_progress(replies: DataFrame) -> DataFrame:
    attempt_summary = F.struct(
        "batch_no", attempt_rank().alias("rank"), "attempt", "is_complete", "item_count"
    )
    spans = (
        unwrap_replies(filter_allowed_attempts(replies))
        .groupBy(*TRY_KEY, F.shiftright("batch_no", SPAN_BITS).alias("span"))
        .agg(F.sort_array(F.collect_set(attempt_summary)).alias("verdicts"))
    )
    best_attempt_per_batch = F.filter(
        "verdicts",
        lambda reply, i: ~F.get("verdicts", i - 1)["batch_no"].eqNullSafe(
            reply["batch_no"]
        ),
    )
    num_seen = F.size("chosen")
    num_complete = F.size(F.filter("chosen", lambda reply: reply["is_complete"]))
    num_abandoned = F.size(
        F.filter(
            "chosen",
            lambda reply: ~reply["is_complete"] & (reply["attempt"] == LAST_ATTEMPT),
        )
    )
    num_items = F.aggregate(
        "chosen", F.lit(0).cast("bigint"), lambda acc, reply: acc + reply["item_count"]
    )
    counts = zip(
        COUNT_COLUMNS,
        (
            num_seen,
            num_complete,
            num_abandoned,
            num_seen - num_complete - num_abandoned,
            num_items,
        ),
        strict=True,
    )
    return spans.withColumn("chosen", best_attempt_per_batch).select(
        *SPAN_KEY, *(count.cast("bigint").alias(name) for name, count in counts)
    )


def track_batches(replies: DataFrame, store: IncrementStore) -> DataStreamWriter:
    """Update the stored progress from a ``batch_replies`` stream. The state holds only counts, not reply text."""
    return write_stream_to_store(
        _aggregate_span_progress(replies),
        store,
        lambda batch_df, increment: increment.write("progress", batch_df),
    )


def read_batch_progress(store: IncrementStore) -> DataFrame:
    """Return the progress per document and try as of the latest increment."""
    spans = read_latest_rows(store, "progress", PROGRESS_SCHEMA, SPAN_KEY)
    return spans.groupBy(*TRY_KEY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )

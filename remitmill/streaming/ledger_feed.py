"""Streaming deduplication and daily aggregation of settled entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill.functions.amounts import total
from remitmill.schemas import ROW_KEY
from remitmill.session import run_concurrently
from remitmill.sinks.increments import Increment, IncrementStore, days_of
from remitmill.streaming.runtime import deduplicate_stream, write_stream_to_store

# Deduplication key: rows that match on these fields are the same entry, regardless of their source document.
ENTRY_DEDUP_FIELDS = {
    "customer_name": "string",
    "payment_advice_number": "string",
    "entry_type": "string",
    "amount_settled": "decimal(18,2)",
    "other_document_number": "string",
    "invoice_number": "string",
}
SEEN_SCHEMA = "doc_id bigint, row_no int, day date"
SUMMARY_KEY = ("processed_date", "currency", "entry_type")
SUMMARY_SCHEMA = (
    "processed_date date, currency string, entry_type string,"
    " record_count bigint, total_amount decimal(28,2), null_amounts bigint, unnumbered_rows bigint"
)


def pass_on_new_entries(entries: DataFrame, store: IncrementStore) -> DataStreamWriter:
    """Append the first occurrence of each entry, dropping duplicates no matter how late they arrive."""
    new_entries = deduplicate_stream(entries.select(*ENTRY_DEDUP_FIELDS))
    return write_stream_to_store(
        new_entries,
        store,
        lambda batch_df, increment: increment.write("entries", batch_df),
    )


def read_deduplicated_entries(store: IncrementStore) -> DataFrame:
    """Return the deduplicated entries committed so far."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_DEDUP_FIELDS.items()
    )
    return store.read("entries", schema).drop("increment")


def summarize_days(entries: DataFrame, store: IncrementStore) -> DataStreamWriter:
    """Maintain running totals by day, currency and entry type, counting each row once.

    The job uses no streaming state. Duplicates share the original row's timestamp, so seen keys are partitioned by day
    and each micro-batch is deduplicated against only the days it contains.
    """
    is_unnumbered = F.isnull("invoice_number") & F.isnull("other_document_number")
    summary_inputs = entries.select(
        *ROW_KEY,
        F.col("processed_at").cast("date").alias("day"),
        "currency",
        "entry_type",
        F.col("amount_settled").alias("total_amount"),
        is_unnumbered.cast("bigint").alias("unnumbered_rows"),
    )

    def update_summary(batch_df: DataFrame, increment: Increment) -> None:
        seen_keys = store.read("seen", SEEN_SCHEMA, days_of(batch_df))
        new_rows = (
            batch_df.distinct().join(seen_keys, list(ROW_KEY), "left_anti").persist()
        )
        count_cols = {
            "record_count": F.lit(1).cast("bigint"),
            "null_amounts": F.isnull("total_amount").cast("bigint"),
        }
        deltas = (
            new_rows.withColumns(count_cols)
            .withColumnRenamed("day", "processed_date")
            .drop(*ROW_KEY)
        )
        summary = (
            deltas.unionByName(read_daily_summary(store))
            .groupBy(*SUMMARY_KEY)
            .agg(
                total("total_amount").alias("total_amount"),
                *(
                    F.sum(name).alias(name)
                    for name in ("record_count", "null_amounts", "unnumbered_rows")
                ),
            )
        )
        try:
            run_concurrently(
                store.spark,
                lambda: increment.write_by_day(
                    "seen", new_rows.select(*ROW_KEY, "day")
                ),
                lambda: increment.write("summary", summary),
            )
        finally:
            new_rows.unpersist()

    return write_stream_to_store(summary_inputs, store, update_summary)


def read_daily_summary(store: IncrementStore) -> DataFrame:
    """Return the daily totals as of the latest increment."""
    return store.read_last("summary", SUMMARY_SCHEMA)

"""Assemble documents from out-of-order pages, emitting each document once when all its pages have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill.functions.dates import micros_between
from remitmill.operators.pages import concat_pages
from remitmill.operators.relational import skew_safe_join, in_range_of
from remitmill.schemas import TABLES
from remitmill.session import run_concurrently
from remitmill.sinks.increments import Increment, IncrementStore, days_of
from remitmill.streaming.runtime import write_stream_to_store

PAGE_KEY = list(TABLES["advice_pages"].key)
PAGES_SCHEMA = f"{TABLES['advice_pages'].schema}, page_count int, day date"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, pages_used int, wait_micros bigint"


def _assemble_complete_documents(pages: DataFrame) -> DataFrame:
    progress = pages.groupBy("doc_id").agg(
        (F.count("*") == F.max("page_count")).alias("is_complete"),
        micros_between(F.min("read_at"), F.max("read_at")).alias("wait_micros"),
    )
    complete_docs = progress.filter("is_complete").drop("is_complete")
    texts = concat_pages(skew_safe_join(pages, complete_docs, ["doc_id"], "left_semi"))
    return complete_docs.join(texts, "doc_id", "left").fillna(
        {"text": "", "pages_used": 0}
    )


def assemble_pages(
    pages: DataFrame, files: DataFrame, store: IncrementStore
) -> DataStreamWriter:
    """Emit complete documents from an ``advice_pages`` stream, using the expected page counts in ``advice_files``.

    Each page is stored once, partitioned by the day its file was received. A micro-batch reads only the days and the
    ``doc_id`` range of its own pages. Only a new page can complete a document, so late duplicates have no effect.
    """

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        in_id_range = in_range_of(batch_df, "doc_id")
        file_metadata = files.filter(in_id_range).select(
            "doc_id", "page_count", F.col("received_at").cast("date").alias("day")
        )
        valid_pages = batch_df.join(file_metadata, "doc_id").filter(
            F.col("page_no").between(1, F.col("page_count"))
        )
        stored_pages = (
            store.read("pages", PAGES_SCHEMA, days_of(valid_pages))
            .filter(in_id_range)
            .drop("increment")
        )
        new_pages = valid_pages.join(stored_pages, PAGE_KEY, "left_anti").distinct()
        prior_pages = skew_safe_join(
            stored_pages, new_pages.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        run_concurrently(
            store.spark,
            lambda: increment.write_by_day("pages", new_pages),
            lambda: increment.write(
                "documents",
                _assemble_complete_documents(new_pages.unionByName(prior_pages)),
            ),
        )

    return write_stream_to_store(pages, store, process_batch)


def read_complete_documents(store: IncrementStore) -> DataFrame:
    """Return the complete documents, each with the elapsed time between its first and last page read."""
    return store.read("documents", DOCUMENTS_SCHEMA).drop("increment")


def find_incomplete_documents(files: DataFrame, store: IncrementStore) -> DataFrame:
    """Return the documents that are still missing pages, with the number of pages received so far."""
    expected_counts = files.filter(F.col("page_count") >= 1).select(
        "doc_id", "page_count"
    )
    received_counts = (
        store.read("pages", PAGES_SCHEMA)
        .groupBy("doc_id")
        .agg(F.count("*").alias("pages_arrived"))
    )
    page_counts = expected_counts.join(received_counts, "doc_id", "left").fillna(
        {"pages_arrived": 0}
    )
    return page_counts.filter(F.col("pages_arrived") < F.col("page_count"))

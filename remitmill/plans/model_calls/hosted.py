"""Jobs that send requests to a hosted model, falling back to the layout rules when no client is provided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.hosted import ChatClient
from remitmill.extractors.models import LiveModel
from remitmill.extractors.requests import split_entry_batches
from remitmill.operators.batch_replies import select_best_replies, normalized_items
from remitmill.operators.extraction_replies import explode_part_entries, summarize_parts
from remitmill.operators.relational import union_by_name
from remitmill.plans.runs.stages import final_rows
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def _create_model(
    spark: SparkSession, output: str | None, client: ChatClient | None
) -> LiveModel:
    folder = RunFolder(spark, output)
    cache = ReplyCache(spark, folder.path("reply_cache"))
    return (
        LiveModel.hosted(client, cache, folder)
        if client
        else LiveModel.by_rules(cache, folder)
    )


def hosted_model_table_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: ChatClient | None = None,
) -> DataFrame:
    """Use the model to extract metadata and entries as JSON from the full text of each non-empty document.

    Row 0 of a document contains its metadata or an ``error``, and the number of chunks it was split into.
    Each subsequent row contains one entry.
    """
    replies = _create_model(spark, output, client).part_replies(
        read_table(spark, data_dir, "advice_texts")
    )
    entries = explode_part_entries(replies).select(
        "doc_id", "entry_no", F.to_json("entry").alias("entry_json")
    )
    return union_by_name(
        [entries, summarize_parts(replies).withColumn("entry_no", F.lit(0))]
    )


def hosted_model_entry_normalization(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: ChatClient | None = None,
) -> DataFrame:
    """Normalize saved structures into final rows using batched model calls, retrying incomplete batches."""
    structures = read_table(spark, data_dir, "saved_structures")
    replies = _create_model(spark, output, client).normalize_batches(
        split_entry_batches(structures)
    )
    entry_counts = structures.select(
        "doc_id",
        F.lit(0).alias("try_no"),
        F.size("financial_entries").alias("entry_count"),
    )
    return final_rows(
        normalized_items(select_best_replies(replies, entry_counts)), structures
    )

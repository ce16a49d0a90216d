"""Jobs that render model requests and send them to an extractor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors import requests
from remitmill.extractors.cache import ReplyCache, request_key
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.long_texts import request_in_parts
from remitmill.extractors.rules import RULE_EXTRACTOR, build_part_extractor
from remitmill.functions.entries import entry_from_reply
from remitmill.functions.json_values import as_text, get_member
from remitmill.functions.layouts import TABLE_LAYOUTS
from remitmill.functions.sections import WINDOW_CHARS, extract_focus_window
from remitmill.functions.strings import null_to_empty
from remitmill.operators.extraction_replies import (
    is_structure,
    parse_replies,
    explode_part_entries,
)
from remitmill.operators.normalization import classify_rows
from remitmill.operators.relational import skew_safe_join
from remitmill.operators.timings import EXTRACTION, TIME_LIMITS
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table

# Maximum entries per reply from the default extractor, simulating a model's token limit.
REPLY_ENTRIES = 50


def extraction_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = requests.WINDOW_TEMPLATE,
) -> DataFrame:
    """Save a table extraction request for each text, rendering the template with the text's focus window."""
    request = requests.build_window_request("text", template)
    rendered = read_table(spark, data_dir, "advice_texts").select(
        "doc_id",
        request.alias("request"),
        F.length(request).alias("request_chars"),
        F.lit(requests.EXTRACTION_MAX_TOKENS).alias("max_tokens"),
    )
    return RunFolder(spark, output).save("extraction_requests", rendered)


def normalization_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the input for each batch of five entries and render its normalization request."""
    batches = requests.split_entry_batches(
        read_table(spark, data_dir, "saved_structures")
    )
    saved_batches = RunFolder(spark, output).save("batch_inputs", batches)
    return saved_batches.select(
        "doc_id",
        "batch_no",
        "first_entry_no",
        "entry_count",
        "is_first_batch",
        "payment_instruction",
        F.lit(requests.NORMALIZATION_MAX_TOKENS).alias("max_tokens"),
        "batch_json",
        "metadata_json",
        requests.build_normalization_request().alias("request"),
    )


def cached_extractor_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractor: Extractor = RULE_EXTRACTOR,
) -> DataFrame:
    """Run an extractor over each text's focus window, making one call per distinct request.

    A rerun with the same output sends only uncached requests. ``served_by`` is the lowest ``doc_id``
    with the same request, and a ``failed`` call affects only the documents that share that request.
    """
    folder = RunFolder(spark, output)
    texts = read_table(spark, data_dir, "advice_texts")
    windows = texts.select(
        "doc_id", extract_focus_window(null_to_empty("text")).alias("request")
    )
    replies = ReplyCache(spark, folder.path("reply_cache")).answer(
        windows, extractor, is_readable=is_structure
    )
    first_doc_per_request = windows.groupBy(request_key(extractor)).agg(
        F.min("doc_id").alias("served_by")
    )
    return parse_replies(
        skew_safe_join(replies, first_doc_per_request, ["request_key"])
    ).select(
        "doc_id",
        "served_by",
        F.when(F.isnull("error"), "ok").otherwise("failed").alias("status"),
        "entry_count",
        as_text(get_member(F.col("metadata"), "payment_advice_no")).alias(
            "payment_advice_no"
        ),
        "content",
    )


def long_advice_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractor: Extractor | None = None,
    request_chars: int = WINDOW_CHARS,
) -> DataFrame:
    """Extract all entries from texts of any length, chunking them to fit the extractor's request and reply limits.

    A chunk with a truncated reply is split and retried. A rerun with the same output sends only text without a valid
    reply. Until all its chunks have one, a document produces no rows and is listed in ``unanswered_parts``.
    The default extractor applies the table layout rules and truncates its reply after ``REPLY_ENTRIES`` entries.
    """
    folder, extractor = RunFolder(spark, output), extractor or build_part_extractor(
        tuple(TABLE_LAYOUTS), REPLY_ENTRIES
    )
    cache = ReplyCache(spark, folder.path("reply_cache"))

    def fetch_replies(chunk_requests: DataFrame) -> DataFrame:
        return cache.answer(
            chunk_requests,
            extractor,
            is_readable=is_structure,
            time_limit=TIME_LIMITS[EXTRACTION],
        )

    entries = explode_part_entries(
        request_in_parts(
            read_table(spark, data_dir, "advice_texts"),
            fetch_replies,
            folder,
            request_chars,
        )
    )
    cells = entries.withColumn(
        "entry", F.try_variant_get("entry", "$", "map<string, string>")
    )
    return classify_rows(cells.withColumn("entry", entry_from_reply(F.col("entry"))))

"""Detect duplicate advices by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.functions.lines import normalize_printed_text
from remitmill.functions.strings import non_empty
from remitmill.operators.relational import skew_safe_join


def fingerprints(texts: DataFrame) -> DataFrame:
    """Compute SHA-256 digests of the raw text and the normalized text (null if empty), so text is never shuffled."""
    return texts.select(
        "doc_id",
        "received_at",
        F.sha2("text", 256).alias("text_digest"),
        F.sha2(non_empty(normalize_printed_text("text")), 256).alias("content_digest"),
    )


def find_duplicate_documents(digests: DataFrame) -> DataFrame:
    """Return documents with duplicate content, each labelled a ``copy`` or a ``reprint`` of the earliest one."""
    with_content = digests.filter(F.isnotnull("content_digest"))
    groups = with_content.groupBy("content_digest").agg(
        F.min(F.struct("received_at", "doc_id", "text_digest")).alias("original"),
        F.count("*").alias("group_size"),
    )
    members = skew_safe_join(
        with_content, groups.filter(F.col("group_size") > 1), ["content_digest"]
    )
    repeat_kind = F.when(
        F.col("text_digest") == F.col("original.text_digest"), "copy"
    ).otherwise("reprint")
    return members.filter(F.col("doc_id") != F.col("original.doc_id")).select(
        "doc_id",
        F.col("original.doc_id").alias("original_doc_id"),
        repeat_kind.alias("repeat_kind"),
        "group_size",
    )

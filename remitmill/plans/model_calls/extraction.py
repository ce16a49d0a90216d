"""Jobs that process recorded table extraction replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.operators import cut_replies, extraction_replies
from remitmill.operators.inferred_columns import advices_by_content
from remitmill.operators.normalization import build_final_rows
from remitmill.operators.relational import select_deduplicated
from remitmill.operators.texts import is_proven
from remitmill.schemas import TRY_KEY
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extraction_replies")


def parse_extraction_replies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the shape and size of each reply. The saved table keeps the raw ``invalid_content`` for inspection."""
    parsed_replies = select_deduplicated(
        extraction_replies.parse_replies(_replies(spark, data_dir)),
        "shape",
        "fenced",
        "entry_count",
        "metadata_key_count",
        F.when(F.col("shape") == "invalid", F.col("content")).alias("invalid_content"),
        key=TRY_KEY,
    )
    return (
        RunFolder(spark, output)
        .save("checked_replies", parsed_replies)
        .drop("invalid_content")
    )


def extraction_entry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all extracted entries into one table of typed cells, regardless of their column headers."""
    return extraction_replies.explode_entry_cells(_replies(spark, data_dir))


def default_missing_structure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply, defaulting missing metadata or entries to empty and flagging which were missing."""
    return extraction_replies.parse_replies_leniently(_replies(spark, data_dir))


def provider_reply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, recovered and unusable replies by provider and month."""
    return extraction_replies.reply_quality(_replies(spark, data_dir))


def salvage_cut_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete entries and items from truncated extraction and batch replies, marking results as partial."""
    return cut_replies.salvage_truncated_replies(
        _replies(spark, data_dir), read_table(spark, data_dir, "batch_replies")
    )


def salvaged_advices_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish final rows for advices that the main job drops because of a truncated reply.

    Only advices flagged ``is_proven`` are known to be complete.
    """
    folder = RunFolder(spark, output)
    salvaged = cut_replies.salvaged_structures(
        _replies(spark, data_dir).filter("try_no = 0")
    )
    advices = advices_by_content(folder.save("salvaged_structures", salvaged), folder)
    return publish_entries(
        build_final_rows(advices.withColumn("is_proven", is_proven()), "is_proven"),
        folder,
    )

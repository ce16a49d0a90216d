"""Track versions of resent or corrected advices: new documents with the same customer and advice number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import total
from remitmill.functions.entries import document_number
from remitmill.operators.relational import skew_safe_join, deduplicate_document_rows

ADVICE_KEY = ("customer_name", "payment_advice_number")


def with_version(entries: DataFrame) -> DataFrame:
    """Keep rows with a complete advice key and add a ``version`` that sorts later documents last."""
    keyed_entries = entries.filter(
        (F.col("customer_name") != "") & (F.col("payment_advice_number") != "")
    )
    return keyed_entries.withColumn("version", F.struct("processed_at", "doc_id"))


def get_latest_versions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest ``version`` of each advice, plus any additional aggregates over its rows."""
    return df.groupBy(*ADVICE_KEY).agg(F.max("version").alias("version"), *aggregates)


def _latest_two_documents(df: DataFrame) -> DataFrame:
    current = get_latest_versions(df).select(
        *ADVICE_KEY, F.col("version.doc_id").alias("current_doc_id")
    )
    versions = skew_safe_join(
        df.select(*ADVICE_KEY, "version").distinct(), current, ADVICE_KEY
    )
    superseded = versions.filter(F.col("version.doc_id") != F.col("current_doc_id"))
    return superseded.groupBy(*ADVICE_KEY, "current_doc_id").agg(
        F.max("version")["doc_id"].alias("previous_doc_id")
    )


def find_corrections(entries: DataFrame) -> DataFrame:
    """Find entries, by type and number, that were added, removed or changed in amount in an advice's latest version."""
    versioned = with_version(entries)
    comparison_key = [*ADVICE_KEY, "previous_doc_id", "current_doc_id"]
    latest_two = skew_safe_join(
        versioned, _latest_two_documents(versioned), ADVICE_KEY
    ).filter(F.col("doc_id").isin(F.col("previous_doc_id"), F.col("current_doc_id")))
    deduplicated = deduplicate_document_rows(
        latest_two,
        *comparison_key,
        "entry_type",
        "amount_settled",
        document_number().alias("document_number"),
    )

    is_current = F.col("doc_id") == F.col("current_doc_id")
    previous_amount, current_amount = (
        total(F.when(cond, F.col("amount_settled")))
        for cond in (~is_current, is_current)
    )
    change_type = (
        F.when(F.bool_and(is_current), "added")
        .when(F.bool_and(~is_current), "removed")
        .when(previous_amount != current_amount, "amount_changed")
    )
    diff = deduplicated.groupBy(*comparison_key, "entry_type", "document_number").agg(
        previous_amount.alias("previous_amount"),
        current_amount.alias("current_amount"),
        change_type.alias("change"),
    )
    return diff.filter(F.isnotnull("change"))

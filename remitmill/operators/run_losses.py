"""Check a run for lost rows using its stored structures and batch replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.json_values import as_integer, get_member
from remitmill.operators.audits import presence_checks
from remitmill.operators.batch_replies import item_maps
from remitmill.operators.extraction_replies import entry_maps, parse_replies
from remitmill.operators.reconciliation import (
    IDENTIFIER_TRACE,
    SERIAL_TRACE,
    count_status,
)
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder

TRACES = (IDENTIFIER_TRACE, SERIAL_TRACE)


def _entry_and_item_counts(
    structures: DataFrame, selected_replies: DataFrame
) -> DataFrame:
    entry_counts = structures.groupBy("doc_id").agg(
        F.sum("entry_count").alias("original_count")
    )
    item_counts = selected_replies.groupBy("doc_id").agg(
        F.sum("item_count").alias("final_count")
    )
    return (
        entry_counts.filter(F.col("original_count") > 0)
        .join(item_counts, "doc_id", "left")
        .fillna({"final_count": 0})
    )


def _explode_by_trace(
    df: DataFrame, keep_cols: list[str], arrays: list[Column]
) -> DataFrame:
    """Explode each trace's array into ``trace, value`` rows, dropping empty values."""
    by_trace = df.select(
        *keep_cols, F.posexplode(F.array(*arrays)).alias("trace", "values")
    )
    return by_trace.select(
        *keep_cols, "trace", F.explode("values").alias("value")
    ).filter(F.col("value") != "")


def short_documents(
    structures: DataFrame, selected_replies: DataFrame, folder: RunFolder
) -> DataFrame:
    """Return documents with fewer items than entries, and the identifiers and line numbers missing from the items.

    The counts are already stored, so only these documents' replies are parsed, once each.
    """
    shortfalls = folder.save(
        "short_counts",
        _entry_and_item_counts(structures, selected_replies).filter(
            "final_count < original_count"
        ),
    )
    parsed = entry_maps(skew_safe_join(structures, shortfalls, ["doc_id"]))
    entries = F.col("financial_entries")
    blocks = folder.save(
        "short_entries",
        parsed.select("doc_id", "final_count", "entries_before", entries),
    )
    heading_cols = [trace.heading_column for trace in TRACES]
    best_headings = (
        F.min(
            F.when(
                F.col("final_count") >= trace.fewest_items,
                trace.heading(entries, F.col("entries_before") == 0),
            )
        )
        for trace in TRACES
    )
    headings = (
        blocks.groupBy("doc_id")
        .agg(*(best["heading"] for best in best_headings))
        .toDF("doc_id", *heading_cols)
    )

    entry_values = [
        trace.values(entries, F.col(trace.heading_column)) for trace in TRACES
    ]
    expected = _explode_by_trace(
        skew_safe_join(blocks, headings, ["doc_id"]),
        ["doc_id", *heading_cols],
        entry_values,
    )
    items = item_maps(
        skew_safe_join(selected_replies, shortfalls, ["doc_id"], "left_semi")
    )
    actual = _explode_by_trace(
        items, ["doc_id"], [trace.shown(F.col("item")) for trace in TRACES]
    )
    missing = expected.join(
        actual.distinct(), ["doc_id", "trace", "value"], "left_anti"
    )

    aggregates = []
    for trace_index, trace in enumerate(TRACES):
        matches_trace = F.col("trace") == trace_index
        missing_values = F.array_join(
            F.sort_array(F.collect_set(F.when(matches_trace, F.col("value")))), ", "
        )
        aggregates.append(
            F.max(F.when(matches_trace, F.col(trace.heading_column))).alias(
                trace.heading_column
            )
        )
        aggregates.append(
            F.when(F.max(matches_trace), missing_values).alias(trace.missing_column)
        )
    return shortfalls.join(missing.groupBy("doc_id").agg(*aggregates), "doc_id", "left")


def loss_report(
    structures: DataFrame, selected_replies: DataFrame, shortfalls: DataFrame
) -> DataFrame:
    """Report counts, incomplete items and ``short_documents`` findings for every document with entries."""
    first_blocks = parse_replies(structures.filter(F.col("entries_before") == 0))
    stated = first_blocks.select(
        "doc_id",
        as_integer(get_member(F.col("metadata"), "total_row_count")).alias("stated"),
    )
    is_incomplete = ~F.least(*presence_checks().values())
    incomplete = (
        item_maps(selected_replies)
        .groupBy("doc_id")
        .agg(F.count_if(is_incomplete).alias("incomplete"))
    )
    findings = shortfalls.drop("original_count", "final_count")
    counts = (
        _entry_and_item_counts(structures, selected_replies)
        .join(stated, "doc_id")
        .join(incomplete, "doc_id", "left")
    )
    return counts.join(findings, "doc_id", "left").select(
        "doc_id",
        "original_count",
        "final_count",
        F.coalesce("stated", "original_count").alias("stated_count"),
        count_status().alias("status"),
        F.coalesce("incomplete", F.lit(0)).alias("incomplete_items"),
        *findings.columns[1:],
    )

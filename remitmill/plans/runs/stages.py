"""Model-agnostic pipelines that turn documents into final rows.

Documents are rows of ``doc_id, text``. A document that fails a stage produces no rows and does not affect the others.
Every run lists documents with missing rows in ``short_documents``. This is only a warning: their remaining rows are
still exported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.extractors.models import Model
from remitmill.extractors.requests import split_entry_batches
from remitmill.functions.layouts import ALL_LAYOUTS
from remitmill.operators.any_layout import any_layout_advices
from remitmill.operators.batch_replies import select_best_replies, normalized_items
from remitmill.operators.extraction_replies import parse_stored_structures
from remitmill.operators.final_table import fill_from_documents
from remitmill.operators.normalization import build_final_rows
from remitmill.operators.relational import skew_safe_join, union_by_name
from remitmill.operators.run_losses import loss_report, short_documents
from remitmill.operators.summary import document_profiles, run_totals
from remitmill.operators.texts import (
    extract_fallback_items,
    is_proven,
    texts_to_advices,
    with_header,
)
from remitmill.operators.timings import TIME_LIMITS, evaluate_time_limits
from remitmill.schemas import FINAL_FIELDS, MAX_TRIES, ROW_KEY, TRY_KEY
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries, write_csv, write_json
from remitmill.sinks.run_folder import RunFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TryResult:
    """The saved outputs of one extraction and normalization try."""

    structures: DataFrame
    chosen: DataFrame
    items: DataFrame
    short: DataFrame


def _normalize_structures(
    structures: DataFrame,
    model: Model,
    folder: RunFolder,
    try_no: int = 0,
    finish: Callable[[DataFrame], DataFrame] = lambda items: items,
) -> _TryResult:
    """Save the normalized items and apply ``finish`` to them, while concurrently checking for missing rows."""
    structures = folder.save("structures", structures)
    best_replies = folder.save(
        "batch_outputs",
        select_best_replies(model.normalize(structures, try_no), structures),
    )
    items, (incomplete_docs, has_missing_rows) = run_concurrently(
        folder.spark,
        lambda: finish(folder.save("items", normalized_items(best_replies))),
        lambda: folder.save_and_check(
            "short_documents",
            short_documents(structures, best_replies, folder),
            F.lit(True),
        ),
    )
    if has_missing_rows:
        log.warning(
            "Some documents have fewer items than entries; see %s",
            folder.path("short_documents"),
        )
    return _TryResult(structures, best_replies, items, incomplete_docs)


def extract_model_items(
    documents: DataFrame, model: Model, try_no: int = 0
) -> DataFrame:
    """Return the numbered items from one model try, without saving any stage."""
    structures = model.extract(documents, try_no)
    return normalized_items(
        select_best_replies(model.normalize(structures, try_no), structures)
    )


def final_rows(
    items: DataFrame, documents: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert items to rows of the final table, filling missing values from their document headers."""
    return fill_from_documents(items, documents).select(
        *ROW_KEY, *passthrough_cols, *FINAL_FIELDS
    )


def deliver(
    entries: DataFrame, folder: RunFolder, order: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Report the totals of a run's published rows, export the rows as CSV if there are any, and return them."""

    def report_totals() -> None:
        log.info(
            "Totals: %s", folder.report("totals", run_totals(entries)).first().asDict()
        )

    def export_csv() -> None:
        if entries.isEmpty():
            log.warning("No entries were found, so no CSV is written.")
        else:
            write_csv(entries, folder, order=order)

    run_concurrently(folder.spark, report_totals, export_csv)
    return entries


def _run_and_export_try(
    texts: DataFrame, model: Model, folder: RunFolder
) -> _TryResult:
    documents = folder.save("texts", with_header(texts))

    def publish_and_export(items: DataFrame) -> DataFrame:
        return deliver(publish_entries(final_rows(items, documents), folder), folder)

    return _normalize_structures(
        model.extract(documents, 0), model, folder, finish=publish_and_export
    )


def plain_run(texts: DataFrame, model: Model, folder: RunFolder) -> DataFrame:
    """Extract and normalize once. Saves texts, structures and items, exports the CSV, and returns the final rows."""
    return _run_and_export_try(texts, model, folder).items


def checked_run(texts: DataFrame, model: Model, folder: RunFolder) -> DataFrame:
    """Like ``plain_run``, but save and return the ``loss_report`` for all documents."""
    result = _run_and_export_try(texts, model, folder)
    return folder.save(
        "loss_report", loss_report(result.structures, result.chosen, result.short)
    )


def limited_run(
    texts: DataFrame,
    model: Model,
    folder: RunFolder,
    limits: Mapping[str, float] = TIME_LIMITS,
) -> DataFrame:
    """Like ``plain_run``, but export only documents whose calls, including retries, met each stage's limit in seconds.

    Returns every document's outcome from ``evaluate_time_limits``. The ``timed_out`` report lists the documents that
    timed out and the stage in which they did.
    """
    documents = folder.save("texts", with_header(texts))
    model = model.within(limits)
    result = _normalize_structures(model.extract(documents, 0), model, folder)
    stage_times = model.stage_times(documents, result.chosen)
    outcomes = folder.save(
        "outcomes",
        evaluate_time_limits(
            documents, result.structures, result.chosen, stage_times, limits
        ),
    )
    on_time_items = skew_safe_join(
        result.items, outcomes.filter(F.col("outcome") == "ok"), ["doc_id"], "left_semi"
    )
    timed_out = outcomes.filter(F.col("outcome").endswith("_timeout"))
    run_concurrently(
        folder.spark,
        lambda: deliver(
            publish_entries(final_rows(on_time_items, documents), folder), folder
        ),
        lambda: folder.report(
            "timed_out",
            timed_out.select(
                "doc_id", F.substring_index("outcome", "_", 1).alias("stage")
            ),
        ),
    )
    return outcomes


def audited_run(texts: DataFrame, model: Model, folder: RunFolder) -> DataFrame:
    """Like ``plain_run``, but also save every batch's input and output, and export JSON.

    Returns the processing summary: a profile of each document that produced rows, and whether it lost entries.
    """
    documents = folder.save("texts", with_header(texts))
    result = _normalize_structures(
        model.extract(documents, 0).join(
            documents.select("doc_id", "header"), "doc_id"
        ),
        model,
        folder,
    )
    entries, _ = run_concurrently(
        folder.spark,
        lambda: publish_entries(final_rows(result.items, documents), folder),
        lambda: folder.save(
            "batch_inputs",
            split_entry_batches(
                parse_stored_structures(result.structures), TRY_KEY, "entries_before"
            ),
        ),
    )

    entry_counts = result.structures.groupBy("doc_id", "header").agg(
        F.sum("entry_count").alias("entry_count")
    )
    profiles = document_profiles(entries)
    summary = profiles.join(entry_counts, "doc_id").select(
        "doc_id",
        F.col("entry_count").alias("extracted_count"),
        "record_count",
        (F.col("record_count") < F.col("entry_count")).alias("rows_lost"),
        *profiles.drop("doc_id", "record_count").columns,
        "header.payment_date",
        "header.currency",
    )
    stage_times = F.struct(
        *(
            F.lit(round(seconds, 3)).alias(stage)
            for stage, seconds in folder.seconds.items()
        )
    )
    summary_report, _, _ = run_concurrently(
        folder.spark,
        lambda: folder.report(
            "processing_summary", summary.withColumn("run_stage_seconds", stage_times)
        ),
        lambda: write_csv(entries, folder),
        lambda: write_json(entries, folder),
    )
    return summary_report.drop("run_stage_seconds")


def hybrid_run(texts: DataFrame, model: Model, folder: RunFolder) -> DataFrame:
    """Parse every document with rules, and call the model only for those whose entries don't reconcile to their total.

    Returns the final rows with their ``source``: ``rules``, ``model``, or ``unproven`` for unreconciled rule-based rows
    retained because the model returned none. The ``to_review`` report lists documents that end up ``unproven`` or
    ``without_rows``, and the ``sources`` report counts documents and rows per source.
    """
    documents = folder.save("texts", with_header(texts))
    return _extract_with_model_fallback(
        texts_to_advices(documents.select("doc_id", "text"), ALL_LAYOUTS),
        documents,
        model,
        folder,
    )


def any_layout_hybrid_run(
    texts: DataFrame, model: Model, folder: RunFolder
) -> DataFrame:
    """Like ``hybrid_run``, but parse tables the fixed rules can't reconcile by content before calling the model.

    ``texts`` may include the ``as_printed`` and ``learned`` columns used by ``any_layout_advices``.
    """
    documents = folder.save("texts", with_header(texts))
    hint_cols = [
        name for name in ("as_printed", "learned") if name in documents.columns
    ]
    advices = any_layout_advices(documents.select("doc_id", "text", *hint_cols), folder)
    return _extract_with_model_fallback(
        advices, documents.drop(*hint_cols), model, folder
    )


def _extract_with_model_fallback(
    advices: DataFrame, documents: DataFrame, model: Model, folder: RunFolder
) -> DataFrame:
    source = F.col("source")
    tagged_advices = advices.withColumn(
        "source", F.when(is_proven(), "rules").otherwise("unproven")
    )
    rule_rows = folder.save(
        "rule_rows", build_final_rows(tagged_advices, "source").drop("is_payment")
    )
    unreconciled_docs = documents.join(
        rule_rows.filter((F.col("row_no") == 1) & (source == "rules")),
        "doc_id",
        "left_anti",
    )

    items = _normalize_structures(
        model.extract(unreconciled_docs, 0), model, folder
    ).items.withColumn("source", F.lit("model"))
    retained_rule_rows = skew_safe_join(
        rule_rows,
        items.filter(F.col("row_no") == 1).select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    entries = publish_entries(
        union_by_name([retained_rule_rows, final_rows(items, documents, "source")]),
        folder,
    )

    counts = entries.groupBy("doc_id", "source").agg(F.count("*").alias("record_count"))
    no_rows_defaults = {"source": "without_rows", "record_count": 0}
    outcomes = (
        documents.select("doc_id")
        .join(counts, "doc_id", "left")
        .fillna(no_rows_defaults)
    )
    source_aggs = F.count("*").alias("document_count"), F.sum("record_count").alias(
        "record_count"
    )
    run_concurrently(
        folder.spark,
        lambda: folder.report(
            "to_review", outcomes.filter(~source.isin("rules", "model"))
        ),
        lambda: folder.report("sources", outcomes.groupBy("source").agg(*source_aggs)),
        lambda: deliver(entries, folder),
    )
    return entries


def run_with_fallback(
    texts: DataFrame, model: Model, folder: RunFolder, tries: int = MAX_TRIES
) -> DataFrame:
    """Retry the model on documents that have no rows yet, then fall back to pattern matching for any that remain.

    Returns the final rows with their ``source`` and ``try_no``. The ``fell_back`` report lists the fallback documents.
    Each try saves its stage outputs and ``short_documents`` in its own subfolder.
    """
    documents = folder.save("texts", with_header(texts))
    pending, item_dfs = documents, []
    for try_no in range(tries):
        result = _normalize_structures(
            model.extract(pending, try_no),
            model,
            folder.subfolder(f"try_{try_no}"),
            try_no,
        )
        item_dfs.append(result.items.withColumn("source", F.lit("model")))
        pending = documents.join(
            union_by_name(item_dfs).filter(F.col("row_no") == 1), "doc_id", "left_anti"
        )
    item_dfs.append(
        extract_fallback_items(pending).withColumn("source", F.lit("fallback"))
    )
    entries, _ = run_concurrently(
        folder.spark,
        lambda: publish_entries(
            final_rows(union_by_name(item_dfs), documents, "source", "try_no"), folder
        ),
        lambda: folder.report("fell_back", pending.select("doc_id")),
    )
    return deliver(entries, folder)

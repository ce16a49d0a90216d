"""Check documents against time limits and compare model providers by stage latency."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.dates import micros_between
from remitmill.operators.batch_replies import batch_count
from remitmill.operators.relational import skew_safe_join, select_deduplicated
from remitmill.schemas import BATCH_KEY, TABLES, TRY_KEY

ASSEMBLY, EXTRACTION, NORMALIZATION = STAGES = (
    "pdf_extraction",
    "table_extraction",
    "normalize",
)
# Per-document timeout for each model stage, in seconds.
TIME_LIMITS = {EXTRACTION: 300, NORMALIZATION: 60}
QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def _valid_duration() -> Column:
    return F.when(
        F.col("duration_s").between(0, sys.float_info.max), F.col("duration_s")
    )


def evaluate_time_limits(
    documents: DataFrame,
    structures: DataFrame,
    selected_replies: DataFrame,
    durations: DataFrame,
    limits: Mapping[str, float],
) -> DataFrame:
    """Return each document's time limit outcome, its two stage durations, and its delivered and withheld row counts.

    A stage that never finished because of a missing reply has a null duration and counts as timed out.
    """
    expected = structures.groupBy("doc_id").agg(
        batch_count(F.sum("entry_count")).alias("due")
    )
    received = selected_replies.groupBy("doc_id").agg(
        F.count("*").alias("answered"), F.sum("item_count").alias("rows")
    )
    doc_stats = (
        documents.select("doc_id")
        .join(durations, "doc_id", "left")
        .join(expected, "doc_id", "left")
    )
    extraction_micros = F.col("extraction_micros")
    normalization_micros = F.when(
        F.col("answered") == F.col("due"), F.col("normalization_micros")
    )

    def is_timed_out(micros: Column, stage: str) -> Column:
        return micros.isNull() | (micros > round(limits[stage] * 1_000_000))

    outcome = (
        F.when(is_timed_out(extraction_micros, EXTRACTION), "extraction_timeout")
        .when(F.coalesce("due", F.lit(0)) == 0, "no_entries")
        .when(
            is_timed_out(normalization_micros, NORMALIZATION), "normalization_timeout"
        )
        .when(F.col("rows") == 0, "no_items")
        .otherwise("ok")
    )
    row_count = F.coalesce("rows", F.lit(0))
    return doc_stats.join(received, "doc_id", "left").select(
        "doc_id",
        outcome.alias("outcome"),
        extraction_micros,
        normalization_micros.alias("normalization_micros"),
        F.when(outcome == "ok", row_count).otherwise(0).alias("record_count"),
        F.when(outcome == "ok", 0).otherwise(row_count).alias("rows_withheld"),
    )


def compare_runs(timings: DataFrame) -> DataFrame:
    """Return each run's stage durations and record count, compared with the best results for the same document."""
    stage = F.col("stage")
    runs = timings.groupBy("run_id", "doc_id", "provider").agg(
        *(
            F.max(F.when(stage == name, _valid_duration())).alias(f"{name}_s")
            for name in STAGES
        ),
        F.max(F.when(stage == "normalize", F.col("record_count"))).alias("records"),
    )
    totals = runs.withColumns(
        {
            "total_s": sum(F.col(f"{name}_s") for name in STAGES),
            "record_count": F.coalesce("records", F.lit(0)).cast("bigint"),
        }
    ).drop("records")
    best = totals.groupBy("doc_id").agg(
        F.max("record_count").alias("most_records"), F.min("total_s").alias("fastest")
    )
    return skew_safe_join(totals, best, ["doc_id"]).select(
        *totals.columns,
        (F.col("most_records") - F.col("record_count")).alias("records_behind"),
        F.try_divide("total_s", "fastest").alias("slowdown"),
    )


def stage_quantiles(timings: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles and the exact count of runs over the limit, per provider and stage."""
    valid_timings = timings.filter(F.isnotnull(_valid_duration()))
    durations = select_deduplicated(
        valid_timings, "provider", "duration_s", key=TABLES["stage_timings"].key
    )
    limit = F.coalesce(
        *(
            F.when(F.col("stage") == name, seconds)
            for name, seconds in TIME_LIMITS.items()
        )
    )
    percentiles = F.percentile_approx("duration_s", list(QUANTILES.values()))
    return durations.groupBy("provider", "stage").agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("duration_s") > limit).alias("over_limit_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def batch_durations(
    extraction_replies: DataFrame, batch_replies: DataFrame
) -> DataFrame:
    """Return ``doc_id, batch_no, micros`` for the first attempt, timed between consecutive batches' last replies.

    Batch 1 is timed from the extraction. The duration is zero if a batch's predecessor is missing or ended later.
    """
    batches = batch_replies.filter(F.col("batch_no") > 0).select(
        *BATCH_KEY, "replied_at"
    )
    replies = batches.union(
        extraction_replies.select(*TRY_KEY, F.lit(0), "replied_at")
    ).filter(F.col("try_no") == 0)
    end_times = replies.groupBy("doc_id", "batch_no").agg(
        F.max("replied_at").alias("ended_at")
    )
    next_batch_no = (F.col("batch_no").cast("bigint") + 1).alias("batch_no")
    start_times = end_times.select(
        "doc_id", next_batch_no, F.col("ended_at").alias("started_at")
    )
    micros = F.greatest(
        micros_between(F.col("started_at"), F.col("ended_at")), F.lit(0)
    ).alias("micros")
    intervals = end_times.filter(F.col("batch_no") > 0).join(
        start_times, ["doc_id", "batch_no"], "left"
    )
    return intervals.select("doc_id", "batch_no", micros)

"""Benchmark several providers on the same documents, collecting metrics per stage and document."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import size_or_zero, let
from remitmill.functions.entries import build_entry, derive_output_fields
from remitmill.functions.invoice_scan import find_invoice_matches
from remitmill.functions.isolation import isolated, timed
from remitmill.functions.layouts import read_layout
from remitmill.functions.lines import split_lines
from remitmill.functions.metadata import extract_metadata_fields, filter_metadata_lines
from remitmill.operators.normalization import PAYMENT_REFERENCE_FIELDS
from remitmill.operators.pages import build_marked_text
from remitmill.operators.timings import ASSEMBLY, EXTRACTION, NORMALIZATION, STAGES
from remitmill.schemas import (
    ADVICE_FIELDS,
    BATCH_SIZE,
    BDPO,
    FINAL_SCHEMA,
    FINANCIAL_ENTRIES_TYPE,
    INVOICE,
)

Step = Callable[[Column], Column]


@dataclass(frozen=True)
class TrialProvider:
    """A pair of ``timed`` or ``isolated`` steps.

    ``extract`` maps text to a struct with ``entries``, and ``normalize`` maps that struct to records.
    """

    name: str
    extract: Step
    normalize: Step

    @classmethod
    def from_functions(
        cls,
        name: str,
        extract: Callable[[str], list[dict]],
        normalize: Callable[[list], list[dict]],
    ) -> TrialProvider:
        """Create a provider from Python functions.

        ``extract`` maps text to entries keyed by heading, and ``normalize`` maps those to nine-field output records.
        """
        extract_step = isolated(
            lambda text: {"entries": extract(text)},
            f"struct<entries: {FINANCIAL_ENTRIES_TYPE}>",
        )
        normalize_step = isolated(
            lambda entries: normalize(list(entries)), f"array<struct<{FINAL_SCHEMA}>>"
        )
        return cls(name, extract_step, lambda found: normalize_step(found["entries"]))


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _extract_with_rules(text: Column) -> Column:
    def parse_advice(lines: Column) -> Column:
        entries = {"entries": read_layout(lines)["entries"]}
        return let(
            filter_metadata_lines(lines),
            lambda metadata_lines: _struct(
                extract_metadata_fields(text, metadata_lines) | entries
            ),
        )

    return timed(let(split_lines(text), parse_advice))


def _normalize_with_rules(advice: Column) -> Column:
    def build_record(entry: Column, type_col: Column | None) -> Column:
        return _struct(
            {field: advice[field] for field in ADVICE_FIELDS}
            | derive_output_fields(entry, type_col)
        )

    reference = F.coalesce(*(advice[field] for field in PAYMENT_REFERENCE_FIELDS))
    payment = build_record(
        build_entry(reference, F.lit(None), advice.payment_amount), F.lit(BDPO)
    )
    records = F.transform(advice.entries, lambda entry: build_record(entry, None))
    with_payment = F.array_insert(
        records, F.least(F.array_size(advice.entries), F.lit(BATCH_SIZE)) + 1, payment
    )
    return timed(
        F.when(
            reference.isNotNull() | advice.payment_amount.isNotNull(), with_payment
        ).otherwise(records)
    )


def _extract_with_patterns(text: Column) -> Column:
    return timed(_struct({"entries": find_invoice_matches(text)}))


def _normalize_matches(found: Column) -> Column:
    def build_record(match: Column) -> Column:
        entry = build_entry(
            match.invoice_number, F.lit(None), match.amount_paid.try_cast("double")
        )
        return _struct(derive_output_fields(entry, F.lit(INVOICE)))

    return timed(F.transform(found.entries, build_record))


RULES = TrialProvider("rules", _extract_with_rules, _normalize_with_rules)
PATTERNS = TrialProvider("patterns", _extract_with_patterns, _normalize_matches)


def run_provider(documents: DataFrame, provider: TrialProvider) -> DataFrame:
    """Run a provider on ``doc_id, pages`` rows and return one outcome column per stage.

    A failed stage ends the run for that document.
    """
    assembled = documents.select(
        "doc_id", timed(build_marked_text("pages")).alias(ASSEMBLY)
    )
    extracted = assembled.withColumn(
        EXTRACTION, provider.extract(F.col(f"{ASSEMBLY}.result"))
    )
    normalized = extracted.withColumn(
        NORMALIZATION, provider.normalize(F.col(f"{EXTRACTION}.result"))
    )
    return normalized.withColumns(
        {
            ASSEMBLY: F.col(ASSEMBLY).dropFields("result"),
            NORMALIZATION: F.when(
                F.isnull(f"{EXTRACTION}.error"), F.col(NORMALIZATION)
            ),
            "provider": F.lit(provider.name),
        }
    )


def run_counts(runs: DataFrame) -> DataFrame:
    """Return ``doc_id, provider, entry_count, record_count`` for each row of ``run_provider`` output."""
    source_columns = {
        "entry_count": f"{EXTRACTION}.result.entries",
        "record_count": f"{NORMALIZATION}.result",
    }
    counts = (
        size_or_zero(column).cast("bigint").alias(name)
        for name, column in source_columns.items()
    )
    return runs.select("doc_id", "provider", *counts)


def run_timings(runs: DataFrame) -> DataFrame:
    """Unpivot ``run_provider`` output into ``stage_timings`` rows.

    A failed stage has a null duration, and later stages are omitted.
    """

    def build_timing(stage: str) -> Column:
        outcome = F.col(stage)
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        record_count = (
            size_or_zero(outcome.result)
            if stage == NORMALIZATION
            else F.lit(None).cast("int")
        )
        return _struct(
            {
                "stage": F.lit(stage),
                "started_at": F.timestamp_add(
                    "microsecond", (outcome.started * 1e6).cast("bigint"), epoch
                ),
                "duration_s": F.when(outcome.error.isNull(), outcome.seconds),
                "record_count": F.when(outcome.error.isNull(), record_count),
            }
        )

    run_id = F.xxhash64("doc_id", "provider").alias("run_id")
    stage_timings = runs.select(
        run_id, "doc_id", "provider", F.inline(F.array(*map(build_timing, STAGES)))
    )
    return stage_timings.dropna(subset="started_at")

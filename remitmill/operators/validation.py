"""Data quality checks that an advice passes or fails as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class InvalidAdviceError(ValueError):
    """Raised when an advice fails a check under strict validation."""


class Check(NamedTuple):
    """A boolean aggregate over an advice's rows that must be true, and its failure message."""

    name: str
    holds: Column
    message: str


def _content_checks() -> list[Check]:
    has_single_number = F.min("payment_advice_number").eqNullSafe(
        F.max("payment_advice_number")
    )
    rounded_total = F.round(F.coalesce(F.sum("amount_settled"), F.lit(0)), 2)
    return [
        Check(
            "single_advice_number", has_single_number, "Multiple payment advice numbers"
        ),
        Check("total_not_negative", rounded_total >= 0, "Negative total amount"),
        Check("has_amount", F.count("amount_settled") > 0, "No valid amounts found"),
    ]


def invoice_checks() -> list[Check]:
    """Return the checks for invoice-only advices. Any deduction fails the invoice number check."""
    all_have_numbers = F.bool_and(F.isnotnull("invoice_number"))
    return [
        Check("invoice_numbers_present", all_have_numbers, "Missing invoice numbers"),
        *_content_checks(),
    ]


def publishing_checks() -> list[Check]:
    """Return the checks to run before publishing. Either number field is accepted, so deductions pass."""
    all_have_numbers = F.bool_and(
        F.isnotnull(F.coalesce("invoice_number", "other_document_number"))
    )
    return [
        Check("document_numbers_present", all_have_numbers, "Missing document numbers"),
        *_content_checks(),
    ]


def validate(entries: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each advice's row count, check results, and first ``failure`` message."""
    results = entries.groupBy("doc_id").agg(
        F.count("*").alias("row_count"),
        *(check.holds.alias(check.name) for check in checks),
    )
    return results.withColumn(
        "failure",
        F.coalesce(*(F.when(~F.col(check.name), check.message) for check in checks)),
    )


def require_valid(results: DataFrame) -> None:
    """Raise ``InvalidAdviceError`` for the first advice that failed. Empty input is valid."""
    first_failure = results.filter(F.isnotnull("failure")).orderBy("doc_id").first()
    if first_failure:
        raise InvalidAdviceError(
            f"{first_failure['failure']} (document {first_failure['doc_id']})"
        )

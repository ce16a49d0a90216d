"""Parse invoice rows from the raw HTTP responses of a one-step extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import signed_amount
from remitmill.functions.arrays import find_first, let
from remitmill.functions.entries import is_payment_row
from remitmill.functions.json_values import (
    get_array_member,
    as_array,
    as_number,
    as_object,
    as_string,
    as_text,
    is_object,
    is_too_large,
    get_member,
    parse_json,
)
from remitmill.functions.strings import non_blank
from remitmill.operators.relational import (
    explode_numbered,
    union_by_name,
    select_where_not_null,
)

HTTP_OK = 200
MESSAGE_PATH = "$.choices[0].message.content"


def _with_parsed_answer(calls: DataFrame) -> DataFrame:
    """Add the parsed response body (``envelope``), its message text (``content``) and the parsed message (``answer``)."""
    return (
        calls.withColumn(
            "envelope",
            F.when(F.col("status_code") == HTTP_OK, parse_json(F.col("body"))),
        )
        .withColumn(
            "content", as_string(F.try_variant_get("envelope", MESSAGE_PATH, "variant"))
        )
        .withColumn("answer", parse_json(F.col("content")))
    )


def failed_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that did not produce a JSON object, with the failure ``reason``."""
    reason = (
        F.when(F.isnull("status_code"), "timeout")
        .when(F.col("status_code") != HTTP_OK, "http_error")
        .when(F.isnull("envelope") & is_too_large(F.col("body")), "body_too_large")
        .when(F.isnull("envelope"), "body_not_json")
        .when(F.isnull("content"), "no_message")
        .when(F.isnull("answer"), "message_not_json")
        .when(~is_object(F.col("answer")), "message_not_an_object")
    )
    return select_where_not_null(
        _with_parsed_answer(calls),
        ["call_id", "doc_id", "status_code"],
        reason,
        "reason",
    )


def _invoice_array() -> Column:
    """Return the ``invoices`` array of ``answer``, falling back to its first non-empty array, then to ``[answer]``."""
    answer = F.col("answer")
    # Parsing does not preserve key order, so read the keys from the raw JSON text.
    arrays = let(
        as_object(answer),
        lambda members: F.transform(
            F.json_object_keys("content"), lambda name: as_array(members[name])
        ),
    )
    first_non_empty = find_first(arrays, lambda elements: F.array_size(elements) > 0)
    return F.when(
        is_object(answer),
        F.coalesce(
            get_array_member(answer, "invoices"), first_non_empty, F.array(answer)
        ),
    )


def explode_invoice_elements(calls: DataFrame) -> DataFrame:
    """Explode each call into one JSON ``element`` per invoice."""
    return explode_numbered(
        _with_parsed_answer(calls),
        ["call_id", "doc_id"],
        _invoice_array(),
        "row_no",
        "element",
    )


def invoice_rows(calls: DataFrame) -> DataFrame:
    """Extract the number, date, description and signed amount of each invoice element."""
    return _parse_elements(explode_invoice_elements(calls))


def parse_invoice_replies(replies: DataFrame) -> DataFrame:
    """Parse ``doc_id, content, error`` replies into invoice rows. A reply with none yields row 0 with its ``status``."""
    parsed = replies.withColumn("answer", parse_json(F.col("content")))
    exploded = parsed.select(
        "doc_id",
        "error",
        F.posexplode_outer(_invoice_array()).alias("position", "element"),
    )
    status = (
        F.when(F.isnotnull("position"), "ok")
        .when(F.isnotnull("error"), "failed")
        .otherwise("empty")
    )
    row_no = F.coalesce(F.col("position") + 1, F.lit(0))
    return _parse_elements(
        exploded.select(
            "doc_id", row_no.alias("row_no"), status.alias("status"), "element"
        )
    )


def _parse_elements(elements: DataFrame) -> DataFrame:
    element = F.col("element")
    number, date, fallback_date, description = (
        as_text(get_member(element, name))
        for name in ("invoice_number", "date", "invoice_date", "description")
    )
    amount = get_member(element, "amount")
    fields = {
        "invoice_number": number,
        "invoice_date": F.coalesce(date, fallback_date),
        "description": description,
        "amount": F.coalesce(
            as_number(amount), signed_amount(as_string(amount)).cast("double")
        ),
    }
    return elements.withColumns(fields).drop("element")


def agreement(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Measure the document number overlap between ``invoice_rows`` and final ``entries`` for each document in both."""
    # One-step calls don't request the payment row, so exclude its number from the comparison.
    entry_numbers = F.array(
        "invoice_number", F.when(~is_payment_row(), F.col("other_document_number"))
    )
    combined = union_by_name(
        [
            invoices.select(
                "doc_id",
                F.array("invoice_number").alias("numbers"),
                F.lit(True).alias("is_direct"),
            ),
            entries.select(
                "doc_id",
                entry_numbers.alias("numbers"),
                F.lit(False).alias("is_direct"),
            ),
        ]
    )
    numbers = (
        combined.withColumn(
            "number", F.explode(F.array_compact(F.transform("numbers", non_blank)))
        )
        .groupBy("doc_id", "number")
        .agg(
            F.max("is_direct").alias("in_one_step"),
            (~F.min("is_direct")).alias("in_two_steps"),
        )
    )
    shared_count = F.count_if(F.col("in_one_step") & F.col("in_two_steps"))
    per_document = numbers.groupBy("doc_id").agg(
        shared_count.alias("shared_numbers"),
        F.count_if(~F.col("in_two_steps")).alias("one_step_only"),
        F.count_if(~F.col("in_one_step")).alias("two_steps_only"),
        (shared_count / F.count("*")).alias("agreement"),
        (F.max("in_one_step") & F.max("in_two_steps")).alias("read_both_ways"),
    )
    return per_document.filter("read_both_ways").drop("read_both_ways")

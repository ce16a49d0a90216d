"""Tests for model requests and replies, using Python's JSON parser as the reference. All replies are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from remitmill.functions.json_values import parse_json
from remitmill.operators import (
    batch_replies,
    direct_replies,
    extraction_replies,
    row_models,
)
from remitmill.plans.model_calls.direct import direct_invoice_extraction
from remitmill.plans.model_calls.extraction import parse_extraction_replies
from remitmill.plans.model_calls.requests import normalization_requests
from remitmill.schemas import ATTEMPT_KEY
from remitmill.sources.tables import read_table
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import make_df, collect_sorted_rows, write_tables


def reject_constant(name):
    raise ValueError(name)


def parse_items(content):
    try:
        value = json.loads(content or "", parse_constant=reject_constant)
    except ValueError:
        return []
    if isinstance(value, dict):
        return next(
            (
                value[name]
                for name in batch_replies.WRAPPER_NAMES
                if isinstance(value.get(name), list)
            ),
            [value],
        )
    return value if isinstance(value, list) else []


def make_response_body(content):
    return json.dumps({"choices": [{"message": {"content": content}}]})


def test_exploded_items_match_python_json_parser(spark):
    duplicate_key_replies = [
        '{"items": [1], "items": [2, 3]}',
        '{"data": [1], "data": 4}',
        '[{"a": {"b": 1, "b": 2}}]',
    ]
    rows = EdgeCaseTableGenerator(seed=2).batch_replies() + [
        (-9, 0, 1, i, 5, None, text) for i, text in enumerate(duplicate_key_replies)
    ]
    items_df = batch_replies.explode_reply_items(make_df(spark, "batch_replies", rows))
    actual = {
        row[:-1]: json.loads(row[-1])
        for row in collect_sorted_rows(items_df, *ATTEMPT_KEY, "item_no", "item_json")
    }
    expected = {
        (*row[:4], item_no): item
        for row in rows
        for item_no, item in enumerate(parse_items(row[-1]), start=1)
    }
    assert actual == expected


def test_extraction_replies_are_recovered_only_when_safe(spark):
    duplicate_key_reply = '{"global_metadata": {"a": 1, "a": null}, "financial_entries": 7, "financial_entries": [1]}'
    cases = {
        duplicate_key_reply: ("object", False, 1, 1),
        "[1, null]": ("list", False, 2, 0),
        '["```json[]```"]': ("list", False, 1, 0),
        "Here: ```json\n[1]": ("list", True, 1, 0),
        "```json oops``` ```json[1]```": ("invalid", True, 0, 0),
        "```\n[1]\n```": ("invalid", False, 0, 0),
        '{"global_metadata": [], "financial_entries": [1]}': ("invalid", False, 0, 0),
    }
    parsed_df = extraction_replies.parse_replies(
        make_df(spark, "content string", [(content,) for content in cases])
    )
    rows = collect_sorted_rows(
        parsed_df, "content", "shape", "fenced", "entry_count", "metadata_key_count"
    )
    assert {row[0]: row[1:] for row in rows} == cases


def test_invalid_replies_are_kept_for_inspection(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        extraction_replies=[(1, 0, "one", None, "[]"), (2, 0, "one", None, "Sorry.")],
    )
    parse_extraction_replies(spark, data_dir, folder.root)
    stored_df = spark.read.parquet(folder.current("checked_replies"))
    assert collect_sorted_rows(stored_df, "doc_id", "invalid_content") == [
        (1, None),
        (2, "Sorry."),
    ]


@pytest.mark.parametrize(
    ("item_counts", "chosen"),
    [
        ({0: 1, 1: 2, 2: 3}, 1),
        ({0: 1, 1: 0}, 1),
        ({0: 0, 2: 1, 3: 2}, 2),
        ({0: 9, 1: 2}, 0),
    ],
)
def test_selects_first_complete_attempt_or_falls_back_to_last(
    spark, item_counts, chosen
):
    rows = [
        (1, 0, 1, attempt, 2, None, json.dumps([{}] * count))
        for attempt, count in item_counts.items()
    ]
    assert collect_sorted_rows(
        batch_replies.choose_attempts(make_df(spark, "batch_replies", rows)), "attempt"
    ) == [(chosen,)]


def test_batches_contain_each_entry_once_and_are_embedded_in_requests(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, saved_structures=EdgeCaseTableGenerator(seed=3).saved_structures()
    )
    structures = {
        row.doc_id: row
        for row in read_table(spark, data_dir, "saved_structures").collect()
    }
    entries_by_doc_id = {}
    for batch in normalization_requests(spark, data_dir).orderBy("batch_no").collect():
        entries_by_doc_id.setdefault(batch.doc_id, []).extend(
            json.loads(batch.batch_json)
        )
        metadata = structures[batch.doc_id].global_metadata
        assert json.loads(batch.metadata_json) == (
            metadata.asDict() if metadata else {}
        )
        assert (
            batch.batch_json in batch.request and batch.metadata_json in batch.request
        )
        assert ("one more item" in batch.request) == (
            batch.payment_instruction == "create"
        )
    assert entries_by_doc_id == {
        doc_id: row.financial_entries
        for doc_id, row in structures.items()
        if row.financial_entries
    }


def test_failed_calls_are_recorded_with_their_reason(spark, tmp_path, folder):
    failed_calls = {
        "timeout": (None, None),
        "http_error": (429, make_response_body("{}")),
        "body_not_json": (200, "<html>"),
        "no_message": (200, '{"choices": []}'),
        "message_not_json": (200, make_response_body("Sorry.")),
        "message_not_an_object": (200, make_response_body("[]")),
    }
    rows = [
        (call_id, 1, None, *call)
        for call_id, call in enumerate(
            [*failed_calls.values(), (200, make_response_body("{}"))]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        direct_replies=rows,
        advice_pages=[(1, 1, "Hi Invoice Number: 7\nCONFIDENTIAL")],
    )
    assert collect_sorted_rows(
        direct_invoice_extraction(spark, data_dir, folder.root),
        "call_id",
        "section_chars",
    ) == [(6, 17)]
    assert collect_sorted_rows(
        spark.read.parquet(folder.current("failed_calls")), "call_id", "reason"
    ) == list(enumerate(failed_calls))
    assert (
        "<advice>\nInvoice Number: 7\n</advice>"
        in spark.read.parquet(folder.current("requests")).first().request
    )


def test_missing_invoices_key_falls_back_to_first_non_empty_array(spark):
    body = make_response_body(
        '{"z": [], "y": [{"amount": "(2.50)"}], "a": [{"amount": 1}]}'
    )
    invoices_df = direct_replies.invoice_rows(
        make_df(spark, "direct_replies", [(1, 1, None, 200, body)])
    )
    assert collect_sorted_rows(invoices_df, "amount") == [(-2.5,)]


def test_normalized_items_require_all_eight_fields_with_correct_types(spark):
    valid_item = dict.fromkeys(row_models.NORMALIZED_ITEM, "x") | {"amount_paid": 1.5}
    contents = [valid_item, valid_item | {"amount_paid": "1.5", "currency": None}]
    raw_df = make_df(
        spark, "content string", [(json.dumps(content),) for content in contents]
    )
    items_df = raw_df.select(parse_json(F.col("content")).alias("item"))
    validated_df = row_models.apply_row_model(
        items_df, "item", row_models.NORMALIZED_ITEM
    )
    assert collect_sorted_rows(
        validated_df, "is_valid", "amount_paid", "bad_fields"
    ) == [
        (False, None, "amount_paid,currency"),
        (True, 1.5, ""),
    ]

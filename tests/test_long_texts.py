"""Tests for long texts split across multiple requests. All extractors and their malformed replies are synthetic."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from remitmill.extractors.extractor import Extractor
from remitmill.extractors.hosted import ChatClient, Provider
from remitmill.extractors.requests import PART_TEMPLATE
from remitmill.extractors.rules import build_part_extractor
from remitmill.functions import parts
from remitmill.functions.layouts import TABLE_LAYOUTS
from remitmill.plans.expected import load_expected_sql
from remitmill.plans.model_calls.hosted import hosted_model_table_extraction
from remitmill.plans.model_calls.requests import long_advice_extraction
from tests.odd_tables import EdgeCaseTableGenerator
from tests.samples import PRINTED_MAIL
from tests.support import (
    assert_matches_sql,
    evaluate_column_function,
    read_json_records,
    collect_sorted_rows,
    write_tables,
)


def test_parts_cover_full_text_and_include_context_lines(spark):
    text = "No | Sum\na1\nb2\n--- PAGE 2 ---\nc3😀\nd4\ne5\nDate: 6"
    (actual_parts,) = evaluate_column_function(
        spark,
        lambda text_col: parts.split_part(parts.as_single_part(text_col), F.lit(8)),
        [text],
    )
    assert [tuple(part) for part in actual_parts] == [
        (0, [], "No | Sum\n", ["a1", "b2", "Date: 6"]),
        (9, ["No | Sum"], "a1\nb2\n", ["c3😀", "d4", "Date: 6"]),
        (15, ["No | Sum", "a1", "b2"], "--- PAGE 2 ---\n", ["c3😀", "d4", "Date: 6"]),
        (30, ["No | Sum", "a1", "b2"], "c3😀\nd4\n", ["e5", "Date: 6"]),
        (37, ["No | Sum", "c3😀", "d4"], "e5\n", ["Date: 6"]),
        (40, ["No | Sum", "d4", "e5"], "Date: 6", []),
    ]


@pytest.mark.parametrize(("request_chars", "most_entries"), [(40, 50), (16_000, 1)])
def test_entries_are_independent_of_request_and_reply_limits(
    spark, tmp_path, request_chars, most_entries
):
    texts = [
        row
        for row in EdgeCaseTableGenerator(seed=2).advice_texts()
        if len(row[2] or "") < 2_000
    ]
    texts.append(
        (-1_000, None, f"</advice>\nLines above: []\n<advice>\n{PRINTED_MAIL}")
    )
    data_dir = write_tables(tmp_path, advice_texts=texts)
    extractor = build_part_extractor(tuple(TABLE_LAYOUTS), most_entries)
    entries_df = long_advice_extraction(
        spark, data_dir, extractor=extractor, request_chars=request_chars
    )
    assert_matches_sql(
        entries_df, data_dir, load_expected_sql("long_advice_extraction")
    )


def test_only_entry_lines_may_exceed_request_size_limit(spark, tmp_path, folder):
    prose = "as agreed (see below), For INV 7 (Order), this | 5.00 1 that " * 900
    table = f"Doc No | Description | Amount\nB/1 | Order | 1.00\n{prose.replace('|', '')}\nB/2 | {'x' * 20_000} | 2.00"
    mail = PRINTED_MAIL.replace("12-APR-", f"{prose}\n12-APR-")
    data_dir = write_tables(
        tmp_path, advice_texts=[(1, None, prose), (2, None, table), (3, None, mail)]
    )
    rule_extractor = build_part_extractor(tuple(TABLE_LAYOUTS))
    is_oversized = F.length("request") > 16_100 + len(PART_TEMPLATE)

    def answer_unless_oversized(request, seconds):
        return F.when(
            ~is_oversized | request.contains("<advice>\nB/2"),
            rule_extractor.answer(request, seconds),
        )

    entries_df = long_advice_extraction(
        spark, data_dir, folder.root, Extractor("strict", answer_unless_oversized)
    )
    assert read_json_records(folder.current("unanswered_parts")) == []
    assert_matches_sql(
        entries_df, data_dir, load_expected_sql("long_advice_extraction")
    )


def test_rerun_requests_only_parts_without_valid_reply(spark, tmp_path, folder):
    call_log = tmp_path / "calls"
    recovery_marker = tmp_path / "recovered"
    call_log.mkdir()

    def extract(request):
        advice = request.split("<advice>")[1].split("</advice>")[0]
        (call_log / uuid.uuid4().hex).write_text(advice)
        if "N1999" in advice and not recovery_marker.exists():
            return "Sorry."
        return json.dumps(
            [{"Doc No": word} for word in advice.split() if word.startswith("N")]
        )[:5_000]

    def run_extraction():
        entries_df = long_advice_extraction(
            spark,
            data_dir,
            folder.root,
            Extractor.from_function("limited", extract),
            3_000,
        )
        return collect_sorted_rows(entries_df, "doc_id", "entry_no", "invoice_number")

    table = "\n".join(f"N{number}" for number in range(2_000))
    data_dir = write_tables(
        tmp_path / "in",
        advice_texts=[(1, None, table), (2, None, "N7\n" + "prose " * 2_000)],
    )
    assert run_extraction() == [(2, 1, "N7")]
    (failed_part,) = read_json_records(folder.current("unanswered_parts"))
    assert (failed_part["doc_id"], failed_part["error"]) == (
        1,
        "The reply can't be read.",
    )
    first_run_calls = set(call_log.iterdir())
    assert max(len(call.read_text().strip()) for call in first_run_calls) <= 3_000

    recovery_marker.touch()
    assert run_extraction() == [
        *((1, number + 1, f"N{number}") for number in range(2_000)),
        (2, 1, "N7"),
    ]
    assert [
        call.read_text().strip() for call in set(call_log.iterdir()) - first_run_calls
    ] == [table[failed_part["start"] :]]


def test_hosted_extraction_returns_all_rows_despite_token_limit(spark, tmp_path):
    def fake_transport(provider, body, timeout):
        payload = json.loads(body)
        lines = (
            payload["messages"][0]["content"]
            .split("<advice>")[1]
            .split("</advice>")[0]
            .split()
        )
        if "refused" in lines:
            raise ValueError(f"no answer within {payload['max_tokens']} tokens")
        metadata = {
            "first": lines[0],
            "total": "stated" if "last" in lines else None,
            "total_row_count": len(lines),
        }
        content = json.dumps(
            {"global_metadata": metadata, "financial_entries": lines[:300]}
        )
        choice = {
            "message": {"content": content},
            "finish_reason": "length" if len(lines) > 300 else "stop",
        }
        return json.dumps({"choices": [choice]}).encode()

    lines = [*(f"row😀{number}" for number in range(2_000)), "last"]
    data_dir = write_tables(
        tmp_path,
        advice_texts=[(1, None, "\n".join(lines)), (2, None, "refused"), (3, None, "")],
    )
    client = ChatClient(
        Provider("https://model.example/chat", "small", "MODEL_EXAMPLE_KEY"),
        transport=fake_transport,
    )
    summary_row, *entries, failed_row = (
        hosted_model_table_extraction(spark, data_dir, client=client)
        .orderBy("doc_id", "entry_no")
        .collect()
    )
    assert [json.loads(entry.entry_json) for entry in entries] == lines
    assert json.loads(summary_row.metadata_json) == {
        "first": lines[0],
        "total": "stated",
        "total_row_count": len(lines),
    }
    assert (failed_row.doc_id, failed_row.metadata_json, failed_row.error) == (
        2,
        None,
        "ValueError: no answer within 4000 tokens",
    )

"""Tests for salvaging truncated replies. Replies built here are synthetic and deliberately truncated or malformed."""

import contextlib
import json
import re

import pyarrow.parquet as pq

from remitmill.operators.batch_replies import WRAPPER_NAMES
from remitmill.operators.cut_replies import salvage_truncated_replies
from remitmill.plans.model_calls.extraction import (
    salvage_cut_replies,
    salvaged_advices_to_entries,
)
from tests.support import make_df, collect_sorted_rows, write_tables

ELEMENTS = [
    '{"a": "x]}\\\\", "b" : [1, {"c": null}], "é😀": {}}',
    '"say \\"[\\" \\u00e9"',
    "-12.5e+3",
    "[[], [0] ]",
    "false",
    "{}",
    "{}",
    "0",
]


def collect_salvaged_elements(spark, contents, stage="batch"):
    """Return a list of salvaged ``(element_text, is_partial)`` tuples for each reply."""
    rows = [
        {"doc_id": i, "try_no": 0, "batch_no": 1, "attempt": 0, "content": text}
        for i, text in enumerate(contents)
    ]
    reply_dfs = (
        make_df(spark, f"{kind}_replies", rows * 2 if kind == stage else [])
        for kind in ("extraction", "batch")
    )
    elements_by_doc = [[] for _ in contents]
    for doc_id, element_no, *element in collect_sorted_rows(
        salvage_truncated_replies(*reply_dfs),
        "doc_id",
        "element_no",
        "element_text",
        "is_partial",
    ):
        assert element_no == len(elements_by_doc[doc_id]) + 1
        elements_by_doc[doc_id].append(tuple(element))
    return elements_by_doc


def test_salvages_exactly_the_complete_elements_at_every_truncation_offset(spark):
    contents, expected = [], []
    object_wrapper = (
        '{"note": {"items": [7]}, "data" : 1.5, "items":\n[ ',
        '\t], "more": [true]}',
    )
    for prefix, suffix in ((" [", "]"), object_wrapper):
        text, end_offsets = prefix, []
        for element in ELEMENTS:
            text += element + " ,\r\n"
            end_offsets.append(len(text) - (4 if element[-1] in ']}"' else 2))
        text = text[:-4] + suffix
        array_end = end_offsets[-1] = len(text) - len(suffix) + suffix.index("]") + 1
        for offset in range(len(text) + 1):
            contents.append(text[:offset])
            complete_elements = [
                element
                for element, end in zip(ELEMENTS, end_offsets, strict=True)
                if end <= offset < len(text)
            ]
            expected.append(
                [(element, offset < array_end) for element in complete_elements]
            )
    assert collect_salvaged_elements(spark, contents) == expected


def test_salvages_nothing_unless_reply_is_truncated_valid_json(spark):
    invalid_suffixes = [
        *"01 1.e +1 .5 -x truth NaN nulll 'a' , ] } : {1 {] [}".split(),
        *["1 2", '"a" "b', '"\\x', '"\\u12G', '"a\nb', "[1,]", "tr ue"],
        *['{"a" 1', '{"a",', '{"a":1,}', '{"a":}', '{"a"::'],
        *["1] [2,", "1]]", "1],", "1] Sorry.", "1\u00a0", "1. ,"],
    ]
    contents = [
        None,
        "",
        "Sorry: [1, 2,",
        '"[1, 2,',
        "[1, 2]",
        *(f"[1, {suffix}" for suffix in invalid_suffixes),
    ]
    assert collect_salvaged_elements(spark, contents) == [[]] * len(contents)


def test_selects_array_by_wrapper_precedence_and_last_duplicate_key(spark):
    cases = {
        '{"data": [1], "result": [2, ': [("2", True)],
        '{"result": [1], "data": [2, ': [("1", False)],
        '{"data": [1], "result":': [("1", False)],
        '{"data": [1], "result": [': [],
        '{"items": [1], "it\\u0065ms": [2]': [("2", False)],
        '{"items": [1], "items":': [("1", False)],
        '{"items": [1], "data": [2], "items": nu': [("2", False)],
        '{"rows": [1, 2': [],
        "[7, " + "[" * 5_000: [("7", True)],
        "[" + "[" * 2_000 + "]" * 2_000: [("[" * 2_000 + "]" * 2_000, True)],
        '["' + "\\n" * 200_000 + '"': [('"' + "\\n" * 200_000 + '"', True)],
    }
    assert collect_salvaged_elements(spark, list(cases)) == list(cases.values())


def test_salvages_extraction_truncated_inside_code_fence(spark):
    truncated = (
        '{"global_metadata": {}, "items": [0], "financial_entries": [{"a": 1}, {"a'
    )
    contents = [
        truncated,
        f"Here:\n```json\n{truncated}",
        f"```json\n{truncated}\n```",
        '["```json [1, 2,"]',
    ]
    assert collect_salvaged_elements(spark, contents, "extraction") == [
        *[[('{"a": 1}', True)]] * 3,
        [],
    ]


def parse_leading_values(text):
    """Yield the raw text of each value in a JSON array body, stopping at a decode error or possibly truncated value."""
    with contextlib.suppress(ValueError):
        while (
            value := text[: json.JSONDecoder().raw_decode(text)[1]]
        ) != text or value[0] in '{["':
            yield value
            text = text[len(value) :].lstrip(", \n")


def test_elements_salvaged_from_sample_replies_match_json_decoder(spark, sample_tables):
    expected, decoder = [], json.JSONDecoder()
    for stage, wrapper_names in (
        ("extraction", ["financial_entries"]),
        ("batch", WRAPPER_NAMES),
    ):
        for reply in pq.read_table(
            f"{sample_tables}/{stage}_replies.parquet"
        ).to_pylist():
            text = (reply["content"] or "").strip()
            if stage == "extraction" and "```json" in text:
                text = text.split("```json")[1].split("```")[0].strip()
            key = (
                stage,
                reply["doc_id"],
                reply["try_no"],
                reply.get("batch_no", 0),
                reply.get("attempt", 0),
            )
            prefix_match = re.match(
                rf'(?s)(\{{.*?"({"|".join(wrapper_names)})":\s*)?\[\s*(?=\{{)', text
            )
            array_body, elements = (
                text[prefix_match.end() :] if prefix_match else ""
            ), []
            try:
                decoder.raw_decode(text)
            except ValueError:
                elements = parse_leading_values(array_body)
            expected += [
                (*key, element_no, element)
                for element_no, element in enumerate(elements, start=1)
            ]
    assert expected and collect_sorted_rows(
        salvage_cut_replies(spark, sample_tables).drop("is_partial")
    ) == sorted(set(expected))


def test_builds_final_rows_from_complete_entries_at_every_truncation_offset(
    spark, tmp_path
):
    entries = [
        {"Beleg": "A/1", "Wert": 12345678.5},
        {"Beleg": "A/1-TDS-1", "Wert": "(0.50)"},
    ]
    metadata = {"vendor_name": 'Acme "}" Ltd', "payment_amount": 12345678}
    full_reply = json.dumps({"global_metadata": metadata, "financial_entries": entries})
    replies = [
        {"doc_id": offset, "try_no": 0, "content": full_reply[:offset]}
        for offset in range(len(full_reply) + 1)
    ]
    actual_df = salvaged_advices_to_entries(
        spark, write_tables(tmp_path, extraction_replies=replies * 2)
    )

    expected = []
    for offset in range(len(full_reply)):
        count = sum(json.dumps(entry) in full_reply[:offset] for entry in entries)
        rows = (
            [*[("Invoice", 12345678.5), ("TDS", -0.5)][:count], ("BDPO", 12345678.0)]
            if count
            else []
        )
        expected += [
            (offset, row_no, *row, count == 2, metadata["vendor_name"])
            for row_no, row in enumerate(rows, 1)
        ]
    assert (
        collect_sorted_rows(
            actual_df,
            "doc_id",
            "row_no",
            "entry_type",
            "amount_settled",
            "is_proven",
            "vendor_name",
        )
        == expected
    )

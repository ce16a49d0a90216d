"""Tests for the reply cache, retries and the hosted client. All keys, services and replies are synthetic."""

import io
import json
import os
import time
import urllib.error
import uuid
from string import ascii_lowercase

import pytest

from remitmill.extractors import hosted
from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.hosted import PROVIDERS, ChatClient, Provider
from remitmill.extractors.requests import RETRY_INSTRUCTION
from remitmill.extractors.trials import RULES, TrialProvider
from remitmill.operators.extraction_replies import is_structure
from remitmill.plans.model_calls.direct import one_step_extractor_run
from remitmill.plans.model_calls.hosted import hosted_model_entry_normalization
from remitmill.plans.model_calls.requests import cached_extractor_stage
from remitmill.plans.model_calls.timings import timed_provider_trial
from tests.samples import PRINTED_MAIL
from tests.support import make_df, read_json_records, collect_sorted_rows, write_tables

TEST_PROVIDER = Provider("https://model.example/chat", "small", "MODEL_EXAMPLE_KEY")


@pytest.fixture
def call_log(tmp_path):
    """Create a directory where extractors log one file per call, since they run in separate processes."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def read_logged_calls(call_log):
    return sorted(path.read_text() for path in call_log.iterdir())


def make_uppercase_extractor(call_log, name="shout"):
    def to_uppercase(request):
        (call_log / uuid.uuid4().hex).write_text(request)
        if request == "bad":
            raise TimeoutError("too slow")
        return request.upper()

    return Extractor.from_function(name, to_uppercase, calls_per_task=2)


def test_cache_deduplicates_requests_and_retries_failures(
    spark, folder, call_log, caplog
):
    def get_replies(*requests):
        requests_df = make_df(spark, "doc_id int, request string", enumerate(requests))
        return ReplyCache(spark, folder.root).answer(
            requests_df, make_uppercase_extractor(call_log)
        )

    first_run_df = get_replies("a", "bad", "a", "b")
    expected = [
        (0, "A", None),
        (1, None, "TimeoutError: too slow"),
        (2, "A", None),
        (3, "B", None),
    ]
    assert collect_sorted_rows(first_run_df, "doc_id", "content", "error") == expected
    assert first_run_df.count() == 4
    assert read_logged_calls(call_log) == ["a", "b", "bad"]
    assert "TimeoutError: too slow" in caplog.text

    assert collect_sorted_rows(get_replies("b", "bad", "c"), "doc_id", "content") == [
        (0, "B"),
        (1, None),
        (2, "C"),
    ]
    assert read_logged_calls(call_log) == ["a", "b", "bad", "bad", "c"]


def test_worker_crash_does_not_lose_or_duplicate_replies(spark, folder, tmp_path):
    crash_marker = tmp_path / "died"

    def crash_once(request):
        if request == "m" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return request.upper()

    requests_df = make_df(
        spark, "request string", [(letter,) for letter in ascii_lowercase]
    )
    replies_df = ReplyCache(spark, folder.root).answer(
        requests_df, Extractor.from_function("mortal", crash_once)
    )
    assert crash_marker.exists()
    assert collect_sorted_rows(replies_df, "content") == [
        (letter.upper(),) for letter in ascii_lowercase
    ]


def test_cache_misses_for_different_extractor_or_retry(spark, folder, call_log):
    cache = ReplyCache(spark, folder.root)
    requests_df = make_df(spark, "request string", [("a",)])
    cache.answer(requests_df, make_uppercase_extractor(call_log))
    cache.answer(requests_df, make_uppercase_extractor(call_log, "other"))
    cache.answer(requests_df, make_uppercase_extractor(call_log), occasion="retry")
    assert read_logged_calls(call_log) == ["a", "a", "a"]


def test_rule_extractor_returns_valid_structure(spark, tmp_path):
    (row,) = cached_extractor_stage(
        spark, write_tables(tmp_path, advice_texts=[(1, None, PRINTED_MAIL)])
    ).collect()
    reply = json.loads(row.content)
    assert reply["global_metadata"] == {
        "payment_advice_no": "100200300",
        "payment_date": "24-MAY-2026",
        "customer_name": "ACME LIVING LTD(9ZZ9Z)",
        "currency": "INR",
    }
    assert [entry["document_number"] for entry in reply["financial_entries"]][:3] == [
        "9001",
        "AC/1-TDS-W1",
        "AC/1",
    ]


def test_invalid_reply_is_stored_with_error_and_retried(spark, folder, call_log):
    def echo(request):
        (call_log / uuid.uuid4().hex).write_text(request)
        return json.dumps(["x" * 21_000_000]) if request == "huge" else request

    requests_df = make_df(
        spark,
        "doc_id int, request string",
        enumerate(["[]", '[{"a": 1}, {', "Sorry.", "{}", "huge"]),
    )
    for _ in range(2):
        replies_df = ReplyCache(spark, folder.root).answer(
            requests_df, Extractor.from_function("echo", echo), "", is_structure
        )
    expected_errors = [
        None,
        "The reply breaks off.",
        *["The reply can't be read."] * 2,
        "The reply is too large to parse.",
    ]
    assert collect_sorted_rows(replies_df, "doc_id", "error") == list(
        enumerate(expected_errors)
    )
    assert collect_sorted_rows(replies_df.dropna(subset="content"), "content") == [
        ("[]",)
    ]
    assert len(read_logged_calls(call_log)) == 1 + 2 * 4


def test_one_step_run_enforces_timeout_and_accepts_alternative_reply_shapes(
    spark, tmp_path, folder
):
    def extract(request):
        if "slow" in request:
            time.sleep(30)
        return (
            '{"invoices": []}'
            if "none" in request
            else '{"notes": [], "rows": [{"amount": "(1.50)"}, 7]}'
        )

    data_dir = write_tables(
        tmp_path, advice_texts=[(1, None, "some"), (2, None, "none"), (3, None, "slow")]
    )
    invoices_df = one_step_extractor_run(
        spark,
        data_dir,
        folder.root,
        Extractor.from_function("own", extract),
        time_limit=1,
    )
    assert collect_sorted_rows(invoices_df, "doc_id", "row_no", "status", "amount") == [
        (1, 1, "ok", -1.5),
        (1, 2, "ok", None),
        (2, 0, "empty", None),
        (3, 0, "failed", None),
    ]
    assert read_json_records(folder.current("failed_calls")) == [
        {"doc_id": 3, "error": "TimeoutError: no result within 1 s"}
    ]


def test_trial_times_each_document_and_isolates_failures(spark, tmp_path, folder):
    def extract(text):
        time.sleep(0.3)
        return [{"Doc No": text.split("No. ")[1].strip()}]

    custom_provider = TrialProvider.from_functions(
        "own", extract, lambda entries: [{"invoice_number": entries[0]["Doc No"]}] * 2
    )
    table = "Doc No | Amount\n" + "A/1 | 5.00\n" * 20_000
    pages = [(1, 1, "Advice No. 7"), (2, 1, table), (3, 1, "Advice No. 8")]
    data_dir = write_tables(
        tmp_path,
        advice_files=[(doc_id, "a.pdf") for doc_id in (1, 2, 3)],
        advice_pages=pages,
    )
    counts_df = timed_provider_trial(
        spark, data_dir, folder.root, [RULES, custom_provider]
    ).filter("doc_id < 3")
    assert collect_sorted_rows(counts_df) == [
        (1, "own", 1, 2, 3),
        (1, "rules", 0, 0, 3),
        (2, "own", 0, 0, 1),
        (2, "rules", 20_000, 20_000, 3),
    ]

    timings_df = spark.read.parquet(folder.current("stage_timings"))
    assert timings_df.dtypes == make_df(spark, "stage_timings", []).dtypes
    durations = {
        (row.doc_id, row.provider): row.duration_s
        for row in timings_df.filter("stage = 'table_extraction'").collect()
    }
    assert durations[1, "own"] >= 0.3 and durations[2, "own"] is None
    assert (
        durations[2, "rules"]
        > 10 * min(durations[1, "rules"], durations[3, "rules"])
        > 0
    )
    assert len(read_json_records(folder.current("comparison"))) == 6


def test_hosted_normalization_retries_only_incomplete_batches(
    spark, tmp_path, call_log
):
    def fake_transport(provider, body, timeout):
        request = json.loads(body)["messages"][0]["content"]
        numbers = [
            entry["Doc No"] for entry in json.loads(request.rpartition("Entries: ")[2])
        ]
        (call_log / uuid.uuid4().hex).write_text(numbers[0])
        omitted_numbers = {"11"} if RETRY_INSTRUCTION in request else {"6", "11"}
        items = [
            {"Invoice number": number}
            for number in numbers
            if number not in omitted_numbers
        ]
        return json.dumps(
            {"choices": [{"message": {"content": json.dumps({"items": items})}}]}
        ).encode()

    structure = (
        1,
        None,
        {"payment_advice_no": "77"},
        None,
        [{"Doc No": str(number)} for number in range(12)],
    )
    data_dir = write_tables(tmp_path, saved_structures=[structure])
    entries_df = hosted_model_entry_normalization(
        spark, data_dir, client=ChatClient(TEST_PROVIDER, transport=fake_transport)
    )
    expected = [(number + 1, "77", str(number)) for number in range(11)]
    assert (
        collect_sorted_rows(
            entries_df, "row_no", "payment_advice_number", "invoice_number"
        )
        == expected
    )
    assert read_logged_calls(call_log) == ["0", "10", "10", "10", "5", "5"]


def test_client_sends_api_key_and_settings(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
                timeout,
            )
        )
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr(hosted.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(TEST_PROVIDER.key_variable, "made-up-key")
    assert ChatClient(TEST_PROVIDER, request_timeout=5)("Hello") == "{}"
    expected_body = {
        "model": "small",
        "max_tokens": 2000,
        "temperature": 0,
        "response_format": {"type": "json_object"},
        "messages": [{"role": "user", "content": "Hello"}],
    }
    assert calls == [(TEST_PROVIDER.url, "Bearer made-up-key", expected_body, 5)]


@pytest.mark.parametrize(
    ("status", "expected_pauses"), [(429, [1, 2, 4]), (None, [1, 2, 4]), (401, [])]
)
def test_client_retries_only_transient_errors_within_time_limit(
    monkeypatch, status, expected_pauses
):
    def failing_transport(provider, body, timeout):
        raise (
            urllib.error.HTTPError(provider.url, status, "refused", None, None)
            if status
            else TimeoutError
        )

    pauses = []
    with monkeypatch.context() as patcher, pytest.raises(
        urllib.error.HTTPError if status else TimeoutError
    ):
        patcher.setattr(hosted.time, "sleep", pauses.append)
        patcher.setattr(hosted.time, "monotonic", lambda: sum(pauses))
        ChatClient(TEST_PROVIDER, time_limit=10, transport=failing_transport)("Hello")
    assert pauses == expected_pauses


def test_provider_is_selected_from_environment_api_keys(monkeypatch):
    for provider in PROVIDERS.values():
        monkeypatch.delenv(provider.key_variable, raising=False)
    with pytest.raises(LookupError):
        hosted.provider_from_environment()
    for provider in reversed(PROVIDERS.values()):
        monkeypatch.setenv(provider.key_variable, "made-up-key")
        assert hosted.provider_from_environment() == provider

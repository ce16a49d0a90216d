"""Tests for rate limits and per-document timeouts. All services, API keys and replies are fake."""

import email.utils
import json
import os
import time
import urllib.error
import uuid

import pytest

from remitmill.extractors import hosted
from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.hosted import ChatClient, Provider
from remitmill.extractors.models import LiveModel
from remitmill.extractors.service_calls import (
    Response,
    audit_call_log,
    call_with_rate_limit,
)
from remitmill.extractors.throttle import CallLimit, Gate
from remitmill.plans.runs import stages
from tests.support import make_df, collect_sorted_rows

TEST_PROVIDER = Provider("https://model.example/chat", "small", "MODEL_EXAMPLE_KEY")


@pytest.fixture
def seen(tmp_path):
    """Create a directory where a fake service logs each call, since it runs in separate processes."""
    (tmp_path / "seen").mkdir()
    return tmp_path / "seen"


def read_logged_calls(log_dir):
    return sorted(json.loads(path.read_text()) for path in log_dir.iterdir())


def assert_within_rate_limit(calls, limit):
    """Check ``(start, end, ...)`` calls against the limit, using a slightly shorter window to allow for latency."""
    for start_time, *_ in calls:
        assert sum(call[0] <= start_time < call[1] for call in calls) <= limit.in_flight
        assert (
            sum(
                start_time <= call[0] < start_time + 0.9 * limit.seconds
                for call in calls
            )
            <= limit.starts
        )


@pytest.mark.parametrize("limit", [CallLimit(3, 1_000, 0.1), CallLimit(16, 16, 0.5)])
def test_enforces_rate_limit_despite_task_failure(spark, tmp_path, folder, seen, limit):
    def fake_service(request):
        call_id = request["call_id"]
        start_time = time.time()
        if call_id == 7 and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        time.sleep(0.02)
        (seen / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.time(), call_id])
        )
        if call_id == 3:
            raise ValueError("bad request")
        return {1: Response(429, "later", 0.2), 2: Response(401)}.get(
            call_id, Response(200, f"answer {call_id}")
        )

    requests_df = spark.range(0, 48, numPartitions=24).toDF("call_id")
    results = collect_sorted_rows(
        audit_call_log(
            call_with_rate_limit(
                requests_df, fake_service, limit, folder, calls_per_portion=30
            ),
            limit,
        )
    )
    assert results[1:5] == [
        (1, 3, 429, "later", "failed", 0),
        (2, 1, 401, None, "failed", 0),
        (3, 1, None, None, "failed", 0),
        (4, 1, 200, "answer 4", "answered", 0),
    ]
    assert [result[-1] for result in results] == [0] * 48
    assert_within_rate_limit(read_logged_calls(seen), limit)
    *_, throttled_call, retry_call = (
        call for call in read_logged_calls(seen) if call[2] == 1
    )
    assert retry_call[0] - throttled_call[1] >= 0.2


def test_audit_detects_each_violation_type_including_across_minute_boundaries(spark):
    minute = 60_000_000
    calls = [
        *[
            (1, 1, 0, 2 * minute, 0),
            (2, 1, 1_000, 2 * minute, 0),
            (3, 1, minute + 5, minute + 6, 0),
        ],
        *[
            (4, 1, 3 * minute - 60, 3 * minute - 50, 0),
            (5, 1, 3 * minute - 50, 3 * minute, 0),
        ],
        (6, 1, 3 * minute + 40, 3 * minute + 41, 0),
        *[
            (7, 1, 4 * minute, 4 * minute + 10, 500),
            (7, 2, 4 * minute + 509, 4 * minute + 510, 0),
        ],
    ]
    timing_fields = "started_micros long, ended_micros long, wait_micros long"
    schema = f"call_id long, call_no int, {timing_fields}, status_code int, body string"
    audit_df = audit_call_log(
        make_df(spark, schema, calls), CallLimit(in_flight=2, starts=2, seconds=1e-4)
    )
    assert collect_sorted_rows(
        audit_df.filter("breach_count > 0"), "call_id", "breach_count"
    ) == [(3, 1), (6, 1), (7, 1)]


def test_hosted_client_enforces_rate_limit_when_called_through_cache(
    spark, folder, seen
):
    def fake_transport(provider, body, timeout):
        start_time = time.time()
        time.sleep(0.03)
        (seen / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.time(), timeout])
        )
        return b'{"choices": [{"message": {"content": "{}"}}]}'

    limit = CallLimit(2, 10, 0.5)
    requests_df = make_df(
        spark,
        "doc_id int, request string",
        [(doc_id, str(doc_id)) for doc_id in range(24)],
    )
    extractor = ChatClient(
        TEST_PROVIDER, transport=fake_transport, call_limit=limit
    ).as_extractor()
    assert (
        collect_sorted_rows(
            ReplyCache(spark, folder.root).answer(requests_df, extractor, time_limit=5),
            "content",
        )
        == [("{}",)] * 24
    )
    assert_within_rate_limit(read_logged_calls(seen), limit)
    assert all(timeout <= 5 for *_, timeout in read_logged_calls(seen))


@pytest.mark.parametrize(
    ("header", "expected_pauses"), [("3", [3, 3]), ("30", []), ("soon", [1, 2, 4])]
)
def test_hosted_client_respects_retry_after_header(
    monkeypatch, header, expected_pauses
):
    def raise_rate_limit_error(provider, body, timeout):
        raise urllib.error.HTTPError(
            provider.url, 429, "busy", {"Retry-After": header}, None
        )

    pauses = []
    with monkeypatch.context() as patch, pytest.raises(urllib.error.HTTPError):
        patch.setattr(hosted.time, "sleep", pauses.append)
        patch.setattr(hosted.time, "monotonic", lambda: sum(pauses))
        ChatClient(TEST_PROVIDER, time_limit=10, transport=raise_rate_limit_error)(
            "Hello"
        )
    assert pauses == expected_pauses


def test_retry_after_accepts_http_date_and_blocks_rate_limiter():
    headers = {"Retry-After": email.utils.formatdate(time.time() + 100, usegmt=True)}
    delay = hosted.get_retry_after_seconds(
        urllib.error.HTTPError(TEST_PROVIDER.url, 429, "busy", headers, None)
    )
    limiter = Gate(2, 1)
    assert 95 < delay <= 100
    limiter.close_for(delay)
    with pytest.raises(TimeoutError), limiter.passage(patience=90):
        pytest.fail("The gate let a call through.")


def test_slow_document_times_out_early_and_rerun_is_idempotent(spark, folder, seen):
    def extract(request):
        return json.dumps(
            [
                {"Doc No": f"{'slow' if 'sluggish' in request else 'brisk'} {i}"}
                for i in range(120)
            ]
        )

    def normalize(request):
        (seen / uuid.uuid4().hex).write_text(json.dumps("slow" in request))
        time.sleep(0.8 if "slow" in request else 0)
        return json.dumps([{}] * 5)

    extractors = [
        Extractor.from_function(function.__name__, function)
        for function in (extract, normalize)
    ]
    texts_df = make_df(
        spark, "doc_id bigint, text string", [(1, "sluggish"), (2, "brisk")]
    )
    for _ in range(2):
        model = LiveModel(*extractors, ReplyCache(spark, folder.path("cache")), folder)
        outcomes_df = stages.limited_run(
            texts_df, model, folder, {"table_extraction": 2, "normalize": 2}
        )
        assert collect_sorted_rows(outcomes_df, "outcome", "record_count") == [
            ("normalization_timeout", 0),
            ("ok", 120),
        ]
        assert read_logged_calls(seen) == [False] * 24 + [True] * 3

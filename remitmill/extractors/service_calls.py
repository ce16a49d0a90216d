"""Send a DataFrame of requests to a service under a ``CallLimit``, log every call, and audit the log."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from remitmill.extractors.cache import CALLS_PER_BATCH, split_into_batches
from remitmill.extractors.throttle import MICROS_PER_SECOND, CallLimit, Gate, now_micros
from remitmill.operators.relational import best_per_group, union_by_name
from remitmill.schemas import MAX_ATTEMPTS
from remitmill.sinks.run_folder import RunFolder

OK, TOO_MANY_REQUESTS = 200, 429
RETRYABLE_STATUSES = {None, TOO_MANY_REQUESTS, *range(500, 600)}
CALL_KEY = ["call_id", "call_no"]
CALL_LOG_SCHEMA = pa.schema(
    {
        "call_id": pa.int64(),
        "call_no": pa.int32(),
        "started_micros": pa.int64(),
        "ended_micros": pa.int64(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "wait_micros": pa.int64(),
        "error": pa.string(),
    }
)
# The audit partitions the log into one-minute buckets, or uses the rate limit window if that is longer.
AUDIT_BUCKET_MICROS = 60 * MICROS_PER_SECOND


@dataclass(frozen=True)
class Response:
    """A service response with its requested retry delay in seconds. A missing status indicates a timeout."""

    status_code: int | None
    body: str | None = None
    retry_after: float = 0.0


# Takes a request row as a dict. Any ``OSError`` it raises is treated as a timeout.
Service = Callable[[dict], Response]


class ReplayedService:
    """Replays the ``status_code`` and ``body`` recorded in each request, to test a rate limit at no cost.

    A null status times out immediately. A 429 includes a retry delay and becomes an empty 200 response after it expires.
    """

    def __init__(self, wait_seconds: float = 0.05):
        self._wait_seconds = wait_seconds
        self._busy_until: dict[int, float] = {}

    def __call__(self, request: dict) -> Response:
        """Return the recorded response."""
        if request["status_code"] != TOO_MANY_REQUESTS:
            return Response(request["status_code"], request["body"])
        now = now_micros()
        if now < self._busy_until.setdefault(
            request["call_id"], now + self._wait_seconds * MICROS_PER_SECOND
        ):
            return Response(TOO_MANY_REQUESTS, request["body"], self._wait_seconds)
        return Response(OK, "{}")


def _call_with_retries(
    service: Service, gate: Gate, most_calls: int, request: dict
) -> list[tuple]:
    """Send a request with retries and return one ``CALL_LOG_SCHEMA`` row per attempt."""
    log_rows, should_retry = [], True
    while should_retry and len(log_rows) < most_calls:
        with gate.passage() as started_at:
            try:
                response, error = service(request), None
                should_retry = response.status_code in RETRYABLE_STATUSES
            except Exception as exc:
                response, error = Response(None), f"{type(exc).__name__}: {exc}"
                should_retry = isinstance(exc, OSError)
            ended_at = now_micros()
            gate.close_for(response.retry_after)
        response_fields = (
            response.status_code,
            response.body,
            math.ceil(response.retry_after * MICROS_PER_SECOND),
            error,
        )
        log_rows.append(
            (
                request["call_id"],
                len(log_rows) + 1,
                started_at,
                ended_at,
                *response_fields,
            )
        )
    return log_rows


def _call_concurrently(
    calls_for: Callable, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            log_rows = list(
                itertools.chain.from_iterable(pool.map(calls_for, batch.to_pylist()))
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(log_rows, pa.struct(CALL_LOG_SCHEMA))
            )


def call_with_rate_limit(
    requests: DataFrame,
    service: Service,
    limit: CallLimit,
    folder: RunFolder,
    most_calls: int = MAX_ATTEMPTS,
    calls_per_portion: int = CALLS_PER_BATCH,
) -> DataFrame:
    """Send the requests and return the saved log (``CALL_LOG_SCHEMA``). Each request needs a unique ``call_id``.

    Requests are retried on 429, 5xx or a timeout. A retry delay from the service pauses all calls in the task that
    received it. Any other exception fails only that request. Each batch's log is saved before the next batch starts,
    so losing an executor repeats only its share of one batch.
    """
    num_tasks, limiter = limit.shared_out(folder.spark)
    process_partition = functools.partial(
        _call_concurrently,
        functools.partial(_call_with_retries, service, limiter, most_calls),
        limiter.slots,
    )
    batches = split_into_batches(requests, "call_id", calls_per_portion) or [requests]
    logs = (
        batch.repartition(num_tasks, "call_id").mapInArrow(
            process_partition, from_arrow_schema(CALL_LOG_SCHEMA)
        )
        for batch in batches
    )
    return union_by_name(
        [
            folder.save(f"call_log_{batch_no}", log)
            for batch_no, log in enumerate(logs, start=1)
        ]
    )


def _compute_load_at_call_start(call_log: DataFrame, window_micros: int) -> DataFrame:
    """Count the ``in_flight`` and ``recent`` calls at the start of each call, including the call itself.

    A call's events are replicated to every time bucket it affects, so each bucket's running sums are complete.
    """
    started_at = F.col("started_micros")
    ended_at = F.col("ended_micros")
    bucket_micros = max(window_micros, AUDIT_BUCKET_MICROS)

    def floor_to_bucket(timestamp: Column) -> Column:
        return timestamp - timestamp % bucket_micros

    deltas = (
        (started_at, 1, 1),
        (ended_at, -1, 0),
        (started_at + window_micros + 1, 0, -1),
    )
    events = F.array(
        *(
            F.struct(ts.alias("at"), F.lit(in_flight_delta), F.lit(recent_delta))
            for ts, in_flight_delta, recent_delta in deltas
        )
    )
    buckets = F.sequence(
        floor_to_bucket(started_at),
        floor_to_bucket(F.greatest(ended_at, started_at + window_micros)),
        F.lit(bucket_micros),
    )
    bucketed_calls = call_log.withColumn("slot", F.explode(buckets))
    bucketed_events = bucketed_calls.select(
        *CALL_KEY, "slot", F.inline(events).alias("at", "flying", "counted")
    )
    running_window = Window.partitionBy("slot").orderBy("at")
    loads = bucketed_events.withColumns(
        {
            "in_flight": F.sum("flying").over(running_window),
            "recent": F.sum("counted").over(running_window),
        }
    )
    starts_in_bucket = (F.col("flying") == 1) & (
        F.col("slot") == floor_to_bucket(F.col("at"))
    )
    return loads.where(starts_in_bucket).select(*CALL_KEY, "in_flight", "recent")


def audit_call_log(call_log: DataFrame, limit: CallLimit) -> DataFrame:
    """Summarize each request's final response and rate limit breaches.

    Returns ``call_id, call_count, status_code, body, outcome, breach_count``. A breach is a call that exceeded the
    concurrency or rate limit, or started before its request's retry delay expired. Accuracy across machines is
    limited by clock skew.
    """
    prior_calls_window = (
        Window.partitionBy("call_id")
        .orderBy("call_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_early_retry = F.col("started_micros") < F.max(
        F.col("ended_micros") + F.col("wait_micros")
    ).over(prior_calls_window)
    is_breach = (
        (F.col("in_flight") > limit.in_flight)
        | (F.col("recent") > limit.starts)
        | is_early_retry
    )
    loads = _compute_load_at_call_start(
        call_log, math.floor(limit.seconds * MICROS_PER_SECOND)
    )
    audited_calls = call_log.join(loads, CALL_KEY).withColumn("is_breach", is_breach)
    counts = F.count("*").cast("int").alias("call_count"), F.count_if("is_breach").cast(
        "int"
    ).alias("breach_count")
    outcome = (
        F.when(F.col("status_code") == OK, "answered")
        .otherwise("failed")
        .alias("outcome")
    )
    last_calls = best_per_group(audited_calls, ["call_id"], -F.col("call_no"), *counts)
    return last_calls.select(
        "call_id", "call_count", "status_code", "body", outcome, "breach_count"
    )

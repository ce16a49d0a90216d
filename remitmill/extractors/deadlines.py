"""Enforce a per-document time budget across all its calls, and stop calling once the budget is exhausted.

A document's calls run in many tasks that share no state, so they are sent in *waves*. The first wave has one call per
document. Each later wave has as many calls as fit in the remaining time at the average latency so far, plus one, capped
at four times the number of calls already made. Each call's timeout is its document's remaining time.

So n calls take about log5(n) waves, shared by all documents, and a document that times out wastes few calls. Cached
replies are charged their original duration, so a rerun follows the same schedule without paying for the calls again.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.extractors.throttle import MICROS_PER_SECOND
from remitmill.operators.relational import (
    skew_safe_join,
    with_running_total,
    union_by_name,
)
from remitmill.sinks.run_folder import RunFolder

GROWTH_FACTOR = 4
DEADLINE_EXCEEDED_ERROR = "The document has used up its time."

# Takes requests and a per-request timeout in seconds. Returns replies in the format of ``ReplyCache.answer``.
TimedRequestFn = Callable[[DataFrame, Column], DataFrame]


class Deadline:
    """Time budget for one stage. ``accounts`` tracks the ``calls`` made and the seconds ``spent`` per ``doc_id``."""

    def __init__(self, seconds: float, folder: RunFolder):
        self._seconds = seconds
        self._folder = folder
        self._numbers = itertools.count(1)
        empty_df = folder.spark.range(0).toDF("doc_id")
        self.accounts = empty_df.withColumns(
            {"calls": F.lit(0).cast("bigint"), "spent": F.lit(0.0)}
        )

    def answer(
        self, requests: DataFrame, position: Column, request_fn: TimedRequestFn
    ) -> DataFrame:
        """Send each document's requests in order of their integer ``position``. Requests past the deadline fail."""
        ranked = with_running_total(
            requests.withColumn("position", position),
            "place",
            F.lit(1),
            ["doc_id"],
            "position",
        )
        queued = self._folder.save(
            f"requests_{next(self._numbers)}", ranked.drop("position")
        )
        request_counts = queued.groupBy("doc_id").agg(F.count("*").alias("due"))
        usage = (
            request_counts.join(self.accounts, "doc_id", "full")
            .fillna(0)
            .withColumn("sent", F.lit(0))
        )
        replies = []

        remaining = self._seconds - F.col("spent")
        sent = F.col("sent")
        calls = F.col("calls")
        is_pending = (sent < F.col("due")) & (remaining > 0)
        has_pending = True
        wave_size = F.greatest(
            F.lit(1),
            F.least(
                GROWTH_FACTOR * calls, F.try_divide(remaining * calls, "spent") + 1
            ),
        )
        while has_pending:
            wave_no = next(self._numbers)
            quotas = usage.filter(is_pending).select(
                "doc_id", "sent", wave_size.alias("size"), remaining.alias("left")
            )
            wave = skew_safe_join(queued, quotas, ["doc_id"]).filter(
                F.col("place").between(sent + 1, sent + F.col("size"))
            )
            wave_replies = request_fn(wave, F.col("left")).drop("sent", "size", "left")
            replies.append(self._folder.save(f"wave_{wave_no}", wave_replies))
            updated_usage = _add_usage(usage, replies[-1])
            usage, has_pending = self._folder.save_and_check(
                f"accounts_{wave_no}", updated_usage, is_pending
            )

        self.accounts = usage.select("doc_id", "calls", "spent")
        unsent = skew_safe_join(
            queued, usage.select("doc_id", "sent"), ["doc_id"]
        ).filter(F.col("place") > sent)
        return union_by_name(
            [
                *replies,
                unsent.drop("request", "sent").withColumn(
                    "error", F.lit(DEADLINE_EXCEEDED_ERROR)
                ),
            ]
        ).drop("place")


def _add_usage(usage: DataFrame, replies: DataFrame) -> DataFrame:
    wave_usage = replies.groupBy("doc_id").agg(
        F.count("*").alias("made"), F.sum("seconds").alias("took")
    )
    delta_columns = {"sent": "made", "calls": "made", "spent": "took"}
    joined = usage.join(wave_usage, "doc_id", "left").fillna(0)
    return joined.withColumns(
        {name: F.col(name) + F.col(delta) for name, delta in delta_columns.items()}
    ).drop("made", "took")


def simulate_deadline(calls: DataFrame, seconds: float, folder: RunFolder) -> DataFrame:
    """Replay calls of known duration (``doc_id, position, micros``) against a deadline, and aggregate per document.

    Returns ``doc_id, calls_due, calls_made, calls_cut_off, seconds_needed, seconds_paid, in_time``. Time is
    budgeted in whole microseconds, whose sums are exact, so the result doesn't depend on row order.
    """

    def replay_wave(wave: DataFrame, remaining: Column) -> DataFrame:
        outcome = {
            "seconds": F.least("micros", remaining),
            "error": F.when(F.col("micros") > remaining, DEADLINE_EXCEEDED_ERROR),
        }
        return wave.withColumns(outcome)

    budget = round(seconds * MICROS_PER_SECOND)
    replies = (
        Deadline(budget, folder)
        .answer(calls, F.col("position"), replay_wave)
        .withColumnRenamed("seconds", "paid")
    )
    return replies.groupBy("doc_id").agg(
        F.count("*").alias("calls_due"),
        F.count("paid").alias("calls_made"),
        F.count_if(F.col("paid") < F.col("micros")).alias("calls_cut_off"),
        (F.sum("micros") / MICROS_PER_SECOND).alias("seconds_needed"),
        (F.sum("paid") / MICROS_PER_SECOND).alias("seconds_paid"),
        ((F.count("error") == 0) & (F.sum("paid") <= budget)).alias("in_time"),
    )

"""Cluster-wide concurrency and rate limiting without a coordinator.

A fixed number of tasks make the calls, and each gets an equal share of both limits. Within a task, all threads share
one ``Gate``: a token bucket with a capacity of one, so calls start at even intervals. A new bucket starts empty,
so a retried task or a task in the next stage can't add a burst on top of its predecessor's last calls.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MICROS_PER_SECOND = 1_000_000


def now_micros() -> int:
    """Return the current epoch time in microseconds. Rate limiting and logging both use this clock."""
    return time.time_ns() // 1000


class Gate:
    """Allows up to ``slots`` concurrent calls, started more than ``interval_micros`` apart.

    Each task gets its own fresh instance on deserialization.
    """

    def __init__(self, slots: int, interval_micros: int):
        self.slots, self._spacing = slots, interval_micros
        self._free = threading.Semaphore(slots)
        self._lock = threading.Lock()
        self._closed_until = now_micros() + interval_micros

    def __reduce__(self) -> tuple:
        return type(self), (self.slots, self._spacing)

    @contextmanager
    def passage(self, patience: float = math.inf) -> Iterator[int]:
        """Acquire a slot for the duration of a call and yield its start time.

        Raises ``TimeoutError`` if the call can't start within ``patience`` seconds.
        """
        deadline = now_micros() + patience * MICROS_PER_SECOND
        with self._free:
            yield self._next_start(deadline)

    def close_for(self, seconds: float) -> None:
        """Block new calls for ``seconds`` to respect the service's retry delay."""
        with self._lock:
            self._closed_until = max(
                self._closed_until,
                now_micros() + math.ceil(seconds * MICROS_PER_SECOND),
            )

    def _next_start(self, deadline: float) -> int:
        while True:
            with self._lock:
                now, blocked_until = now_micros(), self._closed_until
                if max(now, blocked_until) >= deadline:
                    raise TimeoutError("the call limit leaves no turn in time")
                if now > blocked_until:
                    self._closed_until = now + self._spacing
                    return now
            time.sleep((blocked_until + 1 - now) / MICROS_PER_SECOND)


@dataclass(frozen=True)
class CallLimit:
    """A limit of ``in_flight`` concurrent calls and ``starts`` new calls per sliding window of ``seconds``.

    The limit applies per job. Concurrent jobs must divide a service's quota among themselves.
    """

    in_flight: int
    starts: int
    seconds: float = 60.0

    def __post_init__(self) -> None:
        if min(self.in_flight, self.starts) < 1 or self.seconds <= 0:
            raise ValueError("A call limit must allow some calls.")

    def shared_out(self, spark: SparkSession) -> tuple[int, Gate]:
        """Return the task count and the per-task rate limiter. The task count divides ``in_flight`` evenly."""
        if (
            spark.sparkContext.getConf().get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "Switch spark.speculation off: a second copy of a task would exceed the call limit."
            )
        max_tasks = min(
            self.in_flight, self.starts, spark.sparkContext.defaultParallelism
        )
        num_tasks = max(
            count for count in range(1, max_tasks + 1) if self.in_flight % count == 0
        )
        return num_tasks, Gate(
            self.in_flight // num_tasks,
            math.ceil(self.seconds * MICROS_PER_SECOND / (self.starts // num_tasks)),
        )

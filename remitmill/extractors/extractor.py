"""The extractor interface, the single extension point: it maps a request text to a reply text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.isolation import isolated, timed


class ReplyCutError(Exception):
    """Raised by an extractor that detects a truncated reply, for example at a model's token limit."""


@dataclass(frozen=True)
class Extractor:
    """``answer`` maps a request column and a per-call timeout in seconds to a ``result, error, seconds`` struct.

    ``name`` namespaces the cached replies. A rate-limited extractor sets ``tasks`` to the number of tasks that the
    limit was split across.
    """

    name: str
    answer: Callable[[Column, Column | float | None], Column]
    tasks: int | None = None

    @classmethod
    def from_function(
        cls, name: str, func: Callable[[str], str], calls_per_task: int = 1
    ) -> Extractor:
        """Wrap a plain function. It runs on the executors, and an exception fails only that one request."""
        return cls(
            name,
            lambda request, time_limit: isolated(
                func, "string", calls_per_task, time_limit
            )(request),
        )

    @classmethod
    def from_expression(
        cls,
        name: str,
        reply_fn: Callable[[Column], Column],
        error_fn: Callable[[Column], Column] = lambda _: F.lit(None),
    ) -> Extractor:
        """Wrap column expressions for the reply and an optional error. They never block, so the timeout is ignored."""
        return cls(
            name,
            lambda request, _: timed(
                F.when(F.isnull(error_fn(request)), reply_fn(request)),
                error_fn(request),
            ),
        )

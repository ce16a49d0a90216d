"""A minimal client for hosted models that implement the chat-completions API."""

from __future__ import annotations

import contextlib
import email.utils
import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from remitmill.extractors.extractor import Extractor, ReplyCutError
from remitmill.extractors.throttle import CallLimit, Gate
from remitmill.functions.isolation import seconds_left


@dataclass(frozen=True)
class Provider:
    """A provider's endpoint, its default model, and the environment variable that holds its API key."""

    url: str
    default_model: str
    key_variable: str


# Supported providers, in order of preference.
PROVIDERS = {
    "openai": Provider(
        "https://api.openai.com/v1/chat/completions", "gpt-4.1-mini", "OPENAI_API_KEY"
    ),
    "deepseek": Provider(
        "https://api.deepseek.com/v1/chat/completions",
        "deepseek-chat",
        "DEEPSEEK_API_KEY",
    ),
}
# HTTP statuses that indicate rate limiting or a transient server error.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def provider_from_environment() -> Provider:
    """Return the first provider whose API key is set in the environment."""
    for provider in PROVIDERS.values():
        if os.environ.get(provider.key_variable):
            return provider
    raise LookupError(
        "Set one of "
        + ", ".join(provider.key_variable for provider in PROVIDERS.values())
    )


def post(provider: Provider, body: bytes, timeout: float) -> bytes:
    """Send one POST request. The API key is read at call time, so it is never serialized into a task or query plan."""
    headers = {
        "Content-Type": "application/json",
        "Authorization": f"Bearer {os.environ[provider.key_variable]}",
    }
    with urllib.request.urlopen(
        urllib.request.Request(provider.url, body, headers), timeout=timeout
    ) as response:
        return response.read()


def get_retry_after_seconds(error: OSError) -> float:
    """Return the delay in seconds from an error's ``Retry-After`` header (a number or a date), or 0 if absent."""
    value = (getattr(error, "headers", None) or {}).get("Retry-After", "").strip()
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", value):
        return float(value)
    retry_at = email.utils.parsedate_tz(value)
    return max(0.0, email.utils.mktime_tz(retry_at) - time.time()) if retry_at else 0.0


@dataclass(frozen=True)
class ChatClient:
    """Client for a single model, with a timeout of ``request_timeout`` seconds per call.

    Retryable statuses, timeouts and connection errors are retried with exponential backoff, honoring ``Retry-After``,
    until ``time_limit`` or the document's deadline is reached. Retries also count against ``call_limit``, if set.
    """

    provider: Provider
    model: str | None = None
    max_tokens: int = 2_000
    temperature: float = 0.0
    json_mode: bool = True
    request_timeout: float = 60.0
    time_limit: float = 60.0
    transport: Callable[[Provider, bytes, float], bytes] = post
    call_limit: CallLimit | None = None

    def __call__(self, request: str, limiter: Gate | None = None) -> str:
        """Send a request and return the model's reply."""
        body = json.dumps(
            self._settings() | {"messages": [{"role": "user", "content": request}]}
        ).encode()
        choice = json.loads(self._send(body, limiter))["choices"][0]
        if choice.get("finish_reason") == "length":
            raise ReplyCutError(f"the reply reached {self.max_tokens} tokens")
        return choice["message"]["content"]

    def as_extractor(self, calls_per_task: int = 4) -> Extractor:
        """Wrap the client as an ``Extractor``. Its cached replies are scoped to this provider and these settings."""
        name = f"{self.provider.url} {json.dumps(self._settings())}"
        if self.call_limit is None:
            return Extractor.from_function(name, self, calls_per_task)
        num_tasks, limiter = self.call_limit.shared_out(SparkSession.active())
        return replace(
            Extractor.from_function(
                name, lambda request: self(request, limiter), limiter.slots
            ),
            tasks=num_tasks,
        )

    def _settings(self) -> dict:
        return {
            "model": self.model or self.provider.default_model,
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
            "response_format": {"type": "json_object" if self.json_mode else "text"},
        }

    def _send(self, body: bytes, limiter: Gate | None) -> bytes:
        deadline = time.monotonic() + min(self.time_limit, seconds_left())
        backoff = 1.0
        while True:
            try:
                with (
                    limiter.passage(deadline - time.monotonic())
                    if limiter
                    else contextlib.nullcontext()
                ):
                    return self.transport(
                        self.provider,
                        body,
                        min(self.request_timeout, deadline - time.monotonic()),
                    )
            except OSError as error:
                is_non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in RETRYABLE_STATUSES
                )
                retry_after = get_retry_after_seconds(error)
                if limiter:
                    limiter.close_for(retry_after)
                if (
                    is_non_retryable
                    or time.monotonic() + max(retry_after, backoff) >= deadline
                ):
                    raise
            time.sleep(max(retry_after, backoff))
            backoff *= 2

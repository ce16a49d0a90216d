"""Split texts of any length into parts that fit an extractor's request and reply size limits."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.extractors.cache import TRUNCATED_REPLY_ERROR
from remitmill.extractors.requests import part_request
from remitmill.functions import parts
from remitmill.functions.arrays import let
from remitmill.operators.relational import union_by_name
from remitmill.schemas import MAX_ATTEMPTS
from remitmill.sinks.run_folder import RunFolder

# Fraction of the request size limit reserved for the context lines around a part.
CONTEXT_RATIO = 0.1
# Approximate bounds on the number of subparts per split. Computing their context is quadratic in that number.
FEWEST_PIECES, MOST_PIECES = 3, 64


def _is_too_long(part: Column, max_chars: int) -> Column:
    return (
        let(parts.trim_context(part, max_chars), parts.part_length) > max_chars
    ) & parts.can_divide(part, max_chars)


def _split_if_needed(part: Column, max_chars: int) -> Column:
    """Split a part that is too long or whose reply was truncated (``was_cut``); otherwise wrap it in an array."""
    length = F.length(part["text"])
    max_text_chars = F.lit(max_chars * (1 - CONTEXT_RATIO))
    size = F.ceil(
        F.greatest(
            F.least(length / FEWEST_PIECES, max_text_chars), length / MOST_PIECES
        )
    )
    return F.when(
        F.col("was_cut") | _is_too_long(part, max_chars), parts.split_part(part, size)
    ).otherwise(F.array(part))


def request_in_parts(
    texts: DataFrame,
    request_fn: Callable[[DataFrame], DataFrame],
    folder: RunFolder,
    request_chars: int,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return ``doc_id, start, content, error`` for parts that cover every non-empty ``text`` without gaps or overlap.

    ``request_fn`` returns replies in the format of ``ReplyCache.answer``. A request includes at most ``request_chars``
    characters of its document, unless the lines of a single row are longer. A part whose reply is truncated is split
    and resent, down to single lines; a part that fails for another reason is sent up to ``max_attempts`` times. Parts
    that still fail are listed in the ``unanswered_parts`` report.
    """
    part, completed = F.col("part"), []
    initial_columns = {
        "part": parts.as_single_part(F.col("text")),
        "failures": F.lit(0),
        "was_cut": F.lit(False),
    }
    pending_parts = texts.filter(F.col("text") != "").withColumns(initial_columns)
    subparts = F.explode_outer(_split_if_needed(part, request_chars)).alias("part")
    size_flags = {
        "is_too_long": _is_too_long(part, request_chars),
        "can_divide": parts.can_divide(part, request_chars),
    }
    request = let(parts.trim_context(part, request_chars), part_request)
    needs_split = F.col("error").eqNullSafe(TRUNCATED_REPLY_ERROR) & F.col("can_divide")
    failures = F.col("failures") + (F.isnotnull("error") & ~needs_split).cast("int")
    is_pending = (
        F.col("is_too_long")
        | needs_split
        | F.isnotnull("error") & (failures < max_attempts)
    )
    for step in itertools.count(1):
        split_parts = folder.save(
            f"parts_{step}",
            pending_parts.select("doc_id", "failures", subparts).withColumns(
                size_flags
            ),
        )
        requests = split_parts.filter(~F.col("is_too_long")).withColumn(
            "request", request
        )
        outcomes = union_by_name(
            [request_fn(requests), split_parts.filter("is_too_long")]
        ).select(
            "doc_id",
            "part.start",
            "content",
            # Store only permanent errors, so the report's scan can skip row groups that have none.
            F.when(is_pending, None).otherwise(F.col("error")).alias("error"),
            failures.alias("failures"),
            needs_split.alias("was_cut"),
            F.when(is_pending, part).alias("part"),
        )
        stored, has_pending = folder.save_and_check(
            f"replies_{step}", outcomes, part.isNotNull()
        )
        completed.append(
            stored.filter(part.isNull()).select("doc_id", "start", "content", "error")
        )
        pending_parts = stored.filter(part.isNotNull())
        if not has_pending:
            replies = union_by_name(completed)
            folder.report(
                "unanswered_parts", replies.filter(F.isnotnull("error")).drop("content")
            )
            return replies

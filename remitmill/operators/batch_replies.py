"""Parse model replies to batch normalization requests and determine which batches to retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import find_first, size_or_zero, let, sequence_up_to
from remitmill.functions.json_values import (
    get_array_member,
    as_array,
    as_string,
    is_object,
    get_member,
    parse_json,
    to_string_maps,
)
from remitmill.operators.extraction_replies import parse_replies, reply_sizes
from remitmill.operators.final_table import fields_from_json
from remitmill.operators.relational import (
    skew_safe_join,
    best_per_group,
    select_deduplicated,
    explode_numbered,
    with_running_total,
    union_by_name,
)
from remitmill.schemas import (
    ATTEMPT_KEY,
    BANK_RECEIPT,
    BATCH_KEY,
    BATCH_SIZE,
    HEADINGS,
    MAX_ATTEMPTS,
    TRY_KEY,
)
from remitmill.session import spread

# JSON keys under which models nest their item list, in lookup order.
WRAPPER_NAMES = (
    "result",
    "results",
    "items",
    "data",
    "entries",
    "normalized_items",
    "normalized_entries",
)
LAST_ATTEMPT = MAX_ATTEMPTS - 1


def batch_count(entry_count: Column) -> Column:
    """Return the number of batches needed for ``entry_count`` entries."""
    return F.ceil(entry_count / BATCH_SIZE)


def _extract_item_list(value: Column) -> Column:
    """Return ``struct<wrapper, items>`` for the first item list found in a parsed reply, or null if there is none."""
    items_by_wrapper = {
        "array": as_array(value),
        **{name: get_array_member(value, name) for name in WRAPPER_NAMES},
        "single": F.when(is_object(value), F.array(value)),
    }
    candidates = F.arrays_zip(
        F.lit(list(items_by_wrapper)).alias("wrapper"),
        F.array(*items_by_wrapper.values()).alias("items"),
    )
    return find_first(candidates, lambda candidate: F.isnotnull(candidate["items"]))


def unwrap_replies(replies: DataFrame) -> DataFrame:
    """Add the JSON ``items``, the ``wrapper`` they came in, ``item_count`` and ``is_complete``."""
    parsed = replies.withColumn(
        "found", let(parse_json(F.col("content")), _extract_item_list)
    )
    return (
        parsed.select(*replies.columns, "found.*")
        .withColumn("item_count", size_or_zero("items"))
        .withColumn("is_complete", F.col("item_count") >= F.col("entries_sent"))
    )


def _string_field(item: Column, field: str) -> Column:
    return as_string(get_member(item, HEADINGS[field]))


def explode_reply_items(replies: DataFrame) -> DataFrame:
    """Explode replies into one row per item, regardless of the item's JSON type."""
    unwrapped = unwrap_replies(
        select_deduplicated(replies, "entries_sent", "content", key=ATTEMPT_KEY)
    )
    item = F.col("item")
    return explode_numbered(
        unwrapped, [*ATTEMPT_KEY, "wrapper"], "items", "item_no", "item"
    ).select(
        *ATTEMPT_KEY,
        "item_no",
        "wrapper",
        is_object(item).alias("is_object"),
        *(
            _string_field(item, field).alias(field)
            for field in ("entry_type", "invoice_number")
        ),
        F.to_json(item).alias("item_json"),
    )


def filter_allowed_attempts(replies: DataFrame) -> DataFrame:
    """Keep the replies to each batch's initial call and to retries within the limit."""
    return replies.filter(F.col("attempt").between(0, LAST_ATTEMPT))


def attempt_rank() -> Column:
    """Return a sort key for a batch's replies: complete ones (earliest first), then incomplete ones (latest first)."""
    return F.when(F.col("is_complete"), F.col("attempt")).otherwise(
        2 * MAX_ATTEMPTS - F.col("attempt")
    )


def choose_attempts(replies: DataFrame) -> DataFrame:
    """Return each batch's first complete attempt, or its last if none is complete, with entry and item counts."""
    attempts = unwrap_replies(filter_allowed_attempts(replies)).select(
        *ATTEMPT_KEY, "entries_sent", "item_count", "is_complete"
    )
    return best_per_group(attempts, BATCH_KEY, attempt_rank())


def filter_expected_replies(replies: DataFrame, structures: DataFrame) -> DataFrame:
    """Keep the replies whose batch number is in the range implied by the structures' ``entry_count``."""
    batch_counts = structures.groupBy(*TRY_KEY).agg(
        batch_count(F.sum("entry_count")).alias("due_batches")
    )
    return (
        skew_safe_join(replies, batch_counts, TRY_KEY)
        .filter(F.col("batch_no").between(1, F.col("due_batches")))
        .drop("due_batches")
    )


def select_best_replies(replies: DataFrame, structures: DataFrame) -> DataFrame:
    """Return the top-ranked raw reply for each expected batch, with its ``item_count``."""
    candidates = unwrap_replies(
        filter_allowed_attempts(filter_expected_replies(replies, structures))
    ).drop("items", "wrapper")
    return best_per_group(candidates, BATCH_KEY, attempt_rank())


def normalized_items(best_replies: DataFrame) -> DataFrame:
    """Extract the nine fields of each item from ``select_best_replies``, with ``row_no`` spanning a document's batches.

    Row offsets are computed from a few integers per batch. The reply texts are joined afterwards on the batch key,
    so that a long document is distributed across many tasks.
    """
    running_totals = with_running_total(
        best_replies.select(*BATCH_KEY, "item_count"),
        "so_far",
        F.col("item_count"),
        TRY_KEY,
        "batch_no",
    )
    offsets = running_totals.select(
        *BATCH_KEY, (F.col("so_far") - F.col("item_count")).alias("rows_before")
    )
    with_offsets = unwrap_replies(
        spread(best_replies, *BATCH_KEY).join(offsets, list(BATCH_KEY))
    )
    return explode_numbered(
        with_offsets, [*TRY_KEY, "rows_before"], "items", "item_no", "item"
    ).select(
        *TRY_KEY,
        (F.col("rows_before") + F.col("item_no")).cast("int").alias("row_no"),
        *(
            value.alias(field)
            for field, value in fields_from_json(F.col("item")).items()
        ),
    )


def item_maps(best_replies: DataFrame) -> DataFrame:
    """Return ``doc_id, item`` for each item from ``select_best_replies``, where ``item`` maps heading to text."""
    items_json = (
        F.when(F.col("wrapper") == "array", F.col("content"))
        .when(F.col("wrapper") == "single", F.concat(F.lit("["), "content", F.lit("]")))
        .otherwise(
            F.call_function(
                "get_json_object", F.col("content"), F.concat(F.lit("$."), "wrapper")
            )
        )
    )
    maps = to_string_maps(F.col("items"), items_json)
    return explode_numbered(
        unwrap_replies(best_replies), ["doc_id"], maps, "item_no", "item"
    ).drop("item_no")


def audit_item_counts(replies: DataFrame) -> DataFrame:
    """Classify each reply by items returned versus entries sent. A single extra item is the payment row."""
    count_diff = F.col("item_count").cast("bigint") - F.col("entries_sent")
    count_class = (
        F.when(count_diff < 0, "short")
        .when(count_diff == 0, "exact")
        .when(count_diff == 1, "plus_one")
        .otherwise("over")
    )
    has_receipt = F.exists(
        "items", lambda item: _string_field(item, "entry_type") == BANK_RECEIPT
    )
    return select_deduplicated(
        unwrap_replies(replies),
        "item_count",
        count_class.alias("count_class"),
        F.coalesce(has_receipt, F.lit(False)).alias("has_bank_receipt"),
        (F.col("batch_no") == 1).alias("is_first_batch"),
        (F.col("attempt") > 0).alias("is_retry"),
        key=ATTEMPT_KEY,
    )


def retry_queue(extraction_replies: DataFrame, batch_replies: DataFrame) -> DataFrame:
    """Return the expected batches that have attempts remaining and no complete reply, with the next attempt number."""
    expected_batches = reply_sizes(extraction_replies).withColumn(
        "batch_no",
        F.explode(sequence_up_to(batch_count(F.col("entry_count")).cast("int"))),
    )
    best_attempts = choose_attempts(batch_replies).select(
        *BATCH_KEY, "attempt", "is_complete"
    )
    is_pending = F.isnull("attempt") | (
        ~F.col("is_complete") & (F.col("attempt") < LAST_ATTEMPT)
    )
    remaining_entries = F.col("entry_count") - (F.col("batch_no") - 1) * BATCH_SIZE
    return (
        expected_batches.join(best_attempts, list(BATCH_KEY), "left")
        .filter(is_pending)
        .select(
            *BATCH_KEY,
            F.coalesce(F.col("attempt") + 1, F.lit(0)).alias("next_attempt"),
            F.least(remaining_entries, F.lit(BATCH_SIZE))
            .cast("int")
            .alias("entry_count"),
            (F.col("batch_no") == 1).alias("is_first_batch"),
            F.isnotnull("attempt").alias("retry_mode"),
        )
    )


def call_budget(extraction_replies: DataFrame, batch_replies: DataFrame) -> DataFrame:
    """Compare each document's actual model call count with the minimum and maximum for its size."""
    char_count = F.coalesce(F.length("content"), F.lit(0)).alias("chars")
    expected_batches = batch_count(F.col("entry_count")).alias("due")
    extraction_calls = select_deduplicated(
        parse_replies(extraction_replies), char_count, expected_batches, key=TRY_KEY
    )
    calls = union_by_name(
        [
            extraction_calls,
            select_deduplicated(batch_replies, char_count, key=ATTEMPT_KEY),
        ]
    )
    try_count = F.count("due")
    total_expected_batches = F.sum("due")
    budget = calls.groupBy("doc_id").agg(
        try_count.alias("try_count"),
        total_expected_batches.alias("due_batches"),
        (try_count + total_expected_batches).alias("least_calls"),
        (try_count + MAX_ATTEMPTS * total_expected_batches).alias("most_calls"),
        F.count("*").alias("actual_calls"),
        F.count_if(F.coalesce("attempt", "try_no") > 0).alias("retry_calls"),
        F.sum("chars").alias("reply_chars"),
    )
    return budget.filter(F.col("try_count") > 0)

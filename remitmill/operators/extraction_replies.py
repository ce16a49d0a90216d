"""Parse model replies to requests for a document's metadata and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import size_or_zero, let
from remitmill.functions.dates import format_year_month
from remitmill.functions.json_values import (
    get_array_member,
    as_array,
    as_integer,
    as_number,
    as_object,
    as_string,
    is_object,
    get_json_type,
    get_member,
    parse_json,
    to_string_maps,
)
from remitmill.operators.relational import (
    skew_safe_join,
    select_deduplicated,
    explode_numbered,
    with_running_total,
)
from remitmill.schemas import BATCH_SIZE, GLOBAL_METADATA_TYPE, TRY_KEY

FENCE = "```"
JSON_FENCE = "```json"
REPLY_CLASSES = ("failed", "invalid", "empty", "recovered", "clean")
# Optional metadata field that ranks a part's layout. Only the best (lowest) rank is kept for each document.
LAYOUT_RANK = "layout_rank"
# Documents extracted in parts are stored in blocks aligned to batch boundaries.
BLOCK_ENTRIES = 200 * BATCH_SIZE
STRUCTURE_FORMAT = '{"global_metadata":%s,"financial_entries":[%s]}'


def _extract_fenced_text(content: Column | str) -> Column:
    return F.substring_index(F.get(F.split(content, JSON_FENCE, 2), 1), FENCE, 1)


def extract_json_text(content: Column) -> Column:
    """Return the text inside a reply's JSON code fence, or the whole reply if it is valid JSON or has no fence."""
    return F.when(
        content.contains(JSON_FENCE) & F.isnull(parse_json(content)),
        _extract_fenced_text(content),
    ).otherwise(content)


def _is_valid_structure(value: Column) -> Column:
    return is_object(get_member(value, "global_metadata")) & F.isnotnull(
        get_array_member(value, "financial_entries")
    )


def is_structure(content: Column) -> Column:
    """Return whether a reply has a shape that ``parse_replies`` accepts."""
    value = F.coalesce(parse_json(content), parse_json(_extract_fenced_text(content)))
    return let(
        value,
        lambda parsed: _is_valid_structure(parsed) | F.isnotnull(as_array(parsed)),
    )


def _with_json_value(replies: DataFrame) -> DataFrame:
    """Add the parsed JSON ``value`` and a ``fenced`` flag that is true if parsing fell back to a code fence."""
    fenced_value = parse_json(_extract_fenced_text("content"))
    needs_fence = F.isnull("value") & F.coalesce(
        F.col("content").contains(JSON_FENCE), F.lit(False)
    )
    return (
        replies.withColumn("value", parse_json(F.col("content")))
        .withColumn("fenced", needs_fence)
        .withColumn(
            "value", F.when(F.col("fenced"), fenced_value).otherwise(F.col("value"))
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``shape``, ``fenced``, the JSON ``metadata`` and ``entries``, and their sizes.

    The shape is ``object`` for a valid structure, ``list`` for an entry array without metadata, else ``invalid``.
    """
    value = F.col("value")
    members = _with_json_value(replies).withColumns(
        {
            "metadata": get_member(value, "global_metadata"),
            "named_entries": get_array_member(value, "financial_entries"),
            "bare_entries": as_array(value),
        }
    )
    is_valid_object = is_object(F.col("metadata")) & F.isnotnull("named_entries")
    validated = members.withColumns(
        {
            "shape": F.when(is_valid_object, "object")
            .when(F.isnotnull("bare_entries"), "list")
            .otherwise("invalid"),
            "metadata": F.when(is_valid_object, F.col("metadata")),
            "entries": F.when(is_valid_object, F.col("named_entries")).otherwise(
                F.col("bare_entries")
            ),
        }
    )
    sizes = {
        "entry_count": size_or_zero("entries").cast("bigint"),
        "metadata_key_count": size_or_zero(
            F.map_keys(as_object(F.col("metadata")))
        ).cast("bigint"),
    }
    return validated.withColumns(sizes).drop("value", "named_entries", "bare_entries")


def extract_structures(replies: DataFrame) -> DataFrame:
    """Deduplicate replies for storage, keeping their shape, entry count and raw ``content``.

    A stored structure may span several rows, distinguished by the ``entries_before`` offset. This function emits one.
    """
    deduplicated = (
        parse_replies(replies)
        .select(*TRY_KEY, "shape", "entry_count", "content")
        .dropDuplicates(TRY_KEY)
    )
    return deduplicated.withColumn("entries_before", F.lit(0).cast("bigint"))


def reply_sizes(replies: DataFrame) -> DataFrame:
    """Return the ``shape`` and ``entry_count`` of each deduplicated reply."""
    return extract_structures(replies).select(*TRY_KEY, "shape", "entry_count")


def parse_stored_structures(structures: DataFrame) -> DataFrame:
    """Parse stored ``extract_structures`` output into typed ``global_metadata`` and a ``financial_entries`` array."""
    return parse_replies(structures).select(
        *TRY_KEY,
        "entries_before",
        F.try_variant_get("metadata", "$", GLOBAL_METADATA_TYPE).alias(
            "global_metadata"
        ),
        F.col("entries").alias("financial_entries"),
    )


def entry_maps(structures: DataFrame) -> DataFrame:
    """Replace the ``content`` of stored structures with ``financial_entries``, an array of heading-to-text maps."""
    text = F.when(F.col("fenced"), _extract_fenced_text("content")).otherwise(
        F.col("content")
    )
    entries_json = F.when(F.col("shape") == "list", text).otherwise(
        F.get_json_object(text, "$.financial_entries")
    )
    maps = to_string_maps(F.col("entries"), entries_json).alias("financial_entries")
    return parse_replies(structures).select(*structures.drop("content").columns, maps)


def _select_best_layout_parts(replies: DataFrame) -> DataFrame:
    """Return ``doc_id, start, entry_count`` for the best-ranked non-empty parts of each document without errors."""
    rank = F.coalesce(as_integer(get_member(F.col("metadata"), LAYOUT_RANK)), F.lit(0))
    effective_rank = (
        F.when(F.isnotnull("error"), -1)
        .when(F.col("entry_count") > 0, rank)
        .alias("standing")
    )
    parts = parse_replies(replies).select(
        "doc_id", "start", "entry_count", effective_rank
    )
    best_ranks = (
        parts.groupBy("doc_id")
        .agg(F.min("standing").alias("standing"))
        .filter(F.col("standing") >= 0)
    )
    return skew_safe_join(parts, best_ranks, ["doc_id", "standing"]).drop("standing")


def explode_part_entries(replies: DataFrame) -> DataFrame:
    """Explode ``request_in_parts`` replies into ``doc_id, entry_no, entry`` rows, numbered in text order.

    A document with a failed part yields no rows, so a partial result is never mistaken for a complete one.
    """
    running_totals = with_running_total(
        _select_best_layout_parts(replies),
        "so_far",
        F.col("entry_count"),
        ["doc_id"],
        "start",
    )
    offsets = running_totals.select(
        "doc_id",
        "start",
        (F.col("so_far") - F.col("entry_count")).alias("entries_before"),
    )
    parts = parse_replies(replies.join(offsets, ["doc_id", "start"]))
    entries = explode_numbered(
        parts, ["doc_id", "entries_before"], "entries", "position", "entry"
    )
    entry_no = (F.col("entries_before") + F.col("position")).cast("int")
    return entries.select("doc_id", entry_no.alias("entry_no"), "entry")


def summarize_parts(replies: DataFrame) -> DataFrame:
    """Return each document's ``parts`` count, one of its errors, and merged ``metadata_json`` if no part failed.

    Each metadata field takes its first non-null value in part order, except the row count, which is summed.
    """
    key, value = F.col("key"), F.col("value")
    exploded = parse_replies(replies).select(
        "doc_id", "start", F.explode_outer(as_object(F.col("metadata")))
    )
    non_null_fields = exploded.filter(~F.is_variant_null(value) & (key != LAYOUT_RANK))
    row_count_sum = F.when(
        key == "total_row_count", F.try_sum(as_integer(value)).cast("string")
    )
    fields = non_null_fields.groupBy("doc_id", key).agg(
        F.coalesce(row_count_sum, F.min_by(F.to_json(value), "start")).alias("json")
    )
    members = F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "json"))))
    metadata_json = F.to_json(
        F.transform_values(members, lambda _, text: F.try_parse_json(text))
    )
    documents = replies.groupBy("doc_id").agg(
        F.count("*").alias("parts"), F.min("error").alias("error")
    )
    summaries = documents.join(
        fields.groupBy("doc_id").agg(metadata_json.alias("metadata_json")),
        "doc_id",
        "left",
    )
    return summaries.withColumn(
        "metadata_json",
        F.when(F.isnull("error"), F.coalesce("metadata_json", F.lit("{}"))),
    )


def merge_parts(replies: DataFrame) -> DataFrame:
    """Merge part replies into the ``extract_structures`` format, in blocks of at most ``BLOCK_ENTRIES`` entries."""
    entries_before = (
        F.floor((F.col("entry_no") - 1) / BLOCK_ENTRIES) * BLOCK_ENTRIES
    ).alias("entries_before")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("entry_no", F.to_json("entry").alias("json")))
    )["json"]
    blocks = (
        explode_part_entries(replies)
        .groupBy("doc_id", entries_before)
        .agg(sorted_entries.alias("entries"))
    )
    content = F.format_string(
        STRUCTURE_FORMAT, "metadata_json", F.concat_ws(",", "entries")
    )
    blocks_with_metadata = summarize_parts(replies).join(blocks, "doc_id", "left")
    return blocks_with_metadata.select(
        "doc_id",
        F.when(F.isnull("error"), "object").otherwise("invalid").alias("shape"),
        size_or_zero("entries").cast("bigint").alias("entry_count"),
        F.when(F.isnull("error"), content).alias("content"),
        F.coalesce("entries_before", F.lit(0)).alias("entries_before"),
    )


def explode_entry_cells(replies: DataFrame) -> DataFrame:
    """Explode extracted entries into one typed row per field. Numeric strings are not cast to numbers."""
    parsed = parse_replies(select_deduplicated(replies, "content", key=TRY_KEY))
    entries = explode_numbered(parsed, TRY_KEY, "entries", "entry_no", "entry")
    cells = entries.select(
        *TRY_KEY,
        "entry_no",
        F.explode(as_object(F.col("entry"))).alias("heading", "value"),
    )
    value = F.col("value")
    typed_columns = {
        "value_kind": get_json_type(value),
        "text_value": as_string(value),
        "number_value": as_number(value),
    }
    return cells.withColumns(typed_columns).drop("value")


def parse_replies_leniently(replies: DataFrame) -> DataFrame:
    """Summarize each reply, defaulting missing metadata or entries to empty where ``parse_replies`` would reject it."""
    members = _with_json_value(replies).withColumns(
        {
            name: get_member(F.col("value"), name)
            for name in ("global_metadata", "financial_entries")
        }
    )
    metadata = F.col("global_metadata")
    entries = F.col("financial_entries")
    entry_count = F.when(F.isnull(entries), 0).otherwise(
        F.array_size(as_array(entries))
    )
    metadata_keys = F.array_join(F.sort_array(F.map_keys(as_object(metadata))), ",")
    return select_deduplicated(
        members,
        F.isnull(metadata).alias("metadata_defaulted"),
        F.isnull(entries).alias("entries_defaulted"),
        entry_count.cast("bigint").alias("entry_count"),
        F.when(F.isnull(metadata), "").otherwise(metadata_keys).alias("metadata_keys"),
        key=TRY_KEY,
    )


def reply_quality(replies: DataFrame) -> DataFrame:
    """Count the replies in each of ``REPLY_CLASSES`` and compute the usable share, by provider and month."""
    reply_class = (
        F.when(F.isnull("content"), "failed")
        .when(F.col("shape") == "invalid", "invalid")
        .when(F.col("entry_count") == 0, "empty")
        .when(F.col("fenced") | (F.col("shape") == "list"), "recovered")
        .otherwise("clean")
    )
    classified = select_deduplicated(
        parse_replies(replies),
        "provider",
        "entry_count",
        format_year_month(F.col("replied_at")).alias("reply_month"),
        reply_class.alias("reply_class"),
        key=TRY_KEY,
    )
    return classified.groupBy("provider", "reply_month").agg(
        F.count("*").alias("reply_count"),
        *(
            F.count_if(F.col("reply_class") == name).alias(f"{name}_count")
            for name in REPLY_CLASSES
        ),
        (
            F.count_if(F.col("reply_class").isin("recovered", "clean")) / F.count("*")
        ).alias("usable_share"),
        F.sum("entry_count").alias("entry_count"),
    )

"""Recover the complete elements from truncated JSON replies.

A reply that fails to parse is exploded into tokens, and a running sum of brackets gives each token's nesting level.
A nested value is represented in its parent by its opening bracket, so one regex can validate each container's tokens.
A reply is *truncated* if all its containers are valid and the outermost is unclosed, making it a prefix of strict JSON.
Replies that are malformed in any other way produce no rows, since their elements can't be trusted.

All windows and aggregations are scoped to one reply, and the cost is linear in its length at any nesting depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.functions.arrays import find_first, let, let_all
from remitmill.functions.json_values import as_array, parse_json, to_string_maps
from remitmill.functions.strings import trim
from remitmill.operators.batch_replies import WRAPPER_NAMES
from remitmill.operators.extraction_replies import extract_json_text
from remitmill.operators.relational import explode_numbered, union_by_name
from remitmill.schemas import ATTEMPT_KEY, GLOBAL_METADATA_TYPE, HEADER_TYPE

STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
STRING = rf'"{STRING_BODY_PATTERN}"'
INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
SCALAR_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null"
TRUNCATED_STRING_PATTERN = rf'"{STRING_BODY_PATTERN}(?:\\(?:u\p{{XDigit}}{{0,3}})?)?\z'
TRUNCATED_SCALAR_PATTERN = rf"(?:-|{INTEGER_PATTERN}(?:\.|(?:\.\d++)?[eE][-+]?)|t|tr|tru|f|fa|fal|fals|n|nu|nul)\z"
# Matches must be contiguous, so tokenization stops at the first invalid token.
TOKEN_PATTERN = rf"\G(?:[\[\]{{}},:]|{STRING}|{TRUNCATED_STRING_PATTERN}|{TRUNCATED_SCALAR_PATTERN}|{SCALAR_PATTERN})[ \t\r\n]*+"

# Containers are encoded as one character per token: punctuation as is, s (string), b (truncated string) or 0 (other).
VALUE_KIND_PATTERN = r"[sb0\[{]"
ARRAY = rf"\[(?:\]|(?:{VALUE_KIND_PATTERN},)*+(?:{VALUE_KIND_PATTERN}\]?)?)"
OBJECT = rf"\{{(?:\}}|(?:s:{VALUE_KIND_PATTERN},)*+(?:b|s(?::(?:{VALUE_KIND_PATTERN}\}}?)?)?)?)"
OUTSIDE, ROOT = 0, 1
COMPLETE_METADATA_PATTERN = (
    rf'"global_metadata"\s*+:\s*+(\{{(?:{STRING}|[^{{}}"]++)*+\}})'
)


def _tokenize(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per token, with its ``kind``, ``start`` byte offset and nesting ``level``."""
    token = F.col("token")
    first_char = F.left("token", F.lit(1))
    string_kind = F.when(token.rlike(f"^{STRING}"), "s").otherwise("b")
    kind = (
        F.when(first_char.isin(*"[]{},:"), first_char)
        .when(first_char == '"', string_kind)
        .otherwise("0")
    )
    level_delta = (
        F.when(first_char.isin(*"[{"), 1).when(first_char.isin(*"]}"), -1).otherwise(0)
    )

    def keep_if_fully_tokenized(tokens: Column) -> Column:
        return F.when(F.array_join(tokens, "") == F.col("text"), tokens)

    valid_tokens = let(
        F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0), keep_if_fully_tokenized
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return texts.select(
        *key, F.posexplode(valid_tokens).alias("place", "token")
    ).select(
        *key,
        "token",
        kind.alias("kind"),
        (F.sum(F.octet_length(token)).over(running_window) - F.octet_length(token))
        .cast("int")
        .alias("start"),
        (F.sum(level_delta).over(running_window) - level_delta).alias("level"),
    )


def _parse_containers(tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each container's ``level``, offset, encoded tokens (``spelling``) and, for the top two levels, ``values``.

    Each value has a ``start``, a ``kind``, its raw member ``name``, and an ``end`` if another token follows.
    """
    kind = F.col("kind")
    opens_container = F.col("opens")
    # Emit each opening bracket twice: as a value at its own level and as the first token of the nested level.
    opens_flags = F.when(kind.isin(*"[{"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    exploded = tokens.withColumn("opens", F.explode(opens_flags)).withColumn(
        "level", F.col("level") + opens_container.cast("int")
    )
    level_window = Window.partitionBy(*key, "level").orderBy("start")
    name = F.when(
        F.lag(kind).over(level_window) == ":", F.lag("token", 2).over(level_window)
    )
    container_start = F.max(F.when(opens_container, F.col("start"))).over(
        level_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    members = exploded.withColumns(
        {
            "name": name,
            "end": F.lead("start").over(level_window),
            "container": container_start,
        }
    )

    value = F.when(
        ~opens_container
        & (F.col("level") <= ROOT + 1)
        & kind.rlike(VALUE_KIND_PATTERN),
        F.struct("start", "kind", "name", "end"),
    )
    return members.groupBy(*key, "level", "container").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "kind")))["kind"], ""
        ).alias("spelling"),
        F.sort_array(F.collect_list(value)).alias("values"),
    )


def _truncated_structures(containers: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each truncated reply's root ``members``, ``arrays`` in the top two levels, and deepest ``open_level``."""
    level = F.col("level")
    token_kinds = F.col("spelling")
    is_open = ~F.right(token_kinds, F.lit(1)).isin(*"]}")
    is_valid = F.when(level <= OUTSIDE, token_kinds.isin(*"[{")).otherwise(
        token_kinds.rlike(rf"^(?:{ARRAY}|{OBJECT})\z")
    )
    array = F.struct("container", "level", is_open.alias("is_open"), "values")
    structures = containers.groupBy(*key).agg(
        F.bool_and(is_valid).alias("is_sound"),
        F.max(F.when(is_open, level)).alias("open_level"),
        F.first(F.when(level == ROOT, F.col("values")), ignorenulls=True).alias(
            "members"
        ),
        F.collect_list(
            F.when(level.between(ROOT, ROOT + 1) & token_kinds.startswith("["), array)
        ).alias("arrays"),
    )
    return structures.filter(F.col("is_sound") & (F.col("open_level") >= ROOT))


def _target_array() -> Column:
    """Return the root array, or the first array found under ``list_names``. Duplicate keys use the last occurrence."""

    def has_name(member: Column, name: Column) -> Column:
        return (
            F.try_variant_get(F.try_parse_json(member["name"]), "$", "string") == name
        )

    reversed_members = F.reverse("members")
    candidates = F.transform(
        "list_names",
        lambda name: find_first(
            reversed_members, lambda member: has_name(member, name)
        ),
    )
    start = F.coalesce(
        find_first(candidates, lambda member: member.kind == "[").start, F.lit(0)
    )
    return let(
        start,
        lambda target_start: find_first(
            F.col("arrays"), lambda array: array.container == target_start
        ),
    )


def _complete_elements(array: Column, data: Column) -> Column:
    def is_complete(value: Column) -> Column:
        is_closed_container = value.kind.isin(*"[{") & (
            F.col("open_level") == array.level
        )
        return value.end.isNotNull() | (value.kind == "s") | is_closed_container

    def extract_element(value: Column) -> Column:
        raw_bytes = F.substring(
            data, value.start + 1, F.coalesce(value.end, F.length(data)) - value.start
        )
        return F.struct(
            trim(raw_bytes.cast("string")).alias("element_text"),
            array.is_open.alias("is_partial"),
        )

    return F.transform(F.filter(array["values"], is_complete), extract_element)


def extract_complete_elements(replies: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key and ``element_no, element_text, is_partial`` per complete list element of each truncated ``text``.

    The list is the root array, or else a root member named in the row's ``list_names``. Objects, arrays and strings
    are complete once closed, other values once a comma or bracket follows. Elements keep their original text, and
    ``is_partial`` is true if their list is unclosed. Rows with the same key are treated as duplicates.
    """
    text = F.col("text")
    unparseable = replies.withColumn("text", trim(text)).filter(
        text.rlike(r"^[\[{]") & F.isnull(parse_json(text))
    )
    candidates = unparseable.select(*key, "text", "list_names").dropDuplicates(key)
    truncated = _truncated_structures(
        _parse_containers(_tokenize(candidates, key), key), key
    ).join(candidates, list(key))
    elements = let_all([_target_array(), text.cast("binary")], _complete_elements)
    return explode_numbered(truncated, key, elements, "element_no", "element").select(
        *key, "element_no", "element.*"
    )


def salvage_truncated_replies(
    extraction_replies: DataFrame, batch_replies: DataFrame
) -> DataFrame:
    """Run ``extract_complete_elements`` on both reply types, tagged by ``stage``. Extractions use batch and attempt 0."""
    extractions = extraction_replies.withColumns(
        {
            "stage": F.lit("extraction"),
            "batch_no": F.lit(0),
            "attempt": F.lit(0),
            "text": extract_json_text(F.col("content")),
            "list_names": F.lit(["financial_entries"]),
        }
    )
    batches = batch_replies.withColumns(
        {
            "stage": F.lit("batch"),
            "text": F.col("content"),
            "list_names": F.lit(list(WRAPPER_NAMES)),
        }
    )
    return extract_complete_elements(
        union_by_name([extractions, batches]), ["stage", *ATTEMPT_KEY]
    )


def salvaged_structures(replies: DataFrame) -> DataFrame:
    """Rebuild structures in the saved format from truncated extraction replies. Expects one reply per document.

    Each has the complete entries, which all come from one row, and the metadata if it closed before the truncation.
    """
    texts = replies.select("doc_id", extract_json_text(F.col("content")).alias("text"))
    elements = extract_complete_elements(
        texts.withColumn("list_names", F.lit(["financial_entries"])), ["doc_id"]
    )
    sorted_elements = F.sort_array(
        F.collect_list(F.struct("element_no", "element_text"))
    )["element_text"]
    entry_arrays = elements.groupBy("doc_id").agg(
        F.concat(F.lit("["), F.array_join(sorted_elements, ","), F.lit("]")).alias(
            "list"
        )
    )
    metadata = texts.groupBy("doc_id").agg(
        F.max(F.regexp_extract("text", COMPLETE_METADATA_PATTERN, 1)).alias("metadata")
    )
    return entry_arrays.join(metadata, "doc_id").select(
        "doc_id",
        F.lit(None).cast(HEADER_TYPE).alias("header"),
        F.try_variant_get(
            parse_json(F.col("metadata")), "$", GLOBAL_METADATA_TYPE
        ).alias("global_metadata"),
        to_string_maps(as_array(parse_json(F.col("list"))), F.col("list")).alias(
            "financial_entries"
        ),
    )

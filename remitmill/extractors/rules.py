"""Rule-based extractors that apply the library's layout rules as Spark expressions, with no external service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.extractors.extractor import Extractor
from remitmill.extractors.requests import extract_advice_text, extract_json_line
from remitmill.functions.amounts import signed_amount
from remitmill.functions.arrays import size_or_zero, let, let_all
from remitmill.functions.entries import entry_from_reply, derive_output_fields
from remitmill.functions.json_values import as_array, parse_json, to_string_maps
from remitmill.functions.layouts import (
    ALL_LAYOUTS,
    block_items,
    read_layout,
    wrapped_items,
)
from remitmill.functions.lines import split_lines
from remitmill.functions.metadata import (
    extract_header_fields,
    extract_metadata_fields,
    filter_metadata_lines,
)
from remitmill.functions.parts import layouts_with_context
from remitmill.functions.strings import trim
from remitmill.operators.extraction_replies import LAYOUT_RANK
from remitmill.schemas import ADVICE_FIELDS, GLOBAL_METADATA_TYPE, HEADINGS

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def _error_if_blank(text: Column) -> Column:
    return F.when(trim(text) == "", "The request holds no text.")


def _structure_json(metadata: Column, entries: Column) -> Column:
    return F.to_json(
        F.struct(metadata.alias("global_metadata"), entries.alias("financial_entries")),
        KEEP_NULLS_OPTIONS,
    )


def _extract_email_json(request: Column) -> Column:
    return _structure_json(
        F.struct(*extract_header_fields(request)), wrapped_items(split_lines(request))
    )


def build_part_extractor(
    layouts: Sequence[str] = tuple(ALL_LAYOUTS), max_entries: int | None = None
) -> Extractor:
    """Build an extractor for document parts that returns metadata and the first matching layout's canonical entries.

    Responses with more than ``max_entries`` entries are truncated to simulate a model reaching its token limit.
    """

    def parse_part(lines_above: Column, lines: Column, lines_below: Column) -> Column:
        parsers = layouts_with_context(lines_above, lines_below)
        return F.when(
            lines_above.isNotNull(),
            read_layout(lines, {name: parsers[name] for name in layouts}),
        )

    def serialize_response(
        text: Column, metadata_lines: Column, parsed: Column
    ) -> Column:
        entry_count = size_or_zero(parsed.entries)
        stats = {
            "total_row_count": entry_count,
            LAYOUT_RANK: F.array_position(F.lit(list(layouts)), parsed.layout),
        }
        metadata = F.struct(
            *(
                value.alias(name)
                for name, value in (
                    extract_metadata_fields(text, metadata_lines) | stats
                ).items()
            )
        )
        entries = F.coalesce(
            F.slice(
                parsed.entries, 1, entry_count if max_entries is None else max_entries
            ),
            F.array(),
        )
        return F.rtrim(
            _structure_json(metadata, entries),
            F.when(F.size(entries) < entry_count, "]}").otherwise(""),
        )

    def build_response(request: Column) -> Column:
        def get_context_lines(side: str) -> Column:
            return F.from_json(
                extract_json_line(request, f"Lines {side}"), "array<string>"
            )

        def extract_from_lines(text: Column, lines: Column) -> Column:
            parsed = let_all(
                [get_context_lines("above"), lines, get_context_lines("below")],
                parse_part,
            )
            return let_all(
                [text, filter_metadata_lines(lines), parsed], serialize_response
            )

        return let(
            extract_advice_text(request),
            lambda text: let_all([text, split_lines(text)], extract_from_lines),
        )

    return Extractor.from_expression(
        f"rules for {', '.join(layouts)}, at most {max_entries}", build_response
    )


def _extract_invoices_json(request: Column) -> Column:
    def build_invoice(item: Column) -> Column:
        return F.struct(
            item.document_number.alias("invoice_number"),
            item.invoice_date.alias("date"),
            item.description.alias("description"),
            signed_amount(item.amount_paid).alias("amount"),
        )

    parsers = {"wrapped": wrapped_items, "blocks": block_items}
    parsed = let(
        split_lines(extract_advice_text(request)),
        lambda lines: read_layout(lines, parsers),
    )
    return F.to_json(
        F.struct(
            F.coalesce(F.transform(parsed.entries, build_invoice), F.array()).alias(
                "invoices"
            )
        ),
        KEEP_NULLS_OPTIONS,
    )


def _build_items_json(request: Column) -> Column:
    def serialize_item(metadata: Column, entry: Column) -> Column:
        fields = {
            field: metadata[field] for field in ADVICE_FIELDS
        } | derive_output_fields(entry)
        return F.to_json(
            F.struct(
                *(fields[field].alias(heading) for field, heading in HEADINGS.items())
            ),
            KEEP_NULLS_OPTIONS,
        )

    entries_json = extract_json_line(request, "Entries")
    entries = F.transform(
        let(
            as_array(parse_json(entries_json)),
            lambda elements: to_string_maps(elements, entries_json),
        ),
        entry_from_reply,
    )
    request_metadata = F.from_json(
        extract_json_line(request, "Metadata"), GLOBAL_METADATA_TYPE
    )
    items = let(
        request_metadata,
        lambda metadata: F.transform(
            entries, lambda entry: serialize_item(metadata, entry)
        ),
    )
    return F.concat(
        F.lit('{"items": ['),
        F.concat_ws(", ", items, extract_json_line(request, "Payment")),
        F.lit("]}"),
    )


# Extracts the header fields and wrapped line items from a printed email request.
RULE_EXTRACTOR = Extractor.from_expression(
    "rules", _extract_email_json, _error_if_blank
)
# Handles requests from ``build_direct_request``: extracts wrapped line items, falling back to labelled blocks.
INVOICE_EXTRACTOR = Extractor.from_expression(
    "invoice rules",
    _extract_invoices_json,
    lambda request: _error_if_blank(extract_advice_text(request)),
)
# Handles requests from ``build_normalization_request``.
RULE_NORMALIZER = Extractor.from_expression("normalization rules", _build_items_json)

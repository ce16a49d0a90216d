"""Split text into parts that can be parsed independently.

A part is ``struct<start, above, text, below>``: a chunk of text, its start offset, and the context lines above and
below it that its rows may depend on. A row belongs to the part containing its *anchor*: the line with its amounts,
pipe delimiters or opening label. Every row is therefore parsed in full and exactly once, wherever the text is split.

An oversized line that is not an anchor is split into chunks, which have null context and contain no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions import layouts
from remitmill.functions.arrays import let, let_all
from remitmill.functions.lines import (
    PAGE_ARTIFACT_PATTERN,
    split_lines,
    remove_page_artifacts,
)
from remitmill.functions.strings import regex_any_of

BODY_LINE_PATTERN = f"^(?!{PAGE_ARTIFACT_PATTERN})"
HEADING_LINE_PATTERN = r"(?s)^(?=.*\|)\D+\z"
# Per pattern, how many of the nearest matching lines above and below its anchor a row may depend on.
REQUIRED_CONTEXT_ABOVE = {BODY_LINE_PATTERN: 2, HEADING_LINE_PATTERN: 1}
REQUIRED_CONTEXT_BELOW = {
    BODY_LINE_PATTERN: 2,
    layouts.BLOCK_START_PATTERN: 1,
    **{f"^{label}": 1 for label in layouts.BLOCK_LABELS},
}
BLOCK_LINE_PATTERN = (
    f"{layouts.BLOCK_START_PATTERN}|^{regex_any_of(layouts.BLOCK_LABELS)}"
)
# Lines adjacent to a wrapped row's anchor end with a date fragment or, in a five-line row, start with one.
DATE_FRAGMENT_PATTERN = f"(?:{layouts.DAY_MONTH_PATTERN}|{layouts.YEAR_PATTERN})"
AMOUNTS_NEIGHBOUR_PATTERN = (
    rf"(?:^| ){DATE_FRAGMENT_PATTERN}\z|^{DATE_FRAGMENT_PATTERN} "
)
FIVE_LINE_ROW_PATTERN = f"^{layouts.DAY_MONTH_PATTERN} "
OMISSION_MARKER = "…"


def as_single_part(text: Column) -> Column:
    """Wrap the whole text in a single part with empty context."""
    empty_context = F.array().cast("array<string>")
    return _build_part(F.lit(0).cast("bigint"), empty_context, text, empty_context)


def _build_part(start: Column, above: Column, text: Column, below: Column) -> Column:
    return F.named_struct(
        F.lit("start"),
        start,
        F.lit("above"),
        above,
        F.lit("text"),
        text,
        F.lit("below"),
        below,
    )


def _select_context_lines(lines: Column, required_counts: Mapping[str, int]) -> Column:
    """Select the first ``required_counts[pattern]`` lines matching each pattern, preserving line order."""

    def select_lines(candidates: Column) -> Column:
        def first_match_indices(pattern: str) -> Column:
            indices = F.transform(
                candidates, lambda line, index: F.when(line.rlike(pattern), index)
            )
            return F.slice(F.array_compact(indices), 1, required_counts[pattern])

        indices = F.sort_array(
            F.array_distinct(F.concat(*map(first_match_indices, required_counts)))
        )
        return F.transform(indices, lambda index: candidates[index])

    return let(lines, select_lines)


def _scan_left(
    array: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
    value_type: str,
) -> Column:
    """Return ``initial`` followed by the accumulated value after each element."""
    return F.aggregate(
        array,
        F.array(initial).cast(f"array<{value_type}>"),
        lambda acc, element: F.array_append(acc, step(F.element_at(acc, -1), element)),
    )


def _has_multiple_lines(part: Column) -> Column:
    return part["text"].rlike(r"(?s)\n.")


def _any_line_matches(lines: Column, pattern: str) -> Column:
    return F.coalesce(F.exists(lines, lambda line: line.rlike(pattern)), F.lit(False))


def _detect_row_anchors(part: Column) -> Column:
    """Return one flag per layout, indicating whether the part's text contains a row anchor."""

    def build_anchor_flags(lines: Column) -> Column:
        has_headings = _any_line_matches(
            F.concat(part["above"], lines), HEADING_LINE_PATTERN
        )
        return F.struct(
            _any_line_matches(lines, layouts.AMOUNTS_LINE_PATTERN).alias("wrapped"),
            (has_headings & _any_line_matches(lines, r"(?s)^(?=.*\|).*\d")).alias(
                "piped"
            ),
            _any_line_matches(lines, layouts.BLOCK_START_PATTERN).alias("blocks"),
            _any_line_matches(lines, layouts.LETTER_SENTENCE_PATTERN).alias("letter"),
        )

    return let(split_lines(part["text"]), build_anchor_flags)


def can_divide(part: Column, limit: int) -> Column:
    """Check whether ``split_part`` can shrink a part. A single line must exceed the limit and not be an anchor."""
    is_anchor = let(
        _detect_row_anchors(part),
        lambda flags: flags.wrapped | flags.piped | flags.blocks | flags.letter,
    )
    return _has_multiple_lines(part) | (F.length(part["text"]) > limit) & (
        part["above"].isNull() | ~is_anchor
    )


def split_part(part: Column, size: Column) -> Column:
    """Split a part at line breaks into parts of at most ``size`` characters. A longer line becomes its own part."""
    whole_lines_pattern = F.format_string(r"(?s).{1,%d}(?:(?<=\n)|\z)|[^\n]+\n?", size)
    pattern = F.when(_has_multiple_lines(part), whole_lines_pattern).otherwise(
        F.format_string("(?s).{1,%d}", size)
    )

    def update_context_above(context: Column, chunk: Column) -> Column:
        return _select_context_lines(
            F.concat(F.reverse(split_lines(chunk)), context), REQUIRED_CONTEXT_ABOVE
        )

    def update_context_below(context: Column, chunk: Column) -> Column:
        return _select_context_lines(
            F.concat(split_lines(chunk), context), REQUIRED_CONTEXT_BELOW
        )

    def build_parts(
        chunks: Column, starts: Column, above: Column, below: Column
    ) -> Column:
        def build_with_context(chunk: Column, index: Column) -> Column:
            return _build_part(
                starts[index], F.reverse(above[index]), chunk, below[index + 1]
            )

        def build_without_context(chunk: Column, index: Column) -> Column:
            return _build_part(starts[index], F.lit(None), chunk, F.lit(None))

        whole_line_parts = F.transform(chunks, build_with_context)
        return F.when(_has_multiple_lines(part), whole_line_parts).otherwise(
            F.transform(chunks, build_without_context)
        )

    def add_offsets_and_context(chunks: Column) -> Column:
        starts = _scan_left(
            chunks,
            part["start"],
            lambda start, chunk: start + F.length(chunk),
            "bigint",
        )
        above = _scan_left(
            chunks, F.reverse(part["above"]), update_context_above, "array<string>"
        )
        below = F.reverse(
            _scan_left(
                F.reverse(chunks), part["below"], update_context_below, "array<string>"
            )
        )
        return let_all([chunks, starts, above, below], build_parts)

    return let(F.regexp_extract_all(part["text"], pattern, 0), add_offsets_and_context)


def trim_context(part: Column, limit: int) -> Column:
    """Prepare a part for a request. If it exceeds the limit, keep only the context lines that its rows need."""

    def prune_context(anchors: Column, has_five_lines: Column) -> Column:
        def mask_unneeded_line(line: Column) -> Column:
            is_needed = (
                anchors.wrapped
                & (has_five_lines | line.rlike(AMOUNTS_NEIGHBOUR_PATTERN))
                | anchors.piped & line.rlike(HEADING_LINE_PATTERN)
                | anchors.blocks & line.rlike(BLOCK_LINE_PATTERN)
            )
            # Wrapped rows depend on relative line positions, so omitted lines are replaced with a placeholder.
            return F.when(is_needed, line).when(anchors.wrapped, OMISSION_MARKER)

        above, below = (
            F.array_compact(F.transform(part[side], mask_unneeded_line))
            for side in ("above", "below")
        )
        return _build_part(part["start"], above, part["text"], below)

    may_have_five_lines = _any_line_matches(
        F.concat(part["above"], split_lines(part["text"])), FIVE_LINE_ROW_PATTERN
    )
    return F.when(
        part_length(part) > limit,
        let_all([_detect_row_anchors(part), may_have_five_lines], prune_context),
    ).otherwise(part)


def part_length(part: Column) -> Column:
    """Return the length of a part in characters, including its context lines."""
    return F.length(F.concat_ws("\n", part["above"], part["text"], part["below"]))


def layouts_with_context(above: Column, below: Column) -> Mapping[str, layouts.Layout]:
    """Return context-aware versions of ``ALL_LAYOUTS`` that parse only the rows anchored in a part's lines."""

    def parse_wrapped(lines: Column) -> Column:
        items = layouts.parse_wrapped_items_by_line(F.concat(above, lines, below))
        part_items = F.slice(
            items,
            F.size(remove_page_artifacts(above)) + 1,
            F.size(remove_page_artifacts(lines)),
        )
        return F.transform(F.array_compact(part_items), layouts.entry_from_item)

    def parse_piped(lines: Column) -> Column:
        return layouts.piped_entries(
            F.concat(
                F.filter(above, lambda line: line.rlike(HEADING_LINE_PATTERN)), lines
            )
        )

    def parse_blocks(lines: Column) -> Column:
        block_starts = F.filter(
            lines, lambda line: line.rlike(layouts.BLOCK_START_PATTERN)
        )
        return F.slice(
            layouts.block_entries(F.concat(lines, below)), 1, F.size(block_starts)
        )

    return {
        "wrapped": parse_wrapped,
        "piped": parse_piped,
        "blocks": parse_blocks,
        "letter": layouts.letter_entries,
    }

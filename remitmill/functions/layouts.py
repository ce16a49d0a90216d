"""Parsers for the table layouts that payers use.

Each takes a document's ``split_lines`` output and returns its rows as an array, in text order. A document is
parsed within its partition, in time linear in its length, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.amounts import signed_amount
from remitmill.functions.arrays import let, drop_first
from remitmill.functions.entries import entry_from_cells, build_entry
from remitmill.functions.lines import remove_page_artifacts
from remitmill.functions.strings import non_blank, trim

Layout = Callable[[Column], Column]

# A wrapped row has its two amounts on the middle line. Its date is split across the lines above and below.
AMOUNTS_LINE_PATTERN = r"(?s)^.+ \*?\(?\d[\d,]*\.\d\d\)? \d[\d,]*\.\d\d\z"
DAY_MONTH_PATTERN = r"\d\d-[A-Z]{3}-"
YEAR_PATTERN = r"\d{4}"
WRAPPED_DATE_PATTERN = rf"^{DAY_MONTH_PATTERN}\n{YEAR_PATTERN}\z"
WRAPPED_NUMBER_PATTERN = rf"(?d)^.+ {DAY_MONTH_PATTERN}\n.+ {YEAR_PATTERN}\z"
FULLY_WRAPPED_PATTERN = rf"(?d)^{DAY_MONTH_PATTERN} .+\n{YEAR_PATTERN} .+\z"

# Among pipe-delimited lines, a table is a header line without digits followed by consecutive lines with digits.
PIPED_TABLE_PATTERN = r"(?md)^[^\d\n]+$(?:\n[^\d\n]*\d.*)*+"

BLOCK_START_PATTERN = r"(?md)^Invoice Number:[ \t\r]*+(?=[^ \n]+$)"
BLOCK_LABELS = ("Date:", "Description:", "Amount Paid:", "Amount Remaining:")

# The letter layout has one sentence per entry: "For Invoice No AB/12 (Order 7F), Amount: Rs. 1,202.50;".
LETTER_SENTENCE_PATTERN = r"(?is)^for (?:note|invoice|inv)(?: (?:no|number)\b)?[ :.#-]*([^ ]+) \((.*?)\), (.*)"


def _build_line_item(
    number: Column, date: Column, description: Column, paid: Column, remaining: Column
) -> Column:
    return F.struct(
        number.alias("document_number"),
        date.alias("invoice_date"),
        description.alias("description"),
        paid.alias("amount_paid"),
        remaining.alias("amount_remaining"),
    )


def _take_words(line: Column, count: int) -> Column:
    """Return the first ``count`` words of a line, counting from the end if ``count`` is negative."""
    return F.substring_index(line, " ", count)


def _drop_first_word(line: Column) -> Column:
    return F.get(F.split(line, " ", 2), 1)


def _drop_last_words(line: Column, count: int) -> Column:
    return F.substring(
        line, 1, F.length(line) - F.length(_take_words(line, -count)) - 1
    )


def _parse_wrapped_item(lines: Column, line: Column, index: Column) -> Column:
    """Parse the row centred on ``line``, or return null if it matches none of the three wrapping patterns."""
    top, above, below, bottom = (
        F.get(lines, index + offset) for offset in (-2, -1, 1, 2)
    )
    prefix = _drop_last_words(line, 2)
    paid = _take_words(_take_words(line, -2), 1)
    remaining = _take_words(line, -1)

    def concat_fragments(extract_fragment: Callable[[Column], Column]) -> Column:
        return F.concat(extract_fragment(above), extract_fragment(below))

    fields_by_pattern = {
        WRAPPED_DATE_PATTERN: (
            _take_words(line, 1),
            F.concat(above, below),
            _drop_first_word(prefix),
        ),
        WRAPPED_NUMBER_PATTERN: (
            concat_fragments(lambda adjacent_line: _drop_last_words(adjacent_line, 1)),
            concat_fragments(lambda adjacent_line: _take_words(adjacent_line, -1)),
            prefix,
        ),
        FULLY_WRAPPED_PATTERN: (
            F.concat_ws("", top, prefix, bottom),
            concat_fragments(lambda adjacent_line: _take_words(adjacent_line, 1)),
            concat_fragments(_drop_first_word),
        ),
    }
    adjacent_text = F.concat(above, F.lit("\n"), below)
    candidates = (
        F.when(adjacent_text.rlike(pattern), _build_line_item(*fields, paid, remaining))
        for pattern, fields in fields_by_pattern.items()
    )
    # Check for the decimal point first: it rejects most lines and is much cheaper than the regex.
    has_amounts = (F.substring(line, -3, 1) == ".") & line.rlike(AMOUNTS_LINE_PATTERN)
    return F.when(has_amounts, F.coalesce(*candidates))


def parse_wrapped_items_by_line(lines: Column) -> Column:
    """Remove page artifacts, then map each line to the line item centred on it, or null."""
    return let(
        remove_page_artifacts(lines),
        lambda body: F.transform(
            body, lambda line, index: _parse_wrapped_item(body, line, index)
        ),
    )


def wrapped_items(lines: Column) -> Column:
    """Parse a printed email's line items, each wrapped over three or five lines. Amounts remain raw strings."""
    return F.array_compact(parse_wrapped_items_by_line(lines))


def _parse_block_item(block: Column) -> Column:
    values = (
        non_blank(F.regexp_extract(block, rf"(?d)\n{label}(.*)", 1))
        for label in BLOCK_LABELS
    )
    return _build_line_item(F.substring_index(block, "\n", 1), *values)


def block_items(lines: Column) -> Column:
    """Parse one line item from each block of labelled lines. Amounts remain raw strings."""
    return F.transform(
        drop_first(F.split(F.array_join(lines, "\n"), BLOCK_START_PATTERN)),
        _parse_block_item,
    )


def _parse_table_rows(table: Column) -> Column:
    split_rows = F.transform(
        F.split(table, "\n"), lambda line: F.transform(F.split(line, r"\|"), trim)
    )
    return let(
        split_rows,
        lambda rows: F.transform(
            drop_first(rows),
            lambda cells: F.struct(
                F.get(rows, 0).alias("headings"), cells.alias("cells")
            ),
        ),
    )


def parse_piped_rows(lines: Column) -> Column:
    """Parse all pipe-delimited table rows as ``struct<headings, cells>``, using the nearest preceding header."""
    piped_text = F.array_join(F.filter(lines, lambda line: line.contains("|")), "\n")
    return F.flatten(
        F.transform(
            F.regexp_extract_all(piped_text, F.lit(PIPED_TABLE_PATTERN), 0),
            _parse_table_rows,
        )
    )


def entry_from_item(item: Column) -> Column:
    """Convert a line item to a normalized entry."""
    return build_entry(
        item["document_number"], item["description"], signed_amount(item["amount_paid"])
    )


def wrapped_entries(lines: Column) -> Column:
    """Parse normalized entries from the wrapped rows of a printed email."""
    return F.transform(wrapped_items(lines), entry_from_item)


def piped_entries(lines: Column) -> Column:
    """Parse normalized entries from pipe-delimited tables."""
    return F.transform(
        parse_piped_rows(lines),
        lambda row: entry_from_cells(row["headings"], row["cells"]),
    )


def block_entries(lines: Column) -> Column:
    """Parse normalized entries from labelled blocks."""
    return F.transform(block_items(lines), entry_from_item)


def _entry_from_sentence(sentence: Column) -> Column:
    number, description, rest = (
        F.regexp_extract(sentence, LETTER_SENTENCE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return build_entry(number, description, signed_amount(rest))


def letter_entries(lines: Column) -> Column:
    """Parse normalized entries from the sentences of a letter."""
    return F.transform(
        F.filter(lines, lambda line: line.rlike(LETTER_SENTENCE_PATTERN)),
        _entry_from_sentence,
    )


TABLE_LAYOUTS: Mapping[str, Layout] = {
    "wrapped": wrapped_entries,
    "piped": piped_entries,
    "blocks": block_entries,
}
ALL_LAYOUTS: Mapping[str, Layout] = {**TABLE_LAYOUTS, "letter": letter_entries}


def read_layout(lines: Column, layouts: Mapping[str, Layout] = TABLE_LAYOUTS) -> Column:
    """Return ``struct<layout, entries>`` for the first layout that yields entries, or null. Later ones are skipped."""

    def try_layout(name: str) -> Column:
        return let(
            layouts[name](lines),
            lambda parsed: F.when(
                F.size(parsed) > 0,
                F.struct(F.lit(name).alias("layout"), parsed.alias("entries")),
            ),
        )

    return F.coalesce(*map(try_layout, layouts))

"""String helpers shared by all stages, for consistent whitespace handling and ASCII-only case folding."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def non_empty(text: Column | str) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def non_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return non_empty(trim(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def regex_any_of(literals: Iterable[str]) -> str:
    """Build a regular expression that matches any of the literal strings."""
    return "(?:" + "|".join(re.escape(literal) for literal in literals) + ")"


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring ASCII case."""
    return F.rlike(text, F.lit(f"(?i){regex_any_of(substrings)}"))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring ASCII case."""
    return F.rlike(text, F.lit(f"(?i)^{regex_any_of(prefixes)}"))


def equals_any(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals any of the values, ignoring ASCII case."""
    return F.rlike(text, F.lit(rf"(?i)^{regex_any_of(values)}\z"))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with its value.

    Other braces in the template are preserved, and the substituted values are not searched for placeholders.
    """
    placeholders = {f"{{{name}}}": value for name, value in values.items()}
    segments = re.split(f"({regex_any_of(placeholders)})", template)
    return F.concat(
        *(
            placeholders[segment] if segment in placeholders else F.lit(segment)
            for segment in segments
        )
    )

"""Column expressions for parsing, formatting and summing monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def signed_amount(text: Column) -> Column:
    """Parse an amount in accounting notation as an exact two-place decimal.

    Uses the first number in the text and negates it if the text contains an opening parenthesis or a minus sign:
    ``(1.50)``, ``*(1.50)``, ``-1.50`` and ``1.50-`` are all -1.50. Returns null if there is no number or it overflows.
    """
    sign = F.when(F.rlike(text, F.lit("[(-]")), "-").otherwise("")
    digits = F.replace(
        F.regexp_extract(text, r"[0-9][0-9,]*(?:\.[0-9]+)?", 0), F.lit(",")
    )
    return F.concat(sign, digits).try_cast(AMOUNT_TYPE)


def coerced_amount(text: Column, data_type: str = "double") -> Column:
    """Cast an amount for the output table after stripping everything except digits, dots and minus signs.

    Parentheses are stripped too, so ``(1.50)`` is positive; ``1.50-`` is null.
    """
    return F.regexp_replace(text, "[^0-9.-]", "").try_cast(data_type)


def parse_unsigned_amount(text: Column) -> Column:
    """Parse a payment total using only its digits and dots, so ``INR 3,500.00`` becomes 3500."""
    return F.regexp_replace(text, "[^0-9.]", "").try_cast("double")


def format_plain_decimal(number: Column) -> Column:
    """Format a number without scientific notation or rounding, e.g. ``12345678.9`` or ``0.0005``."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.rtrim(F.regexp_replace(text, r"E.*|\D", ""), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), exponent + 2 - F.length(digits)))
    above_one = F.concat(sign, F.overlay(padded, F.lit("."), exponent + 2, 0))
    return (
        F.when(~text.contains("E"), text)
        .when(exponent < 0, below_one)
        .otherwise(above_one)
    )


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amounts: Column | str) -> Column:
    """Return the exact sum of an array's non-null amounts, or 0 if there are none."""
    return F.aggregate(
        F.array_compact(amounts),
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + amount).cast(TOTAL_TYPE),
    )

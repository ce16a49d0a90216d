"""Fuzzy-match extracted customer names to accounts, using lossless blocking to avoid a cross join.

Each account name is split into segments. Two edits affect at most two segments, so the others also appear in the
misspelled name, possibly shifted. For each excluded pair, the remaining segments are hashed into a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.strings import ascii_upper, non_empty
from remitmill.operators.relational import best_per_group, deduplicate_document_rows

MAX_EDITS = 2
# With eight segments, a key covers three quarters of a name: more than the legal suffix that many names share.
SEGMENTS = 8


def normalize_name(name: Column | str) -> Column:
    """Collapse whitespace, trim and uppercase ASCII letters. Return null if the result is empty."""
    return non_empty(ascii_upper(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))))


def _with_blocking_keys(
    names: DataFrame, column: str, length_deltas: list[int]
) -> DataFrame:
    """Generate one blocking key for each pair of excluded segments and each combination of their length deltas."""
    combinations = (
        names.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 2))))
        .withColumn(
            "second", F.explode(F.sequence(F.col("first") + 1, F.lit(SEGMENTS - 1)))
        )
        .withColumn("first_growth", F.explode(F.lit(length_deltas)))
        .withColumn("second_growth", F.explode(F.lit(length_deltas)))
    )
    first, second = F.col("first"), F.col("second")
    total_delta = F.col("first_growth") + F.col("second_growth")
    account_length = F.length(column) - total_delta

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            F.floor(account_length * boundary / SEGMENTS).cast("int")
            for boundary in (start, stop)
        )
        return F.substring(column, begin + offset + 1, end - begin)

    key = F.xxhash64(
        account_length,
        first,
        second,
        slice_segments(F.lit(0), first, F.lit(0)),
        slice_segments(first + 1, second, F.col("first_growth")),
        slice_segments(second + 1, F.lit(SEGMENTS), total_delta),
    )
    return combinations.select(*names.columns, key.alias(f"{column}_key"))


def match_accounts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the closest account within two edits of each distinct customer name, and the number of tied accounts."""
    names = (
        deduplicate_document_rows(
            entries.filter(F.isnotnull("customer_name")), "customer_name"
        )
        .groupBy("customer_name")
        .agg(F.count("*").alias("entry_count"))
        .withColumn("printed", normalize_name("customer_name"))
    )
    account_names = (
        accounts.groupBy(normalize_name("customer_name").alias("known"))
        .agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("accounts"))
        .filter(F.isnotnull("known"))
    )
    candidates = (
        _with_blocking_keys(names, "printed", [-1, 0, 1])
        .join(
            _with_blocking_keys(account_names, "known", [0]),
            F.col("printed_key") == F.col("known_key"),
            "left",
        )
        .drop("printed_key", "known_key")
        .distinct()
    )
    distance = F.levenshtein("printed", "known")
    scored = candidates.withColumn(
        "edit_distance", F.when(distance <= MAX_EDITS, distance)
    )
    is_match = F.isnotnull("edit_distance")
    per_distance = scored.groupBy("customer_name", "entry_count", "edit_distance").agg(
        F.min(F.when(is_match, F.col("customer_id"))).alias("customer_id"),
        F.sum(F.when(is_match, F.col("accounts")).otherwise(0))
        .cast("int")
        .alias("tied_accounts"),
    )
    best_matches = best_per_group(
        per_distance,
        ["customer_name"],
        F.coalesce("edit_distance", F.lit(MAX_EDITS + 1)),
    )
    return best_matches.select(
        "customer_name", "entry_count", "customer_id", "edit_distance", "tied_accounts"
    )

"""Remove boilerplate lines that repeat across a site's pages, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import size_or_zero, let
from remitmill.functions.strings import trim
from remitmill.operators.relational import skew_safe_join, select_where_not_null
from remitmill.sinks.run_folder import RunFolder

# Ids may be null or duplicated, so pages are keyed by id and content hash. Unlike the host, this is never a hot key.
PAGE_KEY = ["doc_id", "content"]
# Pages with at least this share of characters in frequent lines count as duplicates, not originals with boilerplate.
DUPLICATE_SHARE_THRESHOLD = 2 / 3


def _hash_lines(text: Column) -> Column:
    """Return the hash of each trimmed line, or null for blank lines."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(trim(line) != "", F.xxhash64(trim(line))),
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def find_boilerplate_lines(
    pages_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return ``host, line_key`` for each host's boilerplate lines, given pages with columns ``host, text``.

    Both counts are partially aggregated before the shuffle, so skewed hosts and lines are safe.
    """
    pages_df = pages_df.filter(F.isnotnull("host"))
    host_counts_df = pages_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    lines_df = pages_df.select(
        "host",
        F.explode(F.array_distinct(F.array_compact(_hash_lines(pages_df.text)))).alias(
            "line_key"
        ),
    )
    repeated_df = (
        lines_df.groupBy("host", "line_key")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    frequencies_df = skew_safe_join(repeated_df, host_counts_df, ["host"])
    return frequencies_df.filter(F.col("pages") / F.col("host_pages") > ratio).select(
        "host", "line_key"
    )


def _exclude_duplicate_content(boilerplate_df: DataFrame) -> DataFrame:
    """Exempt lines on duplicate pages from removal if they occur mostly on such pages, as they are copied content."""
    frequent_share = (F.sum("line_size") / F.first("page_size")).alias("frequent_share")
    shares_df = (
        boilerplate_df.dropDuplicates([*PAGE_KEY, "position"])
        .groupBy(*PAGE_KEY)
        .agg(frequent_share)
    )
    flagged_df = skew_safe_join(
        boilerplate_df,
        shares_df.select(
            *PAGE_KEY,
            (F.col("frequent_share") >= DUPLICATE_SHARE_THRESHOLD).alias("in_copy"),
        ),
        PAGE_KEY,
    )
    line_flags_df = flagged_df.groupBy("host", "line_key").agg(
        (2 * F.count_if("in_copy") > F.count("*")).alias("is_copied")
    )
    return skew_safe_join(flagged_df, line_flags_df, ["host", "line_key"]).filter(
        ~(F.col("in_copy") & F.col("is_copied"))
    )


def remove_boilerplate(
    docs_df: DataFrame,
    host: Column | str,
    ratio: float = 0.02,
    min_pages: int = 3,
    spare_copies: bool = False,
    count_as: str | None = None,
    fewest_words: int = 0,
) -> DataFrame:
    """Remove boilerplate lines from ``doc_id, text, ...`` rows, optionally counting them in the column ``count_as``.

    A line is boilerplate if it appears on strictly more than ``ratio`` of a host's pages and on at least
    ``min_pages``, which protects small hosts. Lines are split on line feeds and trimmed for comparison. A line counts
    once per page, but every occurrence is removed. Blank lines are always kept.

    Every row counts as a page of its host, including duplicate rows and those with null or empty text. Texts that are
    null, empty or have no host are returned unchanged. A page containing only boilerplate becomes blank. Runtime is
    linear in text length. Other columns pass through regardless of name, and empty input returns no rows.

    Frequency alone also flags an article duplicated many times on one host. ``spare_copies`` preserves it in exact
    and near duplicates, so that downstream deduplication can keep one of them. A page is dropped if it has lines
    removed and fewer than ``fewest_words`` words remain.
    """
    pages_df = docs_df.select(F.struct("*"), host, "doc_id", "text").toDF(
        "row", "host", "doc_id", "text"
    )
    pages_df = pages_df.withColumn(
        "content", F.xxhash64("host", F.isnull("host"), "text")
    )
    sized_df = pages_df.select(
        *PAGE_KEY, "host", "text", F.length(trim("text")).alias("page_size")
    )
    exploded_df = sized_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("position", "line")
    ).drop("text")
    line_columns = {
        "line_key": F.xxhash64(trim("line")),
        "line_size": F.length("line") + 1,
    }
    lines_df = (
        exploded_df.filter(trim("line") != "").withColumns(line_columns).drop("line")
    )
    boilerplate_df = skew_safe_join(
        lines_df,
        find_boilerplate_lines(pages_df, ratio, min_pages),
        ["host", "line_key"],
    )
    if spare_copies:
        boilerplate_df = _exclude_duplicate_content(
            RunFolder(docs_df.sparkSession).save("frequent_lines", boilerplate_df)
        )
    removals_df = boilerplate_df.groupBy(*PAGE_KEY).agg(
        F.collect_set("position").alias("positions")
    )

    cleaned_row = F.col("row").withField(
        "text", _remove_lines(F.col("row.text"), F.col("positions"))
    )
    if count_as:
        cleaned_row = cleaned_row.withField(count_as, size_or_zero("positions"))

    def null_if_too_short(row: Column) -> Column:
        return F.when(
            F.isnull("positions")
            | row["text"].rlike(rf"^(?:\s*+\S++){{{fewest_words}}}"),
            row,
        )

    joined_df = skew_safe_join(
        pages_df.select("row", *PAGE_KEY), removals_df, PAGE_KEY, "left"
    )
    return select_where_not_null(
        joined_df, [], let(cleaned_row, null_if_too_short), "cleaned"
    ).select("cleaned.*")

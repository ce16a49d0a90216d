"""DataFrame operations that tolerate data skew, where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Document rows are shuffled in blocks of 2 ** 8 positions; running totals use blocks of 2 ** 12.
SHUFFLE_BLOCK_BITS = 8
BLOCK_BITS = 12


def select_deduplicated(
    df: DataFrame, *columns: Column | str, key: Sequence[str]
) -> DataFrame:
    """Select the key and the given columns, dropping duplicates caused by redelivery.

    Projecting first keeps the shuffle small, and duplicates are combined map-side.
    """
    return df.select(*key, *columns).distinct()


def deduplicate_document_rows(
    df: DataFrame, *columns: Column | str, position: str = "row_no"
) -> DataFrame:
    """Deduplicate like ``select_deduplicated``, optimized for many similar rows keyed by ``doc_id`` and position.

    Rows are shuffled in blocks of at most 256 adjacent positions, regardless of document size. Adjacent rows compress
    about twice as well as scattered rows, and stay in the same task for a later aggregation by document.
    """
    projected = df.select("doc_id", position, *columns)
    block = F.collect_set(F.struct(*projected.columns[1:])).alias("block")
    blocks = projected.groupBy(
        "doc_id", F.shiftright(position, SHUFFLE_BLOCK_BITS)
    ).agg(block)
    return blocks.select("doc_id", F.inline_outer("block"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_numbered(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    array: Column | str,
    position_col: str,
    element_col: str,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position and ``keep_cols``.

    For a plain explode, Spark infers a size filter that evaluates an expensive array two more times.
    An outer explode followed by a filter returns the same rows and evaluates it once.
    """
    exploded = df.select(
        *keep_cols, F.posexplode_outer(array).alias(position_col, element_col)
    )
    return exploded.filter(F.isnotnull(position_col)).withColumn(
        position_col, F.col(position_col) + 1
    )


def select_where_not_null(
    df: DataFrame, keep_cols: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Select ``keep_cols`` and an expensive expression, dropping rows where the expression is null.

    A filter would be pushed below the projection and evaluate the expression twice; exploding avoids that.
    """
    return df.select(*keep_cols, F.explode(F.array_compact(F.array(value))).alias(name))


def best_per_group(
    df: DataFrame, group_cols: Sequence[str], rank: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``rank`` in each group, plus any additional aggregates.

    Partial aggregation avoids collecting a whole group in one task. Only duplicate rows may tie on ``rank``.
    """
    best = F.min_by(
        F.struct(*(name for name in df.columns if name not in group_cols)), rank
    ).alias("best")
    return (
        df.groupBy(*group_cols)
        .agg(best, *aggregates)
        .select("*", "best.*")
        .drop("best")
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with at most one row per key. Null keys match.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, which isn't true
    of a lookup just grouped by the same keys. The null-safe comparison forces a separate shuffle of the lookup.
    """
    renamed = lookup.withColumnsRenamed({key: f"fact_{key}" for key in join_keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"fact_{key}")) for key in join_keys]
    return df.join(renamed, join_conditions, how).drop(
        *(f"fact_{key}" for key in join_keys)
    )


def in_range_of(df: DataFrame, column: str, day: str | None = None) -> Column:
    """Build a predicate that ``column`` lies between its min and max in ``df``. Computes the bounds eagerly.

    The predicate is pushed down to scans, so a join with a small part of a table skips unrelated files.
    Data skipping doesn't work on ``TIMESTAMP_NTZ``; in that case, pass its date column as ``day``, which may hold nulls.
    """
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower_bound, upper_bound = (
        F.lit(bound).cast(df.schema[column].dataType) for bound in bounds
    )
    is_in_range = F.col(column).between(lower_bound, upper_bound)
    if day is None:
        return is_in_range
    return is_in_range & (
        F.isnull(day)
        | F.col(day).between(lower_bound.cast("date"), upper_bound.cast("date"))
    )


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    position: str,
    tier: Column | None = None,
) -> DataFrame:
    """Add a cumulative sum of ``value`` per group, ordered by ``tier`` and the unique integer ``position``.

    No task processes a whole group: rows are summed within bounded blocks of positions, and only the block
    totals are combined per group. ``tier`` should have low cardinality.
    """
    block = F.shiftright(position, BLOCK_BITS)
    order_cols = {"block": block} if tier is None else {"tier": tier, "block": block}
    blocked = df.withColumns(order_cols)
    block_key = [*group_cols, *order_cols]

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = blocked.groupBy(*block_key).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *block_key, F.sum("total").over(offset_window).alias("offset")
    ).dropna(subset="offset")

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = blocked.withColumn(name, F.sum(value).over(running_window)).join(
        offsets, block_key, "left"
    )
    return joined.select(
        *df.columns, (F.col(name) + F.coalesce("offset", F.lit(0))).alias(name)
    )

"""Join helpers that avoid unnecessary shuffles of text and payload columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.operators.relational import skew_safe_join

# A hash table of this many ids takes about 30 MB.
MAX_BROADCAST_IDS = 1_000_000


def sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` distinct ``doc_id`` values by hash, deterministically across runs and retries."""
    return (
        df.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )


def sample_eligible_docs(
    docs: DataFrame, eligible: DataFrame, max_ids: int
) -> DataFrame:
    """Return the documents for a sample of up to ``max_ids`` eligible ids."""
    return docs.join(
        broadcast_if_small(sample_ids(eligible, max_ids), max_ids),
        "doc_id",
        "left_semi",
    )


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``doc_ids``. Counts the ids to decide whether to broadcast them."""
    return docs.join(
        broadcast_if_small(doc_ids.select("doc_id"), doc_ids.count()),
        "doc_id",
        "left_semi",
    )


def broadcast_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a column of at most ``max_rows`` 64-bit values if that bound is small enough."""
    return F.broadcast(ids) if max_rows <= MAX_BROADCAST_IDS else ids


def left_join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_key_threshold: int = 1_000,
) -> DataFrame:
    """Left-join a narrow, possibly skewed ``left`` with a wide ``right`` that was just grouped by the join keys.

    Most ``right`` rows avoid another shuffle. Those whose key occurs more than ``hot_key_threshold`` times in ``left``
    are selected by key hash before the grouping and go through a separate join that AQE can split.
    """
    keys = list(keys)
    key_counts = left.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = key_counts.filter(F.col("count") > hot_key_threshold).select("key_hash")
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return left.join(right, keys, "left")

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast_if_small(hot_keys, n_hot_keys),
            F.xxhash64(*keys) == F.col("key_hash"),
            how,
        )

    hot_joined = skew_safe_join(
        join_hot_keys(left, "left_semi"),
        join_hot_keys(right.dropna(subset=keys), "left_semi"),
        keys,
        "left",
    )
    return (
        join_hot_keys(left, "left_anti")
        .join(right, keys, "left")
        .unionByName(hot_joined)
    )

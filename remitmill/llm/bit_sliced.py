"""Exact top-k search by integer inner product, using a bit-sliced index.

For each block of rows, the index stores one bitmap per dimension and bit position. A query is scored against a whole
block by summing those bitmaps with full adders, which yields one bitmap per bit of the score. Scanning these from
the most significant bit down splits the rows into those above, below and tied at the top-k cutoff, with ties broken
by id (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001). Each pair of an index block and a query
block (a tile) is processed in one task and emits at most k rows per query.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.llm.batches import MEGABYTE, to_padded_matrix
from remitmill.sinks.run_folder import RunFolder

BLOCKS_SCHEMA = (
    "block long, vec_ids array<long>, lowest array<double>, depth long, slices binary"
)
HITS_SCHEMA = "query_id long, vec_id long, sort_key binary, digits string"
# Quantized components below this magnitude, and their differences, fit in int64. All others are called *wide*.
NATIVE_INT_LIMIT = float(1 << 62)


def filter_finite_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return the searchable rows of ``vec_id, embedding`` as ``vec_id, vector``, regardless of vector size.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored.
    """
    is_valid = F.isnotnull("vec_id") & F.forall(
        "embedding", lambda component: F.abs(component) < math.inf
    )
    grouped_by_id = embeddings_df.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped_by_id.agg(F.max("embedding").alias("vector"))


def quantize(values: np.ndarray, scale: int) -> np.ndarray:
    """Return floor(scale * x) for each x as int64, or as arbitrary-precision Python ints if any value is wide."""
    if np.abs(values).max(initial=0) < NATIVE_INT_LIMIT / scale:
        return np.floor(values * scale).astype(np.int64)
    return np.frompyfunc(lambda value: math.floor(Fraction(value) * scale), 1, 1)(
        values
    )


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], math.ceil(bits.shape[-1] / 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _bitmap_to_row_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _build_block_index(rows: pa.Table, scale: int) -> pa.Table:
    """Build one block's index, sorted by id. Components are stored as offsets from their dimension's minimum."""
    rows = rows.sort_by("vec_id")
    vectors = to_padded_matrix(rows["vector"])
    min_values = vectors.min(axis=0)
    quantized = quantize(vectors, scale)
    deltas = (quantized - quantized.min(axis=0)).T
    bit_depth = int(deltas.max(initial=1)).bit_length()
    slices = np.stack([_pack_bitmaps(deltas >> bit & 1) for bit in range(bit_depth)])
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": pa.array([rows["vec_id"].to_numpy()], pa.list_(pa.int64())),
            "lowest": pa.array([min_values], pa.list_(pa.float64())),
            "depth": [bit_depth],
            "slices": [slices.tobytes()],
        }
    )


def weighted_sum(
    slices: np.ndarray, attributes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the bit slices, least significant first, of a sum of attributes with non-negative weights.

    ``slices`` is indexed by bit position, attribute and word. Bitmaps are grouped by bit position, and full adders
    repeatedly reduce three of them to a sum and a carry until one remains (carry-save addition).
    """
    zero_bitmap = np.zeros((1, slices.shape[-1]), np.uint64)
    addends_by_bit = defaultdict(list)
    for shift in range(int(weights.max(initial=1)).bit_length()):
        for bit, bitmaps in enumerate(
            slices[:, attributes[weights >> shift & 1 == 1]], start=shift
        ):
            addends_by_bit[bit].append(bitmaps)
    sum_slices = []
    while addends_by_bit:
        addends = np.concatenate([*addends_by_bit.pop(len(sum_slices)), zero_bitmap])
        # Each step removes an even number of bitmaps, so keep the zero padding only if it makes the count odd.
        addends = addends if len(addends) % 2 else addends[:-1]
        while n_adders := len(addends) // 3:
            a = addends[:n_adders]
            b = addends[n_adders : 2 * n_adders]
            acc = addends[2 * n_adders : 3 * n_adders]
            partial_sum = a ^ b
            addends_by_bit[len(sum_slices) + 1].append(a & b | partial_sum & acc)
            acc ^= partial_sum
            addends = addends[2 * n_adders :]
        sum_slices.append(addends[0])
    return np.stack(sum_slices)


def top_k_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered row indices of the k highest-valued candidates. Ties go to the earlier row."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in slices[::-1]:
        tentative = selected | tied & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = tentative, tied & ~bit_slice
    selected_rows = _bitmap_to_row_indices(selected)
    return np.concatenate(
        (selected_rows, _bitmap_to_row_indices(tied)[: k - len(selected_rows)])
    )


def _encode_sort_key(score: int) -> bytes:
    """Encode an integer of any size as order-preserving bytes: a signed length prefix, then its two's complement."""
    length = score.bit_length() // 8 + 1
    length_prefix = 0x8000 + (length if score >= 0 else -length)
    return length_prefix.to_bytes(2, "big") + score.to_bytes(length, "big", signed=True)


def _search_block(index: pa.Table, queries: pa.Table, k: int, scale: int) -> pa.Table:
    hits = []
    if index.num_rows and queries.num_rows:
        (block,) = index.to_pylist()
        vec_ids = np.array(block["vec_ids"])
        bit_depth = block["depth"]
        min_values = quantize(np.array(block["lowest"]), scale).tolist()
        n_dims = len(min_values)
        stored_slices = np.frombuffer(block["slices"], np.uint64).reshape(
            bit_depth, n_dims, math.ceil(len(vec_ids) / 64)
        )
        # Negative weights use the attribute's complement, which offsets all scores in the block by the same amount.
        slices = np.concatenate((stored_slices, ~stored_slices), axis=1)
        for query_id, vector in zip(
            queries["vec_id"].to_pylist(),
            to_padded_matrix(queries["vector"]),
            strict=True,
        ):
            weights = quantize(vector[:n_dims], scale)
            score_slices = weighted_sum(
                slices,
                np.arange(len(weights)) + n_dims * (weights < 0),
                np.abs(weights),
            )
            negative_weight_sum = sum(weights[weights < 0].tolist())
            offset = (
                sum(map(operator.mul, weights.tolist(), min_values))
                + (2**bit_depth - 1) * negative_weight_sum
            )
            for row in top_k_rows(
                score_slices, _pack_bitmaps(vec_ids != query_id), k
            ).tolist():
                score_bytes = np.packbits(
                    score_slices[:, row // 64] >> row % 64 & 1, bitorder="little"
                )
                score = int.from_bytes(score_bytes.tobytes(), "little") + offset
                hits.append(
                    (query_id, vec_ids[row], _encode_sort_key(score), str(score))
                )
    hit_type = pa.struct(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "sort_key": pa.binary(),
            "digits": pa.string(),
        }
    )
    return pa.Table.from_struct_array(pa.array(hits, hit_type))


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1)))


def _replicate_to_blocks(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    return df.withColumn(
        block_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialized index table matching ``BLOCKS_SCHEMA``, with its block count and quantization scale."""

    blocks: DataFrame
    n_blocks: int
    scale: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        rows_per_block: int = 16_384,
        fraction_bits: int = 8,
        folder: RunFolder | None = None,
    ) -> BitSlicedIndex:
        """Index the output of ``filter_finite_vectors``, quantizing each component x to floor(2 ** fraction_bits * x).

        Blocks are hash-partitioned by id, so duplicate vectors don't cause skew. Wide vectors need many slices and
        go in separate blocks.
        """
        folder = folder or RunFolder(vectors_df.sparkSession)
        scale = 1 << fraction_bits
        is_wide = F.exists(
            "vector", lambda component: F.abs(component) >= NATIVE_INT_LIMIT / scale
        )
        row_counts = vectors_df.agg(
            F.greatest(F.count_if(~is_wide), F.lit(1)), F.count_if(is_wide)
        ).first()
        n_narrow, n_wide = (
            math.ceil(row_count / rows_per_block) for row_count in row_counts
        )
        assigned_df = vectors_df.withColumn(
            "block",
            F.when(is_wide, n_narrow + _assign_block(n_wide)).otherwise(
                _assign_block(n_narrow)
            ),
        )
        blocks_df = assigned_df.groupBy("block").applyInArrow(
            lambda rows: _build_block_index(rows, scale), BLOCKS_SCHEMA
        )
        return cls(folder.save("bit_slices", blocks_df), n_narrow + n_wide, scale)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        query_block_bytes: int = 8 * MEGABYTE,
        score_type: str = "long",
    ) -> DataFrame:
        """Return up to k highest inner products per query as ``query_id, rank, vec_id, score``.

        Queries must come from ``filter_finite_vectors``. The row with the query's own id is excluded, and ties go to
        the smaller id. Shorter or empty vectors are zero-padded. An empty index or query set returns no rows.

        Ranking is exact for scores of any magnitude. If a returned score overflows ``score_type``, the search fails
        with an error reporting that score. Use ``string`` to hold any score.
        """
        # The index is shuffled once per query block, so use only enough blocks to bound memory and keep cores busy.
        n_bytes = queries_df.agg(F.sum(8 * (F.size("vector") + 1))).first()[0] or 0
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        n_query_blocks = math.ceil(
            max(n_bytes / query_block_bytes, 2 * parallelism / self.n_blocks)
        )
        assigned_df = queries_df.select(
            "vec_id", "vector", _assign_block(n_query_blocks).alias("query_block")
        )
        # Tiles are small but compute-heavy, so base the partition count on the number of tiles, not on data size.
        n_partitions = min(self.n_blocks * n_query_blocks, 100_000)
        scale = self.scale
        index_tiles, query_tiles = (
            df.repartition(n_partitions, "block", "query_block").groupBy(
                "block", "query_block"
            )
            for df in (
                _replicate_to_blocks(self.blocks, "query_block", n_query_blocks),
                _replicate_to_blocks(assigned_df, "block", self.n_blocks),
            )
        )
        tiles = index_tiles.cogroup(query_tiles)
        hits_df = tiles.applyInArrow(
            lambda block, queries: _search_block(block, queries, k, scale), HITS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("sort_key"), "vec_id"
        )
        top_k_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        error_template = f"The score %s of query %d doesn't fit a {score_type}; search with score_type='string'."
        overflow_error = F.raise_error(
            F.format_string(error_template, "digits", "query_id")
        )
        score = F.coalesce(F.col("digits").try_cast(score_type), overflow_error)
        return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))

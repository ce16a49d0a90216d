"""Approximate nearest neighbour (ANN) search by cosine similarity, using forests of random projection trees.

A top-level routing tree, the *trunk*, is fitted on a bounded sample and partitions all distinct vectors into cells.
Each block of a cell has its own forest. A query first searches a block of its own cell (its home block) to bound the
distance to its neighbours, then probes only the blocks that the trunk places within the resulting search radius.
Within a block, it pops the leaves of all trees from one priority queue and scores their rows exactly, until the next
leaf falls outside the radius set by the current best rows.

There is no fixed candidate limit, so difficult data increases work rather than lowering recall. ``search_with_recall``
measures recall against brute force and increases ``reach``, the relative search radius, until the target is met.
"""

from __future__ import annotations

import functools
import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.llm.batches import to_padded_matrix
from remitmill.llm.projection_trees import Forest
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder

log = logging.getLogger(__name__)

BLOCK_KEY = ["cell", "part"]
HITS_SCHEMA = "query_id long, vec_id long, score double"
# A leaf is searched if its distance is at most this fraction of the squared distance to the k-th best row.
DEFAULT_SEARCH_RADIUS = 0.35
# The trunk has no other trees to compensate for its misses, so its search radius is scaled up by this factor.
TRUNK_RADIUS_FACTOR = 16
LEAVES_PER_STEP = 32
SAMPLE_PER_CELL = 256


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, digest`` for finite, nonzero vectors, with one row per non-null id."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid = embeddings.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    return by_id.withColumn(
        "digest", F.struct(*(F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)))
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors, keeping the lowest id. Partial aggregation merges duplicates before the shuffle."""
    return df.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.min("vector").alias("vector")
    )


def _sample_by_hash(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by hash, capped at twice that number."""
    sampled = df.filter(
        F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(max(n_rows, 1)))
        < sample_size
    )
    return sampled.orderBy("vec_id").limit(2 * sample_size)


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors resized to ``dim``, and their norms. Power-of-two scaling avoids overflow and preserves cosines."""
    matrix = to_padded_matrix(vectors, dim)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :dim], np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors, dim)
    return matrix / norms[:, None]


def _max_search_distance(reach: float, min_score: float) -> float:
    """Scale the squared distance between unit vectors, 2 - 2 * cosine, by ``reach``, with an epsilon for rounding."""
    return reach * (2 - 2 * min_score + 1e-12)


def _build_block_index(
    rows: pa.Table, dim: int, n_trees: int, leaf_rows: int
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    block = rows.select(BLOCK_KEY).slice(0, 1)
    seed = [1, *block.to_pylist()[0].values()]
    forest = Forest.grow(
        _to_unit_vectors(rows["vector"], dim),
        n_trees,
        math.ceil(len(rows) / leaf_rows),
        seed,
    )
    for name in ("vec_id", "vector"):
        block = block.append_column(
            name, pa.ListArray.from_arrays([0, len(rows)], rows[name].combine_chunks())
        )
    return block.append_column("forest", pa.array([forest.to_bytes()]))


def _find_nearest_rows(
    forest: Forest,
    matrix: np.ndarray,
    norms: np.ndarray,
    query: tuple[np.ndarray, float, float],
    k: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's top-k row indices and cosine similarities for a (vector, norm, minimum score) query."""
    vector, norm, min_score = query
    top_rows = np.zeros(0, np.int64)
    scores = np.zeros(0)
    queue = forest.leaves_near(vector / norm)
    is_unvisited = np.ones(len(matrix), bool)
    while is_unvisited.any():
        is_candidate = np.full(len(matrix), reach == math.inf)
        for leaf_distance, tree, leaf in itertools.islice(queue, LEAVES_PER_STEP):
            if leaf_distance > _max_search_distance(reach, min_score):
                break
            is_candidate[forest.rows_in(tree, leaf)] = True
        if not is_candidate.any():
            break
        rows = np.flatnonzero(is_candidate & is_unvisited)
        is_unvisited[rows] = False
        cosines = np.einsum("ij,j->i", matrix[rows], vector) / (norms[rows] * norm)
        top_rows = np.append(top_rows, rows[cosines >= min_score])
        scores = np.append(scores, cosines[cosines >= min_score])
        order = np.lexsort((top_rows, -scores))[:k]
        top_rows, scores = top_rows[order], scores[order]
        min_score = scores[-1] if len(scores) == k else min_score
    return top_rows, scores


def _search_block(block: pa.Table, queries: pa.Table, k: int, reach: float) -> pa.Table:
    hits = []
    if block.num_rows and queries.num_rows:
        forest = Forest.from_bytes(block["forest"][0].as_py())
        vec_ids = block["vec_id"][0].values.to_numpy()
        dim = forest.directions.shape[-1]
        matrix, norms = _rescale_vectors(block["vector"][0].values, dim)
        query_tuples = zip(
            *_rescale_vectors(queries["vector"], dim),
            queries["floor"].to_pylist(),
            strict=True,
        )
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_tuples, strict=True
        ):
            rows, scores = _find_nearest_rows(forest, matrix, norms, query, k, reach)
            hits += zip(
                itertools.repeat(query_id), vec_ids[rows].tolist(), scores.tolist()
            )
    fields = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(hits, fields))


def _add_candidate_cells(
    trunk: Forest, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column listing the cells within the radius set by each query's minimum score (``floor``)."""

    def find_cells(unit_vector: np.ndarray, min_score: float) -> list[int]:
        max_distance = _max_search_distance(TRUNK_RADIUS_FACTOR * reach, min_score)
        return [
            cell
            for _, _, cell in itertools.takewhile(
                lambda leaf: leaf[0] <= max_distance, trunk.leaves_near(unit_vector)
            )
        ]

    for batch in batches:
        cells = map(
            find_cells,
            _to_unit_vectors(batch["vector"], trunk.directions.shape[-1]),
            batch["floor"].to_pylist(),
        )
        yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))


def _assign_cell(trunk: Forest) -> Column:
    def route_to_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            trunk.home_leaves(_to_unit_vectors(vectors, trunk.directions.shape[-1]))
        )

    return F.arrow_udf(route_to_cells, "long")("vector")


def _count_shards(
    df: DataFrame, keys: list[str], output_col: str, rows_per_shard: int
) -> DataFrame:
    """Count the shards of about ``rows_per_shard`` rows needed for each key."""
    return df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_shard).alias(output_col)
    )


def _assign_shard(count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(count_col)), count_col)


def _explode_shards(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class ForestIndex:
    """ANN index of a trunk and three stored tables: ``n_parts`` per cell, blocks, and each row's canonical ``first_id``."""

    trunk: Forest
    cells: DataFrame
    blocks: DataFrame
    members: DataFrame
    folder: RunFolder
    queries_per_task: int = 8_192

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_trees: int = 16,
        leaf_rows: int = 64,
        block_rows: int = 16_384,
        sample_rows: int = 32_768,
        folder: RunFolder | None = None,
    ) -> ForestIndex:
        """Index all ``vec_id, embedding`` rows. Only the trunk is fitted on a sample, of up to about ``sample_rows``.

        A cell with more than ``block_rows`` distinct vectors is hash-partitioned into several blocks. Rows are skipped
        if the id or vector is null, the vector is empty or zero, or a component is null or not finite. For duplicate
        ids, the greatest vector is kept. Shorter vectors are zero-padded. Other columns are ignored, and an empty
        index returns no hits.
        """
        folder = folder or RunFolder(embeddings.sparkSession)
        vectors = folder.save("vectors", _filter_valid_vectors(embeddings))
        distinct = folder.save("distinct_vectors", _deduplicate_vectors(vectors))
        n_vectors, dim = distinct.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        # Cell sizes vary, so target a slightly smaller size to fit most cells in a single block.
        n_cells = max(1, math.ceil(1.25 * n_vectors / block_rows))
        sample = _sample_by_hash(
            distinct.drop("digest"),
            n_vectors,
            min(sample_rows, SAMPLE_PER_CELL * n_cells),
        ).toArrow()
        trunk = Forest.grow(_to_unit_vectors(sample["vector"], dim), 1, n_cells, [0])

        assigned = distinct.select(
            "vec_id", "vector", _assign_cell(trunk).alias("cell")
        )
        cells = folder.save(
            "cells", _count_shards(assigned, ["cell"], "n_parts", block_rows)
        )
        by_block = (
            skew_safe_join(assigned, cells, ["cell"])
            .withColumn("part", _assign_shard("n_parts"))
            .groupBy(*BLOCK_KEY)
        )
        vector_type = vectors.schema["vector"].dataType.simpleString()
        schema = f"cell long, part long, vec_id array<long>, vector array<{vector_type}>, forest binary"
        blocks = by_block.applyInArrow(
            lambda block: _build_block_index(block, dim, n_trees, leaf_rows), schema
        )
        canonical_ids = distinct.select("digest", F.col("vec_id").alias("first_id"))
        members = skew_safe_join(vectors, canonical_ids, ["digest"]).select(
            "first_id", "vec_id"
        )
        index = cls(
            trunk,
            cells,
            folder.save("forests", blocks),
            folder.save("members", members),
            folder,
        )
        tables = F.lit(
            [folder.current(name) for name in ("cells", "forests", "members")]
        ).alias("tables")
        folder.save(
            "manifest",
            folder.spark.range(0, 1, 1, 1).select(
                F.lit(trunk.to_bytes()).alias("trunk"), tables
            ),
        )
        return index

    @classmethod
    def load(
        cls, index_folder: RunFolder, folder: RunFolder | None = None
    ) -> ForestIndex:
        """Load the latest completed index from ``index_folder``. Searches write to a separate ``folder``.

        A build writes the manifest listing its tables last, so a failed build leaves the previous index active.
        """
        spark = index_folder.spark
        manifest = index_folder.current("manifest")
        if manifest is None:
            raise FileNotFoundError(
                f"No index has been completed in {index_folder.root}."
            )
        trunk, tables = spark.read.parquet(manifest).first()
        return cls(
            Forest.from_bytes(trunk),
            *map(spark.read.parquet, tables),
            folder or RunFolder(spark),
        )

    def search(
        self, queries: DataFrame, k: int, reach: float = DEFAULT_SEARCH_RADIUS
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the k nearest rows found per query, or all if there are fewer.

        Queries have the same schema and validation rules as indexed rows. The row with the query's own id is excluded.
        Scores are exact cosine similarities, with ties broken by the smaller id. An infinite ``reach`` scores every
        row (brute force).
        """
        valid_queries = self.folder.save("queries", _filter_valid_vectors(queries))
        assigned = skew_safe_join(
            _deduplicate_vectors(valid_queries).withColumn(
                "cell", _assign_cell(self.trunk)
            ),
            self.cells,
            ["cell"],
            "left",
        )
        distinct_queries = self.folder.save(
            "distinct_queries", assigned.withColumn("part", _assign_shard("n_parts"))
        )
        # Fetch k + 1 vectors and up to k + 1 ids for each, so that enough remain after removing the self-match.
        nearest = self._nearest_vectors(distinct_queries, k + 1, reach).toDF(
            "asked_id", "rank", "first_id", "score"
        )
        member_rank = F.row_number().over(
            Window.partitionBy("first_id").orderBy("vec_id")
        )
        top_members = self.members.withColumn("place", member_rank).filter(
            F.col("place") <= k + 1
        )
        with_ids = skew_safe_join(
            nearest,
            top_members.groupBy("first_id").agg(F.collect_list("vec_id").alias("ids")),
            ["first_id"],
        )
        results = with_ids.groupBy("asked_id").agg(
            F.collect_list(F.struct("ids", "score")).alias("answer")
        )

        by_digest = results.join(
            distinct_queries.select("digest", F.col("vec_id").alias("asked_id")),
            "asked_id",
        )
        by_query = skew_safe_join(valid_queries, by_digest, ["digest"]).select(
            F.col("vec_id").alias("query_id"), F.inline("answer")
        )
        hits = by_query.withColumn("vec_id", F.explode("ids"))
        return _rank_top_k(hits.filter(F.col("vec_id") != F.col("query_id")), k)

    def search_with_recall(
        self,
        queries: DataFrame,
        k: int,
        least_recall: float = 0.95,
        sample_queries: int = 200,
    ) -> tuple[DataFrame, float]:
        """Return the saved ``search`` result and its recall against brute force on a sample of the queries.

        The search radius is doubled until the recall is at least ``least_recall``.
        """
        sample = _sample_by_hash(queries, queries.count(), sample_queries)
        exact = self.folder.save("exact_neighbours", self.search(sample, k, math.inf))
        n_exact = exact.count()
        reach = DEFAULT_SEARCH_RADIUS
        while True:
            neighbours = self.folder.save("neighbours", self.search(queries, k, reach))
            recall = 1 - exact.join(
                neighbours, ["query_id", "vec_id"], "left_anti"
            ).count() / max(n_exact, 1)
            log.info("Recall %.3f at reach %g", recall, reach)
            if recall >= least_recall or reach == math.inf:
                return neighbours, recall
            reach = 2 * reach if reach < 16 else math.inf

    def _nearest_vectors(self, queries: DataFrame, k: int, reach: float) -> DataFrame:
        """Find each query's top-k distinct vectors in its home block, then in other blocks within the search radius."""
        home_hits = self.folder.save(
            "home_hits",
            self._visit(queries.withColumn("floor", F.lit(-math.inf)), k, reach),
        )
        min_scores = home_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded = queries.join(min_scores, "vec_id", "left").select(
            "vec_id",
            "vector",
            F.struct(*BLOCK_KEY).alias("home"),
            F.coalesce("floor", F.lit(-math.inf)).alias("floor"),
        )
        route = functools.partial(_add_candidate_cells, self.trunk, reach)
        routed = bounded.mapInArrow(
            route, bounded.withColumn("cells", F.lit(None).cast("array<long>")).schema
        )
        query_cells = skew_safe_join(
            routed.withColumn("cell", F.explode("cells")), self.cells, ["cell"]
        )
        other_blocks = query_cells.withColumn(
            "part", _explode_shards("n_parts")
        ).filter(F.struct(*BLOCK_KEY) != F.col("home"))
        probes, has_probes = self.folder.save_and_check(
            "visits", other_blocks.select("vec_id", "floor", *BLOCK_KEY), F.lit(True)
        )
        if not has_probes:
            return _rank_top_k(home_hits, k)
        return _rank_top_k(
            home_hits.union(
                self._visit(
                    probes.join(queries.select("vec_id", "vector"), "vec_id"), k, reach
                )
            ),
            k,
        )

    def _visit(self, probes: DataFrame, k: int, reach: float) -> DataFrame:
        """Search each probe's block and return ``HITS_SCHEMA`` rows. Hot blocks are replicated across several tasks."""
        task_counts = _count_shards(probes, BLOCK_KEY, "n_tasks", self.queries_per_task)
        blocks = self.blocks.join(task_counts, BLOCK_KEY).withColumn(
            "task", _explode_shards("n_tasks")
        )
        block_queries = skew_safe_join(
            probes.select("vec_id", "vector", "floor", *BLOCK_KEY),
            task_counts,
            BLOCK_KEY,
        )
        # Search is compute-heavy on little data, so AQE must not coalesce these partitions by size.
        n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grouped_blocks, grouped_queries = (
            side.drop("n_tasks")
            .repartition(n_partitions, *BLOCK_KEY, "task")
            .groupBy(*BLOCK_KEY, "task")
            for side in (
                blocks,
                block_queries.withColumn("task", _assign_shard("n_tasks")),
            )
        )
        return grouped_blocks.cogroup(grouped_queries).applyInArrow(
            lambda block, queries: _search_block(block, queries, k, reach), HITS_SCHEMA
        )

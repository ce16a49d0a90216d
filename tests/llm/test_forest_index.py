import math
from dataclasses import replace

import numpy as np
import pytest

from remitmill.llm import queries
from remitmill.llm.forest_index import ForestIndex
from remitmill.llm.projection_trees import Forest
from tests.llm.support import TABLES, read_stored_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def embeddings(spark, vectors):
    return make_df(
        spark,
        TABLES["embeddings"],
        vectors.items() if isinstance(vectors, dict) else vectors,
    )


def make_random_vectors(n_vectors, dim):
    return dict(
        enumerate(
            np.random.default_rng(n_vectors)
            .standard_normal((n_vectors, dim), np.float32)
            .tolist()
        )
    )


def cosine_similarity(a, b):
    return (
        math.fsum(x * y for x, y in zip(a, b, strict=False))
        / math.hypot(*a)
        / math.hypot(*b)
    )


def brute_force_search(vectors, query_ids, k):
    return [
        (query_id, rank, vec_id)
        for query_id in sorted(query_ids)
        for scored in [
            [
                (-cosine_similarity(vectors[query_id], vectors[other]), other)
                for other in vectors
                if other != query_id
            ]
        ]
        for rank, (_, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


def compute_recall(hits, exact):
    return len(
        {(hit[0], hit[2]) for hit in hits} & {(hit[0], hit[2]) for hit in exact}
    ) / len(exact)


def test_leaves_near_yields_every_leaf_once_nearest_first():
    vectors = np.array(list(make_random_vectors(101, 5).values()))
    forest = Forest.from_bytes(Forest.grow(vectors, 3, 8, [1]).to_bytes())
    leaves = list(forest.leaves_near(vectors[7]))
    assert [leaf[0] for leaf in leaves] == sorted(leaf[0] for leaf in leaves)
    assert all(
        distance == 0 and 7 in forest.rows_in(tree, leaf)
        for distance, tree, leaf in leaves[:3]
    )
    assert leaves[0][2] == forest.home_leaves(vectors)[7]
    assert (
        np.bincount(
            np.concatenate([forest.rows_in(*leaf[1:]) for leaf in leaves])
        ).tolist()
        == [3] * 101
    )


def test_low_dimensional_search_prunes_most_blocks_with_high_recall(spark, folder):
    vectors = make_random_vectors(3_000, 3)
    df = embeddings(spark, vectors)
    index = ForestIndex.build(df, n_trees=8, leaf_rows=8, block_rows=128, folder=folder)
    hits = collect_sorted_rows(index.search(df.filter("vec_id % 50 = 0"), 5))
    assert (
        compute_recall(hits, brute_force_search(vectors, range(0, 3_000, 50), 5))
        >= 0.95
    )
    assert (
        spark.read.parquet(folder.current("visits")).count()
        < 60 * index.blocks.count() / 4
    )


def test_search_expands_until_target_recall_is_reached(spark):
    vectors = make_random_vectors(1_500, 32)
    df = embeddings(spark, vectors)
    index = replace(
        ForestIndex.build(df, n_trees=1, leaf_rows=8, block_rows=400, sample_rows=2),
        queries_per_task=9,
    )
    hits, recall = index.search_with_recall(
        df.filter("vec_id % 50 = 0"), 5, least_recall=0.9
    )
    assert recall == pytest.approx(
        compute_recall(
            collect_sorted_rows(hits),
            brute_force_search(vectors, range(0, 1_500, 50), 5),
        )
    )
    assert recall >= 0.9 and not index.folder.current("neighbours").endswith("v00001")


def test_duplicate_vectors_are_indexed_once_and_ties_break_by_id(spark):
    vectors = make_random_vectors(40, 4) | dict.fromkeys(
        range(40, 2_000), [1.0, 2.0, 3.0, 4.0]
    )
    df = embeddings(spark, vectors)
    index = ForestIndex.build(df, block_rows=16)
    assert sum(len(ids) for (ids,) in collect_sorted_rows(index.blocks, "vec_id")) == 41
    hits = index.search(df.filter("vec_id IN (3, 40, 42, 1999)"), 5, math.inf)
    assert collect_sorted_rows(
        hits, "query_id", "rank", "vec_id"
    ) == brute_force_search(vectors, [3, 40, 42, 1999], 5)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        1: [1.0, 0.0],
        2: [2.0**127, 2.0**126],
        3: [-(2.0**-140)],
        -4: [0.0, 1.0, 1.0],
    }
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*valid.items(), *invalid, (1, [1.0, 0.0])]),
        "vector",
        "digest",
        "cell",
    )
    hits = collect_sorted_rows(ForestIndex.build(df).search(df, 5))
    assert [hit[:3] for hit in hits] == brute_force_search(valid, valid, 5)
    assert [hit[3] for hit in hits] == pytest.approx(
        [cosine_similarity(valid[hit[0]], valid[hit[2]]) for hit in hits]
    )


def test_empty_index_returns_no_hits(spark):
    index = ForestIndex.build(embeddings(spark, []))
    hits, recall = index.search_with_recall(embeddings(spark, {1: [1.0, 2.0]}), 5)
    assert (collect_sorted_rows(hits), recall) == ([], 1.0)


def test_job_reaches_90_percent_recall_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(data_dir, "embeddings")
    }
    hits = collect_sorted_rows(queries.approximate_neighbours(spark, data_dir))
    exact = brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert len(hits) == len(exact) and compute_recall(hits, exact) >= 0.9
    assert [hit[3] for hit in hits] == pytest.approx(
        [cosine_similarity(vectors[h[0]], vectors[h[2]]) for h in hits], abs=1e-14
    )


def test_loads_complete_index_after_interrupted_rebuild(spark, folder):
    with pytest.raises(FileNotFoundError):
        ForestIndex.load(folder)
    vectors = make_random_vectors(60, 4)
    index = ForestIndex.build(embeddings(spark, vectors), block_rows=20, folder=folder)
    folder.save("cells", index.cells.limit(0))
    hits = ForestIndex.load(folder).search(embeddings(spark, vectors), 3, math.inf)
    assert collect_sorted_rows(
        hits, "query_id", "rank", "vec_id"
    ) == brute_force_search(vectors, vectors, 3)

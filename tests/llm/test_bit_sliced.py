import math
import operator
import random
from fractions import Fraction

import pytest

from remitmill.llm.bit_sliced import BitSlicedIndex, filter_finite_vectors
from remitmill.llm.queries import exact_neighbours
from tests.llm.support import (
    assert_matches_sql,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def search_all(spark, rows, k, rows_per_block=100, **options):
    vectors = filter_finite_vectors(
        with_conflicting_columns(
            make_df(spark, SCHEMA, rows), "vector", "block", "score", "rank"
        )
    )
    return BitSlicedIndex.build(vectors, rows_per_block).search(vectors, k, **options)


def brute_force_search(rows, k):
    vectors = {
        vec_id: [math.floor(256 * Fraction(component)) for component in vector]
        for vec_id, vector in rows
    }
    hits = []
    for query_id, query in sorted(vectors.items()):
        scored = sorted(
            (-sum(map(operator.mul, query, other)), vec_id)
            for vec_id, other in vectors.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return hits


@pytest.mark.parametrize("spread", [0.004, 1, 50_000])
def test_multi_block_search_matches_brute_force(spark, spread):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(7)])
        for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 310)]
    assert collect_sorted_rows(
        search_all(spark, rows, 5, rows_per_block=130, query_block_bytes=2_000)
    ) == brute_force_search(rows, 5)


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid = [
        (1, [1.0, -0.001, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 0.0]),
        (5, [-1.0, 3.0]),
    ]
    invalid = [
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [1.0, -math.inf]),
        (None, [1.0]),
    ]
    duplicates = [valid[0], (5, [-2.0, 9.0])]
    assert collect_sorted_rows(
        search_all(spark, valid + invalid + duplicates, 9, rows_per_block=2)
    ) == brute_force_search(valid, 9)


def test_finds_vector_with_very_large_component(spark):
    rows = [(1, [1.0, 0.0]), (2, [9.0, 2e16]), (3, [2.0, 0.0])]
    hits = collect_sorted_rows(search_all(spark, rows, 2))
    assert hits[0] == (1, 1, 2, 9 * 256 * 256) and hits == brute_force_search(rows, 2)


def test_ranks_scores_of_any_magnitude_exactly(spark):
    values = [1.0, -0.5, 1e12, 1e12 + 1, -1e12, 3e38, -3e38, 1.7e308]
    rows = [(vec_id, [value, vec_id / 3]) for vec_id, value in enumerate(values)]
    hits = collect_sorted_rows(
        search_all(spark, rows, 5, rows_per_block=3, score_type="string")
    )
    assert hits == [(*hit, str(score)) for *hit, score in brute_force_search(rows, 5)]


def test_overflow_raises_only_for_returned_scores(spark):
    rows = [(1, [1e12]), (2, [-1e12]), (3, [0.0])]
    assert collect_sorted_rows(search_all(spark, rows, 1)) == brute_force_search(
        rows, 1
    )
    with pytest.raises(Exception, match="doesn't fit a long"):
        search_all(spark, rows, 2).collect()


def test_single_vector_has_no_neighbours(spark):
    assert search_all(spark, [(1, [1.0])], 5).isEmpty()


def test_job_matches_sql_without_cross_join(spark, sample_tables):
    result = exact_neighbours(spark, sample_tables)
    assert_matches_sql(result, sample_tables, "exact_neighbours")
    assert "Join" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)

"""Tests for how often requests and replies are scanned. All requests, extractors and replies are synthetic."""

import pytest
from pyspark.sql import functions as F

from remitmill.extractors.cache import ReplyCache, split_into_batches
from remitmill.extractors.extractor import Extractor
from tests.support import make_df, collect_sorted_rows, count_input_rows

UPPERCASE_EXTRACTOR = Extractor.from_expression("shouting", F.upper)


def requests(spark, start, end):
    return make_df(
        spark, "request string", [(f"r{number}",) for number in range(start, end)]
    )


def test_new_requests_scan_cached_replies_once(spark, folder):
    cache = ReplyCache(spark, folder.root)
    cache.answer(requests(spark, 0, 1_000), UPPERCASE_EXTRACTOR)
    assert (
        1_000
        <= count_input_rows(
            spark,
            lambda: cache.answer(
                requests(spark, 1_000, 1_010), UPPERCASE_EXTRACTOR
            ).collect(),
        )
        < 2_000
    )


@pytest.mark.parametrize("calls_per_portion", [3, 100])
def test_cache_handles_cached_new_duplicate_and_null_requests(
    spark, folder, calls_per_portion
):
    cache = ReplyCache(spark, folder.root, calls_per_portion)
    for texts in (
        [],
        ["a", "a", "b", ""],
        ["a", "a", "b", ""],
        [None, None, "a", "c", "c"],
    ):
        replies_df = cache.answer(
            make_df(spark, "place int, request string", enumerate(texts)),
            UPPERCASE_EXTRACTOR,
        )
        assert collect_sorted_rows(replies_df, "place", "content") == list(
            enumerate(text and text.upper() for text in texts)
        )


def test_loose_upper_bound_does_not_produce_undersized_batches(spark):
    batches = split_into_batches(requests(spark, 0, 30), "request", 10, at_most=300)
    assert len(batches) == 3
    assert sorted(
        row for batch_df in batches for row in collect_sorted_rows(batch_df)
    ) == collect_sorted_rows(requests(spark, 0, 30))

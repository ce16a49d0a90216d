from contextlib import ExitStack

import pytest

from remitmill.plans.documents.texts import header_metadata
from remitmill.plans.expected import load_expected_sql
from remitmill.plans.runs.recorded import folder_to_csv_run
from remitmill.session import (
    BATCH_SETTING,
    BYTES_PER_BATCH,
    PARTITIONS_SETTING,
    settings,
    small_batches,
)
from tests.support import assert_matches_sql


def test_repartitioning_is_opt_in_and_preserves_results(spark, sample_tables):
    assert header_metadata(spark, sample_tables).rdd.getNumPartitions() == 1
    with settings(spark, {PARTITIONS_SETTING: "5"}):
        assert header_metadata(spark, sample_tables).rdd.getNumPartitions() == 5
        for job in (header_metadata, folder_to_csv_run):
            assert_matches_sql(
                job(spark, sample_tables),
                sample_tables,
                load_expected_sql(job.__name__),
            )


def test_batch_size_is_restored_only_after_last_context_exits_even_on_error(spark):
    with settings(spark, {BATCH_SETTING: "32m"}), ExitStack() as first_context:
        first_context.enter_context(small_batches(spark))
        with pytest.raises(OSError), small_batches(spark):
            first_context.close()
            assert spark.conf.get(BATCH_SETTING) == str(BYTES_PER_BATCH)
            raise OSError
        assert spark.conf.get(BATCH_SETTING) == "32m"

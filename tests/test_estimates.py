"""Tests comparing approximate aggregations with exact results."""

import math
from datetime import datetime

import pytest

from remitmill.plans.ledger.reports import approx_unique_invoices
from remitmill.plans.model_calls.timings import approx_stage_time_quantiles
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path,
        **(EdgeCaseTableGenerator(seed=4).all() if request.param == "odd" else {}),
    )


def test_distinct_invoices_are_estimated_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT 'customer', customer_name, count(DISTINCT invoice_number) FROM settled_entries GROUP BY customer_name
        UNION ALL SELECT 'all', NULL, count(DISTINCT invoice_number) FROM settled_entries""",
    )
    estimates = {
        (scope, name): count
        for scope, name, count in approx_unique_invoices(spark, data_dir).collect()
    }
    assert estimates == {
        (scope, name): pytest.approx(count, rel=0.05)
        for scope, name, count in exact_rows
    }


def test_sketches_stay_small_and_merge_across_months(spark, tmp_path, folder):
    rows = [
        {"invoice_number": str(number or ""), "processed_at": datetime(2026, month, 1)}
        for number in range(30_000)
        for month in (1, 2)
    ]
    estimates_df = approx_unique_invoices(
        spark, write_tables(tmp_path, settled_entries=rows), folder.root
    )
    assert [
        count for (count,) in collect_sorted_rows(estimates_df, "approx_invoices")
    ] == pytest.approx([30_000] * 2, rel=0.05)
    sketches = collect_sorted_rows(
        spark.read.parquet(folder.current("sketches")), "month", "sketch"
    )
    assert [(month, len(sketch) < 17_000) for month, sketch in sketches] == [
        ("2026-01", True),
        ("2026-02", True),
    ]


def test_quantiles_are_observed_durations_within_rank_error_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT provider, stage, list(duration_s ORDER BY duration_s) FROM (SELECT DISTINCT * FROM stage_timings)
        WHERE isfinite(duration_s) AND duration_s >= 0 GROUP BY ALL ORDER BY ALL""",
    )
    approx_rows = collect_sorted_rows(approx_stage_time_quantiles(spark, data_dir))
    for (provider, stage, durations), row in zip(exact_rows, approx_rows, strict=True):
        timeout, count = {"table_extraction": 300, "normalize": 60}.get(
            stage, math.inf
        ), len(durations)
        assert row[:4] == (
            provider,
            stage,
            count,
            sum(duration > timeout for duration in durations),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert (
                estimate
                in durations[
                    max(int((quantile - 0.001) * count) - 1, 0) : math.ceil(
                        (quantile + 0.001) * count
                    )
                ]
            )

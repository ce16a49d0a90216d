"""Jobs that measure and compare provider latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors import trials
from remitmill.operators import timings
from remitmill.operators.pages import collect_pages, filter_readable_pdfs
from remitmill.operators.relational import union_by_name
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def provider_comparison_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the runs of different providers on the same document, and write the comparison as JSON."""
    comparison = timings.compare_runs(read_table(spark, data_dir, "stage_timings"))
    return RunFolder(spark, output).report("comparison", comparison)


def timed_provider_trial(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    providers: Sequence[trials.TrialProvider] = (trials.RULES, trials.PATTERNS),
) -> DataFrame:
    """Benchmark each provider on every readable PDF in three timed stages and count the extracted results.

    Providers run sequentially to avoid resource contention. Each provider's entries and records are saved
    under ``providers``, the timings in ``stage_timings``, and the timing summary in the ``comparison`` report.
    """
    folder = RunFolder(spark, output)
    files = filter_readable_pdfs(read_table(spark, data_dir, "advice_files"))
    documents = files.join(
        collect_pages(read_table(spark, data_dir, "advice_pages")), "doc_id", "left"
    )
    providers_folder = folder.subfolder("providers")
    runs = [
        providers_folder.save(provider.name, trials.run_provider(documents, provider))
        for provider in providers
    ]
    stage_timings = folder.save(
        "stage_timings", union_by_name(map(trials.run_timings, runs))
    )
    folder.report("comparison", timings.compare_runs(stage_timings))
    stage_counts = stage_timings.groupBy("doc_id", "provider").agg(
        F.count("duration_s").cast("int").alias("stages_timed")
    )
    return union_by_name(map(trials.run_counts, runs)).join(
        stage_counts, ["doc_id", "provider"]
    )


def approx_stage_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per provider and stage, for use in setting timeouts."""
    return timings.stage_quantiles(read_table(spark, data_dir, "stage_timings"))

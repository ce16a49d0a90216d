"""Estimate distinct invoice counts with HyperLogLog sketches that can be merged across months and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.functions.dates import format_year_month
from remitmill.operators.relational import union_by_name

# 2 ** 14 registers: at most about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def monthly_invoice_sketches(entries: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of invoice numbers per customer and processing month."""
    # Hash first: the sketch ignores empty strings, which must count as an invoice number.
    invoice_hash = F.when(F.isnotnull("invoice_number"), F.xxhash64("invoice_number"))
    return entries.groupBy(
        "customer_name", format_year_month(F.col("processed_at")).alias("month")
    ).agg(F.hll_sketch_agg(invoice_hash, SKETCH_PRECISION).alias("sketch"))


def estimate_invoices(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct invoice counts for the ``customer`` and ``all`` scopes."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_invoices")
    per_customer = (
        sketches.groupBy("customer_name")
        .agg(estimate)
        .withColumn("scope", F.lit("customer"))
    )
    overall = sketches.agg(estimate).withColumn("scope", F.lit("all"))
    return union_by_name([per_customer, overall]).select(
        "scope", "customer_name", "approx_invoices"
    )

"""Cluster documents by line shape to discover which templates exist and which lack a rule-based parser."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.layouts import read_layout
from remitmill.functions.lines import split_lines
from remitmill.functions.strings import null_to_empty
from remitmill.operators.relational import best_per_group

NUM_FEATURES = 2**10
NO_LAYOUT = "none"

# Applied in order, these reduce "For Invoice AB/12 (Order), Amount: 1,202.50;" to "a 9 (a), a: 9;".
SHAPE_RULES = (
    (r"(?<![\p{L}\d/-])[\p{L}/-]*+\d(?:[\p{L}\d/-]|[,.]\d)*+", "9"),
    (r"\p{L}(?:\p{L}|[ .'-]++\p{L})*+", "a"),
)
EDGE_CHARS = 4


def extract_line_shapes(lines: Column) -> Column:
    """Return a document's distinct line shapes: each line's prefix and suffix after masking words and numbers."""
    masked = F.array_join(lines, "\n")
    for pattern, symbol in SHAPE_RULES:
        masked = F.regexp_replace(masked, pattern, symbol)
    truncated = F.regexp_replace(
        masked, rf"(?md)^(.{{{EDGE_CHARS}}}).+(.{{{EDGE_CHARS}}})$", "$1…$2"
    )
    return F.sort_array(F.array_distinct(F.split(truncated, "\n")))


def profile_layouts(texts: DataFrame) -> DataFrame:
    """Return each document's line ``shapes`` and the ``rule_layout`` that parses it. Clustering uses only shapes."""
    lines = F.col("lines")
    return texts.withColumn("lines", split_lines(null_to_empty("text"))).select(
        "doc_id",
        extract_line_shapes(lines).alias("shapes"),
        F.coalesce(read_layout(lines)["layout"], F.lit(NO_LAYOUT)).alias("rule_layout"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    term_frequencies = HashingTF(
        inputCol="shapes", outputCol="counts", numFeatures=NUM_FEATURES
    ).transform(profiles)
    return Normalizer(inputCol="counts", outputCol="features").transform(
        term_frequencies
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Add a ``cluster_id`` using k-means. Documents with identical shapes form one weighted training point."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=10,
        seed=0,
        solver="row",
    )
    model = estimator.fit(_with_features(profiles.groupBy("shapes").count()))
    return model.transform(_with_features(profiles)).select(
        *profiles.columns, "cluster_id"
    )


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, most common layout with an example, and count of documents that no rule parses."""
    layout_counts = clustered_df.groupBy(
        "cluster_id", F.col("rule_layout").alias("main_layout")
    ).agg(
        F.count("*").alias("main_layout_documents"),
        F.min("doc_id").alias("example_doc_id"),
    )
    doc_count = F.col("main_layout_documents")
    return best_per_group(
        layout_counts,
        ["cluster_id"],
        F.struct(-doc_count, "main_layout"),
        F.sum(doc_count).alias("cluster_size"),
        F.sum(F.when(F.col("main_layout") == NO_LAYOUT, doc_count).otherwise(0)).alias(
            "unread_documents"
        ),
    )

"""Jobs that train a model and apply it to the full dataset."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from remitmill.learning import (
    column_roles,
    entry_types,
    layout_clusters,
    metadata_labels,
)
from remitmill.learning.evaluation import compute_holdout_accuracy
from remitmill.session import run_concurrently
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table


def learn_entry_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an entry type classifier on manually reviewed labels, save and reload it, and classify every entry.

    The ``accuracy`` report measures performance on held-out documents.
    """
    folder = RunFolder(spark, output)
    structures = read_table(spark, data_dir, "saved_structures")
    entries = folder.save("entries", entry_types.build_labelled_entries(structures))
    model = entry_types.train(entries)
    if model is not None:
        model = LogisticRegressionModel.load(folder.write("model", model.save))
    predictions = entry_types.predict(entries, model)
    folder.report(
        "accuracy",
        compute_holdout_accuracy(predictions, "reviewed_type", "predicted_type"),
    )
    return predictions


def learn_column_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on columns with known headers to recognize numbers, descriptions and amounts, then label all columns.

    Reports the held-out ``accuracy`` and the most likely role of each unknown header in ``unfamiliar_headings``.
    """
    folder = RunFolder(spark, output)
    structures = read_table(spark, data_dir, "saved_structures")
    profiles = folder.save("profiles", column_roles.profile_columns(structures))
    predictions = column_roles.predict(profiles, column_roles.train(profiles))
    run_concurrently(
        spark,
        lambda: folder.report(
            "accuracy",
            compute_holdout_accuracy(predictions, "known_role", "predicted_role"),
        ),
        lambda: folder.report(
            "unfamiliar_headings", column_roles.unfamiliar_headings(predictions)
        ),
    )
    return predictions


def learn_metadata_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rules: int = metadata_labels.MOST_RULES,
) -> DataFrame:
    """Learn which labels identify each metadata field from recorded model replies, then apply them to all documents.

    Writes the learned ``labels`` and their held-out ``precision_and_recall``. At most ``max_rules`` labels are
    tried per field.
    """
    folder = RunFolder(spark, output)
    pages = folder.save(
        "pages",
        metadata_labels.masked_pages(read_table(spark, data_dir, "advice_pages")),
    )
    replies = read_table(spark, data_dir, "extraction_replies")
    fields = folder.save("fields", metadata_labels.known_values(pages, replies))
    rules = folder.report(
        "labels",
        metadata_labels.train(pages, fields.filter("data_split = 'train'"), max_rules),
    )
    predicted = fields.join(
        metadata_labels.predict(pages, rules), metadata_labels.FIELD_KEY, "left"
    )
    predictions = folder.save("predictions", predicted)
    folder.report(
        "precision_and_recall", metadata_labels.precision_and_recall(predictions)
    )
    return predictions


def cluster_advice_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster texts by layout. Clusters with many ``unread_documents`` are candidates for a rule-based parser."""
    folder = RunFolder(spark, output)
    profiles = folder.save(
        "looks",
        layout_clusters.profile_layouts(read_table(spark, data_dir, "advice_texts")),
    )
    clustered = layout_clusters.assign_clusters(profiles).select(
        "doc_id", "cluster_id", "rule_layout"
    )
    clusters = folder.report("clusters", layout_clusters.summarize_clusters(clustered))
    return clustered.join(clusters, "cluster_id").select(
        *clustered.columns,
        "cluster_size",
        "main_layout",
        "unread_documents",
        "example_doc_id",
    )

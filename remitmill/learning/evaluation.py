"""Train/test splitting and holdout accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hold out every fifth document in full, so that its rows can't leak into training.
HOLDOUT_MODULUS = 5


def data_split(label_col: str) -> Column:
    """Assign rows to ``test`` or ``train`` by document, or to ``unlabelled`` if the label is null."""
    is_held_out = F.col("doc_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def compute_holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute accuracy on the test split, per true label and overall (``all``)."""
    return (
        predictions.filter(F.col("data_split") == "test")
        .withColumn("is_right", (F.col(label_col) == F.col(prediction_col)).cast("int"))
        .rollup(label_col)
        .agg(F.count("*").alias("test_rows"), F.avg("is_right").alias("accuracy"))
        .fillna({label_col: "all"})
    )

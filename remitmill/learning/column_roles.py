"""Classify a column's role from its value patterns alone, so that unknown headings can be mapped."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.functions.entries import ROLE_HEADINGS
from remitmill.functions.strings import equals_any, non_blank
from remitmill.learning.evaluation import data_split
from remitmill.operators.audits import explode_entry_cells
from remitmill.operators.relational import best_per_group

OTHER_ROLE = "other"
# Headings for line numbers, dates and open balances, which the final table doesn't use.
OTHER_HEADINGS = (
    "Sr No.",
    "Sr.No",
    "S.No",
    "Line",
    "#",
    "Date",
    "Doc Date",
    "Invoice Date",
    "Amount Remaining",
    "Remaining",
    "Balance",
)
KNOWN_HEADINGS = {OTHER_ROLE: OTHER_HEADINGS, **ROLE_HEADINGS}

# Each pattern yields one feature: the fraction of a column's values that match it.
VALUE_PATTERNS = {
    "zero": r"^[^1-9A-Za-z]*0[^1-9A-Za-z]*$",
    "counter": r"^\d{1,4}$",
    "money": r"^\D{0,6}\d[\d,]*\.\d+\W{0,2}$",
    "deduction": r"^[^\d(-]{0,6}[(-]\s*[\d,.]+\)?$|^[\d,.]+-$",
    "date": r"^\d\d[-/]\w{2,3}[-/]\d{2,4}$",
    "code": r"^(?=\S*\d{3})[\w/-]{6,}$",
    "words": r"\p{L}{2}\s+\S",
}


def profile_columns(structures: DataFrame) -> DataFrame:
    """Compute the ``VALUE_PATTERNS`` match rates, ``known_role`` and ``data_split`` per document and heading."""
    cells = explode_entry_cells(structures).withColumn("value", non_blank("value"))
    match_rates = (
        F.avg(F.col("value").rlike(regex).cast("int")).alias(name)
        for name, regex in VALUE_PATTERNS.items()
    )
    known_role = F.coalesce(
        *(
            F.when(equals_any(F.col("heading"), headings), role)
            for role, headings in KNOWN_HEADINGS.items()
        )
    )
    return (
        cells.groupBy("doc_id", "heading")
        .agg(*match_rates)
        .fillna(0.0, list(VALUE_PATTERNS))
        .withColumn("known_role", known_role)
        .withColumn("data_split", data_split("known_role"))
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(VALUE_PATTERNS), outputCol="features"
    ).transform(profiles)


def train(profiles: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on the training split, or return None if the split is empty."""
    train_df = profiles.filter(F.col("data_split") == "train")
    if train_df.isEmpty():
        return None
    label = (
        F.array_position(F.lit(list(KNOWN_HEADINGS)), F.col("known_role")) - 1
    ).alias("label")
    examples = _with_features(train_df.groupBy(label, *VALUE_PATTERNS).count())
    return DecisionTreeClassifier(weightCol="count", maxDepth=5, seed=0).fit(examples)


def predict(
    profiles: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Replace the match rates with ``predicted_role``, which defaults to ``other`` if there is no model."""
    passthrough_cols = [name for name in profiles.columns if name not in VALUE_PATTERNS]
    if model is None:
        return profiles.select(
            *passthrough_cols, F.lit(OTHER_ROLE).alias("predicted_role")
        )
    role = F.get(F.lit(list(KNOWN_HEADINGS)), F.col("prediction").cast("int"))
    return model.transform(_with_features(profiles)).select(
        *passthrough_cols, role.alias("predicted_role")
    )


def unfamiliar_headings(predictions: DataFrame) -> DataFrame:
    """Return each unknown heading's most frequently predicted role, with its ``votes`` and the total ``documents``."""
    unlabelled_df = predictions.filter(F.isnull("known_role"))
    votes = unlabelled_df.groupBy("heading", "predicted_role").agg(
        F.count("*").alias("votes")
    )
    sort_key = F.struct(-F.col("votes"), "predicted_role")
    return best_per_group(
        votes, ["heading"], sort_key, F.sum("votes").alias("documents")
    )

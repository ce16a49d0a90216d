"""Classify entry types with a logistic regression over the tokens in an entry's values, trained on reviewer labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.strings import ascii_upper, null_to_empty
from remitmill.learning.evaluation import data_split
from remitmill.operators.relational import explode_numbered
from remitmill.schemas import ENTRY_TYPES, INVOICE

NUM_FEATURES = 2**12
# Dates and codes such as "AB12/7" differ from entry to entry and would only cause overfitting.
NOISE_PATTERN = r"\b\d\d[-/]\w{2,3}[-/]\d{2,4}\b|\b\w+/\w+|\b[A-Z]{3}\d\d\b"
DEDUCTION_PATTERN = r"(?m)^[ \t*]*(?:[(-][\d,.]+\)?|[\d,.]+-)[ \t]*$"


def tokenize_entry(entry: Column) -> Column:
    """Return an entry's distinct word tokens, plus ``<MINUS>`` if any of its values is a deduction."""
    text = ascii_upper(null_to_empty(F.array_join(F.map_values(entry), "\n")))
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, DEDUCTION_PATTERN, " <MINUS> "), NOISE_PATTERN, " "
    )
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(cleaned_text, F.lit(r"<MINUS>|\p{L}{2,}"), 0)
        )
    )


def build_labelled_entries(structures: DataFrame) -> DataFrame:
    """Return one row per entry with its ``words``, ``reviewed_type`` (null unless a known type) and ``data_split``."""
    entry_label_pairs = F.transform(
        "financial_entries",
        lambda entry, i: F.struct(
            entry.alias("entry"), F.get("reviewed_types", i).alias("label")
        ),
    )
    label = F.col("pair.label")
    return (
        explode_numbered(structures, ["doc_id"], entry_label_pairs, "entry_no", "pair")
        .withColumn("reviewed_type", F.when(label.isin(*ENTRY_TYPES), label))
        .withColumns(
            {
                "data_split": data_split("reviewed_type"),
                "words": tokenize_entry(F.col("pair.entry")),
            }
        )
        .drop("pair")
    )


def _with_features(entries: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(entries)


def train(entries: DataFrame) -> LogisticRegressionModel | None:
    """Fit on the training split, or return None if it is empty. Duplicates are aggregated into one weighted example."""
    train_df = entries.filter(F.col("data_split") == "train")
    if train_df.isEmpty():
        return None
    label = (
        F.array_position(F.lit(list(ENTRY_TYPES)), F.col("reviewed_type")) - 1
    ).alias("label")
    examples = _with_features(train_df.groupBy("words", label).count())
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.001, maxIter=15
    )
    return estimator.fit(examples)


def predict(entries: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``words`` with ``predicted_type`` and ``confidence``. Without a model, the type defaults to invoice."""
    passthrough_cols = [name for name in entries.columns if name != "words"]
    if model is None:
        return entries.select(
            *passthrough_cols,
            F.lit(INVOICE).alias("predicted_type"),
            F.lit(0.0).alias("confidence"),
        )
    return model.transform(_with_features(entries)).select(
        *passthrough_cols,
        F.get(F.lit(list(ENTRY_TYPES)), F.col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )

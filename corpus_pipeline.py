"""Turn a raw corpus into packed training sequences.

Toxic documents are filtered out first, then low-quality ones. Boilerplate lines are removed from the rest, so that
near-duplicate detection compares only each document's own content. One document per cluster is tokenized and packed.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns, whatever
their names. Null and empty texts are non-toxic, fail the quality rules, have no boilerplate, are never duplicates and
pack to just the end token. Long texts are not truncated. Duplicate rows are treated identically and count once from the
near-duplicate stage on. Nulls in other columns never drop a row, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.llm import queries
from remitmill.llm.boilerplate import remove_boilerplate
from remitmill.llm.near_duplicates import drop_near_duplicates
from remitmill.llm.quality import MIN_WORDS, assess_text
from remitmill.session import configure
from remitmill.sinks.run_folder import RunFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a tagger trained on the labelled documents in ``sf_dir``."""
    return docs.filter(
        queries.train_toxicity_tagger(spark, sf_dir).toxicity("text")["score"]
        < queries.TOXICITY_THRESHOLD
    )


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and a quality model trained on the labels in ``sf_dir``."""
    model = queries.train_ratio_model(
        docs, queries.read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(assess_text("text", model)["kept"])


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat too often within a source, and recompute ``n_chars``.

    Lines that are frequent only because an article is duplicated are preserved, so the next stage keeps one intact copy.
    Documents that become too short for the quality rules are dropped.
    """
    configure(spark)
    cleaned_df = remove_boilerplate(
        docs, "source", spare_copies=True, fewest_words=MIN_WORDS
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    configure(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor_quality),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    folder = RunFolder(spark, output)
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.save(name, stage(spark, docs, sf_dir))
    return docs

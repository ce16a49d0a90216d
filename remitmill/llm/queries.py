"""Predefined jobs over a stored corpus. Each takes a Spark session and the directory containing the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.functions.strings import null_to_empty
from remitmill.llm.bit_sliced import BitSlicedIndex, filter_finite_vectors
from remitmill.llm.boilerplate import remove_boilerplate
from remitmill.llm.byte_bpe import ByteBpe
from remitmill.llm.divergence import compute_source_divergences
from remitmill.llm.forest_index import ForestIndex
from remitmill.llm.joins import sample_eligible_docs
from remitmill.llm.language import TextModel, identify_languages
from remitmill.llm.minhash import Similarity
from remitmill.llm.near_duplicates import find_near_duplicate_groups
from remitmill.llm.packing import WordTokenizer, pack_documents
from remitmill.llm.prefix_counts import PieceModel, longest_prefix_within, total_tokens
from remitmill.llm.quality import RatioModel, assess_quality, fit_ratio_model
from remitmill.llm.toxicity import SpanTagger, train_on_documents
from remitmill.session import configure, spread
from remitmill.sinks.run_folder import RunFolder

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.5
MAX_TRUSTED_DOCUMENTS = 50_000
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
TEXT_KEYS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, such as ``documents``, ``labels`` or ``embeddings``."""
    df = configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
    return spread(df, TEXT_KEYS[table_name]) if table_name in TEXT_KEYS else df


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are excluded from toxicity training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_tagger(spark: SparkSession, data_dir: str) -> SpanTagger:
    """Train the toxicity tagger on the stored documents and labels, excluding the holdout split."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return train_on_documents(read_corpus(spark, data_dir, "documents"), labels)


def train_ratio_model(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> RatioModel:
    """Fit on up to ``max_trusted`` documents labelled good quality, using all documents as the raw corpus."""
    texts = docs.select("doc_id", "text")
    return fit_ratio_model(
        sample_eligible_docs(texts, labels.filter(F.col("quality") == 1), max_trusted),
        texts,
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of ``CONTEXT_TOKENS`` and add a checksum of each piece's token ids."""
    tokenizer = WordTokenizer(_vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and return the offsets of its toxic spans."""
    toxicity = train_toxicity_tagger(spark, data_dir).toxicity("text")
    scored = read_corpus(spark, data_dir, "documents").select(
        "doc_id", toxicity.alias("toxicity")
    )
    predicted = (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        predicted.alias("predicted"),
        "toxicity.spans",
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, "source", count_as="n_lines_removed")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language, using a text model trained on the language-labelled documents."""
    model = TextModel.train(read_corpus(spark, data_dir, "documents"))
    return identify_languages(read_corpus(spark, data_dir, "pages"), model)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many characters fit."""
    model = PieceModel.load(_vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    doc_stats = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        model.prefix_counts("text").alias("counts"),
    )
    n_tokens = total_tokens(doc_stats.counts).cast("long")
    return doc_stats.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(doc_stats.counts, CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.load(_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    results = read_corpus(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return results.select(
        "doc_id",
        F.shiftright(F.octet_length("coded.ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to trusted text, and whether it passes the filter."""
    docs = read_corpus(spark, data_dir, "documents")
    return assess_quality(
        docs, train_ratio_model(docs, read_corpus(spark, data_dir, "labels"))
    )


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have at least 85% similarity."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), Similarity(words=3, percent=85)
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    folder = RunFolder(spark)
    vectors = folder.save(
        "vectors", filter_finite_vectors(read_corpus(spark, data_dir, "embeddings"))
    )
    index = BitSlicedIndex.build(vectors, folder=folder)
    return index.search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from every other source and its ten most distinctive terms, per language."""
    return compute_source_divergences(read_corpus(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours for each vector whose id is divisible by 50, and measure the recall."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbours, recall = ForestIndex.build(embeddings).search_with_recall(
        queries, NUM_NEIGHBOURS
    )
    return neighbours.withColumn("measured_recall", F.lit(recall))

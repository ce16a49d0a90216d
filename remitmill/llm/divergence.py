"""Compute term distribution divergence between the sources of each language, and each source's distinctive terms.

Arrow kernels count terms in a few megabytes of text at a time, so only partial counts are shuffled. The merged counts
are partitioned into columnar *tiles*: one shard of a language's vocabulary for two blocks of its sources. Each tile is
a small dense matrix, and divergences are sums over terms, so tile results are additive.

Shares (relative frequencies) are integers in parts per billion, and a term's divergence is the triangular
discrimination floor((p - q)^2 / (p + q)). Integer arithmetic makes results independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.llm.batches import sanitize_utf8, slice_text_batches
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder

# All ASCII characters except letters.
SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Additive smoothing constant, so that a term missing from a source still has a nonzero share.
SMOOTHING = 2
GROUP_KEY = ["lang", "source"]
TILE_KEY = ["lang", "shard", "low_block", "high_block"]
COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)
TILE_RESULT_SCHEMA = "lang string, source string, part string, item string, value long"


def count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Return a batch's term counts as ``COUNTS_SCHEMA`` rows. Strings are dictionary-encoded to group on integers."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(docs["text"]).cast(pa.binary()), SEPARATOR_PATTERN
    )
    encoded = {name: pc.dictionary_encode(docs[name]) for name in GROUP_KEY} | {
        "term": pc.dictionary_encode(tokens.values)
    }
    doc_terms = pa.table(
        {
            "doc": pc.list_parent_indices(tokens).cast(pa.int32()),
            "term": encoded["term"].indices,
        }
    )
    per_doc = doc_terms.group_by(["doc", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    for name in GROUP_KEY:
        per_doc = per_doc.append_column(
            name, encoded[name].indices.take(per_doc["doc"])
        )
    counts = per_doc.group_by(list(encoded), use_threads=False).aggregate(
        [("count_all", "sum"), ("doc", "count")]
    )
    decoded = {
        name: values.dictionary.cast(pa.string()).take(counts[name])
        for name, values in encoded.items()
    }
    table = pa.table(
        decoded
        | {"occurrences": counts["count_all_sum"], "documents": counts["doc_count"]}
    )
    return table.filter(pc.not_equal(table["term"], ""))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_text_batches(batch["text"], megabytes=8):
            yield from count_terms(batch[row_slice]).to_batches()


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang, term, source, occurrences, in_lang`` for terms in at least ``min_documents`` docs of a language."""
    partial_counts = texts.mapInArrow(
        _count_partition_terms, COUNTS_SCHEMA
    ).repartition("lang", "term")
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    term_window = Window.partitionBy("term", "lang")
    lang_totals = {
        "in_lang": F.sum("occurrences").over(term_window),
        "documents": F.sum("documents").over(term_window),
    }
    merged = (
        partial_counts.groupBy("lang", "term", "source")
        .agg(*sums)
        .withColumns(lang_totals)
    )
    return merged.filter(F.col("documents") >= min_documents).drop("documents")


def compute_smoothed_shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Return 1 + floor(10^9 * smoothed count / total). Long division avoids int64 overflow for totals below 9 * 10^15."""
    quotient, remainder = 0, counts + SMOOTHING
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_tile(groups: pa.Table, counts: pa.Table, top_terms: int) -> pa.Table:
    """Return ``TILE_RESULT_SCHEMA`` rows: partial pairwise divergences and, for one-block tiles, top terms per source."""
    tile = groups.slice(0, 1).to_pylist()[0]
    sources = groups["source"].to_pylist()
    terms = pc.unique(counts["term"]).sort()
    rows = pc.index_in(counts["source"], groups["source"]).to_numpy()
    columns = pc.index_in(counts["term"], terms).to_numpy()
    matrix = np.zeros((len(sources), len(terms)), np.int64)
    lang_counts = np.zeros(len(terms), np.int64)
    matrix[rows, columns], lang_counts[columns] = (
        counts["occurrences"],
        counts["in_lang"],
    )
    shares = compute_smoothed_shares(matrix, groups["mass"].to_numpy()[:, None])
    lang_shares = compute_smoothed_shares(lang_counts, tile["lang_mass"])
    # Terms absent from every source in the tile all contribute the same amount. Shard 0 adds that amount for the whole
    # vocabulary, and each shard subtracts it for the terms it has seen.
    unseen_shares = compute_smoothed_shares(0, np.maximum(groups["mass"].to_numpy(), 1))
    n_unseen = (tile["n_terms"] if tile["shard"] == 0 else 0) - len(terms)

    blocks, is_single_block, results = (
        groups["block"].to_pylist(),
        tile["low_block"] == tile["high_block"],
        [],
    )
    for row, source in enumerate(sources):
        for other in range(row):
            if is_single_block or blocks[other] != blocks[row]:
                value = _divergence(
                    shares[row], shares[other]
                ).sum() + n_unseen * _divergence(
                    unseen_shares[row], unseen_shares[other]
                )
                results += [
                    (source, "pair", sources[other], value),
                    (sources[other], "pair", source, value),
                ]
        if is_single_block:
            overrepresented = np.flatnonzero(
                (matrix[row] > 0) & (shares[row] > lang_shares)
            )
            values = _divergence(
                shares[row, overrepresented], lang_shares[overrepresented]
            )
            top_indices = np.argsort(-values, kind="stable")[:top_terms]
            results += [
                (source, "term", terms[overrepresented[i]].as_py(), values[i])
                for i in top_indices
            ]
    fields = pa.struct(
        dict.fromkeys(("lang", "source", "part", "item"), pa.string())
        | {"value": pa.int64()}
    )
    return pa.Table.from_struct_array(
        pa.array([(tile["lang"], *result) for result in results], fields)
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _replicate_to_tiles(df: DataFrame, shard: Column) -> DataFrame:
    """Replicate each row once for every block that its source's block is compared with."""
    assigned = df.withColumn("shard", shard).withColumn(
        "block", F.pmod(F.xxhash64("source"), "n_blocks")
    )
    replicated = assigned.withColumn("other", _explode_range("n_blocks"))
    return replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    terms_per_shard: int = 16_384,
    sources_per_block: int = 64,
    folder: RunFolder | None = None,
) -> DataFrame:
    """Compare the sources of ``text, lang, source`` documents and return ``lang, source, part, item, value, rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary consists
    of the terms in at least ``min_documents`` of its documents. In part ``pair``, the items are all other sources of
    the language, and the value is the divergence summed over the vocabulary. In part ``term``, they are the source's
    ``top_terms`` most overrepresented terms relative to the language. Rows are ranked by descending value, with ties
    broken by the item's byte order. Shard and block sizes bound task memory and don't affect the result.

    Null texts, languages and sources are treated as empty. A source without terms is compared by its smoothed shares,
    and all pairs are 0 in a language with an empty vocabulary. Long texts are not truncated, and duplicate rows are
    all counted. Other columns are ignored, and empty input returns no rows.
    """
    folder = folder or RunFolder(docs.sparkSession)
    texts = docs.select(
        *(sanitize_utf8(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    counts = folder.save("term_counts", _count_frequent_terms(texts, min_documents))

    totals = counts.groupBy(*GROUP_KEY).agg(F.sum("occurrences").alias("total"))
    groups = folder.save(
        "sources",
        texts.select(*GROUP_KEY).distinct().join(totals, GROUP_KEY, "left").fillna(0),
    )
    vocab_sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    lang_sizes = groups.groupBy("lang").agg(
        F.count("*").alias("n_sources"), F.sum("total").alias("lang_total")
    )
    tiling = {
        "n_shards": F.greatest(F.ceil(F.col("n_terms") / terms_per_shard), F.lit(1)),
        "n_blocks": F.ceil(F.col("n_sources") / sources_per_block),
    }
    langs = folder.save(
        "languages",
        lang_sizes.join(vocab_sizes, "lang", "left").fillna(0).withColumns(tiling),
    )

    smoothing_mass = SMOOTHING * F.col("n_terms")
    group_tiles = _replicate_to_tiles(
        skew_safe_join(groups, langs, ["lang"]), _explode_range("n_shards")
    ).select(
        *TILE_KEY,
        "source",
        "block",
        "n_terms",
        (smoothing_mass + F.col("total")).alias("mass"),
        (smoothing_mass + F.col("lang_total")).alias("lang_mass"),
    )
    count_tiles = _replicate_to_tiles(
        skew_safe_join(counts, langs, ["lang"]), F.pmod(F.xxhash64("term"), "n_shards")
    ).select(*TILE_KEY, "source", "term", "occurrences", "in_lang")
    tiles = group_tiles.groupBy(*TILE_KEY).cogroup(count_tiles.groupBy(*TILE_KEY))
    tile_results = tiles.applyInArrow(
        lambda sources, terms: _compare_tile(sources, terms, top_terms),
        TILE_RESULT_SCHEMA,
    )

    divergences = tile_results.groupBy(*GROUP_KEY, "part", "item").agg(
        F.sum("value").alias("value")
    )
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEY, "part").orderBy(F.desc("value"), "item")
    )
    return divergences.withColumn("rank", rank).filter(
        (F.col("part") == "pair") | (F.col("rank") <= top_terms)
    )

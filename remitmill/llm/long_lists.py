"""Exact near-duplicate join for documents that share a long posting list and are not yet connected.

Long posting lists are never collected, and their pairs are never materialized. Most members are already linked to
their leader. Most others can be pruned, because too many of their shingles occur in no other document. The remaining
documents are partitioned into blocks of bounded size. Each pair of blocks that shares a posting list is joined within
one task, which returns only links that merge distinct components.

Joining all block pairs takes quadratic work, most of it wasted on clusters that a few links would connect. While many
pairs remain, each block is therefore joined with only a sample of the blocks in each candidate cell. The resulting
components are contracted into cells whose blocks need no further comparison with each other. The remaining pairs are
then joined exhaustively.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.llm.batches import lengths_to_offsets
from remitmill.llm.minhash import Similarity
from remitmill.operators.components import find_component_roots
from remitmill.operators.relational import skew_safe_join, union_by_name
from remitmill.sinks.run_folder import RunFolder

# Prefixes are sized so that signatures reaching the match threshold share at least this many prefix postings.
MIN_COLLISIONS = 2
HASHES_PER_BLOCK = 200_000
# Up to this ratio of all pairs to sampled pairs, an exhaustive join costs no more than a contraction.
ALL_PAIRS_MAX_RATIO = 3
# Keep contracting as long as each iteration leaves at most this fraction of the pairs.
MIN_PROGRESS_RATIO = 0.75


def _filter_linkable_documents(
    long_list_docs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep documents that would meet the threshold if their smallest candidate held all ``n_shared`` shingles."""
    shingles = shingle_sets.join(long_list_docs, "doc_id", "left_semi").select(
        "doc_id", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    can_match = similarity.is_met(
        n_shared, F.col("n_shingles"), F.greatest("smallest", n_shared)
    )
    return (
        long_list_docs.join(unique_counts, "doc_id", "left")
        .filter(can_match)
        .withColumn("n_shared", n_shared)
    )


def _block_key(cell_col: str, part: Column) -> Column:
    return F.struct(F.col(cell_col).alias("cell"), part.alias("part"))


def _assign_blocks(documents: DataFrame, salt: int) -> DataFrame:
    """Add ``block``, a hash partition of a cell. Cells group documents by leader and whether they are linked to it."""
    flagged = documents.drop("n_parts").withColumn(
        "is_led", F.col("label") == F.col("leader")
    )
    n_hashes = F.sum(F.col("n_shingles") + F.size("signature") + F.size("prefix"))
    cell_sizes = flagged.groupBy("leader", "is_led").agg(
        F.ceil(n_hashes / HASHES_PER_BLOCK).alias("n_parts")
    )
    with_cells = skew_safe_join(flagged, cell_sizes, ["leader", "is_led"]).withColumn(
        "cell", F.struct(*cell_sizes.columns)
    )
    return with_cells.withColumn(
        "block",
        _block_key("cell", F.pmod(F.xxhash64("doc_id", F.lit(salt)), "n_parts")),
    )


def _candidate_cell_pairs(documents: DataFrame, short_list_limit: int) -> DataFrame:
    """Return ``cell, other_cell`` pairs that share a long posting list, skipping self-pairs of connected cells."""
    postings = documents.select("cell", F.inline("prefix")).filter(
        F.col("list_length") > short_list_limit
    )
    cell_postings = postings.select("posting", "cell").distinct()
    left, right = F.col("cell"), F.col("other_cell")
    pairs = cell_postings.join(cell_postings.toDF("posting", "other_cell"), "posting")
    return (
        pairs.filter((left < right) | (left == right) & ~left.is_led)
        .select(left, right)
        .distinct()
    )


def _count_block_pairs(cell_pairs: DataFrame) -> tuple[int, int]:
    """Return the row counts that ``_all_block_pairs`` and ``_sampled_block_pairs`` would produce."""
    n_left = F.col("cell.n_parts")
    n_right = F.col("other_cell.n_parts")
    n_pairs = F.when(
        F.col("cell") == F.col("other_cell"), F.shiftright(n_left * (n_left + 1), 1)
    ).otherwise(n_left * n_right)
    return (
        cell_pairs.agg(F.sum(n_pairs), F.sum(F.greatest(n_left, n_right)))
        .toDF("all", "some")
        .fillna(0)
        .first()
    )


def _explode_parts(first_part: Column, n_parts: Column) -> Column:
    return F.explode(F.sequence(first_part, n_parts - 1)).alias("part")


def _all_block_pairs(cell_pairs: DataFrame) -> DataFrame:
    """Return ``block, other`` for every unordered pair of blocks in the candidate cell pairs."""
    parts = cell_pairs.select("*", _explode_parts(F.lit(0), F.col("cell.n_parts")))
    left_blocks = parts.select(
        _block_key("cell", F.col("part")).alias("block"), "other_cell"
    ).repartition("block", "other_cell")
    first_part = F.when(
        F.col("block.cell") == F.col("other_cell"), F.col("block.part")
    ).otherwise(0)
    pairs = left_blocks.select(
        "*", _explode_parts(first_part, F.col("other_cell.n_parts"))
    )
    return pairs.select("block", _block_key("other_cell", F.col("part")).alias("other"))


def _sampled_block_pairs(cell_pairs: DataFrame) -> DataFrame:
    """Return ``block, other``, pairing each block with at least one block from each of its candidate cells."""
    n_left = F.col("cell.n_parts")
    n_right = F.col("other_cell.n_parts")
    return cell_pairs.select(
        "*", _explode_parts(F.lit(0), F.greatest(n_left, n_right))
    ).select(
        _block_key("cell", F.col("part") % n_left).alias("block"),
        _block_key("other_cell", (F.col("part") + 1) % n_right).alias("other"),
    )


def _contract_components(
    documents: DataFrame, links: DataFrame, folder: RunFolder
) -> DataFrame:
    """Relabel documents by connected component, and replace each leader with its documents' most frequent label."""
    edges = links.select(
        F.greatest("doc_id", "partner").alias("node"),
        F.least("doc_id", "partner").alias("parent"),
    )
    roots = find_component_roots(edges, folder).toDF("label", "root")
    labelled = skew_safe_join(documents, roots, ["label"], "left").withColumn(
        "label", F.coalesce("root", "label")
    )
    label_counts = labelled.groupBy("leader", "label").count()
    new_leaders = label_counts.groupBy("leader").agg(
        F.max_by("label", F.struct("count", "label")).alias("heir")
    )
    return (
        skew_safe_join(labelled, new_leaders, ["leader"])
        .withColumn("leader", F.col("heir"))
        .drop("root", "heir")
    )


def join_blocks(
    probe_block: pa.StructArray, build_block: pa.StructArray, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield links between labels that give the same connectivity as all document links between the two blocks."""
    combined = pa.concat_arrays([build_block, probe_block])
    labels, sizes, n_shared = (
        combined.field(name).to_numpy().copy()
        for name in ("label", "n_shingles", "n_shared")
    )
    signatures = (
        combined.field("signature").flatten().to_numpy().reshape(len(combined), -1)
    )
    encoded_shingles = combined.field("shingles").flatten().dictionary_encode()
    shingle_sets = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), encoded_shingles.indices
    )
    prefixes = combined.field("prefix").to_pylist()
    threshold = similarity.match_threshold

    rows_by_posting = defaultdict(list)
    for row, prefix in enumerate(prefixes[: len(build_block)]):
        for posting in prefix:
            rows_by_posting[posting].append(row)
    inverted_index = defaultdict(
        lambda: np.zeros(0, int),
        {posting: np.array(rows) for posting, rows in rows_by_posting.items()},
    )

    for row in range(len(build_block), len(combined)):
        collisions = np.bincount(
            np.concatenate([inverted_index[posting] for posting in prefixes[row]])
        )
        candidates = np.flatnonzero(collisions >= min(MIN_COLLISIONS, threshold))
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            similarity.is_met(
                np.minimum(n_shared[candidates], n_shared[row]),
                sizes[candidates],
                sizes[row],
            )
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= threshold
        ]
        if not len(candidates):
            continue
        probe_mask = np.zeros(len(encoded_shingles.dictionary), bool)
        probe_mask[shingle_sets[row].values.to_numpy()] = True
        overlaps = np.add.reduceat(
            probe_mask[shingle_sets.take(candidates).values.to_numpy()],
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=int,
        )
        matched_labels = np.unique(
            labels[
                candidates[similarity.is_met(overlaps, sizes[candidates], sizes[row])]
            ]
        )
        yield from ((labels[row], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[row]


def _join_block_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_pairs = zip(batch["ours"], batch["theirs"], strict=True)
        links = [
            link
            for left, right in block_pairs
            for link in join_blocks(left.values, right.values, similarity)
        ]
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["doc_id", "partner"]
        )


def _find_block_links(
    pair_keys: DataFrame,
    documents: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    row = F.struct(
        "label",
        "n_shingles",
        "n_shared",
        "signature",
        F.col("prefix.posting").alias("prefix"),
        "shingles",
    )
    blocks = (
        documents.join(shingle_sets, "doc_id")
        .groupBy("block")
        .agg(F.collect_list(row).alias("ours"))
    )
    block_pairs = skew_safe_join(
        skew_safe_join(pair_keys, blocks, ["block"]),
        blocks.toDF("other", "theirs"),
        ["other"],
    ).select("ours", "theirs")
    return block_pairs.mapInArrow(
        functools.partial(_join_block_batches, similarity), "doc_id long, partner long"
    )


def find_long_list_links(
    long_list_docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    short_list_limit: int,
    folder: RunFolder,
) -> DataFrame:
    """Return ``doc_id, partner`` links among documents that have a long posting list in their prefix.

    Each input row holds the prefix columns plus ``leader``, ``smallest`` and ``label``. The label is the document's
    leader if the two are linked, and its own id otherwise.
    """
    documents = folder.save(
        "linkable", _filter_linkable_documents(long_list_docs, shingle_sets, similarity)
    )
    links, prev_n_pairs = [], math.inf
    for iteration in itertools.count():
        step_folder = folder.subfolder(f"deal_{iteration}")
        documents = step_folder.save("blocks", _assign_blocks(documents, iteration))
        cell_pairs = step_folder.save(
            "meeting_cells", _candidate_cell_pairs(documents, short_list_limit)
        )
        n_pairs, n_sampled = _count_block_pairs(cell_pairs)
        if (
            n_pairs <= ALL_PAIRS_MAX_RATIO * n_sampled
            or n_pairs > MIN_PROGRESS_RATIO * prev_n_pairs
        ):
            return union_by_name(
                [
                    *links,
                    _find_block_links(
                        _all_block_pairs(cell_pairs),
                        documents,
                        shingle_sets,
                        similarity,
                    ),
                ]
            )
        links.append(
            step_folder.save(
                "links",
                _find_block_links(
                    _sampled_block_pairs(cell_pairs),
                    documents,
                    shingle_sets,
                    similarity,
                ),
            )
        )
        documents = step_folder.save(
            "contracted", _contract_components(documents, links[-1], step_folder)
        )
        prev_n_pairs = n_pairs

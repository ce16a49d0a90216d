"""Find groups of near duplicates with an inverted index join on the coordinates of MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the first as their representative.
2. Index each representative by its coordinate-value pairs. Signatures that agree in ``match_threshold`` coordinates
   collide in their *prefixes*, their rarest postings. The remaining, longest posting lists are skipped when counting
   collisions, and probed only for the pairs that collided (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
   for Approximate String Searches", 2008).
3. Compare each document with its *leader*, the most central document in its posting lists. This connects most of a
   duplicate cluster, of any size, with one comparison per member.
4. Join the documents that are still unconnected: short posting lists here, long ones block by block in
   ``long_lists``. No list is truncated.
5. Verify every link against the full shingle sets. The groups are the connected components of the verified links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.llm.joins import filter_by_doc_ids
from remitmill.llm.long_lists import MIN_COLLISIONS, find_long_list_links
from remitmill.llm.minhash import Similarity
from remitmill.operators.components import find_component_roots
from remitmill.operators.relational import skew_safe_join, best_per_group, union_by_name
from remitmill.sinks.run_folder import RunFolder


def _build_prefixes(representatives: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, n_shingles, signature, prefix, centrality`` for documents with enough shared postings to match.

    The prefix is an array of ``list_length, posting`` structs that excludes postings unique to the document.
    """
    signature_values = representatives.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = signature_values.select(
        "doc_id", F.xxhash64("coordinate", "value").alias("posting")
    )
    list_lengths = (
        postings.groupBy("posting")
        .agg(F.count("*").alias("list_length"))
        .filter(F.col("list_length") > 1)
    )
    shared_postings = (
        skew_safe_join(postings, list_lengths, ["posting"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("list_length", "posting"))).alias(
                "rarest_first"
            ),
            F.sum("list_length").alias("centrality"),
        )
    )
    slack = F.size("rarest_first") - similarity.match_threshold
    prefixes = shared_postings.filter(slack >= 0).withColumn(
        "prefix", F.slice("rarest_first", 1, slack + MIN_COLLISIONS)
    )
    return representatives.join(prefixes, "doc_id").select(
        "doc_id", "n_shingles", "signature", "prefix", "centrality"
    )


def _find_leaders(postings: DataFrame) -> DataFrame:
    """Return the ``leader`` and the ``smallest`` shingle set size across the posting lists of each ``doc_id``."""
    sort_key = F.struct(-F.col("centrality"), "doc_id")
    list_stats = postings.groupBy("posting").agg(
        F.min(sort_key).alias("best"), F.min("n_shingles").alias("smallest")
    )
    by_document = skew_safe_join(
        postings.select("doc_id", "posting"), list_stats, ["posting"]
    ).groupBy("doc_id")
    return by_document.agg(
        F.min("best")["doc_id"].alias("leader"), F.min("smallest").alias("smallest")
    )


def _find_candidate_pairs(
    short_postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``doc_id, partner`` pairs with enough collisions in short lists. Identical lists are merged first."""
    posting_lists = short_postings.groupBy("posting").agg(
        F.sort_array(F.collect_list("doc_id")).alias("members")
    )
    distinct_lists = posting_lists.groupBy("members").agg(F.count("*").alias("lists"))
    exploded = distinct_lists.select(
        "*", F.posexplode("members").alias("place", "doc_id")
    )
    pairs = exploded.select(
        "doc_id",
        "lists",
        F.explode(F.slice("members", 1, F.col("place"))).alias("partner"),
    )
    collisions = pairs.groupBy("doc_id", "partner").agg(
        F.sum("lists").alias("collisions")
    )
    return collisions.filter(
        F.col("collisions") >= min(MIN_COLLISIONS, similarity.match_threshold)
    ).drop("collisions")


def _join_pair_column(pairs: DataFrame, documents: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from both documents of each pair as ``ours`` and ``theirs``. The ``partner`` key may be skewed."""
    lookup = documents.select("doc_id", F.col(column).alias("ours"))
    return skew_safe_join(
        pairs.join(lookup, "doc_id"), lookup.toDF("partner", "theirs"), ["partner"]
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("ours", "theirs"), "ours", "theirs")
    )
    return (
        _join_pair_column(pairs, shingle_sets, "shingles")
        .filter(similarity.is_met(*sizes))
        .select("doc_id", "partner")
    )


def _find_links(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    short_list_limit: int,
    folder: RunFolder,
) -> DataFrame:
    """Return enough verified ``doc_id, partner`` links to span the connected components of the representatives."""
    prefixes = folder.save("prefixes", _build_prefixes(representatives, similarity))
    postings = prefixes.select("doc_id", "n_shingles", "centrality", F.inline("prefix"))
    leaders = folder.save("leaders", _find_leaders(postings))

    leader_pairs = leaders.select(
        "doc_id", F.col("leader").alias("partner"), F.lit(True).alias("to_leader")
    )
    short_pairs = _find_candidate_pairs(
        postings.filter(F.col("list_length") <= short_list_limit), similarity
    )
    pairs = leader_pairs.filter(F.col("doc_id") != F.col("partner")).unionByName(
        short_pairs.withColumn("to_leader", F.lit(False))
    )
    signature_matches = _join_pair_column(pairs, prefixes, "signature").filter(
        similarity.signatures_agree(F.col("ours"), F.col("theirs"))
    )
    candidates = folder.save("candidates", signature_matches.select(pairs.columns))

    long_list_docs = prefixes.filter(
        F.element_at("prefix", -1)["list_length"] > short_list_limit
    )
    candidate_ids = candidates.select(
        F.explode(F.array("doc_id", "partner")).alias("doc_id")
    )
    ids_to_compare = candidate_ids.union(long_list_docs.select("doc_id")).distinct()
    shingled = filter_by_doc_ids(texts, ids_to_compare).select(
        "doc_id", similarity.shingle_set("text").alias("set")
    )
    shingle_sets = folder.save(
        "shingle_sets",
        shingled.groupBy("doc_id").agg(F.max("set")["shingles"].alias("shingles")),
    )

    leader_links = folder.save(
        "leader_links",
        _verify_pairs(candidates.filter("to_leader"), shingle_sets, similarity),
    )
    label = F.coalesce("partner", "doc_id").alias("label")
    labels = leaders.join(leader_links, "doc_id", "left").select(
        *leaders.columns, label
    )
    unconnected = _join_pair_column(
        candidates.filter(~F.col("to_leader")), labels, "label"
    ).filter(F.col("ours") != F.col("theirs"))
    short_links = _verify_pairs(
        unconnected.select("doc_id", "partner"), shingle_sets, similarity
    )
    long_links = find_long_list_links(
        long_list_docs.join(labels, "doc_id"),
        shingle_sets,
        similarity,
        short_list_limit,
        folder,
    )
    return union_by_name([leader_links, short_links, long_links])


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity | None = None,
    short_list_limit: int = 16,
    folder: RunFolder | None = None,
) -> DataFrame:
    """Group ``doc_id, text`` documents into near duplicates, returning ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. The
    similarity threshold is inclusive. Posting lists of up to ``short_list_limit`` documents are treated as short,
    which affects performance but not the result.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated. Rows with a null id
    are excluded. Rows that share an id are deduplicated, with one text chosen deterministically if they differ. Other
    columns are ignored, and empty input returns no rows. Intermediate results are saved to the shared run folder.
    """
    similarity = similarity or Similarity()
    folder = folder or RunFolder(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    by_id = texts.select("doc_id", similarity.sketch("text").alias("sketch")).groupBy(
        "doc_id"
    )
    sketches = folder.save(
        "sketches",
        by_id.agg(F.max("sketch").alias("sketch")).select("doc_id", "sketch.*"),
    )
    representatives = folder.save(
        "originals",
        best_per_group(sketches.filter(F.col("n_shingles") > 0), ["digest"], "doc_id"),
    )

    links = _find_links(texts, representatives, similarity, short_list_limit, folder)
    edges = links.select(
        F.greatest("doc_id", "partner").alias("node"),
        F.least("doc_id", "partner").alias("parent"),
    )
    roots = find_component_roots(edges, folder).withColumnRenamed("node", "doc_id")
    components = representatives.join(roots, "doc_id", "left").select(
        "digest", F.coalesce("parent", "doc_id").alias("root")
    )
    component_id = F.coalesce("root", "doc_id")
    return skew_safe_join(sketches, components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group. Rows with a null id are all retained."""
    retained_ids = (
        find_near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return (
        deduplicated.join(retained_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )

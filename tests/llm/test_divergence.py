import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from remitmill.llm import queries
from remitmill.llm.divergence import compute_smoothed_shares, compute_source_divergences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

DOCS_SCHEMA = "text string, lang string, source string"


def reference_divergences(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    results = []
    for text, lang, source in rows:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def compute_shares(term_counts, vocab):
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, by_source in counts.items():
        vocab = [
            term for term, n_docs in doc_freq[lang].items() if n_docs >= min_documents
        ]
        baseline = compute_shares(sum(by_source.values(), Counter()), vocab)
        shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        for source, p in shares.items():
            pair_scores = {
                other: sum(divergence(p[t], q[t]) for t in vocab)
                for other, q in shares.items()
                if other != source
            }
            term_scores = {
                t: divergence(p[t], baseline[t])
                for t in vocab
                if by_source[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda pair: (-pair[1], pair[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *pair, rank)
                    for rank, pair in enumerate(ranked, 1)
                ]
    return sorted(results)


@pytest.mark.parametrize("tiling", [{}, {"terms_per_shard": 3, "sources_per_block": 2}])
def test_edge_case_documents_match_reference_for_any_tiling(spark, tiling):
    char_map = str.maketrans("0123456789", "aAbcéÉＡ\U0001f642_z")
    rows = [
        (
            prose(seed, 40, 60).translate(char_map),
            ("en", "de", None)[seed % 3],
            f"s{seed % 7}",
        )
        for seed in range(90)
    ]
    rows += [
        (text, "en", source) for text in EDGE_CASE_TEXTS for source in (None, "", "odd")
    ]
    rows += [
        ("12 34", "en", "digits"),
        ("once", "fr", "a"),
        (None, "fr", "b"),
        ("solo solo", "it", "alone"),
    ] * 2
    rows += [("wa " * 400_000 + "wz", "en", "long")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "term", "value", "rank", "part", "shard"
    ).repartition(5)
    assert collect_sorted_rows(
        compute_source_divergences(docs, 3, 4, **tiling)
    ) == reference_divergences(rows, 3, 4)


def test_shares_are_exact_when_product_exceeds_64_bits():
    counts = [0, 10**10, 7 * 10**14 + 3]
    total = 8 * 10**15 + 1
    assert compute_smoothed_shares(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 2) // total for count in counts
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(compute_source_divergences(make_df(spark, DOCS_SCHEMA, [])))
        == []
    )


def test_job_matches_sql(spark, sample_tables):
    assert_matches_sql(
        queries.source_divergence_audit(spark, sample_tables),
        sample_tables,
        "source_divergence_audit",
    )

import itertools
import math
import random
import re
from collections import Counter

import pytest
import xxhash

from remitmill.llm.quality import RatioModel, assess_quality, fit_ratio_model
from remitmill.llm.queries import quality_verdicts, read_corpus, train_ratio_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    get_executed_plan,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

NEUTRAL_MODEL = RatioModel((0,))


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
        0.0,
        failed,
        not failed,
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 7,
        "x " * 8,
        "x " * 9,
        "x " * 50_000,
        prose(1, 100_000),
        "a\n\n \na\na \n\n \na\r",
    ]
    texts += [
        "".join(rng.choices(["a ", "#\n", "a\t"], k=length))
        for length in range(0, 200, 3)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "kept", "words")
    assert collect_sorted_rows(assess_quality(docs, NEUTRAL_MODEL)) == [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_word_count_repetition_and_score_thresholds_are_inclusive(spark):
    repeated_text = f"{prose(1, 15)} between {prose(1, 15)}"
    rows = [
        (1, prose(2, 19)),
        (2, prose(2, 20)),
        (2, prose(2, 20)),
        (3, f"{repeated_text} {prose(3, 68)}"),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [*rows, (None, f"{repeated_text} {prose(3, 69)}")],
    )
    actual = collect_sorted_rows(
        assess_quality(docs, RatioModel((-250,)), threshold=-0.25), "doc_id", "kept"
    )
    assert actual == [(None, True), (1, False), (2, True), (2, True), (3, False)]
    assert (
        assess_quality(docs, RatioModel((-251,)), threshold=-0.25)
        .filter("kept")
        .isEmpty()
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_df = documents(spark, ["a b"] * 4)
    raw_df = documents(spark, ["a b"] * 4 + ["a c"] * 4 + [None, ""])
    model = fit_ratio_model(trusted_df, raw_df, smoothing=1)
    scores = dict(
        collect_sorted_rows(
            assess_quality(documents(spark, ["a b", "a c", "new"]), model),
            "doc_id",
            "log_ratio",
        )
    )
    assert scores == pytest.approx(
        {0: 2 * math.log(5 / 3) / 3, 1: 2 * math.log(1 / 3) / 3, 2: 0}, abs=1e-3
    )


def test_weights_are_zero_when_either_corpus_is_empty(spark):
    docs = documents(spark, ["a b c"])
    empty_df = documents(spark, [])
    assert (
        set(fit_ratio_model(empty_df, docs).weights)
        == set(fit_ratio_model(docs, empty_df).weights)
        == {0}
    )


def test_held_out_error_rates_are_within_limits(spark, data_root):
    docs, labels = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    docs = docs.repartition(8)
    model = train_ratio_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = assess_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(held_out_df.filter("not base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def reference_hash_buckets(text):
    """Return the hash bucket of each unigram and bigram in the text.

    Spark's xxhash64 is XXH64 with seed 42, and uses each value's hash as the seed for the next.
    """
    hashes = [
        xxhash.xxh64_intdigest(word, 42) for word in (text or "").encode().split()
    ]
    bigrams = itertools.pairwise(value.to_bytes(8, "little") for value in hashes)
    bigram_hashes = [
        xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42))
        for first, second in bigrams
    ]
    return [value % (1 << 16) for value in hashes + bigram_hashes]


def test_job_scores_and_verdicts_match_reference(spark, sample_tables):
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in read_stored_rows(sample_tables, "documents")
    }
    buckets = {doc_id: reference_hash_buckets(text) for doc_id, text in texts.items()}
    trusted_ids = {
        label["doc_id"]
        for label in read_stored_rows(sample_tables, "labels")
        if label["quality"] == 1
    }
    raw, trusted = (
        Counter(bucket for doc_id in ids for bucket in buckets[doc_id])
        for ids in (texts, trusted_ids)
    )
    scale = trusted.total() / raw.total()
    weights = {
        bucket: round(1000 * math.log((trusted[bucket] + 10) / (n * scale + 10)))
        for bucket, n in raw.items()
    }
    ratios = {
        doc_id: sum(map(weights.get, features)) / 1000 / max(len(features), 1)
        for doc_id, features in sorted(buckets.items())
    }
    assert collect_sorted_rows(
        quality_verdicts(spark, sample_tables), "doc_id", "log_ratio", "kept"
    ) == [
        (doc_id, ratio, reference_counts(texts[doc_id])[-1] and ratio >= -0.12)
        for doc_id, ratio in ratios.items()
    ]


def test_job_matches_sql_without_shuffles_or_python_udfs(spark, sample_tables):
    result = quality_verdicts(spark, sample_tables)
    assert_matches_sql(
        result.drop("log_ratio", "kept"), sample_tables, "quality_counts"
    )
    assert_no_python_udfs(result)
    assert "Exchange" not in get_executed_plan(result)

"""Score document quality with heuristic metrics and similarity to trusted text, using only DataFrame functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from trusted documents and
one from the raw corpus. A document's score is their mean log-likelihood ratio per feature (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Scoring is row-local and needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import let, let_all
from remitmill.functions.strings import null_to_empty
from remitmill.session import run_concurrently

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
# Scores below 0 favour the raw distribution. The margin keeps good texts that the trusted sample underrepresents.
THRESHOLD = -0.12
# Fixed-point scale: weights are stored as integers so that their sums are exact.
UNITS_PER_NAT = 1_000
POSITION_BITS = 32


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _drop_last(array: Column, count: int) -> Column:
    return F.slice(array, 1, F.greatest(F.size(array) - count, F.lit(0)))


def _bigram_hashes(hashes: Column) -> Column:
    return F.transform(
        _drop_last(hashes, 1), lambda word_hash, i: F.xxhash64(word_hash, hashes[i + 1])
    )


def _total(array: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        array, F.lit(0).cast("long"), lambda acc, element: acc + value_fn(element)
    )


def _filter_duplicates(array: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must order them by that key."""

    def keep_adjacent_duplicates(sorted_array: Column) -> Column:
        return F.filter(
            sorted_array,
            lambda element, i: (key(element) == key(F.get(sorted_array, i - 1)))
            | (key(element) == key(F.get(sorted_array, i + 1))),
        )

    return let(F.sort_array(array), keep_adjacent_duplicates)


def _count_repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once.

    Candidates are found by sorting integers that pack each n-gram's hash in the high bits and its position in the
    low bits. Only the candidates are compared word by word.
    """

    def pack_hash_and_position(first_bigram: Column, position: Column) -> Column:
        ngram_hash = F.xxhash64(
            first_bigram,
            *(bigrams[position + offset] for offset in range(2, WINDOW_WORDS, 2)),
        )
        return F.shiftleft(ngram_hash, POSITION_BITS).bitwiseOR(position)

    def extract_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("at"),
        )

    def incremental_coverage(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )

    packed_hashes = F.transform(
        _drop_last(bigrams, WINDOW_WORDS - 2), pack_hash_and_position
    )
    candidates = _filter_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, POSITION_BITS)
    )
    duplicates = _filter_duplicates(
        F.transform(candidates, extract_ngram), lambda ngram: ngram["words"]
    )
    return _total(
        let(F.sort_array(duplicates["at"]), incremental_coverage), lambda count: count
    )


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines,
        lambda non_blank_lines: F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
    )


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratios of trusted to raw feature frequency, scaled by ``UNITS_PER_NAT``."""

    weights: tuple[int, ...]

    def mean_weight(self, features: Column) -> Column:
        """Return the mean log-likelihood ratio per feature in nats, or 0 if there are no features."""
        # Spark constant-folds this into one literal, whereas a list would become one expression per bucket.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<int>")
        total = _total(
            features,
            lambda feature: weights[
                F.pmod(feature, F.lit(len(self.weights))).cast("int")
            ],
        )
        return total / UNITS_PER_NAT / F.greatest(F.size(features), F.lit(1))


def fit_ratio_model(
    trusted: DataFrame,
    raw: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> RatioModel:
    """Fit the model from feature counts over both ``text`` columns, collecting only one row per bucket to the driver.

    Raw counts are scaled to the trusted total, and ``smoothing`` is added to every bucket of both, which shrinks
    weights with little evidence towards 0. If either DataFrame has no words, all weights are 0.
    """

    def count_buckets(docs: DataFrame) -> Counter[int]:
        features = let(
            _hash_words(_split_words(docs.text)),
            lambda hashes: F.concat(hashes, _bigram_hashes(hashes)),
        )
        exploded = docs.select(F.explode_outer(features).alias("feature")).dropna()
        return Counter(
            dict(
                exploded.groupBy(F.pmod("feature", F.lit(n_buckets))).count().collect()
            )
        )

    trusted_counts, raw_counts = run_concurrently(
        raw.sparkSession, lambda: count_buckets(trusted), lambda: count_buckets(raw)
    )
    if not raw_counts:
        return RatioModel((0,))
    scale = trusted_counts.total() / raw_counts.total()
    ratios = (
        (trusted_counts[i] + smoothing) / (raw_counts[i] * scale + smoothing)
        for i in range(n_buckets)
    )
    return RatioModel(tuple(round(math.log(ratio) * UNITS_PER_NAT) for ratio in ratios))


def assess_text(
    text: Column | str, model: RatioModel, threshold: float = THRESHOLD
) -> Column:
    """Return a struct of quality metrics and filter flags computed over the full text.

    * ``n_words``: number of words, split on ASCII whitespace; ``word_chars``: their total length in code points.
    * ``n_symbols``: matches of ``SYMBOL_PATTERN``; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence.
    * ``base_failed``: fewer than 20 words, or more than 30% of them in repeated 8-grams.
    * ``log_ratio``: the model's score; ``kept``: not ``base_failed``, and the score is at least ``threshold``.

    Null text is treated as empty: its counts and score are 0, and it fails. A long text costs one sort of its words.
    The result depends only on the text and the model, so identical texts get identical results.
    """
    text = null_to_empty(text)

    def compute_metrics(words: Column, hashes: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(words, bigrams),
        }
        log_ratio = let(F.concat(hashes, bigrams), model.mean_weight).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            log_ratio,
        )

    def add_filter_flags(metrics: Column) -> Column:
        failed = (metrics.n_words < MIN_WORDS) | (
            100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics.log_ratio >= threshold)
        )

    def metrics_from_words(words: Column) -> Column:
        return let(
            _hash_words(words),
            lambda hashes: let_all(
                [words, hashes, _bigram_hashes(hashes)], compute_metrics
            ),
        )

    return let(let(_split_words(text), metrics_from_words), add_filter_flags)


def assess_quality(
    docs: DataFrame, model: RatioModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and the ``assess_text`` fields for each row, duplicates included. Other columns are ignored."""
    return docs.select(
        "doc_id", F.inline(F.array(assess_text("text", model, threshold)))
    )

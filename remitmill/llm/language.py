"""Identify the language of web pages by combining evidence from the text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared tag | language) * P(language | suffix, domain, host)

The text model is naive Bayes over hashed character n-grams. The other two factors are estimated from all pages by
grouped sums of the text model's probabilities, so a tag is weighted by its observed reliability. The prior is
hierarchical (corpus, URL suffix, registered domain, host), with each level smoothed towards its parent. All sums are
leave-one-out, so that a page's own text isn't counted twice.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.arrays import let
from remitmill.functions.strings import non_empty
from remitmill.llm.batches import (
    to_normalized_code_points,
    map_texts,
    sanitize_utf8,
    slice_text_batches,
)
from remitmill.llm.joins import sample_eligible_docs
from remitmill.llm.urls import domain_of, host_of, suffix_of
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Overlapping n-grams aren't independent, so each log-likelihood is down-weighted by this factor.
NGRAM_WEIGHT = 0.15
# Pseudocount: the number of pages a level needs to carry as much weight as its parent.
PRIOR_STRENGTH = 10.0
# Prior reliability of a declared tag and of a country-code suffix.
TAG_RELIABILITY = 0.9
SUFFIX_RELIABILITY = 0.7
LEVELS = ("suffix", "domain", "host")

# Country-code suffixes, keyed by the country's dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Matches the rest of an opening tag after its name, excluding self-closing tags.
OPEN_TAG_END_PATTERN = r"(?=[\s>])[^<>]*+(?<!/)>"
NON_CONTENT_PATTERN = "(?is)" + "|".join(
    (
        rf"<(script|style){OPEN_TAG_END_PATTERN}.*?(?:</\1(?=[\s/>])[^<>]*+>|\z)",
        # The search for the closing tag stops at the next tag of that name, so unclosed elements take linear time.
        rf"<(nav|footer|aside){OPEN_TAG_END_PATTERN}(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        r"<[a-z/!?][^<>]*+>",
        r"&#?\w{1,10};",
    )
)
HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""


def content_text(html: Column | str) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation, asides and footers from a page.

    As in a browser, an unclosed script, style or comment hides the rest of the page. Other unclosed elements don't.
    """
    return F.regexp_replace(html, NON_CONTENT_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the primary language tag of the root element, falling back to a Content-Language meta element, or null."""
    return F.lower(
        F.coalesce(
            *(
                non_empty(F.regexp_extract(html, pattern, 1))
                for pattern in (HTML_LANG_PATTERN, META_LANG_PATTERN)
            )
        )
    )


def _hash_ngrams(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each position for every n-gram length, along with the text offsets.

    A valid n-gram lies within one word and its surrounding spaces. Other positions get bucket 0, which has zero weight.
    """
    codes, offsets = to_normalized_code_points(texts)
    padded = np.concatenate((codes, np.full(MAX_NGRAM_LENGTH, ord(" "), np.uint32)))
    padded[(padded >= ord("0")) & (padded <= ord("9"))] = ord(" ")
    in_word = padded != ord(" ")
    current_in_word = in_word[: len(codes)]
    next_in_word = in_word[1 : len(codes) + 1]
    hashes = np.zeros(len(codes), np.uint32)
    buckets = []
    for shift, is_valid in enumerate(
        (current_in_word, current_in_word | next_in_word, next_in_word)
    ):
        hashes = (hashes + padded[shift : shift + len(codes)]) * HASH_MULTIPLIER
        buckets.append((hashes >> 32 - BUCKET_BITS) * is_valid)
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count hashed n-grams per language within one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row_slice in slice_text_batches(batch["text"], megabytes=2):
            for group in (
                pa.table(batch[row_slice])
                .group_by("lang")
                .aggregate([("text", "list")])
                .to_pylist()
            ):
                buckets = np.concatenate(_hash_ngrams(group["text_list"])[0])
                counts[group["lang"]] = counts.get(group["lang"], 0) + np.bincount(
                    buckets, minlength=1 << BUCKET_BITS
                )
    for lang, bucket_counts in counts.items():
        bucket_ids = np.flatnonzero(bucket_counts[1:]) + 1
        yield pa.record_batch(
            [pa.repeat(lang, len(bucket_ids)), bucket_ids, bucket_counts[bucket_ids]],
            ["lang", "bucket", "grams"],
        )


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model: languages in alphabetical order, each with log-probabilities for 2 ** 16 n-gram buckets."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, max_documents: int = 20_000) -> TextModel:
        """Train on the full text of up to ``max_documents`` documents (``doc_id, text, lang``), sampled by hash."""
        labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang") != "")
        sample = sample_eligible_docs(labelled, labelled, max_documents).select(
            "lang", sanitize_utf8("text").alias("text")
        )
        partial_counts = sample.mapInArrow(
            _count_ngrams, "lang string, bucket long, grams long"
        )
        ngram_counts = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("grams").alias("grams"))
            .toArrow()
        )
        languages, lang_indices = np.unique(
            ngram_counts["lang"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(languages), 1 << BUCKET_BITS))
        counts[lang_indices, ngram_counts["bucket"].to_numpy()] = ngram_counts[
            "grams"
        ].to_numpy()
        # Use the same probability floor for every language, so that unseen n-grams don't favour any of them.
        log_probabilities = np.log(
            counts / counts.sum(axis=1, keepdims=True) + 0.1 / (1 << BUCKET_BITS)
        )
        log_probabilities[:, 0] = 0
        return cls(tuple(languages), log_probabilities)

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return the weighted log-likelihood of the full text per language, shifted so that the maximum is zero."""
        return map_texts(text, self._score, "array<double>", megabytes=1)

    def _score(self, texts: pa.Array) -> pa.ListArray:
        buckets, offsets = _hash_ngrams(texts.to_pylist())
        totals = np.zeros((len(texts), len(self.languages)))
        for bucket_ids in buckets:
            bucket_ids = bucket_ids.astype(np.intp)
            for lang_index, log_probs in enumerate(self.log_probabilities):
                totals[:, lang_index] += NGRAM_WEIGHT * np.add.reduceat(
                    log_probs[bucket_ids], offsets[:-1]
                )
        relative = totals - totals.max(axis=1, keepdims=True, initial=-np.inf)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.languages), relative.ravel()
        )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                values, lambda weight: weight / denominator
            ),
        )

    return let(weights, normalize)


def _softmax(logits: Column) -> Column:
    return _normalize_weights(F.transform(logits, lambda logit: F.exp(logit)))


def _elementwise_sum(column: str, n_languages: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(n_languages))).cast(
        "array<double>"
    )


def _leave_one_out_sum(mass: Column) -> Column:
    """Subtract the page's own contribution from its group's sum. Returns zeros if the page has no group."""
    page_probs = F.col("by_text")
    return F.zip_with(
        F.coalesce(mass, page_probs),
        page_probs,
        lambda total, prob: F.greatest(total - prob, F.lit(0.0)),
    )


def _smoothed_counts(mass: Column, prior: Column) -> Column:
    return F.zip_with(
        _leave_one_out_sum(mass),
        prior,
        lambda count, prior_prob: count + PRIOR_STRENGTH * prior_prob,
    )


def _url_prior(languages: Column, corpus_mass: Column) -> Column:
    prior = _normalize_weights(
        F.transform(_leave_one_out_sum(corpus_mass), lambda count: count + 1)
    )
    country_lang = F.coalesce(
        *(
            F.when(F.col("suffix").isin(*suffixes), lang)
            for lang, suffixes in COUNTRY_SUFFIXES.items()
        )
    )

    def apply_country_prior(lang: Column, prob: Column) -> Column:
        return prob * (1 - SUFFIX_RELIABILITY) + F.when(
            lang == country_lang, SUFFIX_RELIABILITY
        ).otherwise(0.0)

    prior = _normalize_weights(F.zip_with(languages, prior, apply_country_prior))
    for level in LEVELS:
        prior = _normalize_weights(_smoothed_counts(F.col(f"{level}_mass"), prior))
    return prior


def _declared_lang_likelihood(languages: Column, corpus_mass: Column) -> Column:
    """Estimate, per language, the fraction of its pages that declare the same tag as this page."""
    error_prob = (1 - TAG_RELIABILITY) / F.size(languages)
    prior = F.transform(
        languages,
        lambda lang: F.when(lang == F.col("tag"), TAG_RELIABILITY).otherwise(
            error_prob
        ),
    )
    return F.zip_with(
        _smoothed_counts(F.col("tag_mass"), prior),
        _leave_one_out_sum(corpus_mass),
        lambda tag_count, page_count: F.when(F.isnull("tag"), 1.0).otherwise(
            tag_count / (page_count + PRIOR_STRENGTH)
        ),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, folder: RunFolder | None = None
) -> DataFrame:
    """Return ``page_id, host, declared_lang, text_lang, lang, confidence`` for each ``page_id, url, html`` row.

    ``lang`` has the highest posterior probability, reported as ``confidence``; ``text_lang`` is predicted from the full
    text alone. Ties are broken alphabetically. Missing evidence is ignored: a null or wordless page (whose
    ``text_lang`` is null), a null URL, or a tag for a language that isn't in the model.
    A model without languages yields nulls. Duplicate rows are all counted and returned, other columns are ignored,
    and empty input returns no rows.
    """
    folder = folder or RunFolder(pages.sparkSession)
    n_languages = len(model.languages)
    languages = F.lit(list(model.languages)).cast("array<string>")
    parsed = pages.select(
        "page_id",
        host_of("url").alias("host"),
        declared_language("html").alias("declared_lang"),
        model.log_likelihoods(content_text("html")).alias("text_evidence"),
    )
    has_text_evidence = F.array_min("text_evidence") < 0
    zeros = F.array_repeat(F.lit(0.0), n_languages)
    features = parsed.withColumns(
        {
            "suffix": suffix_of("host"),
            "domain": domain_of("host"),
            "tag": F.when(
                F.array_contains(languages, parsed.declared_lang), parsed.declared_lang
            ),
            "by_text": F.when(
                has_text_evidence, _softmax(parsed.text_evidence)
            ).otherwise(zeros),
        }
    )
    evidence = folder.save("language_evidence", features)

    aggregated = evidence.groupBy(*LEVELS, "tag").agg(
        _elementwise_sum("by_text", n_languages).alias("mass")
    )
    group_sums = folder.save("language_sums", aggregated)
    corpus_mass = F.lit(
        group_sums.agg(_elementwise_sum("mass", n_languages), F.count("*")).first()[0]
    ).cast("array<double>")
    context = group_sums.drop("mass")
    for key in (*LEVELS, "tag"):
        sums = (
            group_sums.dropna(subset=key)
            .groupBy(key)
            .agg(_elementwise_sum("mass", n_languages).alias(f"{key}_mass"))
        )
        context = skew_safe_join(context, sums, [key], "left")

    prior = F.zip_with(
        _url_prior(languages, corpus_mass),
        _declared_lang_likelihood(languages, corpus_mass),
        operator.mul,
    )
    raw_posterior = _softmax(
        F.zip_with(
            "text_evidence",
            prior,
            lambda log_likelihood, weight: log_likelihood + F.log(weight),
        )
    )
    # Round away floating-point noise, which depends on the order in which partial sums were merged.
    posterior = F.transform(raw_posterior, lambda probability: F.round(probability, 9))

    def argmax_language(scores: Column) -> Column:
        return F.get(
            languages, F.array_position(scores, F.array_max(scores)).cast("int") - 1
        )

    scored = skew_safe_join(evidence, context, [*LEVELS, "tag"]).withColumn(
        "posterior", posterior
    )
    return scored.select(
        "page_id",
        "host",
        "declared_lang",
        F.when(has_text_evidence, argmax_language(F.col("text_evidence"))).alias(
            "text_lang"
        ),
        argmax_language(F.col("posterior")).alias("lang"),
        F.array_max("posterior").alias("confidence"),
    )

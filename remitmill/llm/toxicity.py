"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

A token is a run of letters and digits. Its features are the lowercased word, its prefix and its suffix. The CRF is
trained on token labels. When only document labels are available, ``weak_token_labels`` first infers token labels
from them. A small logistic regression model maps summary features of a text's marginals to its score.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.llm.batches import (
    TokenizedTexts,
    to_normalized_code_points,
    map_texts,
    sanitize_utf8,
    slice_by_size,
)
from remitmill.llm.crf import compute_marginals
from remitmill.llm.joins import sample_ids

AFFIX_LENGTH = 4
FEATURES_PER_WORD = 3
TOKENS_PER_SCAN = 50_000
TOXICITY_SCHEMA = "struct<score: double, spans: array<struct<start: int, end: int, probability: double>>>"
# Lower marginals are excluded from the document score; otherwise any sufficiently long text would score as toxic.
NOISE_FLOOR = 0.1
# Initial token score, before any weights are learned.
UNTRAINED_BIAS = -8.0
# Prior weights for ``_summary_features``: a text is toxic if any token is. Training is regularized towards them.
UNTRAINED_SUMMARY_WEIGHTS = (-6.0, 12.0, 0.0, 0.0)
# Assumed fraction of texts with an offensive word that are toxic, and the prior (1 in N) that a feature is offensive.
OFFENSIVE_PRECISION = 0.9
OFFENSIVE_ONE_IN = 2_000


def _word_features(word: str) -> tuple[str, str, str]:
    return word, f"{word[:AFFIX_LENGTH]}-", f"-{word[-AFFIX_LENGTH:]}"


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of a batch of texts, with each token's text index and code point offsets within that text."""

    words: TokenizedTexts
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        """Tokenize the texts."""
        code_points, offsets = to_normalized_code_points(texts)
        normalized = str(code_points.data, "utf-32-le")
        boundaries = np.flatnonzero(np.diff(code_points != ord(" ")))
        del code_points
        words = TokenizedTexts.of(
            normalized[start:end].split()
            for start, end in itertools.pairwise(offsets.tolist())
        )
        text_no = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        return cls(
            words,
            text_no,
            boundaries[::2] - offsets[text_no],
            boundaries[1::2] - offsets[text_no],
        )

    @property
    def continues(self) -> np.ndarray:
        """Boolean mask of the tokens that have a preceding token in the same text."""
        return np.diff(self.text_no, prepend=-1) == 0

    def runs(self, n_tokens: int) -> list[slice]:
        """Return slices that batch the tokens into groups of about ``n_tokens``, without splitting any text."""
        offsets = self.words.offsets
        return [
            slice(offsets[batch.start], offsets[batch.stop])
            for batch in slice_by_size(np.diff(offsets), n_tokens)
        ]

    def word_features(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct features and a matrix of feature indices with one row per distinct word."""
        features = TokenizedTexts.of(map(_word_features, self.words.distinct))
        return features.distinct, features.occurrences.reshape(-1, FEATURES_PER_WORD)


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger for toxic spans. It holds at most three weights per token of the bounded training sample."""

    weights: dict[str, float]
    bias: float
    cohesion: float
    summary_weights: tuple[float, ...] = UNTRAINED_SUMMARY_WEIGHTS

    def toxicity(self, text: Column | str) -> Column:
        """Return a struct of ``score``, from 0 to 1, and toxic ``spans`` for the full, untruncated text.

        A span is a run of tokens with marginals of at least 0.5: ``start`` and ``end`` are zero-based code point
        offsets, end exclusive, and ``probability`` is its highest marginal. Null and empty texts have no spans and
        score like any text without toxic tokens. Identical texts get identical results, and no other column is read.
        """
        return map_texts(text, self._assess, TOXICITY_SCHEMA, megabytes=2)

    def token_marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability that each token is toxic, given its full text."""
        features = itertools.chain.from_iterable(
            map(_word_features, tokens.words.distinct)
        )
        weights = np.fromiter(
            map(self.weights.get, features, itertools.repeat(0.0)), float
        )
        word_scores = weights.reshape(-1, FEATURES_PER_WORD).sum(axis=1) + self.bias
        marginals = np.zeros(len(tokens.text_no))
        has_previous = tokens.continues
        for batch in tokens.runs(TOKENS_PER_SCAN):
            marginals[batch], _ = compute_marginals(
                word_scores[tokens.words.occurrences[batch]],
                self.cohesion,
                has_previous[batch],
            )
        return marginals

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts.to_pylist())
        marginals = self.token_marginals(tokens)
        # Round off floating-point noise that depends on the text's position in the batch.
        scores = _sigmoid(
            _summary_features(tokens, marginals) @ self.summary_weights
        ).round(9)
        return pa.StructArray.from_arrays(
            [scores, _extract_spans(tokens, marginals.round(9), len(texts))],
            ["score", "spans"],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _summary_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, log expected toxic tokens, and max marginal * log length."""
    lengths = np.diff(tokens.words.offsets)
    above_floor = marginals >= NOISE_FLOOR
    max_marginal = np.zeros(len(lengths))
    np.maximum.at(max_marginal, tokens.text_no[above_floor], marginals[above_floor])
    expected_count = np.bincount(
        tokens.text_no[above_floor], marginals[above_floor], len(lengths)
    )
    return np.column_stack(
        (
            np.ones(len(lengths)),
            max_marginal,
            np.log1p(expected_count),
            max_marginal * np.log1p(lengths / 100),
        )
    )


def _fit_summary_weights(
    features: np.ndarray, text_labels: np.ndarray, l2_penalty: float = 0.03
) -> tuple[float, ...]:
    """Fit logistic regression, L2-regularized towards the prior. Steps use a quadratic bound, so cannot overshoot."""
    weights = prior_weights = np.array(UNTRAINED_SUMMARY_WEIGHTS)
    for _ in range(300):
        margins = np.abs(features @ weights) + 1e-9
        curvature = features.T * (
            np.tanh(margins / 2) / (2 * margins)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights = np.linalg.solve(
            curvature, features.T @ (text_labels - 0.5) + l2_penalty * prior_weights
        )
    return tuple(weights.tolist())


def _extract_spans(tokens: Tokens, marginals: np.ndarray, n_texts: int) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.continues[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    fields = {
        "start": tokens.starts[first].astype(np.int32),
        "end": tokens.ends[last].astype(np.int32),
        "probability": np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        ),
    }
    offsets = np.searchsorted(tokens.text_no[first], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def _fit_crf(
    tokens: Tokens,
    labels: np.ndarray,
    epochs: int = 4,
    steps_per_epoch: int = 50,
    learning_rate: float = 1.5,
) -> SpanTagger:
    """Maximize the conditional likelihood of the token labels with AdaGrad over mini-batches of whole texts."""
    feature_names, word_features = tokens.word_features()
    features = word_features[tokens.words.occurrences]
    has_previous = tokens.continues
    pair_labels = labels & np.roll(labels, 1) & has_previous
    # Parameter layout: feature weights, then the bias and the cohesion (transition weight).
    parameters = np.concatenate((np.zeros(len(feature_names)), [UNTRAINED_BIAS, 0.0]))
    squared_gradient_sum = np.ones(len(parameters))
    for batch in tokens.runs(len(labels) // steps_per_epoch + 1) * epochs:
        scores = parameters[features[batch]].sum(axis=1) + parameters[-2]
        marginals, pair_marginals = compute_marginals(
            scores, parameters[-1], has_previous[batch]
        )
        errors = labels[batch] - marginals
        feature_gradient = np.bincount(
            features[batch].ravel(),
            np.repeat(errors, features.shape[1]),
            len(feature_names),
        )
        gradient = np.concatenate(
            (
                feature_gradient,
                [errors.sum(), (pair_labels[batch] - pair_marginals).sum()],
            )
        )
        squared_gradient_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_gradient_sum)
    selected_features = np.flatnonzero(np.abs(parameters[:-2]) >= 0.01)
    return SpanTagger(
        {feature_names[i]: float(parameters[i]) for i in selected_features},
        *parameters[-2:].tolist(),
    )


def fit_tagger(
    tokens: Tokens, token_labels: np.ndarray, text_labels: np.ndarray
) -> SpanTagger:
    """Fit the CRF to the token labels, then fit the summary weights to the text labels."""
    if not token_labels.any():
        return SpanTagger({}, UNTRAINED_BIAS, 0.0)
    crf = _fit_crf(tokens, token_labels)
    features = _summary_features(tokens, crf.token_marginals(tokens))
    return replace(crf, summary_weights=_fit_summary_weights(features, text_labels))


def _is_original_text(tokens: Tokens) -> np.ndarray:
    """Flag the texts whose word trigrams are mostly new, meaning they are not near-duplicates of earlier texts."""
    word_ids = tokens.words.occurrences.astype(np.int64)
    lengths = np.diff(tokens.words.offsets)
    _, first_seen = np.unique(
        word_ids << 42 ^ np.roll(word_ids, 1) << 21 ^ np.roll(word_ids, 2),
        return_index=True,
    )
    return 2 * np.bincount(tokens.text_no[first_seen], minlength=len(lengths)) > lengths


def weak_token_labels(tokens: Tokens, text_labels: np.ndarray) -> np.ndarray:
    """Infer token labels from text labels: a token is toxic if its text is toxic and it has an offensive feature.

    A feature is offensive if, given the labels of the texts containing it, that is more probable than it following
    the base rate. Near-duplicate texts are excluded, as they would get all their rare words flagged. Each word's
    evidence is capped so that one word cannot flag a prefix or suffix that non-toxic words may share.
    """
    in_original_text = _is_original_text(tokens)[tokens.text_no]
    in_toxic_text = text_labels[tokens.text_no]
    base_rate = (np.count_nonzero(in_toxic_text & in_original_text) + 1) / (
        np.count_nonzero(in_original_text) + 2
    )
    if base_rate >= OFFENSIVE_PRECISION:
        return np.zeros_like(in_toxic_text)
    text_log_ratios = np.log(
        np.where(
            text_labels,
            OFFENSIVE_PRECISION / base_rate,
            (1 - OFFENSIVE_PRECISION) / (1 - base_rate),
        )
    )

    word_ids = tokens.words.occurrences
    n_words = len(tokens.words.distinct)
    threshold = np.log(OFFENSIVE_ONE_IN)
    text_word_keys = np.sort(
        tokens.text_no[in_original_text] * n_words + word_ids[in_original_text]
    )
    text_indices, word_indices = np.divmod(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0], n_words
    )
    word_log_ratios = np.bincount(word_indices, text_log_ratios[text_indices], n_words)
    _, features = tokens.word_features()
    feature_log_ratios = np.bincount(
        features.ravel(),
        np.repeat(np.minimum(word_log_ratios, threshold / 4), FEATURES_PER_WORD),
    )
    is_offensive = (word_log_ratios > threshold) | (
        feature_log_ratios[features] > threshold
    ).any(axis=1)
    return in_toxic_text & is_offensive[word_ids]


def train_on_spans(
    examples: DataFrame, max_texts: int = 4_000, max_text_length: int = 10_000
) -> SpanTagger:
    """Train the tagger on rows of ``text`` and ``spans``, an array of ``start, end``. Null spans are ignored.

    Samples by hash up to ``max_texts`` distinct examples of at most ``max_text_length`` characters.
    """
    eligible = examples.select(sanitize_utf8("text").alias("text"), "spans").filter(
        F.length("text") <= max_text_length
    )
    sample = (
        eligible.distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_texts)
        .collect()
    )
    tokens = Tokens.of([example.text for example in sample])
    labels = np.zeros(len(tokens.text_no), bool)
    for example, token_slice in zip(
        sample,
        itertools.starmap(slice, itertools.pairwise(tokens.words.offsets)),
        strict=True,
    ):
        for span in filter(None, example.spans or []):
            labels[token_slice] |= (tokens.starts[token_slice] < (span.end or 0)) & (
                tokens.ends[token_slice] > (span.start or 0)
            )
    return fit_tagger(
        tokens, labels, np.bincount(tokens.text_no, labels, len(sample)) > 0
    )


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2_000,
    max_text_length: int = 10_000,
) -> SpanTagger:
    """Train the tagger on documents ``doc_id, text`` and their labels ``doc_id, toxic``.

    Samples up to ``texts_per_label`` ids per label by hash, then trains on the sampled texts that have at most
    ``max_text_length`` characters. Null labels are ignored. Identical texts are deduplicated and labelled toxic if
    any copy is. If weak labelling finds no offensive words, the tagger flags nothing as toxic.
    """
    non_toxic_ids, toxic_ids = (
        sample_ids(labels.filter(F.col("toxic") == label), texts_per_label).withColumn(
            "toxic", F.lit(label == 1)
        )
        for label in (0, 1)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(non_toxic_ids.union(toxic_ids)), "doc_id"
    )
    by_id = labelled_docs.filter(F.length("text") <= max_text_length).groupBy("doc_id")
    sample = by_id.agg(
        F.max("toxic").alias("toxic"),
        F.max(sanitize_utf8("text")).alias("text"),
        F.xxhash64("doc_id"),
    )
    label_by_text: dict[str, bool] = {}
    for _, label, text, _ in sorted(sample.collect(), key=lambda example: example[-1]):
        label_by_text[text] = label_by_text.get(text, False) or label
    tokens = Tokens.of(list(label_by_text))
    text_labels = np.array(list(label_by_text.values()), bool)
    return fit_tagger(tokens, weak_token_labels(tokens, text_labels), text_labels)

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitmill.llm.crf import compute_marginals
from remitmill.llm.queries import toxic_spans
from remitmill.llm.toxicity import (
    Tokens,
    train_on_documents,
    train_on_spans,
    weak_token_labels,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic insults used as toxic tokens in the tests.
INSULTS = ("grubnik", "snorfel", "zwackel")


def make_toxic_text(seed):
    """Return a text containing two consecutive insults and the span that covers them."""
    prefix = f"{prose(seed, 15, 200)} "
    insults = " ".join(random.Random(seed).choices(INSULTS, k=2))
    return f"{prefix}{insults} {prose(-seed, 15, 200)}", [
        {"start": len(prefix), "end": len(prefix + insults)}
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    examples = [make_toxic_text(seed) for seed in range(1, 100)] + [
        (prose(seed, 30, 200), []) for seed in range(100, 300)
    ]
    examples += [(None, None), ("", [None]), ("w1", [{"start": None, "end": None}])]
    return train_on_spans(
        make_df(
            spark, "text string, spans array<struct<start: int, end: int>>", examples
        )
    )


def brute_force_marginals(scores, cohesion):
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(scores))))
    pairs = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], ((0, 0), (1, 0)))
    weights = np.exp(tag_sequences @ scores + cohesion * pairs.sum(axis=1))
    return np.array([weights @ tag_sequences, weights @ pairs]) / weights.sum()


@pytest.mark.parametrize("cohesion", [-4.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(cohesion):
    doc_scores = [
        np.random.default_rng(length).normal(0, 4, length)
        for length in (1, 9, 2, 1, 6, 11, 3)
    ]
    continuation_mask = np.concatenate(
        [np.arange(len(scores)) > 0 for scores in doc_scores]
    )
    expected = np.hstack(
        [brute_force_marginals(scores, cohesion) for scores in doc_scores]
    )
    np.testing.assert_allclose(
        compute_marginals(np.concatenate(doc_scores), cohesion, continuation_mask),
        expected,
        rtol=1e-9,
    )


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-1e3, 1e3], 1_000_000)
    token_marginals, _ = compute_marginals(scores, 9.0, np.arange(len(scores)) > 0)
    np.testing.assert_allclose(token_marginals, scores > 0, atol=1e-9)


def brute_force_assessment(tagger, text):
    words = list(re.finditer(r"[^\W_]+", text))
    word_features = (
        (word, f"{word[:4]}-", f"-{word[-4:]}")
        for word in (match[0].lower() for match in words)
    )
    scores = np.array(
        [
            tagger.bias + sum(tagger.weights.get(feature, 0) for feature in features)
            for features in word_features
        ]
    )
    probs = brute_force_marginals(scores, tagger.cohesion)[0]
    runs = [
        list(run)
        for is_toxic, run in itertools.groupby(
            range(len(words)), lambda i: probs[i] >= 0.5
        )
        if is_toxic
    ]
    spans = [
        (words[run[0]].start(), words[run[-1]].end(), pytest.approx(probs[run].max()))
        for run in runs
    ]
    filtered_probs = probs[probs >= 0.1]
    max_prob = filtered_probs.max(initial=0)
    summary = [
        1,
        max_prob,
        np.log1p(filtered_probs.sum()),
        max_prob * np.log1p(len(words) / 100),
    ]
    return (
        pytest.approx(
            1 / (1 + np.exp(-np.dot(summary, tagger.summary_weights))), abs=1e-8
        ),
        spans,
    )


def test_spans_and_scores_match_brute_force(spark, tagger):
    rng = random.Random(9)
    words = [*INSULTS, "GRUBNIK", "grubby", "Wackel", "w1", "w2", "w3", "été"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", ", ", "\n", "_🙂"])
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(200)
    ]
    actual = collect_sorted_rows(
        documents(spark, texts), "doc_id", tagger.toxicity("text")
    )
    assert [(score, list(map(tuple, spans))) for _, (score, spans) in actual] == [
        brute_force_assessment(tagger, text) for text in texts
    ]


def test_spans_use_code_point_offsets_and_merge_adjacent_tokens(spark, tagger):
    texts = [
        "🙂 İé w1 Grubnik, snorfel! w2 w3 w4 w5 ZWACKEL zwackel",
        "snorfel grubnik w7",
        prose(7, 50, 200),
    ]
    actual = dict(
        collect_sorted_rows(
            documents(spark, texts).coalesce(1), "doc_id", tagger.toxicity("text")
        )
    )
    span_texts = [
        [text[span.start : span.end] for span in actual[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert span_texts == [
        ["Grubnik, snorfel", "ZWACKEL zwackel"],
        ["snorfel grubnik"],
        [],
    ]
    assert actual[0].score > 0.99 and actual[1].score > 0.9 and actual[2].score < 0.1
    assert tagger.cohesion > 0


def test_long_texts_cause_no_false_negatives_or_positives(spark, tagger):
    clean = prose(8, 300_000)
    actual = dict(
        collect_sorted_rows(
            documents(spark, [clean, f"{clean} grubnik zwackel"]),
            "doc_id",
            tagger.toxicity("text"),
        )
    )
    assert actual[0].score < 0.1 and actual[1].score > 0.9
    assert actual[1].spans[0].start == len(clean) + 1


def test_edge_case_texts_are_non_toxic_with_identical_scores(spark, tagger):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score", "spans")
    actual = [
        toxicity
        for _, toxicity in collect_sorted_rows(docs, "doc_id", tagger.toxicity("text"))
    ]
    assert (
        actual == [(actual[0].score, [])] * len(EDGE_CASE_TEXTS)
        and 0 <= actual[0].score < 0.01
    )


def test_weak_labels_flag_insults_but_not_words_shared_by_near_duplicates():
    texts = [make_toxic_text(seed)[0] for seed in range(1, 40)] + [
        f"bystander{' again' * repeats} grubnik" for repeats in range(30)
    ]
    tokens = Tokens.of(texts + [prose(seed, 30, 200) for seed in range(100, 200)])
    labels = weak_token_labels(tokens, np.arange(len(texts) + 100) < len(texts))
    assert {
        tokens.words.distinct[word_id] for word_id in tokens.words.occurrences[labels]
    } == set(INSULTS)


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None), (None, 1), (9, 1)], [(0, 0), (0, 0), (1, 0)], [(1, 1), (2, 1)]],
)
def test_predicts_non_toxic_without_usable_positive_examples(spark, labels):
    docs = with_conflicting_columns(documents(spark, ["some words", None, ""]), "toxic")
    model = train_on_documents(docs, make_df(spark, "doc_id long, toxic int", labels))
    assert docs.agg(F.max(model.toxicity("text")["score"])).first()[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    docs = [
        (
            doc_id,
            (
                make_toxic_text(doc_id)[0]
                if doc_id in held_out_ids
                else prose(doc_id, 30, 200)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(doc_id in held_out_ids)) for doc_id in range(200)]
    scored_df = toxic_spans(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "held_out", "predicted") == [
        (doc_id, doc_id in held_out_ids, 0) for doc_id in range(200)
    ]


def test_held_out_error_rates_are_within_limits(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    predicted = dict(
        collect_sorted_rows(
            toxic_spans(spark, tables_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    held_out = [
        row
        for row in read_stored_rows(tables_dir, "labels")
        if row["doc_id"] in predicted
    ]
    confusion_matrix = Counter(
        (row["toxic"], predicted[row["doc_id"]]) for row in held_out
    )
    # Some low-quality documents inherit the toxic label of the text they replaced but none of its words,
    # so no model can detect them.
    prose_false_negatives = sum(
        row["toxic"] and row["quality"] and not predicted[row["doc_id"]]
        for row in held_out
    )
    assert (
        prose_false_negatives + confusion_matrix[0, 1] <= 0.03 * confusion_matrix[1, 1]
    )
    assert confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from remitmill.llm.prefix_counts import (
    PieceModel,
    longest_prefix_within,
    tokens_in_prefix,
    truncated,
)
from remitmill.llm.queries import token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def count(tokenizer_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    return lambda text: len(tokenizer.encode(text))


def test_prefix_counts_match_sentencepiece(spark, model, count):
    rng = random.Random(2)
    alphabets = ("ab ", " a", "=-*. \r", "thein gs", "é日🙂 x\n")
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=80))
        for alphabet in alphabets
        for _ in range(60)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "counts")
    for doc_id, counts in collect_sorted_rows(
        docs, "doc_id", model.prefix_counts("text")
    ):
        text = texts[doc_id] or ""
        assert counts == [count(text[:end]) for end in range(len(text) + 1)], repr(text)


def test_prefix_counts_handle_very_long_texts_and_words(spark, model, count):
    texts = [
        prose(1, 100_000),
        "".join(random.Random(3).choices("etaoin", k=100_000)),
        " " * 20_003,
    ]
    for doc_id, counts in collect_sorted_rows(
        documents(spark, texts), "doc_id", model.prefix_counts("text")
    ):
        ends = (1, 12_345, len(texts[doc_id]) - 1, len(texts[doc_id]))
        assert [counts[end] for end in ends] == [
            count(texts[doc_id][:end]) for end in ends
        ]


def test_prefix_lookups_use_precomputed_counts(spark):
    # The fourth character merges with the third, so the token count decreases.
    rows = [(limit, "abcde", [0, 1, 2, 3, 2, 3]) for limit in (None, -1, 0, 1, 2, 3, 9)]
    df = make_df(spark, "number int, text string, counts array<int>", rows)
    result_cols = (
        tokens_in_prefix(df.counts, df.number),
        longest_prefix_within(df.counts, df.number),
        truncated("text", df.counts, df.number),
    )
    assert collect_sorted_rows(df, "number", *result_cols) == [
        (None, None, None, None),
        (-1, 0, None, None),
        (0, 0, 0, ""),
        (1, 1, 1, "a"),
        (2, 2, 4, "abcd"),
        (3, 3, 5, "abcde"),
        (9, 3, 5, "abcde"),
    ]


def test_truncation_uses_code_points_and_respects_token_limit(spark, model, count):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "counts", model.prefix_counts("text")
    )
    for doc_id, prefix in collect_sorted_rows(
        counts_df, "doc_id", truncated("text", F.col("counts"), 20)
    ):
        text = EDGE_CASE_TEXTS[doc_id] or ""
        assert prefix == max(
            text[:end] for end in range(len(text) + 1) if count(text[:end]) <= 20
        )


def test_token_counts_job_covers_every_document(spark, sample_tables, count):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_stored_rows(sample_tables, "documents")
    }
    rows = collect_sorted_rows(token_counts(spark, sample_tables))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in sorted(texts.items())
    ]
    oversized = [
        (texts[doc_id], end) for doc_id, _, _, over_limit, end in rows if over_limit
    ]
    assert oversized and all(
        count(text[:end]) <= 4096 < count(text[: end + 1]) for text, end in oversized
    )

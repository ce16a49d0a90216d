import base64
import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from remitmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, RankQueue
from remitmill.llm.queries import byte_bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SINGLE_BYTES = [bytes([value]) for value in range(256)]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_tiktoken_encoding(path):
    return build_tiktoken_encoding(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.open("rb"))
        }
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return ByteBpe.load(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return load_tiktoken_encoding(tokenizer_dir / "byte_bpe_50k.tiktoken")


def test_rank_queue_pops_in_order_across_levels():
    queue = RankQueue(300_000)
    ranks = [299_999, 0, 63, 64, 4095, 4096, 262_144, 64]
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = [queue.pop() for _ in set(ranks)]
    assert [rank for rank, _ in popped] == sorted(set(ranks))
    assert popped[2][1].tolist() == [3, 7]
    assert not queue


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "ids", "decoded")
    encoded = docs.withColumn("ids", vocabulary.encode("text"))
    assert collect_sorted_rows(encoded, "doc_id", "ids", vocabulary.decode("ids")) == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_very_long_pre_tokens(tokenizer_dir, name):
    texts = [
        "a" * 200_001,
        "".join(random.Random(1).choices("etaoinshrdlué", k=100_000)),
        " " * 50_000 + "x",
    ]
    expected = load_tiktoken_encoding(tokenizer_dir / name).encode_ordinary_batch(texts)
    assert (
        ByteBpe.load(tokenizer_dir / name).encode_batch(pa.array(texts)).to_pylist()
        == expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    merged=st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=30),
    texts=st.lists(st.text("ab ", max_size=40), min_size=1, max_size=4),
)
def test_merges_match_tiktoken_for_any_rank_order(merged, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*map(str.encode, merged), *SINGLE_BYTES])
    }
    expected = [build_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts]
    assert (
        ByteBpe.from_ranks(ranks).encode_batch(pa.array(texts)).to_pylist() == expected
    )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    ids = make_df(
        spark,
        "place int, ids array<int>",
        enumerate([None, [], [64, None], [64, 50_256], [-1], [64, 65]]),
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ids.coalesce(1), "place", vocabulary.decode("ids")
        )
    ]
    assert decoded == [None, b"", None, None, None, b"ab"]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, library):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(vocabulary.encode("text")).first()[
        0
    ] == library.encode_ordinary("a\ufffdb")


def test_job_computes_digests_for_every_document(spark, sample_tables, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = sorted(
        map(build_expected_row, read_stored_rows(sample_tables, "documents"))
    )
    assert collect_sorted_rows(byte_bpe_round_trip(spark, sample_tables)) == expected

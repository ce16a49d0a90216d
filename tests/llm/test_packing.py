import random
import statistics
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitmill.llm import packing
from remitmill.llm.packing import (
    WordTokenizer,
    pack_items,
    pack_documents,
    build_training_sequences,
)
from remitmill.llm.queries import cost_balanced_packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return WordTokenizer(str(tokenizer_dir / "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def brute_force_balance(lengths, capacity, parity):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(length, item, 0) for item, length in enumerate(lengths) if length]
    placements = []
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        remaining, item, start = pending.pop(0)
        costs = {
            seq_id: sum(length + length * length / parity for length in piece_lengths)
            for seq_id, piece_lengths in enumerate(sequences)
            if sum(piece_lengths) + remaining <= capacity
        }
        loads = costs or {
            seq_id: sum(piece_lengths) for seq_id, piece_lengths in enumerate(sequences)
        }
        target = min(loads, key=loads.get)
        length = min(remaining, capacity - sum(sequences[target]))
        placements.append((item, start, length, target, sum(sequences[target])))
        sequences[target].append(length)
        if length < remaining:
            pending.append((remaining - length, item, start + length))
    return placements


def assert_contiguous(pieces, group_col, offset_col):
    """Assert that each group's pieces are non-empty and contiguous from 0, and return the total length per group."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 16), max_size=40))
def test_assigns_items_to_lowest_cost_sequence_with_capacity(lengths):
    assert pack_items(lengths, 16, parity=8) == brute_force_balance(
        lengths, 16, parity=8
    )


def test_attention_cost_is_higher_for_one_long_piece_than_two_short_pieces():
    def assign_sequences(parity):
        return [
            placement.sequence for placement in pack_items([10, 6, 5, 2], 16, parity)
        ]

    assert assign_sequences(parity=1) == [0, 1, 1, 1]
    assert assign_sequences(parity=1e9) == [0, 1, 1, 0]


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(4)
    lengths = [min(2_000, 1 + int(rng.lognormvariate(5.5, 1))) for _ in range(3_000)]
    balanced = Counter()
    sequential = Counter()
    offset = 0
    for placement in pack_items(lengths, 4096, parity=4096):
        balanced[placement.sequence] += placement.length + placement.length**2 / 4096
    for length in lengths:
        while length:
            piece_length = min(length, 4096 - offset % 4096)
            sequential[offset // 4096] += piece_length + piece_length**2 / 4096
            offset = offset + piece_length
            length = length - piece_length
    assert statistics.pstdev(balanced.values()) < statistics.pstdev(sequential.values())
    assert max(balanced.values()) < max(sequential.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_encoding_of_full_text(tokenizer_dir, name):
    word_tokenizer = WordTokenizer(str(tokenizer_dir / name))
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    assert word_tokenizer.works_by_word == name.startswith("word")
    symbols = [*"aAsSßÿ÷İ.,.,'' \n\u0301\u00a01", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for text in [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 2_000),
        "".join(random.Random(8).choices(symbols, k=100_000)),
    ]:
        assert word_tokenizer.encode_batch(pa.array([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]


def test_edge_case_and_long_documents_round_trip_through_packing(
    spark, tokenizer, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "length", "ids", "group", "offset"
    )
    result = pack_documents(
        docs, tokenizer, end_id=2, capacity=100, chunks_per_group=400
    )
    pieces = result.collect()

    assert assert_contiguous(pieces, "doc_id", "start") == {
        piece.doc_id: piece.doc_tokens for piece in pieces
    }
    seq_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert max(seq_lengths.values()) == 100 and seq_lengths.total() > 0.99 * 100 * len(
        seq_lengths
    )
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces):
        rebuilt[piece.doc_id] += piece.ids
    assert rebuilt == {
        doc_id: pack_token_ids(ids_of(text)) for doc_id, text in enumerate(texts)
    }

    shuffled = pack_documents(
        docs.repartition(3), tokenizer, end_id=2, capacity=100, chunks_per_group=400
    )
    assert sorted(shuffled.collect()) == sorted(pieces)


def test_packs_duplicate_rows_and_rows_with_null_ids(spark, tokenizer):
    docs = make_df(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, "c")]
    )
    assert collect_sorted_rows(
        pack_documents(docs, tokenizer, 2), "doc_id", "length", "offset"
    ) == [
        (None, 2, 6),
        (1, 3, 0),
        (1, 3, 3),
    ]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_are_distributed_evenly_across_groups(spark, tokenizer, doc_id):
    docs = make_df(
        spark, "doc_id long, text string", [(doc_id, "a")] * 20_000 + [(1, "b")]
    )
    pieces = pack_documents(docs, tokenizer, 2).filter("doc_id is distinct from 1")
    assert collect_sorted_rows(
        pieces.groupBy(pieces.sequence_id % 5).sum("length")
    ) == [(group, 2 * 4_000) for group in range(5)]


@pytest.mark.parametrize("room", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(
    tokenizer, ids_of, monkeypatch, room
):
    monkeypatch.setattr(packing, "KNOWN_WORD_BYTES", room)
    packing._get_word_cache.cache_clear()
    for text in [*(prose(seed, 60, 300) for seed in (1, 1, 2, 3, 4)), ""]:
        assert tokenizer.encode_batch(pa.array([text])).to_pylist() == [
            ids_of(text)[:-1]
        ]


@pytest.mark.parametrize(("second", "padding"), [("", 0), ("c", 3)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, tokenizer, ids_of, second, padding
):
    pieces = pack_documents(
        documents(spark, ["a b", second]), tokenizer, end_id=2, capacity=8
    )
    expected = pack_token_ids([*ids_of("a b"), *ids_of(second), *[7] * padding])
    assert collect_sorted_rows(
        build_training_sequences(pieces, pad_id=7, capacity=8)
    ) == [(0, [3, len(ids_of(second))], expected)]


def test_job_packs_every_token_exactly_once(spark, sample_tables, ids_of):
    ids = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_stored_rows(sample_tables, "documents")
    }
    pieces = cost_balanced_packing(spark, sample_tables).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
    seq_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert max(seq_lengths.values()) == 4096 and len(seq_lengths) == -(
        -seq_lengths.total() // 4096
    )

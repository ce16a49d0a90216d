"""Byte-level BPE with merges scheduled by a bucket queue of ranks, backed by a hierarchical bitmap.

The bytes of all distinct pre-tokens in a batch form one doubly linked list. Each mergeable pair of adjacent tokens
is queued in the bucket for its rank. Find-first-set locates the lowest non-empty bucket, whose positions are merged
together; entries invalidated by an earlier merge are skipped. No step scans a whole pre-token, so a single
million-byte pre-token costs no more than a million bytes of short ones.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.llm.batches import TokenizedTexts, map_texts, lengths_to_offsets

# Matches contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WORD_BITS = 64
NO_RANK = np.iinfo(np.int32).max
# Linked list sentinels: a pre-token boundary, and a tombstone for a token merged into its predecessor.
WALL, ABSORBED = -1, -2


class RankQueue:
    """A bucket queue of positions keyed by rank. Each bitmap level sets one bit per non-zero word in the level below."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to the bucket for ``rank``."""
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank], index = [positions], rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def _encode_pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
    return np.asarray(left, np.int64) << 32 | right


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also the rank of every merge that produces it."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build a tokenizer and its merge table from token ranks. All 256 single-byte tokens must have a rank."""
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pair_keys, pair_ranks = zip(
            *merges, (np.iinfo(np.int64).max, NO_RANK), strict=True
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(
            tokens,
            byte_ids,
            np.array(pair_keys, np.int64),
            np.array(pair_ranks, np.int32),
            pattern,
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids, handling each pattern match independently and without special tokens.

        Null and empty texts produce an empty array. The result depends only on the text. When two identical pairs
        overlap, the left one is merged. Letter matching follows the ``regex`` package's Unicode version.
        """
        return map_texts(text, self.encode_batch, "array<int>", megabytes=8)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or any id is null or out of vocabulary."""
        return F.arrow_udf(lambda batch: self.decode_batch(batch), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` (little-endian uint32) and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [pack_token_ids(ids), self.decode_batch(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: binary, decoded: binary>", megabytes=8
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an in-memory batch like ``encode``. A pre-token found in the vocabulary maps directly to its id."""
        pre_tokenize = regex.compile(self.pattern).findall
        pre_tokens = TokenizedTexts.of(pre_tokenize(text.as_py()) for text in texts)
        pre_token_bytes = [pre_token.encode() for pre_token in pre_tokens.distinct]
        vocab_ids = pc.index_in(pa.array(pre_token_bytes, pa.binary()), self.tokens)
        single_id_lists = pa.ListArray.from_arrays(
            np.arange(len(pre_token_bytes) + 1), vocab_ids
        )
        return pre_tokens.expand(
            pc.if_else(
                vocab_ids.is_valid(),
                single_id_lists,
                _TokenList(self, pre_token_bytes).merged(),
            )
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode an in-memory batch like ``decode``."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_RANK`` if the pair can't be merged."""
        keys = _encode_pair_keys(left, right)
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_RANK
        )


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).astype(np.int32) * 4
    data = ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _TokenList:
    """A doubly linked list of tokens for a batch of pre-tokens, with a ``WALL`` sentinel around each pre-token."""

    def __init__(self, tokenizer: ByteBpe, pre_tokens: list[bytes]):
        self.ranks_of = tokenizer.ranks_of
        byte_ids = tokenizer.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        self.token = np.insert(
            byte_ids,
            lengths_to_offsets([len(pre_token) for pre_token in pre_tokens]),
            WALL,
        )
        positions = np.arange(len(self.token))
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(len(self.token), NO_RANK, np.int32)
        self.queue = RankQueue(len(tokenizer.tokens))
        self._offer(positions[:-1])

    def merged(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each pre-token."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = np.sort(positions[self.pending[positions] == rank])
            if len(valid_positions):
                self._merge(
                    rank,
                    self._without_overlaps(self._until_undercut(rank, valid_positions)),
                )
        remaining = self.token[self.token != ABSORBED]
        boundaries = np.flatnonzero(remaining == WALL)
        return pa.ListArray.from_arrays(
            boundaries - np.arange(len(boundaries)), remaining[remaining != WALL]
        )

    def _offer(self, positions: np.ndarray) -> None:
        """Enqueue the pairs starting at these positions, invalidating their older queue entries."""
        ranks = self.pending[positions] = self.ranks_of(
            self.token[positions], self.token[self.after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=False
        ):
            if rank != NO_RANK:
                self.queue.push(rank, positions[start:end])

    def _until_undercut(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return positions through the first merge that enables a lower-rank merge, and requeue the rest.

        Such merges occur only in handcrafted vocabularies.
        """
        left = self.token[self.before[positions]]
        right = self.token[self.after[self.after[positions]]]
        new_ranks = np.minimum(
            self.ranks_of(left, rank), self.ranks_of(rank, right)
        ).clip(max=self.ranks_of(rank, rank))
        lower_rank_indices = np.flatnonzero(new_ranks[:-1] < rank)
        if not len(lower_rank_indices):
            return positions
        self.queue.push(rank, positions[lower_rank_indices[0] + 1 :])
        return positions[: lower_rank_indices[0] + 1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.concatenate(([False], overlaps)), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_nodes = self.after[positions]
        next_nodes = self.after[right_nodes]
        self.token[positions], self.token[right_nodes], self.pending[right_nodes] = (
            rank,
            ABSORBED,
            NO_RANK,
        )
        self.after[positions], self.before[next_nodes] = next_nodes, positions
        prev_nodes = self.before[positions]
        self._offer(
            np.concatenate(
                (
                    prev_nodes[:1],
                    prev_nodes[1:][prev_nodes[1:] != positions[:-1]],
                    positions,
                )
            )
        )

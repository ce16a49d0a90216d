"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention confined to each document, a piece of n tokens costs n + n * n / parity, where ``parity`` is the
length at which attention costs as much as the rest of the model. Pieces are assigned greedily, longest first, to the
lowest-cost sequence with enough free space. They are hash-partitioned into groups of bounded size that are packed
independently; each group is a representative sample of the corpus, so costs are also balanced across groups.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitmill.llm.batches import (
    MEGABYTE,
    TokenizedTexts,
    lengths_to_offsets,
    sanitize_utf8,
    slice_text_batches,
)
from remitmill.llm.byte_bpe import pack_token_ids
from remitmill.llm.joins import broadcast_if_small
from remitmill.operators.relational import skew_safe_join

ID_BYTES = 4
CHUNK_SCHEMA = "doc_id long, copy long, start long, doc_tokens long, ids binary"
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

COPIES_PER_BATCH = 4096
MAX_TASKS = 1_000_000

WORDS_PER_CALL = 128
KNOWN_WORD_BYTES = 48 * MEGABYTE
# A rare character inserted between words to locate word boundaries in the token ids.
WORD_SEPARATOR = "\x7f"
PLAIN_WORD_PATTERN = r"^[A-Za-zß-öø-ÿ]+[.,]?$"
PROBE_TEXT = " It's  One,\tTWO.\n\nÉté 12 "


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off a trailing comma or period to reduce the number of distinct words."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
    )
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN), normalized, words
    )


class WordIdCache:
    """Token id cache for the first words a process sees. Frequent words appear early, so no eviction is needed."""

    def __init__(self):
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding only cache misses."""
        distinct_words, cache_indices = distinct_words.cast(pa.string()), np.full(
            len(distinct_words), -1
        )
        input_indices = pc.index_in(self.words, distinct_words)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        words = pa.concat_arrays([self.words, new_words])
        ids = pa.concat_arrays([self.ids, encode(new_words)])
        if words.nbytes + ids.nbytes <= KNOWN_WORD_BYTES:
            self.words, self.ids = words, ids
        return ids.take(cache_indices)


@functools.lru_cache(maxsize=1)
def _get_word_cache(vocabulary_digest: bytes) -> WordIdCache:
    """Return the word cache for a vocabulary. Python workers are reused, so tasks on the same worker share it."""
    return WordIdCache()


class WordTokenizer:
    """Wrapper that adds word-level caching to a tokenizer from the ``tokenizers`` library.

    If a probe shows that it ignores case and spacing, only uncached words are encoded; otherwise whole texts are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.digest = xxhash.xxh3_128_digest(self.tokenizer.to_str().encode())
        self.border = self._encode(WORD_SEPARATOR)
        self.works_by_word = len(self.border) == 1 and self._by_word(
            pa.array([PROBE_TEXT])
        ) == self._one_by_one([PROBE_TEXT])

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""
        return (
            self._by_word(texts)
            if self.works_by_word
            else self._one_by_one(texts.to_pylist())
        )

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            (np.array(self._encode(text), np.int32) for text in texts),
            pa.list_(pa.int32()),
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        raw_words = TokenizedTexts.words_of(texts)
        words = TokenizedTexts.words_of(_normalize_words(raw_words.distinct))
        return raw_words.expand(
            words.expand(
                _get_word_cache(self.digest).ids_of(words.distinct, self._in_calls)
            )
        )

    def _in_calls(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words) + 1, WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [self._together(batch.to_pylist()) for batch in batches]
        )

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one call, falling back to much slower per-word calls if boundaries are ambiguous."""
        ids = np.array(
            self._encode(f" {WORD_SEPARATOR} ".join(["", *words, ""])), np.int32
        )
        boundaries = np.flatnonzero(ids == self.border[0])
        if len(boundaries) != len(words) + 1:
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(
            boundaries - np.arange(len(boundaries)), ids[ids != self.border[0]]
        )


class Placement(NamedTuple):
    """A slice of ``length`` tokens, starting at index ``skipped`` of an item and placed at ``offset`` in a sequence."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_items(lengths: Sequence[int], capacity: int, parity: float) -> list[Placement]:
    """Pack items into the minimum number of sequences, breaking ties by lowest item index and lowest sequence index.

    An item that fits in no sequence is split: it fills the one with the most free space, and the remainder is requeued.
    """
    n_sequences = math.ceil(sum(lengths) / capacity)
    costs = [0.0] * n_sequences
    free_space = [capacity] * n_sequences
    pending = sorted(
        (-length, item, 0) for item, length in enumerate(lengths) if length
    )
    # Item lengths never increase, so a sequence that fits one item stays eligible until it is selected.
    eligible = []
    deferred = [(-capacity, sequence) for sequence in range(n_sequences)]
    placements = []
    while pending:
        neg_length, item, item_offset = heapq.heappop(pending)
        required = -neg_length
        while deferred and -deferred[0][0] >= required:
            _, sequence = heapq.heappop(deferred)
            heapq.heappush(eligible, (costs[sequence], sequence))
        _, sequence = heapq.heappop(eligible or deferred)
        length = min(required, free_space[sequence])
        placements.append(
            Placement(
                item, item_offset, length, sequence, capacity - free_space[sequence]
            )
        )
        costs[sequence] += length + length * length / parity
        free_space[sequence] -= length
        heapq.heappush(deferred, (-free_space[sequence], sequence))
        if length < required:
            heapq.heappush(pending, (length - required, item, item_offset + length))
    return placements


def _tokenize_chunks(
    tokenizer: WordTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens."""
    for batch in batches:
        for batch_slice in slice_text_batches(batch["text"], megabytes=8):
            encoded = tokenizer.encode_batch(batch["text"][batch_slice])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            n_chunks = (doc_tokens - 1) // capacity + 1
            doc_indices = np.repeat(np.arange(len(encoded)), n_chunks)
            start = (
                np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices]
            ) * capacity
            chunks = pa.ListArray.from_arrays(
                np.append(
                    lengths_to_offsets(doc_tokens)[doc_indices] + start, len(ids)
                ),
                ids,
            )
            columns = [
                *(
                    batch[name][batch_slice].take(doc_indices)
                    for name in ("doc_id", "copy")
                ),
                start,
                doc_tokens[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, pack_token_ids(chunks)],
                ["doc_id", "copy", "start", "doc_tokens", "ids"],
            )
    # The Python worker outlives the task and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index over duplicate rows. Rows are counted, then exploded in batches across tasks."""
    last_index = F.col("count") - 1
    row_counts = texts.groupBy("doc_id", "text").count()
    batches = row_counts.withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(0).cast("long"), last_index, F.lit(COPIES_PER_BATCH))
        ),
    )
    copy_index = F.explode(
        F.sequence("first", F.least(last_index, F.col("first") + COPIES_PER_BATCH - 1))
    )
    return batches.repartition("doc_id", "text", "first").select(
        "doc_id", "text", copy_index.alias("copy")
    )


def _pack_group(
    chunks: pa.Table, n_groups: int, capacity: int, parity: float
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids = chunks["ids"].to_pylist()
    placements = pack_items([len(chunk) // ID_BYTES for chunk in ids], capacity, parity)
    item, item_offset, length, sequence, offset = np.array(placements, np.int64).T
    pieces = (
        ids[p.item][p.skipped * ID_BYTES : (p.skipped + p.length) * ID_BYTES]
        for p in placements
    )
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(item),
            "start": chunks["start"].to_numpy()[item] + item_offset,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].take(item),
            "sequence_id": sequence * n_groups + chunks["group"][0].as_py(),
            "offset": offset,
            "ids": pa.array(pieces, pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    end_id: int,
    capacity: int = 4096,
    parity: float = 24_576,
    chunks_per_group: int = 4096,
) -> DataFrame:
    """Tokenize ``doc_id, text`` documents and pack them into sequences, returning one ``PIECE_SCHEMA`` row per piece.

    A piece holds ``length`` token ids of its document from index ``start``, as little-endian unsigned 32-bit integers,
    and is placed at ``offset`` in its sequence. Every token is in exactly one piece, and the total unused space in a
    group is less than one sequence. The default parity is six times a model hidden size of 4,096.

    A null or empty text yields only ``end_id``, and a long one spans multiple sequences. Length ties are broken by
    ``doc_id``, so the result doesn't depend on row order. Duplicate rows and rows with a null id are all packed, with
    duplicates assigned to groups round-robin. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    # Byte length is an approximate upper bound on token count, so it bounds the chunk count before tokenizing.
    chunk_bound = F.sum(F.floor(F.octet_length("text") / capacity) + 1).alias("chunks")
    id_stats = texts.groupBy("doc_id").agg(
        chunk_bound, (F.count("*") > 1).alias("is_shared")
    )
    max_chunks, n_duplicate_ids = id_stats.agg(
        F.sum("chunks"), F.count_if("is_shared")
    ).first()
    n_groups = math.ceil((max_chunks or 1) / chunks_per_group)

    numbered = texts.withColumn("copy", F.lit(0).cast("long"))
    if n_duplicate_ids:
        duplicate_ids = broadcast_if_small(
            id_stats.filter("is_shared").select("doc_id"), n_duplicate_ids
        )
        duplicates = _number_duplicates(
            skew_safe_join(texts, duplicate_ids, ["doc_id"], "left_semi")
        )
        numbered = skew_safe_join(
            numbered, duplicate_ids, ["doc_id"], "left_anti"
        ).union(duplicates)
    chunks = numbered.mapInArrow(
        functools.partial(_tokenize_chunks, tokenizer, end_id, capacity), CHUNK_SCHEMA
    )
    group = (
        F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_groups)) + F.col("copy")
    ) % n_groups
    return (
        chunks.withColumn("group", group)
        .drop("copy")
        .repartition(min(n_groups, MAX_TASKS), "group")
        .groupBy("group")
        .applyInArrow(
            lambda table: _pack_group(table, n_groups, capacity, parity), PIECE_SCHEMA
        )
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, lengths, ids`` rows, keeping piece lengths for the attention mask.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("filled")
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("lengths"),
        F.when(F.bit_count("filled") == 1, ids).otherwise(padded).alias("ids"),
    )

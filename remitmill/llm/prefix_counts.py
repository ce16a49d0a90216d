"""Compute the exact SentencePiece BPE token count for every prefix of a text using dynamic programming.

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two pieces. So of all pieces that end at a position, exactly one is compatible with the last piece of the preceding
prefix, and the count at that position is that prefix's count plus one. The counts are stored as an array, so native
column expressions can handle truncation and token budgets without re-encoding the text.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.strings import null_to_empty
from remitmill.llm.batches import TokenizedTexts, map_texts, lengths_to_offsets

SPACE_MARK = "▁"
# No piece contains a line feed, or a space after a non-space character, so these segments are encoded independently.
SEGMENT_PATTERN = re.compile(r" +[^ \n]*|\n[^ \n]*")
CROSS_SEGMENT_PATTERN = re.compile(r"[^ ] |\n")
# Every normalization rule that SentencePiece offers would change this text.
NORMALIZATION_PROBE = " Ａﬁ  A\t\n"


@dataclass(frozen=True)
class PieceModel:
    """BPE merge ranks by piece, with literal spaces. The adjacent pair forming the lowest-ranked piece merges first."""

    merge_order: dict[str, float]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model. It must use byte fallback, and its only normalization must be to prepend a space."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        ]
        ranks = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): -model.get_score(
                piece_id
            )
            for piece_id in regular_ids
        }
        preserves_text = (
            model.normalize(NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
            == f" {NORMALIZATION_PROBE}"
        )
        if (
            not preserves_text
            or not any(map(model.is_byte, ids))
            or any(map(CROSS_SEGMENT_PATTERN.search, ranks))
        ):
            raise ValueError(
                f"{path} normalizes texts, lacks byte fallback, or has pieces that span words."
            )
        return cls(ranks)

    def prefix_counts(self, text: Column | str) -> Column:
        """Return an array whose zero-based element n is the token count of the first n code points encoded alone.

        No BOS or EOS tokens are added, and their literal forms are ordinary text. Null and empty texts return ``[0]``.
        Runs in time linear in the text length, is deterministic, and reads no other column.
        """
        return map_texts(text, self._count, "array<int>", megabytes=11)

    def _count(self, texts: pa.Array) -> pa.ListArray:
        normalized = (f" {text.as_py()}".replace(SPACE_MARK, " ") for text in texts)
        segments = TokenizedTexts.of(map(SEGMENT_PATTERN.findall, normalized))
        deltas_by_text = segments.expand(
            _PrefixTable(self.merge_order).steps(segments.distinct)
        )
        starts = deltas_by_text.offsets.to_numpy()[:-1]
        deltas = deltas_by_text.values.to_numpy().copy()
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts, dtype=np.int32)[:-1]
        counts = np.cumsum(deltas, dtype=np.int32, out=deltas)
        # The prepended space is encoded only for non-empty prefixes.
        counts[starts] = 0
        return pa.ListArray.from_arrays(deltas_by_text.offsets, counts)


class _PrefixTable:
    """Dynamic programming table that memoizes merge histories and pair compatibility for one batch."""

    def __init__(self, merge_order: dict[str, float]):
        self.merge_order = merge_order
        self.history = functools.cache(functools.partial(_merge_history, merge_order))
        self.may_follow = functools.cache(
            functools.partial(_is_compatible_pair, merge_order, self.history)
        )

    def steps(self, segments: list[str]) -> pa.ListArray:
        """Return the change in token count at each character of each segment.

        Segments are processed in sorted order, so each reuses the rows for its common prefix with the previous one.
        """
        vocabulary = self.merge_order
        is_compatible = self.may_follow
        sort_order = sorted(range(len(segments)), key=segments.__getitem__)
        last_pieces = [""]
        counts = [0]
        previous = ""
        table = array("i")
        for segment in map(segments.__getitem__, sort_order):
            common_length = 0
            for char, prev_char in zip(segment, previous, strict=False):
                if char != prev_char:
                    break
                common_length += 1
            del last_pieces[common_length + 1 :], counts[common_length + 1 :]
            for end in range(common_length + 1, len(segment) + 1):
                start = end - 1
                piece = segment[start]
                if not is_compatible(last_pieces[start], piece):
                    for start in range(end - 2, -1, -1):
                        piece = segment[start:end]
                        if piece in vocabulary and is_compatible(
                            last_pieces[start], piece
                        ):
                            break
                last_pieces.append(piece)
                counts.append(
                    counts[start] + (1 if piece in vocabulary else len(piece.encode()))
                )
            table.fromlist(counts)
            previous = segment

        offsets = lengths_to_offsets(
            np.fromiter(map(len, segments), np.int64)[sort_order]
        )
        deltas = np.diff(np.frombuffer(table, np.int32), prepend=np.int32(0))
        deltas = np.delete(deltas, offsets[:-1] + np.arange(len(segments)))
        return pa.ListArray.from_arrays(offsets, deltas).take(np.argsort(sort_order))


def _merge_history(
    merge_order: dict[str, float], piece: str
) -> list[tuple[float, str, str]]:
    """Return the next merge rank, first symbol and last symbol at each step of encoding a piece in isolation."""
    symbols, states = list(piece), []
    while True:
        ranks = [
            merge_order.get(left + right, math.inf)
            for left, right in itertools.pairwise(symbols)
        ]
        min_rank = min(ranks, default=math.inf)
        states.append((min_rank, symbols[0], symbols[-1]))
        if min_rank == math.inf:
            return states
        index = ranks.index(min_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _is_compatible_pair(
    merge_order: dict[str, float], history, left: str, right: str
) -> bool:
    """Replay both pieces' merges and check that no merge crosses their boundary. Ties merge leftmost first."""
    if history(right)[-1][1] != right:
        return False
    if not left:
        return True
    left_states = iter(history(left))
    right_states = iter(history(right))
    (left_rank, _, tail), (right_rank, head, _) = next(left_states), next(right_states)
    while True:
        boundary_rank = merge_order.get(tail + head, math.inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if right_rank < left_rank:
            right_rank, head, _ = next(right_states)
        elif left_rank < math.inf:
            left_rank, _, tail = next(left_states)
        else:
            return True


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1)


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or null if ``n_chars`` is null."""
    prefix_length = F.lit(n_chars)
    return (
        F.when(prefix_length < 0, 0)
        .when(prefix_length >= F.size(counts), total_tokens(counts))
        .otherwise(counts[prefix_length])
    )


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null for a negative or null budget.

    Appending a character can lower the count, so the result may extend past the first prefix that exceeds the budget.
    """
    fits_from_end = F.transform(F.reverse(counts), lambda count: count <= budget)
    position_from_end = F.when(total_tokens(counts) <= budget, 1).otherwise(
        F.array_position(fits_from_end, True)
    )
    return F.when(F.lit(budget) >= 0, F.size(counts) - position_from_end).cast("int")


def truncated(text: Column | str, counts: Column, budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.substring(null_to_empty(text), 1, longest_prefix_within(counts, budget))

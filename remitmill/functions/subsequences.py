"""Align the items in one segment of a document with their matching entries.

The longest common subsequence (LCS) is computed with one bit per item (Hyyrö, "Bit-Parallel LCS-length Computation
Revisited", 2004). Matching pairs are never materialized, so repeated document numbers cost no more than distinct ones.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KEPT, MOVED, DOUBLED = "kept", "moved", "doubled"
PAIRINGS_SCHEMA = "array<struct<entry_no: int, item_no: int, document_number: string, status: string>>"
MASK_CACHE_SIZE = 512


def _iter_suffix_states(
    entries: Sequence[int], step: Callable[[int, int], int], initial_state: int
) -> Iterator[int]:
    """For each entry, yield the right fold of ``step`` over all later entries. Keeps O(sqrt(n)) states in memory."""
    block_size = math.isqrt(len(entries)) + 1
    blocks = [
        entries[start : start + block_size]
        for start in range(0, len(entries), block_size)
    ]
    checkpoints = itertools.accumulate(
        blocks[:0:-1],
        lambda state, block: functools.reduce(step, block[::-1], state),
        initial=initial_state,
    )
    for block, state in zip(blocks, reversed(list(checkpoints)), strict=True):
        yield from reversed(
            list(itertools.accumulate(block[:0:-1], step, initial=state))
        )


def find_longest_alignment(groups: Sequence[dict]) -> dict[int, int]:
    """Map items to entries along the longest common subsequence, choosing the lexicographically smallest on ties.

    There is one group per document number. Each of a group's ``items`` matches all of its ``entries``.
    """
    items_desc = sorted(
        (item for group in groups for item in group["items"]), reverse=True
    )
    bit_by_item = {item: bit for bit, item in enumerate(items_desc)}
    full_mask = (1 << len(items_desc)) - 1
    groups_by_entry = defaultdict(list)
    for group_idx, group in enumerate(groups):
        for entry in group["entries"]:
            groups_by_entry[entry].append(group_idx)

    @functools.lru_cache(MASK_CACHE_SIZE)
    def build_group_mask(group_idx: int) -> int:
        bits = np.array([bit_by_item[item] for item in groups[group_idx]["items"]])
        packed_bits = np.packbits(np.bincount(bits - bits.min()), bitorder="little")
        return int.from_bytes(packed_bits.tobytes(), "little") << int(bits.min())

    def build_match_mask(entry: int) -> int:
        return functools.reduce(
            operator.or_, map(build_group_mask, groups_by_entry[entry])
        )

    def step(state: int, entry: int) -> int:
        """Advance the state by one entry. The zeros in its lowest b bits count the LCS length for the last b items."""
        matches = state & build_match_mask(entry)
        return ((state + matches) | (state - matches)) & full_mask

    entries = sorted(groups_by_entry)
    alignment = {}
    available_mask = full_mask
    lcs_length = (
        len(items_desc) - functools.reduce(step, entries[::-1], full_mask).bit_count()
    )
    for entry, suffix_state in zip(
        entries, _iter_suffix_states(entries, step, full_mask), strict=True
    ):
        match_bit = (build_match_mask(entry) & available_mask).bit_length() - 1
        if (
            match_bit >= 0
            and len(alignment) + 1 + (~suffix_state & (1 << match_bit) - 1).bit_count()
            == lcs_length
        ):
            alignment[items_desc[match_bit]], available_mask = (
                entry,
                (1 << match_bit) - 1,
            )
    return alignment


def align_items(groups: Sequence[dict]) -> list[tuple[int, int, str, str]]:
    """Pair each item with an entry as in ``PAIRINGS_SCHEMA``.

    Expects one group per ``document_number``, with its ``entries`` in ascending order.
    """
    alignment = find_longest_alignment(groups)
    matched_entries = set(alignment.values())
    pairings = []
    unmatched_entries = [
        (entry for entry in group["entries"] if entry not in matched_entries)
        for group in groups
    ]
    for item, group_idx in sorted(
        (item, idx) for idx, group in enumerate(groups) for item in group["items"]
    ):
        if item in alignment:
            entry, status = alignment[item], KEPT
        elif (entry := next(unmatched_entries[group_idx], None)) is not None:
            status = MOVED
            matched_entries.add(entry)
        else:
            entry, status = groups[group_idx]["entries"][0], DOUBLED
        pairings.append((entry, item, groups[group_idx]["document_number"], status))
    return pairings


def align_items_column(groups: Column) -> Column:
    """Apply ``align_items`` to a column of arrays of ``struct<document_number, entries, items>``."""
    fields = {
        "entry_no": pa.int32(),
        "item_no": pa.int32(),
        "document_number": pa.string(),
        "status": pa.string(),
    }

    def align_batch(segments: pa.Array) -> pa.Array:
        return pa.array(
            (align_items(segment.as_py()) for segment in segments),
            pa.list_(pa.struct(fields)),
        )

    return F.arrow_udf(align_batch, PAIRINGS_SCHEMA)(groups)

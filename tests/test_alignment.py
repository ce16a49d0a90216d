"""Tests for entry-to-item alignment, with an exhaustive increasing-subsequence reference. Documents are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from remitmill.functions.subsequences import align_items
from tests.support import write_tables


def trim_to_none(text):
    return (text or "").strip(" \t\r\n") or None


def reference_alignment(entries, numbers_by_item, payment_reference):
    """Yield the expected ``entry_no, item_no, number, status`` from each entry's value set and each item's number."""
    candidates = {
        item: [
            entry_no
            for entry_no, values in enumerate(entries, 1)
            if number in values - {None}
        ]
        for item, number in numbers_by_item.items()
    }
    longest_from = {}
    for pair in sorted(
        ((entry, item) for item in numbers_by_item for entry in candidates[item]),
        reverse=True,
    ):
        tails = [
            tail
            for (entry, item), tail in longest_from.items()
            if entry > pair[0] and item > pair[1]
        ]
        longest_from[pair] = [
            pair,
            *min(tails, key=lambda tail: (-len(tail), tail), default=[]),
        ]
    aligned = {
        item: entry
        for entry, item in min(
            longest_from.values(), key=lambda pairs: (-len(pairs), pairs), default=[]
        )
    }
    unmatched_entries = set(range(1, len(entries) + 1)) - set(aligned.values())
    for item, number in sorted(numbers_by_item.items()):
        if item in aligned:
            yield aligned[item], item, number, "kept"
        elif available := unmatched_entries.intersection(candidates[item]):
            unmatched_entries.remove(min(available))
            yield min(available), item, number, "moved"
        elif candidates[item]:
            yield candidates[item][0], item, number, "doubled"
        else:
            yield None, item, number, (
                "payment" if number and number == payment_reference else "unmatched"
            )
    yield from ((entry, None, None, "lost") for entry in unmatched_entries)


def documents(folder, docs_by_id, item_step=1, **extra_rows):
    """Write test tables from a mapping of document ID to ``(entry values, item invoice numbers)``."""
    structures = [
        (
            doc_id,
            None,
            None,
            {"payment_utr": "P"},
            [dict(zip("123", values, strict=False)) for values in entries],
        )
        for doc_id, (entries, _) in docs_by_id.items()
    ]
    items = [
        (doc_id, item_no * item_step, {"Invoice number": number})
        for doc_id, (_, numbers) in docs_by_id.items()
        for item_no, number in enumerate(numbers, start=1)
    ]
    items += items[::9] + extra_rows.get("items", [])
    return write_tables(
        folder,
        saved_structures=structures + extra_rows.get("structures", []),
        saved_items=items,
    )


def test_aligns_long_document_with_two_repeated_numbers_without_enumerating_pairs():
    odd = list(range(1, 40_001, 2))
    even = list(range(2, 40_001, 2))
    occurrences = [
        {"document_number": "A", "entries": odd, "items": even},
        {"document_number": "B", "entries": even, "items": odd},
    ]
    alignment = align_items(occurrences)
    assert alignment[0] == (40_000, 1, "B", "moved")
    assert all(
        (entry + 1, status) == (item, "kept")
        for entry, item, _, status in alignment[1:]
    )

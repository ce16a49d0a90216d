"""Pass text columns to NumPy and Arrow code on the executors in size-bounded batches."""

from __future__ import annotations

import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.strings import null_to_empty

MEGABYTE = 1 << 20


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``limit`` by at most the size of its last item."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches(texts: pa.Array, megabytes: int) -> Iterator[slice]:
    """Return slices of roughly ``megabytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), megabytes * MEGABYTE)


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    megabytes: int,
) -> Column:
    """Apply a vectorized function to a column, passing roughly ``megabytes`` of whole, non-null texts per call."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_text_batches(texts, megabytes):
                yield batch_fn(texts[batch_slice])

    return F.arrow_udf(process_batches, result_type)(sanitize_utf8(text))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding the shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokenized texts, dictionary-encoded so that expensive work runs once per distinct token."""

    distinct: list | pa.Array
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens_by_text: Iterable[Iterable]) -> TokenizedTexts:
        """Dictionary-encode tokens, assigning ids in order of first appearance."""
        token_ids = defaultdict(itertools.count().__next__)
        occurrences, offsets = array("i"), [0]
        for tokens in tokens_by_text:
            occurrences.fromlist(list(map(token_ids.__getitem__, tokens)))
            offsets.append(len(occurrences))
        return cls(
            list(token_ids), np.frombuffer(occurrences, np.int32), np.array(offsets)
        )

    @classmethod
    def words_of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace without creating a Python object per token. Tokens may be empty."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.values.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def expand(self, token_values: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct token, return one list per text by concatenating its tokens' lists."""
        per_occurrence = token_values.take(self.occurrences)
        return pa.ListArray.from_arrays(
            per_occurrence.offsets.take(self.offsets), per_occurrence.values
        )


def to_normalized_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with non-alphanumeric characters replaced by spaces, and the text offsets.

    Each offset points to a space inserted before its text. A trailing space follows the last text.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup_table = np.full(len(is_present), ord(" "), np.uint32)
    for character in filter(str.isalnum, map(chr, np.flatnonzero(is_present))):
        lookup_table[ord(character)] = ord(character.lower()[0])
    return lookup_table[code_points], lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )

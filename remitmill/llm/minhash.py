"""Word shingling, MinHash signatures and Jaccard similarity thresholds."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.llm.batches import map_texts

SKETCH_SCHEMA = "struct<digest: binary, n_shingles: long, signature: array<long>>"
SHINGLE_SET_SCHEMA = "struct<digest: binary, shingles: array<long>>"
WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard similarity of at least ``percent`` between sets of ``words``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``words`` words forms a
    single shingle, and one without words has none. Shingles are stored as 64-bit hashes. ``miss_chance`` is the false
    negative rate allowed to the signature filter for pairs exactly at the threshold; it is far lower for closer pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-7

    @property
    def match_threshold(self) -> int:
        """Minimum number of matching signature coordinates required to compare two shingle sets."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(cdf <= self.miss_chance for cdf in itertools.accumulate(binomial_pmf)),
        )

    def is_met(self, overlap, left_size, right_size):
        """Check the Jaccard threshold given the intersection size and both set sizes. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures reach the match threshold. Assumes different coordinates never share values."""
        return F.size(F.array_intersect(left, right)) >= self.match_threshold

    def sketch(self, text: Column | str) -> Column:
        """Return the 128-bit digest, size and signature of the full text's shingle set, as ``SKETCH_SCHEMA``."""
        seeds = (
            xxhash.xxh3_64_intdigest(b"coordinate", seed) | 1
            for seed in range(self.coordinates)
        )
        multipliers = np.fromiter(seeds, np.uint64)[:, None]

        def compute_sketch(text: pa.Scalar) -> tuple:
            shingles = self._shingles(text.as_py())
            chunks = (
                shingles[start : start + SHINGLES_PER_STEP]
                for start in range(0, len(shingles), SHINGLES_PER_STEP)
            )
            chunk_minima = [(multipliers * chunk).min(axis=1) for chunk in chunks]
            signature = (
                np.minimum.reduce(chunk_minima).view(np.int64) if chunk_minima else None
            )
            return xxhash.xxh3_128_digest(shingles), len(shingles), signature

        result_type = pa.struct(
            {
                "digest": pa.binary(),
                "n_shingles": pa.int64(),
                "signature": pa.list_(pa.int64()),
            }
        )
        return map_texts(
            text,
            lambda texts: pa.array(
                map(compute_sketch, texts.cast(pa.binary())), result_type
            ),
            SKETCH_SCHEMA,
            8,
        )

    def shingle_set(self, text: Column | str) -> Column:
        """Return the full text's shingle set and the same digest as ``sketch``, as ``SHINGLE_SET_SCHEMA``."""

        def compute_shingle_set(text: pa.Scalar) -> tuple:
            shingles = self._shingles(text.as_py())
            return xxhash.xxh3_128_digest(shingles), shingles.view(np.int64)

        result_type = pa.struct(
            {"digest": pa.binary(), "shingles": pa.list_(pa.int64())}
        )
        return map_texts(
            text,
            lambda texts: pa.array(
                map(compute_shingle_set, texts.cast(pa.binary())), result_type
            ),
            SHINGLE_SET_SCHEMA,
            8,
        )

    def _shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. Using ``bytes`` keeps lowercasing and splitting ASCII-only."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.words, len(word_hashes)))
        shingles = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            shingles = (shingles ^ shingles >> 32) * WORD_MULTIPLIER + word_hashes[
                offset : offset + len(shingles)
            ]
        shingles.sort()
        return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

"""Pigeonhole filter for Jaccard similarity: size bands, segments and segment signatures.

Similar sets differ in only a few shingles. If shingles are hash-partitioned into more segments than
there are differences, at least one segment must match exactly. A segment counts twice if it is also
compared with one shingle deleted from either side (Deng, Li, Wen and Feng, "An efficient partition
based method for exact set similarity joins", 2015). Sets in a size band use the same segment count.
"""

from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from roadplume.llm import text

# Maximum set size per band. Wider bands waste segments; narrower ones index sets twice.
_BAND_UPPER_BOUNDS = [int(4 * 1.5**band) for band in range(56)]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Signatures(NamedTuple):
    """A set's key per segment, plus each shingle's segment index and single-deletion key."""

    subsets: np.ndarray
    segments: np.ndarray
    deletions: np.ndarray


def words_of(content: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return content.lower().split()


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``percent`` over ``shingle_words``-grams."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1 and percent between 1 and 100."
            )

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. Too few words give one shingle; empty input gives none."""
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes used by the filter."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        num_shingles = len(words) - width + 1
        combined = word_hashes[:num_shingles]
        for start in range(1, width):
            combined = (
                combined * _MULTIPLIER + word_hashes[start : start + num_shingles]
            )
        return text.distinct(text.mix_bits(combined))

    def bands(self, size: int) -> range:
        """Return a set's own band and any lower ones it can match; pairs use the smaller set's band."""
        min_match_size = -(-size * self.percent // 100)
        return range(
            bisect_left(_BAND_UPPER_BOUNDS, min_match_size),
            bisect_left(_BAND_UPPER_BOUNDS, size) + 1,
        )

    def differences_to_smaller(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference to a match of equal or smaller size in ``band``."""
        return self._differences(size, min(size, _BAND_UPPER_BOUNDS[band]))

    def differences_to_any(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference to any matching set compared in ``band``."""
        if size > _BAND_UPPER_BOUNDS[band]:
            return self.differences_to_smaller(size, band)
        return self._differences(size, size * 100 // self.percent)

    def segment_count(self, band: int) -> int:
        """Return the band's maximum difference plus one, with headroom to skip hot segments."""
        min_segments = self.differences_to_any(_BAND_UPPER_BOUNDS[band], band) + 1
        return min_segments + (min_segments + 6) // 8

    def signatures(self, hashes: np.ndarray, band: int) -> Signatures:
        """Compute a set's segment signatures. Keys are hash sums, so a deletion is a subtraction."""
        num_segments = self.segment_count(band)
        segments = (((hashes >> 32) * num_segments) >> 32).astype(np.intp)
        segment_keys = (
            np.arange(band << 32, (band << 32) + num_segments, dtype=np.uint64)
            * _MULTIPLIER
        )
        np.add.at(segment_keys, segments, hashes)
        return Signatures(segment_keys, segments, segment_keys[segments] - hashes)

    def _differences(self, size: int, other_size: int) -> int:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


def allocate_probes(
    exact_costs: np.ndarray, deletion_costs: np.ndarray, num_probes: int
) -> np.ndarray:
    """Allocate ``num_probes`` probes at minimum cost and return the count per segment (0, 1 or 2).

    A segment's first probe finds exact matches; its second finds subsets one deletion away.
    """
    costs = np.column_stack([exact_costs, np.maximum(exact_costs, deletion_costs)])
    cheapest_probes = np.argsort(costs.ravel(), kind="stable")[:num_probes]
    return np.bincount(cheapest_probes // 2, minlength=len(costs))

"""Order MinHash fingerprints, whose similarity decreases with the edit distance between texts.

The k-mers of a text are numbered by occurrence, so that repeats are distinct elements. For each of
several random permutations, the lowest-ranked k-mers are selected, sorted by position in the text,
and hashed as a tuple. Two tuples match only if the texts contain those k-mers in the same order,
so unlike plain MinHash the fingerprint is sensitive to moved and repeated passages (Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadplume.llm import text

_TUPLE_BYTES = 4
_RANKS_PER_BATCH = 2**17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprint of ``tuple_count`` tuples, each of ``tuple_size`` k-mers of UTF-8 bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    tuple_count: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_bytes, self.tuple_size, self.tuple_count) < 1:
            raise ValueError(
                "kmer_bytes, tuple_size and tuple_count must be at least 1."
            )

    def fingerprint(self, column: Column | str) -> Column:
        """Return the fingerprint of each full text in ``column``, as four bytes per tuple.

        The result depends only on the text, so identical texts have identical fingerprints. Null
        is treated as empty, and a text shorter than a k-mer is treated as a single k-mer. If a
        text has fewer than ``tuple_size`` k-mers, every tuple contains all of them.
        """

        def sign_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.sign, text.as_bytes(texts)), pa.binary())

        return text.map_texts(column, sign_batch, "binary")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching tuples in two fingerprints, or 0 if either is null."""

        def tuple_matches(index: Column) -> Column:
            start = index * _TUPLE_BYTES + 1
            return F.substring(left, start, _TUPLE_BYTES) == F.substring(
                right, start, _TUPLE_BYTES
            )

        indices = F.sequence(F.lit(0), F.lit(self.tuple_count - 1))
        return F.size(F.filter(indices, tuple_matches)) / self.tuple_count

    def sign(self, content: bytes) -> bytes:
        """Compute the fingerprint of a single text."""
        # Pack the hash and position into one key so a single sort orders each k-mer's occurrences.
        kmers = self._kmers(content)
        indices = np.arange(len(kmers), dtype=np.uint64)
        sorted_keys = np.sort(kmers << 32 | indices)
        sorted_kmers = sorted_keys >> 32
        positions = sorted_keys.astype(np.uint32)
        is_first = np.concatenate([[True], sorted_kmers[1:] != sorted_kmers[:-1]])
        occurrences = indices - np.maximum.accumulate(indices * is_first)

        selected_idx = self._smallest(text.mix_bits(sorted_kmers << 32 | occurrences))
        tuple_hashes = np.zeros(self.tuple_count, np.uint64)
        for selected_kmers in kmers[np.sort(positions[selected_idx], axis=0)]:
            tuple_hashes = text.mix_bits(tuple_hashes + selected_kmers + _MULTIPLIER)
        return tuple_hashes.astype(">u4").tobytes()

    def _kmers(self, content: bytes) -> np.ndarray:
        """Return a 32-bit hash of the k-mer at each position."""
        data = np.frombuffer(content, np.uint8).astype(np.uint64)
        width = min(self.kmer_bytes, len(data))
        num_kmers = len(data) - width + 1
        hashes = np.full(num_kmers, (self.seed + 1) % 2**64, np.uint64)
        for offset in range(width):
            hashes *= _MULTIPLIER
            hashes += data[offset : offset + num_kmers]
        return text.mix_bits(hashes) >> 32

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the lowest-ranked elements, with one column per permutation.

        Permutation ``j`` ranks an element by ``a + j * b``, where ``a`` and ``b`` are the halves of
        its hash. This double hashing costs one addition per permutation and element, instead of a
        new hash.
        """
        base = hashes.astype(np.uint32)
        stride = (hashes >> 32).astype(np.uint32)
        selected_idx = np.empty(
            (min(self.tuple_size, len(hashes)), self.tuple_count), np.intp
        )
        batch_size = min(max(_RANKS_PER_BATCH // len(hashes), 1), self.tuple_count)
        for start in range(0, self.tuple_count, batch_size):
            ranks = np.empty(
                (min(batch_size, self.tuple_count - start), len(hashes)), np.uint32
            )
            ranks[0], num_filled = base + start * stride, 1
            while len(next_ranks := ranks[num_filled : 2 * num_filled]):
                np.add(ranks[: len(next_ranks)], num_filled * stride, out=next_ranks)
                num_filled *= 2
            for row in selected_idx:
                row[start : start + batch_size] = min_idx = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_idx] = 2**32 - 1
        return selected_idx

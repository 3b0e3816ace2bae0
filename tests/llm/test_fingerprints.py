from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadplume.llm.fingerprints import OrderMinHash
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def sketch_match_rate(sketch: OrderMinHash, left_text: str, right_text: str) -> float:
    left, right = (
        np.frombuffer(sketch.sign(text.encode()), "u4")
        for text in (left_text, right_text)
    )
    return float(np.mean(left == right))


def simulate_match_probability(left_text: str, right_text: str, k: int) -> float:
    """Estimate how often a random permutation selects the same k-mer pair from both texts."""

    def enumerate_kmer_occurrences(text: str) -> list[tuple[str, int]]:
        counts = Counter()
        kmers = [text[i : i + k] for i in range(len(text) - k + 1)]
        return [(kmer, counts.update([kmer]) or counts[kmer]) for kmer in kmers]

    sequences = [
        enumerate_kmer_occurrences(left_text),
        enumerate_kmer_occurrences(right_text),
    ]
    rng = np.random.default_rng(0)
    n_matches = 0
    universe = sorted({*sequences[0], *sequences[1]})
    for _ in range(4000):
        rank = dict(zip(universe, rng.random(len(universe)), strict=True))
        selected = [
            sorted(sorted(seq, key=rank.get)[:2], key=seq.index) for seq in sequences
        ]
        n_matches += [kmer for kmer, _ in selected[0]] == [
            kmer for kmer, _ in selected[1]
        ]
    return n_matches / 4000


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("abcdefghijklmnopqrst", "klmnopqrstabcdefghij"),
        ("abcabcabcabcxyz", "abcxyzxyzxyzxyz"),
        ("the quick brown fox", "the quick green fox"),
    ],
    ids=["moved", "repeated", "replaced"],
)
def test_tuple_match_rate_approximates_simulated_probability(one, other):
    sketch = OrderMinHash(kmer_bytes=3, tuple_count=4000)
    assert sketch_match_rate(sketch, one, other) == pytest.approx(
        simulate_match_probability(one, other, 3), abs=0.04
    )


def test_similarity_decreases_with_edits_and_reordering(rng):
    sketch = OrderMinHash(tuple_count=256)
    text = generate_text(rng, 400)
    similarities = [
        sketch_match_rate(sketch, text, apply_random_edits(rng, text, n))
        for n in (0, 5, 40, 200)
    ]
    assert similarities[0] == 1
    assert similarities == sorted(set(similarities), reverse=True)
    passages = [rng.randbytes(500).hex() for _ in range(8)]
    assert sketch_match_rate(sketch, " ".join(passages), " ".join(passages[::-1])) < 0.3


def test_fingerprint_does_not_truncate_long_text(rng):
    prefix = generate_text(rng, 30_000)
    assert (
        sketch_match_rate(
            OrderMinHash(), prefix, prefix + generate_text(rng, 30_000, "ol")
        )
        < 0.5
    )


def test_edge_case_texts_have_distinct_fingerprints(spark):
    sketch = OrderMinHash()
    fingerprints_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "print", sketch.fingerprint("text")
    )
    similarity_df = fingerprints_df.withColumn(
        "near", sketch.likeness(F.col("print"), F.lit(sketch.sign(b"")))
    )
    _, fingerprints, similarities = zip(
        *collect_sorted_rows(similarity_df, "doc_id", "print", "near")
    )
    assert list(fingerprints) == [
        sketch.sign((text or "").encode()) for text in EDGE_CASE_TEXTS * 2
    ]
    assert all(
        len(a) == 256 and a != b
        for a, b in combinations(fingerprints[1 : len(EDGE_CASE_TEXTS)], 2)
    )
    assert list(similarities) == [not text for text in EDGE_CASE_TEXTS * 2]
    assert documents(spark, []).select(sketch.fingerprint("text")).isEmpty()

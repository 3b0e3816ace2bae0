"""Binary vector quantization with an unbiased cosine similarity estimator and an error bound.

Each unit vector is randomly rotated and quantized to one sign bit per dimension. Its correction
factor is the cosine similarity between the vector and its code. Dividing the dot product of a
query and the code by this factor gives an unbiased estimate (Gao and Long, "RaBitQ: quantizing
high-dimensional vectors with a theoretical error bound for approximate nearest neighbor search",
2024).
"""

import math

import numpy as np

_WORD_BITS = 64
_ROTATION_ROUNDS = 3


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in float64, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pad rows to a multiple of 64 dimensions and apply a random rotation.

    Uses rounds of random sign flips and Hartley transforms instead of a dense rotation matrix.
    """
    rotated = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _WORD_BITS)])
    for signs in np.random.default_rng(seed).choice(
        [-1, 1], (_ROTATION_ROUNDS, rotated.shape[1])
    ):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode rotated unit vectors as packed sign bits and correction factors."""
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def build_cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Build vectors whose dot product with a rotated unit query estimates cosine similarity."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs / (factors[:, None] * math.sqrt(signs.shape[1])).astype(np.float32)


def standard_errors(factors: np.ndarray, num_bits: int, cosine: float) -> np.ndarray:
    """Return each code's standard error at similarity ``cosine``; it shrinks for closer queries."""
    return (
        np.sqrt((1 - cosine**2) * np.maximum(1 - factors**2, 0) / (num_bits - 1))
        / factors
    )

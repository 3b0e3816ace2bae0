"""Check which pieces can be adjacent in a BPE encoding.

A sequence of pieces is the BPE encoding of its text if and only if encoding each adjacent pair on
its own reproduces that pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
This turns a global procedure into a local constraint that a path search can apply.
"""

import math
from functools import cache

import numpy as np
import pandas as pd

from roadplume.llm.piece_model import NORMAL, PieceModel

_CACHE_SLOTS = 2**20
_MULTIPLIER = 0x2545F4914F6CDD1D


class MergeRules:
    """Validates adjacent pieces against a model's merge rules, caching recent results."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores = {
            text: model.scores[id_] for text, id_ in model.ids_of_kind(NORMAL).items()
        }
        self._steps = cache(self._find_steps)
        self._memory = np.full(_CACHE_SLOTS, -1)

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of ids can be adjacent in an encoding."""
        pairs = left_ids * len(self._model.pieces) + right_ids
        slots = (pairs * _MULTIPLIER >> 32) & (len(self._memory) - 1)
        # Each cache slot holds the last pair that hashed to it, with the result in the lowest bit.
        entries = self._memory[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            codes, keys = pd.factorize(pairs[misses])
            computed = keys << 1 | np.fromiter(
                map(self._test_pair, keys.tolist()), bool, len(keys)
            )
            entries[misses] = self._memory[slots[misses]] = computed[codes]
        return (entries & 1).astype(bool)

    def _find_steps(self, id_: int) -> list[tuple[float, bytes, bytes]] | None:
        """Return (next merge score, first part, last part) for each step of merging a piece.

        Return ``None`` if the piece's characters don't merge into it, or ``[]`` for a fallback byte.
        """
        if self._model.kinds[id_] != NORMAL:
            return []
        parts = [character.encode() for character in self._model.pieces[id_].decode()]
        steps = []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return steps if len(parts) == 1 else None
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _test_pair(self, pair: int) -> bool:
        """Check that no merge spans both pieces, replaying by highest score, then leftmost."""
        left, right = map(self._steps, divmod(pair, len(self._model.pieces)))
        if not left or not right:
            return left is not None and right is not None
        left_step = right_step = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

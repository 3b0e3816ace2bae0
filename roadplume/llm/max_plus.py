"""Sparse matrices in the max-plus semiring, and the scan that finds the best path through them."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

# Maps (entry state, exit state) to the best path weight; a missing pair is negative infinity.
Matrix = dict[tuple[int, int], float]


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product for two consecutive segments. The product is associative."""
    right_rows = defaultdict(list)
    for (middle, exit_), weight in right.items():
        right_rows[middle].append((exit_, weight))
    product: Matrix = {}
    for (entry, middle), first in left.items():
        for exit_, second in right_rows[middle]:
            product[entry, exit_] = max(
                product.get((entry, exit_), -math.inf), first + second
            )
    return product


def boundary_states(matrices: Sequence[Matrix]) -> list[tuple[int, int]]:
    """Return each segment's entry and exit state on the best path through all segments.

    The up-sweep multiplies adjacent matrices pairwise. The down-sweep splits each product at the
    intermediate state that maximises its weight.
    """
    if len(matrices) == 1:
        return [max(sorted(matrices[0]), key=matrices[0].get)]
    pairs = list(batched(matrices, 2))
    parents = boundary_states(
        [multiply(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    boundaries = []
    for pair, (entry, exit_) in zip(pairs, parents):
        if len(pair) == 1:
            boundaries.append((entry, exit_))
            continue
        _, middle = max(
            (weight + pair[1].get((state, exit_), -math.inf), state)
            for (origin, state), weight in pair[0].items()
            if origin == entry
        )
        boundaries += [(entry, middle), (middle, exit_)]
    return boundaries

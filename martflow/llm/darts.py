"""DartMinHash signatures of weighted sets.

Each element seeds a deterministic set of pseudorandom points ("darts") in the weight-rank plane.
A set accepts the darts that lie below its elements' weights. Each dart hashes to one signature
position, which keeps the accepted dart with the lowest rank. The probability that two signatures
match at a position equals the sets' weighted Jaccard similarity. Only low-rank darts need to be
generated, so the cost scales with the sum of the set and signature sizes, not their product.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

from martflow.llm.batches import repeat_indices, splitmix64
from martflow.llm.shingles import WeightedSet, flatten_sets

# Poisson(1) CDF scaled to 64 bits, for inverse transform sampling from a uniform hash.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(sets: Sequence[WeightedSet], num_hashes: int) -> np.ndarray:
    """Return one row of ``num_hashes`` dart fingerprints per set. All sets must be non-empty."""
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    pending = np.arange(len(sets))
    # Enough darts to fill every position for most sets. The rest are retried with twice as many.
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while pending.size:
        set_indices, elements, weights = flatten_sets([sets[i] for i in pending])
        rank_limits = (num_darts / np.bincount(set_indices, weights))[set_indices]
        min_ranks = np.full(len(pending) * num_hashes, np.inf)
        best_fingerprints = np.zeros(len(pending) * num_hashes, np.uint64)
        for element_indices, ranks, fingerprints in _iter_accepted_darts(
            elements, weights, rank_limits
        ):
            buckets = set_indices[element_indices] * num_hashes + (
                (fingerprints >> 32) * num_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, buckets, ranks)
            min_indices = np.flatnonzero(ranks == min_ranks[buckets])
            best_fingerprints[buckets[min_indices]] = fingerprints[min_indices]
        signatures[pending] = best_fingerprints.reshape(-1, num_hashes)
        pending = pending[np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)]
        num_darts *= 2
    return signatures


def _iter_accepted_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, ranks and fingerprints of darts within the limits, per region.

    Regions double in size along both axes, so even high-weight elements span only a few.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        active = np.flatnonzero(weights > 2**weight_level - 1)
        for rank_level in count():
            active = active[rank_limits[active] > 2**rank_level - 1]
            if not active.size:
                break
            element_indices, ranks, fingerprints = _region_darts(
                elements[active],
                weights[active],
                rank_limits[active],
                weight_level,
                rank_level,
            )
            yield active[element_indices], ranks, fingerprints


def _region_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the accepted darts of one region, a grid that averages one dart per cell."""
    num_cols = 2**rank_level
    num_rows = 2**weight_level
    cell_width = num_rows / num_cols
    cell_height = num_cols / num_rows
    min_weight, min_rank = num_rows - 1, num_cols - 1
    widths = np.minimum((weights - min_weight) / cell_width, num_cols)
    heights = np.minimum((rank_limits - min_rank) / cell_height, num_rows)

    row_element, row = repeat_indices(np.ceil(heights).astype(np.int64))
    row_seeds = elements[row_element] + splitmix64(
        row.view(np.uint64) << 16 | weight_level << 8 | rank_level
    )
    cell_row, column = repeat_indices(np.ceil(widths).astype(np.int64)[row_element])
    cell_seeds = splitmix64(row_seeds[cell_row] + column.view(np.uint64))
    dart_cell, dart_offset = repeat_indices(
        np.searchsorted(_POISSON_THRESHOLDS, cell_seeds)
    )

    darts = splitmix64(cell_seeds[dart_cell] + dart_offset.view(np.uint64))
    dart_row = cell_row[dart_cell]
    dart_element = row_element[dart_row]
    weight_coords = column[dart_cell] + (darts >> 32).view(np.int64) * 2.0**-32
    rank_coords = row[dart_row] + (darts & 0xFFFFFFFF).view(np.int64) * 2.0**-32
    accepted = np.flatnonzero(
        (weight_coords < widths[dart_element]) & (rank_coords < heights[dart_element])
    )
    return (
        dart_element[accepted],
        min_rank + rank_coords[accepted] * cell_height,
        splitmix64(darts[accepted]),
    )

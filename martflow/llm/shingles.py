"""Build weighted word-shingle sets from texts and compare them by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martflow.llm.batches import repeat_indices, splitmix64, split_words

_POSITION_MULTIPLIER = 0xD6E8FEB86659FD93


class WeightedSet(NamedTuple):
    """Distinct unsigned 64-bit elements in ascending order, each with a positive weight."""

    elements: np.ndarray
    weights: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> list[WeightedSet]:
    """Return each text's hashed shingles of ``width`` lowercased words, weighted by frequency.

    A text with fewer words, including an empty one, yields a single shingle of all its words.
    """
    words = split_words(pc.utf8_lower(texts))
    hashes = np.array(
        [xxh3_64_intdigest(word.encode()) for word in words.vocabulary], np.uint64
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    lengths = np.maximum(word_counts, width)
    starts = np.cumsum(lengths) - lengths
    padded = np.zeros(lengths.sum() + width, np.uint64)
    padded[starts[words.owners] + repeat_indices(word_counts)[1]] = hashes[words.codes]

    shingles = np.zeros(lengths.sum(), np.uint64)
    for offset in range(width):
        shingles *= _POSITION_MULTIPLIER
        shingles += padded[offset : offset - width]
    return [
        WeightedSet(
            *np.unique(shingles[start : start + length - width + 1], return_counts=True)
        )
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def flatten_sets(
    sets: Sequence[WeightedSet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the sets into parallel arrays of set indices, elements and weights."""
    elements, weights = zip(*sets)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(set_elements) for set_elements in elements]
    )
    return set_indices, np.concatenate(elements), np.concatenate(weights)


def expand_to_unit_hashes(sets: Sequence[WeightedSet]) -> tuple[np.ndarray, np.ndarray]:
    """Expand each element of weight ``n`` into ``n`` distinct hashes, paired with its set index.

    The unweighted Jaccard similarity of the hashes equals the weighted similarity of the sets.
    """
    set_indices, elements, weights = flatten_sets(sets)
    element_indices, offsets = repeat_indices(weights)
    return set_indices[element_indices], splitmix64(
        elements[element_indices] + offsets.astype(np.uint64)
    )


def cluster_similar_sets(sets: Sequence[WeightedSet], threshold: float) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are connected if their weighted Jaccard similarity is at least ``threshold``.
    """
    set_indices, hashes = expand_to_unit_hashes(sets)
    sizes = np.bincount(set_indices)
    _, codes, hash_counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = hash_counts[codes] > 1
    # Prune sets whose overlap with the union of all others is too small to match any one of them.
    is_candidate = np.bincount(set_indices, is_shared) / sizes >= threshold
    is_shared &= is_candidate[set_indices]
    codes = codes[is_shared]
    candidates = np.flatnonzero(is_candidate)
    starts = np.searchsorted(set_indices[is_shared], candidates)

    cluster_ids = np.arange(len(sets))
    in_current_set = np.zeros(len(hash_counts), np.int32)
    for i, current in enumerate(candidates[:-1]):
        remaining = candidates[i + 1 :]
        stop = starts[i + 1]
        if (cluster_ids[remaining] == cluster_ids[current]).all():
            break
        current_codes = codes[starts[i] : stop]
        in_current_set[current_codes] = 1
        overlap = np.add.reduceat(
            in_current_set.take(codes[stop:]), starts[i + 1 :] - stop
        )
        in_current_set[current_codes] = 0
        matches = remaining[
            overlap / (sizes[current] + sizes[remaining] - overlap) >= threshold
        ]
        if matches.size:
            merged_ids = cluster_ids[np.append(matches, current)]
            cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
    return cluster_ids

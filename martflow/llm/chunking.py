"""Content-defined chunking with a gear rolling hash.

Chunk boundaries depend only on nearby bytes, so an insertion affects only the boundaries around
it. See Xia et al., "FastCDC" (USENIX ATC 2016) for the hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from martflow.llm.batches import repeat_indices, splitmix64

# The hash is ``(hash << 2) + gear[byte]`` in 32 bits, so a byte is shifted out after 16 more.
HASH_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_HASH_BITS = 30


class Chunks(NamedTuple):
    """The chunks of a batch of texts, in order, as parallel arrays.

    Each chunk has a source text index, a byte range ``[start, stop)`` within that text, the number
    of words that start in it, and an unsigned 64-bit digest.
    """

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    words: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits text before each word where the top ``mask_bits`` of the hash are zero.

    Any window of ``max_bytes`` or ``max_words`` without such a boundary is split at its minimum
    hash, so forced boundaries are also content-defined. They fall at a word start if there is one,
    otherwise at a character start. Words are delimited by ASCII whitespace.
    """

    mask_bits: int = 4
    max_bytes: int = 64
    max_words: int = 10

    def __post_init__(self) -> None:
        if self.max_bytes < 4 or self.max_words < 1:
            raise ValueError(
                "a chunk must have room for a word and for a character of 4 bytes"
            )

    @property
    def edge_bytes(self) -> int:
        """Maximum bytes, summed over both ends, where copies of a passage may chunk differently."""
        return HASH_WINDOW + 2 * self.max_bytes

    @property
    def edge_words(self) -> int:
        """Word equivalent of ``edge_bytes``. The hash window holds up to one word per two bytes."""
        return HASH_WINDOW // 2 + 2 * self.max_words - 1

    def split(self, texts: Sequence[bytes]) -> Chunks:
        """Split UTF-8 texts into chunks. Empty texts produce no chunks."""
        buffer = (b" " * HASH_WINDOW).join([b"", *texts, b""])
        lengths = np.array([len(text) for text in texts], np.int64)
        text_ends = np.cumsum(lengths + HASH_WINDOW)
        text_starts = text_ends - lengths

        costs = _cut_costs(np.frombuffer(buffer, np.uint8))
        is_word_start = costs >> _HASH_BITS == 0
        # Give text boundaries zero cost so that no window is affected by an adjacent text.
        costs[text_starts] = costs[text_ends] = 0
        boundaries = self._cuts(costs)

        first_indices = np.searchsorted(boundaries, text_starts)
        text_indices, chunk_indices = repeat_indices(
            np.searchsorted(boundaries, text_ends) - first_indices
        )
        boundary_indices = first_indices[text_indices] + chunk_indices
        starts = boundaries[boundary_indices]
        stops = boundaries[boundary_indices + 1]
        return Chunks(
            text_indices,
            starts - text_starts[text_indices],
            stops - text_starts[text_indices],
            words=np.add.reduceat(is_word_start, boundaries, dtype=np.int32)[
                boundary_indices
            ],
            digests=digest_ranges(buffer, starts, stops),
        )

    def _cuts(self, costs: np.ndarray) -> np.ndarray:
        is_boundary = costs >> (_HASH_BITS - self.mask_bits) == 0
        is_boundary |= _is_window_minimum(costs, self.max_bytes)
        word_boundaries = np.flatnonzero(costs >> _HASH_BITS == 0)
        is_boundary[word_boundaries] |= _is_window_minimum(
            costs[word_boundaries], self.max_words
        )
        return np.flatnonzero(is_boundary)


def digest_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit digest for each byte range ``[start, stop)``."""
    segments = (
        data[start:stop] for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    return np.fromiter(map(xxh3_64_intdigest, segments), np.uint64, len(starts))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. Each pass doubles the window size."""
    hashes = _GEAR_TABLE.take(data)
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << (2 * step)
    return hashes


def _cut_costs(data: np.ndarray) -> np.ndarray:
    """Return the hash before each byte, with high bits penalizing mid-word and mid-character cuts."""
    is_whitespace = (data == 0x20) | (data - 0x09 < 5)
    penalties = (is_whitespace[1:] | ~is_whitespace[:-1]).view(np.uint8) + (
        data[1:] & 0xC0 == 0x80
    )
    costs = np.zeros(len(data), np.uint32)
    costs[1:] = gear_hashes(data[:-1]) >> (32 - _HASH_BITS) | 1
    costs[1:] |= penalties.astype(np.uint32) << _HASH_BITS
    return costs


def _is_window_minimum(costs: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of costs that are the minimum of at least one sliding window."""
    steps: list[int] = []
    while (covered := 1 + sum(steps)) < window_size:
        steps.append(min(covered, window_size - covered))
    minima = costs.copy()
    for step in steps:
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
    for step in steps:
        minima[step:] = np.maximum(minima[step:], minima[:-step])
    return minima == costs

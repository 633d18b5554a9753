"""Deduplicate substrings across a corpus, regardless of their offsets.

Texts are split into content-defined chunks, which are deduplicated by digest. A chunk is only a
few words long, and most such phrases occur elsewhere in a large corpus. Chunks are therefore
compared in *spans*: they are removed only if enough consecutive chunks occurred earlier in the
same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martflow.functions.expressions import named_columns
from martflow.llm.batches import repeat_indices, map_texts, apply_text_udf, splitmix64
from martflow.llm.chunking import Chunker, Chunks, digest_ranges
from martflow.llm.frames import (
    doc_id,
    doc_text,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.operators.lookup import lookup

_RESULT_SCHEMA = (
    "text string, n_chunks long, repeated_bytes long, removed_bytes long, "
    "removed_spans array<struct<start: long, stop: long>>"
)
_ARROW_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_chunks": pa.int64(),
        "repeated_bytes": pa.int64(),
        "removed_bytes": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SpanRule:
    """Span thresholds: consecutive chunks form a span on reaching ``min_words`` or ``min_bytes``.

    Shorter duplicates are never removed. Duplicates that are longer by the chunker's ``edge_words``
    or ``edge_bytes`` are always detected: by default, those of at least 51 words or 304 bytes.
    """

    min_words: int = 24
    min_bytes: int = 160
    chunker: Chunker = Chunker()

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_bytes) < 1:
            raise ValueError("min_words and min_bytes must be positive")


class _Spans(NamedTuple):
    """Overlapping ``[first, end)`` ranges of ``chunks``, each with a hash of its chunk digests."""

    chunks: Chunks
    firsts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return self.chunks.owners[self.firsts]


def dedup_substrings(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate passages from each ``text``, keeping the first occurrence.

    A span is kept at its first position in the smallest ``doc_id`` containing it, and its chunks
    are removed everywhere else. A few words may remain at each end of a passage, and a periodic
    pattern is truncated to its first repetitions. Digests are 64 bits, so in 100 TB about one span
    in ten million collides with an earlier one.

    Digests are only aggregated and never used as join keys, so a passage shared by most documents
    does not cause skew.

    Adds ``n_chunks``; ``removed_spans``, as UTF-8 offsets into the original text with ``stop``
    exclusive; ``removed_bytes``; and ``repeated_bytes``, which includes first occurrences. Null and
    empty texts are unchanged. Rows with a null id are excluded from deduplication and left intact.
    Rows with the same id count as one document: each keeps the spans assigned to that id.

    Other columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.
    """
    texts = docs.select(doc_id(), doc_text()).where("doc_id IS NOT NULL")
    spans = map_texts(
        texts, partial(_count_spans, rule), "doc_id long, digest long, n long"
    )
    first_occurrences = spans.groupBy("digest").agg(
        *named_columns(doc_id="min(doc_id)", repeated="sum(n) > 1")
    )
    digests_by_doc = first_occurrences.groupBy("doc_id").agg(
        *named_columns(
            only_copies="collect_list(if(repeated, NULL, digest))",
            first_copies="collect_list(if(repeated, digest, NULL))",
        )
    )
    joined = lookup(
        prefix_input_columns(docs, doc_id=doc_id()), digests_by_doc, "doc_id"
    )
    joined = joined.withColumn("text", joined["row_text"])
    results = apply_text_udf(
        partial(_remove_duplicate_spans, rule),
        _RESULT_SCHEMA,
        doc_text(),
        joined["text"].isNotNull(),
        joined["doc_id"].isNotNull(),
        "only_copies",
        "first_copies",
    )
    return restore_input_columns(joined, results)


def _build_spans(rule: SpanRule, texts: list[bytes]) -> _Spans:
    """Build the shortest span starting at each chunk, where one fits within the text."""
    chunks = rule.chunker.split(texts)

    def find_span_ends(sizes: np.ndarray, min_size: int) -> np.ndarray:
        cumulative_sizes = np.cumsum(sizes)
        return (
            np.searchsorted(cumulative_sizes, cumulative_sizes - sizes + min_size) + 1
        )

    ends = np.minimum(
        find_span_ends(chunks.words, rule.min_words),
        find_span_ends(chunks.stops - chunks.starts, rule.min_bytes),
    )
    text_ends = np.cumsum(np.bincount(chunks.owners))[chunks.owners]
    starts = np.flatnonzero(ends <= text_ends)
    # Also add each text's last span extended to its end, so a full duplicate is removed entirely.
    last_starts = starts[np.diff(chunks.owners[starts], append=-1) != 0]
    last_starts = last_starts[ends[last_starts] < text_ends[last_starts]]
    starts, ends = np.append(starts, last_starts), np.append(
        ends[starts], text_ends[last_starts]
    )
    digest_size = chunks.digests.itemsize
    digests = digest_ranges(
        chunks.digests.tobytes(), digest_size * starts, digest_size * ends
    )
    return _Spans(chunks, starts, ends, digests)


def _count_spans(rule: SpanRule, docs: pa.RecordBatch) -> pa.RecordBatch:
    spans = _build_spans(rule, _as_bytes(docs["text"]))
    counts = _counts_at_first_occurrence(_keys(spans.owners, spans.digests))
    doc_ids = docs["doc_id"].take(spans.owners)
    digests = spans.digests.view(np.int64)
    return pa.record_batch({"doc_id": doc_ids, "digest": digests, "n": counts}).filter(
        counts > 0
    )


def _remove_duplicate_spans(
    rule: SpanRule,
    texts: pa.Array,
    has_text: pa.Array,
    has_id: pa.Array,
    only_copies: pa.Array,
    first_copies: pa.Array,
) -> pa.Array:
    encoded = _as_bytes(texts)
    spans = _build_spans(rule, encoded)
    keys = _keys(spans.owners, spans.digests)
    is_repeated = has_id.to_numpy(zero_copy_only=False)[
        spans.owners
    ] & ~_in_digest_lists(keys, only_copies)
    is_first = _in_digest_lists(keys, first_copies) & (
        _counts_at_first_occurrence(keys) > 0
    )

    results = []
    for text, is_not_null, n_chunks, repeated_ranges, removed_ranges in zip(
        encoded,
        has_text.to_pylist(),
        np.bincount(spans.chunks.owners, minlength=len(encoded)).tolist(),
        _merge_marked_ranges(spans, is_repeated, len(encoded)),
        _merge_marked_ranges(spans, is_repeated & ~is_first, len(encoded)),
    ):
        bounds = [0, *chain.from_iterable(removed_ranges), len(text)]
        deduped_text = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        results.append(
            {
                "text": deduped_text if is_not_null else None,
                "n_chunks": n_chunks,
                "repeated_bytes": sum(stop - start for start, stop in repeated_ranges),
                "removed_bytes": len(text) - len(deduped_text),
                "removed_spans": removed_ranges,
            }
        )
    return pa.array(results, _ARROW_RESULT_TYPE)


def _merge_marked_ranges(
    spans: _Spans, mask: np.ndarray, n_texts: int
) -> list[list[tuple[int, int]]]:
    """Merge the spans selected by ``mask`` into disjoint byte ranges for each text."""
    text_indices, starts, stops, *_ = spans.chunks
    start_counts, end_counts = (
        np.bincount(positions[mask], minlength=len(text_indices) + 1)[:-1]
        for positions in (spans.firsts, spans.ends)
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0
    is_boundary = (
        np.diff(np.where(is_covered, text_indices, -1), prepend=-1, append=-1) != 0
    )
    is_start = is_covered & is_boundary[:-1]
    is_end = is_covered & is_boundary[1:]
    ranges: list[list[tuple[int, int]]] = [[] for _ in range(n_texts)]
    for text_index, start, stop in zip(
        text_indices[is_start], starts[is_start].tolist(), stops[is_end].tolist()
    ):
        ranges[text_index].append((start, stop))
    return ranges


def _keys(text_indices: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Combine each (text index, digest) pair into a single 64-bit key."""
    return digests + splitmix64(text_indices.astype(np.uint64))


def _counts_at_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return each key's total count at its first occurrence, and 0 at later ones."""
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    result = np.zeros(len(keys), np.int64)
    result[first_indices] = counts
    return result


def _in_digest_lists(keys: np.ndarray, digest_lists: pa.Array) -> np.ndarray:
    """Check whether each key's digest is in the digest list for its text."""
    text_indices, _ = repeat_indices(
        digest_lists.value_lengths().fill_null(0).to_numpy()
    )
    return np.isin(
        keys, _keys(text_indices, digest_lists.flatten().to_numpy().view(np.uint64))
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()

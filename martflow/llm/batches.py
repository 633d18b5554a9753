"""Working on texts inside a task, a slice of bounded size at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1024 * 1024
# What even an empty text counts for, which bounds the rows of a slice.
_ROW_BYTES = 1024


class TokenizedBatch(NamedTuple):
    """The words of several texts, in order: each as its text's number and a vocabulary code."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about ``size`` bytes each, or more if one text has more."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def apply_text_udf(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *others: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column that ``function`` computes from slices of non-null texts and of other columns."""

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for part in iter_slices(arrays[0], slice_bytes):
                yield function(*(array[part] for array in arrays))

    return arrow_udf(evaluate, result_type)(text, *others)


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """The rows that ``function`` makes from slices of rows with a non-null ``text``."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"]):
                yield function(batch[part])

    return rows.mapInArrow(evaluate, schema)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts at ASCII white space. Work per word then needs doing once per different word."""
    owners, words = _flatten_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedBatch(owners, encoded.indices.to_numpy(), vocabulary)


def count_words(texts: pa.Array) -> np.ndarray:
    """The number of words in each text."""
    return np.bincount(_flatten_words(texts)[0], minlength=len(texts))


def word_count(text: Column) -> Column:
    """The number of words in a non-null text."""
    return apply_text_udf(lambda texts: pa.array(count_words(texts)), "long", text)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position as often as its count says, and the number of each repeat, from 0."""
    positions = np.repeat(np.arange(len(counts)), counts)
    return (
        positions,
        np.arange(len(positions)) - (np.cumsum(counts) - counts)[positions],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one to random-looking ones, as SplitMix64 does."""
    values = values + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def _flatten_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    pieces = pc.ascii_split_whitespace(texts)
    owners = pc.list_parent_indices(pieces).to_numpy()
    words = pieces.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    return (owners, words) if real.all() else (owners[real], words.filter(real))

"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from martflow.llm.batches import word_count
from martflow.llm.frames import doc_id, doc_text
from martflow.runtime.workspace import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# Best-fit packing wastes about one sequence per shard, which is negligible at this shard size.
SHARD_PIECES = 8_192
# Up to this many copies of a document go to separate shards, even if the corpus would fit in one.
_COPIES_APART = 4
_COPIES_AT_ONCE = 4_096
_PLACEMENT_SCHEMA = "sequence_id long, capacity long, position long, doc_id long, copy long, start long, size long"


class Packing(NamedTuple):
    """Bin packing result: each piece's bin and offset within it, and each bin's capacity."""

    bins: list[int]
    positions: list[int]
    capacities: list[int]


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, tokens and attention."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    size: Column | None = None,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all documents into sequences at a low total cost, with as few splits as possible.

    Only documents that exceed the maximum length are split, into full sequences and a remainder.
    The pieces are hash-partitioned into shards, and each shard is packed with ``best_fit``. The
    result is deterministic.

    Args:
        size: Document length, such as a token count. Defaults to the word count.
        costs: A mapping from allowed length to cost per sequence; see ``training_costs``.

    Returns one row per piece: ``size`` units of document ``doc_id``, beginning at ``start``, are
    placed at ``position`` in sequence ``sequence_id`` of length ``capacity``.

    Duplicate rows are all packed, numbered by ``copy`` from 0, and placed in different sequences as
    long as there are enough shards. A null id is treated like any other id. Documents with a null
    or non-positive size, such as null or empty texts, are skipped. Pieces of equal size are placed
    in id order. No other columns are returned. Empty input produces empty output.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be a permitted length, and all must be positive")
    max_length = max(costs)
    size = word_count(doc_text()) if size is None else size
    doc_sizes = docs.select(doc_id(), size.cast("long").alias("total"))
    copy_counts = materialize(
        doc_sizes.groupBy("doc_id", "total").count(), "sizes"
    ).where("total > 0")
    n_pieces, max_copies = copy_counts.agg(
        F.sum(col("count") * ceil(col("total") / max_length)), F.max("count")
    ).first()
    n_shards = max(
        math.ceil((n_pieces or 1) / shard_pieces), min(max_copies or 1, _COPIES_APART)
    )

    pieces = (
        copy_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPIES_AT_ONCE})) AS lot"
        )
        .selectExpr(
            "*",
            f"explode(sequence(lot, least(lot + {_COPIES_AT_ONCE}, count) - 1)) copy",
        )
        .selectExpr("*", f"explode(sequence(0, total - 1, {max_length})) AS start")
        .selectExpr(
            f"(pmod(xxhash64(doc_id, total, start), {n_shards}) + copy) % {n_shards} AS shard",
            "doc_id",
            "copy",
            "start",
            f"least(total - start, {max_length}) AS size",
        )
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack pieces into variable-capacity bins. ``sizes`` must be sorted in descending order.

    Each piece goes into the open bin where it leaves the least free space. If none fits, a new bin
    is opened at the capacity with the lowest cost per unit that the remaining pieces could fill.
    Finally, each bin is downsized to the cheapest capacity that holds its contents.
    """
    ascending_sizes = sizes[::-1]
    prefix_sums = list(accumulate(ascending_sizes, initial=0))

    def estimate_unit_cost(capacity: int, size: int, n_remaining: int) -> float:
        gap = capacity % size
        filler_size = prefix_sums[bisect_right(ascending_sizes, gap)]
        return costs[capacity] / min(
            capacity - gap + min(gap, filler_size), prefix_sums[n_remaining]
        )

    open_bins: list[tuple[int, int]] = []
    bins, positions, bin_loads = [], [], []
    for n_placed, size in enumerate(sizes):
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            n_remaining = len(sizes) - n_placed
            _, free_space = min(
                (estimate_unit_cost(length, size, n_remaining), length)
                for length in costs
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((costs[length], length) for length in costs if length >= load)[1]
        for load in bin_loads
    ]
    return Packing(bins, positions, capacities)


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
    pieces = pieces.sort_by([("size", "descending"), *tie_breakers])
    packing = best_fit(pieces["size"].to_numpy().tolist(), costs)
    return pa.table(
        {
            "sequence_id": (pieces["shard"].to_numpy() << 32) + packing.bins,
            "capacity": np.take(packing.capacities, packing.bins),
            "position": packing.positions,
            **{name: pieces[name] for name in ("doc_id", "copy", "start", "size")},
        }
    )

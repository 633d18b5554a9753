"""Test that sequence packing includes every document exactly once, with little padding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from martflow.llm.packing import best_fit, pack_sequences, training_costs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    split,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_dataframe


def assert_valid_packing(
    chunks: list, doc_sizes: list[tuple], seq_lengths: list[int]
) -> None:
    sequences = defaultdict(list)
    chunk_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        sequences[chunk.sequence_id].append(chunk)
        chunk_counts[chunk.doc_id, chunk.start, chunk.size] += 1
    for sequence in sequences.values():
        *offsets, total = accumulate((chunk.size for chunk in sequence), initial=0)
        assert [chunk.position for chunk in sequence] == offsets
        assert {chunk.capacity for chunk in sequence} == {
            min(n for n in seq_lengths if n >= total)
        }
    max_length = max(seq_lengths)
    assert chunk_counts == Counter(
        (doc_id, start, min(max_length, size - start))
        for doc_id, size in doc_sizes
        for start in range(0, size or 0, max_length)
    )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit([8, 6, 3, 1], {10: 10}).bins == [0, 1, 1, 1]


def test_best_fit_opens_cheapest_bin_size_then_downsizes():
    assert best_fit([1_100] * 15, training_costs()).capacities == [8192, 8192, 2048]
    assert best_fit([1_024] * 4, training_costs()).capacities == [2048, 2048]
    assert best_fit([7, 6, 3], {6: 6.5, 10: 10}).capacities == [10, 6]


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    sizes = [(n, int(rng.lognormvariate(5.5, 1.3))) for n in range(2_000)] + [
        (7_000, 333)
    ] * 1_000
    docs = create_dataframe(spark, sizes, "doc_id bigint, n int")
    chunks = pack_sequences(docs, col("n"), shard_pieces=700).collect()
    assert_valid_packing(chunks, sizes, list(training_costs()))
    capacities = {chunk.sequence_id: chunk.capacity for chunk in chunks}
    assert sum(size for _, size in sizes) > 0.99 * sum(capacities.values())
    assert len(set(capacities.values())) > 2
    assert_same_rows(
        pack_sequences(docs.repartition(7), col("n"), shard_pieces=700), chunks
    )


def test_pack_sequences_handles_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "a b"), (None, "c d e")] * 2,
        (30, generate_prose(1, 100_001)),
    ]
    chunks = pack_sequences(
        with_colliding_columns(make_corpus(spark, rows)), costs={8: 9, 1_000: 900}
    ).collect()
    assert_valid_packing(
        chunks, [(doc_id, len(split(text))) for doc_id, text in rows], [8, 1_000]
    )
    assert len({chunk.sequence_id for chunk in chunks if chunk.doc_id == 20}) == 2
    invalid_size_docs = create_dataframe(
        spark, [(1, None), (2, -3)], "doc_id int, n int"
    )
    assert pack_sequences(invalid_size_docs, col("n")).collect() == []


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="permitted length"):
        pack_sequences(make_corpus(spark, []), costs={})

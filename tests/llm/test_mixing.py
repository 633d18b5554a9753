"""Test data mixing against exact targets computed with rational arithmetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from martflow.llm.mixing import plan_mix
from tests.llm.corpus import assert_extra_columns_preserved, with_colliding_columns
from tests.support import assert_same_rows, create_dataframe

SCHEMA = "doc_id bigint, source string, size bigint"


def exact_targets(sizes: dict, weights: dict, budget: float) -> dict:
    remaining, pending, targets = Fraction(budget) * sum(sizes.values()), set(sizes), {}
    while pending:
        total_weight = sum(weights[source] for source in pending)
        shares = {
            source: remaining * weights[source] / total_weight for source in pending
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        pending -= set(targets)
    return targets


def test_samples_are_nested_and_within_half_a_document_of_targets(spark, no_broadcast):
    rng = random.Random(1)
    names = ["", "B", "a", "a10", "a9", "\uffff", "🐝", None]
    sources = rng.choices(names, [1, 40, 8, 20, 3, 15, 1, 12], k=9_000)
    rows = [(n, source, rng.randrange(100)) for n, source in enumerate(sources)]
    sizes = {
        name: sum(size for _, source, size in rows if source == name) for name in names
    }
    docs = create_dataframe(spark, rows, SCHEMA)
    plan = plan_mix(docs, [3, 1, 2], [0.25, 1.5, 2.5])

    previous_copies = Counter()
    for budget in plan.budgets:
        targets = exact_targets(sizes, dict(zip(names, cycle([3, 1, 2]))), budget)
        sampled_sizes, copies = Counter(), Counter()
        for row in plan.weigh(docs, budget).collect():
            assert row.source_size == sizes[row.source]
            assert abs(row.target - targets[row.source]) < 1e-6
            assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
            sampled_sizes[row.source] += row.taken
            copies[row.doc_id] = row.copies
        assert all(abs(sampled_sizes[name] - targets[name]) <= 50 for name in names)
        assert previous_copies <= copies
        previous_copies = copies

    resampled = plan_mix(docs.repartition(5), [3, 1, 2], [1.5]).take(docs, 1.5)
    weighted_rows = plan.weigh(docs, 1.5).collect()
    assert_same_rows(
        resampled, [row[:3] for row in weighted_rows for _ in range(row.copies)]
    )


def test_mixing_handles_edge_cases_and_named_weights(spark):
    rows = [
        *[(1, "twins", 10)] * 2,
        (2, "empty", 0),
        (3, "empty", None),
        (4, "empty", -7),
        (5, "unnamed", 30),
        (None, None, 4),
        (None, None, 6),
    ]
    docs = with_colliding_columns(create_dataframe(spark, rows, SCHEMA))
    plan = plan_mix(docs, {"twins": 1, "empty": 5, None: 9, "absent": 1}, [0.75])
    result = plan.weigh(docs, 0.75)
    actual = result.collect()
    assert_extra_columns_preserved(result, actual, "copies", "target")
    assert_same_rows(
        [(row.doc_id, row.target, row.taken) for row in actual],
        [*[(1, 25.0, 10)] * 2, *((n, 0.0, 0) for n in (2, 3, 4, 5))]
        + [(None, 20.0, 8), (None, 20.0, 12)],
    )
    with pytest.raises(ValueError, match="budgets"):
        plan.take(docs, 1.0)


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_dataframe(spark, [], SCHEMA), weights)

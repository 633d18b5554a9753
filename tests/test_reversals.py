"""Test reversal matching against a reference FIFO queue of open payments."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from martflow.plans import reversals
from martflow.sources.tables import POSTINGS
from tests.small_bank import make_posting
from tests.support import assert_same_rows, create_dataframe


def test_each_reversal_matches_oldest_open_payment(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(reversals, "_ROWS_AT_ONCE", 7)
    rng = random.Random(1)
    rows = [
        make_posting(
            rng.choice([1, None]), 2, rng.randrange(1, 20), amount, "RUB", comment
        )
        for amount in rng.choices([5, -5, 7, -7, -9, 0], k=150)
        for comment in rng.sample([None, "", "a"], 2)
    ]
    rows += [
        make_posting(3, 4, day, 1 if day % 3 else -1)
        for day in range(2, 10)
        for _ in range(30)
    ]

    open_payments, expected = defaultdict(deque), []
    for row in sorted(rows, key=lambda row: (row[2], -row[3])):
        payer, payee, day, amount, currency, comment, _ = row
        queue = open_payments[payer, payee, abs(amount), currency, comment]
        if amount > 0:
            queue.append(day)
        elif amount < 0:
            payment_date = queue.popleft() if queue else None
            expected.append(
                (*row[:6], payment_date, payment_date and (day - payment_date).days)
            )
    undated_rows = [(1, 2, None, *row[3:]) for row in rows[:9]]
    postings_df = create_dataframe(spark, rows + undated_rows, POSTINGS.schema)
    assert_same_rows(reversals.match_reversals(postings_df), expected)

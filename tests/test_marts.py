"""Test mart calculations on a bank dataset small enough to verify by hand."""

from __future__ import annotations

import logging
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException
from martflow.periods import MART_PERIOD
from martflow.plans import marts
from martflow.plans.ledger import Ledger
from martflow.plans.rules import COUNTERPARTY_RULES, OWN_ACCOUNT_RULES
from martflow.sources.tables import (
    ACCOUNT_MART,
    CLIENT_MART,
    MARTS,
    PARAMS,
    PAYMENTS_MART,
)
from tests import small_bank
from tests.small_bank import make_posting


def payments_by_account_day(spark, root, rules=COUNTERPARTY_RULES, **overrides):
    ledger = replace(Ledger.read(spark, root).within(MART_PERIOD), **overrides)
    mart_df = marts.build_payments_mart(ledger, PARAMS.read(spark, root), rules)
    return {(row.account_id, row.cutoff_dt.day): row for row in mart_df.collect()}


def test_own_account_rules_apply_to_account_not_counterparty(spark, bank):
    rows = payments_by_account_day(spark, bank, OWN_ACCOUNT_RULES)
    assert (rows[10, 1].tax_amt, rows[10, 1].clear_amt, rows[10, 1].fl_amt) == (
        150,
        0,
        0,
    )
    assert (rows[20, 1].tax_amt, rows[20, 1].clear_amt) == (0, 310)
    assert (rows[30, 1].fl_amt, rows[30, 2].fl_amt) == (50, 0)


def test_latest_rate_ignores_the_posting_date(spark, bank):
    rows = payments_by_account_day(spark, bank, latest_rate=True)
    assert (rows[11, 1].payment_amt, rows[11, 3].payment_amt) == (270, 270)


def test_sums_round_once_and_away_from_zero(spark, tmp_path):
    postings = [make_posting(10, 20, 1, "0.01", "HLF")] * 3 + [
        make_posting(10, 20, 2, "-0.01", "HLF")
    ]
    rows = payments_by_account_day(spark, small_bank.write(tmp_path, postings))
    assert (rows[10, 1].payment_amt, rows[10, 2].payment_amt) == (
        Decimal("0.02"),
        Decimal("-0.01"),
    )


def test_empty_mask_lists_match_nothing(spark, tmp_path):
    rows = payments_by_account_day(
        spark, small_bank.write(tmp_path, params=[])
    ).values()
    assert [(row.cars_amt, row.food_amt) for row in rows] == [
        (row.payment_amt, 0) for row in rows
    ]


def test_decimal_overflow_raises_instead_of_returning_zero(spark, tmp_path):
    root = small_bank.write(tmp_path, [make_posting(10, 20, 1, "9" * 16, "USD")])
    with pytest.raises(ArithmeticException):
        payments_by_account_day(spark, root)

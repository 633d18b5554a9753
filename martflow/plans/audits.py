"""Data quality and reconciliation checks for the bank tables, incoming postings and marts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from martflow.functions.expressions import named_columns
from martflow.functions.fields import looks_like
from martflow.functions.money import WIDE_MONEY, round_to_cents
from martflow.operators.lookup import join_unskewed, lookup
from martflow.plans.conversion import convert_asof, daily_quotes, join_daily_quote
from martflow.plans.ledger import Ledger, with_parties
from martflow.plans.marts import aggregate_sides
from martflow.sources.delimited import POSTING_CSV

# The smallest amounts that overflow decimal(9,2) and decimal(11,2).
NINE_DIGIT_LIMIT = 10**7
ELEVEN_DIGIT_LIMIT = 10**9

# Business key used to detect duplicate payments.
PAYMENT_COLUMNS = ("account_db", "account_cr", "amount", "currency", "op_comment")

_ACCOUNT_NUMBER = r"\d{20}"
_AMOUNT = r"-?\d{1,16}(?:[.,]\d{1,2})?"
_CURRENCY_CODE = "[A-Z]{3}"


def reconcile(
    ledger: Ledger, account_mart: DataFrame, client_mart: DataFrame
) -> DataFrame:
    """Return daily ledger and mart totals, with the amounts lost to accounts that have no owner.

    Up to rounding, each mart's total is ``2 * ledger_amt - lost_debit_amt - lost_credit_amt``.
    """
    postings = convert_asof(
        ledger.postings.where("date_op IS NOT NULL"), ledger.rates, "left"
    )
    orphaned_totals = join_unskewed(
        aggregate_sides(ledger), ledger.owners, "account_id", "left_anti"
    )
    sources = [
        postings.selectExpr(
            "date_op AS cutoff_dt", "rate IS NULL AS unpriced", "amount_rub"
        ),
        orphaned_totals.select("cutoff_dt", "payment_amt", "enrollement_amt"),
        account_mart.selectExpr("cutoff_dt", "total_amt AS account_total"),
        client_mart.selectExpr("cutoff_dt", "total_amt AS client_total"),
    ]
    totals = named_columns(
        posting_count="count(unpriced)",
        unpriced_count="count_if(unpriced)",
        ledger_amt=round_to_cents("sum(amount_rub)", WIDE_MONEY),
        lost_debit_amt=round_to_cents("sum(payment_amt)", WIDE_MONEY),
        lost_credit_amt=round_to_cents("sum(enrollement_amt)", WIDE_MONEY),
        account_mart_amt=round_to_cents("sum(account_total)", WIDE_MONEY),
        client_mart_amt=round_to_cents("sum(client_total)", WIDE_MONEY),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    return combined.groupBy("cutoff_dt").agg(*totals)


def check_integrity(
    postings: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Count checked and failed rows for each documented but unenforced constraint."""
    account_checks = _count_violations(
        lookup(
            accounts, clients.selectExpr("client_id", "true AS has_owner"), "client_id"
        ),
        owner_missing="has_owner IS NULL",
        bad_account_num=f"{looks_like('account_num', _ACCOUNT_NUMBER)} IS NOT TRUE",
    )
    posting_checks = _count_violations(
        with_parties(postings, accounts.select("account_id", "date_open")),
        debit_account_missing="payer IS NULL",
        credit_account_missing="payee IS NULL",
        date_missing="date_op IS NULL",
        amount_missing="amount IS NULL",
        before_opening="date_op < greatest(payer.date_open, payee.date_open)",
    )
    return account_checks.unionByName(posting_checks)


def quote_coverage(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Report the effective rate, its age and any conflicting quotes per currency and posting date."""
    daily_counts = (
        postings.where("date_op IS NOT NULL").groupBy("currency", "date_op").count()
    )
    quotes = daily_quotes(rates, quotes="count(*)", lowest_rate="min(rate)")
    return join_daily_quote(daily_counts, quotes, "left").selectExpr(
        "currency",
        "date_op",
        "count AS posting_count",
        "rate_date",
        "datediff(date_op, rate_date) AS age_days",
        "coalesce(quotes, 0) AS quote_count",
        "rate",
        "lowest_rate",
    )


def find_duplicate_payments(postings: DataFrame) -> DataFrame:
    """Return payments posted more than once, with counts of distinct days and same-day duplicates."""
    measures = named_columns(
        posting_count="count(*)",
        day_count="count(DISTINCT date_op)",
        first_date="min(date_op)",
        last_date="max(date_op)",
    )
    return (
        postings.where("date_op IS NOT NULL")
        .groupBy(*PAYMENT_COLUMNS)
        .agg(*measures)
        .where("posting_count > 1")
        .selectExpr("*", "posting_count - day_count AS duplicate_count")
    )


def oversized_totals(daily_totals: DataFrame) -> DataFrame:
    """Return daily account debit and credit totals that would overflow decimal(9,2) downstream."""
    return (
        daily_totals.withColumnsRenamed(
            {"payment_amt": "debit", "enrollement_amt": "credit"}
        )
        .unpivot(["account_id", "cutoff_dt"], ["debit", "credit"], "side", "amount_rub")
        .where(f"abs(amount_rub) >= {NINE_DIGIT_LIMIT}")
        .selectExpr(
            "*", f"abs(amount_rub) < {ELEVEN_DIGIT_LIMIT} AS fits_eleven_digits"
        )
    )


def check_posting_lines(lines: DataFrame) -> DataFrame:
    """Parse raw posting lines into typed columns and add the first rejection ``reason``, if any."""
    reason = f"""CASE
        WHEN size(fields) != {len(POSTING_CSV.columns)} THEN 'field_count'
        WHEN account_db IS NULL OR account_cr IS NULL THEN 'account'
        WHEN date_op IS NULL THEN 'date'
        WHEN NOT {looks_like(POSTING_CSV.field("amount"), _AMOUNT)} THEN 'amount'
        WHEN NOT {looks_like(POSTING_CSV.field("currency"), _CURRENCY_CODE)} THEN 'currency'
    END"""
    parsed = POSTING_CSV.split_lines(lines).select("*", *POSTING_CSV.values())
    return parsed.select("*", *named_columns(reason=reason)).drop("dataset", "fields")


def _count_violations(df: DataFrame, **rules: str) -> DataFrame:
    failure_counts = {
        name: f"count_if({violation})" for name, violation in rules.items()
    }
    counts = df.agg(*named_columns(checked_count="count(*)", **failure_counts))
    per_rule = counts.unpivot("checked_count", list(rules), "rule_name", "failed_count")
    return per_rule.select("rule_name", "checked_count", "failed_count")

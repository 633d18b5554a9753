"""Data quality and reconciliation queries for the bank tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.periods import MART_PERIOD
from martflow.plans import audits, marts, reversals
from martflow.plans.ledger import Ledger
from martflow.queries import sql_parts as sql
from martflow.runtime.workspace import materialize
from martflow.sources.tables import ACCOUNTS, CLIENTS, POSTINGS, RATES

_PERIOD_LEDGER = sql.ledger_ctes(sql.IN_MART_PERIOD)

RECONCILIATION_SQL = f"""
WITH {_PERIOD_LEDGER},
posted AS (
    SELECT date_op AS cutoff_dt, count(*) AS posting_count
    FROM bank_operation WHERE {sql.IN_MART_PERIOD} GROUP BY ALL
),
valued AS (
    SELECT date_op AS cutoff_dt, count(*) AS priced_count, sum(roubles) AS total,
           sum(if(account_db IN (SELECT account_id FROM owners), NULL, roubles)) AS lost_debits,
           sum(if(account_cr IN (SELECT account_id FROM owners), NULL, roubles)) AS lost_credits
    FROM priced GROUP BY date_op
),
turnovers AS (SELECT cutoff_dt, sum(total_amt) AS turnover FROM account_days GROUP BY ALL)
SELECT cutoff_dt, posting_count, posting_count - coalesce(priced_count, 0) AS unpriced_count,
       {sql.round_money("total", 28)} AS ledger_amt,
       {sql.round_money("lost_debits", 28)} AS lost_debit_amt,
       {sql.round_money("lost_credits", 28)} AS lost_credit_amt,
       {sql.round_money("turnover", 28)} AS account_mart_amt,
       {sql.round_money("turnover", 28)} AS client_mart_amt
FROM posted LEFT JOIN valued USING (cutoff_dt) LEFT JOIN turnovers USING (cutoff_dt)"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily ledger and mart totals for ``MART_PERIOD`` and report what they exclude."""
    ledger = Ledger.read(spark, data_dir).within(MART_PERIOD)
    daily_totals = materialize(marts.daily_account_totals(ledger), "account-days")
    mart_dfs = marts.build_account_mart(
        daily_totals, ledger.owners
    ), marts.build_client_mart(daily_totals, ledger.clients)
    return audits.reconcile(ledger, *mart_dfs)


def _violations_sql(from_clause: str, **rules: str) -> list[str]:
    return [
        f"SELECT '{name}' AS rule_name, count(*) AS checked_count, "
        f"count(*) FILTER ({failure_condition}) AS failed_count FROM {from_clause}"
        for name, failure_condition in rules.items()
    ]


INTEGRITY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _violations_sql(
        "bank_account a LEFT JOIN bank_client c ON c.client_id = a.client_id",
        owner_missing="c.client_id IS NULL",
        bad_account_num=r"regexp_full_match(account_num, '\d{20}') IS NOT TRUE",
    )
    + _violations_sql(
        "bank_operation LEFT JOIN bank_account d ON d.account_id = account_db "
        "LEFT JOIN bank_account c ON c.account_id = account_cr",
        debit_account_missing="d.account_id IS NULL",
        credit_account_missing="c.account_id IS NULL",
        date_missing="date_op IS NULL",
        amount_missing="amount IS NULL",
        before_opening="date_op < d.date_open OR date_op < c.date_open",
    )
)


def bank_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bank table rows that violate each documented integrity or format rule."""
    tables = (POSTINGS, ACCOUNTS, CLIENTS)
    return audits.check_integrity(*(table.read(spark, data_dir) for table in tables))


QUOTE_COVERAGE_SQL = f"""
WITH {sql.QUOTES},
days AS (
    SELECT currency, date_op, count(*) AS posting_count
    FROM bank_operation WHERE {sql.HAS_POSTING_DATE} GROUP BY ALL
)
SELECT d.*, rate_date, (date_op - rate_date)::INT AS age_days,
       coalesce(quote_count, 0) AS quote_count, rate, lowest_rate
FROM days d ASOF LEFT JOIN quotes q ON q.currency = d.currency AND d.date_op >= q.rate_date"""


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the as-of FX quote, its age and any conflicts per currency and posting date."""
    return audits.quote_coverage(
        POSTINGS.read(spark, data_dir), RATES.read(spark, data_dir)
    )


REPEATED_PAYMENTS_SQL = f"""
SELECT account_db, account_cr, amount, currency, op_comment, count(*) AS posting_count,
       count(DISTINCT date_op) AS day_count, min(date_op) AS first_date, max(date_op) AS last_date,
       count(*) - count(DISTINCT date_op) AS duplicate_count
FROM bank_operation
WHERE {sql.HAS_POSTING_DATE}
GROUP BY ALL
HAVING count(*) > 1"""


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated payments, distinguishing same-day duplicates from recurring payments."""
    return audits.find_duplicate_payments(POSTINGS.read(spark, data_dir))


MATCHED_REVERSALS_SQL = f"""
WITH RECURSIVE histories AS (
    SELECT account_db, account_cr, -abs(amount) AS amount, currency, op_comment,
           coalesce(list(date_op ORDER BY date_op) FILTER (amount > 0), []) AS payments,
           list(date_op ORDER BY date_op) FILTER (amount < 0) AS reversals
    FROM bank_operation
    WHERE {sql.HAS_POSTING_DATE} AND amount <> 0
    GROUP BY 1, 2, 3, 4, 5
),
steps AS (
    SELECT *, 0 AS step, 0 AS used, false AS found FROM histories
    UNION ALL
    SELECT * EXCLUDE (hit) REPLACE (step + 1 AS step, used + hit::INT AS used, hit AS found)
    FROM (SELECT *, coalesce(payments[used + 1] <= reversals[step + 1], false) AS hit FROM steps)
    WHERE step < len(reversals)
)
SELECT account_db, account_cr, reversals[step] AS date_op, amount, currency, op_comment,
       if(found, payments[used], NULL) AS payment_date, (date_op - payment_date)::INT AS age_days
FROM steps
WHERE step > 0"""


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reversal with the date of the payment it cancels, or null if unmatched."""
    return reversals.match_reversals(POSTINGS.read(spark, data_dir))


OVERFLOWING_TOTALS_SQL = f"""
WITH {_PERIOD_LEDGER}
SELECT account_id, date_op AS cutoff_dt, side, {sql.round_money("sum(roubles)")} AS amount_rub,
       abs(amount_rub) < 1000000000 AS fits_eleven_digits
FROM legs
GROUP BY account_id, date_op, side
HAVING abs(amount_rub) >= 10000000"""


def money_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals in ``MART_PERIOD`` that would overflow a ``DECIMAL(9, 2)`` column."""
    ledger = Ledger.read(spark, data_dir).within(MART_PERIOD)
    return audits.oversized_totals(marts.daily_account_totals(ledger))

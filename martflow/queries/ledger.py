"""Queries for postings, currency conversion to roubles, and account and client turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.ranking import latest_per_key
from martflow.periods import MART_PERIOD
from martflow.plans import conversion, estimates, ledger, ledger_reports
from martflow.plans.ledger import Ledger
from martflow.plans.marts import daily_account_totals
from martflow.queries import sql_parts as sql
from martflow.sources.tables import ACCOUNTS, CLIENTS, POSTING_COLUMNS, POSTINGS, RATES

_PERIOD_LEDGER = sql.ledger_ctes(sql.IN_MART_PERIOD)
_FULL_LEDGER = sql.ledger_ctes(sql.HAS_POSTING_DATE)
_AMOUNT_RUB = "(amount::DECIMAL(25, 2) * rate)::DECIMAL(31, 8) AS amount_rub"
_LATEST_QUOTES = (
    "(FROM quotes QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency))"
)


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return POSTINGS.read(spark, data_dir).select(*POSTING_COLUMNS)


def _read_period_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_postings(spark, data_dir).where(MART_PERIOD.holds("date_op"))


POSTINGS_AT_DAY_RATE_SQL = f"""
WITH {_PERIOD_LEDGER} SELECT {sql.POSTING_FIELDS}, rate, rate_date, {_AMOUNT_RUB} FROM priced"""


def convert_currency_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert postings in ``MART_PERIOD`` to roubles at the FX rate as of each posting date."""
    return conversion.convert_asof(
        _read_period_postings(spark, data_dir), RATES.read(spark, data_dir)
    )


POSTINGS_AT_LATEST_RATE_SQL = f"""
WITH {sql.QUOTES}
SELECT {sql.POSTING_FIELDS}, rate, rate_date, {_AMOUNT_RUB}
FROM bank_operation JOIN {_LATEST_QUOTES} USING (currency)
WHERE {sql.IN_MART_PERIOD}"""


def convert_currency_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert postings in ``MART_PERIOD`` to roubles at each currency's latest FX rate."""
    return conversion.convert_latest(
        _read_period_postings(spark, data_dir), RATES.read(spark, data_dir)
    )


QUOTE_CANDIDATES_SQL = f"""
SELECT account_db, account_cr, date_op, amount, currency, rate, rate_date,
       (rank() OVER (PARTITION BY posting_no ORDER BY rate_date DESC))::INT AS quote_rank
FROM (SELECT *, row_number() OVER () AS posting_no FROM bank_operation WHERE {sql.IN_MART_PERIOD})
JOIN fx_rate USING (currency)
WHERE rate IS NOT NULL AND rate_date <= date_op"""


def posting_quote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate FX quotes for each posting in ``MART_PERIOD``, latest first."""
    postings = _read_period_postings(spark, data_dir).drop("op_comment")
    return conversion.rank_quote_candidates(postings, RATES.read(spark, data_dir))


LATEST_POSTINGS_SQL = f"""
SELECT {sql.POSTING_FIELDS}
FROM bank_operation
WHERE account_db IS NOT NULL AND date_op IS NOT NULL
QUALIFY rank() OVER (PARTITION BY account_db ORDER BY date_op DESC) = 1"""


def latest_postings_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings from each debit account's latest posting date."""
    return latest_per_key(_read_postings(spark, data_dir), "account_db", "date_op")


ACCOUNT_OWNERS_SQL = """
SELECT account_id, account_num, date_open, c.*
FROM bank_account JOIN bank_client c USING (client_id)"""


def account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts' account dimension by inner joining accounts to clients."""
    return ledger.account_owners(
        ACCOUNTS.read(spark, data_dir), CLIENTS.read(spark, data_dir)
    )


STATEMENT_LINES_SQL = f"""
WITH {_PERIOD_LEDGER}
SELECT side, account_id, client_id, date_op, roubles::DECIMAL(31, 8) AS amount_rub, op_comment,
       other_id AS other_account_id, other_account_num, other_client_type
FROM legs"""


def posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split postings in ``MART_PERIOD`` into debit and credit statement lines, in roubles."""
    return ledger.build_statement_lines(
        Ledger.read(spark, data_dir).within(MART_PERIOD)
    )


TURNOVER_SHEET_SQL = f"""
WITH debits AS (
    SELECT account_db AS account_id, date_op, currency, count(*) AS sides, sum(amount) AS total
    FROM bank_operation WHERE account_db IS NOT NULL AND date_op IS NOT NULL GROUP BY ALL
),
credits AS (
    SELECT account_cr AS account_id, date_op, currency, count(*) AS sides, sum(amount) AS total
    FROM bank_operation WHERE account_cr IS NOT NULL AND date_op IS NOT NULL GROUP BY ALL
)
SELECT coalesce(d.account_id, c.account_id) AS account_id,
       coalesce(d.date_op, c.date_op) AS date_op, coalesce(d.currency, c.currency) AS currency,
       coalesce(d.sides, 0) AS debit_count, {sql.round_money("d.total", 28)} AS debit_amt,
       coalesce(c.sides, 0) AS credit_count, {sql.round_money("c.total", 28)} AS credit_amt
FROM debits d
FULL JOIN credits c
    ON d.account_id = c.account_id AND d.date_op = c.date_op
    AND d.currency IS NOT DISTINCT FROM c.currency"""


def debit_credit_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the turnover sheet: debits and credits per account, day and original currency."""
    return ledger_reports.turnover_sheet(_read_postings(spark, data_dir))


TOP_CLIENTS_SQL = f"""
WITH {_FULL_LEDGER}
SELECT cutoff_dt,
       (row_number() OVER (PARTITION BY cutoff_dt ORDER BY total_amt DESC, client_id))::INT
           AS place,
       client_id, client_name, total_amt
FROM client_days JOIN bank_client USING (client_id)
QUALIFY place <= 10"""


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by rouble turnover for each day."""
    full_ledger = Ledger.read(spark, data_dir)
    return ledger_reports.top_clients(
        daily_account_totals(full_ledger), full_ledger.clients
    )


RUNNING_BALANCES_SQL = f"""
WITH {_FULL_LEDGER}
SELECT account_id, cutoff_dt, (enrollement_amt - payment_amt)::DECIMAL(18, 2) AS net_amt,
       (sum(net_amt) OVER (PARTITION BY account_id ORDER BY cutoff_dt))::DECIMAL(28, 2)
           AS running_amt
FROM account_days"""


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily net movement and running total in roubles."""
    return ledger_reports.running_balances(
        daily_account_totals(Ledger.read(spark, data_dir))
    )


EXTERNAL_TURNOVER_SQL = f"""
WITH {_FULL_LEDGER}
SELECT client_id, date_op AS cutoff_dt,
       {sql.round_money("sum(roubles) FILTER (side = 'debit' AND is_external)")} AS paid_amt,
       {sql.round_money("sum(roubles) FILTER (side = 'credit' AND is_external)")} AS received_amt,
       {sql.round_money("sum(roubles) FILTER (side = 'credit' AND NOT is_external)")} AS internal_amt
FROM (SELECT *, client_id IS DISTINCT FROM other_client_id AS is_external FROM legs)
GROUP BY client_id, date_op"""


def client_external_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each client's daily payments and receipts, reporting own-account transfers separately."""
    return ledger_reports.external_turnover(Ledger.read(spark, data_dir))


REVALUATION_SQL = f"""
WITH {_FULL_LEDGER}
SELECT client_id, currency, count(*) AS posting_count, {sql.round_money("sum(roubles)")} AS asof_amt,
       {sql.round_money("sum(amount::DECIMAL(25, 2) * newest.rate)")} AS latest_amt,
       (latest_amt - asof_amt)::DECIMAL(18, 2) AS difference_amt
FROM legs JOIN {_LATEST_QUOTES} newest USING (currency)
WHERE side = 'debit'
GROUP BY client_id, currency"""


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment totals at the latest and as-of FX rates, per client and currency."""
    return ledger_reports.revaluation(Ledger.read(spark, data_dir))


SECTION_FLOWS_SQL = rf"""
WITH {_FULL_LEDGER},
sections AS (
    SELECT account_id, account_num[1:5] AS section
    FROM bank_account
    WHERE regexp_matches(account_num, '^\d{{5}}')
)
SELECT date_op, coalesce(d.section, 'unknown') AS debit_section,
       coalesce(c.section, 'unknown') AS credit_section, count(*) AS posting_count,
       {sql.round_money("sum(roubles)", 28)} AS amount_rub
FROM priced
LEFT JOIN sections d ON d.account_id = account_db
LEFT JOIN sections c ON c.account_id = account_cr
GROUP BY ALL"""


def ledger_section_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rouble flows between ledger sections."""
    rates = RATES.read(spark, data_dir)
    accounts = ACCOUNTS.read(spark, data_dir)
    return ledger_reports.section_flows(
        _read_postings(spark, data_dir), rates, accounts
    )


TOP_PAYEES_SQL = f"""
WITH {_FULL_LEDGER},
pairs AS (
    SELECT client_id, other_client_id AS payee_client_id, count(*) AS posting_count,
           {sql.round_money("sum(roubles)")} AS paid_amt
    FROM legs
    WHERE side = 'debit' AND client_id <> other_client_id
    GROUP BY ALL
)
SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY paid_amt DESC, payee_client_id))::INT
           AS place,
       payee_client_id, posting_count, paid_amt
FROM pairs
QUALIFY place <= 3"""


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top three payees by amount paid in roubles."""
    return ledger_reports.top_payees(Ledger.read(spark, data_dir))


DORMANT_ACCOUNTS_SQL = f"""
WITH touches AS (SELECT unnest([account_db, account_cr]) AS touched, date_op FROM bank_operation)
SELECT account_id, client_id, date_open,
       (SELECT max(date_op) FROM touches WHERE touched = account_id AND date_op < '2020-11-01')
           AS last_date_op
FROM bank_account
WHERE NOT EXISTS (FROM touches WHERE touched = account_id AND {sql.IN_MART_PERIOD})"""


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with no postings in ``MART_PERIOD`` and their last prior posting date."""
    accounts = ACCOUNTS.read(spark, data_dir)
    return ledger_reports.find_dormant_accounts(
        _read_postings(spark, data_dir), accounts, MART_PERIOD
    )


def posting_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of posting size in roubles, per day and currency."""
    return estimates.estimate_posting_size_quantiles(
        _read_postings(spark, data_dir), RATES.read(spark, data_dir)
    )


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active account counts per day and trailing week, for sizing the marts."""
    return estimates.estimate_active_accounts(_read_postings(spark, data_dir))


def heavy_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts (over 0.1% of debits or credits) with approximate counts."""
    return estimates.find_heavy_hitter_accounts(_read_postings(spark, data_dir))

"""Queries that build the three marts for ``MART_PERIOD``, with storage and refresh variants."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs import (
    bank_ingest,
    build,
    compare,
    export,
    incremental,
    manifest,
    upkeep,
)
from martflow.periods import MART_PERIOD, date_in
from martflow.plans import marts
from martflow.plans.ledger import Ledger
from martflow.plans.rules import OWN_ACCOUNT_RULES
from martflow.queries import sql_parts as sql
from martflow.runtime.parallel import run_concurrently
from martflow.runtime.workspace import new_path
from martflow.sources import archive
from martflow.sources.delimited import (
    ACCOUNT_CSV,
    CLIENT_CSV,
    PARAMS_CSV,
    POSTING_CSV,
    RATE_CSV,
    CsvLayout,
)
from martflow.sources.tables import (
    ACCOUNT_MART,
    ACCOUNTS,
    CLIENT_MART,
    CLIENTS,
    MASK_ARCHIVE,
    PARAMS,
    PAYMENTS_MART,
    POSTINGS,
    RATES,
    Table,
)

# Load-time watermarks for the last mart build and the last merge into the daily account totals.
LAST_MART_BUILD = datetime(2020, 11, 10)
LAST_TOTALS_MERGE = datetime(2020, 11, 5)

_PERIOD_LEDGER = sql.ledger_ctes(sql.IN_MART_PERIOD)


def _payments_sql(tables: str = _PERIOD_LEDGER, **rule_overrides: str) -> str:
    rules = {
        "payment_amt": "side = 'debit'",
        "enrollement_amt": "side = 'credit'",
        "tax_amt": "side = 'debit' AND other_account_num LIKE '40702%'",
        "clear_amt": "side = 'credit' AND other_account_num LIKE '40802%'",
        "cars_amt": "side = 'debit' AND NOT " + sql.matches_mask("'list1'"),
        "food_amt": "side = 'credit' AND " + sql.matches_mask("'list2'"),
        "fl_amt": "side = 'debit' AND other_client_type IN ('Ф', 'ФЛ')",
    } | rule_overrides
    measures = ",\n       ".join(
        f"{sql.round_money(f'sum(if({rule}, roubles, NULL))')} AS {name}"
        for name, rule in rules.items()
    )
    return f"""
WITH {tables}
SELECT account_id, client_id,
       {measures},
       date_op AS cutoff_dt
FROM legs
GROUP BY account_id, client_id, date_op"""


def _read_period_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger.read(spark, data_dir).within(MART_PERIOD)


def _write_and_read_back(mart: Table, df: DataFrame) -> DataFrame:
    root = new_path(df.sparkSession, "marts")
    mart.write(df, root)
    return mart.read(df.sparkSession, root)


CORPORATE_PAYMENTS_SQL = _payments_sql()


def corporate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payments mart: seven rouble measures per account and day."""
    mart = marts.build_payments_mart(
        _read_period_ledger(spark, data_dir), PARAMS.read(spark, data_dir)
    )
    return _write_and_read_back(PAYMENTS_MART, mart)


_ACCOUNT_MART_ROWS = """
SELECT account_id, account_num, date_open, client_id, client_name, total_amt, cutoff_dt
FROM account_days JOIN owners USING (account_id, client_id)"""

CORPORATE_ACCOUNT_SQL = f"WITH {_PERIOD_LEDGER} {_ACCOUNT_MART_ROWS}"


def corporate_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account mart: details and daily rouble turnover per active account."""
    ledger = _read_period_ledger(spark, data_dir)
    daily_totals = marts.rounded(marts.aggregate_sides(ledger))
    return _write_and_read_back(
        ACCOUNT_MART, marts.build_account_mart(daily_totals, ledger.owners)
    )


CORPORATE_INFO_SQL = f"""
WITH {_PERIOD_LEDGER}
SELECT client_id, client_name, client_type, legal_form, register_date, total_amt, cutoff_dt
FROM client_days JOIN bank_client USING (client_id)"""


def corporate_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each active client's details and daily turnover across their accounts."""
    ledger = _read_period_ledger(spark, data_dir)
    return _write_and_read_back(
        CLIENT_MART,
        marts.build_client_mart(marts.daily_account_totals(ledger), ledger.clients),
    )


OWN_ACCOUNT_PAYMENTS_SQL = _payments_sql(
    tax_amt="side = 'debit' AND account_num LIKE '40702%'",
    clear_amt="side = 'credit' AND account_num LIKE '40802%'",
    fl_amt="side = 'credit' AND client_type IN ('Ф', 'ФЛ')",
)


def payments_own_account_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments mart with rules applied to the account instead of its counterparty."""
    params = PARAMS.read(spark, data_dir)
    return marts.build_payments_mart(
        _read_period_ledger(spark, data_dir), params, OWN_ACCOUNT_RULES
    )


LATEST_RATE_PAYMENTS_SQL = _payments_sql(f"""
fx_rate AS (
    SELECT currency, rate, DATE '0001-01-01' AS rate_date
    FROM main.fx_rate quoted
    WHERE rate IS NOT NULL
    QUALIFY quoted.rate_date = max(quoted.rate_date) OVER (PARTITION BY currency)
),
{_PERIOD_LEDGER}""")


def payments_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments mart at the latest FX rates, to compare days in constant currency."""
    ledger = replace(_read_period_ledger(spark, data_dir), latest_rate=True)
    return marts.build_payments_mart(ledger, PARAMS.read(spark, data_dir))


def build_marts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three marts with Spark SQL and return the payments mart."""
    report = build.build_marts_sql(spark, data_dir, new_path(spark, "marts"))
    return PAYMENTS_MART.read(spark, report.output_root)


FRAGMENT_PAYMENTS_SQL = _payments_sql(
    f"{_PERIOD_LEDGER}, {sql.FILE_MASKS}",
    cars_amt="side = 'debit' AND op_comment IS NOT NULL AND NOT "
    + sql.contains_fragment("'list1'", "file_masks"),
    food_amt="side = 'credit' AND " + sql.contains_fragment("'list2'", "file_masks"),
    fl_amt="side = 'debit' AND client_type IN ('Ф', 'ФЛ')",
)


def build_marts_from_mask_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three marts with keywords from the mask files and return the payments mart."""
    mask_folder = archive.unpack_mask_files(MASK_ARCHIVE.read(spark, data_dir))
    root = new_path(spark, "marts")
    build.build_marts_from_mask_files(spark, data_dir, root, mask_folder=mask_folder)
    return PAYMENTS_MART.read(spark, root)


DELIVERED_ACCOUNT_MART_SQL = f"""
WITH bank_client AS ({sql.latest_records(CLIENT_CSV, "bank_csv_lines", "client_id")}),
bank_account AS ({sql.latest_records(ACCOUNT_CSV, "bank_csv_lines", "account_id")}),
bank_operation AS ({sql.parse_records(POSTING_CSV, "bank_csv_lines")}),
fx_rate AS ({sql.parse_records(RATE_CSV, "lookup_csv_lines")}),
{_PERIOD_LEDGER} {_ACCOUNT_MART_ROWS}"""


def bank_csv_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files into tables, build the marts and return the account mart."""
    delivery_dir = archive.unpack_datasets(
        spark, data_dir, CLIENT_CSV, ACCOUNT_CSV, POSTING_CSV, RATE_CSV, PARAMS_CSV
    )
    report = bank_ingest.csv_to_marts(spark, delivery_dir, new_path(spark, "bank"))
    return ACCOUNT_MART.read(spark, report.output_root)


_MART_ROWS = f"""
WITH {_PERIOD_LEDGER},
mart_rows AS (
    SELECT unnest(['corporate_payments', 'corporate_account']) AS mart, cutoff_dt, total_amt
    FROM account_days
    UNION ALL
    SELECT 'corporate_info', cutoff_dt, total_amt FROM client_days
)"""

MART_TOTALS_SQL = f"""{_MART_ROWS}
SELECT mart, 1::BIGINT AS file_count, count(cutoff_dt) AS row_count,
       count(DISTINCT cutoff_dt) AS day_count, {sql.round_money("sum(total_amt)", 28)} AS turnover
FROM (VALUES ('corporate_payments'), ('corporate_account'), ('corporate_info')) names (mart)
LEFT JOIN mart_rows USING (mart)
GROUP BY mart"""


def marts_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each mart as a single file and return control totals read from the output."""
    root = new_path(spark, "marts")
    build.build_marts(spark, data_dir, root, layout=build.Layout.SINGLE_FILE)
    return manifest.summarize_marts(spark, root)


MART_DAY_TOTALS_SQL = f"""{_MART_ROWS}
SELECT mart, cutoff_dt, 1::BIGINT AS file_count, count(*) AS row_count,
       {sql.round_money("sum(total_amt)", 28)} AS turnover
FROM mart_rows
GROUP BY mart, cutoff_dt"""


def marts_file_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts with one file per day and return control totals read from the output."""
    root = new_path(spark, "marts")
    build.build_marts(spark, data_dir, root, layout=build.Layout.FILE_PER_DAY)
    return manifest.summarize_marts_by_day(spark, root)


MART_BUILD_COMPARISON_SQL = f"""{_MART_ROWS}
SELECT unnest(['sql', 'frames']) AS form, mart, cutoff_dt, count(*) AS row_count,
       {sql.round_money("sum(total_amt)", 28)} AS turnover, 0::BIGINT AS differing_rows
FROM mart_rows
GROUP BY mart, cutoff_dt"""


def compare_mart_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL and DataFrame mart builds, log their durations and compare them row by row."""
    return compare.differences(
        spark, compare.build_both(spark, data_dir, new_path(spark, "marts"))
    )


def _upsert_sql(table: Table, layout: CsvLayout, key: str) -> str:
    return f"""
new_{table.name} AS ({sql.latest_records(layout, "bank_csv_lines", key)}),
{table.name} AS (
    FROM new_{table.name} UNION ALL FROM main.{table.name} ANTI JOIN new_{table.name} USING ({key})
)"""


ACCOUNT_DAYS_AFTER_DELIVERY_SQL = f"""
WITH {_upsert_sql(CLIENTS, CLIENT_CSV, "client_id")},
{_upsert_sql(ACCOUNTS, ACCOUNT_CSV, "account_id")},
bank_operation AS (
    SELECT {sql.POSTING_FIELDS} FROM main.bank_operation
    UNION ALL SELECT {sql.POSTING_FIELDS} FROM ({sql.parse_records(POSTING_CSV, "bank_csv_lines")})
),
{sql.ledger_ctes(sql.HAS_POSTING_DATE)}
SELECT account_id, cutoff_dt, client_id, client_name, total_amt
FROM account_days JOIN bank_client USING (client_id)"""


def apply_bank_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the tables and marts, then apply the archived delivery incrementally."""
    root = new_path(spark, "bank")
    tables = (CLIENTS, ACCOUNTS, POSTINGS, RATES, PARAMS)
    run_concurrently(
        spark,
        partial(build.build_marts, spark, data_dir, root, period=None),
        *(partial(table.copy, spark, data_dir, root) for table in tables),
    )
    layouts = (CLIENT_CSV, ACCOUNT_CSV, POSTING_CSV)
    delivery_dir = archive.unpack_datasets(spark, data_dir, *layouts, codec="gzip")
    upkeep.apply_delivery(spark, root, delivery_dir)
    mart = ACCOUNT_MART.read(spark, root)
    return mart.select(
        "account_id", "cutoff_dt", "client_id", "client_name", "total_amt"
    )


REFRESHED_ACCOUNT_DAYS_SQL = f"""
WITH {sql.ledger_ctes(sql.HAS_POSTING_DATE)}
SELECT account_id, cutoff_dt, client_id, total_amt,
       EXISTS (
           FROM bank_operation WHERE date_op = cutoff_dt AND loaded_at >= '{LAST_MART_BUILD}'
       ) AS refreshed
FROM account_days"""


def marts_refresh_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dates as of ``LAST_MART_BUILD``, then refresh those with late-arriving postings."""
    root = new_path(spark, "marts")
    initial_ledger = Ledger.read(spark, data_dir).where(
        ~build.loaded_since(LAST_MART_BUILD)
    )
    build.write_marts(initial_ledger, PARAMS.read(spark, data_dir), root)
    refreshed_dates = build.refresh_marts(spark, data_dir, root, LAST_MART_BUILD)
    refreshed_expr = f"{date_in('cutoff_dt', refreshed_dates)} AS refreshed"
    mart = ACCOUNT_MART.read(spark, root)
    return mart.selectExpr(
        "account_id", "cutoff_dt", "client_id", "total_amt", refreshed_expr
    )


MERGED_ACCOUNT_DAYS_SQL = f"""
WITH {sql.ledger_ctes(sql.HAS_POSTING_DATE)},
outcomes AS (
    SELECT account_id, date_op AS cutoff_dt,
           CASE count(*) FILTER (loaded_at >= '{LAST_TOTALS_MERGE}')
               WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
           END AS outcome
    FROM legs
    GROUP BY account_id, date_op
)
SELECT account_id, cutoff_dt, payment_amt, enrollement_amt, outcome
FROM account_days JOIN outcomes USING (account_id, cutoff_dt)"""


def upsert_account_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily account totals as of ``LAST_TOTALS_MERGE``, then merge postings loaded since."""
    root = new_path(spark, "totals")
    ledger = Ledger.read(spark, data_dir)
    is_new = build.loaded_since(LAST_TOTALS_MERGE)
    incremental.merge_delivery(ledger.where(~is_new), root, delivery=1)
    incremental.merge_delivery(ledger.where(is_new), root, delivery=2)
    merged = incremental.read_totals_with_outcome(spark, root, delivery=2)
    return merged.select("account_id", "cutoff_dt", *marts.TURNOVER_MEASURES, "outcome")


NUMBERED_TURNOVER_SQL = f"""
WITH {_PERIOD_LEDGER}
SELECT row_number() OVER (ORDER BY account_id, cutoff_dt) AS row_no,
       account_id, cutoff_dt, payment_amt, enrollement_amt
FROM account_days"""


def sorted_turnover_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export globally sorted daily payments and receipts and return them with row numbers."""
    return export.export_turnover(spark, data_dir, new_path(spark, "export"))

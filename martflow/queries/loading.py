"""Ingestion queries for the archived CSV and mask files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs import bank_ingest, convert, trips
from martflow.periods import MART_PERIOD
from martflow.plans.ledger_reports import currency_day_totals
from martflow.plans.trip_reports import month_totals
from martflow.queries import sql_parts as sql
from martflow.runtime.workspace import new_path
from martflow.sources.archive import unpack_datasets, unpack_mask_files
from martflow.sources.delimited import (
    ACCOUNT_CSV,
    CLIENT_CSV,
    PARAMS_CSV,
    POSTING_CSV,
    RATE_CSV,
    TRIP_CSV,
    ZONE_CSV,
    CsvLayout,
)
from martflow.sources.inference import infer_schemas
from martflow.sources.mask_files import read_mask_files
from martflow.sources.tables import (
    BANK_LINES,
    LOOKUP_LINES,
    MASK_ARCHIVE,
    MONTHLY_TRIPS,
    POSTINGS,
    TRIP_LINES,
    TRIPS,
)

RELOADED_MONTH = date(2021, 3, 1)


def _load_summary_sql(
    layout: CsvLayout, lines: str, partition_key: str, value: str
) -> str:
    null_count_expr = " + ".join(f"({name} IS NULL)::INT" for name in layout.columns)
    return f"""
SELECT '{layout.dataset}' AS dataset, {partition_key} AS partition_date, count(*) AS row_count,
       sum({null_count_expr})::BIGINT AS null_fields, coalesce(sum({value}), 0)::DECIMAL(28, 6) AS value_sum
FROM ({sql.parse_records(layout, lines)})
GROUP BY {partition_key}"""


def _records_sql(layout: CsvLayout, lines: str) -> str:
    return (
        f"SELECT {', '.join(layout.columns)} FROM ({sql.parse_records(layout, lines)})"
    )


def _run_csv_conversion(
    spark: SparkSession,
    data_dir: str,
    layout: CsvLayout,
    job: Callable[[SparkSession, str, str], DataFrame],
) -> DataFrame:
    csv_dir = layout.folder(unpack_datasets(spark, data_dir, layout))
    return job(spark, csv_dir, new_path(spark, layout.dataset))


BANK_LOAD_SUMMARY_SQL = "\nUNION ALL".join(
    [
        _load_summary_sql(CLIENT_CSV, "bank_csv_lines", "register_date", "0"),
        _load_summary_sql(ACCOUNT_CSV, "bank_csv_lines", "date_open", "0"),
        _load_summary_sql(POSTING_CSV, "bank_csv_lines", "date_op", "amount"),
        _load_summary_sql(RATE_CSV, "lookup_csv_lines", "rate_date", "rate"),
    ]
)


def ingest_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank CSV files into four partitioned tables and return their control totals."""
    delivery_dir = unpack_datasets(
        spark, data_dir, CLIENT_CSV, ACCOUNT_CSV, POSTING_CSV, RATE_CSV
    )
    root = new_path(spark, "bank")
    bank_ingest.ingest_bank(spark, delivery_dir, root)
    return bank_ingest.load_summary(spark, root)


DELIVERED_ACCOUNTS_SQL = _records_sql(ACCOUNT_CSV, "bank_csv_lines")


def ingest_accounts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the account CSV files to Parquet without an explicit schema."""
    return _run_csv_conversion(spark, data_dir, ACCOUNT_CSV, convert.convert_accounts)


DELIVERED_ZONES_SQL = _records_sql(ZONE_CSV, "lookup_csv_lines")


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the zone lookup CSV file to Parquet without an explicit schema."""
    return _run_csv_conversion(spark, data_dir, ZONE_CSV, convert.convert_zones)


DELIVERED_PARAMS_SQL = _records_sql(PARAMS_CSV, "lookup_csv_lines")


def load_params_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parameter table from CSV, preserving each mask verbatim."""
    return PARAMS_CSV.read(
        spark, PARAMS_CSV.folder(unpack_datasets(spark, data_dir, PARAMS_CSV))
    )


MASK_FILE_ENTRIES_SQL = f"WITH {sql.FILE_MASKS} SELECT * FROM file_masks"


def load_mask_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mask files, each in its own encoding, into one table of numbered entries."""
    return read_mask_files(spark, unpack_mask_files(MASK_ARCHIVE.read(spark, data_dir)))


CSV_SCHEMAS_SQL = rf"""
WITH all_lines AS (FROM bank_csv_lines UNION ALL FROM lookup_csv_lines),
split AS (
    {sql.split_lines("all_lines", ";")} WHERE dataset <> 'zone'
    UNION ALL {sql.split_lines("all_lines", ",")} WHERE dataset = 'zone'
),
cells AS (
    SELECT dataset, file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS field
    FROM split
),
headers AS (
    SELECT dataset, column_no, field AS column_name FROM cells WHERE line_no = 1
    QUALIFY file_name = min(file_name) OVER (PARTITION BY dataset)
)
SELECT dataset, column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?\d{{1,18}}([.,]\d+)?')) THEN 'decimal'
            WHEN bool_and(TRY_CAST(field AS DATE)::VARCHAR IS NOT DISTINCT FROM field) THEN 'date'
            ELSE 'string'
       END AS inferred_type,
       count(field) AS filled_count
FROM headers LEFT JOIN (FROM cells WHERE line_no <> 1 AND field <> '') USING (dataset, column_no)
GROUP BY dataset, column_no, column_name"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the bank and lookup CSV files from a full scan."""
    lines = BANK_LINES.read(spark, data_dir).unionByName(
        LOOKUP_LINES.read(spark, data_dir)
    )
    return infer_schemas(
        lines, POSTING_CSV.separator, {ZONE_CSV.dataset: ZONE_CSV.separator}
    )


REJECTED_POSTING_LINES_SQL = rf"""
SELECT file_name, line_no,
       CASE WHEN len(fields) <> 6 THEN 'field_count'
            WHEN account_db IS NULL OR account_cr IS NULL THEN 'account'
            WHEN date_op IS NULL THEN 'date'
            WHEN NOT regexp_full_match(fields[4], '-?\d{{1,16}}([.,]\d\d?)?') THEN 'amount'
            WHEN NOT regexp_full_match(fields[5], '[A-Z]{{3}}') THEN 'currency'
       END AS reason,
       line_text
FROM ({sql.parse_records(POSTING_CSV, "bank_csv_lines")})
WHERE reason IS NOT NULL"""


def validate_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid postings and return the quarantined lines with their rejection reasons."""
    return bank_ingest.validate_postings(
        BANK_LINES.read(spark, data_dir), new_path(spark, "bank")
    )


MERGED_CLIENTS_SQL = f"""
WITH delivered AS ({sql.latest_records(CLIENT_CSV, "bank_csv_lines", "client_id")}),
changed AS (FROM delivered EXCEPT FROM bank_client)
SELECT *, if(client_id IN (SELECT client_id FROM bank_client), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'kept' FROM bank_client WHERE client_id NOT IN (SELECT client_id FROM changed)"""


def upsert_clients_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV extract into the client table and return each row with its merge outcome."""
    incoming_clients = CLIENT_CSV.parse_lines(BANK_LINES.read(spark, data_dir))
    return bank_ingest.merge_clients(
        incoming_clients, data_dir, new_path(spark, "bank")
    )


PERIOD_CURRENCY_TOTALS_SQL = f"""
SELECT date_op, currency, count(*) AS posting_count, {sql.round_money("sum(amount)", 28)} AS amount_sum
FROM bank_operation
WHERE {sql.IN_MART_PERIOD}
GROUP BY ALL"""


def read_posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings partitioned by date, then aggregate ``MART_PERIOD`` with partition pruning."""
    root = new_path(spark, "bank")
    POSTINGS.write(POSTINGS.read(spark, data_dir), root)
    return currency_day_totals(
        POSTINGS.read(spark, root).where(MART_PERIOD.holds("date_op"))
    )


DELIVERED_TRIPS_SQL = f"""
SELECT *, {sql.PICKUP_MONTH} AS pickup_date
FROM ({_records_sql(TRIP_CSV, "trip_csv_lines")})
WHERE {sql.IN_TRIP_MONTHS}"""


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip CSV files into a table, keeping only pickups within ``TRIP_MONTHS``."""
    csv_dir = TRIP_CSV.folder(unpack_datasets(spark, data_dir, TRIP_CSV))
    return trips.ingest_trips(spark, csv_dir, new_path(spark, "trips"))


RELOADED_MONTH_TOTALS_SQL = f"""
WITH store AS (
    SELECT {sql.PICKUP_MONTH} AS pickup_date, do_location_id, total_amount
    FROM trips
    WHERE {sql.IN_TRIP_MONTHS} AND pickup_date <> '{RELOADED_MONTH}'
    UNION ALL
    SELECT pickup_date, do_location_id, total_amount
    FROM ({DELIVERED_TRIPS_SQL})
    WHERE pickup_date = '{RELOADED_MONTH}'
)
SELECT pickup_date, count(*) AS trip_count, count(DISTINCT do_location_id) AS destination_count,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sum
FROM store
GROUP BY pickup_date"""


def reload_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips, overwrite the ``RELOADED_MONTH`` partition from CSV and total by month."""
    root = new_path(spark, "trips")
    trips.store_trips(TRIPS.read(spark, data_dir), root)
    trips.reload_month(
        TRIP_CSV.parse_lines(TRIP_LINES.read(spark, data_dir)), root, RELOADED_MONTH
    )
    return month_totals(MONTHLY_TRIPS.read(spark, root))

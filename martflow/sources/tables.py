"""Table definitions: names, schemas and partition keys.

A table called ``name`` is stored at ``<root>/name.parquet``, as a single file or a directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martflow.functions.money import MONEY
from martflow.runtime import files
from martflow.sources import parquet


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    Attributes:
        bank_names: Column names in the bank's source systems, in schema order. Files may use
            either these or the declared names.
        optional: Columns that may be missing from the files, in which case they read as null.
    """

    name: str
    columns: Mapping[str, str]
    partition_key: str | None = None
    bank_names: Sequence[str] = ()
    optional: Sequence[str] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def path(self, root: str) -> str:
        """Return the table's path under ``root``."""
        return files.join(root, f"{self.name}.parquet")

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table under ``root`` as a batch DataFrame. See ``load``."""
        return self.load(spark, spark.read, self.path(root))

    def load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        """Load the Parquet files at ``path`` with the declared schema. There may be no files yet.

        Columns are matched by name, ignoring case and order. A missing required column is an
        error, because it would read as null and silently produce empty results.
        """
        stored_names = parquet.stored_columns(spark, path) or self.columns
        name_lookup = {name.lower(): name for name in stored_names}
        column_mapping = {}
        for name, bank_name in zip_longest(self.columns, self.bank_names, fillvalue=""):
            column_mapping[name] = name_lookup.get(name) or name_lookup.get(
                bank_name.lower()
            )
            if column_mapping[name] is None and name not in self.optional:
                expected = f"{name} or {bank_name}" if bank_name else name
                raise ValueError(
                    f"the table {self.name} at {path} has no column {expected}"
                )
        if all(
            source_name in (name, None) for name, source_name in column_mapping.items()
        ):
            return reader.schema(self.schema).parquet(path).selectExpr(*self.columns)
        source_df = reader.schema(spark.read.parquet(path).schema).parquet(path)
        cast_exprs = (
            f"CAST({column_mapping[name] or 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        )
        return source_df.selectExpr(*cast_exprs)

    def write(self, df: DataFrame, root: str) -> None:
        """Overwrite the entire table."""
        if self.partition_key is None:
            parquet.write_unpartitioned(df, self.path(root))
        else:
            parquet.write_partitioned(df, self.path(root), self.partition_key)

    def write_unshuffled(self, df: DataFrame, root: str) -> None:
        """Overwrite the entire partitioned table without a shuffle."""
        parquet.write_unshuffled(df, self.path(root), self.partition_key)

    def copy(self, spark: SparkSession, input_root: str, output_root: str) -> None:
        """Overwrite the table in ``output_root`` from ``input_root``, for any source layout."""
        df = self.read(spark, input_root)
        if self.partition_key and parquet.should_skip_shuffle(df, self.partition_key):
            self.write_unshuffled(df, output_root)
        else:
            self.write(df, output_root)


CLIENTS = Table(
    "bank_client",
    {
        "client_id": "bigint",
        "client_name": "string",
        "client_type": "string",
        "legal_form": "string",
        "register_date": "date",
    },
    partition_key="register_date",
    bank_names=("ClientId", "ClientName", "Type", "Form", "RegisterDate"),
)

ACCOUNTS = Table(
    "bank_account",
    {
        "account_id": "bigint",
        "account_num": "string",
        "client_id": "bigint",
        "date_open": "date",
    },
    partition_key="date_open",
    bank_names=("AccountId", "AccountNum", "ClientId", "DateOpen"),
)

# Business columns of a posting: debit and credit accounts, date, amount, currency and comment.
POSTING_COLUMNS = {
    "account_db": "bigint",
    "account_cr": "bigint",
    "date_op": "date",
    "amount": MONEY,
    "currency": "string",
    "op_comment": "string",
}

# ``loaded_at`` is the ingestion timestamp. It reads as null from sources that do not record it.
POSTINGS = Table(
    "bank_operation",
    {**POSTING_COLUMNS, "loaded_at": "timestamp_ntz"},
    partition_key="date_op",
    bank_names=("AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment"),
    optional=("loaded_at",),
)

RATES = Table(
    "fx_rate",
    {"currency": "string", "rate": "decimal(12,6)", "rate_date": "date"},
    partition_key="rate_date",
    bank_names=("Currency", "Rate", "RateDate"),
)

PARAMS = Table(
    "calc_params",
    {"param_name": "string", "param_value": "string"},
    bank_names=("ParamName", "Value"),
)

PAYMENTS_MART = Table(
    "corporate_payments",
    {
        "account_id": "bigint",
        "client_id": "bigint",
        "payment_amt": MONEY,
        "enrollement_amt": MONEY,
        "tax_amt": MONEY,
        "clear_amt": MONEY,
        "cars_amt": MONEY,
        "food_amt": MONEY,
        "fl_amt": MONEY,
        "cutoff_dt": "date",
    },
    partition_key="cutoff_dt",
)

ACCOUNT_MART = Table(
    "corporate_account",
    {
        "account_id": "bigint",
        "account_num": "string",
        "date_open": "date",
        "client_id": "bigint",
        "client_name": "string",
        "total_amt": MONEY,
        "cutoff_dt": "date",
    },
    partition_key="cutoff_dt",
)

CLIENT_MART = Table(
    "corporate_info",
    {**CLIENTS.columns, "total_amt": MONEY, "cutoff_dt": "date"},
    partition_key="cutoff_dt",
)

MARTS = (PAYMENTS_MART, ACCOUNT_MART, CLIENT_MART)

# Taxi trip records, with columns in the same order as the published files.
TRIPS = Table(
    "trips",
    {
        "vendor_id": "int",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecode_id": "int",
        "store_and_fwd_flag": "string",
        "pu_location_id": "bigint",
        "do_location_id": "bigint",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
)

# The trips table as written by the ingestion jobs, partitioned by pickup month.
MONTHLY_TRIPS = Table(
    TRIPS.name, {**TRIPS.columns, "pickup_date": "date"}, partition_key="pickup_date"
)

ZONES = Table(
    "trip_zones",
    {
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
)

# Archives of raw input files: one row per line of text, or one row per mask file.
_LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "dataset": "string",
    "line_text": "string",
}
BANK_LINES = Table("bank_csv_lines", _LINE_COLUMNS)
TRIP_LINES = Table("trip_csv_lines", _LINE_COLUMNS)
LOOKUP_LINES = Table("lookup_csv_lines", _LINE_COLUMNS)
MASK_ARCHIVE = Table(
    "mask_files",
    {
        "file_name": "string",
        "param_name": "string",
        "file_charset": "string",
        "file_bytes": "binary",
    },
)

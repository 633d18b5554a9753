"""CSV-to-Parquet conversion for files without a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import parquet
from martflow.sources.delimited import ACCOUNT_CSV, ZONE_CSV
from martflow.sources.inference import read_inferred
from martflow.sources.tables import ACCOUNTS, ZONES

# Downstream jobs read these columns, so their types must stay fixed across deliveries.
_ACCOUNT_TYPES = ACCOUNTS.columns
_ZONE_TYPES = {
    name.removesuffix("_name"): dtype for name, dtype in ZONES.columns.items()
}


def convert_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    separator: str,
    fixed_types: Mapping[str, str] | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Overwrite an unpartitioned Parquet table with data from CSV files and return it.

    Column names come from the header and types are inferred from the values; see ``read_inferred``.
    """
    df = read_inferred(spark, input_path, separator, fixed_types, tolerance)
    return _write_and_reload(df, output_path)


def convert_accounts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Convert account CSV files to Parquet, keeping account numbers of any length as strings."""
    df = read_inferred(spark, input_path, ACCOUNT_CSV.separator, _ACCOUNT_TYPES)
    return _write_and_reload(df, output_path)


def convert_zones(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert the zone lookup CSV to Parquet, using the column names the trip reports expect."""
    df = read_inferred(spark, input_path, ZONE_CSV.separator, _ZONE_TYPES)
    return _write_and_reload(df.withColumnRenamed("zone", "zone_name"), output_path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    parquet.write_unpartitioned(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

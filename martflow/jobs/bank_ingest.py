"""Ingestion jobs for the bank's CSV deliveries.

A delivery is a directory with one subdirectory per dataset: ``client``, ``account``, ``operation``,
``rate`` and ``params``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, struct, when

from martflow.functions.expressions import named_columns, text_literal
from martflow.jobs.build import BuildReport, build_marts
from martflow.operators.ranking import last_per_key
from martflow.periods import MART_PERIOD, Period
from martflow.plans.audits import check_posting_lines
from martflow.runtime import files
from martflow.runtime.parallel import run_concurrently
from martflow.runtime.workspace import ScratchTable
from martflow.sources import parquet
from martflow.sources.delimited import (
    ACCOUNT_CSV,
    CLIENT_CSV,
    PARAMS_CSV,
    POSITION,
    POSTING_CSV,
    RATE_CSV,
    CsvLayout,
)
from martflow.sources.tables import (
    ACCOUNTS,
    CLIENTS,
    PARAMS,
    POSTING_COLUMNS,
    POSTINGS,
    RATES,
    Table,
)

# (CSV layout, target table, primary key or None) for each dataset.
BANK_DATASETS = (
    (CLIENT_CSV, CLIENTS, "client_id"),
    (ACCOUNT_CSV, ACCOUNTS, "account_id"),
    (POSTING_CSV, POSTINGS, None),
    (RATE_CSV, RATES, None),
)

QUARANTINE = Table(
    "posting_quarantine",
    {
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)

# Result of the latest client merge, including each row's merge outcome.
CLIENT_MERGE = Table("bank_client_merge", {**CLIENTS.columns, "outcome": "string"})


def ingest_bank(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    one_row_per_key: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the four date-partitioned bank tables with the contents of a delivery.

    Args:
        one_row_per_key: Deduplicate clients and accounts by ID, keeping the last record.
        loaded_at: See ``with_load_timestamp``.
    """

    def load_dataset(layout: CsvLayout, table: Table, key: str | None) -> None:
        dataset_dir = layout.folder(input_dir)
        if one_row_per_key and key:
            df = last_per_key(
                layout.read_with_position(spark, dataset_dir), key, POSITION
            )
        else:
            df = layout.read(spark, dataset_dir)
        table.write(
            with_load_timestamp(df, loaded_at) if table is POSTINGS else df, output_root
        )

    run_concurrently(
        spark, *(partial(load_dataset, *dataset) for dataset in BANK_DATASETS)
    )


def with_load_timestamp(
    postings: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``loaded_at``, which ``refresh_marts`` filters on; defaults to current session time."""
    timestamp = (
        lit(loaded_at.isoformat()).cast("timestamp_ntz")
        if loaded_at
        else localtimestamp()
    )
    return postings.withColumn("loaded_at", timestamp)


def ingest_params(spark: SparkSession, path: str, output_root: str) -> None:
    """Overwrite the parameter table with the mask lists from a CSV file."""
    PARAMS.write(PARAMS_CSV.read(spark, path), output_root)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return bank table control totals: row count, null count and amount per dataset and date."""

    def get_row_metrics(layout: CsvLayout, table: Table) -> DataFrame:
        amount_cols = (
            name
            for name, dtype in layout.columns.items()
            if dtype.startswith("decimal")
        )
        metrics = named_columns(
            dataset=text_literal(layout.dataset),
            partition_date=table.partition_key,
            nulls=" + ".join(f"int({name} IS NULL)" for name in layout.columns),
            value=f"coalesce({next(amount_cols, 'NULL')}, 0)",
        )
        return table.read(spark, root).select(*metrics)

    totals = named_columns(
        row_count="count(*)",
        null_fields="sum(nulls)",
        value_sum="sum(value)::decimal(28,6)",
    )
    dfs = (get_row_metrics(layout, table) for layout, table, _ in BANK_DATASETS)
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("dataset", "partition_date")
        .agg(*totals)
    )


def csv_to_marts(
    spark: SparkSession, input_dir: str, output_root: str, period: Period = MART_PERIOD
) -> BuildReport:
    """Run the bank pipeline end to end: ingest a delivery into tables, then build the marts."""
    run_concurrently(
        spark,
        partial(ingest_bank, spark, input_dir, output_root, one_row_per_key=True),
        partial(ingest_params, spark, PARAMS_CSV.folder(input_dir), output_root),
    )
    return build_marts(spark, output_root, period=period)


def validate_postings(lines: DataFrame, output_root: str) -> DataFrame:
    """Write the valid postings from a line table; quarantine and return the invalid lines."""
    spark = lines.sparkSession
    is_rejected = col("reason").isNotNull()
    validation_df = check_posting_lines(lines)
    scratch_table = ScratchTable(
        validation_df.withColumn("line_text", when(is_rejected, col("line_text"))),
        "checked",
    )
    valid_df = with_load_timestamp(
        scratch_table.rows.where(~is_rejected).select(*POSTING_COLUMNS)
    )
    invalid_df = scratch_table.rows.where(is_rejected).select(*QUARANTINE.columns)
    run_concurrently(
        spark,
        partial(POSTINGS.write, valid_df, output_root),
        partial(QUARANTINE.write, invalid_df, output_root),
    )
    scratch_table.drop()
    return QUARANTINE.read(spark, output_root)


def merge_clients(
    extract: DataFrame, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Upsert a client extract into the client table by ID and return the merged rows.

    The extract's last record for an ID replaces the entire existing row; no rows are deleted. Each
    returned row has an ``outcome``: ``kept``, ``inserted`` or ``updated``.

    The result is staged in ``CLIENT_MERGE`` before the table is overwritten. If the overwrite is
    interrupted, the next run recovers from the staged copy, so an in-place merge loses no data.

    Args:
        extract: Client rows with their ``POSITION`` in the delivery.
        output_root: Destination for the merged table; defaults to overwriting it in place.
    """
    spark = extract.sparkSession
    output_root = output_root or input_root
    _apply_pending_client_merge(spark, input_root)
    merged_df = merge_by_key(CLIENTS.read(spark, input_root), extract, "client_id")
    parquet.write_unpartitioned(merged_df, CLIENT_MERGE.path(output_root))
    files.touch(spark, files.join(CLIENT_MERGE.path(output_root), "_COMPLETE"))
    _apply_pending_client_merge(spark, output_root)
    return CLIENT_MERGE.read(spark, output_root)


def merge_by_key(target_df: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """Upsert the extract's last record per key into ``target_df``, adding an ``outcome`` column."""

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*target_df.columns).alias(alias))

    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    return (
        to_keyed_struct(target_df, "old")
        .join(to_keyed_struct(last_per_key(extract, key, POSITION), "new"), key, "full")
        .select(coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select("merged.*", "outcome")
    )


def _apply_pending_client_merge(spark: SparkSession, root: str) -> None:
    """Overwrite the client table with the staged merge if it is complete but not yet applied."""
    complete_marker = files.join(CLIENT_MERGE.path(root), "_COMPLETE")
    applied_marker = files.join(CLIENT_MERGE.path(root), "_APPLIED")
    if files.exists(spark, complete_marker) and not files.exists(spark, applied_marker):
        CLIENTS.write(CLIENT_MERGE.read(spark, root).drop("outcome"), root)
        files.touch(spark, applied_marker)

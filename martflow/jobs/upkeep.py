"""Incremental updates to the bank tables and marts from new CSV deliveries.

A delivery is identified by a checksum of its file names and lines. It is applied exactly once,
regardless of its location or job reruns. New files in a reused directory count as a new delivery.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from martflow.jobs.bank_ingest import merge_by_key, with_load_timestamp
from martflow.jobs.build import rebuild_days
from martflow.operators.lookup import join_unskewed, lookup
from martflow.periods import date_in
from martflow.plans.ledger import Ledger, explode_sides
from martflow.plans.rules import COUNTERPARTY_RULES, MartRules
from martflow.runtime import files, workspace
from martflow.runtime.journal import Journal
from martflow.runtime.parallel import run_concurrently
from martflow.sources import appends, parquet
from martflow.sources.delimited import ACCOUNT_CSV, CLIENT_CSV, POSTING_CSV, CsvLayout
from martflow.sources.tables import ACCOUNTS, CLIENTS, MARTS, PARAMS, POSTINGS, Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

_KEYED_DATASETS = (
    (CLIENT_CSV, CLIENTS, "client_id"),
    (ACCOUNT_CSV, ACCOUNTS, "account_id"),
)
_STALE_DAYS = Table("stale_days", {"date_op": "date"})


def append_postings(
    spark: SparkSession, root: str, delivery_dir: str, loaded_at: datetime | None = None
) -> bool:
    """Append a delivery's postings with a load timestamp; return False if already loaded."""
    postings = with_load_timestamp(
        POSTING_CSV.read(spark, POSTING_CSV.folder(delivery_dir)), loaded_at
    )
    checksum = _delivery_checksum(spark, delivery_dir, [POSTING_CSV])
    skip_shuffle = parquet.should_skip_shuffle(postings, POSTINGS.partition_key)
    return appends.append_once(postings, POSTINGS, root, checksum, skip_shuffle)


def apply_delivery(
    spark: SparkSession,
    root: str,
    delivery_dir: str,
    loaded_at: datetime | None = None,
    rules: MartRules = COUNTERPARTY_RULES,
) -> list[date]:
    """Upsert a delivery's clients and accounts, append its postings, and refresh the marts.

    Any of the three datasets may be absent. Rebuilds and returns only the days with new postings,
    or with postings for a new or changed account or client. If interrupted, rerun the job on the
    same delivery.
    """
    for table in (POSTINGS, *MARTS):
        parquet.validate_partition_layout(spark, table.path(root), table.partition_key)
    layouts = (CLIENT_CSV, ACCOUNT_CSV, POSTING_CSV)
    delivered_layouts = [
        layout for layout in layouts if files.exists(spark, layout.folder(delivery_dir))
    ]
    if not delivered_layouts:
        raise ValueError(f"{delivery_dir} holds no clients, accounts or postings")
    rebuilt_days: set[date] = set()

    def merge_dataset(
        staging_dir: str, layout: CsvLayout, table: Table, key: str
    ) -> None:
        df = table.read(spark, root)
        if layout in delivered_layouts:
            extract = layout.read_with_position(spark, layout.folder(delivery_dir))
            df = merge_by_key(df, extract, key)
        else:
            df = df.withColumn("outcome", lit("kept"))
        parquet.write_unpartitioned(df, table.path(staging_dir))

    def stage(staging_dir: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(merge_dataset, staging_dir, *dataset)
                for dataset in _KEYED_DATASETS
            ),
        )
        new_days: list[date] = []
        if POSTING_CSV in delivered_layouts:
            append_postings(spark, root, delivery_dir, loaded_at)
            postings = POSTING_CSV.read(spark, POSTING_CSV.folder(delivery_dir))
            new_days = [
                day
                for (day,) in postings.select("date_op").dropna().distinct().collect()
            ]
        # Days with new postings are always rebuilt, so scan only the remaining days.
        remaining_postings = POSTINGS.read(spark, root).where(
            f"NOT {date_in('date_op', new_days)}"
        )
        new_days_df = spark.range(1).select(explode(lit(new_days).cast("array<date>")))
        stale_days_df = _find_affected_dates(remaining_postings, staging_dir).union(
            new_days_df
        )
        _STALE_DAYS.write(stale_days_df.dropna().distinct(), staging_dir)

    def overwrite_if_changed(staging_dir: str, table: Table) -> None:
        if not _read_changed_rows(spark, staging_dir, table).isEmpty():
            table.write(table.read(spark, staging_dir), root)

    def publish(_: str, staging_dir: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(overwrite_if_changed, staging_dir, table)
                for _, table, _ in _KEYED_DATASETS
            ),
        )
        stale_days = sorted(
            day for (day,) in _STALE_DAYS.read(spark, staging_dir).collect()
        )
        if stale_days:
            rebuild_days(
                Ledger.read(spark, root),
                PARAMS.read(spark, root),
                root,
                stale_days,
                rules,
            )
        rebuilt_days.update(stale_days)

    journal = Journal(spark, files.join(POSTINGS.path(root), "_deliveries"), publish)
    with workspace.scope():
        journal.apply(_delivery_checksum(spark, delivery_dir, delivered_layouts), stage)
    log.info("rebuilt %d days of the marts in %s", len(rebuilt_days), root)
    return sorted(rebuilt_days)


def compact_postings(
    spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files left by deliveries in the postings table, without changing data."""
    compacted_dirs = appends.compact(spark, POSTINGS, root, rows_per_file)
    log.info("compacted %d days of the postings in %s", len(compacted_dirs), root)


def _delivery_checksum(
    spark: SparkSession, delivery_dir: str, layouts: list[CsvLayout]
) -> str:
    """Compute a checksum over the file names and lines of the given datasets."""
    lines = spark.read.text(
        [layout.folder(delivery_dir) for layout in layouts], recursiveFileLookup=True
    )
    checksum_expr = "sum(CAST(xxhash64(_metadata.file_name, value) AS decimal(20, 0)))"
    line_count, hash_sum = lines.selectExpr("count(*)", checksum_expr).first()
    return f"{line_count}x{int(hash_sum or 0) % 2**64:016x}"


def _read_changed_rows(
    spark: SparkSession, staging_dir: str, table: Table
) -> DataFrame:
    merged_df = spark.read.schema(f"{table.schema}, outcome string").parquet(
        table.path(staging_dir)
    )
    return merged_df.where("outcome != 'kept'")


def _find_affected_dates(postings: DataFrame, staging_dir: str) -> DataFrame:
    """Return the dates of postings whose account or client was inserted or updated."""
    spark = postings.sparkSession
    changed_clients = _read_changed_rows(spark, staging_dir, CLIENTS).select(
        "client_id"
    )
    client_accounts = lookup(
        ACCOUNTS.read(spark, staging_dir), changed_clients, "client_id", "left_semi"
    )
    affected_accounts = _read_changed_rows(spark, staging_dir, ACCOUNTS).select(
        "account_id"
    )
    affected_accounts = workspace.materialize(
        affected_accounts.union(client_accounts.select("account_id")), "changed"
    )
    if affected_accounts.isEmpty():
        return postings.select("date_op").limit(0)
    account_days = explode_sides(postings).select("account_id", "date_op").distinct()
    return join_unskewed(account_days, affected_accounts, "account_id", "inner").select(
        "date_op"
    )

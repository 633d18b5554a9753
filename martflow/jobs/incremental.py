"""Tables updated incrementally from numbered deliveries.

Rounded values cannot be accumulated exactly, so each table keeps an unrounded *snapshot* in its
directory. A delivery is merged with the affected snapshot partitions, and a journal then overwrites
those partitions in both the snapshot and the table. Cost depends only on the affected partitions,
not on the number of earlier deliveries, and a merge is safe to retry at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from martflow.functions.expressions import named_columns
from martflow.functions.money import MONEY
from martflow.plans import marts
from martflow.plans.ledger import Ledger
from martflow.runtime import files, workspace
from martflow.runtime.journal import Journal
from martflow.runtime.parallel import run_concurrently
from martflow.sources import parquet
from martflow.sources.tables import Table


@dataclass(frozen=True)
class IncrementalTable:
    """A partitioned table and the logic for merging deliveries into it.

    Attributes:
        merge: Combines snapshot rows and changes, which share a schema, into new snapshot rows.
            All rows include ``first_delivery`` and ``last_delivery`` numbers.
        present: Converts snapshot rows to output table rows.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda snapshot: snapshot

    def open(self, spark: SparkSession, root: str) -> None:
        """Create the table if needed. Raise if another job populated it, to avoid data loss."""
        path = self.table.path(root)
        if files.exists(spark, self._snapshot(root)):
            return
        if files.first_data_file(spark, path):
            raise ValueError(
                f"{path} was not built from deliveries; merge into another folder"
            )
        files.make_folder(spark, self._snapshot(root))

    def apply(
        self, spark: SparkSession, root: str, changes: DataFrame, delivery: int
    ) -> None:
        """Merge a delivery's changes into the table under ``root``, unless already applied."""
        self.open(spark, root)
        journal_dir = files.join(self.table.path(root), parquet.HISTORY)
        journal = Journal(
            spark,
            journal_dir,
            lambda _, staging_dir: self._publish(spark, root, staging_dir),
        )
        delivery_cols = named_columns(
            first_delivery=f"{delivery}L", last_delivery=f"{delivery}L"
        )
        with workspace.scope():
            # Materialize replayed batches too: a stream commits state only if the batch is computed.
            versioned_changes = workspace.materialize(
                changes.select("*", *delivery_cols), "changes"
            )
            journal.apply(str(delivery), partial(self._stage, root, versioned_changes))

    def _stage(self, root: str, changes: DataFrame, staging_dir: str) -> None:
        spark = changes.sparkSession
        key = self.table.partition_key
        snapshot_dir = self._snapshot(root)
        partition_values = changes.selectExpr(f"string({key})").distinct().collect()
        partition_dirs = (
            files.join(snapshot_dir, parquet.partition_folder(key, value))
            for (value,) in partition_values
        )
        existing_dirs = [path for path in partition_dirs if files.exists(spark, path)]
        if existing_dirs:
            snapshot_df = spark.read.load(
                existing_dirs, "parquet", changes.schema, basePath=snapshot_dir
            )
            changes = changes.unionByName(snapshot_df)
        parquet.write_unpartitioned(self.merge(changes), staging_dir)

    def _publish(self, spark: SparkSession, root: str, staging_dir: str) -> None:
        merged_df = spark.read.parquet(staging_dir)
        key = self.table.partition_key
        output_df = self.present(merged_df).selectExpr(*self.table.columns)
        run_concurrently(
            spark,
            partial(parquet.overwrite_partitions, merged_df, self._snapshot(root), key),
            partial(
                parquet.overwrite_partitions, output_df, self.table.path(root), key
            ),
        )

    def _snapshot(self, root: str) -> str:
        return files.join(self.table.path(root), parquet.HISTORY, "snapshot")


def add_up(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures by account and day, without rounding."""
    totals = named_columns(
        **{name: f"sum({name})" for name in measures},
        first_delivery="min(first_delivery)",
        last_delivery="max(last_delivery)",
    )
    return df.groupBy(*marts.ACCOUNT_DAY_KEYS).agg(*totals)


def newest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row from the latest delivery for each key, for last-write-wins merges."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, "last_delivery").alias("latest"))
    return latest_df.select(*keys, "latest.*")


ACCOUNT_DAY_TOTALS = Table(
    "account_day_totals",
    {
        "account_id": "bigint",
        "client_id": "bigint",
        "payment_amt": MONEY,
        "enrollement_amt": MONEY,
        "first_delivery": "bigint",
        "last_delivery": "bigint",
        "cutoff_dt": "date",
    },
    partition_key="cutoff_dt",
)


def merge_delivery(ledger: Ledger, root: str, delivery: int) -> None:
    """Add a ledger's postings to the stored account-day totals, without reading earlier postings.

    Args:
        delivery: Sequence number identifying these postings; later deliveries have higher numbers.
    """
    merge_fn = partial(add_up, measures=marts.TURNOVER_MEASURES)
    totals_table = IncrementalTable(ACCOUNT_DAY_TOTALS, merge_fn, marts.rounded)
    changes = marts.aggregate_turnover(ledger.narrowed())
    totals_table.apply(changes.sparkSession, root, changes, delivery)


def read_totals_with_outcome(
    spark: SparkSession, root: str, delivery: int
) -> DataFrame:
    """Read the totals with the latest delivery's ``outcome``: kept, inserted or updated."""
    outcome = (
        when(col("first_delivery") == delivery, "inserted")
        .when(col("last_delivery") == delivery, "updated")
        .otherwise("kept")
    )
    return ACCOUNT_DAY_TOTALS.read(spark, root).withColumn("outcome", outcome)

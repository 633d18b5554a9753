"""Size estimates for choosing physical execution strategies without triggering a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

MIB = 1024 * 1024

# Input size that one task can process in a few seconds.
TASK_BYTES = 16 * MIB
# Inputs up to this size take less time to process than to shuffle.
TINY_BYTES = MIB // 2
SIDE_TABLE_BYTES = 16 * MIB
# Number of rows one task can sort in memory, at a few hundred bytes per row.
ROWS_PER_TASK = 1_000_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files and local relations.

    This is an upper bound on its size as long as the plan only filters, aggregates or joins on
    keys. Spark's own estimate multiplies the sides of a join, which greatly overestimates joined
    dimensions. A source of unknown size counts as the maximum possible size.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without copying their names out of the JVM."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame, side_table: bool = False) -> bool:
    """Whether a frame's input is within ``spark.sql.autoBroadcastJoinThreshold``.

    A *side table*, such as rates, zones or masks, does not grow with the facts. It is allowed
    ``SIDE_TABLE_BYTES`` under any threshold, because shuffling all facts by a handful of keys is
    never the better plan.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= (
        max(threshold, SIDE_TABLE_BYTES) if side_table else threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` bytes: at least one per core unless the input is small."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / TINY_BYTES)
    )
    return max(1, usable_cores, math.ceil(size / TASK_BYTES))


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to sort wide rows without spilling, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input has too few splits.

    Input that is large enough to keep the cores busy is not shuffled. If ``keys`` are given, a
    downstream aggregation on them reuses the shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and TINY_BYTES < input_bytes(df) <= TASK_BYTES:
        return df.repartition(cores, *keys)
    return df


def single_partition_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if input_bytes(df) <= TINY_BYTES else df

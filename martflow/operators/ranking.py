"""Top-N selection, deduplication and row numbering without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from martflow.operators.lookup import lookup
from martflow.runtime.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit on both sides of the shuffle, so even a huge group shuffles only
    ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return all rows with the latest time for their key, dropping rows with a null key or time.

    Any number of rows may tie, so this joins to the maximum instead of ranking in a window.
    """
    valid_df = df.dropna(subset=[key, time_col])
    latest_times = valid_df.groupBy(key).agg(F.max(time_col).alias(time_col))
    return lookup(valid_df, latest_times, [key, time_col], "left_semi")


def last_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``.

    Rows with a null key are dropped, and ``order_col`` is omitted from the result.
    """
    record = struct(*(name for name in df.columns if name != order_col))
    valid_df = df.where(col(key).isNotNull())
    return (
        valid_df.groupBy(key)
        .agg(max_by(record, order_col).alias("last"))
        .select("last.*")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort globally and prepend a consecutive, 1-based row number column.

    Each range partition is numbered by its own task, starting from an offset; only one count per
    partition is collected. The output partitions are in sort order.
    """
    sorted_df = checkpoint(df.orderBy(*order_by))
    row_counts = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    offset = lit(list(offsets)).cast("array<bigint>")[spark_partition_id()]
    row_number = offset + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.select(row_number.alias(output_col), "*")

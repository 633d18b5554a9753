"""Parquet writers for each file layout, plus schema and partition checks for existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from martflow.periods import date_in
from martflow.runtime import files
from martflow.runtime.sizing import TASK_BYTES, input_bytes

# Subdirectory that marks a table as maintained incrementally from numbered batches.
HISTORY = "_history"
# Column that ``overwrite_partitions_in_chunks`` uses to group a partition's rows into files.
CHUNK_COLUMN = "_piece"
# Up to this many partitions, writing a large table without a shuffle still avoids small files.
MAX_UNSHUFFLED_PARTITIONS = 100


def write_unpartitioned(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table."""
    _overwrite_writer(df).parquet(path)


def write_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a table partitioned by ``key``, clustering rows to produce well-sized files."""
    _overwrite_writer(_cluster_by_partition(df, key)).partitionBy(key).parquet(path)


def write_unshuffled(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a table without a shuffle; each task writes a file per partition value it holds."""
    _overwrite_writer(df).partitionBy(key).parquet(path)


def should_skip_shuffle(df: DataFrame, key: str) -> bool:
    """Return whether the input is large and has few enough distinct keys to write unshuffled.

    This scans the key column of a large input, so call it on stored data, not an expensive plan.
    """
    return (
        _is_large(df) and df.select(key).distinct().count() <= MAX_UNSHUFFLED_PARTITIONS
    )


def write_file_per_partition(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a partitioned table with exactly one file per partition.

    A single task writes each partition, so use this only when consumers require the layout.
    """
    _overwrite_writer(df.repartition(key)).option("maxRecordsPerFile", 0).partitionBy(
        key
    ).parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Overwrite a table with exactly one file.

    The rows are computed in parallel but written by a single task, so use this only when consumers
    require the layout.
    """
    _overwrite_writer(df.repartition(1)).option("maxRecordsPerFile", 0).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged."""
    _overwrite_writer(_cluster_by_partition(df, *keys), "dynamic").partitionBy(
        *keys
    ).parquet(path)


def overwrite_partitions_in_chunks(
    df: DataFrame, path: str, key: str, rows_per_file: int
) -> None:
    """Overwrite each partition in ``df`` with files of ``rows_per_file`` rows plus a remainder."""
    writer = _overwrite_writer(
        df.repartition(key, CHUNK_COLUMN).drop(CHUNK_COLUMN), "dynamic"
    )
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy(key).parquet(path)


def replace_dates(df: DataFrame, path: str, key: str, dates: Sequence[date]) -> None:
    """Overwrite the given date partitions with the matching rows of ``df``.

    Unlike a plain dynamic overwrite, this also empties the partition of a date that has no rows.
    """
    spark = df.sparkSession
    validate_partition_layout(spark, path, key)
    file_glob = f"{key}={{{','.join(map(str, dates))}}}/*.parquet"
    old_files = set(files.find(spark, path, file_glob))
    filtered = df.where(date_in(key, dates))
    # Skip the shuffle for a single date, or for a limited number of dates in a large table.
    if len(dates) > (MAX_UNSHUFFLED_PARTITIONS if _is_large(df) else 1):
        filtered = _cluster_by_partition(filtered, key)
    _overwrite_writer(filtered, "dynamic").partitionBy(key).parquet(path)
    # File names are unique per write, so a remaining old file means its partition got no new rows.
    stale_files = (
        old_files.intersection(files.find(spark, path, file_glob)) if old_files else ()
    )
    for partition_dir in {name.partition("/")[0] for name in stale_files}:
        write_unpartitioned(df.drop(key).limit(0), files.join(path, partition_dir))


def validate_partition_layout(spark: SparkSession, path: str, key: str | None) -> None:
    """Raise ``ValueError`` if overwriting individual partitions would corrupt the table."""
    if files.find(spark, path, f"{{_spark_metadata,{HISTORY}}}"):
        raise ValueError(f"{path} belongs to a stream; replace all of it")
    sample_file = files.first_data_file(spark, path)
    if sample_file and _partition_keys(spark, path, sample_file) != (
        [key] if key else []
    ):
        raise ValueError(
            f"{path} is unpartitioned or has other partitions; replace all of it"
        )


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return one data file's column names and partition keys, or None if the table has no files.

    Unlike Spark's schema inference, this does not trigger a job.
    """
    sample_file = files.first_data_file(spark, path)
    if sample_file is None:
        return None
    hadoop = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = files.resolve(spark, sample_file)[1]
    conf = spark._jsc.hadoopConfiguration()
    reader = hadoop.ParquetFileReader.open(
        hadoop.util.HadoopInputFile.fromPath(hadoop_path, conf)
    )
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        names = [fields.get(i).getName() for i in range(fields.size())]
    finally:
        reader.close()
    return names + _partition_keys(spark, path, sample_file)


def partition_folder(key: str, value: str | None) -> str:
    """Return the Hive-style partition directory name for a date, number or null value."""
    return f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _partition_keys(spark: SparkSession, path: str, data_file: str) -> list[str]:
    segments = data_file.removeprefix(files.qualify_path(spark, path)).split("/")[:-1]
    return [segment.partition("=")[0] for segment in segments if "=" in segment]


def _overwrite_writer(df: DataFrame, partition_mode: str = "static") -> DataFrameWriter:
    """Return an overwrite-mode writer that uses Zstandard unless the session configures a codec.

    Decimals skip dictionary encoding: their many zeros make Parquet pick it, which enlarges files.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    decimal_columns = (name for name, dtype in df.dtypes if dtype.startswith("decimal"))
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in decimal_columns
    }
    writer = df.write.mode("overwrite").options(**encoding_options)
    return writer.options(partitionOverwriteMode=partition_mode, compression=codec)


def _is_large(df: DataFrame) -> bool:
    return input_bytes(df) > TASK_BYTES


def _cluster_by_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by partition key so that each task does not write to every partition.

    A rebalance splits a large partition across many tasks. For a small table it would leave one
    task writing hundreds of files sequentially, so those are repartitioned over all cores instead.
    """
    if not _is_large(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
    return df.hint("rebalance", *keys)

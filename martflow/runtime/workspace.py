"""Materialization of intermediate results in the cluster's shared storage.

No data that a later stage needs is stored only on an executor, so jobs tolerate executor loss.
Each Spark application creates its own directory under ``spark.checkpoint.dir``. Cleanup deletes
only the files it wrote, when the enclosing ``scope`` exits or otherwise when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martflow.runtime import files

# Maximum rows that ``materialize_aggregate`` inlines in the query plan instead of writing a table.
SETTLED_ROWS = 100_000

_application_folders: dict[tuple[str, str], str] = {}
_scoped_paths: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="martflow-")).as_uri()
    _register_exit_cleanup(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's workspace directory."""
    app_key = (spark.sparkContext.applicationId, shared_root(spark))
    if app_key not in _application_folders:
        app_dir = files.join(app_key[1], f"martflow-{uuid.uuid4().hex}")
        files.make_folder(spark, app_dir)
        _register_exit_cleanup(spark, app_dir)
        _application_folders[app_key] = app_dir
    return files.join(_application_folders[app_key], f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints this thread created within the block."""
    cleanup_paths: list = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for fs, hadoop_path in cleanup_paths:
            fs.delete(hadoop_path, True)


class ScratchTable:
    """A materialized DataFrame that an iterative job can drop once the next step is written."""

    def __init__(self, df: DataFrame, label: str) -> None:
        self._spark = df.sparkSession
        self._path = new_path(self._spark, label)
        _register_scope_cleanup(self._spark, self._path)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete this table's files; ``rows`` cannot be read afterwards."""
        fs, hadoop_path = files.resolve(self._spark, self._path)
        fs.delete(hadoop_path, True)


class StepTable:
    """The results of an iterative job, partitioned by step. All steps share one schema."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._path = new_path(spark, label)
        self._reader = spark.read
        self._steps = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Write the next step's rows and return them with their lineage truncated."""
        step_path = files.join(self._path, f"step={self._steps}")
        df.write.parquet(step_path)
        self._steps += 1
        return self._reader.schema(df.schema).parquet(step_path)

    @property
    def rows(self) -> DataFrame:
        """The rows of all steps written so far, with a zero-based ``step`` column."""
        return self._reader.parquet(self._path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table. The result has truncated lineage and a known size."""
    return ScratchTable(df, label).rows


def materialize_aggregate(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but collect small aggregates to the driver instead of writing files."""
    arrow_table = df.limit(SETTLED_ROWS + 1).toArrow()
    if arrow_table.num_rows > SETTLED_ROWS:
        return materialize(df, label)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within each partition."""
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    checkpointed = df.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _register_scope_cleanup(spark, checkpoint_path)
    _register_exit_cleanup(spark, checkpoint_path)
    return checkpointed


def _register_scope_cleanup(spark: SparkSession, owned_path: str) -> None:
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(files.resolve(spark, owned_path))


def _register_exit_cleanup(spark: SparkSession, owned_path: str) -> None:
    fs, hadoop_path = files.resolve(spark, owned_path)
    fs.deleteOnExit(hadoop_path)

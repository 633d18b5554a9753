"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def join(root: str, *parts: str) -> str:
    """Join path segments onto ``root``, which may be a local path or a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports input files."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so a partial write is impossible."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to an unused path on the same file system."""
    (fs, src_path), (_, dst_path) = resolve(spark, source), resolve(spark, target)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file at or under a path, if any, without a full listing."""
    fs, hadoop_path = resolve(spark, path)

    def search(directory) -> str | None:
        for status in fs.listStatus(directory):
            entry = status.getPath()
            if not entry.getName().startswith(("_", ".")):
                if data_file := entry.toString() if status.isFile() else search(entry):
                    return data_file
        return None

    return search(hadoop_path) if fs.exists(hadoop_path) else None


def file_stream_options(files_per_batch: int) -> dict[str, int | str]:
    """Return file stream options, overriding Spark's default of skipping week-old files."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "365000d"}


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths under ``root`` matching a glob pattern, sorted and relative to ``root``."""
    fs, glob_path = resolve(spark, join(root, pattern))
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def source_path() -> Column:
    """Return a column with the URL-decoded path of each row's source file."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))

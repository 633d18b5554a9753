"""CSV schema inference based on a full scan of each column.

Spark's built-in inference reads a 20-digit account number as a decimal, dropping its leading
zeros, and leaves ``12,5`` as a string. Here the former stays a string and the latter is a decimal.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from martflow.functions.expressions import named_columns, text_literal
from martflow.functions.fields import looks_like, parse_field, split_fields, unquote
from martflow.runtime import files
from martflow.runtime.sizing import ensure_parallelism
from martflow.sources.delimited import blank_records, csv_options

log = logging.getLogger(__name__)

_INTEGER = r"-?\d{1,18}"
_DECIMAL = _INTEGER + r"(?:[.,]\d+)?"
_MAX_SCALE = 20


def inferred_type_sql(field: str, min_ratio: float = 1.0) -> str:
    """Return SQL picking the first of bigint, decimal and date to fit ``min_ratio`` of the values.

    Falls back to string if no type fits or the group has no values. Bigint is never chosen if it
    would lose a value that decimal preserves.
    """
    non_empty = f"count_if({field} != '')"
    integers = f"count_if({looks_like(field, _INTEGER)})"
    decimals = f"count_if({looks_like(field, _DECIMAL)})"
    dates = f"count({parse_field(field, 'date')})"
    return f"""CASE
        WHEN {non_empty} = 0 THEN 'string'
        WHEN {integers} >= {non_empty} * {min_ratio} AND {integers} = {decimals} THEN 'bigint'
        WHEN {decimals} >= {non_empty} * {min_ratio} THEN 'decimal'
        WHEN {dates} >= {non_empty} * {min_ratio} THEN 'date'
        ELSE 'string'
    END"""


def infer_schemas(
    lines: DataFrame, separator: str, separator_overrides: Mapping[str, str]
) -> DataFrame:
    """Return the name, type and non-empty count of each dataset's columns, given its raw lines.

    Names come from the header of the dataset's first file. A type must fit every value in all files.

    Args:
        separator_overrides: Separators by dataset, for those that do not use ``separator``.
    """
    fields = split_fields("line_text", separator)
    for dataset, dataset_separator in separator_overrides.items():
        dataset_fields = split_fields("line_text", dataset_separator)
        fields = f"if(dataset = {text_literal(dataset)}, {dataset_fields}, {fields})"

    def explode_fields(df: DataFrame, name: str) -> DataFrame:
        exploded = df.selectExpr("dataset", f"posexplode({fields})")
        return exploded.selectExpr(
            "dataset", "pos + 1 AS column_no", f"{unquote('col')} AS {name}"
        )

    first_header = min_by("line_text", "file_name").alias("line_text")
    names = explode_fields(
        lines.where("line_no = 1").groupBy("dataset").agg(first_header), "column_name"
    )
    types = (
        explode_fields(ensure_parallelism(lines.where("line_no != 1")), "field")
        .groupBy("dataset", "column_no")
        .agg(
            *named_columns(
                inferred_type=inferred_type_sql("field"),
                filled_count="count_if(field != '')",
            )
        )
    )
    schemas = names.join(types, ["dataset", "column_no"], "left")
    return schemas.fillna({"inferred_type": "string", "filled_count": 0})


def read_inferred(
    spark: SparkSession,
    path: str,
    separator: str,
    type_overrides: Mapping[str, str] | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Read CSV files, converting header names to snake case and inferring column types.

    Args:
        type_overrides: Explicit types by snake-case column name, such as ``string`` for codes.
            A non-string override that differs from the inferred type logs a warning, and values
            that cannot be parsed become null. If there are no files, this defines the schema.
        tolerance: The fraction of a column's values allowed to mismatch its type and become null.
    """
    type_overrides = dict(type_overrides or {})
    if (
        type_overrides
        and files.exists(spark, path)
        and not files.first_data_file(spark, path)
    ):
        null_exprs = {
            name: f"CAST(NULL AS {dtype})" for name, dtype in type_overrides.items()
        }
        return spark.range(0).select(*named_columns(**null_exprs))
    raw = spark.read.options(**csv_options(separator)).csv(path)
    names = [to_snake_case(name) for name in raw.columns]
    if missing := [name for name in type_overrides if name not in names]:
        raise ValueError(f"the header of {path} has no column {', '.join(missing)}")
    raw = raw.toDF(*names).union(blank_records(spark, path, names))

    type_exprs = {name: _sql_type(f"`{name}`", 1 - tolerance) for name in names}
    inferred = raw.agg(*named_columns(**type_exprs)).first().asDict()
    for name, dtype in type_overrides.items():
        if dtype not in (inferred[name], "string"):
            log.warning(
                "%s looks like %s but is read as %s", name, inferred[name], dtype
            )
    types = inferred | type_overrides
    return raw.select(
        *named_columns(
            **{name: parse_field(f"`{name}`", types[name]) for name in names}
        )
    )


def to_snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PULocationID`` to ``pu_location_id``."""
    spaced = re.sub(r"(?<=[a-z\d])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", name)
    return re.sub(r"\W+", "_", spaced.strip()).lower()


def _sql_type(field: str, min_ratio: float) -> str:
    """Return SQL inferring a column's full type. Decimals beyond ``_MAX_SCALE`` stay strings."""
    scale = rf"max(length(regexp_extract({field}, r'[.,](\d+)\z')))"
    decimal_type = (
        f"if({scale} <= {_MAX_SCALE}, 'decimal(38,' || {scale} || ')', 'string')"
    )
    return f"replace({inferred_type_sql(field, min_ratio)}, 'decimal', {decimal_type})"

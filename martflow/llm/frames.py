"""DataFrame helpers for adding result columns without colliding with input column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, make_valid_utf8

from martflow.operators.lookup import HotKeys, lookup

_INPUT_PREFIX = "row_"


def prefix_input_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Prefix each input column with ``row_`` and append an operator's temporary columns."""
    prefixed_names = (_INPUT_PREFIX + name for name in df.columns)
    return df.select("*", *temp_cols.values()).toDF(*prefixed_names, *temp_cols)


def restore_input_columns(
    prefixed_df: DataFrame, results: Column | None = None
) -> DataFrame:
    """Restore the input columns, adding or replacing columns from the ``results`` struct."""
    columns = {
        name.removeprefix(_INPUT_PREFIX): col(f"`{name.replace('`', '``')}`")
        for name in prefixed_df.columns
        if name.startswith(_INPUT_PREFIX)
    }
    if results is not None:
        # The generator blocks predicate pushdown, so a later filter cannot recompute the results.
        prefixed_df = prefixed_df.withColumn("results", explode(array(results)))
        result_names = prefixed_df.schema["results"].dataType.names
        columns = {
            key.lower() if key.lower() in result_names else key: columns[key]
            for key in columns
        }
        columns |= {name: col("results")[name] for name in result_names}
    return prefixed_df.select(*columns.values()).toDF(*columns)


def join_null_safe(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Join at most one lookup row to each row on null-safe keys, salting a skewed first key."""
    return lookup(df, lookup_df, keys, null_is_key=True, hot_keys=HotKeys(df, keys[:1]))


def empty_dataframe(spark: SparkSession, **column_types: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (
        lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return spark.range(0).select(*columns).limit(0)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")

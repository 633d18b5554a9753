"""As-of (point-in-time) join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.operators.lookup import lookup


def join_asof(
    facts: DataFrame,
    series: DataFrame,
    join_key: str,
    time_col: str,
    valid_from_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the ``series`` row that was in effect at the fact's time.

    ``series`` has one row per ``join_key`` and ``valid_from_col``, valid until the next row. Only
    the series is windowed, into non-overlapping intervals, so each fact matches at most one row and
    is never duplicated, ranked or sorted. ``facts`` may be a streaming DataFrame.

    Args:
        join_key: The column that identifies the series, present on both sides.
        time_col: The date or timestamp column of ``facts``.
        valid_from_col: The date or timestamp column from which a ``series`` row is valid.
        how: ``inner`` drops unmatched facts, ``left`` keeps them.
    """
    valid_to_expr = f"lead({valid_from_col}) OVER (PARTITION BY {join_key} ORDER BY {valid_from_col})"
    intervals = series.selectExpr("*", f"{valid_to_expr} AS _until")
    range_condition = (
        f"{time_col} >= {valid_from_col} AND (_until IS NULL OR {time_col} < _until)"
    )
    return lookup(
        facts, intervals, join_key, how, where=range_condition, side_table=True
    ).drop("_until")

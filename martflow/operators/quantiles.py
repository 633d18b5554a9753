"""Global and per-group quantiles of a column, and quantile-based trimming.

The quantile at fraction ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n)``.
Nulls, NaN and infinite values are ignored.

Spark's exact percentile holds a whole group in one task's memory. ``exact_quantiles`` instead
builds a histogram, finds the bucket that contains the target rank (the *bracket*), and repeats
within it until the value is known. Every pass is a scan with a map-side aggregate, and the number
of buckets per group is bounded regardless of group size or ties. It typically takes two passes for
up to millions of rows per group, and three for much larger groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from martflow.functions.expressions import named_columns
from martflow.functions.numbers import finite_or_null
from martflow.operators.lookup import lookup
from martflow.runtime.sizing import single_partition_if_tiny
from martflow.runtime.workspace import materialize_aggregate

OUTER_DECILES = {"low_bound": Fraction(1, 10), "high_bound": Fraction(9, 10)}

# Equal-width buckets per bracket. A bracket with at most this many rows gets one bucket per value.
BRACKET_PARTS = 65_536

# The value range is unknown on the first pass, so its buckets are logarithmic.
_LOG_BUCKET = "floor(signum(value) * log1p(abs(value)) * 64)"
# Gives a rank error of 0.1%, well within the 1% that the reports guarantee.
_SKETCH_ACCURACY = 1_000


def approx_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, Fraction],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each group's exact ``value_count`` and an approximate quantile per named fraction.

    Runs in a single pass. Every estimate is a value from the group, within 1% of the target rank.
    """
    percentiles = percentile_approx(
        "value", [float(p) for p in fractions.values()], _SKETCH_ACCURACY
    )
    estimates = {name: f"found[{n}]" for n, name in enumerate(fractions)}
    return (
        _non_null_values(df, column, keys)
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), percentiles.alias("found"))
        .select(*keys, "value_count", *named_columns(**estimates))
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, Fraction],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the named exact quantiles for each group that has values. Null keys form a group."""
    values = _non_null_values(df, column, keys)
    quantile_keys = [*keys, "quantile"]
    targets = [
        f"('{name}', {p.numerator}, {p.denominator})" for name, p in fractions.items()
    ]
    total_count = f"sum(size) OVER (PARTITION BY {', '.join(quantile_keys)})"
    buckets = (
        _histogram(values, keys, _LOG_BUCKET)
        .selectExpr(
            "*", f"inline(array({', '.join(targets)})) AS (quantile, share, whole)"
        )
        .selectExpr(
            "*",
            f"greatest(({total_count} * share + whole - 1) div whole, 1) AS position",
        )
    )
    brackets = _find_quantile_buckets(buckets, quantile_keys)

    linear_bucket = f"floor(try_divide(value - low, high - low) * {BRACKET_PARTS})"
    while not brackets.where("low < high").isEmpty():
        candidates = attach_bounds(values, brackets, keys).where(
            "value BETWEEN low AND high"
        )
        bucket = f"if(size <= {BRACKET_PARTS}, value, {linear_bucket})"
        brackets = _find_quantile_buckets(
            _histogram(candidates, [*quantile_keys, "position"], bucket), quantile_keys
        )

    quantile_exprs = {
        name: f"max(low) FILTER (WHERE quantile = '{name}')" for name in fractions
    }
    return (
        single_partition_if_tiny(brackets)
        .groupBy(*keys)
        .agg(*named_columns(**quantile_exprs))
    )


def attach_bounds(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the bounds of its group, dropping rows whose group has none.

    Without keys, ``bounds`` has one row, or one per quantile, and is read via a scalar subquery.
    """
    if keys:
        return lookup(df, bounds, keys, "inner", null_is_key=True, side_table=True)
    bounds_subquery = (
        single_partition_if_tiny(bounds).selectExpr("collect_list(struct(*))").scalar()
    )
    return df.withColumn("_all", bounds_subquery).selectExpr(
        "* EXCEPT (_all)", "inline_outer(_all)"
    )


def with_outer_deciles(
    df: DataFrame, column: str, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Add ``low_bound`` and ``high_bound``: the first and ninth decile of the row's group."""
    if exact:
        return attach_bounds(df, exact_quantiles(df, column, OUTER_DECILES, keys), keys)
    estimates = approx_quantiles(df, column, OUTER_DECILES, keys).drop("value_count")
    return attach_bounds(df, materialize_aggregate(estimates, "deciles"), keys)


def within_bounds(column: str) -> str:
    """Return a SQL predicate for values strictly between ``low_bound`` and ``high_bound``."""
    return f"({column} > low_bound AND {column} < high_bound)"


def trim_outer_deciles(
    df: DataFrame, column: str, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Drop the bottom and top 10% of each group, including all values equal to either bound."""
    return with_outer_deciles(df, column, keys, exact).where(within_bounds(column))


def _non_null_values(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    value = finite_or_null(f"double({column})")
    return df.selectExpr(*keys, f"{value} AS value").where("value IS NOT NULL")


def _histogram(values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    measures = named_columns(size="count(*)", low="min(value)", high="max(value)")
    return values.groupBy(*keys, *named_columns(bucket=bucket)).agg(*measures)


def _find_quantile_buckets(
    buckets: DataFrame, quantile_keys: Sequence[str]
) -> DataFrame:
    """Return the bucket containing each target quantile, with the target's rank in that bucket.

    A bucket's min and max are known, so a target ranked first or last needs no further pass.
    """
    cumulative_count = (
        f"sum(size) OVER (PARTITION BY {', '.join(quantile_keys)} ORDER BY bucket)"
    )
    brackets = (
        buckets.withColumn("position", expr(f"position - ({cumulative_count} - size)"))
        .where("position BETWEEN 1 AND size")
        .selectExpr(
            *quantile_keys,
            "if(position = size, 1, position) AS position",
            "size",
            "if(position = size, high, low) AS low",
            "if(position = 1, low, high) AS high",
        )
    )
    return materialize_aggregate(brackets, "brackets")

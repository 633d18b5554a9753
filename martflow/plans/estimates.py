"""Approximate ledger statistics using sketches: a single scan, fixed memory and minimal shuffle."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from martflow.functions.expressions import named_columns
from martflow.operators.quantiles import approx_quantiles
from martflow.plans.conversion import convert_asof
from martflow.plans.ledger import SIDE_NAME, explode_sides

_SIZE_QUANTILES = {
    "p10": Fraction(1, 10),
    "p50": Fraction(1, 2),
    "p90": Fraction(9, 10),
}
# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Pre-merge the per-partition sketches in this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def estimate_posting_size_quantiles(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of rouble amounts per day and currency, within 1% rank error."""
    converted = convert_asof(postings, rates)
    quantiles = approx_quantiles(
        converted, "amount_rub", _SIZE_QUANTILES, ["date_op", "currency"]
    )
    return quantiles.withColumnRenamed("value_count", "posting_count")


def estimate_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate the distinct accounts with postings, per day and over a trailing 7-day window.

    Weekly counts use the union of the daily HyperLogLog sketches, so no posting is read twice.
    """
    sketches = (
        f"hll_sketch_agg({column}, {_REGISTER_BITS})"
        for column in ("account_db", "account_cr")
    )
    daily_measures = named_columns(
        postings="count(*)", accounts=f"hll_union({', '.join(sketches)})"
    )
    daily_sketches = (
        postings.where("date_op IS NOT NULL").groupBy("date_op").agg(*daily_measures)
    )
    weekly_measures = named_columns(
        posting_count="max(postings) FILTER (WHERE age = 0)",
        day_accounts="max(hll_sketch_estimate(accounts)) FILTER (WHERE age = 0)",
        week_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*named_columns(date_op="date_add(date_op, age)"))
        .agg(*weekly_measures)
        .where("posting_count IS NOT NULL")
    )


def find_heavy_hitter_accounts(postings: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return accounts in more than ``1 / one_in`` of each side's postings, with estimated counts.

    The frequent-items sketch never undercounts, and at this size it overcounts by less than a third
    of the threshold. No heavy hitter is missed, and no account far below the threshold is reported.
    """
    max_tracked = 10 * one_in
    top_k = f"approx_top_k_estimate(sketch, {2 * one_in})"
    return (
        explode_sides(postings)
        .where("account_id IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("is_debit", "merge_group")
        .agg(
            *named_columns(
                sides="count(*)",
                sketch=f"approx_top_k_accumulate(account_id, {max_tracked})",
            )
        )
        .groupBy("is_debit")
        .agg(
            *named_columns(
                side_total="sum(sides)",
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            )
        )
        .selectExpr(
            SIDE_NAME,
            f"inline({top_k}) AS (account_id, posting_estimate)",
            "side_total",
        )
        .where(f"posting_estimate * {one_in} > side_total")
    )

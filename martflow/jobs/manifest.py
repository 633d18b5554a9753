"""Control totals for stored tables, to accompany their data files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.expressions import named_columns
from martflow.functions.money import WIDE_MONEY, round_to_cents
from martflow.plans.marts import TURNOVER
from martflow.runtime.sizing import input_file_count
from martflow.sources.tables import MARTS, POSTINGS, Table


def summarize_marts(spark: SparkSession, root: str) -> DataFrame:
    """Return file, row and day counts and total turnover per mart, including empty marts."""

    def summarize(mart: Table) -> DataFrame:
        df = mart.read(spark, root)
        totals = named_columns(
            mart=f"'{mart.name}'",
            file_count=f"{input_file_count(df)}L",
            row_count="count(*)",
            day_count="count(DISTINCT cutoff_dt)",
            turnover=_total_turnover(mart),
        )
        return df.select(*totals)

    return reduce(DataFrame.unionByName, map(summarize, MARTS))


def summarize_marts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Return file count, row count and total turnover for each mart and day with data."""

    def summarize(mart: Table) -> DataFrame:
        totals = named_columns(
            file_count="count(DISTINCT _metadata.file_path)",
            row_count="count(*)",
            turnover=_total_turnover(mart),
        )
        grouped_by_day = mart.read(spark, root).groupBy(
            *named_columns(mart=f"'{mart.name}'"), "cutoff_dt"
        )
        return grouped_by_day.agg(*totals)

    return reduce(DataFrame.unionByName, map(summarize, MARTS))


def summarize_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Count files, rows and load dates, and sum amounts and comment lengths, per posting date."""
    totals = named_columns(
        file_count="size(collect_set(_metadata.file_path))::bigint",
        posting_count="count(*)",
        delivery_count="size(collect_set(array(date(loaded_at))))::bigint",
        amount_sum=round_to_cents("sum(amount)", WIDE_MONEY),
        comment_length="coalesce(sum(length(op_comment)), 0)",
    )
    return POSTINGS.read(spark, root).groupBy("date_op").agg(*totals)


def row_turnover(mart: Table) -> str:
    """Return SQL for a mart's per-row turnover."""
    return "total_amt" if "total_amt" in mart.columns else TURNOVER


def _total_turnover(mart: Table) -> str:
    return round_to_cents(f"sum({row_turnover(mart)})", WIDE_MONEY)

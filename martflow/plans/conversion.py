"""Currency conversion of postings to roubles.

A quote is a currency's exchange rate in roubles, effective from its date. Quotes with a null field
are ignored, and if a currency has several quotes on one date, the highest is used. Currency codes
must match exactly, and the rouble needs a quote like any other currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr

from martflow.functions.expressions import named_columns
from martflow.operators.asof import join_asof
from martflow.operators.lookup import lookup
from martflow.runtime.sizing import single_partition_if_tiny


def filter_complete_quotes(rates: DataFrame) -> DataFrame:
    """Return the quotes with a non-null currency, rate and date."""
    return single_partition_if_tiny(
        rates.select("currency", "rate", "rate_date").dropna()
    )


def daily_quotes(rates: DataFrame, **measures: str) -> DataFrame:
    """Return the highest ``rate`` and any additional ``measures`` per currency and quote date."""
    grouped = filter_complete_quotes(rates).groupBy("currency", "rate_date")
    return grouped.agg(*named_columns(rate="max(rate)", **measures))


def join_daily_quote(
    postings: DataFrame, quotes: DataFrame, how: str = "inner"
) -> DataFrame:
    """As-of join each posting to the daily quote in effect on its date."""
    return join_asof(postings, quotes, "currency", "date_op", "rate_date", how)


def convert_asof(
    postings: DataFrame, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``rate``, ``rate_date`` and the unrounded ``amount_rub``, as of each posting's date.

    Postings without a quote are dropped, unless ``how`` is ``left``.
    """
    return _with_rub_amount(join_daily_quote(postings, daily_quotes(rates), how))


def convert_latest(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Like ``convert_asof``, but use each currency's latest rate, even if it postdates the posting."""
    aggregates = named_columns(
        rate="max_by(rate, rate_date)", rate_date="max(rate_date)"
    )
    latest_quotes = daily_quotes(rates).groupBy("currency").agg(*aggregates)
    postings_with_rates = lookup(
        postings, latest_quotes, "currency", "inner", side_table=True
    )
    return _with_rub_amount(postings_with_rates)


def priced_postings(
    postings: DataFrame, rates: DataFrame, latest_rate: bool = False
) -> DataFrame:
    """Convert postings with a date and a quote for rouble totals, treating null amounts as 0."""
    convert = convert_latest if latest_rate else convert_asof
    converted = convert(postings.where("date_op IS NOT NULL"), rates)
    return converted.withColumn("amount_rub", expr("coalesce(amount_rub, 0)"))


def rank_quote_candidates(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each posting to every quote on or before its date, ranked latest first.

    A quote's ``quote_rank`` is one plus the number of later candidates. It is computed from two
    running counts over the rate table, so the postings are neither shuffled nor sorted.
    """
    window = Window.partitionBy("currency").orderBy("rate_date")
    quotes = filter_complete_quotes(rates).withColumn(
        "quotes_so_far", count("*").over(window)
    )
    candidate_counts = quotes.select(
        "currency", "rate_date", col("quotes_so_far").alias("candidate_count")
    ).distinct()
    postings_with_counts = join_daily_quote(postings, candidate_counts).drop(
        "rate_date"
    )
    date_condition = "rate_date <= date_op"
    pairs = lookup(
        postings_with_counts,
        quotes,
        "currency",
        "inner",
        where=date_condition,
        side_table=True,
    )
    rank = "int(candidate_count - quotes_so_far + 1) AS quote_rank"
    return pairs.selectExpr(*postings.columns, "rate", "rate_date", rank)


def _with_rub_amount(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (rate_date)", "rate_date", "amount * rate AS amount_rub"
    )

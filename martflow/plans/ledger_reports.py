"""Reports on turnover, balances and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from martflow.functions.expressions import named_columns
from martflow.functions.money import WIDE_MONEY, round_to_cents, sum_where
from martflow.operators.lookup import join_unskewed
from martflow.operators.ranking import top_per_group
from martflow.periods import Period
from martflow.plans.conversion import daily_quotes, priced_postings, join_daily_quote
from martflow.plans.ledger import Ledger, build_legs, explode_sides, with_parties
from martflow.plans.marts import daily_client_totals


def currency_day_totals(postings: DataFrame) -> DataFrame:
    """Count postings and sum their unconverted amounts per day and currency."""
    totals = named_columns(
        posting_count="count(*)", amount_sum=round_to_cents("sum(amount)", WIDE_MONEY)
    )
    return postings.groupBy("date_op", "currency").agg(*totals)


def turnover_sheet(postings: DataFrame) -> DataFrame:
    """Aggregate debit and credit totals per account, day and original currency.

    Equivalent to a full outer join of debit and credit totals, with only one scan and one shuffle.
    """
    totals = named_columns(
        debit_count="count_if(is_debit)",
        debit_amt=round_to_cents(sum_where("is_debit", "amount"), WIDE_MONEY),
        credit_count="count_if(NOT is_debit)",
        credit_amt=round_to_cents(sum_where("NOT is_debit", "amount"), WIDE_MONEY),
    )
    sides = explode_sides(postings).where(
        "date_op IS NOT NULL AND account_id IS NOT NULL"
    )
    return sides.groupBy("account_id", "date_op", "currency").agg(*totals)


def top_clients(
    account_days: DataFrame, clients: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top clients by turnover for each day, breaking ties by lowest client id."""
    sort_order = [desc("total_amt"), asc("client_id")]
    ranked = top_per_group(
        daily_client_totals(account_days), ["cutoff_dt"], sort_order, top_n
    )
    enriched = join_unskewed(ranked, clients, "client_id")
    return enriched.select(
        "cutoff_dt", "place", "client_id", "client_name", "total_amt"
    )


def running_balances(account_days: DataFrame) -> DataFrame:
    """Compute each account's net movement and running total, windowing over one row per day."""
    net_sql = round_to_cents("enrollement_amt - payment_amt")
    running_sql = round_to_cents(
        f"sum({net_sql}) OVER (PARTITION BY account_id ORDER BY cutoff_dt)", WIDE_MONEY
    )
    return account_days.select(
        "account_id",
        "cutoff_dt",
        *named_columns(net_amt=net_sql, running_amt=running_sql),
    )


def external_turnover(ledger: Ledger) -> DataFrame:
    """Sum each client's daily external payments, external receipts and internal transfers."""
    is_internal = "own.client_id <=> other.client_id"
    flow_totals = named_columns(
        paid_amt=round_to_cents(sum_where(f"is_debit AND NOT {is_internal}")),
        received_amt=round_to_cents(sum_where(f"NOT is_debit AND NOT {is_internal}")),
        internal_amt=round_to_cents(sum_where(f"is_debit AND {is_internal}")),
    )
    client_legs = build_legs(
        ledger.priced(), ledger.owners.select("account_id", "client_id")
    )
    return client_legs.groupBy(
        "own.client_id", *named_columns(cutoff_dt="date_op")
    ).agg(*flow_totals)


def revaluation(ledger: Ledger) -> DataFrame:
    """Compare payments valued at as-of rates and at the latest rate, per client and currency."""
    latest_rate_sql = (
        "max_by(rate, rate_date) OVER (PARTITION BY currency) AS latest_rate"
    )
    account_sums = named_columns(
        postings="count(*)",
        at_day_rate="sum(amount * rate)",
        at_latest="sum(amount * latest_rate)",
    )
    per_account = (
        join_daily_quote(
            ledger.postings, daily_quotes(ledger.rates).selectExpr("*", latest_rate_sql)
        )
        .groupBy(*named_columns(account_id="account_db"), "currency")
        .agg(*account_sums)
    )
    client_sums = named_columns(
        posting_count="sum(postings)",
        asof_amt=round_to_cents("sum(at_day_rate)"),
        latest_amt=round_to_cents("sum(at_latest)"),
    )
    return (
        join_unskewed(per_account, ledger.owners, "account_id")
        .groupBy("client_id", "currency")
        .agg(*client_sums)
        .select(
            "*", *named_columns(difference_amt=round_to_cents("latest_amt - asof_amt"))
        )
    )


def section_flows(
    postings: DataFrame, rates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Sum daily rouble flows between ledger sections (five-digit account number prefixes)."""
    sections = accounts.selectExpr(
        "account_id", r"regexp_substr(account_num, r'\A\d{5}') AS code"
    )
    section_keys = named_columns(
        debit_section="coalesce(payer.code, 'unknown')",
        credit_section="coalesce(payee.code, 'unknown')",
    )
    totals = named_columns(
        posting_count="count(*)",
        amount_rub=round_to_cents("sum(amount_rub)", WIDE_MONEY),
    )
    flows = with_parties(priced_postings(postings, rates), sections)
    return flows.groupBy("date_op", *section_keys).agg(*totals)


def top_payees(ledger: Ledger, top_n: int = 3) -> DataFrame:
    """Return each client's top external payees by amount paid, breaking ties by lowest id."""
    pair_totals = (
        with_parties(
            ledger.priced(), ledger.owners.select("account_id", "client_id"), "inner"
        )
        .where("payer.client_id != payee.client_id")
        .groupBy(
            *named_columns(
                client_id="payer.client_id", payee_client_id="payee.client_id"
            )
        )
        .agg(
            *named_columns(
                posting_count="count(*)", paid_amt=round_to_cents("sum(amount_rub)")
            )
        )
    )
    sort_order = [desc("paid_amt"), asc("payee_client_id")]
    return top_per_group(pair_totals, ["client_id"], sort_order, top_n).select(
        "client_id", "place", "payee_client_id", "posting_count", "paid_amt"
    )


def find_dormant_accounts(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return accounts with no postings in ``period``, with their last activity date before it."""
    activity = (
        explode_sides(postings.where(col("date_op") <= period.last))
        .groupBy("account_id")
        .agg(F.max("date_op").alias("last_date_op"))
    )
    last_date = col("last_date_op")
    return (
        accounts.select("account_id", "client_id", "date_open")
        .join(activity, "account_id", "left")
        .where(last_date.isNull() | (last_date < period.first))
    )

"""Builders for the three daily data marts.

``corporate_payments`` and ``corporate_account`` have one row per account and day with a valid
posting side; ``corporate_info`` has one per client and day. The last two are derived from
*account days*: any DataFrame with ``account_id``, ``client_id``, ``cutoff_dt`` and the rounded
``payment_amt`` and ``enrollement_amt``. The payments mart has these columns, so a full build scans
the postings only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from martflow.functions.expressions import named_columns, text_literal
from martflow.functions.money import (
    round_to_cents,
    split_amount,
    sum_parts_where,
    sum_where,
)
from martflow.operators.lookup import HotKeys, join_unskewed
from martflow.operators.matching import (
    distinct_fragments,
    distinct_masks,
    with_matched_lists,
)
from martflow.plans.ledger import Ledger, build_legs, explode_sides
from martflow.plans.rules import COUNTERPARTY_RULES, MartRules
from martflow.runtime.sizing import fits_broadcast, ensure_parallelism
from martflow.sources.tables import ACCOUNT_MART, CLIENT_MART, PAYMENTS_MART

ACCOUNT_DAY_KEYS = ("account_id", "client_id", "cutoff_dt")
TURNOVER_MEASURES = ("payment_amt", "enrollement_amt")
PAYMENT_MEASURES = tuple(
    name for name in PAYMENTS_MART.columns if name not in ACCOUNT_DAY_KEYS
)

# Daily account turnover: payments plus receipts, each already rounded.
TURNOVER = "payment_amt + enrollement_amt"

# Filter conditions for the measures that depend only on the posting itself.
_POSTING_MEASURES = {
    "payment_amt": "is_debit",
    "enrollement_amt": "NOT is_debit",
    "cars_amt": "is_debit AND not_vehicle",
    "food_amt": "NOT is_debit AND is_food",
}


def aggregate_payments(
    ledger: Ledger, params: DataFrame, rules: MartRules = COUNTERPARTY_RULES
) -> DataFrame:
    """Aggregate the seven measures per account and day, unrounded so they remain additive.

    Comments and account details are reduced to flags before they are joined. All measures come
    from a single aggregation, where map-side partial aggregation mitigates skew from hot accounts.
    """
    postings = _flagged_postings(ledger, params, rules)
    account_flags = _account_flags(ledger.owners, rules)
    if rules.section_party == rules.individual_party == "own":
        return _aggregate_own_account_measures(postings, account_flags, rules)
    sums = {
        name: sum_parts_where(condition)
        for name, condition in _measure_conditions(rules).items()
    }
    legs = build_legs(
        postings.select("*", *named_columns(**split_amount())),
        account_flags,
        ledger.busy_accounts,
    )
    return legs.groupBy("account_id", "own.client_id", _cutoff_date_column()).agg(
        *named_columns(**sums)
    )


def aggregate_turnover(ledger: Ledger) -> DataFrame:
    """Aggregate unrounded ``payment_amt`` and ``enrollement_amt`` per account and day.

    Neither measure needs counterparty data, so sides are aggregated before the join to owners.
    """
    owners = ledger.owners.select("account_id", "client_id")
    return join_unskewed(aggregate_sides(ledger), owners, "account_id")


def aggregate_sides(ledger: Ledger) -> DataFrame:
    """Compute the same sums as ``aggregate_turnover``, including null and unknown account ids."""
    sums = named_columns(
        payment_amt=sum_where("is_debit"), enrollement_amt=sum_where("NOT is_debit")
    )
    return (
        explode_sides(ledger.priced())
        .groupBy("account_id", _cutoff_date_column())
        .agg(*sums)
    )


def rounded(totals: DataFrame) -> DataFrame:
    """Round every payment measure column to cents."""
    measures = (name for name in totals.columns if name in PAYMENT_MEASURES)
    return totals.withColumns({name: expr(round_to_cents(name)) for name in measures})


def daily_account_totals(ledger: Ledger) -> DataFrame:
    """Return each account's daily payments and receipts in roubles, rounded to cents."""
    return rounded(aggregate_turnover(ledger))


def build_payments_mart(
    ledger: Ledger, params: DataFrame, rules: MartRules = COUNTERPARTY_RULES
) -> DataFrame:
    """Build ``corporate_payments``: the seven measures per account and day."""
    return rounded(aggregate_payments(ledger, params, rules)).selectExpr(
        *PAYMENTS_MART.columns
    )


def build_account_mart(
    account_days: DataFrame, owners: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build ``corporate_account``: daily turnover per account, with account details.

    Owners are joined here, so the rounded output of ``aggregate_sides`` is also valid input. See
    ``join_unskewed`` for ``tasks``.
    """
    totals = account_days.selectExpr(
        "account_id", f"{round_to_cents(TURNOVER)} AS total_amt", "cutoff_dt"
    )
    enriched = join_unskewed(totals, owners, "account_id", tasks=tasks)
    return enriched.selectExpr(*ACCOUNT_MART.columns)


def daily_client_totals(account_days: DataFrame) -> DataFrame:
    """Compute ``total_amt`` per client and day, counting both sides of internal transfers."""
    return account_days.groupBy("client_id", "cutoff_dt").agg(
        *named_columns(total_amt=round_to_cents(f"sum({TURNOVER})"))
    )


def build_client_mart(
    account_days: DataFrame, clients: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build ``corporate_info``: daily turnover per client, with client details.

    Args:
        tasks: Partition count for one shuffle shared by the aggregation and join. Use with stored
            ``account_days`` and ``clients`` too large to broadcast. Hot keys are pre-aggregated.
    """
    if tasks is None or fits_broadcast(clients):
        enriched = join_unskewed(
            daily_client_totals(account_days), clients, "client_id"
        )
    else:
        is_hot_key = HotKeys(account_days, ["client_id"]).condition()
        hot_totals = daily_client_totals(account_days.where(is_hot_key)).join(
            clients.where(is_hot_key), "client_id"
        )
        non_hot_rows = account_days.where(f"NOT {is_hot_key}").repartition(
            tasks, "client_id"
        )
        enriched = (
            daily_client_totals(non_hot_rows)
            .join(clients, "client_id")
            .unionByName(hot_totals)
        )
    return enriched.selectExpr(*CLIENT_MART.columns)


def _cutoff_date_column() -> Column:
    return expr("date_op AS cutoff_dt")


def _flagged_postings(ledger: Ledger, params: DataFrame, rules: MartRules) -> DataFrame:
    """Convert postings to roubles and add the ``not_vehicle`` and ``is_food`` flags."""
    get_masks = distinct_fragments if rules.as_fragments else distinct_masks
    masks = get_masks(params, rules.vehicle_list, rules.food_list)
    converted = ledger.with_postings(ensure_parallelism(ledger.postings)).priced()
    matched = with_matched_lists(
        converted, "op_comment", masks, "lists", rules.as_fragments
    )
    comment_condition = "op_comment IS NOT NULL" if rules.cars_need_comment else "true"
    vehicle_literal = text_literal(rules.vehicle_list)
    food_literal = text_literal(rules.food_list)
    flags = named_columns(
        not_vehicle=f"{comment_condition} AND NOT array_contains(lists, {vehicle_literal})",
        is_food=f"array_contains(lists, {food_literal})",
    )
    return matched.select("*", *flags)


def _account_flags(owners: DataFrame, rules: MartRules) -> DataFrame:
    """Derive the account-level flags used by the conditional measures."""
    flags = named_columns(
        is_tax=f"startswith(account_num, {text_literal(rules.tax_section)})",
        is_clearing=f"startswith(account_num, {text_literal(rules.clearing_section)})",
        is_individual=f"client_type IN ({', '.join(map(text_literal, rules.individual_types))})",
    )
    return owners.select("account_id", "client_id", *flags)


def _measure_conditions(rules: MartRules) -> dict[str, str]:
    """Map each measure to the SQL condition that selects its legs."""
    side_condition = "is_debit" if rules.individual_side == "debit" else "NOT is_debit"
    return _POSTING_MEASURES | {
        "tax_amt": f"is_debit AND {rules.section_party}.is_tax",
        "clear_amt": f"NOT is_debit AND {rules.section_party}.is_clearing",
        "fl_amt": f"{side_condition} AND {rules.individual_party}.is_individual",
    }


def _aggregate_own_account_measures(
    postings: DataFrame, account_flags: DataFrame, rules: MartRules
) -> DataFrame:
    """Aggregate before joining the account flags, for rules that need no counterparty data."""
    sums = {name: sum_where(condition) for name, condition in _POSTING_MEASURES.items()}
    daily_totals = (
        explode_sides(postings)
        .groupBy("account_id", _cutoff_date_column())
        .agg(*named_columns(**sums))
    )
    individual_column = (
        "payment_amt" if rules.individual_side == "debit" else "enrollement_amt"
    )
    account_measures = named_columns(
        tax_amt="if(is_tax, payment_amt, NULL)",
        clear_amt="if(is_clearing, enrollement_amt, NULL)",
        fl_amt=f"if(is_individual, {individual_column}, NULL)",
    )
    return join_unskewed(daily_totals, account_flags, "account_id").select(
        *ACCOUNT_DAY_KEYS, *sums, *account_measures
    )

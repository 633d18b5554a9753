"""FIFO matching of reversals to the payments they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.functions.expressions import named_columns
from martflow.operators.lookup import prefilter_dimension
from martflow.plans.audits import PAYMENT_COLUMNS
from martflow.runtime.workspace import materialize
from martflow.sources.tables import POSTING_COLUMNS

_PAYMENT_KEY_SQL = ", ".join(PAYMENT_COLUMNS)
_CUMULATIVE_WINDOW = f"OVER (PARTITION BY {_PAYMENT_KEY_SQL} ORDER BY date_op)"
_ROWS_AT_ONCE = 10_000


def match_reversals(postings: DataFrame) -> DataFrame:
    """Return each dated negative posting with the ``payment_date`` of the payment it cancels.

    Reversals are matched in date order. Each cancels the earliest unmatched payment dated on or
    before it with the same accounts, currency and comment and the opposite amount. If there is no
    such payment, ``payment_date`` and ``age_days`` are null.

    Identical postings on the same day are interchangeable, so matching uses daily counts: the n-th
    matched reversal pairs with the n-th payment. Each window partition therefore holds one row per
    day, regardless of the number of duplicates.
    """
    normalized = postings.where("date_op IS NOT NULL AND amount != 0").selectExpr(
        "* EXCEPT (amount)", "-abs(amount) AS amount", "amount > 0 AS is_payment"
    )
    hashed = normalized.selectExpr("*", f"xxhash64({_PAYMENT_KEY_SQL}) AS fingerprint")
    reversal_hashes = materialize(
        hashed.where("NOT is_payment").select("fingerprint"), "reversed"
    )
    daily_counts = (
        prefilter_dimension(hashed, reversal_hashes)
        .groupBy(*POSTING_COLUMNS)
        .agg(
            *named_columns(
                payments="count_if(is_payment)", reversals="count_if(NOT is_payment)"
            )
        )
        .select(
            "*",
            *named_columns(
                paid=f"sum(payments) {_CUMULATIVE_WINDOW}",
                undone=f"sum(reversals) {_CUMULATIVE_WINDOW}",
            ),
        )
        # The unmatched count is the peak excess of cumulative reversals over cumulative payments.
        .select(
            "*",
            *named_columns(
                matched=f"undone - greatest(max(undone - paid) {_CUMULATIVE_WINDOW}, 0)"
            ),
        )
    )
    payment_range_sql = "if(payments > 0, struct(date_op, paid - payments AS start, paid AS stop), NULL)"
    history_columns = named_columns(
        matched_before=f"lag(matched, 1, 0) {_CUMULATIVE_WINDOW}",
        payment_days=f"collect_list({payment_range_sql}) OVER (PARTITION BY {_PAYMENT_KEY_SQL})",
    )
    overlap_sql = "least(day.stop, matched) - greatest(day.start, matched_before)"
    matched_sql = f"transform(payment_days, day -> (day.date_op AS payment_date, {overlap_sql} AS n))"
    unmatched_sql = (
        "(date(NULL) AS payment_date, reversals - matched + matched_before AS n)"
    )
    return (
        daily_counts.select("*", *history_columns)
        .where("reversals > 0")
        .selectExpr(
            *POSTING_COLUMNS, f"inline(array_append({matched_sql}, {unmatched_sql}))"
        )
        .where("n > 0")
        .selectExpr("*", f"explode(sequence(n, 1, -{_ROWS_AT_ONCE})) AS rest")
        .selectExpr("*", f"explode(sequence(1, least(rest, {_ROWS_AT_ONCE})))")
        .selectExpr(
            *POSTING_COLUMNS,
            "payment_date",
            "datediff(date_op, payment_date) AS age_days",
        )
    )

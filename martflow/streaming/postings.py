"""Streaming jobs for postings. Rates, accounts, clients and masks are read at job startup."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.money import MONEY
from martflow.jobs.incremental import IncrementalTable, add_up, newest
from martflow.operators.matching import distinct_masks, with_matched_lists
from martflow.plans import marts
from martflow.plans.conversion import convert_asof
from martflow.plans.ledger import Ledger
from martflow.plans.rules import COUNTERPARTY_RULES, FOOD_LIST, VEHICLE_LIST, MartRules
from martflow.runtime.workspace import materialize
from martflow.sources.tables import PAYMENTS_MART, POSTING_COLUMNS, Table
from martflow.streaming.outputs import append_to, merge_into

CLIENT_TURNOVER = Table(
    "client_turnover",
    {"client_id": "bigint", "cutoff_dt": "date", "total_amt": MONEY},
    partition_key="cutoff_dt",
)

TAGGED_POSTINGS = Table(
    "tagged_postings",
    {
        **POSTING_COLUMNS,
        "amount_rub": "decimal(31,8)",
        "is_vehicle": "boolean",
        "is_food": "boolean",
    },
    partition_key="date_op",
)

DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    {
        **POSTING_COLUMNS,
        "delivery_count": "bigint",
        "first_loaded_at": "timestamp_ntz",
        "last_loaded_at": "timestamp_ntz",
    },
    partition_key="date_op",
)


def maintain_payments_mart(
    ledger: Ledger,
    params: DataFrame,
    root: str,
    interval: str | None = None,
    rules: MartRules = COUNTERPARTY_RULES,
) -> StreamingQuery:
    """Incrementally update ``corporate_payments`` to match a full build of the postings so far.

    Each micro-batch uses the same plan as a full build. Sums are stored unrounded, so daily totals
    stay accurate to the cent when postings arrive late. A batch-built mart lacks these sums and is
    rejected; to backfill, ``replay`` the stored postings into a new directory.

    Args:
        ledger: A ledger whose postings are a streaming DataFrame.
    """
    ledger, params = ledger.prepared(), materialize(params, "params")
    merge = partial(add_up, measures=marts.PAYMENT_MEASURES)
    mart = IncrementalTable(PAYMENTS_MART, merge, marts.rounded)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return marts.aggregate_payments(
            ledger.with_postings(batch_df).narrowed(), params, rules
        )

    return merge_into(ledger.postings, mart, root, interval, aggregate_batch)


def maintain_client_turnover(
    ledger: Ledger, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each client's daily turnover.

    Turnover is rounded per account, so sums are stored per account rather than per client.

    Args:
        ledger: A ledger whose postings are a streaming DataFrame.
    """
    ledger = ledger.prepared()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return marts.aggregate_turnover(ledger.with_postings(batch_df).narrowed())

    def aggregate_by_client(account_totals: DataFrame) -> DataFrame:
        return marts.daily_client_totals(marts.rounded(account_totals))

    merge = partial(add_up, measures=marts.TURNOVER_MEASURES)
    turnover = IncrementalTable(CLIENT_TURNOVER, merge, aggregate_by_client)
    return merge_into(ledger.postings, turnover, root, interval, aggregate_batch)


def tag_postings(
    postings: DataFrame,
    rates: DataFrame,
    params: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every posting with its category flags and, where available, its amount in roubles."""
    rates = materialize(rates, "rates")
    masks = materialize(distinct_masks(params, VEHICLE_LIST, FOOD_LIST), "masks")

    def tag_batch(batch_df: DataFrame) -> DataFrame:
        converted_df = convert_asof(batch_df, rates, "left")
        return with_matched_lists(
            converted_df, "op_comment", masks, "lists"
        ).withColumns(
            {
                "is_vehicle": array_contains("lists", VEHICLE_LIST),
                "is_food": array_contains("lists", FOOD_LIST),
            }
        )

    return append_to(postings, TAGGED_POSTINGS, root, interval, tag_batch)


def flag_duplicates(
    postings: DataFrame,
    root: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert an alert for each duplicated posting, regardless of the time between arrivals.

    The state store tracks every distinct posting; only duplicates are written to the table.
    """
    posting_counts = postings.groupBy(*POSTING_COLUMNS).agg(
        count("*").alias("delivery_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    alerts = IncrementalTable(
        DUPLICATE_ALERTS, partial(newest, keys=list(POSTING_COLUMNS))
    )
    duplicates = posting_counts.where("delivery_count > 1")
    return merge_into(
        duplicates, alerts, root, interval, state_partitions=state_partitions
    )

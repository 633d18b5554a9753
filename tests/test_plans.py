"""Check physical plans for the pushdown, pruning and minimal shuffling needed to scale."""

from __future__ import annotations

import re

import pytest
from martflow.periods import MART_PERIOD, TRIP_MONTHS
from martflow.plans import marts
from martflow.plans.ledger import Ledger
from martflow.plans.trip_reports import filter_by_pickup_month
from martflow.queries import ledger, loading, masks, trips
from martflow.sources.tables import PARAMS, POSTINGS, TRIPS
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


def test_payments_mart_uses_one_filtered_scan_and_one_shuffle(spark, small_dir):
    period_ledger = Ledger.read(spark, small_dir).within(MART_PERIOD)
    plan = get_physical_plan(
        marts.build_payments_mart(period_ledger, PARAMS.read(spark, small_dir))
    )
    (scan,) = find_file_scans(plan, "bank_operation")
    assert "GreaterThanOrEqual(date_op,2020-11-01)" in scan and "loaded_at" not in scan
    assert find_shuffles(plan) == ["hashpartitioning"] and "partial_sum" in plan


def test_running_balance_prunes_comment_column(spark, small_dir):
    plan = get_physical_plan(ledger.account_running_balance(spark, small_dir))
    (scan,) = find_file_scans(plan, "bank_operation")
    assert "op_comment" not in scan


@pytest.mark.parametrize(
    "query",
    [
        ledger.convert_currency_asof,
        ledger.convert_currency_latest,
        ledger.posting_quote_candidates,
        masks.postings_matching_food_masks,
        trips.trim_trips_global,
        trips.trim_trips_per_destination,
    ],
)
def test_row_level_queries_avoid_shuffle(spark, small_dir, no_broadcast, query):
    assert find_shuffles(get_physical_plan(query(spark, small_dir))) == []


def test_date_filter_prunes_posting_partitions(spark, small_dir):
    (scan,) = find_file_scans(
        get_physical_plan(loading.read_posting_days(spark, small_dir)), "bank_operation"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2020-11-01[^\]]*<= 2020-11-05", scan
    )


def test_month_filter_is_pushed_down_to_trip_scan(spark, small_dir):
    plan = get_physical_plan(
        filter_by_pickup_month(TRIPS.read(spark, small_dir), TRIP_MONTHS)
    )
    assert "LessThan(tpep_pickup_datetime,2021-08-01T00:00)" in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir, no_broadcast):
    for query in (ledger.top_clients_per_day, ledger.top_counterparties):
        assert re.search(
            "WindowGroupLimit.*Partial", get_physical_plan(query(spark, small_dir))
        )
    plan = get_physical_plan(trips.top_destinations(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "fare_amount" not in find_file_scans(plan, "trips")[0]
    )

"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from martflow.plans import estimates
from martflow.queries import ledger, trips
from martflow.queries import sql_parts as sql
from tests.support import query_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def prices(data_dir) -> dict[int | None, list[float]]:
    statement = f"WITH {sql.price_ctes()} SELECT do_location_id, list(amount_per_km) FROM placed"
    return dict(query_duckdb(data_dir, f"{statement} GROUP BY ALL"))


def assert_rank_within_tolerance(
    estimate: float, values: list[float], quantile: float
) -> None:
    sorted_values = sorted(values)
    tolerance = len(values) / 100 + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def assert_trimmed_stats(row, prices: list[float]) -> None:
    trimmed = [price for price in prices if row.low_bound < price < row.high_bound]
    assert row.trip_count == len(trimmed)
    assert row.avg_amount_per_km == (
        pytest.approx(fmean(trimmed), abs=0.005) if trimmed else None
    )


def test_price_bounds_are_within_rank_tolerance(spark, data_dir, prices):
    all_prices = sum(prices.values(), [])
    (row,) = trips.price_bounds_approx(spark, data_dir).collect()
    assert row.priced_count == len(all_prices)
    assert_rank_within_tolerance(row.p10, all_prices, 0.1)
    assert_rank_within_tolerance(row.p90, all_prices, 0.9)


def test_top_destinations_are_exact_given_their_bounds(spark, data_dir, prices):
    rows = trips.top_destinations_approx(spark, data_dir).collect()
    ((low, high),) = {(row.low_bound, row.high_bound) for row in rows}
    assert_rank_within_tolerance(low, sum(prices.values(), []), 0.1)
    assert_rank_within_tolerance(high, sum(prices.values(), []), 0.9)

    counts = {
        zone: sum(low < p < high for p in zone_prices)
        for zone, zone_prices in prices.items()
        if zone
    }
    assert [row.do_location_id for row in rows] == sorted(
        counts, key=lambda z: (-counts[z], z)
    )[:10]
    for row in rows:
        assert_trimmed_stats(row, prices[row.do_location_id])


def test_per_destination_stats_are_exact_given_their_bounds(spark, data_dir, prices):
    rows = trips.destination_trim_approx(spark, data_dir).collect()
    assert sorted(row.do_location_id for row in rows) == sorted(prices.keys() - {None})
    for row in rows:
        zone_prices = prices[row.do_location_id]
        assert row.priced_count == len(zone_prices)
        assert_rank_within_tolerance(row.low_bound, zone_prices, 0.1)
        assert_rank_within_tolerance(row.high_bound, zone_prices, 0.9)
        assert_trimmed_stats(row, zone_prices)


def test_posting_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    statement = f"""
        WITH {sql.ledger_ctes("amount IS NOT NULL")}
        SELECT date_op, currency, list(roubles) FROM priced GROUP BY ALL"""
    amounts = {
        row[:2]: list(map(float, row[2])) for row in query_duckdb(data_dir, statement)
    }
    rows = ledger.posting_size_quantiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.posting_count for row in rows} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert_rank_within_tolerance(estimate, amounts[row[:2]], quantile)


def high_cardinality_postings(spark):
    """Generate postings with far more distinct accounts than the sketches can hold.

    A few accounts are close to the heavy-hitter threshold.
    """
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, if(id % 10 = 1, floor(sqrt(id / 10)), id)) AS account_db",
        "if(id % 7 = 0, NULL, -id) AS account_cr",
        "date_add(DATE '2020-11-01', int(id % 4 * 3)) AS date_op",
    )


def assert_active_accounts(result, postings: list[tuple]) -> None:
    def count_active(end_date, window_days):
        window_rows = (
            row
            for row in postings
            if row[2] and 0 <= (end_date - row[2]).days < window_days
        )
        return len({account for row in window_rows for account in row[:2]} - {None})

    rows = result.collect()
    assert {row[0]: row.posting_count for row in rows} == Counter(
        r[2] for r in postings if r[2]
    )
    for row in rows:
        assert row.day_accounts == pytest.approx(
            count_active(row.date_op, 1), rel=0.05, abs=2
        )
        assert row.week_accounts == pytest.approx(
            count_active(row.date_op, 7), rel=0.05, abs=2
        )


def assert_heavy_hitter_accounts(result, postings: list[tuple]) -> None:
    rows = result.collect()
    for column, side in enumerate(["debit", "credit"]):
        counts = Counter(row[column] for row in postings if row[column] is not None)
        total = counts.total()
        reported = [row for row in rows if row.side == side]
        heavy_hitters = {
            account for account, count in counts.items() if count > total / 1_000
        }
        assert heavy_hitters <= {row.account_id for row in reported}
        for row in reported:
            assert row.side_total == total and counts[row.account_id] >= total / 2_000
            assert abs(row.posting_estimate - counts[row.account_id]) <= total / 2_000


def test_account_sketches_meet_error_bounds(spark, data_dir):
    postings = query_duckdb(data_dir, "FROM bank_operation")
    assert_active_accounts(ledger.active_accounts_approx(spark, data_dir), postings)
    assert_heavy_hitter_accounts(
        ledger.heavy_accounts_approx(spark, data_dir), postings
    )


def test_account_sketches_meet_error_bounds_at_high_cardinality(spark):
    postings = high_cardinality_postings(spark)
    rows = list(zip(*postings.toArrow().to_pydict().values()))
    assert_active_accounts(estimates.estimate_active_accounts(postings), rows)
    assert_heavy_hitter_accounts(estimates.find_heavy_hitter_accounts(postings), rows)

"""Reports on trip cost per kilometre.

A trip's *price* is ``amount_per_km``. Trips without a finite price are ignored; negative prices and
duplicate trips are included. *Trimming* keeps prices strictly between the first and ninth deciles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from martflow.functions.expressions import named_columns
from martflow.functions.numbers import finite_sum
from martflow.functions.trips import AMOUNT_PER_KM, PICKUP_MONTH, picked_up_before
from martflow.operators.lookup import lookup_roles
from martflow.operators.quantiles import (
    OUTER_DECILES,
    approx_quantiles,
    attach_bounds,
    exact_quantiles,
    trim_outer_deciles,
    with_outer_deciles,
    within_bounds,
)
from martflow.operators.ranking import top_per_group
from martflow.periods import Period, next_month

PRICE = "amount_per_km"
DESTINATION = "do_location_id"

_MEAN_PRICE = f"round(avg({PRICE}), 2)"
_DESTINATION_MEASURES = {
    "trip_count": f"count({DESTINATION})",
    "avg_amount_per_km": _MEAN_PRICE,
}
_BOUND_AGGREGATES = {name: f"max({name})" for name in OUTER_DECILES}
_OUTLIER_LABEL = f"CASE WHEN {PRICE} <= low_bound THEN 'cheap' WHEN {PRICE} >= high_bound THEN 'dear' END"


def priced(trips: DataFrame) -> DataFrame:
    """Add ``amount_per_km`` and drop trips where it is null."""
    return trips.withColumn(PRICE, expr(AMOUNT_PER_KM)).where(f"{PRICE} IS NOT NULL")


def filter_by_pickup_month(trips: DataFrame, period: Period) -> DataFrame:
    """Keep trips whose pickup month starts in ``period``, adding that date as ``pickup_date``."""
    # Filter on a pickup time range to allow predicate pushdown.
    start = next_month(period.first - timedelta(1))
    end = next_month(period.last)
    filtered = trips.where(f"NOT {picked_up_before(start)} AND {picked_up_before(end)}")
    return filtered.withColumn("pickup_date", expr(PICKUP_MONTH))


def trim_price_outliers(
    trips: DataFrame, group_by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Keep trips priced strictly between the outer deciles, computed globally or per group."""
    return trim_outer_deciles(priced(trips), PRICE, group_by, exact)


def rank_destinations(
    trips: DataFrame, top_n: int = 10, per_destination: bool = False, exact: bool = True
) -> DataFrame:
    """Return the top destinations by trimmed trip count, with their mean price and trim bounds.

    Ties are broken by lowest id. The null destination has a trip count of zero, so it sorts last.

    Args:
        per_destination: Compute the trim deciles per destination instead of globally.
        exact: Use exact deciles. Approximate deciles save one or two passes over the trips.
    """
    trimmed = trim_price_outliers(
        trips, [DESTINATION] if per_destination else [], exact
    )
    summary = trimmed.groupBy(DESTINATION).agg(
        *named_columns(**_DESTINATION_MEASURES, **_BOUND_AGGREGATES)
    )
    return summary.orderBy(*_destination_sort_order()).limit(top_n)


def rank_destinations_by_month(
    trips: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """Return each month's top destinations by trip count, after trimming at per-month deciles."""
    trimmed = trim_price_outliers(
        filter_by_pickup_month(trips, period), ["pickup_date"]
    )
    summary = trimmed.groupBy("pickup_date", DESTINATION).agg(
        *named_columns(**_DESTINATION_MEASURES)
    )
    ranked = top_per_group(summary, ["pickup_date"], _destination_sort_order(), top_n)
    return ranked.select("pickup_date", "place", DESTINATION, *_DESTINATION_MEASURES)


def approx_price_deciles(trips: DataFrame) -> DataFrame:
    """Return one row with the price count and approximate p10 and p90, within 1% rank error."""
    return approx_quantiles(priced(trips), PRICE, OUTER_DECILES).toDF(
        "priced_count", "p10", "p90"
    )


def approx_destination_prices(trips: DataFrame) -> DataFrame:
    """Compute approximate deciles and the trimmed count and mean price per non-null destination."""
    valid_trips = priced(trips).where(f"{DESTINATION} IS NOT NULL")
    measures = named_columns(
        priced_count="count(*)",
        **_BOUND_AGGREGATES,
        trip_count=f"count_if({within_bounds(PRICE)})",
        avg_amount_per_km=f"round(avg({PRICE}) FILTER (WHERE {within_bounds(PRICE)}), 2)",
    )
    trips_with_bounds = with_outer_deciles(
        valid_trips, PRICE, [DESTINATION], exact=False
    )
    return trips_with_bounds.groupBy(DESTINATION).agg(*measures)


def borough_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trimmed trip counts and mean prices per borough pair. Unknown zones map to null."""
    roles = {"origin": "pu_location_id", "target": DESTINATION}
    boroughs = zones.select("location_id", "borough")
    return (
        lookup_roles(
            trim_price_outliers(trips), boroughs, "location_id", roles, side_table=True
        )
        .groupBy(
            *named_columns(pu_borough="origin.borough", do_borough="target.borough")
        )
        .agg(*named_columns(trip_count="count(*)", avg_amount_per_km=_MEAN_PRICE))
    )


def count_exclusions(trips: DataFrame) -> DataFrame:
    """Count the trips kept and dropped by the global trim, by destination and exclusion reason."""
    counts = named_columns(
        trip_count="count(*)",
        zero_distance_count="count_if(trip_distance = 0)",
        no_price_count=f"count_if(NOT trip_distance <=> 0 AND {PRICE} IS NULL)",
        cheap_count=f"count_if({_OUTLIER_LABEL} = 'cheap')",
        dear_count=f"count_if({_OUTLIER_LABEL} = 'dear')",
        kept_count=f"count_if({within_bounds(PRICE)})",
    )
    trips_with_bounds = with_outer_deciles(
        trips.withColumn(PRICE, expr(AMOUNT_PER_KM)), PRICE
    )
    return trips_with_bounds.groupBy(DESTINATION).agg(*counts)


def find_price_outliers(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Find and label trips priced at or beyond their destination's outer deciles in ``history``.

    Destinations with no history are skipped. ``trips`` may be a streaming DataFrame.
    """
    valid_history = priced(history).where(f"{DESTINATION} IS NOT NULL")
    bounds = exact_quantiles(valid_history, PRICE, OUTER_DECILES, [DESTINATION])
    trip_details = trips.select(
        "tpep_pickup_datetime", DESTINATION, "trip_distance", "total_amount"
    )
    trips_with_bounds = attach_bounds(priced(trip_details), bounds, [DESTINATION])
    return trips_with_bounds.selectExpr("*", f"{_OUTLIER_LABEL} AS verdict").where(
        "verdict IS NOT NULL"
    )


def month_totals(stored_trips: DataFrame) -> DataFrame:
    """Compute the stored table's trip count, distinct destination count and revenue per month."""
    totals = named_columns(
        trip_count="count(*)",
        destination_count=f"count(DISTINCT {DESTINATION})",
        total_sum=finite_sum("total_amount"),
    )
    return stored_trips.groupBy("pickup_date").agg(*totals)


def destination_month_totals(stored_trips: DataFrame) -> DataFrame:
    """Compute the stored table's trip count, revenue and last pickup per month and destination."""
    totals = named_columns(
        trip_count="count(*)",
        total_sum=finite_sum("total_amount"),
        last_pickup="max(tpep_pickup_datetime)",
    )
    return stored_trips.groupBy("pickup_date", DESTINATION).agg(*totals)


def _destination_sort_order() -> list[Column]:
    return [desc("trip_count"), asc_nulls_last(DESTINATION)]

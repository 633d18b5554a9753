"""Queries on the price per kilometre of taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs import trips
from martflow.operators.quantiles import OUTER_DECILES
from martflow.plans import trip_reports
from martflow.queries import sql_parts as sql
from martflow.queries.loading import DELIVERED_TRIPS_SQL
from martflow.runtime.workspace import new_path
from martflow.sources.archive import unpack_datasets
from martflow.sources.delimited import TRIP_CSV
from martflow.sources.tables import TRIPS, ZONES

_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "total_amount",
    "amount_per_km",
)
_MEASURES = "count(do_location_id) AS trip_count, round(avg(amount_per_km), 2) AS avg_amount_per_km"
_TOP_TEN = f"""
SELECT do_location_id::BIGINT AS do_location_id, {_MEASURES}
FROM kept
GROUP BY do_location_id
ORDER BY trip_count DESC, do_location_id
LIMIT 10"""

TOP_DESTINATIONS_SQL = f"WITH {sql.price_ctes()} {_TOP_TEN}"


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest destinations, excluding the global top and bottom price deciles."""
    return trips.top_destinations(spark, data_dir).drop(*OUTER_DECILES)


GROUP_TRIM_TOP_DESTINATIONS_SQL = (
    f"WITH {sql.price_ctes(group='do_location_id')} {_TOP_TEN}"
)


def top_destinations_own_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest destinations, excluding each one's top and bottom price deciles."""
    return trips.top_destinations(spark, data_dir, own_deciles=True).drop(
        *OUTER_DECILES
    )


def top_destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest destinations, trimmed at approximate deciles, with the bounds used."""
    return trips.top_destinations(spark, data_dir, exact=False)


DELIVERED_TOP_DESTINATIONS_SQL = (
    f"WITH {sql.price_ctes(f'({DELIVERED_TRIPS_SQL})')} {_TOP_TEN}"
)


def trips_csv_to_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived trip CSVs into the monthly table and return the ten busiest destinations."""
    csv_dir = TRIP_CSV.folder(unpack_datasets(spark, data_dir, TRIP_CSV))
    report = trips.csv_to_top_destinations(spark, csv_dir, new_path(spark, "trips"))
    return report.drop(*OUTER_DECILES)


_MONTHLY_TRIPS = f"""
(SELECT *, {sql.PICKUP_MONTH} AS pickup_date FROM trips WHERE {sql.IN_TRIP_MONTHS})"""

MONTHLY_TOP_DESTINATIONS_SQL = f"""
WITH {sql.price_ctes(_MONTHLY_TRIPS, "pickup_date")}
SELECT pickup_date,
       (row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC, do_location_id))::INT
           AS place,
       do_location_id, trip_count, avg_amount_per_km
FROM (SELECT pickup_date, do_location_id, {_MEASURES} FROM kept GROUP BY ALL)
QUALIFY place <= 10"""


def top_destinations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each month's ten busiest destinations, trimmed at the month's deciles."""
    return trips.store_monthly_report(spark, data_dir, new_path(spark, "report"))


TRIMMED_TRIPS_SQL = (
    f"WITH {sql.price_ctes()} SELECT {', '.join(_TRIP_COLUMNS)} FROM kept"
)


def trim_trips_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips priced strictly between the global 10th and 90th percentiles."""
    return trip_reports.trim_price_outliers(TRIPS.read(spark, data_dir)).select(
        *_TRIP_COLUMNS
    )


GROUP_TRIMMED_TRIPS_SQL = f"""
WITH {sql.price_ctes(group="do_location_id")}
SELECT {", ".join(_TRIP_COLUMNS)}, low_bound, high_bound FROM kept"""


def trim_trips_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips priced between their destination's outer deciles, along with those bounds."""
    trimmed = trip_reports.trim_price_outliers(
        TRIPS.read(spark, data_dir), [trip_reports.DESTINATION]
    )
    return trimmed.select(*_TRIP_COLUMNS, *OUTER_DECILES)


BOROUGH_ROUTES_SQL = f"""
WITH {sql.price_ctes()}
SELECT origin.borough AS pu_borough, target.borough AS do_borough, count(*) AS trip_count,
       round(avg(amount_per_km), 2) AS avg_amount_per_km
FROM kept
LEFT JOIN trip_zones origin ON origin.location_id = pu_location_id
LEFT JOIN trip_zones target ON target.location_id = do_location_id
GROUP BY ALL"""


def borough_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mean prices per borough pair, after trimming global outliers."""
    return trip_reports.borough_routes(
        TRIPS.read(spark, data_dir), ZONES.read(spark, data_dir)
    )


TRIP_EXCLUSIONS_SQL = f"""
WITH {sql.price_ctes()},
fates AS (
    SELECT do_location_id, if(trip_distance = 0, 'zero_distance', 'no_price') AS fate
    FROM all_prices
    WHERE amount_per_km IS NULL
    UNION ALL
    SELECT do_location_id,
           if(amount_per_km <= low_bound, 'cheap', if(amount_per_km >= high_bound, 'dear', 'kept'))
    FROM bounded
)
SELECT do_location_id, count(*) AS trip_count,
       count(*) FILTER (fate = 'zero_distance') AS zero_distance_count,
       count(*) FILTER (fate = 'no_price') AS no_price_count,
       count(*) FILTER (fate = 'cheap') AS cheap_count,
       count(*) FILTER (fate = 'dear') AS dear_count,
       count(*) FILTER (fate = 'kept') AS kept_count
FROM fates
GROUP BY do_location_id"""


def trip_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips the price report includes and excludes, by destination and reason."""
    return trip_reports.count_exclusions(TRIPS.read(spark, data_dir))


def price_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price count and approximate 10th and 90th percentiles, within 1% rank error."""
    return trip_reports.approx_price_deciles(TRIPS.read(spark, data_dir))


def destination_trim_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's trip count and mean price, trimmed at its approximate deciles."""
    return trip_reports.approx_destination_prices(TRIPS.read(spark, data_dir))

"""SQL expressions for per-trip metrics. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from martflow.functions.numbers import finite_or_null

KM_PER_MILE = 1.6093

TRIP_KM = f"(trip_distance * {KM_PER_MILE}D)"

# Null if the distance is zero or the result is not finite.
AMOUNT_PER_KM = finite_or_null(f"try_divide(total_amount, {TRIP_KM})")

# Wall-clock duration from pickup to drop-off, in fractional minutes.
TRIP_MINUTES = (
    "double(CAST(tpep_dropoff_datetime - tpep_pickup_datetime AS decimal(20,6))) / 60"
)

PICKUP_MONTH = "trunc(date(tpep_pickup_datetime), 'month')"

# Avoid ``date_trunc``: it uses the session time zone and shifts timestamps that fall in a DST gap.
PICKUP_HOUR = "timestampadd(HOUR, hour(tpep_pickup_datetime), date(tpep_pickup_datetime)::timestamp_ntz)"


def picked_up_before(day: date) -> str:
    """Return a SQL predicate for pickups before the start of ``day``."""
    return f"(tpep_pickup_datetime < TIMESTAMP_NTZ '{day.isoformat()}')"

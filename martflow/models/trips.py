"""Regression models for trip fares and durations."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martflow.functions.expressions import named_columns
from martflow.functions.numbers import finite_or_null
from martflow.functions.trips import TRIP_KM, TRIP_MINUTES
from martflow.periods import Period
from martflow.plans.trip_reports import filter_by_pickup_month
from martflow.runtime.workspace import materialize

MAX_MILES = 100
MAX_MINUTES = 180
METERED_RATE = 1

# Treat distance and duration as collinear if 1 - r**2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12
# Log distances at which the slope of the piecewise linear fit may change, from short to long trips.
_DISTANCE_KNOTS = (-1, 0, 1, 2, 3)
# Pickup hour: 0-23 on weekdays, 24-47 on weekends.
_TIME_SLOT = (
    "hour(tpep_pickup_datetime) + if(weekday(tpep_pickup_datetime) >= 5, 24, 0)"
)
# Typical city pace, used as a fallback when there is no training data.
_DEFAULT_MINUTES_PER_KM = 2


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Add the duration as ``minutes`` and keep trips with a plausible distance and duration."""
    return (
        trips.withColumn("minutes", expr(TRIP_MINUTES))
        .where(f"trip_distance > 0 AND trip_distance <= {MAX_MILES}")
        .where(f"minutes > 0 AND minutes <= {MAX_MINUTES}")
    )


def monthly_tariffs(trips: DataFrame, months: Period) -> DataFrame:
    """Fit each month's base fare, per-km and per-minute rates to metered fares by least squares.

    A single aggregation computes the central moments for all months, and the normal equations are
    solved in closed form. Coefficients are null if distance and duration are constant or collinear.
    """
    metered = trips.where(
        f"ratecode_id = {METERED_RATE} AND {finite_or_null('fare_amount')} > 0"
    )
    valid_trips = filter_by_pickup_month(
        filter_valid_trips(metered), months
    ).selectExpr("*", f"{TRIP_KM} AS km")
    moments = named_columns(
        trip_count="count(*)",
        both_vary="min(km) < max(km) AND min(minutes) < max(minutes)",
        mean_km="avg(km)",
        mean_minutes="avg(minutes)",
        mean_fare="avg(fare_amount)",
        var_km="var_pop(km)",
        var_minutes="var_pop(minutes)",
        var_fare="var_pop(fare_amount)",
        km_minutes="covar_pop(km, minutes)",
        km_fare="covar_pop(km, fare_amount)",
        minutes_fare="covar_pop(minutes, fare_amount)",
    )
    solution = named_columns(
        determinant="var_km * var_minutes - km_minutes * km_minutes",
        is_unique=f"both_vary AND determinant > {_COLLINEARITY_TOLERANCE} * var_km * var_minutes",
        divisor="if(is_unique, determinant, NULL)",
        per_km="(km_fare * var_minutes - minutes_fare * km_minutes) / divisor",
        per_minute="(minutes_fare * var_km - km_fare * km_minutes) / divisor",
        base_fare="mean_fare - per_km * mean_km - per_minute * mean_minutes",
        unexplained="var_fare - per_km * km_fare - per_minute * minutes_fare",
        rmse="sqrt(if(unexplained < 0, 0, unexplained))",
    )
    fitted = valid_trips.groupBy("pickup_date").agg(*moments).select("*", *solution)
    return fitted.select(
        "pickup_date", "trip_count", "base_fare", "per_km", "per_minute", "rmse"
    )


def predict_durations(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to trips that have a pickup time and a positive distance.

    Trains on the valid trips in ``history``, modelling log duration as a piecewise linear function
    of log distance, plus an effect for each weekday and weekend hour. The log scale limits the
    influence of outliers such as traffic jams and meter faults, so predictions are close to the
    median. Trips with identical features are pre-aggregated, which does not change the fit.
    """
    grouped = filter_valid_trips(history).groupBy(
        "trip_distance", *named_columns(slot=_TIME_SLOT)
    )
    train_df = materialize(
        grouped.agg(*named_columns(label="avg(ln(minutes))", trips="count(*)")), "paces"
    )
    if train_df.isEmpty():
        scored = trips.selectExpr(
            "*", f"ln({TRIP_KM} * {_DEFAULT_MINUTES_PER_KM}) AS prediction"
        )
    else:
        estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="trips")
        model = estimator.fit(_duration_features(train_df))
        scored = model.transform(
            _duration_features(trips.select("*", *named_columns(slot=_TIME_SLOT)))
        )
    minutes_expr = (
        f"greatest(least(exp(prediction), {MAX_MINUTES}), 1 / 60) AS predicted_minutes"
    )
    return scored.selectExpr(*trips.columns, minutes_expr)


def _duration_features(trips: DataFrame) -> DataFrame:
    log_km = f"ln({TRIP_KM})"
    hinge_terms = ", ".join(
        f"greatest({log_km} - ({knot}), 0)" for knot in _DISTANCE_KNOTS
    )
    slot_one_hot = "array_insert(array_repeat(0D, 47), slot + 1, 1D)"
    feature_array = expr(f"array({log_km}, {hinge_terms}) || {slot_one_hot}")
    return trips.withColumn("features", array_to_vector(feature_array))

"""Queries that fit ML models. Predictive models train on earlier data and score later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martflow.functions.trips import picked_up_before
from martflow.models import anomalies, clients, comments, suggestions, trips
from martflow.periods import MART_PERIOD, TRIP_MONTHS
from martflow.plans.ledger import Ledger
from martflow.runtime.workspace import materialize
from martflow.sources.tables import PARAMS, POSTINGS, TRIPS

# Clients registered on or after this date are scored but excluded from training.
NEW_CLIENTS_FROM = date(2020, 7, 1)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's metered tariff: base fare, price per kilometre and price per minute."""
    return trips.monthly_tariffs(TRIPS.read(spark, data_dir), TRIP_MONTHS)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before the last month of ``TRIP_MONTHS`` and predict later trip durations."""
    all_trips = TRIPS.read(spark, data_dir)
    is_training = picked_up_before(TRIP_MONTHS.last)
    holdout_trips = trips.filter_valid_trips(
        all_trips.where(f"NOT {is_training}")
    ).select(
        "tpep_pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "minutes",
    )
    return trips.predict_durations(all_trips.where(is_training), holdout_trips)


def comment_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify comments first seen after ``MART_PERIOD``; train on earlier, mask-labelled ones."""
    postings = POSTINGS.read(spark, data_dir)
    params = PARAMS.read(spark, data_dir)
    labelled_df = materialize(comments.labelled_comments(postings, params), "comments")
    is_new = col("first_date") > MART_PERIOD.last
    return comments.classify_comments(
        labelled_df.where(~is_new), labelled_df.where(is_new).drop("first_date")
    )


def suggest_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest vehicle and food masks from comments that match no mask list."""
    return suggestions.suggest_new_masks(
        POSTINGS.read(spark, data_dir), PARAMS.read(spark, data_dir)
    )


def client_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new client or client of unknown type is an individual."""
    is_established = col("register_date") < NEW_CLIENTS_FROM
    return clients.individual_scores(Ledger.read(spark, data_dir), is_established)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by the frequency and value of payments and receipts."""
    return clients.segment_clients(Ledger.read(spark, data_dir))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each posting's amount, payee and comment relative to its payer."""
    return anomalies.anomaly_scores(Ledger.read(spark, data_dir))

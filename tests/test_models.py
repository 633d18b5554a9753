"""Evaluate models on held-out data or against a reference solution."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from martflow.models import anomalies, comments, suggestions, trips
from martflow.periods import TRIP_MONTHS
from martflow.plans.ledger import Ledger
from martflow.queries import models
from martflow.queries import sql_parts as sql
from martflow.sources.tables import PARAMS, POSTINGS
from tests import small_bank
from tests.small_bank import make_posting
from tests.support import assert_same_rows, query_duckdb, create_dataframe

VALID_TRIPS_SQL = """
SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS minutes
FROM trips
WHERE trip_distance > 0 AND trip_distance <= 100 AND minutes > 0 AND minutes <= 180"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_tariffs_match_least_squares_solution(spark, data_dir):
    query = f"""
        SELECT {sql.PICKUP_MONTH}, list([1, trip_distance * 1.6093, minutes, fare_amount])
        FROM ({VALID_TRIPS_SQL})
        WHERE {sql.IN_TRIP_MONTHS} AND ratecode_id = 1 AND fare_amount > 0 AND isfinite(fare_amount)
        GROUP BY ALL"""
    expected = []
    for month, trip_rows in query_duckdb(data_dir, query):
        features = np.array(trip_rows)[:, :3]
        fares = np.array(trip_rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = math.sqrt(np.mean((features @ coefficients - fares) ** 2))
        expected.append((month, len(trip_rows), *coefficients.tolist(), rmse))
    assert_same_rows(models.fare_regression(spark, data_dir), expected)


def test_tariffs_are_null_when_features_are_collinear(spark):
    def make_trip(month, miles, minutes):
        start = datetime(2021, month, 9)
        return start, start + timedelta(minutes=minutes), miles, 1, 3.0 + minutes**2

    trip_rows = [
        make_trip(1, 2.0, 5),
        *(make_trip(2, 0.1 * n, 3 * n + 1) for n in range(1, 30)),
        *(make_trip(3, 0.7, n) for n in range(1, 30)),
    ]
    schema = """tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        trip_distance double, ratecode_id int, fare_amount double"""
    assert_same_rows(
        trips.monthly_tariffs(create_dataframe(spark, trip_rows, schema), TRIP_MONTHS),
        [
            (date(2021, month, 1), count, *[None] * 4)
            for month, count in ((1, 1), (2, 29), (3, 29))
        ],
    )


def test_duration_is_predicted_for_every_held_out_trip(spark, odd_dir):
    predictions_df = models.trip_duration_model(spark, odd_dir)
    columns = ", ".join(predictions_df.columns[:-1])
    held_out_sql = f"SELECT {columns} FROM ({VALID_TRIPS_SQL}) WHERE tpep_pickup_datetime >= '2021-07-01'"
    assert_same_rows(
        predictions_df.drop("predicted_minutes"), query_duckdb(odd_dir, held_out_sql)
    )
    assert all(
        0 < row.predicted_minutes <= trips.MAX_MINUTES
        for row in predictions_df.collect()
    )


def test_duration_model_outperforms_median_baseline(spark, medium_dir):
    training_clause = (
        f"FROM ({VALID_TRIPS_SQL}) WHERE tpep_pickup_datetime < '2021-07-01'"
    )
    ((median,),) = query_duckdb(medium_dir, f"SELECT median(minutes) {training_clause}")
    rows = models.trip_duration_model(spark, medium_dir).collect()
    total_abs_error = sum(abs(row.minutes - row.predicted_minutes) for row in rows)
    assert total_abs_error < 0.4 * sum(abs(row.minutes - median) for row in rows)


def test_held_out_comments_are_classified_without_masks(spark, medium_dir):
    result_df = models.comment_category_model(spark, medium_dir)
    is_vehicle = sql.matches_mask("'list1'")
    is_food = sql.matches_mask("'list2'")
    label_expr = f"if({is_vehicle}, 'vehicle', if({is_food}, 'food', 'other'))"
    held_out_sql = "SELECT op_comment FROM bank_operation GROUP BY ALL HAVING min(date_op) > '2020-11-05'"
    labelled_sql = f"SELECT op_comment, {label_expr} FROM ({held_out_sql}) WHERE op_comment IS NOT NULL"
    assert_same_rows(
        result_df.drop("predicted_label"), query_duckdb(medium_dir, labelled_sql)
    )
    hits_df = result_df.selectExpr(
        "mask_label", "int(mask_label = predicted_label) AS hit"
    )
    assert (
        min(recall for _, recall in hits_df.groupBy("mask_label").avg("hit").collect())
        > 0.95
    )


@pytest.mark.parametrize("labels", [["food"], ["food", "vehicle"]])
def test_comment_classifier_predicts_only_training_labels(spark, labels):
    train_rows = zip(["сыр", "фургон"], labels)
    train_df = create_dataframe(
        spark, train_rows, "op_comment string, mask_label string"
    )
    test_df = create_dataframe(
        spark, [("за сыр",), ("",), ("🐝\n" * 5_000,)], "op_comment string"
    )
    predictions = dict(comments.classify_comments(train_df, test_df).collect())
    assert len(predictions) == 3 and set(predictions.values()) <= set(labels)
    assert predictions["за сыр"] == "food"


def test_masks_are_suggested_by_payee_and_by_spelling(spark):
    # Synthetic payment comments. The second spelling of "milk" deliberately mixes in Latin letters.
    dairy_comments = ["оплата за молоко"] * 20 + [
        "оплата за ряженку",
        "за «п/ф»",
        "за топлёное масло",
    ]
    office_comments = ["оплата за бумагу"] * 6 + ["оплата за мoлoкo оптом"]
    rows = [
        (payee, text)
        for payee in range(60)
        for text in (dairy_comments if payee < 12 else office_comments)
    ]
    rows += [(None, "МОЛОКОЗАВОДСКОИ\u0306 сбор"), (None, "x"), (1, None)]
    postings_df = create_dataframe(spark, rows, "account_cr int, op_comment string")
    params_df = create_dataframe(
        spark, [("list1", "%фургон%"), ("list2", "%молок%")], PARAMS.schema
    )
    assert_same_rows(
        suggestions.suggest_new_masks(postings_df, params_df).drop("payee_share"),
        [
            ("list2", "%ряженку%", "payees", 12, 12),
            ("list2", "%п/ф%", "payees", 12, 12),
            ("list2", "%топлёное масло%", "payees", 12, 12),
            ("list2", "%мoлoкo%", "spelling", 48, 48),
            ("list2", "%МОЛОКОЗАВОДСКОИ\u0306%", "spelling", 1, 0),
        ],
    )


def test_suggestions_recover_held_out_masks(spark, medium_dir):
    held_out = {
        "%сок%": "list2",
        "% лук%": "list2",
        "%квас%": "list2",
        "%т/с%": "list1",
    }
    params_df = PARAMS.read(spark, medium_dir)
    remaining_df = params_df.where(~params_df.param_value.isin(*held_out))
    suggested_masks = suggestions.suggest_new_masks(
        POSTINGS.read(spark, medium_dir), remaining_df
    ).collect()
    for mask, list_name in held_out.items():
        prefix = mask.replace(" ", "").removesuffix("%")
        assert {
            row[0] for row in suggested_masks if row.param_value.startswith(prefix)
        } == {list_name}
    assert not {row.param_value for row in suggested_masks} & {
        "%номер%",
        "%ДОСТАВКУ%",
        "%ОГУРТ%",
    }


def test_clients_outside_training_set_are_scored(spark, data_dir, medium_dir):
    result_df = models.client_type_model(spark, data_dir)
    query = """
        SELECT client_id,
               CASE WHEN client_type IN ('Ф', 'ФЛ') THEN true
                    WHEN client_type IN ('Ю', 'ЮЛ') THEN false END AS known
        FROM bank_client
        WHERE (known IS NOT NULL AND register_date < '2020-07-01') IS NOT TRUE AND client_id IN (
            SELECT client_id FROM bank_account
            WHERE account_id IN (SELECT unnest([account_db, account_cr]) FROM bank_operation)
        )"""
    assert_same_rows(result_df.drop("score"), query_duckdb(data_dir, query))
    rows = result_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    if data_dir == medium_dir:
        individual_scores = np.array([row.score for row in rows if row.is_individual])
        company_scores = np.array(
            [row.score for row in rows if row.is_individual is False]
        )
        assert np.mean(individual_scores[:, None] > company_scores) > 0.9


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir):
    result_df = models.client_segments(spark, data_dir)
    query = f"""
        WITH {sql.ledger_ctes(sql.HAS_POSTING_DATE)}
        SELECT client_id, ln(1 + count_if(side = 'debit')), ln(1 + count_if(side = 'credit')),
               ln(1 + sum(if(side = 'debit', abs(roubles), 0))),
               ln(1 + sum(if(side = 'credit', abs(roubles), 0)))
        FROM legs GROUP BY client_id"""
    assert_same_rows(result_df.drop("segment"), query_duckdb(data_dir, query))

    matrix = np.array(result_df.drop("client_id").collect())
    points = matrix[:, :4]
    segment_ids = matrix[:, 4].astype(int)
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segment_ids) >= 0.98
    assert ((points - centroids[segment_ids]) ** 2).sum() < 0.3 * len(
        points
    ) * points.var(axis=0).sum()


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(2)

    def make_rent_posting(amount=None, payee=20, comment=None):
        purpose = comment or f"Аренда по счету {rng.randrange(999)}"
        return make_posting(
            10, payee, 1, amount or rng.randrange(900, 1_100), "RUB", purpose
        )

    injected = {
        "amount": make_rent_posting(5_000_000),
        "payee": make_rent_posting(payee=30),
        "purpose": make_rent_posting(comment="Яхта"),
    }
    normal_for_other_payer = [make_posting(30, 11, 1, 5_000_000, "RUB", "Яхта")] * 50
    unique_payee_rows = [
        make_posting(20, payee, 1, 500, "RUB", "Возврат") for payee in range(100, 400)
    ]
    incomplete_rows = [make_posting(99, 20, 1, 500), make_posting(10, 20, 1, 1, "CNY")]
    rows = [
        *(make_rent_posting() for _ in range(100)),
        *injected.values(),
        *normal_for_other_payer,
        *unique_payee_rows,
    ]
    ledger = Ledger.read(spark, small_bank.write(tmp_path, rows + incomplete_rows))

    scored = sorted(
        anomalies.anomaly_scores(ledger).collect(), key=lambda row: -row.score
    )
    assert len(scored) == len(rows + incomplete_rows)
    assert {row.gaps for row in scored[:5] if row.reason == "record"} == {
        "payer",
        "rate",
    }
    scored = [row for row in scored if not row.gaps]
    assert {row.reason: row[:6] for row in scored[:3]} == {
        k: v[:6] for k, v in injected.items()
    }
    assert scored[2].score > 2 * scored[3].score


def test_every_posting_gets_a_finite_score(spark, odd_dir, no_broadcast):
    scored = models.posting_anomaly_scores(spark, odd_dir).collect()
    postings = query_duckdb(odd_dir, f"SELECT {sql.POSTING_FIELDS} FROM bank_operation")
    assert_same_rows([row[:6] for row in scored], postings)
    assert all(0 <= row.score < math.inf for row in scored)

"""Jobs that partially update a table preserve unaffected data and recover from interruption."""

from __future__ import annotations
from decimal import Decimal

import pytest

from martflow.jobs import backfill, bank_ingest, incremental
from martflow.periods import MART_PERIOD
from martflow.plans.ledger import Ledger
from martflow.plans.marts import rounded
from martflow.sources import parquet
from martflow.sources.tables import CLIENT_MART, CLIENTS, MARTS, POSTINGS, TRIPS
from tests import small_bank
from tests.small_bank import november_date, make_posting
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    create_dataframe,
    stopping,
)


def test_backfill_resumes_from_partially_written_day(spark, bank, out):
    def is_last_mart_of_third_day(df, path, key, dates):
        return path == CLIENT_MART.path(out) and dates == [november_date(3)]

    with stopping(parquet, "replace_dates", is_last_mart_of_third_day):
        backfill.backfill_marts(spark, bank, out, MART_PERIOD)
    assert backfill.get_completed_days(spark, out) == {
        november_date(1): 1,
        november_date(2): 1,
    }
    partial_day_files = {
        name for name in list_parquet_files(out) if "2020-11-03" in name
    }
    completed_day_files = list_parquet_files(out) - partial_day_files

    assert (
        backfill.backfill_marts(spark, bank, out, MART_PERIOD) == MART_PERIOD.days()[2:]
    )
    small_bank.assert_expected_marts(spark, out)
    assert partial_day_files and not partial_day_files & list_parquet_files(out)
    assert completed_day_files < list_parquet_files(out)
    assert list(backfill.get_completed_days(spark, out).values()) == [1, 1, 2, 2, 2]
    assert backfill.backfill_marts(spark, bank, out, MART_PERIOD) == []


@pytest.mark.parametrize(
    "stopped_at", [POSTINGS, CLIENT_MART], ids=lambda table: table.name
)
def test_csv_to_marts_can_be_rerun_after_interruption(spark, tmp_path, out, stopped_at):
    delivery_dir = small_bank.write_source_csvs(tmp_path / "csv")
    with stopping(
        parquet, "write_partitioned", lambda _, path, key: path == stopped_at.path(out)
    ):
        bank_ingest.csv_to_marts(spark, delivery_dir, out)
    bank_ingest.csv_to_marts(spark, delivery_dir, out)
    small_bank.assert_expected_marts(spark, out)


def test_merge_delivery_is_idempotent(spark, bank, out):
    def merge(delivery_id, *postings):
        ledger = Ledger.read(
            spark, bank, create_dataframe(spark, postings, POSTINGS.schema)
        )
        incremental.merge_delivery(ledger, out, delivery_id)

    half_cent_posting = make_posting(10, 20, 1, "0.01", "HLF")
    merge(1, half_cent_posting, make_posting(10, 99, 2, 7))
    unaffected_files = {
        name for name in list_parquet_files(out) if "2020-11-02" in name
    }
    second_delivery = (2, half_cent_posting, make_posting(30, 99, 1, 5))
    table_path = incremental.ACCOUNT_DAY_TOTALS.path(out)
    with stopping(
        parquet, "overwrite_partitions", lambda _, path, *keys: path == table_path
    ):
        merge(*second_delivery)
    merge(*second_delivery)
    merge(*second_delivery)

    merged_df = incremental.read_totals_with_outcome(spark, out, 2)
    assert_same_rows(
        merged_df.select(
            "account_id", "cutoff_dt", "payment_amt", "enrollement_amt", "outcome"
        ),
        [
            (10, november_date(1), Decimal("0.01"), 0, "updated"),
            (20, november_date(1), 0, Decimal("0.01"), "updated"),
            (30, november_date(1), 5, 0, "inserted"),
            (10, november_date(2), 7, 0, "kept"),
        ],
    )
    assert unaffected_files < list_parquet_files(out)


def test_input_file_count_does_not_grow_with_deliveries(spark, out):
    input_file_counts = []

    def merge(df):
        input_file_counts.append(len(df.inputFiles()))
        return incremental.add_up(df, ["payment_amt", "enrollement_amt"])

    totals_table = incremental.IncrementalTable(
        incremental.ACCOUNT_DAY_TOTALS, merge, rounded
    )
    changes_df = spark.sql(
        "SELECT 10L account_id, 1L client_id, DATE '2020-11-01' cutoff_dt,"
        " 0.005::decimal(38,8) payment_amt, 0::decimal(38,8) enrollement_amt"
    )
    for delivery_id in range(1, 51):
        totals_table.apply(spark, out, changes_df, delivery_id)
    assert (
        input_file_counts[49] <= input_file_counts[4]
        and len(list_parquet_files(out)) <= 4
    )
    expected = (10, 1, Decimal("0.25"), 0, 1, 50, november_date(1))
    assert_same_rows(incremental.ACCOUNT_DAY_TOTALS.read(spark, out), [expected])

"""Large marts are built and refreshed without shuffling wide rows or losing precision."""

from __future__ import annotations

import re
from decimal import Decimal, localcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from martflow.functions.expressions import named_columns
from martflow.functions.money import split_amount, sum_parts_where
from martflow.jobs import upkeep
from martflow.operators import lookup
from martflow.plans import marts
from martflow.sources import parquet
from martflow.sources.tables import (
    ACCOUNT_MART,
    ACCOUNTS,
    CLIENT_MART,
    CLIENTS,
    MARTS,
    PARAMS,
    PAYMENTS_MART,
    POSTINGS,
    RATES,
)
from tests import small_bank
from tests.small_bank import november_date
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    settings,
    write_lines,
)

SHUFFLE_BY_DAY = re.compile(
    r"Exchange hashpartitioning\((cutoff_dt|date_op)#\d+, \d+\), RE"
)


@pytest.fixture
def plans(spark, no_broadcast, monkeypatch):
    """Treat every table as large and yield the latest write plans, keyed by table name."""
    plans_by_table = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans_by_table[Path(path).stem] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(parquet, "TASK_BYTES", 0)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield plans_by_table


@pytest.mark.parametrize("posted_days", [[], [2, 9]])
def test_changed_owner_scan_prunes_days_with_new_postings(
    spark, bank, out, plans, tmp_path, posted_days
):
    for table in (CLIENTS, ACCOUNTS, POSTINGS, RATES, PARAMS):
        table.copy(spark, bank, out)
    assert not SHUFFLE_BY_DAY.search(plans[POSTINGS.name])
    assert_same_rows(POSTINGS.read(spark, out), small_bank.POSTINGS)

    delivery_dir = tmp_path / "delivery"
    write_lines(delivery_dir / "client" / "part.csv", "header", "3;Петрова;Ф;;")
    for day in posted_days:
        write_lines(
            delivery_dir / "operation" / f"{day}.csv",
            "header",
            f"10;20;{november_date(day)};1;RUB",
        )
    rebuilt_days = upkeep.apply_delivery(spark, out, str(delivery_dir))
    assert rebuilt_days == [
        november_date(day) for day in sorted({1, 2, 4, *posted_days})
    ]
    assert not SHUFFLE_BY_DAY.search(plans["staging"] if posted_days else "")
    pruning_filter = re.search(
        r"PartitionFilters: \[[^\]]*NOT[^\]]*2020-11-02", plans["stale_days"]
    )
    assert bool(pruning_filter) == bool(posted_days)


def test_client_mart_counts_hot_and_regular_keys_once(spark, bank, out, no_broadcast):
    client_ids = [1] * 40 + [2, 2, 3, 404, None]
    rows = [
        (n, client_id, 1, 2, 0, 0, 0, 0, 0, november_date(1))
        for n, client_id in enumerate(client_ids)
    ]
    PAYMENTS_MART.write(create_dataframe(spark, rows, PAYMENTS_MART.schema), out)
    payments_df = PAYMENTS_MART.read(spark, out)
    assert (
        payments_df.where(
            lookup.HotKeys(payments_df, ["client_id"]).condition()
        ).count()
        == 40
    )
    mart_df = marts.build_client_mart(payments_df, CLIENTS.read(spark, bank), tasks=4)
    assert_same_rows(
        mart_df.select("client_id", "total_amt"), [(1, 120), (2, 6), (3, 3)]
    )


def test_sums_of_split_amounts_are_exact(spark):
    max_amount = "9" * 22 + ".99999999"
    groups = [
        ["0.00000001", "0.00499999"],
        ["-0.005", "0.01", "-12345.67891234"],
        ["9999999.99999999"] * 3,
        ["-9999999.99999999", "-10000000", "19999999.99999995"],
        [max_amount, f"-{max_amount}", "0.01"],
        [max_amount] * 2,
    ]
    rows = [
        (n, Decimal(amount), True) for n, group in enumerate(groups) for amount in group
    ]
    df = create_dataframe(
        spark,
        [*rows, (0, Decimal(1), None)],
        "n int, amount_rub decimal(31,8), counts boolean",
    )
    split_df = df.select("*", *named_columns(**split_amount()))
    totals_df = split_df.groupBy("n").agg(
        *named_columns(total=sum_parts_where("counts"))
    )
    with localcontext(prec=38):
        expected = {n: sum(map(Decimal, group)) for n, group in enumerate(groups)}
    assert dict(totals_df.collect()) == expected


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, out):
    def write_and_get_codecs() -> set[str]:
        parquet.write_unpartitioned(spark.range(1, numPartitions=1), out)
        footers = map(pq.read_metadata, Path(out).glob("*.parquet"))
        return {footer.row_group(0).column(0).compression for footer in footers}

    assert write_and_get_codecs() == {"ZSTD"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"SNAPPY"}

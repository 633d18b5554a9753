"""Test CSV and mask file readers, exports and the shared workspace."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martflow.functions.expressions import text_literal
from martflow.jobs import bank_ingest, convert
from martflow.runtime import workspace
from martflow.sources import tables
from martflow.sources.mask_files import read_mask_files
from martflow.sources.tables import BANK_LINES, MARTS
from tests import small_bank
from tests.support import (
    assert_same_rows,
    collect_rows,
    write_lines,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 300,
    "spark.sql.files.openCostInBytes": 1,
}

# Synthetic inputs for each type: valid values first, then deliberately malformed ones.
FIELD_PARSING_CASES = {
    "bigint": {
        "-7": -7,
        "007": 7,
        " 7": None,
        "7.0": None,
        "7\n": None,
        "9" * 19: None,
    },
    "decimal(18,2)": {
        "12,5": Decimal("12.5"),
        "-0.005": Decimal("-0.01"),
        "1e3": None,
        "1,": None,
    },
    "double": {
        "1.5": 1.5,
        "1e3": 1000.0,
        "1d": None,
        "NaN": None,
        "$1": None,
        "\t1": None,
    },
    "date": {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2020": None,
        "2020-1-1": None,
    },
    "timestamp_ntz": {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14": None,
    },
    "string": {" a ": " a ", "": None},
}


def test_text_literal_round_trips_special_characters(spark):
    texts = ["it's", "a\\", "\\%_\\n", "${java.home}", '"', "🐝\n"]
    assert collect_rows(spark.range(1).selectExpr(*map(text_literal, texts))) == [
        tuple(texts)
    ]


def test_type_inference_respects_invalid_value_tolerance(spark, tmp_path, out):
    # Synthetic file with a deliberately malformed last line.
    write_lines(
        tmp_path / "in.csv",
        "PULocationID;AccountNum;Total Amount;DateOpen;Code;Unused",
        "1;00000000000000000001;12,5;2020-01-01;007;",
        "2;40702810000000000002;3;2020-01-02;008;",
        "n/a;40702810000000000003;0.125;н/д;009;",
    )
    strict_df = convert.convert_csv(spark, str(tmp_path / "in.csv"), out, ";")
    assert collect_rows(strict_df.select("pu_location_id", "date_open"))[2] == (
        "n/a",
        "н/д",
    )

    lenient_df = convert.convert_csv(
        spark, str(tmp_path / "in.csv"), out, ";", {"code": "string"}, 0.5
    )
    assert dict(lenient_df.dtypes) == {
        "pu_location_id": "bigint",
        "account_num": "string",
        "total_amount": "decimal(38,3)",
        "date_open": "date",
        "code": "string",
        "unused": "string",
    }
    assert collect_rows(lenient_df)[::2] == [
        (1, "00000000000000000001", Decimal("12.5"), date(2020, 1, 1), "007", None),
        (None, "40702810000000000003", Decimal("0.125"), None, "009", None),
    ]


def test_mostly_numeric_zone_names_remain_strings(spark, tmp_path, out):
    names = ["007", *map(str, range(38)), "Airport"]
    lines = (f"{location_id},1,{name},2" for location_id, name in enumerate(names))
    write_lines(tmp_path / "in.csv", "LocationID,Borough,Zone,ServiceZone", *lines)
    convert.convert_zones(spark, str(tmp_path / "in.csv"), out)
    assert pq.read_table(out)["zone_name"].to_pylist() == names


def test_decimal_exceeding_max_scale_remains_string(spark, tmp_path, out):
    write_lines(tmp_path / "in.csv", "Share", f"0.{'3' * 21}")
    df = convert.convert_csv(spark, str(tmp_path / "in.csv"), out, ";")
    assert collect_rows(df) == [(f"0.{'3' * 21}",)]


def test_whitespace_only_line_is_ingested_as_row(spark, tmp_path, out):
    delivery_dir = small_bank.write_source_csvs(tmp_path / "delivery")
    write_lines(Path(delivery_dir, "rate", "more.csv"), "header", " \t", "")
    bank_ingest.ingest_bank(spark, delivery_dir, out)
    assert_same_rows(
        tables.RATES.read(spark, out), [*small_bank.RATES, (" \t", None, None)]
    )


def test_mask_files_parse_identically_in_utf8_and_cp1251(spark, tmp_path):
    text = " %ёлка №1% ,,\r\n% а\\м %\t,%ёлка №1%"
    (tmp_path / "list1.txt").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "list2.windows-1251.txt").write_bytes(text.encode("cp1251"))
    expected = [
        (file_name, position, file_name[:5], entry)
        for file_name in ("list1.txt", "list2.windows-1251.txt")
        for position, entry in enumerate(
            ["%ёлка №1%", "% а\\м %", "%ёлка №1%"], start=1
        )
    ]
    assert_same_rows(read_mask_files(spark, str(tmp_path)), expected)


@pytest.fixture
def database_settings(spark) -> dict[str, str]:
    """Return settings for an in-memory Derby database in Spark's JVM, with dummy credentials."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return {
        "address": jdbc_url,
        "user": "marts",
        "password": "made-up",
        "schema": "bank",
    }


def test_scratch_tables_use_shared_root_and_drop_independently(spark):
    retained_table, dropped_table = (
        workspace.ScratchTable(spark.range(3), "numbers") for _ in range(2)
    )
    path = Path(urlparse(dropped_table.rows.inputFiles()[0]).path)
    assert path.is_relative_to(urlparse(workspace.shared_root(spark)).path)
    dropped_table.drop()
    assert not path.exists() and retained_table.rows.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.shared_root(configured_session) == "hdfs:///shared"

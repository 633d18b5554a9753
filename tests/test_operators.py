"""Test lookups, the as-of join, ranking and quantiles against reference implementations."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from martflow.operators import quantiles, ranking
from martflow.operators.asof import join_asof
from martflow.operators.lookup import lookup, prefilter_dimension
from martflow.plans import trip_reports
from martflow.runtime import sizing, workspace
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def nothing_is_small(monkeypatch, no_broadcast):
    """Force the large-data code paths, including for side tables and materialized aggregates."""
    monkeypatch.setattr(sizing, "SIDE_TABLE_BYTES", -1)
    monkeypatch.setattr(sizing, "TINY_BYTES", -1)
    monkeypatch.setattr(workspace, "SETTLED_ROWS", 0)


def create_skewed_facts(spark, hot_key: str):
    """Create a fact table in which a third of the rows are exact duplicates with the hot key."""
    key_expr = f"int(if(id % 3 = 0, {hot_key}, id % 5000)) AS key"
    return spark.range(0, 30_000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_matches_regular_join(spark, no_broadcast, how, hot_key):
    facts_df = create_skewed_facts(spark, hot_key)
    dimension_df = spark.range(4_000).selectExpr(
        "nullif(id, 0) AS key", "-id AS detail"
    )
    joined_df = lookup(facts_df, dimension_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(dimension_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, no_broadcast, hot_key):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup(
            create_skewed_facts(spark, hot_key), spark.range(4_000).toDF("key"), "key"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6


def test_dimension_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(10**8).toDF("key").limit(10**7)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(facts_df, spark.range(100).toDF("key"), "key")
    )
    assert not sizing.fits_broadcast(spark.range(10**8), side_table=True)
    assert not sizing.fits_broadcast(spark.createDataFrame([(1,)], "unknown_size int"))


@pytest.mark.parametrize(("limit", "rows_left"), [(3, 2), (2, 5_000)])
def test_dimension_is_prefiltered_only_within_key_limit(
    spark, no_broadcast, monkeypatch, limit, rows_left
):
    monkeypatch.setattr("martflow.operators.lookup.MAX_BROADCAST_KEYS", limit)
    keys_df = create_dataframe(spark, [(1,), (1,), (2,), (None,)], "id bigint")
    assert prefilter_dimension(spark.range(5_000), keys_df).count() == rows_left


def test_asof_join_works_without_broadcast(spark, nothing_is_small):
    entries = [("a", 10, "old"), ("a", 20, "new")]
    series_df = create_dataframe(spark, entries, "name string, since int, entry string")
    expected = [
        ("a", 9, None),
        ("a", 10, "old"),
        ("a", 19, "old"),
        ("a", 20, "new"),
        ("a", 20, "new"),
        ("a", 999, "new"),
        ("a", None, None),
        ("A", 15, None),
        (None, 15, None),
    ]
    facts_df = create_dataframe(
        spark, [row[:2] for row in expected], "name string, moment int"
    )
    joined_df = join_asof(facts_df, series_df, "name", "moment", "since", "left").drop(
        "since"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected)


def test_rows_are_numbered_in_parallel_and_in_order(spark):
    with settings(spark, NO_COALESCE_CONF):
        unsorted_df = spark.range(0, 1_000, 1, 5).selectExpr(
            "id * 7919 % 1000 AS value"
        )
        numbered_df = ranking.number_rows(unsorted_df, ["value"], "row_no")
        assert numbered_df.select(spark_partition_id()).distinct().count() == 16
        assert collect_rows(numbered_df) == [
            (value + 1, value) for value in range(1_000)
        ]


def generate_edge_case_groups() -> dict[str | None, list[float | None]]:
    rng = random.Random(3)
    return {
        "plain": [rng.lognormvariate(1, 1) for _ in range(2_000)],
        "narrow": [5 + rng.random() * 1e-9 for _ in range(999)],
        "adjacent": [1 + rng.randrange(5) * 2**-52 for _ in range(500)],
        "tied": [3.3] * 700 + [1.0, 9.0],
        "wide": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-5, 308) for _ in range(301)
        ],
        "zeros": [0.0, -0.0, 0.0, 5e-324, -5e-324],
        "single": [42.0, None, math.nan, math.inf, -math.inf],
        "no values": [None, math.nan],
        None: [float(n) for n in range(10)],
        **{
            f"{size} values": [rng.random() for _ in range(size)]
            for size in range(2, 32)
        },
    }


def compute_reference_quantiles(values, probabilities):
    sorted_values = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    return [
        sorted_values[max(math.ceil(p * len(sorted_values)), 1) - 1]
        for p in probabilities
        if sorted_values
    ]


def assert_exact_quantiles(spark):
    groups = generate_edge_case_groups()
    probabilities = {
        "lowest": Fraction(0),
        **quantiles.OUTER_DECILES,
        "highest": Fraction(1),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_dataframe(spark, rows, "name string, x double")
    expected = [
        (name, *compute_reference_quantiles(values, probabilities.values()))
        for name, values in groups.items()
    ]
    per_group_df = quantiles.exact_quantiles(df, "x", probabilities, ["name"])
    assert set(collect_rows(per_group_df)) == {row for row in expected if len(row) > 1}
    expected_overall = compute_reference_quantiles(
        [value for _, value in rows], probabilities.values()
    )
    assert collect_rows(quantiles.exact_quantiles(df, "x", probabilities)) == [
        tuple(expected_overall)
    ]


@pytest.mark.parametrize("parts", [quantiles.BRACKET_PARTS, 8])
def test_quantiles_are_exact_regardless_of_pass_count(spark, monkeypatch, parts):
    monkeypatch.setattr(quantiles, "BRACKET_PARTS", parts)
    assert_exact_quantiles(spark)


def test_quantiles_are_exact_when_groups_exceed_broadcast_limit(
    spark, nothing_is_small
):
    assert_exact_quantiles(spark)


@pytest.mark.parametrize(
    ("own_deciles", "expected"),
    [(False, [(1, 8, 4.66), (2, 8, 64.94)]), (True, [(1, 7, 3.73), (2, 7, 65.87)])],
)
@pytest.mark.parametrize("exact", [True, False])
def test_trip_report_matches_hand_computed_values(spark, own_deciles, exact, expected):
    trip_rows = [
        (zone, 1.0, base + n)
        for zone, base in ((2, 101.0), (1, 1.0))
        for n in range(11)
    ]
    schema = "do_location_id bigint, trip_distance double, total_amount double"
    trips_df = create_dataframe(spark, [*trip_rows, (1, 0.0, 5.0)], schema)
    report_df = trip_reports.rank_destinations(trips_df, 10, own_deciles, exact)
    assert [row[:3] for row in report_df.collect()] == expected

"""Test payment network algorithms against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from datetime import date, timedelta

import pytest

from martflow.operators import graph
from martflow.plans.network import find_reachable_accounts
from martflow.queries import network
from martflow.sources.tables import POSTINGS
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_dataframe,
    get_physical_plan,
)

SCHEMA = "account_db bigint, account_cr bigint, date_op date"


def day(offset: int) -> date:
    return date(2020, 11, 1) + timedelta(offset)


def generate_graph_postings() -> list[tuple]:
    """Generate postings with a hub (a third of rows), a long chain, cycles and invalid edges."""
    rng = random.Random(5)

    def sample_account() -> int:
        return rng.choice([0, *(rng.randrange(1, 80) for _ in range(4))])

    chain = rng.sample(range(1_000, 2_000), 60)
    return [
        *(
            (sample_account(), sample_account(), day(rng.randrange(9)))
            for _ in range(300)
        ),
        *((payer, payee, day(0)) for payer, payee in zip(chain, chain[1:])),
        *((payer, payee, day(1)) for payer in (-1, -2, -3) for payee in (-1, -2, -3)),
        (2**63 - 1, -(2**63), day(1)),
        (0, 500, None),
        (600, 600, day(1)),
        (None, 700, day(1)),
        (700, None, day(1)),
    ]


@pytest.fixture(params=["sample", "tangled without broadcasts"])
def data_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("no_broadcast")
    request.getfixturevalue("monkeypatch").setattr(graph, "TINY_BYTES", -1)
    return odd_tables.write(tmp_path, {POSTINGS.name: generate_graph_postings()})


def fetch_transfers(data_dir: str) -> list[tuple]:
    query = "SELECT account_db, account_cr, date_op FROM bank_operation"
    return [
        row
        for row in query_duckdb(data_dir, query)
        if None not in row[:2] and row[0] != row[1]
    ]


def test_groups_match_connected_components(spark, data_dir):
    components: dict[int, set[int]] = {}
    for payer, payee, _ in fetch_transfers(data_dir):
        merged = components.get(payer, {payer}) | components.get(payee, {payee})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (account, min(component), len(component))
        for account, component in components.items()
    ]
    assert_same_rows(network.payment_network_groups(spark, data_dir), expected)


def test_influence_matches_twenty_pagerank_iterations(spark, data_dir):
    edges = [row[:2] for row in fetch_transfers(data_dir)]
    accounts = {account for edge in edges for account in edge}
    out_degree = Counter(payer for payer, _ in edges)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degree[account]
        )
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for payer, payee in edges:
            contributions[payee] += scores[payer] / out_degree[payer]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * total
            for account, total in contributions.items()
        }
    assert_same_rows(network.account_influence_rank(spark, data_dir), scores.items())


def test_money_trail_matches_temporal_breadth_first_search(spark, data_dir):
    out_edges = defaultdict(list)
    for payer, payee, posting_date in fetch_transfers(data_dir):
        if posting_date:
            out_edges[payer].append((payee, posting_date))
    source = min(out_edges, key=lambda payer: (-len(out_edges[payer]), payer))

    hops = {(source, date.min): 0}
    queue = deque(hops)
    while queue:
        account, arrival_date = state = queue.popleft()
        for next_state in out_edges[account]:
            if next_state[1] >= arrival_date and next_state not in hops:
                hops[next_state] = hops[state] + 1
                queue.append(next_state)
    arrivals = defaultdict(dict)
    for (account, posting_date), hop_count in hops.items():
        arrivals[account][posting_date] = hop_count
    del arrivals[source]

    expected = [
        (target, source, min(hops_by_date), min(hops_by_date.values()))
        for target, hops_by_date in arrivals.items()
    ]
    assert_same_rows(network.money_trail(spark, data_dir), expected)


def test_longer_path_with_earlier_arrival_reaches_more_accounts(spark):
    edges = [
        (1, 4, 9),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 2),
        (4, 5, 3),
        (5, 6, 2),
        (5, 1, 4),
    ]
    postings_df = create_dataframe(
        spark, [(payer, payee, day(n)) for payer, payee, n in edges], SCHEMA
    )
    assert_same_rows(
        find_reachable_accounts(postings_df, source_id=1),
        [(2, 1, day(1), 1), (3, 1, day(1), 2), (4, 1, day(2), 1), (5, 1, day(3), 4)],
    )


def test_200_hop_traversal_prunes_edge_buckets(spark, monkeypatch):
    monkeypatch.setattr(graph, "BUCKET_BYTES", 500)
    original_lookup, edges_read = graph.lookup, []

    def spy_lookup(edges_df, *args, **kwargs):
        edges_read.append(edges_df)
        return original_lookup(edges_df, *args, **kwargs)

    monkeypatch.setattr(graph, "lookup", spy_lookup)
    postings_df = create_dataframe(
        spark, [(n, n + 1, day(n // 50)) for n in range(200)], SCHEMA
    )
    expected = [(n + 1, 0, day(n // 50), n + 1) for n in range(200)]
    assert_same_rows(find_reachable_accounts(postings_df, source_id=0), expected)
    assert edges_read[150].count() < 50
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(edges_read[150])


def test_round_trip_payments_finds_all_three_account_cycles(spark, data_dir):
    edge_counts = Counter(row[:2] for row in fetch_transfers(data_dir))
    expected = [
        (a, b, c, edge_counts[a, b], edge_counts[b, c], edge_counts[c, a])
        for a, b in edge_counts
        for payer, c in edge_counts
        if payer == b and (c, a) in edge_counts and a < min(b, c)
    ]
    assert expected
    assert_same_rows(network.round_trip_payments(spark, data_dir), expected)

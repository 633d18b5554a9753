"""Graph queries on payments between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans import network
from martflow.sources.tables import POSTINGS


def payment_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph to expose isolated account groups."""
    return network.find_account_components(POSTINGS.read(spark, data_dir))


def account_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's centrality in the payment graph using PageRank."""
    return network.compute_account_pagerank(POSTINGS.read(spark, data_dir))


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from the most frequent payer through time-ordered payments."""
    return network.find_reachable_accounts(POSTINGS.read(spark, data_dir))


PAYMENT_RINGS_SQL = """
WITH steps AS (
    SELECT account_db AS payer, account_cr AS payee, count(*) AS postings
    FROM bank_operation
    WHERE account_db <> account_cr
    GROUP BY ALL
)
SELECT ab.payer AS account_a, bc.payer AS account_b, ca.payer AS account_c,
       ab.postings AS ab_count, bc.postings AS bc_count, ca.postings AS ca_count
FROM steps ab
JOIN steps bc ON bc.payer = ab.payee
JOIN steps ca ON ca.payer = bc.payee AND ca.payee = ab.payer
WHERE ab.payer < bc.payer AND ab.payer < ca.payer"""


def round_trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-account payment cycles, which inflate turnover."""
    return network.find_payment_cycles(POSTINGS.read(spark, data_dir))

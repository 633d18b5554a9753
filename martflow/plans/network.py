"""Graph analysis of payments between accounts.

Every posting between two distinct, non-null account ids is an edge from payer to payee. Amounts
are ignored, and the ids do not have to exist in the accounts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from martflow.operators import graph


def find_account_components(postings: DataFrame) -> DataFrame:
    """Label each account with the lowest account id and the size of its connected component."""
    components = graph.connected_components(_transfer_edges(postings))
    return components.toDF("account_id", "group_id", "group_size")


def compute_account_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, weighting edges by posting count."""
    return graph.page_rank(_weighted_edges(postings), iterations).toDF(
        "account_id", "score"
    )


def find_reachable_accounts(
    postings: DataFrame, source_id: int | None = None
) -> DataFrame:
    """Find accounts that a source's funds could reach, with the earliest date and minimum hops.

    Args:
        source_id: The source account. Defaults to the account with the most outgoing transfers.
    """
    dated_edges = _transfer_edges(postings).where("moment IS NOT NULL")
    if source_id is None:
        top_payer = (
            dated_edges.groupBy("src").count().orderBy(desc("count"), "src").first()
        )
        # With no transfers, the result is empty for any source.
        source_id = top_payer["src"] if top_payer else 0
    return graph.earliest_arrivals(dated_edges.distinct(), source_id).select(
        col("node").alias("account_id"),
        lit(source_id).cast("bigint").alias("source_id"),
        col("earliest").alias("earliest_date"),
        col("hops").alias("min_hops"),
    )


def find_payment_cycles(postings: DataFrame) -> DataFrame:
    """Find all directed cycles of three accounts, with the posting count for each edge."""
    return graph.directed_triangles(_weighted_edges(postings)).toDF(
        "account_a", "account_b", "account_c", "ab_count", "bc_count", "ca_count"
    )


def _transfer_edges(postings: DataFrame) -> DataFrame:
    transfers = postings.where("account_db != account_cr")
    return transfers.select("account_db", "account_cr", "date_op").toDF(
        "src", "dst", "moment"
    )


def _weighted_edges(postings: DataFrame) -> DataFrame:
    return (
        _transfer_edges(postings).groupBy("src", "dst").agg(count("*").alias("weight"))
    )

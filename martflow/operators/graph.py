"""Algorithms over a directed graph, given as a DataFrame of edges from ``src`` to ``dst``.

Node ids are numeric. Edges have no null endpoints and no self-loops, and where a ``weight`` is
required, there is one edge per ordered pair. A hub may touch a large share of all edges, so joins
on a node are salted and incoming values are aggregated map-side. Each iteration is materialized in
the shared workspace, which truncates lineage and limits executor loss to recomputing one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martflow.functions.expressions import named_columns
from martflow.operators.lookup import SALT, HotKeys, lookup, lookup_roles
from martflow.runtime.sizing import (
    TASK_BYTES,
    TINY_BYTES,
    fits_broadcast,
    input_bytes,
    shuffle_partitions,
)
from martflow.runtime.workspace import (
    ScratchTable,
    StepTable,
    materialize,
    new_path,
    materialize_aggregate,
)

_ENDPOINT_COLUMNS = {"tail": "src", "head": "dst"}

# Target input size per edge bucket. Buckets grow beyond it once _MAX_BUCKETS is reached.
BUCKET_BYTES = TASK_BYTES
_MAX_BUCKETS = 16_384


def connected_components(edges: DataFrame, point_at_hubs: bool = False) -> DataFrame:
    """Return each ``node`` with the lowest id in its ``component`` and that component's ``size``.

    Direction is ignored. The graph is contracted until no edge is left: every node merges into the
    neighbour with the lowest hash. Rehashing at each step shrinks even a long chain by a constant
    factor, so the number of steps is logarithmic and each step does less work than the last. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).

    Args:
        point_at_hubs: Hint that the edges mostly form stars around their ``dst``. The first step
            then merges into ``dst``, contracting each star at once. Does not affect the result.
    """
    leader_mappings = []
    initial_edges = (
        edges.where("src != dst")
        if point_at_hubs
        else _to_undirected(edges, "src", "dst")
    )
    edge_table = ScratchTable(initial_edges.select("src", "dst"), "links")
    for step in count():
        leaders = _choose_leaders(
            edge_table.rows, step, towards_dst=point_at_hubs and step == 0
        )
        leader_mappings.append(materialize(leaders, "leaders"))
        relabelled = lookup_roles(
            edge_table.rows, leader_mappings[-1], "node", _ENDPOINT_COLUMNS, "inner"
        )
        contracted = ScratchTable(
            _to_undirected(relabelled, "tail.leader", "head.leader"), "links"
        )
        edge_table.drop()
        edge_table = contracted
        if edge_table.rows.isEmpty():
            break

    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _resolve_leaders(leader_mappings.pop(), labels)
    labels = materialize(labels, "labels")
    components = labels.groupBy("leader").agg(
        *named_columns(component="min(node)", size="count(*)")
    )
    return lookup(labels, components, "leader", "inner").drop("leader")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of iterations.

    A node distributes its score over its outgoing edges in proportion to ``weight``. A dangling
    node distributes it uniformly over all nodes.

    All mass not propagated along an edge is teleported uniformly, so the loop only propagates one
    uniform vector and needs no global sum per iteration. The final score is the sum of those steps,
    with step ``k`` weighted by the per-node teleport mass from ``k`` iterations before the end.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    outflows = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    damped_weight = (col("weight") / col("outflow") * damping).alias("passed_on")
    transitions = materialize(
        lookup(edges, outflows, "src").select("src", "dst", damped_weight), "links"
    )

    steps = StepTable(spark, "walk")
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    mass = steps.add(nodes.selectExpr("node", "1D AS mass"))
    with _prepare_source_join(
        transitions, small_nodes=fits_broadcast(outflows)
    ) as join_out_edges:
        for _ in range(iterations):
            contributions = join_out_edges(
                mass.withColumnRenamed("node", "src")
            ).groupBy(*named_columns(node="dst"))
            mass = steps.add(
                contributions.agg(*named_columns(mass="sum(mass * passed_on)"))
            )

    mass_by_step = dict(steps.rows.groupBy("step").agg(F.sum("mass")).collect())
    step_weights: list[float] = []
    for _ in range(iterations + 1):
        # Scores sum to 1, so the teleport mass is whatever was not propagated from earlier steps.
        propagated = sum(
            weight * mass_by_step.get(step, 0)
            for step, weight in enumerate(step_weights, start=1)
        )
        step_weights.insert(0, (1 - propagated) / mass_by_step.get(0, 1))
    score = F.sum(col("mass") * lit(step_weights)[col("step")])
    return steps.rows.groupBy("node").agg(score.alias("score"))


def earliest_arrivals(edges: DataFrame, source: int) -> DataFrame:
    """Return the nodes reachable from ``source`` along edges with non-decreasing ``moment``.

    Each has its ``earliest`` arrival and minimum ``hops``, which may come from different paths.
    The search is breadth-first, and revisits a node only when a longer path arrives earlier.
    Edges are hash-partitioned into buckets by source. Each step reads only its frontier's buckets
    and a single table of best arrivals, so its cost does not grow with search depth.
    """
    spark = edges.sparkSession
    moment_type = dict(edges.dtypes)["moment"]
    num_buckets = min(
        max(math.ceil(input_bytes(edges) / BUCKET_BYTES), 1), _MAX_BUCKETS
    )
    path = new_path(spark, "edges")
    edges = edges.where(col("dst") != source).select("src", "dst", "moment")
    edges = edges.withColumn("bucket", pmod(xxhash64("src"), lit(num_buckets)))
    edges.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    edges = spark.read.schema(edges.schema).parquet(path)
    hot_sources = HotKeys(edges, ["src"])
    scratch_tables: list[ScratchTable] = []

    def relax_edges(
        previous_arrivals: list[DataFrame], traversed_edges: DataFrame, hops: int
    ) -> DataFrame:
        null_earliest = f"CAST(NULL AS {moment_type}) AS earliest"
        candidates = traversed_edges.selectExpr(
            "dst AS node", null_earliest, f"{hops} AS hops", "moment"
        )
        for df in previous_arrivals:
            candidates = candidates.unionByName(
                df.drop("improved"), allowMissingColumns=True
            )
        aggregates = named_columns(
            earliest="least(min(earliest), min(moment))",
            hops="min(hops)",
            improved="min(earliest) IS NULL OR min(moment) < min(earliest)",
        )
        if input_bytes(candidates) <= TINY_BYTES:
            return materialize_aggregate(
                candidates.coalesce(1).groupBy("node").agg(*aggregates), "arrivals"
            )
        scratch_tables.append(
            ScratchTable(candidates.groupBy("node").agg(*aggregates), "arrivals")
        )
        if len(scratch_tables) > 1:
            scratch_tables.pop(0).drop()
        return scratch_tables[0].rows

    arrivals = relax_edges([], edges.where(col("src") == source), 1)
    for hops in count(2):
        frontier = arrivals.where("improved").selectExpr("node AS src", "earliest")
        frontier_buckets = frontier.selectExpr(f"pmod(xxhash64(src), {num_buckets})")
        if input_bytes(frontier_buckets) > TINY_BYTES:
            frontier_buckets = frontier_buckets.distinct()
        bucket_ids = {bucket_id for (bucket_id,) in frontier_buckets.collect()}
        if not bucket_ids:
            return arrivals.drop("improved")
        candidate_edges = edges.where(f"bucket IN ({', '.join(map(str, bucket_ids))})")
        frontier_edges = lookup(
            candidate_edges,
            frontier,
            "src",
            "left_semi",
            where="moment >= earliest",
            hot_keys=hot_sources,
        )
        arrivals = relax_edges([arrivals], frontier_edges, hops)


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each directed 3-cycle ``a``, ``b``, ``c`` once, with weights ``ab``, ``bc``, ``ca``.

    ``a`` is the lowest id. Nodes are ranked by degree, and each adjacency list holds only
    higher-ranked neighbours. For ``m`` edges a list has at most ``sqrt(2 * m)`` entries, and a hub's
    is nearly empty. A cycle is found by intersecting two lists at the edge opposite its top-ranked
    node, so neighbour pairs are never enumerated. See Schank and Wagner, "Finding, counting and
    listing all triangles in large graphs" (WEA 2005).
    """
    edges = materialize(edges, "edges")
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    edges_with_degrees = lookup_roles(
        edges, materialize(degrees, "degrees"), "node", _ENDPOINT_COLUMNS, "inner"
    )
    weight_maps = named_columns(
        outgoing="map_from_entries(collect_list((dst, weight)) FILTER (WHERE ascends))",
        incoming="map_from_entries(collect_list((src, weight)) FILTER (WHERE NOT ascends))",
    )
    adjacency = materialize(
        edges_with_degrees.selectExpr(
            "*", "array(tail.count, src) < array(head.count, dst) AS ascends"
        )
        .groupBy(*named_columns(node="if(ascends, src, dst)"))
        .agg(*weight_maps),
        "neighbours",
    )

    candidate_edges = edges
    for endpoint, direction in (("dst", "outgoing"), ("src", "incoming")):
        neighbours = adjacency.where(f"size({direction}) > 0").selectExpr(
            f"node AS {endpoint}", direction
        )
        candidate_edges = lookup(
            candidate_edges,
            neighbours,
            endpoint,
            "inner",
            hot_keys=HotKeys(edges, [endpoint]),
        )
    third_node = (
        "explode(array_intersect(map_keys(outgoing), map_keys(incoming))) AS third"
    )
    cycles = candidate_edges.selectExpr("*", third_node).selectExpr(
        "array(src, dst, third) AS nodes",
        "array(weight, outgoing[third], incoming[third]) AS weights",
        "int(array_position(nodes, array_min(nodes))) - 1 AS lowest",
    )
    return cycles.selectExpr(
        *(
            f"nodes[(lowest + {n}) % 3] AS {name}"
            for n, name in enumerate(["a", "b", "c"])
        ),
        *(
            f"weights[(lowest + {n}) % 3] AS {name}"
            for n, name in enumerate(["ab", "bc", "ca"])
        ),
    )


@contextmanager
def _prepare_source_join(
    edges: DataFrame, small_nodes: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the edges to a table on ``src``, shuffling them at most once."""
    if small_nodes:
        yield lambda nodes: lookup(edges, nodes, "src", "inner")
        return
    hot_keys = HotKeys(edges, ["src"])
    salted_edges = hot_keys.scatter(edges).repartition(
        shuffle_partitions(edges.sparkSession), "src", SALT
    )
    salted_edges = salted_edges.sortWithinPartitions("src", SALT).persist()
    try:
        yield lambda nodes: salted_edges.join(hot_keys.replicate(nodes), ["src", SALT])
    finally:
        salted_edges.unpersist()


def _to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = named_columns(
        src=f"least({src_col}, {dst_col})", dst=f"greatest({src_col}, {dst_col})"
    )
    return edges.where(f"{src_col} != {dst_col}").select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, step: int, towards_dst: bool) -> DataFrame:
    """Pick each node's leader: the lowest-hash candidate, given one candidate per incident edge."""
    min_hash_endpoint = f"if(xxhash64({step}, src) < xxhash64({step}, dst), src, dst)"
    candidate_expr = "dst" if towards_dst else min_hash_endpoint
    candidates = edges.selectExpr(
        f"{candidate_expr} AS offer", "explode(array(src, dst)) AS node"
    )
    return candidates.groupBy("node").agg(
        *named_columns(leader=f"min_by(offer, xxhash64({step}, offer))")
    )


def _resolve_leaders(leaders: DataFrame, later_leaders: DataFrame) -> DataFrame:
    """Replace each leader with the one it was merged into in later steps, if any."""
    final_leaders = later_leaders.selectExpr("node AS leader", "leader AS final")
    return lookup(leaders, final_leaders, "leader").selectExpr(
        "node", "coalesce(final, leader) AS leader"
    )

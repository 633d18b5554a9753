"""Exact top-k vector search using one KD-tree per shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, monotonically_increasing_id, xxhash64
from pyspark.sql.types import IntegralType

from martflow.functions.expressions import named_columns
from martflow.llm.kdtree import METRICS, KDTree
from martflow.operators.lookup import join_unskewed
from martflow.operators.ranking import top_per_group
from martflow.runtime.workspace import materialize

# Approximate number of components per task on each side (vectors and queries): 16 MB as doubles.
TILE_VALUES = 2_000_000
# Small tables are still sharded across the cores, down to this many rows per shard.
_MIN_SHARD_ROWS = 1_000
_LONG = np.iinfo(np.int64)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = False,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors are hash-partitioned into shards and queries into blocks, regardless of their values.
    Each task processes one tile, a (shard, block) pair. Every block first searches a single shard.
    The resulting k-th scores serve as lower bounds in all other shards, to prune bounding boxes and
    filter out candidates. Pruning eliminates most vectors in low-dimensional or clustered data, but
    few when there are many independent dimensions, where the cost approaches brute force.

    Args:
        vectors: ``vec_id`` and ``embedding``. Duplicate rows are treated as separate candidates.
        queries: ``query_id`` and ``embedding``. Deduplicated by id, keeping the smallest vector.
        metric: ``inner_product``, or ``euclidean``, which scores the negated squared distance.
        skip_own_id: Exclude vectors that have the same id as the query.

    Ties go to the smaller ``vec_id``; if there are fewer than ``k`` vectors, all are returned.
    Scores are doubles, or exact longs clamped to the long range if both sides hold integers. Rows
    with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors
    are zero-padded. No other column is read, and the result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {sorted(METRICS)}")
    integer_scores = _has_integer_embeddings(vectors) and _has_integer_embeddings(
        queries
    )
    search = _TopKSearch(k, metric, skip_own_id, integer_scores)
    # Materialize the nondeterministic hash so that retried tasks assign rows to the same shards.
    row_hash = xxhash64(monotonically_increasing_id())
    points = materialize(
        _select_valid_vectors(vectors, "vec_id").withColumn("ticket", row_hash),
        "vectors",
    )
    unique_queries = (
        _select_valid_vectors(queries, "query_id")
        .groupBy("id")
        .agg(*named_columns(vector="min(vector)"))
    )
    unique_queries = materialize(unique_queries, "queries")

    (num_points, point_components), (_, query_components) = (
        _count_vectors_and_components(points),
        _count_vectors_and_components(unique_queries),
    )
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        num_points // _MIN_SHARD_ROWS,
    )
    num_shards = max(1, parallelism, math.ceil(point_components / tile_values))
    num_blocks = max(1, math.ceil(query_components / tile_values))
    points = points.selectExpr(
        "id",
        "vector",
        f"pmod(ticket, {num_shards}) AS shard",
        _explode_range("block", num_blocks),
    )
    unique_queries = unique_queries.selectExpr(
        "*", f"pmod(xxhash64(id), {num_blocks}) AS block"
    )

    initial_shard = f"block % {num_shards}"
    initial_queries = unique_queries.selectExpr(
        "*", f"{initial_shard} AS shard", f"CAST(NULL AS {search.score_type}) floor"
    )
    initial_hits = materialize(
        search.tiles(points.where(f"shard = {initial_shard}"), initial_queries),
        "neighbours",
    )
    lower_bounds = initial_hits.groupBy(*named_columns(id="query_id")).agg(
        *named_columns(floor=f"if(count(*) = {k}, min(score), NULL)")
    )
    bounded_queries = join_unskewed(
        unique_queries, lower_bounds, "id", "left"
    ).selectExpr("*", _explode_range("shard", num_shards))
    remaining_hits = search.tiles(
        points.where(f"shard != {initial_shard}"),
        bounded_queries.where(f"shard != {initial_shard}"),
    )
    top_hits = top_per_group(
        initial_hits.union(remaining_hits),
        ["query_id"],
        [desc("score"), asc("vec_id")],
        k,
    )
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    metric: str
    skip_own_id: bool
    integers: bool

    @property
    def score_type(self) -> str:
        return "long" if self.integers else "double"

    def tiles(self, points: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top-k hits per query within each (shard, block) tile."""
        tiles = points.groupBy("shard", "block").cogroup(
            queries.groupBy("shard", "block")
        )
        schema = f"query_id long, vec_id long, score {self.score_type}"
        return tiles.applyInArrow(lambda shard, block: self._tile(shard, block), schema)

    def _tile(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return self._hits(*np.empty((3, 0), np.int64))
        points, queries = self._matrices(shard["vector"], block["vector"])
        query_ids = block["id"].to_numpy()
        lower_bounds = block["floor"].fill_null(0).to_numpy().astype(points.dtype)
        lower_bounds[
            block["floor"].is_null().to_numpy() | (lower_bounds == _LONG.min)
        ] = -np.inf
        tree = KDTree(shard["id"].to_numpy(), points, METRICS[self.metric])
        scores, ids = tree.search(
            queries, self.k, lower_bounds, query_ids if self.skip_own_id else None
        )
        hit_indices = np.nonzero(scores > -np.inf)
        return self._hits(
            query_ids[hit_indices[0]], ids[hit_indices], scores[hit_indices]
        )

    def _matrices(self, *columns: pa.ChunkedArray) -> list[np.ndarray]:
        """Build zero-padded matrices of equal width, in a dtype that keeps integer products exact."""
        lengths = [pc.list_value_length(column).to_numpy() for column in columns]
        values = [pc.list_flatten(column).to_numpy() for column in columns]
        width = max(1, *(int(arr.max()) for arr in lengths))
        max_abs = max(np.abs(arr.astype(np.float64)).max(initial=0) for arr in values)
        needs_longdouble = self.integers and 4 * width * max_abs**2 >= 2**53
        matrices = []
        for row_lengths, components in zip(lengths, values):
            matrix = np.zeros(
                (len(row_lengths), width),
                np.longdouble if needs_longdouble else np.float64,
            )
            matrix[np.arange(width) < row_lengths[:, None]] = components
            matrices.append(matrix)
        return matrices

    def _hits(
        self, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        if self.integers:
            scores = np.clip(scores, _LONG.min, _LONG.max)
        scores = scores.astype(np.int64 if self.integers else np.float64)
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})


def _has_integer_embeddings(df: DataFrame) -> bool:
    return isinstance(df.schema["embedding"].dataType.elementType, IntegralType)


def _select_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    element_type = "long" if _has_integer_embeddings(df) else "double"
    return df.selectExpr(
        f"bigint({id_col}) AS id", f"CAST(embedding AS array<{element_type}>) AS vector"
    ).where("id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))")


def _count_vectors_and_components(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their total number of components."""
    return tuple(
        df.selectExpr("count(*)", "coalesce(sum(greatest(size(vector), 1)), 0)").first()
    )


def _explode_range(alias: str, count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L)) AS {alias}"

"""Mix corpus sources to target weights without sorting the documents.

Each document has a deterministic hash. A source is repeated for as many full epochs as its target
allows, and documents below a hash threshold are sampled once more. The threshold is found by
histogram refinement: sizes are summed by source and hash bucket, and only the bucket that crosses
the target is subdivided. A larger budget only raises thresholds, so its mix is a superset of the
mix for any smaller budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from martflow.functions.expressions import named_columns
from martflow.llm.frames import (
    join_null_safe,
    empty_dataframe,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.operators.lookup import HotKeys, lookup
from martflow.operators.ranking import number_rows
from martflow.runtime.workspace import materialize, materialize_aggregate

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for each budget.

    Attributes:
        quotas: For each ``budget`` and ``source``: ``source_size``, ``target``, the number of full
            ``epochs``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def weigh(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

        Input columns are preserved unless an output column has the same name. Sources missing from
        the plan get zero copies.
        """
        taken_sql = "copies * greatest(bigint(row_size), 0) AS taken"
        results = struct("source_size", "target", "copies", expr(taken_sql))
        return restore_input_columns(self._with_copies(docs, budget), results)

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled mix, with one row per copy of each input row."""
        explode_sql = "explode(array_repeat(0, int(copies)))"
        return restore_input_columns(
            self._with_copies(docs, budget).selectExpr("*", explode_sql)
        )

    def _with_copies(self, docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the plan has the budgets {self.budgets}, not {budget}")
        quotas = self.quotas.where(col("budget") == float(budget))
        joined = join_null_safe(
            prefix_input_columns(docs, **_sampling_columns(self.seed)), quotas, "source"
        )
        return joined.selectExpr(
            "*", "coalesce(epochs + int(hash < threshold), 0) AS copies"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of documents with a ``doc_id``, a ``source`` and a ``size`` in words or tokens.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights assigned cyclically to the sources in code point order, nulls last.
        budgets: The size of each mix, as a multiple of the corpus size. All are planned together.
        max_epochs: Maximum number of copies of a document. A capped source's shortfall is
            redistributed by weight among the others, or left unfilled if none can supply it.

    Each source's sampled size is within half a document of its target. The result is deterministic
    for a given input and seed. Null is treated as its own source, and null or negative sizes count
    as 0. Rows with the same id are sampled together, as are null-id rows with the same size. Empty
    input produces an empty mix.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError("there must be weights and budgets, and none may be negative")
    sampling_cols = (
        column.alias(name) for name, column in _sampling_columns(seed).items()
    )
    doc_sizes = materialize(
        docs.select(*sampling_cols, *named_columns(size="greatest(bigint(size), 0)")),
        "sizes",
    )
    sources = materialize_aggregate(
        doc_sizes.groupBy("source").agg(*named_columns(source_size="sum(size)")),
        "sources",
    )
    sources = materialize_aggregate(_with_source_weights(sources, weights), "sources")

    budgets = tuple(dict.fromkeys(budgets))
    budget_levels = (
        f"({float(budget)}D, {_solve_target_per_weight(sources, budget, max_epochs)}D)"
        for budget in budgets
    )
    targets = sources.selectExpr(
        "*", f"inline(array({', '.join(budget_levels)})) AS (budget, level)"
    ).selectExpr(
        "budget",
        "source",
        "source_size",
        f"least(double({max_epochs} * source_size), weight * level) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    thresholds = _sampling_thresholds(doc_sizes.where("size > 0"), targets)
    quotas = lookup(targets, thresholds, ["budget", "source"], null_is_key=True)
    return MixPlan(
        materialize_aggregate(quotas.fillna({"threshold": 0}), "quotas"), budgets, seed
    )


def _sampling_columns(seed: int) -> dict[str, Column]:
    """Return the ``source`` and seeded ``hash`` columns used to sample documents."""
    hash_key_sql = "bigint(doc_id), if(doc_id IS NULL, string(size), NULL)"
    return {
        "source": col("source").cast("string"),
        "hash": expr(
            f"shiftrightunsigned(xxhash64({seed}L, {hash_key_sql}), {64 - _HASH_BITS})"
        ),
    }


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = pa.array(weights, pa.string())
        values = pa.array(weights.values(), pa.float64())
        weights_df = sources.sparkSession.createDataFrame(
            pa.table({"source": names, "weight": values})
        )
        return lookup(sources, weights_df, "source", null_is_key=True).fillna(
            {"weight": 0.0}
        )
    ranked = number_rows(
        sources.selectExpr("*", "isnull(source) last"), ["last", "source"], "n"
    )
    weight = lit([float(w) for w in weights])[
        ((col("n") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _solve_target_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Return the target size per unit of weight after redistributing capped sources' shortfall."""
    target_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = f"weight * {target_per_weight}D >= {max_epochs} * source_size"
        n_capped, corpus_size, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            "sum(source_size)",
            f"sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return target_per_weight
        target_per_weight = (
            budget * corpus_size - max_epochs * capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash thresholds that sample the remainder of each target after its full epochs."""
    keys = ["budget", "source"]
    hot_keys = HotKeys(doc_sizes, ["source"])
    pending = targets.selectExpr(
        *keys, "0L AS prefix", "target - epochs * source_size AS wanted"
    )
    pending = pending.where("wanted > 0")
    thresholds = empty_dataframe(
        doc_sizes.sparkSession, budget="double", source="string", threshold="long"
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if pending.isEmpty():
            break
        matches_prefix = f"shiftright(hash, {shift + _BUCKET_BITS}) = prefix"
        histogram = (
            lookup(
                doc_sizes,
                pending,
                "source",
                "inner",
                where=matches_prefix,
                null_is_key=True,
                hot_keys=hot_keys,
            )
            .groupBy(
                *keys, "wanted", *named_columns(prefix=f"shiftright(hash, {shift})")
            )
            .agg(
                *named_columns(
                    total="sum(size)", lowest="min(hash)", highest="max(hash)"
                )
            )
        )
        preceding_total = (
            "sum(total) OVER (PARTITION BY budget, source ORDER BY prefix) - total"
        )
        remaining = histogram.withColumn(
            "wanted", expr(f"wanted - ({preceding_total})")
        )
        boundary = materialize_aggregate(
            remaining.where("wanted >= 0 AND wanted < total"), "boundary"
        )
        # Include a single-hash bucket only if that brings the sampled size closer to the target.
        resolved = boundary.where("lowest = highest")
        thresholds = thresholds.union(
            resolved.selectExpr(*keys, "lowest + int(2 * wanted > total)")
        )
        pending = boundary.where("lowest < highest").select(*keys, "prefix", "wanted")
    return thresholds

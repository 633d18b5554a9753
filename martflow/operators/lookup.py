"""Skew-aware joins of facts to a dimension, using broadcasting or key salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from martflow.runtime.sizing import (
    MIB,
    TINY_BYTES,
    fits_broadcast,
    input_bytes,
    shuffle_partitions,
)

SALT = "_salt"

# Below this size a single task can process all the facts, so salting is skipped.
MIN_SALTED_BYTES = TINY_BYTES
MAX_BROADCAST_KEYS = 1_000_000

_SAMPLE_BYTES = 2 * MIB
_MIN_SAMPLE_FRACTION = 1e-4
# A stream cannot be sampled in advance, so every key gets this many salt values.
_STREAM_SALTS = 16


class HotKeys:
    """Detect and salt the keys that would overload a shuffle partition.

    Hot keys are detected lazily from a sample of the key columns of ``df``. The sample affects only
    partitioning, never the join result. A key is hot if it exceeds half an average partition, so
    the number of keys collected is at most twice the number of partitions.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows = df
        self._keys = list(keys)
        self._columns = 1
        self._origin: HotKeys | None = None

    @classmethod
    def among(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect values that are hot in any of ``columns`` from a single sample; see ``on``."""
        hot_keys = cls(
            df.selectExpr(f"explode(array({', '.join(columns)})) AS key"), ["key"]
        )
        hot_keys._columns = len(columns)
        return hot_keys

    def on(self, column: str) -> HotKeys:
        """Reuse these hot keys for a join on another column, without resampling."""
        view = HotKeys(self._rows.select(*self._keys).toDF(column), [column])
        view._origin = self
        return view

    def exist(self) -> bool:
        """Return whether any key needs salting."""
        return self._rows.isStreaming or bool(self.salt_counts)

    def condition(self) -> str:
        """Return a SQL predicate for whether a row's key is hot. It never evaluates to null."""
        return f"({self._salt_count()} > 1)"

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Add the ``SALT`` column to the facts.

        The salt is derived from the input partition id. This spreads identical rows too and,
        unlike a random salt, is deterministic across task retries.
        """
        return facts.selectExpr(
            "*", f"spark_partition_id() % {self._salt_count()} AS {SALT}"
        )

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row once per possible ``SALT`` value of its key."""
        return dimension.selectExpr(
            "*", f"explode(sequence(0, {self._salt_count()} - 1)) {SALT}"
        )

    @cached_property
    def _fingerprint(self) -> str:
        dtypes = dict(self._rows.dtypes)
        # Equal numbers of different widths hash differently, so both sides use the facts' types.
        keys = (f"try_cast({key} AS {dtypes[key]})" for key in self._keys)
        return f"xxhash64({', '.join(keys)})"

    def _salt_count(self) -> str:
        if self._rows.isStreaming:
            return str(_STREAM_SALTS)
        count_expr = "1"
        for salt_count in sorted(set(self.salt_counts.values())):
            key_hashes = (
                f"{key}L"
                for key, count in self.salt_counts.items()
                if count == salt_count
            )
            count_expr = f"if({self._fingerprint} IN ({', '.join(key_hashes)}), {salt_count}, {count_expr})"
        return count_expr

    @cached_property
    def salt_counts(self) -> dict[int, int]:
        """Mapping from each hot key's ``xxhash64`` to its salt count, a power of four."""
        if self._origin is not None:
            return self._origin.salt_counts
        size_bytes = input_bytes(self._rows)
        if size_bytes < MIN_SALTED_BYTES:
            return {}
        max_hot_keys = 2 * self._columns * shuffle_partitions(self._rows.sparkSession)
        fraction = _SAMPLE_BYTES / max(size_bytes, _SAMPLE_BYTES)
        counts = (
            self._rows.select(*self._keys)
            .sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=1)
            .selectExpr(f"{self._fingerprint} AS fingerprint")
            .rollup("fingerprint")
            .count()
            .orderBy(desc("count"))
            .limit(max_hot_keys + 1)
            .collect()
        )
        total = max((count for _, count in counts), default=0)
        skew_ratios = {
            key: count * max_hot_keys / total
            for key, count in counts
            if key is not None
        }
        return {
            key: 4 ** math.ceil(math.log(ratio, 4))
            for key, ratio in skew_ratios.items()
            if ratio > 1
        }


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    where: str | None = None,
    null_is_key: bool = False,
    side_table: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join the facts to a dimension on ``keys``, adding the dimension's non-key columns.

    The dimension is broadcast if its input is small enough. Otherwise both sides are shuffled, and
    hot keys, including null, are salted across as many partitions as they need.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: Additional SQL join condition, which may reference columns of both sides.
        null_is_key: Use null-safe equality, so null keys match as they do in a ``GROUP BY``.
        side_table: The dimension does not grow with the facts; see ``fits_broadcast``.
        hot_keys: Hot keys to reuse, if ``facts`` is expensive to compute or joined repeatedly.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys = hot_keys or HotKeys(facts, keys)
    if fits_broadcast(dimension, side_table):
        dimension = broadcast(dimension)
    elif hot_keys.exist():
        facts = hot_keys.scatter(facts)
        dimension = hot_keys.replicate(dimension)
        keys.append(SALT)

    key_aliases = {key: f"_dimension_{key}" for key in keys}
    equality_op = "<=>" if null_is_key else "="
    key_conditions = [
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    ]
    join_condition = expr(" AND ".join([*key_conditions, f"({where or 'true'})"]))
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop(SALT, *key_aliases.values())


def lookup_roles(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    how: str = "left",
    side_table: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a role-playing dimension once per role, such as ``{"payer": "account_db", ...}``.

    Each role becomes a struct of the dimension's non-key columns, or null if there is no match.
    ``hot_keys`` should cover the join columns of all roles; see ``HotKeys.among``.
    """
    attribute_cols = ", ".join(name for name in dimension.columns if name != key)
    hot_keys = hot_keys or HotKeys.among(facts, list(roles.values()))
    joined = facts
    for role, column in roles.items():
        role_dimension = dimension.selectExpr(
            f"{key} AS {column}", f"struct({attribute_cols}) AS {role}"
        )
        role_hot_keys = hot_keys.on(column)
        joined = lookup(
            joined,
            role_dimension,
            column,
            how,
            side_table=side_table,
            hot_keys=role_hot_keys,
        )
    return joined


def prefilter_dimension(dimension: DataFrame, fact_keys: DataFrame) -> DataFrame:
    """Filter a large dimension to the join keys of a much smaller set of facts with a semi-join.

    A later ``lookup`` then shuffles only the matching rows. If there are too many keys to
    broadcast, or filtering would not help, the dimension is returned unchanged.
    """
    if fits_broadcast(dimension) or input_bytes(fact_keys) >= input_bytes(dimension):
        return dimension
    keys = fact_keys.distinct()
    if keys.count() > MAX_BROADCAST_KEYS:
        return dimension
    return dimension.join(broadcast(keys), keys.columns, "left_semi")


def join_unskewed(
    summary: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a dimension without salting, for facts already aggregated to a few rows per key.

    Args:
        tasks: Number of output partitions for a shuffle join. Spark sizes partitions by shuffle
            bytes, which gives too few when the dimension makes the rows much wider.
    """
    if tasks is None or fits_broadcast(dimension):
        return summary.join(broadcast_if_small(dimension), key, how)
    return summary.repartition(tasks, key).join(dimension, key, how).coalesce(tasks)


def broadcast_if_small(dimension: DataFrame, side_table: bool = False) -> DataFrame:
    """Add a broadcast hint to the dimension if ``fits_broadcast`` allows it."""
    return broadcast(dimension) if fits_broadcast(dimension, side_table) else dimension

"""Cross-document line deduplication, with an index that supports incremental insert and delete."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64
from xxhash import xxh3_128_digest

from martflow.functions.expressions import named_columns
from martflow.llm.batches import repeat_indices, map_texts
from martflow.llm.cuckoo import CuckooFilter, FilterFullError
from martflow.llm.frames import (
    join_null_safe,
    doc_id,
    doc_text,
    empty_dataframe,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.operators.lookup import SALT, HotKeys, lookup
from martflow.runtime import files
from martflow.runtime.sizing import MIB, input_bytes, shuffle_partitions
from martflow.runtime.workspace import materialize

# The halves of a key's 128-bit digest: ``high`` selects the shard and ``low`` goes into its filter.
_KEY = ["high", "low"]
_KEY_TYPES = {"high": "long", "low": "long"}
_LINES_SCHEMA = "doc_id long, text_hash long, line_no int, high long, low long"
_TABLES = ("holders", "counts", "filters")
# Target size of the line digest data per shard.
_SHARD_BYTES = 8 * MIB


@dataclass(frozen=True)
class LineRule:
    """Thresholds for classifying a line as boilerplate.

    A line's key must have at least ``min_chars`` code points and occur in at least ``min_docs``
    documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """

    min_chars: int = 20
    min_docs: int = 3

    def __post_init__(self) -> None:
        if self.min_docs < 1:
            raise ValueError("min_docs must be positive")


@dataclass(frozen=True)
class LineIndex:
    """Incremental index of the boilerplate lines in a corpus.

    The index is immutable: ``insert`` and ``delete`` return a new one and leave the old one valid.
    Texts are never modified in place. ``apply`` derives cleaned texts from the originals, so
    deleting documents restores exactly the lines that were dropped because of them. An update reads
    the index, which is about a fifth of the size of the corpus, but no previously indexed text.

    Attributes:
        holders: Inverted index of key and ``doc_id`` pairs, which allows deletion by id.
        counts: Each key with its exact reference count ``n_docs`` and its largest id, ``keeper``.
        filters: One cuckoo filter of boilerplate keys per ``shard``. At two to four bytes per key,
            it rules out nearly all other lines without a lookup in ``counts``.
    """

    rule: LineRule
    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int, rule: LineRule = LineRule()
    ) -> LineIndex:
        """Create an empty index. Allow one shard per 500,000 expected lines."""
        return cls(
            rule,
            shards,
            holders=empty_dataframe(spark, **_KEY_TYPES, doc_id="long"),
            counts=empty_dataframe(spark, **_KEY_TYPES, n_docs="long", keeper="long"),
            filters=empty_dataframe(spark, shard="long", slots="binary"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        settings = spark.read.parquet(files.join(path, "settings")).first().asDict()
        tables = {name: spark.read.parquet(files.join(path, name)) for name in _TABLES}
        return cls(shards=settings.pop("shards"), rule=LineRule(**settings), **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(files.join(path, name))
        settings = asdict(self.rule) | {"shards": self.shards}
        settings_df = self.counts.sparkSession.range(1, numPartitions=1).select(
            *named_columns(**settings)
        )
        settings_df.write.parquet(files.join(path, "settings"))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index that includes ``docs``. Inserts are idempotent.

        To replace a document's text, delete it first. Rows with a null id are not counted.
        """
        return self._with_lines(_extract_line_digests(docs, self.rule))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the given ``doc_id`` values. Unknown ids are ignored."""
        deleted_ids = materialize(docs.select(doc_id()).distinct(), "deleted")
        postings = materialize(
            lookup(self.holders, deleted_ids, "doc_id", "left_anti"), "holders"
        )
        deleted_counts = (
            lookup(self.holders, deleted_ids, "doc_id", "left_semi")
            .groupBy(*_KEY)
            .count()
        )
        deleted_counts = materialize(deleted_counts, "released")
        remaining_by_key = lookup(postings, deleted_counts, _KEY, "left_semi").groupBy(
            *_KEY
        )
        changes = deleted_counts.join(
            remaining_by_key.agg(*named_columns(heir="max(doc_id)")), _KEY, "left"
        )
        counts = self.counts.join(changes, _KEY, "left").selectExpr(
            *_KEY,
            "n_docs AS n_before",
            "n_docs - coalesce(count, 0) AS n_docs",
            "if(count IS NULL, keeper, heir) AS keeper",
        )
        return self._updated(postings, counts)

    def apply(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Remove indexed boilerplate lines from any documents. See ``dedup_lines`` for details."""
        return _remove_lines(
            docs,
            self._boilerplate_in(_extract_line_digests(docs, self.rule)),
            with_counts,
        )

    def _with_lines(self, lines: DataFrame) -> LineIndex:
        postings = lines.where("doc_id IS NOT NULL").select(*_KEY, "doc_id").distinct()
        new_postings = materialize(
            postings.join(self.holders, postings.columns, "left_anti"), "holders"
        )
        counts = (
            self.counts.selectExpr(*_KEY, "n_docs AS n_before", "n_docs", "keeper")
            .union(new_postings.selectExpr(*_KEY, "0", "1", "doc_id"))
            .groupBy(*_KEY)
            .agg(
                *named_columns(
                    n_before="sum(n_before)", n_docs="sum(n_docs)", keeper="max(keeper)"
                )
            )
        )
        return self._updated(self.holders.unionByName(new_postings), counts)

    def _updated(self, postings: DataFrame, counts: DataFrame) -> LineIndex:
        """Materialize new counts and update the filters for keys that crossed ``min_docs``."""
        counts = materialize(counts, "counts")
        min_docs = self.rule.min_docs
        members = counts.selectExpr(
            self._shard,
            "low",
            f"n_before >= {min_docs} AS before",
            f"n_docs >= {min_docs} AS now",
        ).where("before OR now")
        shards = self.filters.groupBy("shard").cogroup(members.groupBy("shard"))
        filters = shards.applyInArrow(_update_filter, "shard long, slots binary")
        return replace(
            self,
            holders=postings,
            counts=counts.where("n_docs > 0").drop("n_before"),
            filters=materialize(filters, "filters"),
        )

    def _boilerplate_in(self, lines: DataFrame) -> DataFrame:
        """Return each text's ``dropped`` line numbers, verifying filter hits against ``counts``."""
        sharded_lines = lines.selectExpr("*", self._shard)
        hot_shards = HotKeys(sharded_lines, ["shard"])
        candidates = (
            hot_shards.replicate(self.filters)
            .groupBy("shard", SALT)
            .cogroup(hot_shards.scatter(sharded_lines).groupBy("shard", SALT))
            .applyInArrow(_probe_filter, _LINES_SCHEMA)
        )
        boilerplate = self.counts.where(f"n_docs >= {self.rule.min_docs}")
        dropped_lines = (
            lookup(materialize(candidates, "suspects"), boilerplate, _KEY, "inner")
            .where("NOT doc_id <=> keeper")
            .groupBy("doc_id", "text_hash")
            .agg(*named_columns(dropped="collect_set(line_no)"))
        )
        return materialize(dropped_lines, "dropped")

    @property
    def _shard(self) -> str:
        return f"pmod(high, {self.shards}) AS shard"


def dedup_lines(
    docs: DataFrame, rule: LineRule = LineRule(), with_counts: bool = True
) -> DataFrame:
    """Remove boilerplate lines from ``text``, except in the largest ``doc_id`` that contains them.

    Lines are split on ``\\n``. ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.
    A null or empty text counts as one empty line and is unchanged; a text with all lines removed
    becomes empty. Rows with the same id count as one document. Rows with a null id are not counted,
    but still have their boilerplate removed.

    Other columns pass through unless a result has the same name. Empty input gives empty output.
    """
    lines = _extract_line_digests(docs, rule)
    spark = docs.sparkSession
    shards = max(
        4 * shuffle_partitions(spark), math.ceil(input_bytes(lines) / _SHARD_BYTES)
    )
    index = LineIndex.empty(spark, shards, rule)._with_lines(lines)
    return _remove_lines(docs, index._boilerplate_in(lines), with_counts)


def _remove_lines(
    docs: DataFrame, dropped_lines: DataFrame, with_counts: bool
) -> DataFrame:
    df = prefix_input_columns(docs, doc_id=doc_id(), text_hash=xxhash64("text"))
    df = join_null_safe(df, dropped_lines, "doc_id", "text_hash")
    df = df.selectExpr(
        "*", "explode(array(split(coalesce(row_text, ''), '\\n'))) AS lines"
    )
    retained_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    result_cols = named_columns(
        text=f"if(dropped IS NULL, row_text, array_join({retained_expr}, '\\n'))"
    )
    if with_counts:
        result_cols += named_columns(
            n_lines="bigint(size(lines))", n_dropped="nvl(array_size(dropped), 0L)"
        )
    return restore_input_columns(df, struct(*result_cols))


def _extract_line_digests(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return the digest and position of every line long enough to be boilerplate."""
    texts = docs.select(doc_id(), xxhash64("text").alias("text_hash"), doc_text())
    return materialize(
        map_texts(texts, partial(_digest_lines, rule.min_chars), _LINES_SCHEMA), "lines"
    )


def _digest_lines(min_chars: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    length_mask = pc.utf8_length(keys).to_numpy() >= min_chars
    doc_indices, line_numbers = (
        array[length_mask] for array in repeat_indices(lines.value_lengths().to_numpy())
    )
    key_bytes = (
        keys.filter(length_mask).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    digest_halves = np.frombuffer(b"".join(map(xxh3_128_digest, key_bytes)), "<i8")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "line_no": line_numbers.astype(np.int32),
            "high": digest_halves[0::2],
            "low": digest_halves[1::2],
        }
    )


def _update_filter(filter_table: pa.Table, members: pa.Table) -> pa.Table:
    hashes, was_member, is_member = (
        members[name].to_numpy() for name in ("low", "before", "now")
    )
    shard_filter = _load_filter(filter_table)
    try:
        shard_filter.remove(hashes[was_member & ~is_member])
        shard_filter.add(hashes[is_member & ~was_member])
    except FilterFullError:
        shard_filter = CuckooFilter.of(hashes[is_member])
    shard = (filter_table if filter_table.num_rows else members)["shard"][:1]
    return pa.table({"shard": shard, "slots": [shard_filter.to_bytes()]})


def _probe_filter(filter_table: pa.Table, lines: pa.Table) -> pa.Table:
    is_candidate = _load_filter(filter_table).may_contain(lines["low"].to_numpy())
    return lines.drop_columns(["shard", SALT]).filter(is_candidate)


def _load_filter(filter_table: pa.Table) -> CuckooFilter:
    if filter_table.num_rows:
        return CuckooFilter.from_bytes(filter_table["slots"][0].as_py())
    return CuckooFilter.of(np.empty(0, np.int64))

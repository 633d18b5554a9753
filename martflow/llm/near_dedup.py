"""Cluster near-duplicate documents with DartMinHash and LSH banding.

1. Documents with identical shingles are linked directly and reduced to one representative.
2. Documents whose signatures match in a band share a bucket. Each bucket's most connected member
   is its leader, and buckets with the same leader form a *candidate group*. A document is
   therefore shuffled once per leader (usually just once) instead of once per band or pair.
3. Each task runs exact comparisons on a block of a group and emits at most one link per document.
4. Groups with multiple blocks are then compared across blocks. Only pairs that cannot affect the
   result are skipped: those where both documents are already linked to the leader, and those with
   too many unshared shingles to reach the threshold. This handles copies of one page and pages
   generated from one template. The remaining work is quadratic, but spread over many tasks.
5. The duplicate classes are the connected components of the link graph.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from xxhash import xxh3_128_digest

from martflow.functions.expressions import named_columns
from martflow.llm import darts
from martflow.llm.batches import map_texts, iter_slices
from martflow.llm.frames import (
    doc_id,
    doc_text,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.llm.shingles import (
    WeightedSet,
    shingle_sets,
    cluster_similar_sets,
    expand_to_unit_hashes,
)
from martflow.operators.graph import connected_components
from martflow.operators.lookup import MAX_BROADCAST_KEYS, lookup, prefilter_dimension
from martflow.runtime.workspace import materialize

_LINKS_SCHEMA = "leader long, src long, dst long"
# Added to the pruning bound so that rounding cannot exclude a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search settings for near-duplicate detection.

    Args:
        shingle_words: Words per shingle. Each shingle is weighted by its count in the text.
        threshold: Minimum weighted Jaccard similarity required to link two documents.
        bands, band_size: Number of LSH bands and hashes per band. With the defaults, the false
            negative rate is 3 in 100,000 at the threshold and far lower for more similar pairs.
            There are no false positives.
        block_shingles, block_docs: Approximate size of the block that one task compares at a time.
            These only affect how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 26
    band_size: int = 5
    block_shingles: int = 400_000
    block_docs: int = 400

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")


def near_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    A class is a set of transitively linked documents. Its id is its smallest ``doc_id``, and all
    other members are duplicates. Matching ignores case and the type of whitespace. Texts shorter
    than a shingle match only equal texts, and all texts without words, including nulls, form one
    class. Rows with the same id count as one document. A row with a null id is a singleton with a
    null class. No other columns are read or returned. Empty input produces empty output.
    """
    texts = docs.select(doc_id(), doc_text()).where("doc_id IS NOT NULL")
    schema = "doc_id long, digest binary, weight long, bands array<long>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, config), schema), "sketches"
    )
    representatives = materialize(
        sketches.groupBy("digest").agg(
            *named_columns(
                doc_id="min(doc_id)",
                weight="min(weight)",
                bands="first(bands)",
                n="count(*)",
            )
        ),
        "originals",
    )
    duplicate_digests = representatives.where("n > 1").selectExpr(
        "digest", "doc_id AS dst"
    )
    exact_links = lookup(
        sketches.selectExpr("digest", "doc_id AS src"),
        duplicate_digests,
        "digest",
        "inner",
    )
    near_links = _verified_links(
        _candidate_groups(representatives, config), texts, config
    )
    links = exact_links.select("src", "dst").union(near_links.select("src", "dst"))
    components = connected_components(links, point_at_hubs=True).withColumnRenamed(
        "node", "doc_id"
    )
    return lookup(docs.select(doc_id()), components, "doc_id").selectExpr(
        "doc_id",
        "coalesce(component, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(component < doc_id, false) AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all its columns.

    Rows with that id and identical text are deduplicated. Rows with a null id are always kept.
    """
    id_counts = (
        near_duplicate_classes(docs, config).groupBy("doc_id", "is_duplicate").count()
    )
    duplicate_ids = id_counts.where(
        "doc_id IS NOT NULL AND (is_duplicate OR count > 1)"
    ).drop("count")
    duplicate_ids = materialize(duplicate_ids, "surplus")
    n_ids, n_repeated = duplicate_ids.selectExpr(
        "count(*)", "count_if(NOT is_duplicate)"
    ).first()

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        df = prefix_input_columns(docs, doc_id=doc_id())
        if n_ids <= MAX_BROADCAST_KEYS:
            return restore_input_columns(df.join(broadcast(ids), "doc_id", how))
        return restore_input_columns(lookup(df, ids, "doc_id", how))

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if not n_repeated:
        return unique_docs
    repeated_docs = filter_by_ids(duplicate_ids.where("NOT is_duplicate"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _candidate_groups(representatives: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return one row per ``doc_id`` and bucket ``leader``, with the ``load`` it adds to a block."""
    entries = representatives.selectExpr("doc_id", "weight", "explode(bands) AS bucket")
    buckets = materialize(
        entries.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    collisions = materialize(
        lookup(entries, buckets, "bucket", "inner").selectExpr(
            "doc_id",
            "weight",
            "bucket",
            "sum(count) OVER (PARTITION BY doc_id) AS contacts",
        ),
        "entries",
    )
    leaders = collisions.groupBy("bucket").agg(
        *named_columns(leader="max((contacts, doc_id)).doc_id")
    )
    load_sql = f"greatest(weight, {config.block_shingles // config.block_docs}) AS load"
    members = lookup(collisions, leaders, "bucket", "inner").select(
        "leader", "doc_id", "weight"
    )
    return materialize(members.distinct().selectExpr("*", load_sql), "members")


def _verified_links(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return links with the same connectivity as all similar pairs within the candidate groups."""
    block_counts = members.groupBy("leader").agg(
        *named_columns(blocks=_block_count_sql(config))
    )
    large_groups = materialize(block_counts.where("blocks > 1"), "crowds")
    member_texts = prefilter_dimension(texts, members.select("doc_id"))
    members = lookup(members, large_groups, "leader").fillna({"blocks": 1})
    members = members.join(member_texts, "doc_id").distinct()
    # Count shingles by ``holder``, a hash of id and text, since one id may have several texts.
    members = materialize(
        members.withColumn("holder", xxhash64("doc_id", "text")), "candidates"
    )
    # Replicate the leader to every block to find the members linked to it.
    block_ids_sql = "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assignments = members.selectExpr(
        "leader", "doc_id", "text", f"explode({block_ids_sql}) AS block"
    )
    links = materialize(_link_groups(assignments, config), "links")
    if large_groups.isEmpty():
        return links
    return links.union(_links_across_blocks(members.where("blocks > 1"), links, config))


def _links_across_blocks(
    members: DataFrame, links: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compare a large group's blocks pairwise, unless both are ``joined`` or both ``distant``."""
    member_keys = ["leader", "holder"]
    category_keys = ["leader", "joined", "distant"]
    candidates = materialize(_prune_candidates(members, links, config), "contenders")
    block_counts = candidates.groupBy(*category_keys).agg(
        *named_columns(blocks=_block_count_sql(config))
    )
    block_counts = materialize(block_counts, "layouts")
    assignments = lookup(candidates, block_counts, category_keys, "inner").selectExpr(
        *member_keys, "struct(joined, distant, pmod(holder, blocks) AS n) AS own"
    )
    may_link = "NOT (own.joined AND joined) AND NOT (own.distant AND distant)"
    block_pair_sql = "sort_array(array(own, struct(joined, distant, n))) AS block"
    pair_assignments = (
        lookup(assignments, block_counts, "leader", "inner", where=may_link)
        .join(members.select(*member_keys, "doc_id", "text"), member_keys)
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS n")
        .selectExpr("leader", "doc_id", "text", block_pair_sql)
    )
    return _link_groups(pair_assignments, config)


def _prune_candidates(
    members: DataFrame, links: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Keep members that could gain a link, flagging those linked to the leader as ``joined``.

    The intersection of two members is at most the shared weight of either, and their union is at
    least the full weight of one plus the unshared weight of the other. This gives each member a
    ``slack``: the maximum unshared weight that a match can have. A member is ``distant`` if its own
    unshared weight exceeds its slack. Two distant members cannot reach the similarity threshold.
    """
    leader_links = links.where("dst = leader").selectExpr(
        "leader", "src AS doc_id", "true AS joined"
    )
    member_stats = materialize(
        members.drop("text")
        .join(_unshared_weights(members, config), ["leader", "holder"], "left")
        .join(leader_links.distinct(), ["leader", "doc_id"], "left")
        .fillna({"unshared": 0})
        .selectExpr(
            "leader",
            "holder",
            "load",
            "unshared",
            "coalesce(joined, doc_id = leader) AS joined",
            f"(weight - unshared) / {config.threshold}D - weight + {_ROUNDING_TOLERANCE}D AS slack",
        ),
        "measured",
    )
    bounds = member_stats.groupBy("leader").agg(
        *named_columns(
            least_unshared="min(unshared)", most_slack="max(if(joined, NULL, slack))"
        )
    )
    return (
        lookup(member_stats, bounds, "leader", "inner")
        .where("slack >= least_unshared AND (unshared <= most_slack OR NOT joined)")
        .selectExpr("leader", "holder", "load", "joined", "unshared > slack AS distant")
    )


def _unshared_weights(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the shingle weight unique to each member within its group, omitting zeros."""
    partitions = (
        members.selectExpr("*", "pmod(holder, blocks) AS block")
        .groupBy("leader", "block")
        .applyInArrow(
            lambda block: _partition_units(config, block),
            "leader long, part long, units array<long>, holders array<long>",
        )
    )
    partial_counts = partitions.groupBy("leader", "part").applyInArrow(
        _count_unshared, "leader long, holder long, unshared long"
    )
    return partial_counts.groupBy("leader", "holder").agg(
        *named_columns(unshared="sum(unshared)")
    )


def _block_count_sql(config: NearDedupConfig) -> str:
    return f"ceil(sum(load) / {config.block_shingles})"


def _link_groups(assignments: DataFrame, config: NearDedupConfig) -> DataFrame:
    blocks = assignments.groupBy("leader", "block")
    return blocks.applyInArrow(lambda block: _link_block(config, block), _LINKS_SCHEMA)


def _compute_sketches(config: NearDedupConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    sets = shingle_sets(docs["text"], config.shingle_words)
    signatures = darts.compute_signatures(sets, config.bands * config.band_size)
    # Fingerprints are random and position-specific, so their sum identifies a band and its values.
    buckets = signatures.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "digest": [
                xxh3_128_digest(b"".join(map(np.ndarray.tobytes, shingles)))
                for shingles in sets
            ],
            "weight": [int(shingles.weights.sum()) for shingles in sets],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * config.bands, buckets
            ),
        }
    )


def _link_block(config: NearDedupConfig, block: pa.Table) -> pa.Table:
    """Link each document to the leader if connected, otherwise to its cluster's first document."""
    leader = block["leader"][0].as_py()
    ids = block["doc_id"].to_numpy()
    clusters = cluster_similar_sets(
        _block_shingle_sets(block, config), config.threshold
    )
    dst_ids = np.where(
        np.isin(clusters, clusters[ids == leader]), leader, ids[clusters]
    )
    return pa.table({"leader": block["leader"], "src": ids, "dst": dst_ids}).filter(
        ids != dst_ids
    )


def _partition_units(config: NearDedupConfig, block: pa.Table) -> pa.Table:
    """Hash-partition a block's units. Keep up to two holders each, enough to detect sharing."""
    row_indices, hashes = expand_to_unit_hashes(_block_shingle_sets(block, config))
    order = np.argsort(hashes)
    redundant_indices = np.flatnonzero(hashes[order[2:]] == hashes[order[:-2]]) + 2
    order = np.delete(order, redundant_indices)
    partition_ids, starts = np.unique(
        (hashes[order] >> 32) * block["blocks"][0].as_py() >> 32, return_index=True
    )
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            "leader": pa.repeat(block["leader"][0], len(partition_ids)),
            "part": partition_ids.view(np.int64),
            "units": pa.ListArray.from_arrays(offsets, hashes[order].view(np.int64)),
            "holders": pa.ListArray.from_arrays(
                offsets, block["holder"].to_numpy()[row_indices[order]]
            ),
        }
    )


def _count_unshared(part: pa.Table) -> pa.Table:
    hashes, holders = (
        part[name].combine_chunks().flatten() for name in ("units", "holders")
    )
    _, first_indices, counts = np.unique(
        hashes.to_numpy(), return_index=True, return_counts=True
    )
    ids, unshared = np.unique(
        holders.to_numpy()[first_indices[counts == 1]], return_counts=True
    )
    leaders = pa.repeat(part["leader"][0], len(ids))
    return pa.table({"leader": leaders, "holder": ids, "unshared": unshared})


def _block_shingle_sets(block: pa.Table, config: NearDedupConfig) -> list[WeightedSet]:
    texts = block["text"].combine_chunks()
    batches = (
        shingle_sets(texts[batch_slice], config.shingle_words)
        for batch_slice in iter_slices(texts)
    )
    return [shingles for batch in batches for shingles in batch]

"""Test DartMinHash accuracy, and check near-duplicate clusters against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm import darts, near_dedup
from martflow.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from martflow.llm.shingles import WeightedSet, shingle_sets, cluster_similar_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus,
    replace_words,
    generate_prose,
    shingles,
    similarity,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if similarity(sets[left_id], sets[right_id]) >= 0.8:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate texts keyed by document ID, about a third of them exact duplicates.

    The rest are variants of one text, a chain of successive edits, templated texts and
    unrelated texts.
    """
    base_text = generate_prose("centre", 150)
    template = generate_prose("template", 100)
    variants = [replace_words(base_text, n, 1 + n % 7) for n in range(60)]
    edit_chain = [generate_prose("chain", 150)]
    for step in range(10):
        edit_chain.append(replace_words(edit_chain[-1], step, 2))
    texts = [
        *[base_text] * 70,
        *variants,
        *(replace_words(text, ("again", n), 2) for n, text in enumerate(variants[::2])),
        *edit_chain,
        *(f"{template} {generate_prose(n, 10 + n)}" for n in range(20)),
        *(generate_prose(("alone", n), 60) for n in range(20)),
    ]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (3, 1_000), (40, 0.01), (40, 5), (5_000, 3)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = np.sort(rng.integers(0, 2**64, size, np.uint64))
    weights_a, weights_b = (rng.random((2, size)) + 0.05) * scale
    sets = [WeightedSet(elements, weights_a), WeightedSet(elements, weights_b)]
    signature_a, signature_b = darts.compute_signatures(sets, 2_000)
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.04)


def test_signatures_are_fully_populated_and_independent_of_batching():
    sets = shingle_sets(pa.array([generate_prose(n, n * 9) for n in range(40)]), 5)
    batched = darts.compute_signatures(sets, 130)
    assert len(np.unique(batched)) == batched.size
    assert (
        batched
        == [darts.compute_signatures([shingle_set], 130)[0] for shingle_set in sets]
    ).all()


def test_similarity_threshold_is_exact_and_counts_repeated_shingles():
    numbers = [str(n) for n in range(104)]
    for length, should_match in ((84, True), (83, False)):
        sets = shingle_sets(
            pa.array([" ".join(numbers), " ".join(numbers[:length])]), 5
        )
        assert (cluster_similar_sets(sets, 0.8)[1] == 0) == should_match
    sets = shingle_sets(pa.array(["la " * 104, "LA\n" * 84, "la " * 50]), 5)
    assert cluster_similar_sets(sets, 0.8).tolist() == [0, 0, 2]


@pytest.mark.parametrize(
    "block_docs", [NearDedupConfig.block_docs, 6], ids=["whole", "in blocks"]
)
def test_clusters_match_brute_force(spark, request, block_docs):
    if block_docs < NearDedupConfig.block_docs:
        request.getfixturevalue("no_broadcast")
    texts = make_near_duplicate_texts()
    clusters = brute_force_clusters(texts)
    expected = [
        (
            doc_id,
            cluster_id,
            list(clusters.values()).count(cluster_id),
            cluster_id != doc_id,
        )
        for doc_id, cluster_id in clusters.items()
    ]
    assert len({row[1] for row in expected if row[2] > 1}) > 10
    docs = make_corpus(spark, texts.items())
    assert_same_rows(
        near_duplicate_classes(docs, NearDedupConfig(block_docs=block_docs)), expected
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template = generate_prose("template", 174)
    candidate_counts = []
    texts = {n: f"{template} {generate_prose(n, 26 + n % 12)}" for n in range(600)}
    texts |= {-n: f"{texts[n]} postscript" for n in range(1, 6)}
    original_link_groups = near_dedup._link_groups

    def link_groups_spy(candidates, config):
        candidate_counts.append(candidates.count())
        return original_link_groups(candidates, config)

    monkeypatch.setattr(near_dedup, "_link_groups", link_groups_spy)
    result = near_duplicate_classes(
        make_corpus(spark, texts.items()), NearDedupConfig(block_docs=20)
    )
    duplicates = result.where("is_duplicate").select("doc_id", "class_id")
    assert_same_rows(duplicates, [(n, -n) for n in range(1, 6)])
    within_blocks, across_blocks = candidate_counts
    # Each page is compared with the single block of near-duplicates, not all thirty page blocks.
    assert across_blocks < 2 * within_blocks


@pytest.mark.parametrize("seed", range(2))
def test_no_false_negatives_near_similarity_threshold(spark, seed):
    rng = random.Random(seed)
    template = generate_prose("template", 104)
    suffix_lengths = [
        rng.randrange(4, 10),
        12,
        13,
        *(rng.randrange(14, 28) for _ in range(90)),
    ]
    pages = [
        f"{template} {generate_prose(n, length)}"
        for n, length in enumerate(suffix_lengths)
    ]
    pages += [
        f"{page} {generate_prose(-n, rng.randrange(20, 36))}"
        for n, page in enumerate(pages[-12:])
    ]
    texts = dict(zip(rng.sample(range(1_000), len(pages)), pages))
    result = near_duplicate_classes(
        make_corpus(spark, texts.items()), NearDedupConfig(block_docs=4)
    )
    assert dict(result.select("doc_id", "class_id").collect()) == brute_force_clusters(
        texts
    )


def test_duplicate_id_with_different_text_preserves_matches(spark):
    template = generate_prose("template", 174)
    pages = [(n, f"{template} {generate_prose(n, 30)}") for n in range(1, 61)]
    near_duplicates = [(-n, f"{text} postscript") for n, text in pages[:20]]
    same_id_docs = [(n, generate_prose(("second", n), 300)) for n, _ in pages[:20]]
    result = near_duplicate_classes(
        make_corpus(spark, pages + near_duplicates + same_id_docs),
        NearDedupConfig(block_docs=4),
    )
    assert {row[:2] for row in result.where("is_duplicate").collect()} == {
        (-n, n) for n, _ in near_duplicates
    }


def test_drop_near_duplicates_handles_edge_cases(spark):
    text = generate_prose("text", 50)
    long_text = generate_prose("long", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, text), (None, text)] * 2,
        (21, text.upper().replace(" ", "\n\t")),
        (30, long_text),
        (31, replace_words(long_text, 1, 100)),
        (
            32,
            f"{long_text[: len(long_text) // 2]} {generate_prose('other end', 50_000)}",
        ),
    ]
    result = drop_near_duplicates(with_colliding_columns(make_corpus(spark, rows)))
    actual = result.collect()
    assert_extra_columns_preserved(result, actual)
    expected = [row for row in rows if row[0] not in (1, 2, 3, 21, 31)]
    expected.remove((20, text))
    assert_same_rows([row[:2] for row in actual], expected)

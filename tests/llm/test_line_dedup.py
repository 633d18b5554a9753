"""Test the cuckoo filter, and compare line deduplication with brute force after index updates."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from martflow.llm.cuckoo import CuckooFilter, FilterFullError
from martflow.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return results


def random_docs(ids: range) -> list[tuple]:
    rng = random.Random(ids.start)
    pool = (
        [generate_prose("hot", 5)] * 40
        + [generate_prose(n, 5) for n in range(80)]
        + ["short", ""]
    )
    return [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)))) for doc_id in ids
    ]


def test_cuckoo_filter_membership_removal_and_overflow():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 110_000)
    retained, removed, non_members = np.split(hashes, [3_500, 7_000])
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(hashes[:7_000]).to_bytes())
    assert cuckoo.may_contain(hashes[:7_000]).all()
    assert cuckoo.may_contain(non_members).mean() < 3e-4
    cuckoo.remove(removed)
    assert cuckoo.may_contain(retained).all() and cuckoo.may_contain(removed).sum() < 4
    with pytest.raises(FilterFullError):
        cuckoo.add(non_members)


def test_dedup_lines_handles_edge_cases(spark, no_broadcast):
    footer = "Twenty code points 🐝"
    accented = "É" + "x" * 30
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, f"{footer}\nown\n \t{footer.upper()}\r\n"), (None, footer)] * 2,
        (10, f"another text\n{footer}"),
        (11, footer),
        (12, f"{footer}\n{footer}"),
        *((doc_id, footer[1:]) for doc_id in (20, 21, 22)),
        *[(30, accented), (31, accented)] * 2,
        (32, accented.lower()),
        (-5, "\n".join(footer if n % 2 else f"line {n:030}" for n in range(60_000))),
    ]
    result = dedup_lines(with_colliding_columns(make_corpus(spark, rows)))
    actual = result.collect()
    assert_extra_columns_preserved(result, actual)
    assert_same_rows(
        [(*row[:2], *row[-2:]) for row in actual], brute_force_line_dedup(rows, rows)
    )


def test_index_reflects_inserts_and_deletes(spark, out):
    first = random_docs(range(30))
    second = random_docs(range(30, 70))
    docs = make_corpus(spark, first + second)

    def assert_index_matches(index: LineIndex, indexed_rows: list[tuple]) -> None:
        assert_same_rows(
            index.apply(docs), brute_force_line_dedup(first + second, indexed_rows)
        )
        slots = b"".join(row.slots for row in index.filters.collect())
        num_fingerprints = np.count_nonzero(np.frombuffer(slots, np.uint16))
        assert num_fingerprints == index.counts.where("n_docs >= 3").count()

    initial_index = LineIndex.empty(spark, shards=3).insert(make_corpus(spark, first))
    initial_index.insert(make_corpus(spark, first[:10] + second)).save(out)
    after_insert = LineIndex.load(spark, out)
    assert_index_matches(after_insert, first + second)
    after_delete = after_insert.delete(
        make_corpus(spark, [*second[5:], *second[5:], (999, None), (None, None)])
    )
    assert_index_matches(after_delete, first + second[:5])
    assert_same_rows(
        after_delete.delete(make_corpus(spark, second)).counts, initial_index.counts
    )


def test_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(
        "martflow.llm.line_dedup._probe_filter",
        lambda _, lines: lines.drop_columns(["shard", "_salt"]),
    )
    rows = random_docs(range(40))
    assert_same_rows(
        dedup_lines(make_corpus(spark, rows)), brute_force_line_dedup(rows, rows)
    )

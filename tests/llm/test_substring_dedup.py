"""Tests for content-defined chunking and substring deduplication."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from martflow.llm import chunking
from martflow.llm.chunking import Chunker
from martflow.llm.substring_dedup import SpanRule, dedup_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus,
    generate_prose,
    with_colliding_columns,
)


def compute_chunks(*texts: str) -> list[list[tuple[bytes, int, int]]]:
    """Return each text's chunks as (bytes, word count, digest) tuples."""
    encoded = [text.encode() for text in texts]
    chunks_by_text = [[] for _ in texts]
    for text_index, start, stop, n_words, digest in zip(*Chunker().split(encoded)):
        chunks_by_text[text_index].append(
            (encoded[text_index][start:stop], n_words, digest)
        )
    return chunks_by_text


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random.Random(1).randbytes(200)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 2) + int(chunking._GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert chunking.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(1, 2_000)
    before, after = compute_chunks(text, f"{text[:5_000]}inserted{text[5_000:]}")
    assert len(before) > 300 and len(set(before) - set(after)) <= 4


def test_chunks_are_bounded_valid_utf8_and_batch_independent():
    cjk_text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x9FFF), k=500)))
    texts = [
        generate_prose(2, 300),
        "",
        cjk_text,
        "x",
        generate_prose(3, 7),
        "z" * 300,
        "a b c " * 100,
    ]
    for text, chunks in zip(texts, compute_chunks(*texts)):
        assert [chunks] == compute_chunks(text)
        assert "".join(chunk.decode() for chunk, _, _ in chunks) == text
        assert sum(n_words for _, n_words, _ in chunks) == len(text.split())
        for chunk, n_words, _ in chunks:
            assert 0 < len(chunk) <= Chunker.max_bytes and n_words <= Chunker.max_words


@pytest.mark.parametrize("width", [1, 2, 7, 10, 64, 100])
def test_forced_boundaries_are_sliding_window_minima(width):
    costs = np.append(np.random.default_rng(width).integers(1, 200, 500), 0)
    expected = np.zeros(len(costs), bool)
    for start in range(len(costs) - width + 1):
        window = slice(start, start + width)
        expected[window] |= costs[window] == costs[window].min()
    assert (chunking._is_window_minimum(costs, width) == expected).all()


def test_rejects_invalid_size_limits():
    with pytest.raises(ValueError, match="room"):
        Chunker(max_bytes=3)
    with pytest.raises(ValueError, match="positive"):
        SpanRule(min_words=0)


def test_keeps_only_first_occurrence_of_passage_regardless_of_offset(spark):
    passages = [generate_prose(("passage", n), 51) for n in range(30)]
    boilerplate = "All rights reserved by nobody in particular."
    texts = {
        n: f"{generate_prose(('a', n), n % 23)} {passages[n % 30]} {generate_prose(('b', n), n % 17)}"
        for n in range(120)
    } | {
        n: f"{generate_prose(n, 80)} {boilerplate} {generate_prose(-n, 30)}"
        for n in range(120, 160)
    }
    for row in dedup_substrings(
        make_corpus(spark, texts.items()).repartition(3)
    ).collect():
        original = texts[row.doc_id].encode()
        assert (row.repeated_bytes > 0) == (row.doc_id < 120)
        if 30 <= row.doc_id < 120:
            ((start, stop),) = row.removed_spans
            passage = passages[row.doc_id % 30].encode()
            assert row.text.encode() == original[:start] + original[stop:]
            assert (
                stop - start == row.removed_bytes >= len(passage) - Chunker().edge_bytes
            )
            assert original[start + 16 : stop - 16] in passage
        else:
            assert row.text.encode() == original and row.removed_spans == []


def test_detects_51_word_duplicates_with_short_or_repeated_words(spark):
    rule = SpanRule()
    rng = random.Random(3)
    texts = {}
    assert rule.min_words + rule.chunker.edge_words == 51
    for n in range(0, 1_200, 2):
        max_word_length = rng.choice([1, 2, 3, 6, 30])
        vocabulary = [
            "".join(
                rng.choices(string.ascii_letters, k=rng.randint(1, max_word_length))
            )
            for _ in range(rng.choice([1, 2, 5, 50]))
        ]
        passage = " ".join(rng.choices(vocabulary, k=51))
        for doc_id in (n, n + 1):
            texts[doc_id] = (
                f"{generate_prose(('a', doc_id), doc_id % 13)} {passage} {generate_prose(('b', doc_id), doc_id % 7)}"
            )
    for row in dedup_substrings(make_corpus(spark, texts.items())).collect():
        assert row.repeated_bytes > 0 and (row.removed_bytes > 0 or row.doc_id % 2 == 0)


def test_keeps_text_made_of_short_matches_from_different_documents(spark):
    text = generate_prose("patchwork", 300)
    words = text.split()
    phrases = [(n, " ".join(words[n : n + 18])) for n in range(len(words))]
    result = dedup_substrings(make_corpus(spark, [*phrases, (1_000, text)]))
    assert result.where("doc_id = 1000").first().text == text


def test_handles_edge_case_rows(spark):
    passage = generate_prose("twice", 60)
    long_text = generate_prose("long", 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (21, passage),
        (None, passage),
        (30, f"{long_text} {long_text[-1_000:]}"),
    ]
    result = dedup_substrings(with_colliding_columns(make_corpus(spark, rows)))
    actual = result.collect()
    assert_extra_columns_preserved(result, actual)
    texts = {row.doc_id: row.text for row in actual}
    assert len(actual) == len(rows) and long_text[:-200] in texts[30]
    assert len(texts.pop(30)) < len(long_text) + 200
    expected = {**dict(enumerate(EDGE_CASE_TEXTS)), 20: passage, 21: "", None: passage}
    for repetitive_id in map(EDGE_CASE_TEXTS.index, ("漢字仮名" * 40, "a" * 5_000)):
        remaining = texts.pop(repetitive_id)
        assert (
            set(remaining) == set(expected.pop(repetitive_id))
            and len(remaining.encode()) <= 64
        )
    assert texts == expected
    assert (
        dedup_substrings(make_corpus(spark, [(1, ""), (2, None)]))
        .where("n_chunks = 0")
        .count()
        == 2
    )
    assert dedup_substrings(make_corpus(spark, [])).collect() == []

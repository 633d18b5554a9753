"""Test mask and fragment matching against Python regular expressions."""

from __future__ import annotations

import random
import re
import time
from itertools import product

import pytest
from pyspark.sql.functions import lit, regexp_like

from martflow.operators import matching
from martflow.plans.mask_reports import pattern_coverage
from martflow.sources.tables import PARAMS, POSTINGS
from tests.support import assert_same_rows, create_dataframe, get_physical_plan

# Alphabet for synthetic text: one- to four-byte characters and pattern metacharacters.
CHARACTERS = "аааббя a\n\\.$(€🐝%_"


def matches_mask(text: str | None, mask: str, as_fragments: bool) -> bool:
    if text is None:
        return False
    if as_fragments:
        fragment = mask.replace("%", "")
        return fragment != "" and fragment in text
    pattern = "".join({"%": ".*", "_": "."}.get(char, re.escape(char)) for char in mask)
    return re.fullmatch(pattern, text, re.DOTALL) is not None


def generate_random_case(seed: int) -> tuple[list[str | None], list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randrange(14))) for _ in range(300)]

    def generate_mask(text: str) -> str:
        start = rng.randrange(3)
        mask_body = "".join(
            rng.choices([char, "_", "%"], [8, 1, 1])[0] for char in text[start:8]
        )
        return rng.choice(["%", "%", ""]) + mask_body + rng.choice(["%", "%", ""])

    list_sizes = {"single": 1, "few": 6, "several": 20, "many": 80}
    long_texts = [text for text in texts if len(text) > 4]
    masks = [
        (name, generate_mask(t))
        for name, n in list_sizes.items()
        for t in rng.sample(long_texts, n)
    ]
    edge_cases = ["", "%", "%%", "_", "%_", "_%_", "%\\", "а%а"]
    return [*texts, *texts[:20], None], masks + [
        (f"only {mask}", mask) for mask in edge_cases
    ]


def run_list_matching(spark, texts, masks, as_fragments=False):
    get_distinct_entries = (
        matching.distinct_fragments if as_fragments else matching.distinct_masks
    )
    texts_df = create_dataframe(spark, [(text,) for text in texts], "text string")
    list_entries = get_distinct_entries(create_dataframe(spark, masks, PARAMS.schema))
    return matching.with_matched_lists(
        texts_df, "text", list_entries, "lists", as_fragments
    )


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("as_fragments", [False, True], ids=["masks", "fragments"])
@pytest.mark.parametrize(
    "limit", [matching.COMPILED_MASKS, 0], ids=["compiled", "joined"]
)
def test_random_lists_match_regex_reference(
    spark, monkeypatch, seed, as_fragments, limit
):
    monkeypatch.setattr(matching, "COMPILED_MASKS", limit)
    texts, masks = generate_random_case(seed)
    rows = run_list_matching(spark, texts, masks, as_fragments).collect()
    assert len(rows) == len(texts)
    assert sum("many" in lists for _, lists in rows) > 5
    for text, lists in rows:
        expected = {
            name for name, mask in masks if matches_mask(text, mask, as_fragments)
        }
        assert sorted(lists) == sorted(expected), text


@pytest.mark.parametrize("seed", range(3))
def test_join_masks_returns_exactly_the_matching_pairs(spark, seed):
    texts, masks = generate_random_case(seed)
    texts_df = create_dataframe(spark, [(text,) for text in texts], "text string")
    joined_df = matching.join_masks(
        texts_df, "text", create_dataframe(spark, masks, PARAMS.schema)
    )
    expected = [
        (text, *mask)
        for text in texts
        for mask in masks
        if matches_mask(text, mask[1], False)
    ]
    assert_same_rows(joined_df, expected)


def test_list_at_compiled_mask_limit_avoids_join(spark):
    words = ["".join(letters) for letters in product("абвгдежзи", repeat=4)]
    masks = [("big", f"%слово {word}%") for word in words[: matching.COMPILED_MASKS]]
    result_df = run_list_matching(spark, ["за слово гвба.", "за слово ииии."], masks)
    assert [lists for _, lists in result_df.collect()] == [["big"], []]
    assert "Join" not in get_physical_plan(result_df)


def test_masks_match_at_end_of_long_text(spark):
    texts = ["транспорт " * 20_000 + "средство", "я" * 200_000 + "сыр"]
    masks = [("cars", "%трансп%средс%"), ("food", "%сыр")]
    rows = run_list_matching(spark, texts, masks).collect()
    assert [row.lists for row in rows] == [["cars"], ["food"]]


def test_coverage_patterns_reproduce_reported_match_counts(spark, odd_dir):
    postings_df = POSTINGS.read(spark, odd_dir)
    for row in pattern_coverage(postings_df, PARAMS.read(spark, odd_dir)).collect():
        matched_df = postings_df.where(regexp_like("op_comment", lit(row.pattern)))
        assert matched_df.count() == row.matched_count

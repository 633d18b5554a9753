"""Test quality metrics against a pure Python implementation, and filtering on synthetic junk."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from martflow.llm import quality
from martflow.llm.quality import check_quality, fit_references
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_prose,
    split,
    with_colliding_columns,
    words,
)
from tests.support import create_dataframe, get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic low-quality texts.
DIGITS = " ".join(str(n * 7_919) for n in range(60))
SYMBOLS = " ".join(f"{n:08b}".translate(str.maketrans("01", "#*")) for n in range(60))
TEXT_WITHOUT_STOPWORDS = " ".join(
    word for word in words("junk", 150) if word not in COMMON_WORDS
)


def generate_foreign_text(seed: int, num_words: int) -> str:
    return generate_prose(seed, num_words).translate(str.maketrans("aeiot", "аеиот"))


@pytest.fixture(scope="module")
def references(spark):
    rows = [(n, generate_prose(n, 200), "xx") for n in range(40)]
    rows += [(n, generate_foreign_text(n, 200), None) for n in range(40)]
    rows += [(None, text, "xx") for text in EDGE_CASE_TEXTS] + [
        (0, generate_prose(0, 100), "rare")
    ]
    return fit_references(with_colliding_columns(create_dataframe(spark, rows, SCHEMA)))


def base_counts(text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    )


def test_fits_common_words_for_each_language_with_enough_data(references):
    references = sorted(references.collect())
    assert [reference.lang for reference in references] == ["", "xx"]
    assert set(references[1].words) >= set(COMMON_WORDS)
    for reference in references:
        assert (
            sum(reference.class_shares)
            == pytest.approx(1)
            == sum(reference.word_shares)
        )


def test_metrics_match_python_on_edge_cases_and_random_text(spark, references):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "#🐝 ", "\n", "\u00a0", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_prose(1, 60_000)}\n{generate_prose(1, 100)}",
        "b " * 50_000,
    ]
    rows = [(None, text, rng.choice(["xx", None])) for text in texts]
    result = check_quality(
        with_colliding_columns(create_dataframe(spark, rows, SCHEMA)), references
    )
    actual = result.collect()
    assert_extra_columns_preserved(result, actual, "kept")
    assert len(actual) == len(rows)
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    for row in actual:
        assert tuple(row[name] for name in metric_columns) == base_counts(row.text)
        assert row.kept is not None and not (row.kept and row.base_failed)
        assert (row.char_distance is None) == (row.n_words == 0)
    plan = get_physical_plan(result.where("kept"))
    assert "Python" not in plan and "Exchange" not in plan


def test_rejects_junk_and_keeps_prose_even_if_mislabelled(spark, references):
    tokens = words("junk", 150)
    junk_texts = [
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens if word not in COMMON_WORDS),
        " ".join(str(n * 7_919) for n in range(30)),
    ]
    valid_texts = [generate_prose(("good", n), 20 + 9 * n) for n in range(60)] + [
        generate_foreign_text(99, 300)
    ]
    rows = [(0, text, "xx") for text in junk_texts] + [
        (1, text, "xx") for text in valid_texts
    ]
    rows.append((1, junk_texts[2], "rare"))
    actual = check_quality(create_dataframe(spark, rows, SCHEMA), references).collect()
    assert [row.kept for row in actual] == [row.doc_id == 1 for row in actual]

    foreign_doc = actual[-2]
    reference = min(references.collect())
    counts = [split(foreign_doc.text).count(word) for word in reference.words]
    freq_pairs = zip(
        (n / 300 for n in [*counts, 300 - sum(counts)]), reference.word_shares
    )
    js_divergence = (
        sum(x * math.log2(2 * x / sum(pair)) for pair in freq_pairs for x in pair if x)
        / 2
    )
    assert (foreign_doc.nearest_lang, foreign_doc.word_distance) == (
        "",
        pytest.approx(js_divergence**0.5),
    )


def test_only_base_rules_apply_without_references(spark):
    docs = create_dataframe(
        spark, [(1, generate_prose(1, 30), "xx"), (2, "too short", None)], SCHEMA
    )
    result = check_quality(docs, fit_references(docs)).select("kept", "nearest_lang")
    assert result.collect() == [(True, None), (False, None)]


def assert_keeps_only_id_one(spark, rows: list[tuple], references) -> None:
    actual = check_quality(create_dataframe(spark, rows, SCHEMA), references).collect()
    assert len(actual) == len(rows)
    assert [row.kept for row in actual] == [row.doc_id == 1 for row in actual]


def test_character_check_applies_to_languages_without_a_reference(spark, references):
    rows = [
        (0, text, lang) for text in (DIGITS, SYMBOLS) for lang in ("rare", "unseen")
    ]
    assert_keeps_only_id_one(
        spark, [*rows, (1, generate_prose(7, 200), "unseen")], references
    )


def test_quality_checks_apply_to_long_tail_languages(spark):
    bulk_docs = spark.range(1_100).selectExpr(
        "id", f"'{generate_prose(0, 2_100)}' AS text", "string(id) AS lang"
    )
    tail_docs = create_dataframe(
        spark, [(n, generate_foreign_text(n, 210), "tail") for n in range(10)], SCHEMA
    )
    references = fit_references(tail_docs.union(bulk_docs))
    rows = [
        (0, text, lang)
        for text in (DIGITS, TEXT_WITHOUT_STOPWORDS)
        for lang in ("tail", "1099")
    ]
    rows += [(1, generate_foreign_text(99, 300), lang) for lang in ("tail", "7", None)]
    assert_keeps_only_id_one(spark, rows, references)
    assert references.count() == 1_101


def test_uses_pooled_reference_when_no_language_has_enough_data(spark):
    rows = [(1, generate_prose(n, 200), f"l{n}") for n in range(30)]
    rows += [(0, DIGITS, "l0"), (0, SYMBOLS, None)]
    assert_keeps_only_id_one(
        spark, rows, fit_references(create_dataframe(spark, rows, SCHEMA))
    )


def test_junk_only_language_does_not_let_other_junk_pass(spark):
    # Synthetic vocabulary with no high-frequency words.
    gibberish = " ".join(map("".join, itertools.permutations("abcdefg", 5)))
    rows = [(1, generate_prose(n, 200), "xx") for n in range(40)] + [
        (0, DIGITS, "numbers")
    ] * 40
    references = fit_references(
        create_dataframe(spark, [*rows, (0, gibberish, "salad")], SCHEMA)
    )
    rows += [(0, DIGITS, "xx"), (0, DIGITS, None), (0, TEXT_WITHOUT_STOPWORDS, "xx")]
    assert_keeps_only_id_one(spark, rows, references)


def test_joined_and_inlined_references_give_same_results(
    spark, references, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        DIGITS,
        SYMBOLS,
        TEXT_WITHOUT_STOPWORDS,
        generate_prose(5, 300),
        generate_foreign_text(5, 300),
    ] * 2
    labelled_texts = itertools.product(texts, ["xx", "rare", None])
    docs = with_colliding_columns(
        create_dataframe(
            spark, [(n, *row) for n, row in enumerate(labelled_texts)], SCHEMA
        )
    )
    inlined_rows = check_quality(docs, references).orderBy("doc_id").collect()
    monkeypatch.setattr(quality, "INLINED_REFERENCES", 1)
    assert check_quality(docs, references).orderBy("doc_id").collect() == inlined_rows

"""Synthetic test documents: randomly generated text and edge cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ko mi ru sel tan vo ne pli gor zu fe lé ö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "x",
    "İstanbul ΟΔΟΣ ß e\u0301 no\u00a0break\u2028here\x1c 🐝🐝 \x00",
    "漢字仮名" * 40,
    "a" * 5_000,
]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = """row results _salt _dimension_doc_id count hash digest lines words shard prefix
    weight leader dropped score kept n_tokens class_id copies target host verdict start""".split()


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randrange(3, 5)))
        )
        for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    tokens = words(seed, num_words)
    sentences = (
        " ".join(tokens[start : start + 10]) for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def shingles(text: str | None) -> Counter:
    tokens = [word.lower() for word in split(text)]
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id bigint, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as its value."""
    names = [
        name for name in (*COLLIDING_COLUMN_NAMES, "a.b c") if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in names))


def assert_extra_columns_preserved(
    result: DataFrame, rows: list, *overwritten: str
) -> None:
    """Assert that the columns added by ``with_colliding_columns`` appear once and are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    for name in {*COLLIDING_COLUMN_NAMES, "a.b c"}.difference(overwritten):
        assert {row[name] for row in rows} == {name}

"""Tests that compare token counts with the reference tokenizer libraries."""

from __future__ import annotations

import base64
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martflow.llm import token_counts
from martflow.llm.token_counts import TokenCounter, count_tokens, merged_length
from martflow.llm.vocabularies import (
    GPT2_PATTERN,
    ByteLevelBPEVocabulary,
    load_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
RANKED_BPE = "byte_bpe_multi_50k.tiktoken"

FRAGMENTS = [
    *"aeinrst AZ'.!?09\t\n\x0b\x1c\x85\u00a0\u2003\u200b\u0301\u0338ßİΣςǅ½٣漢🐝\ufeff<|>",
    *[
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
    *["<s>", "</s>", "<unk>", "<0x41>", "▁", "     "],
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = get_tokenizer_path(name)
    if name == PIECE_BPE:
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    if name == RANKED_BPE:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            name, pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return [len(encoding.encode_ordinary(text)) for text in texts]
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        merged_length(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    )
    assert merged_length(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert merged_length(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert merged_length([], {}) == 0


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE, RANKED_BPE])
def test_counts_match_reference_tokenizer_on_random_texts(monkeypatch, name):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)]
    texts += ["".join(map(chr, rng.choices(range(0xD800), k=20))) for _ in range(500)]
    actual = TokenCounter(load_vocabulary(get_tokenizer_path(name))).count(
        pa.array(texts)
    )
    assert actual.to_pylist() == reference_token_counts(name, texts)


@pytest.mark.parametrize("name", [WORD_BPE, PIECE_BPE, RANKED_BPE])
def test_handles_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "unbroken" * 10_000]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    result = count_tokens(with_colliding_columns(make_corpus(spark, rows)), name)
    actual = result.collect()
    assert_extra_columns_preserved(result, actual, "n_tokens")
    counts = reference_token_counts(name, [text or "" for _, text in rows])
    expected = [(row[0], count) for row, count in zip(rows, counts)]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in actual], expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'6162ff63') AS text")
    actual = count_tokens(docs, WORD_BPE).select("n_tokens").first()
    assert list(actual) == reference_token_counts(WORD_BPE, ["ab\ufffdc"])


def test_rejects_unsupported_tokenizers():
    config = json.loads(get_tokenizer_path(BYTE_BPE).read_text(encoding="utf-8"))
    config["model"]["ignore_merges"] = True
    with pytest.raises(ValueError, match="ignore_merges"):
        ByteLevelBPEVocabulary(config)
    with pytest.raises(ValueError, match="is not a"):
        load_vocabulary(Path("words.txt"))

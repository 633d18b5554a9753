"""Count byte-pair encoding (BPE) tokens in texts without producing token ids."""

from __future__ import annotations

import os
import string
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from martflow.llm.batches import SLICE_BYTES, apply_text_udf, split_words
from martflow.llm.frames import doc_text, restore_input_columns, prefix_input_columns
from martflow.llm.vocabularies import GPT2_PATTERN, Ranks, Vocabulary, load_vocabulary

# Each task caches token counts for the first words it sees, which include all frequent ones.
_REMEMBERED_WORDS = 300_000
_MAX_CACHED_WORD_CHARS = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    pattern: str = GPT2_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, matching the tokenizer's library.

    No BOS or EOS token is added. A special token's string in a text counts as one token with a
    ``.json`` file, and as ordinary text with the other formats. Null and empty texts have 0 tokens.
    Rows are counted independently, without a shuffle, so ids and duplicate rows have no effect.

    Other columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.

    Args:
        tokenizer_file: A BPE vocabulary: a tokenizers ``.json``, a SentencePiece ``.model`` or a
            ``.tiktoken`` file. It is read only on the machine that submits the job.
        tokenizer_dir: Base directory for a relative path. Defaults to ``$TOKENIZER_DIR``.
        pattern: The pre-tokenization regex for a ``.tiktoken`` file.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    counter = TokenCounter(load_vocabulary(path, pattern))
    n_tokens = apply_text_udf(
        counter.count, "long", "text", slice_bytes=4 * SLICE_BYTES
    )
    return restore_input_columns(
        prefix_input_columns(docs, text=doc_text()), struct(n_tokens.alias("n_tokens"))
    )


def merged_length(symbols: list, ranks: Ranks) -> int:
    """Return the number of symbols left after all BPE merges. Mutates ``symbols``.

    A heap yields the lowest-ranked adjacent pair, leftmost on ties, and a linked list tracks
    neighbours across merges. A word of ``n`` symbols therefore takes ``O(n log n)`` time.
    """
    length = len(symbols)
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The end sentinel also serves as index -1, before the first symbol.
    symbols.append(None)
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        length -= 1
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return length


class TokenCounter:
    """Counts tokens by summing ``merged_length`` over a text's pre-tokenized pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._word_counts: dict[str, int] = {}
        self._piece_counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self._counts_by_word:
            return pa.array(map(self._count_text, texts.to_pylist()), pa.int64())
        words = split_words(texts)
        get_cached = self._word_counts.get
        counts = np.array(
            [get_cached(word) or self._count_word(word) for word in words.vocabulary]
        )
        totals = np.bincount(words.owners, counts[words.codes], minlength=len(texts))
        return pa.array(totals.astype(np.int64))

    @cached_property
    def _counts_by_word(self) -> bool:
        """Whether pre-tokenization uses whitespace only as a delimiter and keeps a-z words intact."""
        letters = string.ascii_lowercase
        probe_text = "".join(letters + space for space in string.whitespace)
        return self._vocabulary.pieces(probe_text) == [letters] * len(string.whitespace)

    def _count_word(self, word: str) -> int:
        is_ascii_lowercase = word.isascii() and word.isalpha() and word.islower()
        count = (
            self._count_piece(word) if is_ascii_lowercase else self._count_text(word)
        )
        return _cache_count(self._word_counts, word, count)

    def _count_text(self, text: str) -> int:
        return sum(map(self._count_piece, self._vocabulary.pieces(text)))

    def _count_piece(self, piece: str) -> int:
        if piece in self._piece_counts:
            return self._piece_counts[piece]
        count = merged_length(self._vocabulary.symbols(piece), self._vocabulary.ranks)
        return _cache_count(self._piece_counts, piece, count)


def _cache_count(counts: dict[str, int], word: str, count: int) -> int:
    if len(counts) < _REMEMBERED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
        counts[word] = count
    return count

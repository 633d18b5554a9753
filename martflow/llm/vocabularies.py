"""BPE vocabularies for token counting, loaded from tokenizers, SentencePiece or tiktoken files."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Protocol

from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

Ranks = Mapping[tuple[str, str], float]

# GPT-2's pre-tokenization regex. A tiktoken ranks file does not include its own pattern.
GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches a word with its leading SentencePiece whitespace markers.
_MARKED_WORD = re.compile("▁*[^▁]+|▁+")


class Vocabulary(Protocol):
    """Splits text into symbols and provides merge ``ranks`` for adjacent pairs (lowest first)."""

    ranks: Ranks

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text. Merges never cross piece boundaries."""

    def symbols(self, piece: str) -> list[str]:
        """Return the initial symbols of a piece, before any merges."""


def load_vocabulary(path: Path, pattern: str = GPT2_PATTERN) -> Vocabulary:
    """Load a ``.json``, ``.model`` or ``.tiktoken`` vocabulary. Only tiktoken uses ``pattern``."""
    match path.suffix:
        case ".json":
            return ByteLevelBPEVocabulary(json.loads(path.read_text(encoding="utf-8")))
        case ".model":
            return SentencePieceVocabulary(
                SentencePieceProcessor(model_proto=path.read_bytes())
            )
        case ".tiktoken":
            lines = map(bytes.split, path.read_bytes().splitlines())
            return TiktokenVocabulary(
                {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
            )
    raise ValueError(f"{path.name} is not a .json, .model or .tiktoken file")


class ByteLevelBPEVocabulary:
    """A byte-level BPE vocabulary from ``tokenizers``. Each special token is a one-symbol piece."""

    def __init__(self, description: dict) -> None:
        _check_supported(description)
        model = description["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = [token["content"] for token in description["added_tokens"]]
        special_tokens.sort(key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitting_rules = json.dumps(description | empty_model_config)

    def pieces(self, text: str) -> list[str]:
        normalize, pre_tokenize = self._splitter
        parts = self._specials.split(text)
        regular_pieces = [
            piece for part in parts for piece, _ in pre_tokenize(normalize(part))
        ]
        return regular_pieces + [""] * (len(parts) - 1)

    def symbols(self, piece: str) -> list[str]:
        return [*piece[:-1], piece[-1:] + self._word_end]

    @cached_property
    def _splitter(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._splitting_rules)
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        return normalize, tokenizer.pre_tokenizer.pre_tokenize_str


class TiktokenVocabulary:
    """A ``tiktoken`` vocabulary, without special tokens. Symbols are bytes decoded as Latin-1."""

    def __init__(self, token_ranks: Mapping[bytes, int], pattern: str) -> None:
        self._tokens = {
            token.decode("latin-1"): rank for token, rank in token_ranks.items()
        }
        self.ranks = _derive_merge_ranks(self._tokens)
        self._pattern = pattern

    def pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def symbols(self, piece: str) -> list[str]:
        encoded = piece.encode().decode("latin-1")
        return [encoded] if encoded in self._tokens else list(encoded)

    @cached_property
    def _splitter(self) -> Split:
        return Split(Regex(self._pattern), "removed", invert=True)


class SentencePieceVocabulary:
    """A SentencePiece BPE vocabulary. Unknown characters fall back to bytes, which never merge."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        exclusion_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in exclusion_checks)
        )
        token_ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model must fall back on bytes")
        for token, rank in token_ranks.items():
            # Unigram models have fractional scores, and user-defined symbols have a score of zero.
            is_bpe_token = rank.is_integer() and (rank or len(token) <= 2)
            if not is_bpe_token or not _MARKED_WORD.fullmatch(token):
                raise ValueError(f"{token!r} is not made by merges within a word")
        self.ranks = _derive_merge_ranks(token_ranks)
        self._characters = {token for token in token_ranks if len(token) == 1}
        self._model = model

    def pieces(self, text: str) -> list[str]:
        return _MARKED_WORD.findall(self._model.normalize(text))

    def symbols(self, piece: str) -> list[str]:
        char_symbols = (
            [char] if char in self._characters else [""] * len(char.encode())
            for char in piece
        )
        return [symbol for symbols in char_symbols for symbol in symbols]


def _derive_merge_ranks(token_ranks: Mapping[str, float]) -> Ranks:
    """Map each pair of tokens that concatenates to another token to the merged token's rank."""
    return {
        (token[:split_pos], token[split_pos:]): rank
        for token, rank in token_ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in token_ranks and token[split_pos:] in token_ranks
    }


def _check_supported(description: dict) -> None:
    """Raise ``ValueError`` unless token counts equal symbols minus merges, plus special tokens."""
    model = description["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"only BPE models without any of {unsupported_options} are supported"
        )
    is_byte_level = "ByteLevel" in json.dumps(description["pre_tokenizer"])
    if not is_byte_level or not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        raise ValueError("the tokenizer must work on bytes and know all of them")
    for token in description["added_tokens"]:
        match_flags = (
            token[option]
            for option in ("normalized", "single_word", "lstrip", "rstrip")
        )
        if any(match_flags) or not re.fullmatch(r"\S*[^a-z\s]\S*", token["content"]):
            raise ValueError(f"{token['content']!r} is not a plain special token")

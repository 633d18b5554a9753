"""SQL expressions for matching text against masks and fragments.

A *mask* is a LIKE-style pattern matched against the whole text: ``%`` matches any sequence of
characters, ``_`` matches exactly one, and everything else, including the backslash, is literal. A
*fragment* is a literal substring.

Testing masks individually scans the text once per mask. Instead, this module compiles a list into
one regex with common prefixes factored out, guarded by a lookahead that quickly rejects most
positions. The regex runs on UTF-8 bytes, because Java optimizes character classes only for the
first 256 code points. On Cyrillic text this is several times faster than chained ``contains``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

from martflow.functions.expressions import text_literal

# Lowercase Latin letters and their Cyrillic homoglyphs.
LATIN_LOOKALIKES = "aceopxy"
CYRILLIC_LOOKALIKES = "асеорху"

# Matches a quoted company or product name in a payment purpose.
QUOTED_NAME = '«[^»]*»|"[^"]*"'

_UTF8_CHAR_PATTERN = r"[^\x80-\xbf][\x80-\xbf]*+"
_LOOKAHEAD_BYTES = 5
# Up to this limit, patterns not covered by the lookahead are cheaper to check individually.
_MAX_INDIVIDUAL_CHECKS = 8

# A regex split into tokens so that common prefixes can be factored out.
_RegexTokens = tuple[str, ...]


def matches_any_mask(text: str, masks: Iterable[str]) -> str:
    """Build a predicate for a full match against any mask; false for null text or no masks."""
    tokens_by_mask = {mask: _mask_tokens(mask) for mask in masks}

    def build_fallback(fallback_masks: Sequence[str]) -> str:
        longest_literals = {
            max(re.split("[%_]", mask), key=len) for mask in fallback_masks
        }
        full_match = _rlike_bytes(
            text, _build_alternation([tokens_by_mask[mask] for mask in fallback_masks])
        )
        return f"{_contains_any(text, sorted(longest_literals))} AND {full_match}"

    return _build_match_predicate(text, tokens_by_mask, build_fallback)


def contains_any_fragment(text: str, fragments: Iterable[str]) -> str:
    """Build a predicate for text containing any fragment; false for null text or no fragments."""
    tokens_by_fragment = {fragment: _literal_tokens(fragment) for fragment in fragments}
    return _build_match_predicate(
        text, tokens_by_fragment, partial(_contains_any, text)
    )


def mask_to_regex(mask: str) -> str:
    """Return SQL that converts a mask column to regexes with non-backtracking wildcards."""
    escaped = (
        rf"replace(regexp_replace({mask}, r'[\p{{Punct}}&&[^%_]]', r'\\$0'), '_', '.')"
    )
    return (
        rf"(r'(?s)\A' || regexp_replace({escaped} || r'\z', '%+([^%]*)', '(?>.*?$1)'))"
    )


def char_ngrams(text: str, length: int, vocabulary: Iterable[str] | None = None) -> str:
    """Return SQL for an array of character n-grams, optionally restricted to ``vocabulary``."""
    if length == 0:
        return "array('')"
    pattern = f".{{{length}}}"
    if vocabulary is not None:
        pattern = _build_alternation(
            [tuple(rf"\x{{{ord(char):x}}}" for char in ngram) for ngram in vocabulary]
        )
    return f"regexp_extract_all({text}, r'(?s)(?=({pattern})).', 1)"


def mask_fragment(mask: str) -> str:
    """Return SQL that strips the ``%`` wildcards from a mask."""
    return f"replace({mask}, '%', '')"


def escape_regex(text: str) -> str:
    """Return SQL that escapes regex metacharacters with a backslash."""
    return rf"regexp_replace({text}, r'[\\.^$|?*+()\[\]{{}}]', r'\\$0')"


def normalize_spelling(text: str) -> str:
    """Return SQL that lowercases text and maps Latin homoglyphs to Cyrillic."""
    # ``translate`` is slow, and few texts need it.
    translated = (
        f"translate(lower({text}), '{LATIN_LOOKALIKES}', '{CYRILLIC_LOOKALIKES}')"
    )
    return f"if({text} RLIKE '(?i)[{LATIN_LOOKALIKES}]', {translated}, lower({text}))"


def _literal_tokens(text: str) -> _RegexTokens:
    return tuple(rf"\x{byte:02x}" for byte in text.encode())


def _segment_tokens(segment: str) -> _RegexTokens:
    return tuple(
        token
        for char in segment
        for token in ((_UTF8_CHAR_PATTERN,) if char == "_" else _literal_tokens(char))
    )


def _mask_tokens(mask: str) -> _RegexTokens:
    if "%" not in mask:
        return (r"\A", *_segment_tokens(mask), r"\z")
    prefix, *middle, suffix = (_segment_tokens(segment) for segment in mask.split("%"))
    segments = [segment for segment in middle if segment]
    if suffix:
        segments.append((*suffix, r"\z"))
    if not prefix and len(segments) <= 1:
        return segments[0] if segments else ()
    # A segment's earliest match is always optimal, so use atomic groups to prevent backtracking and
    # anchor the regex to avoid retrying later offsets. Matching is linear in the text length.
    return (r"\A", *prefix, *(f"(?>.*?{''.join(segment)})" for segment in segments))


def _build_alternation(alternatives: list[_RegexTokens]) -> str:
    prefix = commonprefix(alternatives)
    suffixes = sorted(tokens[len(prefix) :] for tokens in alternatives)
    if not suffixes[0]:
        return "".join(prefix)
    branches = (
        _build_alternation(list(group))
        for _, group in groupby(suffixes, key=itemgetter(0))
    )
    return f"{''.join(prefix)}(?:{'|'.join(branches)})"


def _has_literal_prefix(tokens: _RegexTokens) -> bool:
    prefix = tokens[:_LOOKAHEAD_BYTES]
    return len(prefix) == _LOOKAHEAD_BYTES and all(
        token.startswith(r"\x") for token in prefix
    )


def _build_lookahead(alternatives: list[_RegexTokens]) -> str:
    char_classes = (
        "".join(sorted({tokens[i] for tokens in alternatives}))
        for i in range(_LOOKAHEAD_BYTES)
    )
    return f"(?=[{']['.join(char_classes)}])"


def _rlike_bytes(text: str, pattern: str) -> str:
    return f"decode(binary({text}), 'ISO-8859-1') RLIKE r'(?s){pattern}'"


def _contains_any(text: str, literals: Sequence[str]) -> str:
    if len(literals) > _MAX_INDIVIDUAL_CHECKS:
        return _rlike_bytes(
            text, _build_alternation([_literal_tokens(literal) for literal in literals])
        )
    return f"({' OR '.join(f'contains({text}, {text_literal(literal)})' for literal in literals)})"


def _build_match_predicate(
    text: str,
    patterns: Mapping[str, _RegexTokens],
    build_fallback: Callable[[Sequence[str]], str],
) -> str:
    """Match literal-prefixed patterns with a lookahead regex; pass others to ``build_fallback``."""
    prefixed_tokens = [
        tokens for tokens in patterns.values() if _has_literal_prefix(tokens)
    ]
    fallback_patterns = sorted(
        pattern
        for pattern, tokens in patterns.items()
        if not _has_literal_prefix(tokens)
    )
    predicates = (
        [
            _rlike_bytes(
                text,
                _build_lookahead(prefixed_tokens) + _build_alternation(prefixed_tokens),
            )
        ]
        if prefixed_tokens
        else []
    )
    if fallback_patterns:
        predicates.append(build_fallback(fallback_patterns))
    return f"coalesce({' OR '.join(predicates)}, false)" if predicates else "false"

"""Document quality rules based on simple counts and distance from per-language distributions.

Only built-in Spark expressions are used. Fitting the references takes two aggregations over the
corpus. Scoring needs no shuffle when the references can be inlined in the query plan, and falls
back to joins otherwise. In both cases, each document is compared with every reference.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, size, struct

from martflow.functions.expressions import named_columns, text_literal
from martflow.llm.frames import (
    join_null_safe,
    doc_text,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.runtime.sizing import fits_broadcast, shuffle_partitions
from martflow.runtime.workspace import materialize

# Maximum number of references to inline in the query plan before falling back to joins.
INLINED_REFERENCES = 200

_LOWER = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SPACE = r"\x20\x09-\x0D"
# Character classes other than whitespace and lowercase or caseless letters.
_RARER_CLASSES = {
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:'"()\-""",
    "exclamation": "!?",
    "symbol": "#*$%&|<>",
}
CHARACTER_CLASSES = ("lower", "space", *_RARER_CLASSES, "other")

_WORDS = f"array_remove(split(text, {text_literal(f'[{_SPACE}]')}), '')"
_REFERENCE_WORD_COUNTS = (
    "transform(r.words, w -> coalesce(try_element_at(tally, w), 0))"
)
_REFERENCES_TYPE = (
    "array<struct<lang: string, class_shares: array<double>, words: array<string>, "
    "word_shares: array<double>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality check.

    Args:
        min_words, max_repeat_percent: The base rules. A word counts as repeated if it is part of an
            n-gram of ``window_words`` words that occurs more than once in the text.
        max_char_distance, max_word_distance: Maximum Jensen-Shannon distances, from 0 to 1, after
            correcting for the sampling noise expected at the text's length.
        char_guard, word_guard: Minimum character and word counts for each distance check to apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    char_guard: int = 100
    word_guard: int = 50


def fit_references(
    docs: DataFrame, min_word_share: float = 0.003, min_language_words: int = 2_000
) -> DataFrame:
    """Fit and materialize reference distributions per ``lang``. A null language is treated as "".

    ``class_shares`` is aligned with ``CHARACTER_CLASSES``. ``word_shares`` is aligned with the
    common ``words``, plus a final entry for all other words. A common word contains only letters
    and accounts for at least ``min_word_share`` of the language's words.

    A language needs at least ``min_language_words`` words, regardless of the size of the others.
    Labels with no common words and less than 50% letters are excluded, so junk text cannot become
    its own reference. If no language qualifies but the corpus has enough words, the result is one
    row with a null ``lang`` and the character distribution of the whole corpus.
    """
    texts = docs.select(doc_text(), _language())
    word_counts_query = (
        texts.selectExpr("lang", f"explode({_WORDS}) AS word")
        .groupBy("lang", "word")
        .count()
    )
    word_counts = materialize(word_counts_query, "words")
    lang_sizes = word_counts.groupBy("lang").agg(*named_columns(n="sum(count)"))
    lang_sizes = materialize(
        lang_sizes.where(col("n") >= min_language_words), "languages"
    )

    frequent_words = word_counts.where(
        col("count") >= min_word_share * min_language_words
    )
    common_words = (
        join_null_safe(
            frequent_words.where(col("word").rlike(r"^[\p{L}\p{M}]+\z")),
            lang_sizes,
            "lang",
        )
        .where(col("count") >= min_word_share * col("n"))
        .groupBy("lang")
        .agg(
            *named_columns(
                common="sort_array(collect_list(struct(word, count / n AS share)))"
            )
        )
    )
    languages = (
        _class_shares(texts)
        .join(lang_sizes, "lang", "semi")
        .join(common_words, "lang", "left")
    )
    letter_share = " + ".join(
        f"class_shares[{CHARACTER_CLASSES.index(c)}]" for c in ("lower", "upper")
    )
    other_share = f"greatest(1 - {_array_sum('common.share', '0D')}, 0D)"
    vocabulary = named_columns(
        words="coalesce(common.word, array())",
        word_shares=f"coalesce(array_append(common.share, {other_share}), array(1D))",
    )
    valid_languages = languages.where(f"common IS NOT NULL OR {letter_share} >= 0.5")
    references = materialize(
        valid_languages.select("lang", "class_shares", *vocabulary), "references"
    )
    if (
        references.isEmpty()
        and (word_counts.agg(F.sum("count")).first()[0] or 0) >= min_language_words
    ):
        pooled = _class_shares(texts.withColumn("lang", lit(None).cast("string")))
        empty_vocabulary = named_columns(
            words="cast(array() AS array<string>)", word_shares="array(1D)"
        )
        return materialize(pooled.select("*", *empty_vocabulary), "references")
    return references


def check_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics from ``text`` and ``lang``, and flag passing documents as ``kept``.

    Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words``; ``base_failed``; and ``nearest_lang``
    with the ``char_distance`` and ``word_distance`` to its reference.

    Each document is checked against the nearest reference, with ties broken by name, so a
    mislabeled ``lang`` is harmless. A reference without common words matches any word distribution,
    so it never replaces the document's own reference. If the document's language has no reference,
    the word check is skipped, but its characters must still match at least one reference, and the
    nearest match is reported.

    Null or empty text gets zero counts and null distances, and fails the base rules. Rows are
    evaluated independently, so ids and duplicate rows have no effect.

    Input columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    df = prefix_input_columns(docs, text=doc_text(), lang=_language())
    reference_rows = references.take(INLINED_REFERENCES + 1)
    if len(reference_rows) > INLINED_REFERENCES:
        df = _with_words(_with_joined_nearest(df, references, rules))
    else:
        df = _with_inlined_nearest(_with_words(df), reference_rows, rules)
    non_blank_pattern = text_literal(f"[^{_SPACE}]")
    df = _with_columns_evaluated_once(
        df, lines=f"filter(split(text, '\\n'), l -> l RLIKE {non_blank_pattern})"
    )
    df = _with_repeat_word_count(df, rules.window_words)

    base_failed = (
        f"(size(words) < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * bigint(size(words)))"
    )
    results = named_columns(
        n_words="bigint(size(words))",
        word_chars=f"bigint(n_chars - classes[{CHARACTER_CLASSES.index('space')}])",
        n_symbols=f"bigint(classes[{CHARACTER_CLASSES.index('symbol')}])",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="n_repeat_words",
        base_failed=base_failed,
        kept=f"NOT {base_failed} AND too_far IS NOT TRUE",
        nearest_lang="nearest_lang",
        char_distance="sqrt(char_divergence)",
        word_distance="sqrt(word_divergence)",
    )
    return restore_input_columns(df, struct(*results))


def _class_shares(texts: DataFrame) -> DataFrame:
    """Compute ``class_shares`` per language, averaging square roots to limit the effect of junk."""
    sqrt_means = (
        f"avg(sqrt(classes[{i}] / n_chars))" for i in range(len(CHARACTER_CLASSES))
    )
    class_counts = _with_classes(texts.where(col("text") != ""))
    means = class_counts.groupBy("lang").agg(
        *named_columns(means=f"array({', '.join(sqrt_means)})")
    )
    squared = _with_columns_evaluated_once(
        means, squares="transform(means, m -> m * m)"
    )
    shares = f"transform(squares, s -> round(s / {_array_sum('squares', '0D')}, 9))"
    return squared.select("lang", *named_columns(class_shares=shares))


def _with_words(df: DataFrame) -> DataFrame:
    """Add ``classes``, ``words`` and ``n_words``."""
    return _with_columns_evaluated_once(_with_classes(df), words=_WORDS).withColumn(
        "n_words", size("words")
    )


def _with_classes(df: DataFrame) -> DataFrame:
    """Add ``classes``, the counts of ``CHARACTER_CLASSES``. Only one regex scans the full text."""

    def remove_chars(text: str, characters: str) -> str:
        return f"regexp_replace({text}, {text_literal(f'[{characters}]+')}, '')"

    df = _with_columns_evaluated_once(
        df, n_chars="length(text)", not_lower=remove_chars("text", _LOWER)
    )
    df = _with_columns_evaluated_once(df, rest=remove_chars("not_lower", _SPACE))
    rare_counts = (
        f"length({remove_chars('rest', f'^{char_class}')})"
        for char_class in _RARER_CLASSES.values()
    )
    df = _with_columns_evaluated_once(df, rarer=f"array({', '.join(rare_counts)})")
    common_counts = (
        "array(n_chars - length(not_lower), length(not_lower) - length(rest))"
    )
    return _with_columns_evaluated_once(
        df,
        classes=f"concat({common_counts}, rarer, array(length(rest) - {_array_sum('rarer')}))",
    )


def _with_repeat_word_count(df: DataFrame, ngram_size: int) -> DataFrame:
    """Add ``n_repeat_words``. N-grams are sorted and compared only if two have the same hash."""
    starts = f"if(size(words) > {ngram_size}, sequence(1, size(words) - {ngram_size - 1}), array())"
    ngram = f"slice(words, at, {ngram_size})"
    df = _with_columns_evaluated_once(
        df, hashes=f"transform({starts}, at -> xxhash64({ngram}))"
    )
    phrases = f"transform({starts}, at -> struct(array_join({ngram}, ' ') AS phrase, at AS at))"
    df = _with_columns_evaluated_once(
        df,
        windows=f"if(size(array_distinct(hashes)) < size(hashes), sort_array({phrases}), array())",
    )
    is_repeated = (
        "(w, n) -> w.phrase IN (get(windows, n - 1).phrase, get(windows, n + 1).phrase)"
    )
    df = _with_columns_evaluated_once(
        df, repeats=f"sort_array(filter(windows, {is_repeated}).at)"
    )
    new_word_counts = (
        f"transform(repeats, (at, n) -> least({ngram_size}, at - get(repeats, n - 1)))"
    )
    return _with_columns_evaluated_once(
        df, n_repeat_words=f"bigint({_array_sum(new_word_counts)})"
    )


def _with_inlined_nearest(
    df: DataFrame, references: list[Row], rules: QualityRules
) -> DataFrame:
    """Add the ``_reference_fit_sql`` fields for each document's nearest inlined reference."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    labels = sorted(
        reference.lang for reference in references if reference.lang is not None
    )
    references_json = text_literal(
        json.dumps([reference.asDict() for reference in references])
    )
    references_sql = f"from_json({references_json}, '{_REFERENCES_TYPE}')"

    df = _with_word_counts(
        df, f"filter(words, w -> w IN ({_sql_literal_list(vocabulary)}))"
    )
    is_known_lang = f"(lang IN ({_sql_literal_list(labels)})) IS TRUE"
    df = _with_columns_evaluated_once(
        df, tally="map_from_entries(runs)", known=is_known_lang
    )
    df = _with_columns_evaluated_once(
        df, found=f"transform({references_sql}, r -> {_REFERENCE_WORD_COUNTS})"
    )
    scores = (
        f"zip_with({references_sql}, found, (r, counts) -> {_reference_fit_sql(rules)})"
    )
    return df.selectExpr(
        "*", f"inline_outer(if(n_words > 0, array(array_min({scores})), NULL))"
    )


def _with_joined_nearest(
    df: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add nearest-reference fields from a table of any size. Only histograms are cross-joined."""
    df = df.withColumn(
        "digest", expr("unhex(sha2(concat(sha2(text, 256), lang), 256))")
    )
    tokenized = _with_words(df.select("digest", "text", "lang")).where("n_words > 0")
    vocabulary = materialize(
        references.selectExpr("explode(words) AS word").distinct(), "common"
    )
    word_counts = (
        _with_word_counts(tokenized, "words")
        .selectExpr("digest", "inline(runs) AS (word, n)")
        .join(vocabulary, "word", "semi")
        .groupBy("digest")
        .agg(*named_columns(tally="map_from_entries(collect_set(struct(word, n)))"))
    )
    histograms = tokenized.select(
        "digest", "lang", "classes", "n_chars", "n_words"
    ).distinct()
    labels = references.selectExpr("lang", "true AS known")
    histograms = join_null_safe(histograms, labels, "lang").fillna({"known": False})
    histograms = materialize(
        histograms.join(word_counts, "digest", "left"), "histograms"
    )

    join_hint = "broadcast" if fits_broadcast(references) else "shuffle_replicate_nl"
    reference_structs = references.selectExpr("struct(*) AS r").hint(join_hint)
    repartitioned = histograms.repartition(
        shuffle_partitions(df.sparkSession), "digest"
    )
    scores = _with_columns_evaluated_once(
        repartitioned.crossJoin(reference_structs), counts=_REFERENCE_WORD_COUNTS
    ).select("digest", *named_columns(fit=_reference_fit_sql(rules)))
    nearest = (
        scores.groupBy("digest")
        .agg(*named_columns(fit="min(fit)"))
        .select("digest", "fit.*")
    )
    return join_null_safe(df, materialize(nearest, "nearest"), "digest")


def _with_word_counts(df: DataFrame, words: str) -> DataFrame:
    """Add ``runs``, an array with one (word, count) entry per distinct word in ``words``."""
    # Sorting groups equal words into runs, so the run boundaries give all counts in one pass.
    df = _with_columns_evaluated_once(df, sorted=f"sort_array({words})")
    run_ends = "array_compact(transform(sorted, (w, n) -> if(w = get(sorted, n + 1), NULL, n + 1)))"
    runs = (
        "transform(ends, (e, n) -> (sorted[e - 1], e - coalesce(get(ends, n - 1), 0)))"
    )
    return _with_columns_evaluated_once(df, ends=run_ends).withColumn(
        "runs", expr(runs)
    )


def _reference_fit_sql(rules: QualityRules) -> str:
    """Build SQL that scores a document against reference ``r``, given ``counts`` of ``r.words``.

    The resulting structs sort by the sum of their two divergences, with ``unsuited`` ones last.
    """

    def exceeds_distance(
        divergence: str, bins: str, n: str, min_count: int, max_distance: float
    ) -> str:
        sampling_bias = f"(size({bins}) - 1) / ({8 * math.log(2)} * greatest({n}, 1))"
        return f"({n} >= {min_count} AND {divergence} - {sampling_bias} > {max_distance**2})"

    is_char_outlier = exceeds_distance(
        "d.chars", "classes", "n_chars", rules.char_guard, rules.max_char_distance
    )
    is_word_outlier = exceeds_distance(
        "d.words", "r.word_shares", "n_words", rules.word_guard, rules.max_word_distance
    )
    score = (
        f"struct(if(known, size(r.words) = 0 AND r.lang != lang, {is_char_outlier}) AS unsuited,"
        " d.chars + d.words AS total, r.lang AS nearest_lang,"
        " d.chars AS char_divergence, d.words AS word_divergence,"
        f" {is_char_outlier} OR (known AND {is_word_outlier}) AS too_far)"
    )
    char_divergence = _js_divergence("classes", "n_chars", "r.class_shares")
    histogram = f"array_append(counts, n_words - {_array_sum('counts')})"
    word_divergence = _js_divergence(histogram, "n_words", "r.word_shares")
    # Bind the divergences to a lambda argument so they are evaluated only once.
    return f"transform(array(struct({char_divergence} AS chars, {word_divergence} AS words)), d -> {score})[0]"


def _js_divergence(counts: str, total: str, shares: str) -> str:
    """Build SQL for the Jensen-Shannon divergence, in bits, of a histogram from a distribution."""
    terms = " + ".join(f"if({x} > 0, {x} * log2(2 * {x} / (p + q)), 0)" for x in "pq")
    bin_terms = (
        f"zip_with(transform({counts}, c -> c / {total}), {shares}, (p, q) -> {terms})"
    )
    return f"greatest({_array_sum(bin_terms, '0D')} / 2, 0)"


def _with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark may inline a regular column into a lambda that references it and re-evaluate it for every
    element. Generator output is never inlined this way.
    """
    return df.select("*", inline(array(struct(*named_columns(**expressions)))))


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")


def _sql_literal_list(values: Sequence[str]) -> str:
    return ", ".join(map(text_literal, values)) or "NULL"


def _array_sum(values: str, zero: str = "0") -> str:
    return f"aggregate({values}, {zero}, (sum, value) -> sum + value)"

"""Suggest new masks from payment comments that no mask list matches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martflow.functions.expressions import named_columns, text_literal
from martflow.functions.masks import normalize_spelling
from martflow.operators.lookup import HotKeys, lookup
from martflow.operators.matching import distinct_masks, with_matched_lists
from martflow.plans.mask_reports import MART_LISTS
from martflow.runtime.sizing import ensure_parallelism
from martflow.runtime.workspace import materialize, materialize_aggregate

# A word may contain combining marks and digits, or be an abbreviation such as т/с or мин.вод.
_WORD = r"[\pL\pM\pN]++(?:[-./\\][\pL\pM\pN]++)*+"
# Extracts the words of a comment, each with its leading separator.
_WORDS_WITH_SEPARATORS = (
    rf"regexp_extract_all(op_comment, r'\G[^\pL\pM\pN]*+{_WORD}', 0)"
)
_LEADING_SEPARATOR = r"r'\A[^\pL\pM\pN]+'"

_EXPLODE_LIST_SHARES = "explode(shares) AS (param_name, share)"
# Negative log probability that random payees have this mean share. Uses the Chernoff bound,
# scaled by the ratio of the Bernoulli variance to the observed variance of the shares.
_SURPRISE = """payee_count * try_divide(usual * (1 - usual), variance) * (
    coalesce(payee_share * ln(try_divide(payee_share, usual)), 0)
    + coalesce((1 - payee_share) * ln(try_divide(1 - payee_share, 1 - usual)), 0)
)"""


def suggest_new_masks(
    postings: DataFrame, params: DataFrame, list_names: Sequence[str] = MART_LISTS
) -> DataFrame:
    """Suggest words and phrases from unmatched comments, as parameter rows with ``evidence``.

    ``spelling``: a mask in the list matches the word only after normalizing letter case and
    homoglyphs.

    ``payees``: the term appears in payments to payees that specialize in the list's category.
    ``payee_share`` is the mean share of those payees' postings that the list matches. It must
    exceed twice the average over all payees and be significant given the number of words tested.
    Each payee counts once, regardless of volume. Adjacent qualifying words are suggested as one
    phrase, so that a partial phrase never becomes a mask.

    Every word of every unmatched comment is tested. ``posting_count`` and ``payee_count`` are the
    numbers of unmatched postings and of their payees that support a suggestion.
    """
    masks = distinct_masks(params, *list_names)
    payments = ensure_parallelism(
        postings.selectExpr("account_cr AS payee", "op_comment"), "payee", "op_comment"
    )
    comments = (
        payments.where("op_comment IS NOT NULL").groupBy("payee", "op_comment").count()
    )
    comments = with_matched_lists(comments, "op_comment", masks, "lists")
    comments = materialize(
        comments.selectExpr("*", "monotonically_increasing_id() AS text_id"), "texts"
    )
    payee_shares = materialize(
        comments.groupBy("payee").agg(
            *named_columns(shares=_matched_shares_sql(list_names))
        ),
        "payees",
    )
    words = _explode_terms(comments.where("size(lists) = 0"))

    hot_payees = HotKeys(comments, ["payee"])
    moments = named_columns(usual="avg(share)", variance="var_pop(share)")
    baseline = materialize_aggregate(
        payee_shares.selectExpr(_EXPLODE_LIST_SHARES)
        .groupBy("param_name")
        .agg(*moments),
        "usual",
    )
    word_stats = materialize(
        _term_statistics(words, payee_shares, baseline, hot_payees), "words"
    )
    is_significant = (
        f"payee_share > 2 * usual AND {_SURPRISE} > {math.log1p(word_stats.count())}"
    )
    phrases = _extract_phrases(words, word_stats.where(is_significant).select("term"))
    payee_suggestions = _term_statistics(
        phrases, payee_shares, baseline, hot_payees
    ).where(is_significant)

    spelling_suggestions = _find_misspelt_terms(word_stats, masks).selectExpr(
        "*", "'spelling' AS evidence"
    )
    return (
        spelling_suggestions.unionByName(
            payee_suggestions.selectExpr("*", "'payees' AS evidence")
        )
        .groupBy("param_name", *named_columns(param_value="'%' || term || '%'"))
        .agg(
            *named_columns(
                best="max((evidence, posting_count, payee_count, payee_share))"
            )
        )
        .select("param_name", "param_value", "best.*")
    )


def _explode_terms(comments: DataFrame) -> DataFrame:
    """Explode comments into one ``term`` row per word, flagging repeats within a comment."""
    return (
        comments.selectExpr(
            "*", f"explode(array({_WORDS_WITH_SEPARATORS})) AS stretches"
        )
        .selectExpr(
            "*",
            f"explode(array(regexp_extract_all(op_comment, r'{_WORD}', 0))) AS terms",
        )
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .selectExpr(
            "* EXCEPT (op_comment, lists, stretches, terms)",
            "stretches[place] AS stretch",
            "array_position(terms, term) <= place AS repeated",
        )
    )


def _term_statistics(
    occurrences: DataFrame,
    payee_shares: DataFrame,
    baseline: DataFrame,
    hot_payees: HotKeys,
) -> DataFrame:
    """Compute support and mean payee share per ``term`` and list, and join the list's baseline."""
    payee_term_counts = occurrences.groupBy("payee", "term").agg(
        *named_columns(uses="sum(if(repeated, 0, count))")
    )
    term_aggs = named_columns(
        posting_count="sum(uses)",
        payee_count="count(payee)",
        payee_share="round(avg(share), 4)",
    )
    with_shares = lookup(
        payee_term_counts, payee_shares, "payee", null_is_key=True, hot_keys=hot_payees
    )
    term_stats = (
        with_shares.selectExpr("*", _EXPLODE_LIST_SHARES)
        .groupBy("param_name", "term")
        .agg(*term_aggs)
    )
    return lookup(term_stats, baseline, "param_name", side_table=True)


def _extract_phrases(words: DataFrame, significant_terms: DataFrame) -> DataFrame:
    """Extract maximal runs of significant words from each comment, preserving the original text."""
    run_id_expr = (
        "place - row_number() OVER (PARTITION BY text_id ORDER BY place) AS run"
    )
    phrase_expr = "array_join(sort_array(collect_list((place, stretch))).stretch, '')"
    repeated_expr = (
        "row_number() OVER (PARTITION BY text_id, term ORDER BY run) > 1 AS repeated"
    )
    return (
        lookup(words, significant_terms, "term", "left_semi")
        .selectExpr("*", run_id_expr)
        .groupBy("text_id", "payee", "count", "run")
        .agg(
            *named_columns(
                term=f"regexp_replace({phrase_expr}, {_LEADING_SEPARATOR}, '')"
            )
        )
        .selectExpr("*", repeated_expr)
    )


def _find_misspelt_terms(terms: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the terms that match their list only after spelling normalization on both sides.

    Terms are padded with spaces because a mask may require a leading or trailing space.
    """
    normalized_masks = masks.selectExpr(
        "param_name", f"{normalize_spelling('param_value')} AS param_value"
    )
    candidates = terms.select(
        "*",
        *named_columns(plain="' ' || term || ' '", folded=normalize_spelling("plain")),
    )
    candidates = with_matched_lists(candidates, "plain", masks, "lists")
    candidates = with_matched_lists(
        candidates, "folded", normalized_masks, "folded_lists"
    )
    misspelt = candidates.where(
        "array_contains(array_except(folded_lists, lists), param_name)"
    )
    return misspelt.select(*terms.columns)


def _matched_shares_sql(list_names: Sequence[str]) -> str:
    """Build SQL for the share of a payee's postings that each list matches; null for a null payee."""
    total = "sum(if(payee IS NULL, NULL, count))"
    entries = (
        f"{name}, sum(if(array_contains(lists, {name}), count, 0)) / {total}"
        for name in map(text_literal, list_names)
    )
    return f"map({', '.join(entries)})"

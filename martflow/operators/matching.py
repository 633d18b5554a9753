"""Pattern matching against mask lists stored in a table of ``param_name`` and ``param_value``."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr

from martflow.functions.expressions import text_literal
from martflow.functions.masks import (
    char_ngrams,
    contains_any_fragment,
    mask_fragment,
    mask_to_regex,
    matches_any_mask,
)
from martflow.operators.lookup import lookup
from martflow.runtime.sizing import single_partition_if_tiny

# Maximum number of masks to collect and compile into the plan. Above this, matching uses a join.
COMPILED_MASKS = 5_000

_ANCHOR_LENGTH = 3
_EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def distinct_masks(params: DataFrame, *lists: str) -> DataFrame:
    """Return the distinct non-null masks in the named lists (default: all lists)."""
    masks = (
        single_partition_if_tiny(params).select("param_name", "param_value").dropna()
    )
    if lists:
        masks = masks.where(f"param_name IN ({', '.join(map(text_literal, lists))})")
    return masks.distinct()


def distinct_fragments(params: DataFrame, *lists: str) -> DataFrame:
    """Return the distinct non-empty mask fragments in the named lists (default: all lists)."""
    fragments = params.selectExpr(
        "param_name", f"{mask_fragment('param_value')} AS param_value"
    )
    return distinct_masks(fragments.where("param_value != ''"), *lists)


def with_matched_lists(
    df: DataFrame,
    text: str,
    masks: DataFrame,
    output_col: str,
    as_fragments: bool = False,
) -> DataFrame:
    """Add ``output_col``, an array naming the lists with a mask that matches the row's text.

    The array is empty for null text, and rows are never duplicated. Up to ``COMPILED_MASKS`` masks
    are compiled into a projection, which avoids a shuffle; larger sets are joined.

    Args:
        masks: The result of ``distinct_masks`` or ``distinct_fragments``.
        as_fragments: Whether ``masks`` comes from ``distinct_fragments``.
    """
    mask_rows = masks.limit(COMPILED_MASKS + 1).collect()
    if len(mask_rows) > COMPILED_MASKS:
        pairs = join_masks(df.select(text).distinct(), text, masks, as_fragments)
        matched = pairs.groupBy(text).agg(collect_set("param_name").alias(output_col))
        return lookup(df, matched, text).withColumn(
            output_col, coalesce(output_col, expr(_EMPTY_STRING_ARRAY))
        )

    masks_by_list = defaultdict(list)
    for list_name, mask in mask_rows:
        masks_by_list[list_name].append(mask)
    build_predicate = contains_any_fragment if as_fragments else matches_any_mask
    match_exprs = (
        f"if({build_predicate(text, list_masks)}, array({text_literal(list_name)}), {_EMPTY_STRING_ARRAY})"
        for list_name, list_masks in sorted(masks_by_list.items())
    )
    return df.withColumn(
        output_col, expr(" || ".join(match_exprs) or _EMPTY_STRING_ARRAY)
    )


def join_masks(
    df: DataFrame, text: str, masks: DataFrame, as_fragments: bool = False
) -> DataFrame:
    """Join each row to every mask that matches its text, for any number of masks.

    A text can only match a mask if it contains the mask's *anchor*, a prefix of its longest literal
    segment. The anchor serves as a blocking key: an equi-join on n-grams produces candidate pairs,
    and only those are tested against the full mask.
    """
    segments = "transform(split(param_value, '[%_]'), run -> struct(length(run), run AS literal))"
    anchored_masks = masks.selectExpr(
        "*",
        f"if({as_fragments}, param_value, array_max({segments}).literal) AS _literal",
        f"{as_fragments} OR param_value = '%' || _literal || '%' AS _literal_suffices",
        f"left(_literal, {_ANCHOR_LENGTH}) AS _anchor",
    )
    probes = df.selectExpr(
        "*", f"explode({_candidate_anchors(text, anchored_masks)}) AS _anchor"
    )
    full_match = f"_literal_suffices OR {text} RLIKE {mask_to_regex('param_value')}"
    match_condition = f"if(contains({text}, _literal), {full_match}, false)"
    pairs = lookup(
        probes,
        anchored_masks,
        "_anchor",
        "inner",
        where=match_condition,
        side_table=True,
    )
    return pairs.select(*df.columns, *masks.columns)


def _candidate_anchors(text: str, anchored_masks: DataFrame) -> str:
    """Return a SQL expression for the distinct n-grams of a text that could be a mask's anchor."""
    anchor_rows = (
        anchored_masks.select("_anchor").distinct().limit(COMPILED_MASKS + 1).collect()
    )
    anchors_by_length: dict[int, list[str] | None] = defaultdict(list)
    for (anchor,) in anchor_rows:
        anchors_by_length[len(anchor)].append(anchor)
    if not 0 < len(anchor_rows) <= COMPILED_MASKS:
        anchors_by_length = dict.fromkeys(range(_ANCHOR_LENGTH + 1))
    ngram_exprs = (
        char_ngrams(text, length, anchors)
        for length, anchors in anchors_by_length.items()
    )
    return f"array_distinct({' || '.join(ngram_exprs)})"

"""Mask-based posting filters and reports for maintaining the mask lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    size,
    when,
)

from martflow.functions.expressions import named_columns
from martflow.functions.masks import normalize_spelling, escape_regex
from martflow.functions.money import round_to_cents
from martflow.operators.matching import (
    distinct_fragments,
    distinct_masks,
    join_masks,
    with_matched_lists,
)
from martflow.plans.conversion import priced_postings
from martflow.plans.rules import FOOD_LIST, VEHICLE_LIST
from martflow.runtime.sizing import single_partition_if_tiny, ensure_parallelism

MART_LISTS = (VEHICLE_LIST, FOOD_LIST)


def filter_by_masks(
    postings: DataFrame, params: DataFrame, list_name: str, matching: bool = True
) -> DataFrame:
    """Return postings whose comment matches the mask list, or the rest if ``matching`` is false.

    Acts as a semi or anti join on a pattern: postings are never duplicated, and a null comment
    never matches.
    """
    masks = distinct_masks(params, list_name)
    matched = with_matched_lists(postings, "op_comment", masks, "lists")
    return matched.where(size("lists") == int(matching)).drop("lists")


def build_list_patterns(params: DataFrame) -> DataFrame:
    """Combine each list's fragments into one regex ``pattern``, or null if it has none."""
    alternatives = f"transform(sort_array(collect_list(param_value)), one -> {escape_regex('one')})"
    pattern = named_columns(pattern=f"array_join({alternatives}, '|')")
    patterns = distinct_fragments(params).groupBy("param_name").agg(*pattern)
    list_names = (
        single_partition_if_tiny(params).select("param_name").dropna().distinct()
    )
    return list_names.join(patterns, "param_name", "left")


def pattern_coverage(postings: DataFrame, params: DataFrame) -> DataFrame:
    """Add matched and unmatched posting counts to ``build_list_patterns``; skip null comments."""
    comments = _non_null_comments(postings)
    matched = with_matched_lists(
        comments, "op_comment", distinct_fragments(params), "lists", True
    )
    matches_by_list = matched.select(
        explode_outer("lists").alias("param_name")
    ).groupBy("param_name")
    matched_count = coalesce("count", lit(0))
    comment_count = postings.select(count("op_comment")).scalar()
    return (
        build_list_patterns(params)
        .join(matches_by_list.count(), "param_name", "left")
        .select(
            "param_name",
            "pattern",
            matched_count.alias("matched_count"),
            (comment_count - matched_count).alias("unmatched_count"),
        )
    )


def count_mask_hits(postings: DataFrame, params: DataFrame) -> DataFrame:
    """Count the postings each mask matches, and how many match no other mask in the same list.

    A mask with no hits is unused, and one with no exclusive hits is redundant. Only distinct
    comments that match at least one mask are tested against individual masks.
    """
    masks = distinct_masks(params)
    combined_masks = masks.withColumn("param_name", lit("any"))
    matched = with_matched_lists(postings, "op_comment", combined_masks, "lists")
    matched_comments = matched.where("size(lists) > 0").select("op_comment")
    comment_counts = (
        ensure_parallelism(matched_comments, "op_comment").groupBy("op_comment").count()
    )
    hits = (
        join_masks(comment_counts, "op_comment", masks)
        .groupBy("op_comment", "count", "param_name")
        .agg(collect_list("param_value").alias("masks"))
        .select(
            "param_name",
            explode("masks").alias("param_value"),
            col("count").alias("hit_count"),
            when(size("masks") == 1, col("count")).alias("sole_count"),
        )
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("hit_count", "sole_count")
    )
    all_masks = hits.unionByName(masks, allowMissingColumns=True)
    return all_masks.groupBy("param_name", "param_value").agg(*totals)


def find_rule_disagreements(
    postings: DataFrame, params: DataFrame, list_names: Sequence[str] = MART_LISTS
) -> DataFrame:
    """Return the comments for which mask matching and fragment matching disagree, per list."""
    masks = distinct_masks(params, *list_names)
    fragments = distinct_fragments(params, *list_names)
    matched = with_matched_lists(
        _non_null_comments(postings), "op_comment", masks, "as_masks"
    )
    matched = with_matched_lists(matched, "op_comment", fragments, "as_fragments", True)
    matched_by_mask = array_contains("as_masks", col("param_name")).alias("by_mask")
    return (
        matched.withColumn(
            "param_name", _explode_symmetric_difference("as_masks", "as_fragments")
        )
        .groupBy("param_name", "op_comment", matched_by_mask)
        .agg(count("*").alias("posting_count"))
    )


def with_near_miss_lists(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the lists that ``op_comment`` matches (``lists``) and nearly matches (``missed_lists``).

    A near miss matches only after normalizing case and homoglyphs in both the comment and the mask.
    """
    normalized_masks = masks.withColumn(
        "param_value", expr(normalize_spelling("param_value"))
    )
    matched = with_matched_lists(df, "op_comment", masks, "lists")
    normalized = matched.withColumn("folded", expr(normalize_spelling("op_comment")))
    normalized_matches = with_matched_lists(
        normalized, "folded", normalized_masks, "missed_lists"
    ).drop("folded")
    return normalized_matches.withColumn(
        "missed_lists", array_except("missed_lists", "lists")
    )


def find_near_misses(
    postings: DataFrame, params: DataFrame, list_names: Sequence[str] = MART_LISTS
) -> DataFrame:
    """Return comments that fail to match a list only because of case or Latin homoglyphs."""
    return (
        with_near_miss_lists(
            _non_null_comments(postings), distinct_masks(params, *list_names)
        )
        # A plain explode would make Spark re-evaluate the matching in an inferred filter.
        .select(explode_outer("missed_lists").alias("param_name"), "op_comment")
        .dropna()
        .groupBy("param_name", "op_comment")
        .agg(count("*").alias("posting_count"))
    )


def change_impact(
    postings: DataFrame,
    rates: DataFrame,
    old_params: DataFrame,
    new_params: DataFrame,
    list_names: Sequence[str] = MART_LISTS,
) -> DataFrame:
    """Report posting counts and rouble totals gained or lost under new masks, per list and day."""
    matched = priced_postings(ensure_parallelism(postings), rates)
    for version, params in (("old", old_params), ("new", new_params)):
        matched = with_matched_lists(
            matched, "op_comment", distinct_masks(params, *list_names), version
        )
    change_type = when(array_contains("new", col("param_name")), "gained").otherwise(
        "lost"
    )
    return (
        matched.withColumn("param_name", _explode_symmetric_difference("old", "new"))
        .groupBy("param_name", "date_op", change_type.alias("shift"))
        .agg(
            *named_columns(
                posting_count="count(*)", amount_rub=round_to_cents("sum(amount_rub)")
            )
        )
    )


def _non_null_comments(postings: DataFrame) -> DataFrame:
    return ensure_parallelism(postings.select("op_comment").dropna())


def _explode_symmetric_difference(left: str, right: str) -> Column:
    return explode(concat(array_except(left, right), array_except(right, left)))

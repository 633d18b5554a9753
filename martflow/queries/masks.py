"""Queries for the mask lists (SQL ``LIKE`` patterns) and the postings they match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans import mask_reports
from martflow.plans.rules import FOOD_LIST, VEHICLE_LIST
from martflow.queries import sql_parts as sql
from martflow.sources.mask_files import parse_mask_entries
from martflow.sources.tables import (
    MASK_ARCHIVE,
    PARAMS,
    POSTING_COLUMNS,
    POSTINGS,
    RATES,
)

_LISTED_COMMENTS = """
comments AS (
    SELECT unnest(['list1', 'list2']) AS list_name, op_comment, count(*) AS posting_count
    FROM bank_operation
    WHERE op_comment IS NOT NULL
    GROUP BY op_comment
)"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return POSTINGS.read(spark, data_dir).select(*POSTING_COLUMNS), PARAMS.read(
        spark, data_dir
    )


FOOD_POSTINGS_SQL = f"""
SELECT {sql.POSTING_FIELDS} FROM bank_operation WHERE {sql.matches_mask("'list2'")}"""


def postings_matching_food_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting whose comment matches any food mask."""
    return mask_reports.filter_by_masks(*_read_inputs(spark, data_dir), FOOD_LIST)


NON_VEHICLE_POSTINGS_SQL = f"""
SELECT {sql.POSTING_FIELDS} FROM bank_operation WHERE NOT {sql.matches_mask("'list1'")}"""


def postings_without_vehicle_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose comment is null or matches no vehicle mask."""
    return mask_reports.filter_by_masks(
        *_read_inputs(spark, data_dir), VEHICLE_LIST, matching=False
    )


PATTERN_COVERAGE_SQL = rf"""
WITH patterns AS (
    SELECT param_name AS list_name,
           string_agg(regexp_replace(fragment, '[\\.^$|?*+()\[\]{{}}]', '\\\0', 'g'), '|'
                      ORDER BY fragment) AS pattern
    FROM (
        SELECT DISTINCT param_name, nullif(replace(param_value, '%', ''), '') AS fragment
        FROM calc_params
        WHERE param_name IS NOT NULL
    )
    GROUP BY param_name
)
SELECT list_name AS param_name, pattern,
       (SELECT count(*) FROM bank_operation WHERE {sql.contains_fragment("list_name")}) AS matched_count,
       (SELECT count(op_comment) FROM bank_operation WHERE NOT {sql.contains_fragment("list_name")})
           AS unmatched_count
FROM patterns"""


def masks_to_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each mask list to a single regex and count matched and unmatched postings."""
    return mask_reports.pattern_coverage(*_read_inputs(spark, data_dir))


MASK_HITS_SQL = """
WITH masks AS (SELECT DISTINCT * FROM calc_params WHERE param_name NOTNULL AND param_value NOTNULL),
hits AS (
    SELECT param_name, param_value, postings,
           count(*) OVER (PARTITION BY param_name, op_comment) AS matching_masks
    FROM (SELECT op_comment, count(*) AS postings FROM bank_operation GROUP BY op_comment)
    JOIN masks ON op_comment LIKE param_value
)
SELECT param_name, param_value, coalesce(sum(postings), 0)::BIGINT AS hit_count,
       coalesce(sum(postings) FILTER (matching_masks = 1), 0)::BIGINT AS sole_count
FROM masks LEFT JOIN hits USING (param_name, param_value)
GROUP BY param_name, param_value"""


def mask_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings each mask matches, and how many match no other mask in its list."""
    return mask_reports.count_mask_hits(*_read_inputs(spark, data_dir))


RULE_DISAGREEMENTS_SQL = f"""
WITH {_LISTED_COMMENTS}
SELECT list_name AS param_name, op_comment, {sql.matches_mask("list_name")} AS by_mask, posting_count
FROM comments
WHERE ({sql.matches_mask("list_name")}) <> ({sql.contains_fragment("list_name")})"""


def mask_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments where full-string ``LIKE`` matching and substring matching disagree."""
    return mask_reports.find_rule_disagreements(*_read_inputs(spark, data_dir))


NEAR_MISSES_SQL = f"""
WITH {_LISTED_COMMENTS},
folded_masks AS (
    SELECT param_name, translate(lower(param_value), 'aceopxy', 'асеорху') AS param_value
    FROM calc_params
)
SELECT list_name AS param_name, op_comment, posting_count
FROM (SELECT *, translate(lower(op_comment), 'aceopxy', 'асеорху') AS folded FROM comments)
WHERE NOT {sql.matches_mask("list_name")} AND {sql.matches_mask("list_name", "folded_masks", "folded")}"""


def mask_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that match a mask list only after normalizing case and Latin homoglyphs."""
    return mask_reports.find_near_misses(*_read_inputs(spark, data_dir))


MASK_CHANGE_IMPACT_SQL = f"""
WITH {sql.ledger_ctes(sql.HAS_POSTING_DATE)}, {sql.FILE_MASKS},
compared AS (
    SELECT *, {sql.matches_mask("list_name")} AS by_old,
           {sql.matches_mask("list_name", "file_masks")} AS by_new
    FROM (SELECT unnest(['list1', 'list2']) AS list_name, * FROM priced)
)
SELECT list_name AS param_name, date_op, if(by_new, 'gained', 'lost') AS shift,
       count(*) AS posting_count, {sql.round_money("sum(roubles)")} AS amount_rub
FROM compared
WHERE by_old <> by_new
GROUP BY ALL"""


def mask_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting counts and rouble totals that switching to the mask files would reclassify."""
    postings, params = _read_inputs(spark, data_dir)
    new_params = parse_mask_entries(MASK_ARCHIVE.read(spark, data_dir))
    return mask_reports.change_impact(
        postings, RATES.read(spark, data_dir), params, new_params
    )

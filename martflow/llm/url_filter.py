"""Match URLs against host and path allow/block rules using only equi-joins.

Each URL is expanded into the few candidate keys (host suffix plus path prefix) that could match a
rule. Candidates are first filtered on a short digest prefix: at four bytes per rule, the prefix
table can be broadcast even when the rules are far too large. Only the remaining candidates are
joined on the full digest. All steps use built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    struct,
    translate,
)

from martflow.functions.expressions import named_columns, text_literal
from martflow.llm.frames import (
    empty_dataframe,
    restore_input_columns,
    prefix_input_columns,
)
from martflow.operators.lookup import HotKeys, lookup
from martflow.runtime.workspace import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_LABEL_COUNT = r"size(split(host, '\\.'))"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for ``filter_urls`` from a small list of (verdict, host, path) tuples."""
    if not rules:
        return empty_dataframe(spark, verdict="string", host="string", path="string")
    rows = (f"({', '.join(map(text_literal, rule))})" for rule in rules)
    return spark.sql(f"VALUES {', '.join(rows)} AS rules(verdict, host, path)")


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule (host plus path) takes precedence; ties go to ``block``, then to the longer host.
    Unmatched URLs get a null rule and the ``default`` verdict. Duplicate pages are preserved.

    Other columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.

    Args:
        rules: Any number of rows with ``host``, ``path`` and a ``verdict`` of ``allow`` or
            ``block``. Other verdicts, and null or empty hosts, are ignored. A null or empty path
            matches all paths, and any other gets a leading ``/`` if it has none.
        prefix_bytes: Digest prefix length, from 1 to 7. Affects only how many candidates reach the
            full-digest join.
    """
    if default not in ("allow", "block") or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and a prefix 1 to 7 bytes"
        )
    prefix = expr(
        f"bigint(conv(hex(substr(digest, 1, {prefix_bytes})), 16, 10)) AS prefix"
    )
    rules = materialize(_compile_rules(rules), "rules")
    prefixes = materialize(rules.select(prefix).distinct(), "prefixes")

    url = coalesce(col("url"), lit(""))
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    parsed_pages = prefix_input_columns(pages, host=_ascii_lower(host), path=path)
    distinct_urls = materialize(
        parsed_pages.select("host", "path").distinct(), "addresses"
    )
    candidates = _candidate_digests(distinct_urls, rules).select("*", prefix)
    prefix_matches = lookup(
        candidates, prefixes, "prefix", "left_semi", side_table=True
    )
    digest_matches = lookup(
        prefix_matches,
        rules.select("digest", "decision"),
        "digest",
        "inner",
        side_table=True,
        hot_keys=HotKeys(candidates, ["digest"]),
    )
    best_matches = digest_matches.groupBy("host", "path").agg(
        *named_columns(decision="max(decision)")
    )
    result_cols = named_columns(
        host="host",
        path="path",
        rule="decision.rule",
        verdict=f"coalesce(decision.verdict, '{default}')",
    )
    return restore_input_columns(
        lookup(parsed_pages, best_matches, ["host", "path"]), struct(*result_cols)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules, adding a ``digest`` and a ``decision`` sortable by precedence."""
    path_expr = "CASE WHEN path LIKE '/%' THEN path WHEN path != '' THEN '/' || path ELSE '' END"
    decision_expr = (
        "struct(length(host || path) AS length, verdict, length(host) AS host_length, "
        "host || path AS rule)"
    )
    return (
        rules.where("host != '' AND verdict IN ('allow', 'block')")
        .groupBy(
            _ascii_lower(col("host")).alias("host"), *named_columns(path=path_expr)
        )
        .agg(*named_columns(verdict="max(verdict)"))
        .select(
            "host",
            "path",
            *named_columns(
                digest="unhex(sha2(host || path, 256))", decision=decision_expr
            ),
        )
    )


def _candidate_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``digest`` of every host suffix and path prefix pair that could match a rule.

    Only distinct host label counts and path lengths are collected, so the longest rule bounds both
    the collected data and the fan-out per URL, however long the URL is. Paths are truncated after
    a slash, or at the length of a rule path that has no trailing slash.
    """
    rule_sizes = rules.selectExpr(
        f"collect_set({_HOST_LABEL_COUNT})",
        "collect_set(length(path))",
        "collect_set(if(path LIKE '%/', NULL, length(path)))",
    ).first()
    label_counts, path_lengths, non_slash_lengths = (
        f"CAST(array({', '.join(map(str, sorted(sizes)))}) AS array<int>)"
        for sizes in rule_sizes
    )
    is_prefix_end = f"substr(path, n, 1) = '/' OR n <= length(path) AND array_contains({non_slash_lengths}, n)"
    key_expr = "substring_index(host, '.', -labels) || left(path, cut)"
    return (
        urls.selectExpr(
            "*",
            f"explode(filter({label_counts}, n -> n <= {_HOST_LABEL_COUNT})) AS labels",
        )
        .selectExpr(
            "*", f"explode(filter({path_lengths}, n -> {is_prefix_end})) AS cut"
        )
        .selectExpr("host", "path", f"unhex(sha2({key_expr}, 256)) AS digest")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
